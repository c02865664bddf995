"""Tests for load rollback and user erasure in a real warehouse, using synthetic listens."""

from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from playlog.ingest.loader import join_fact_dimensions, load_folder
from playlog.maintenance.removals import (
    ROLLED_BACK_TABLES,
    erase_dormant_users,
    rollback_loads,
)
from playlog.schemas import FACT_LISTEN
from playlog.sources.warehouse import Warehouse
from playlog.streaming.reports import stream_top_users
from tests.support import (
    collect_multiset,
    listen_line,
    collect_rows,
    write_lines,
    write_tables,
)

OLD = datetime(2019, 3, 24, 23, 59, 59)
CUTOFF = datetime(2019, 3, 25)


def read_listen_users(spark, location: str) -> list[tuple]:
    facts_df = join_fact_dimensions(Warehouse(spark, location))
    return sorted(collect_rows(facts_df.select("listen_sk", "user_id")))


def test_rollback_archives_removed_rows_without_orphaning_facts(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "given",
        dim_user=[
            (1, "a", OLD),
            (2, "a", CUTOFF),
            (3, "needed", CUTOFF),
            (4, "undated"),
        ],
        dim_track=[(1, "m", None, None, CUTOFF), (2, "n", None, None, CUTOFF)],
        fact_listen=[
            (1, 1, 1, CUTOFF, OLD),
            (2, 2, 2, OLD, CUTOFF),
            (3, 3, 9, OLD, None),
        ],
    )
    output = str(tmp_path / "warehouse")
    original_rows = {
        table: collect_multiset(Warehouse(spark).adopt(input_dir).read(table))
        for table in ROLLED_BACK_TABLES
    }
    removed_rows = sorted(collect_rows(rollback_loads(spark, input_dir, output=output)))
    assert removed_rows == [
        (table, 2, CUTOFF) for table in ("dim_track", "dim_user", "fact_listen")
    ]
    assert rollback_loads(spark, output, output=output).isEmpty()

    warehouse = Warehouse(spark, output)
    for table, archive_table in ROLLED_BACK_TABLES.items():
        assert (
            collect_multiset(warehouse.read(table))
            + collect_multiset(warehouse.read(archive_table))
            == original_rows[table]
        )


def test_rollback_preserves_earlier_folders_and_allows_reload(spark, tmp_path):
    landing = tmp_path / "in"
    location = str(tmp_path / "warehouse")
    for user in ("ann", "bo"):
        load_started_at = datetime.now(timezone.utc).replace(tzinfo=None)
        write_lines(landing / f"{user}.json", [listen_line(user)])
        load_folder(str(landing), Warehouse(spark, location))
    first_folder = Warehouse(spark, location).folders(FACT_LISTEN.name)[0]

    assert rollback_loads(spark, location, load_started_at, location).count() == 2
    assert read_listen_users(spark, location) == [(1, "ann")]
    assert Warehouse(spark, location).folders(FACT_LISTEN.name)[0] == first_folder

    (rerun_load,) = load_folder(str(landing), Warehouse(spark, location))
    assert [file.name for file in rerun_load.files] == ["bo.json"]
    assert read_listen_users(spark, location) == [(1, "ann"), (3, "bo")]


def test_erased_user_is_purged_from_all_star_schema_files(spark, tmp_path):
    landing, location, report_dir = (
        str(tmp_path / name) for name in ("in", "w", "report")
    )
    old_ts = 1_500_000_000
    initial_lines = [
        listen_line("dormant", time=old_ts),
        listen_line("back", time=old_ts),
    ]
    for name, lines in (("1.json", initial_lines), ("2.json", [listen_line("back")])):
        write_lines(tmp_path / "in" / name, lines)
        load_folder(landing, Warehouse(spark, location))
    stream_top_users(spark, location, report_dir)
    assert (
        erase_dormant_users(spark, location, datetime.min, location)
        .where("erased")
        .isEmpty()
    )
    assert stream_top_users(spark, location, report_dir).count() == 2

    erasure_df = erase_dormant_users(spark, location, output=location)
    assert sorted(collect_rows(erasure_df)) == [(1, False, 2, 2), (2, True, 1, 0)]
    for file in (tmp_path / "w").rglob("*.parquet"):
        rows = pq.ParquetFile(file).read().to_pylist()
        assert all(
            row.get("user_sk") != 2 and row.get("user_id") != "dormant" for row in rows
        )
    assert collect_rows(erase_dormant_users(spark, location, output=location)) == [
        (1, False, 2, 2)
    ]
    assert load_folder(landing, Warehouse(spark, location)) == []

    assert collect_rows(stream_top_users(spark, location)) == [("back", 2)]
    with pytest.raises(Exception, match="rows were removed"):
        stream_top_users(spark, location, report_dir)
