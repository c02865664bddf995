"""Test CSV ingestion and export of flattened listens. The malformed records are synthetic."""

import csv
import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playlog.ingest.loader import load_csv, stage_csv
from playlog.maintenance.exports import (
    LISTENS_CSV,
    export_history_by_month,
    export_listens_csv,
    json_file_to_csv,
)
from playlog.schemas import DIM_TRACK, LISTEN_COLUMNS, LOAD_LOG, REJECTED_LINES
from playlog.sources.warehouse import Warehouse
from tests import odd_rows
from tests.support import (
    collect_multiset,
    listen_line,
    collect_rows,
    write_lines,
    write_tables,
)

HEADER = ",".join(LISTEN_COLUMNS)
TIME = datetime(2019, 3, 10, 2, 30)


def read_csv_records(folder: Path | str) -> Counter:
    """Read each file with `csv.reader`, check its header and return a multiset of data rows."""
    records = Counter()
    for path in Path(folder).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert tuple(header) == LISTEN_COLUMNS
        records.update(map(tuple, rows))
    return records


def good(number: int) -> str:
    return f"u{number},m,t,a,{TIME}"


def test_unclosed_quote_is_not_closed_by_later_unescaped_quote(spark, tmp_path):
    unescaped_quote_record = f'z,m,mix 12",a,{TIME}'
    records = [
        HEADER,
        'u0,m,"cut off',
        *map(good, range(1000)),
        unescaped_quote_record,
        good(1000),
    ]
    records += ['u,"last', "bit"]
    warehouse = Warehouse(spark)
    staged_df = stage_csv(write_lines(tmp_path / "one.csv", records), warehouse)
    assert collect_multiset(staged_df.select("track_name")) == {
        ("t",): 1001,
        ('mix 12"',): 1,
    }
    assert sorted(collect_rows(warehouse.read(REJECTED_LINES))) == [
        ("one.csv", 2, "unclosed_quote", 'u0,m,"cut off'),
        ("one.csv", 1005, "unclosed_quote", 'u,"last'),
        ("one.csv", 1006, "after_unclosed_quote", "bit"),
    ]


def test_multiline_field_allows_text_after_closing_quote(spark, tmp_path):
    records = [HEADER, f'u,m,"one\n" more,a,{TIME}', 'v,"m\nn"x","t\n,"y']
    staged_df = stage_csv(write_lines(tmp_path / "one.csv", records), Warehouse(spark))
    assert sorted(collect_rows(staged_df)) == [
        ("u", "m", "one\n more", "a", TIME),
        ("v", 'm\nnx"', "t\n,y", None, None),
    ]


def test_csv_load_is_sequential_and_idempotent(spark, tmp_path):
    input_dir = tmp_path / "in"
    warehouse_dir = str(tmp_path / "warehouse")
    write_lines(
        input_dir / "_a.csv", [HEADER, good(1), "", good(1), f"{good(2)},sixth"], "\r\n"
    )
    write_lines(
        input_dir / "b.csv", [HEADER, good(1), f"u2,m,renamed,a,{TIME}", "u3,m"]
    )
    write_lines(input_dir / "_SUCCESS", [])
    load_csv(str(input_dir), Warehouse(spark, warehouse_dir))

    warehouse = Warehouse(spark, warehouse_dir)
    assert load_csv(str(input_dir), warehouse) == []
    assert sorted(collect_rows(warehouse.read(LOAD_LOG))) == [
        ("_a.csv", 4, 2, 2, 1, 1, 1, 1),
        ("b.csv", 3, 3, 0, 2, 1, 0, 1),
    ]
    assert collect_rows(warehouse.read(DIM_TRACK).select("track_name")) == [("t",)]


def test_staging_converts_null_tokens_and_rejects_malformed_records(spark, tmp_path):
    write_lines(tmp_path / "in" / "one.csv", odd_rows.CSV_RECORDS)
    write_lines(tmp_path / "in" / "only header.csv", [HEADER])
    warehouse = Warehouse(spark)
    assert set(collect_rows(stage_csv(str(tmp_path / "in"), warehouse))) == {
        ("007", None, "none", None, TIME),
        ("short", "m", None, None, None),
        ("u", "m", 'two\r\nlines, "quoted"', " back\\", TIME),
        ("u", "m", "closed early", "a", TIME),
        ("u", "m", "t", "a", None),
        ("v", "m", "t", "a", None),
    }
    rejected = sorted(
        collect_rows(warehouse.read(REJECTED_LINES).select("line_no", "reason"))
    )
    assert rejected == [(3, "unclosed_quote"), (5, "empty"), (8, "too_many_fields")]
    assert (
        stage_csv(
            write_lines(tmp_path / "next.csv", [HEADER, "w,m"]), warehouse
        ).count()
        == 1
    )


def test_export_writes_standard_csv_and_overwrites_previous_export(
    spark, odd_tables, tmp_path
):
    export_listens_csv(spark, odd_tables, str(tmp_path))
    export_listens_csv(spark, odd_tables, str(tmp_path))
    assert read_csv_records(tmp_path / LISTENS_CSV) == Counter(
        (*(value or "" for value in values), f"{ts:%Y-%m-%d %H:%M:%S}" if ts else "")
        for *values, ts in odd_rows.build_input_tables()["stg_listens"]
    )


def test_history_export_removes_stale_month_partitions(spark, tmp_path):
    for months in ([1, 2], [2, 3]):
        facts = [(month, 1, 1, datetime(2019, month, 1)) for month in months]
        tables = dict(dim_user=[(1, "u")], dim_track=[(1, "m")], fact_listen=facts)
        input_dir = write_tables(tmp_path / f"from {months[0]}", **tables)
        export_history_by_month(spark, input_dir, str(tmp_path / "export"))
    assert sorted(pq.read_table(tmp_path / "export")["listen_sk"].to_pylist()) == [2, 3]


def test_export_does_not_overwrite_user_files(spark, odd_tables, tmp_path):
    user_file = Path(write_lines(tmp_path / LISTENS_CSV / "own.csv", [HEADER]))
    with pytest.raises(FileExistsError):
        export_listens_csv(spark, odd_tables, str(tmp_path))
    assert user_file.exists()


def test_json_to_csv_writes_header_and_valid_listens(spark, tmp_path):
    lines = [listen_line("ann", title=" Song, A "), "{", listen_line("bo", time=60)]
    json_path = write_lines(tmp_path / "in.json", lines)
    output_dir = str(tmp_path / "out")
    assert json_file_to_csv(spark, json_path, output_dir) == {
        "written": 2,
        "skipped": 1,
    }
    assert sorted(read_csv_records(output_dir)) == [
        ("ann", "m", "song, a", "band", "2019-03-01 00:26:40"),
        ("bo", "m", "song", "band", "1970-01-01 00:01:00"),
    ]
