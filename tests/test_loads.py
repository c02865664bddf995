"""Tests for loading files into a warehouse, using synthetic listens and malformed lines."""

import random
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from playlog.analytics.questions import rolling_active_users
from playlog.crosscheck import comparisons
from playlog.ingest import loader, steps
from playlog.ingest.load import FileLoad, Load
from playlog.ingest.repairs import repair_rejected_lines
from playlog.schemas import (
    DIM_TRACK,
    DIM_USER,
    FACT_LISTEN,
    LOAD_LOG,
    REJECTED_LINES,
    STG_LISTENS,
    STG_LISTENS_DEDUP,
    WAREHOUSE_TABLES,
)
from playlog.sources.warehouse import Warehouse
from playlog.streaming.intake import watch_folder
from tests import odd_rows, row_by_row
from tests.row_by_row import ReferenceWarehouse
from tests.support import (
    STRESS_SETTINGS,
    collect_multiset,
    listen_line,
    collect_rows,
    make_isolated_session,
    write_lines,
)

STAGES = ["schema", "parse", "load", "dedup", "dimensions", "facts", "report"]


class SimulatedCrash(BaseException):
    """Simulated process crash. Subclasses BaseException to bypass retries."""


def read_warehouse_tables(warehouse: Warehouse) -> ReferenceWarehouse:
    """Reopen the warehouse and return its star schema without load timestamps or the month column."""
    reopened = Warehouse(warehouse.spark, warehouse.location)
    metadata_cols = ("created_at", "ingestion_ts", "listen_month")
    dfs = (
        reopened.read(table).drop(*metadata_cols)
        for table in (DIM_USER, DIM_TRACK, FACT_LISTEN)
    )
    return ReferenceWarehouse(*(sorted(collect_rows(df)) for df in dfs))


def load_reference_warehouse(*files: list[str]) -> ReferenceWarehouse:
    reference = ReferenceWarehouse()
    for lines in files:
        reference.load(lines)
    return reference


def make_edge_case_warehouse() -> ReferenceWarehouse:
    facts = [row[:4] for row in odd_rows.build_input_tables()["fact_listen"]]
    return ReferenceWarehouse(
        sorted(odd_rows.USERS), sorted(odd_rows.TRACKS), sorted(facts)
    )


def overlapping_files(count: int) -> list[list[str]]:
    """Generate file contents with both shared and new users, tracks, listens and title variants."""
    rng = random.Random(count)
    return [
        [
            listen_line(
                f"user {rng.randrange(3 + 2 * file_index)}",
                f"track {rng.randrange(4 + 3 * file_index)}",
                1_551_398_400 + 2_000_000 * rng.randrange(3),
                rng.choice(["Song", "Song", "Song", " SONG", "Tune", "null"]),
            )
            for _ in range(60)
        ]
        + ["cut o"]
        for file_index in range(count)
    ]


def test_deduplicates_within_and_across_files(spark, tmp_path):
    first, second, third = (
        listen_line(f"u{n}", f"m{n}", 1_600_000_000 + n) for n in range(3)
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    loader.load_file(
        write_lines(tmp_path / "one.json", [first, first, second]), warehouse
    )
    tables = (STG_LISTENS, STG_LISTENS_DEDUP, FACT_LISTEN)
    assert [warehouse.read(table).count() for table in tables] == [3, 2, 2]

    loader.load_file(write_lines(tmp_path / "two.json", [first, third]), warehouse)
    assert [warehouse.read(table).count() for table in tables] == [2, 2, 3]
    for table in (DIM_USER, DIM_TRACK, FACT_LISTEN):
        assert warehouse.read(table).dropna().count() == 3


def test_recursive_load_into_existing_tables_matches_sequential_loads(
    spark, tmp_path, odd_tables
):
    files = {}
    for path, _, line in odd_rows.build_input_tables()["listen_lines"]:
        files.setdefault(path, []).append(line)
    files["_kept/[glob]* 100%.json"], files["empty.json"] = overlapping_files(1)[0], []
    for path, lines in files.items():
        write_lines(
            tmp_path / "landing" / path, lines, "\r\n" if "sub" in path else "\n"
        )

    # Use small input splits so that line numbers must be computed across tasks.
    settings = {**STRESS_SETTINGS, "spark.sql.files.maxPartitionBytes": "8k"}
    warehouse = Warehouse(
        make_isolated_session(spark, settings), str(tmp_path / "w")
    ).adopt(odd_tables)
    loader.load_folder(str(tmp_path / "landing"), warehouse)

    expected = make_edge_case_warehouse()
    paths = sorted(p for p in files if p.lower().endswith(".json"))
    expected_log = [(path, *expected.load(files[path])) for path in paths]
    assert read_warehouse_tables(warehouse) == expected
    assert collect_multiset(warehouse.read(LOAD_LOG)) == Counter(expected_log)
    assert collect_multiset(warehouse.read(REJECTED_LINES)) == Counter(
        (path, line_no, reason, line)
        for path in paths
        for line_no, line in enumerate(files[path], 1)
        if isinstance(reason := row_by_row.validate(line), str)
    )


def test_batch_size_does_not_affect_surrogate_keys(spark, tmp_path):
    files = overlapping_files(5)
    warehouse = Warehouse(spark)
    for file_index, lines in enumerate(files):
        write_lines(tmp_path / f"{file_index}.json", lines)
    assert len(loader.load_folder(str(tmp_path), warehouse, files_per_load=3)) == 2
    assert read_warehouse_tables(warehouse) == load_reference_warehouse(*files)
    assert loader.load_folder(str(tmp_path), Warehouse(spark, warehouse.location)) == []


def test_load_recovers_from_crash_in_every_stage(spark, tmp_path, monkeypatch):
    (lines,), location = overlapping_files(1), str(tmp_path / "warehouse")
    path = write_lines(tmp_path / "one.json", lines)
    attempts = []
    run_stage = Load.run_stage

    def crash_on_first_attempt(load, stage, stage_fn, *inputs):
        def run_then_crash(*args):
            stage_fn(*args)
            attempts.append(stage)
            if attempts.count(stage) == 1:
                raise SimulatedCrash

        run_stage(load, stage, run_then_crash, *inputs)

    monkeypatch.setattr(Load, "run_stage", crash_on_first_attempt)
    for stage in STAGES:
        with pytest.raises(SimulatedCrash):
            loader.load_file(path, Warehouse(spark, location))
        assert Warehouse(spark, location).read(FACT_LISTEN).isEmpty() == (
            stage != "report"
        )
    loader.load_file(path, Warehouse(spark, location))

    assert attempts == [stage for stage in STAGES for _ in range(2)]
    assert read_warehouse_tables(
        Warehouse(spark, location)
    ) == load_reference_warehouse(lines)
    assert Warehouse(spark, location).read(LOAD_LOG).count() == 1


def test_failed_stage_retries_once_then_blocks_later_files(
    spark, tmp_path, monkeypatch
):
    files = overlapping_files(2)
    warehouse = Warehouse(spark)
    for file_index, lines in enumerate(files):
        write_lines(tmp_path / f"{file_index}.json", lines)
    failures = [OSError("disk full")] * 3
    add_tracks = FileLoad.add_tracks

    def flaky_add_tracks(*args):
        if failures:
            raise failures.pop()
        add_tracks(*args)

    monkeypatch.setattr(FileLoad, "add_tracks", flaky_add_tracks)
    with pytest.raises(OSError, match="disk full"):
        loader.load_folder(str(tmp_path), warehouse, files_per_load=1)
    assert len(failures) == 1
    assert read_warehouse_tables(warehouse) == ReferenceWarehouse()

    loader.load_folder(str(tmp_path), warehouse, files_per_load=1)
    assert read_warehouse_tables(warehouse) == load_reference_warehouse(*files)


def test_file_without_valid_lines_leaves_data_tables_empty(spark, tmp_path):
    warehouse = Warehouse(spark)
    loader.load_file(write_lines(tmp_path / "bad.json", ["", "{"]), warehouse)
    row_counts = {table: warehouse.read(table).count() for table in WAREHOUSE_TABLES}
    assert row_counts == {
        **dict.fromkeys(WAREHOUSE_TABLES, 0),
        REJECTED_LINES: 2,
        LOAD_LOG: 1,
    }


def test_deduplicates_listens_at_min_and_max_timestamps(spark, tmp_path):
    lines = [listen_line(time=-62_135_596_800), listen_line(time=253_402_300_799)]
    warehouse = Warehouse(spark)
    for name in ("one.json", "again.json"):
        loader.load_file(write_lines(tmp_path / name, lines), warehouse)
    assert read_warehouse_tables(warehouse) == load_reference_warehouse(lines)
    active_users_df = rolling_active_users(spark, warehouse.location)
    assert collect_rows(active_users_df) == [(date.min, 1, 100), (date.max, 1, 100)]


def test_missing_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        loader.load_file(str(tmp_path / "absent.json"), Warehouse(spark))


@pytest.mark.parametrize("load", [loader.load_folder, watch_folder])
def test_files_with_special_names_are_not_skipped_or_merged(spark, tmp_path, load):
    initial_paths = [
        ".d.json",
        "_c [1] 100%é.json",
        "_spark_metadata/e.json",
        "_temporary/d.json",
    ]
    initial_paths += ["x.json/part-1.json", "x.json/part-2.json", "x.json/part-3.txt"]
    files = dict(zip([*initial_paths, "_late/_b.json"], overlapping_files(8)))
    landing = tmp_path / "in box"
    location = str(tmp_path / "w")
    for batch in (initial_paths, ["_late/_b.json"]):
        for path in batch:
            write_lines(landing / path, files[path])
        load(str(landing), Warehouse(spark, location))

    del files["x.json/part-3.txt"]
    warehouse = Warehouse(spark, location)
    assert read_warehouse_tables(warehouse) == load_reference_warehouse(*files.values())
    assert {row[:2] for row in collect_rows(warehouse.read(REJECTED_LINES))} == {
        (p, 61) for p in files
    }


def test_completed_load_leaves_no_extra_copy_of_parsed_rows(spark, tmp_path):
    path = write_lines(tmp_path / "one.json", overlapping_files(1)[0])
    loader.load_file(path, Warehouse(spark, str(tmp_path / "w")))
    written_tables = {
        file.relative_to(tmp_path / "w").parts[0]
        for file in tmp_path.rglob("*.parquet")
    }
    assert written_tables == {table.name for table in WAREHOUSE_TABLES}


def test_watch_folder_loads_each_file_once(spark, tmp_path):
    files = overlapping_files(4)
    landing = tmp_path / "in box"
    location = str(tmp_path / "w")
    write_lines(landing / "0.json", files[0])
    loader.load_folder(str(landing), Warehouse(spark, location))
    write_lines(landing / "sub" / "2.json", files[2])
    write_lines(landing / "1 é.JSON", files[1])
    write_lines(landing / "3.txt", files[3])
    watch_folder(str(landing), Warehouse(spark, location))
    write_lines(landing / "3.json", files[3])
    watch_folder(str(landing), Warehouse(spark, location))

    warehouse = Warehouse(spark, location)
    assert loader.load_folder(str(landing), warehouse) == []
    assert read_warehouse_tables(warehouse) == load_reference_warehouse(*files)
    assert warehouse.read(LOAD_LOG).count() == len(files)


def test_individual_steps_match_full_load_and_are_idempotent(
    spark, odd_tables, tmp_path
):
    location = str(tmp_path)
    for step in (
        steps.upsert_user_dimension,
        steps.upsert_track_dimension,
        steps.insert_new_facts,
    ):
        step(spark, odd_tables, location)
    assert steps.ingest_staged_delivery(spark, odd_tables, location).isEmpty()

    expected = make_edge_case_warehouse()
    expected.merge(odd_rows.build_input_tables()["stg_listens"])
    assert read_warehouse_tables(Warehouse(spark, location)) == expected


def test_in_place_update_requires_explicit_output(spark, tmp_path):
    location = str(tmp_path / "warehouse")
    records = [odd_rows.CSV_RECORDS[0], "ann,m,song,band,2019-03-01 00:00:00"]
    loader.stage_csv(
        write_lines(tmp_path / "one.csv", records), Warehouse(spark, location)
    )
    with pytest.raises(ValueError, match="in place"):
        steps.upsert_user_dimension(spark, location)
    assert collect_rows(steps.upsert_user_dimension(spark, location, location)) == [
        (1, "ann", True)
    ]
    assert collect_rows(steps.upsert_user_dimension(spark, location, location)) == [
        (1, "ann", False)
    ]


def test_compaction_preserves_rows_and_keys(spark, tmp_path):
    files = overlapping_files(3)
    warehouse = Warehouse(spark)
    for file_index, lines in enumerate(files):
        if file_index == 2:
            warehouse.consolidate()
            assert len(warehouse.folders(FACT_LISTEN.name)) == 1
        loader.load_file(write_lines(tmp_path / f"{file_index}.json", lines), warehouse)
    assert read_warehouse_tables(warehouse) == load_reference_warehouse(*files)


def test_quarantined_lines_can_be_repaired_and_loaded(spark, tmp_path):
    lines = [
        listen_line(time=1_551_400_000_900),
        listen_line("v", title=None),
        listen_line(""),
    ]
    warehouse = Warehouse(spark)
    loader.load_file(write_lines(tmp_path / "faulty.json", lines), warehouse)

    repaired_df = repair_rejected_lines(spark, warehouse.location)
    listened_at = datetime(2019, 3, 1, 0, 26, 40)
    assert sorted(
        collect_rows(
            repaired_df.select("line_no", "track_name", "listened_at", "repairs")
        )
    ) == [
        (1, "song", listened_at, "milliseconds"),
        (2, "", listened_at, "null_names"),
    ]
    loader.load_staged(repaired_df.where(col("line_no") == 1), warehouse)
    assert read_warehouse_tables(warehouse).facts == [(1, 1, 1, listened_at)]


def test_crosscheck_after_load_matches_preview(spark, odd_tables, tmp_path):
    lines = [line for *_, line in odd_rows.build_input_tables()["listen_lines"]]
    warehouse = Warehouse(spark)
    loader.load_file(write_lines(tmp_path / "all.json", lines), warehouse)
    for compare in (
        comparisons.crosscheck_user_counts,
        comparisons.crosscheck_first_songs,
        comparisons.crosscheck_active_users,
    ):
        preview_df = compare(spark, odd_tables)
        assert collect_multiset(
            compare(spark, odd_tables, warehouse.location)
        ) == collect_multiset(preview_df)
