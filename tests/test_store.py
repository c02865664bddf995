"""Tests for atomic store steps and the scratch table lifecycle."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, make_date

from playlog.schemas import Table
from playlog.sources import filesystem, journal
from playlog.sources import store as store_module
from playlog.sources.scratch import keeps_only_result, materialize, short_lived
from playlog.sources.store import Store
from playlog.sources.warehouse import Warehouse
from tests.support import collect_rows

NUMBERS = Table("numbers", "id bigint")
OTHERS = Table("others", "id bigint")
LABELS = Table("labels", "id bigint, label int", key=("id",))


def first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_failed_step_leaves_tables_unchanged(spark):
    store = Store(spark)
    store.replace(NUMBERS, spark.range(2))
    with pytest.raises(OSError), store.step("both") as step:
        step.append(NUMBERS, spark.range(5))
        step.append(OTHERS, spark.range(5))
        raise OSError
    reopened = Store(spark, store.location)
    assert (reopened.read(NUMBERS).count(), reopened.read(OTHERS).count()) == (2, 0)
    assert len(reopened.unused_folders()) == 2


def test_reader_keeps_snapshot_when_table_is_replaced(spark):
    store = Store(spark)
    snapshot_df = store.replace(NUMBERS, spark.range(2))
    assert (store.replace(NUMBERS, spark.range(3)).count(), snapshot_df.count()) == (
        3,
        2,
    )


def test_concurrent_writer_is_rejected(spark):
    first_writer = Store(spark)
    second_writer = Store(spark, first_writer.location)
    first_writer.replace(NUMBERS, spark.range(1))
    with pytest.raises(RuntimeError, match="another writer"):
        second_writer.replace(NUMBERS, spark.range(2))
    assert Store(spark, first_writer.location).read(NUMBERS).count() == 1


def test_upsert_keeps_latest_row_per_key_and_bounds_folder_count(spark, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_UPSERT_PIECES", 2)
    store, expected = Store(spark), {}
    for label in range(5):
        with store.step("label") as step:
            updates_df = spark.range(label, label + 3).selectExpr(
                "id", f"{label} AS label"
            )
            step.upsert(LABELS, updates_df, deleted=spark.range(label - 2, label - 1))
        expected.update(dict.fromkeys(range(label, label + 3), label))
        expected.pop(label - 2, None)
        assert sorted(collect_rows(store.read(LABELS))) == sorted(expected.items())
        assert len(store.folders(LABELS.name)) <= 2


def test_upsert_compacts_only_fragmented_month_partitions(spark, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_UPSERT_PIECES", 2)
    store = Store(spark)
    table = LABELS.plus("since date").by_month("since")

    def make_monthly_rows(*ids: int):
        since = make_date(lit(2019), col("id").cast("int"), lit(5))
        return spark.range(1, 4).where(col("id").isin(*ids)).withColumn("since", since)

    for label, (updated_ids, deleted_ids) in enumerate(
        [((1, 2, 3), ()), ((2,), (3,)), ((2,), ())]
    ):
        with store.step("label") as step:
            updates_df = make_monthly_rows(*updated_ids).withColumn("label", lit(label))
            step.upsert(table, updates_df, make_monthly_rows(*deleted_ids))
    reopened = Store(spark, store.location)
    assert sorted(collect_rows(reopened.read(table).select("id", "label"))) == [
        (1, 0),
        (2, 2),
    ]
    (january,), (february,), () = (
        reopened.pieces(table)[f"2019-0{n}-01"] for n in (1, 2, 3)
    )
    assert store.entries[0].attempt in january and store.entries[2].attempt in february


def test_opening_long_journal_reads_few_summary_files(spark, monkeypatch):
    monkeypatch.setattr(journal, "PAGE_ENTRIES", 4)
    location, num_steps = Store(spark).location, 46
    for i in range(num_steps):
        with Store(spark, location).step(f"step-{i}") as step:
            step.details["number"] = i

    list_spy, read_spy = (
        Mock(wraps=func) for func in (filesystem.list_names, filesystem.read_bytes)
    )
    monkeypatch.setattr(filesystem, "list_names", list_spy)
    monkeypatch.setattr(filesystem, "read_bytes", read_spy)
    store = Store(spark, location)
    assert [entry.step for entry in store.entries] == [
        f"step-{i}" for i in range(num_steps)
    ]
    assert read_spy.call_count == 3 and {
        call.args[2] for call in list_spy.mock_calls
    } == {"11/*.json"}
    assert [store.details(entry)["number"] for entry in store.entries] == list(
        range(num_steps)
    )
    assert read_spy.call_count == 3 + 3 + 2


def test_warehouse_imports_existing_tables_only_once(spark, odd_tables, empty_tables):
    warehouse = Warehouse(spark).adopt(odd_tables).adopt(odd_tables)
    with pytest.raises(ValueError, match="already has rows"):
        Warehouse(spark, warehouse.location).adopt(empty_tables)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with short_lived():
        file = first_input_file(materialize(spark.range(3)))
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists()


def test_result_is_readable_after_scratch_cleanup(spark):
    scratch_files = []

    @keeps_only_result
    def run_job():
        scratch_df = materialize(spark.range(3))
        scratch_files.append(first_input_file(scratch_df))
        return scratch_df.where("id > 0")

    assert run_job().count() == 2
    assert not scratch_files[0].exists()
