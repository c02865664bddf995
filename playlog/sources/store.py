"""Parquet tables that jobs update in atomic steps.

    <location>/<table>/write=<kind>-<attempt>/  data written by one attempt at a step
    <location>/_journal/                        log of committed attempts

Every write goes to a new folder, which becomes part of its table only once the attempt is
committed to the journal. An interrupted step is therefore invisible and safe to retry. Files are
never overwritten or deleted, so writes do not affect concurrent readers.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, desc, inline, isnull, lit

from playlog.functions.times import day_of, month_of
from playlog.operators.ranking import tied_for_first
from playlog.schemas import Table
from playlog.sources import filesystem
from playlog.sources.journal import Entry, Journal
from playlog.sources.scratch import create_scratch_folder, short_lived

_ADDS, _REPLACES = "write=add-", "write=all-"
_UPSERT_COLUMNS = "version int, is_deleted boolean"

# An upsert compacts a table or month partition once readers have to merge this many folders.
MAX_UPSERT_PIECES = 16


class Store:
    """A snapshot of the tables at a location, taken on open, plus this instance's own commits.

    Supports any number of concurrent readers, but only one writer at a time.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        """Open the store at `location`, defaulting to a session-scoped scratch folder."""
        self.spark = spark
        self.location = location or create_scratch_folder(spark)
        self.journal = Journal(spark, f"{self.location}/_journal")
        self.entries = self.journal.entries
        self._by_step = {entry.step: entry for entry in self.entries}

    @staticmethod
    def exists(spark: SparkSession, location: str) -> bool:
        """Return whether any step has been committed at `location`."""
        return filesystem.exists(spark, f"{location}/_journal")

    @contextmanager
    def step(self, name: str) -> Iterator["Step"]:
        """Commit the block's writes atomically on exit, or commit nothing if it raises.

        Scratch tables created inside the block are released on exit.
        """
        if not re.fullmatch(r"[\w-]+", name):
            raise ValueError(
                f"a step's name may hold only letters, digits, - and _: {name!r}"
            )
        entry = Entry(len(self.entries) + 1, name, uuid4().hex[:16])
        step = Step(self, entry)
        with short_lived():
            yield step
        self.journal.add(entry, step.details)
        self._by_step[name] = entry

    def find(self, step_name: str) -> Entry | None:
        """Return the latest journal entry for a step, or None if it was never committed."""
        return self._by_step.get(step_name)

    def details(self, entry: Entry) -> dict[str, Any]:
        """Return the metadata committed with a journal entry."""
        return self.journal.details(entry)

    def read(self, table: Table) -> DataFrame:
        """Read a table's current rows. The result is empty if it was never written."""
        if not table.key:
            return self._scan(table, self.folders(table.name))
        partition_folders = self.pieces(table).values()
        versions_df = self._scan(
            table.plus(_UPSERT_COLUMNS), sum(partition_folders, [])
        )
        if any(len(folders) > 1 for folders in partition_folders):
            versions_df = _get_latest_versions(table, versions_df)
        return versions_df.where(~col("is_deleted")).drop("version", "is_deleted")

    def read_day(self, table: Table, day: date) -> DataFrame:
        """Read one day's rows from a month-partitioned table that is never upserted.

        Spark cannot skip row groups on a timestamp_ntz filter, so files also store a `day` column.
        Files without that column are scanned in full.
        """
        df = self._scan(table.plus("day date"), self.folders(table.name))
        return filter_by_day(
            df.where((col("day") == day) | isnull("day")).drop("day"), table, day
        )

    def written_by(self, table: Table, entries: list[Entry]) -> DataFrame:
        """Read the rows the given steps wrote to a table, even if later steps replaced them."""
        return self._scan(table, self._written_folders(table.name, entries))

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a table in a dedicated step and return the stored result."""
        with self.step(table.name) as step:
            step.replace(table, rows)
        return self.read(table)

    def folders(self, table_name: str) -> list[str]:
        """List a table's active folders, oldest first."""
        active_folders = []
        for folder in self._written_folders(table_name, self.entries):
            if folder.rpartition("/")[2].startswith(_REPLACES):
                active_folders.clear()
            active_folders.append(folder)
        return active_folders

    def pieces(self, table: Table) -> dict[str | None, list[str]]:
        """Group an upserted table's folders by month partition, or under None if unpartitioned."""
        if not table.time:
            return {None: self.folders(table.name)}
        folders_by_month = defaultdict(list)
        for entry in self.entries:
            details = self.details(entry)
            folder = Step(self, entry).folder(table, _ADDS)
            for month in details.get(f"{table.name}_rewritten", ()):
                folders_by_month[month].clear()
            for month in details.get(f"{table.name}_months", ()):
                folders_by_month[month].append(f"{folder}/listen_month={month}")
        return folders_by_month

    def hand_over(self, entry: Entry, source: Table, target: Table) -> None:
        """Move a step's overwrite of `source` to `target`, replacing its contents without a copy.

        The rename is atomic, and the operation is idempotent.
        """
        source_path, target_path = (
            Step(self, entry).folder(table) for table in (source, target)
        )
        if not filesystem.exists(self.spark, target_path):
            filesystem.rename(self.spark, source_path, target_path)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders, which can be deleted once all jobs finish."""
        unused = []
        for table_name in filesystem.list_names(self.spark, self.location, "[^_]*"):
            root, active = f"{self.location}/{table_name}", set(
                self.folders(table_name)
            )
            names = filesystem.list_names(self.spark, root, "write=*")
            unused += [
                folder for name in names if (folder := f"{root}/{name}") not in active
            ]
        return unused

    def _written_folders(self, table_name: str, entries: list[Entry]) -> list[str]:
        root = f"{self.location}/{table_name}"
        existing_names = set(filesystem.list_names(self.spark, root))
        names = (
            prefix + entry.attempt for entry in entries for prefix in (_REPLACES, _ADDS)
        )
        return [f"{root}/{name}" for name in names if name in existing_names]

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            empty_rows = inline(lit(None).cast(f"array<struct<{table.columns}>>"))
            return self.spark.range(1).select(empty_rows).limit(0)
        reader = self.spark.read.schema(table.columns)
        if table.time:
            reader = reader.option("basePath", f"{self.location}/{table.name}")
        return reader.parquet(*map(filesystem.literal, folders)).drop("write")


class Step:
    """One attempt at a step. It can write each table once and record metadata in `details`."""

    def __init__(self, store: Store, entry: Entry):
        self.store = store
        self.details: dict[str, Any] = {}
        self._entry = entry

    def append(self, table: Table, rows: DataFrame) -> int:
        """Append `rows` to a table and return the number of rows written."""
        return self._write(table, rows, self.folder(table, _ADDS))

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Overwrite a table with `rows` and return the number of rows written."""
        return self._write(table, rows, self.folder(table))

    def upsert(
        self, table: Table, rows: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Upsert `rows`, replacing all stored rows with the same key, and drop the `deleted` keys.

        Uses merge-on-read: usually only changes are written, and readers take each key's latest
        version.
        """
        changes_df = rows.withColumn("is_deleted", lit(False))
        if deleted is not None:
            key_cols = dict.fromkeys(filter(None, (*table.key, table.time)))
            tombstones_df = deleted.select(*key_cols, lit(True).alias("is_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("version", lit(self._entry.number))
        partitions = self.store.pieces(table)
        to_compact = [
            month for month in partitions if len(partitions[month]) >= MAX_UPSERT_PIECES
        ]
        if not to_compact:
            self.append(table, changes_df)
        elif not table.time:
            self.replace(table, self._merged(table, changes_df, lit(True)))
        else:
            changes_df = changes_df.withColumn("listen_month", month_of(table.time))
            needs_compaction = col("listen_month").cast("string").isin(to_compact)
            compacted_df = self._merged(table, changes_df, needs_compaction)
            self.append(
                table, compacted_df.unionByName(changes_df.where(~needs_compaction))
            )
            self.details[f"{table.name}_rewritten"] = to_compact

    def written(self, table: Table) -> DataFrame:
        """Read the rows this attempt has written to a table."""
        return self.store.written_by(table, [self._entry])

    def folder(self, table: Table, kind: str = _REPLACES) -> str:
        """Return this attempt's output path for a table, defaulting to the overwrite folder."""
        return f"{self.store.location}/{table.name}/{kind}{self._entry.attempt}"

    def _merged(
        self, table: Table, changes_df: DataFrame, predicate: Column
    ) -> DataFrame:
        base_metadata = {"is_deleted": lit(False), "version": lit(0)}
        versions_df = (
            self.store.read(table).withColumns(base_metadata).unionByName(changes_df)
        )
        return _get_latest_versions(table, versions_df.where(predicate)).where(
            ~col("is_deleted")
        )

    def _write(self, table: Table, rows: DataFrame, folder: str) -> int:
        observation = Observation()
        metrics = [count("*").alias(f"{table.name}_rows")]
        if table.time:
            # Rebalance so late rows don't create one small file per task in each affected month.
            rebalanced_df = rows.withColumn("day", day_of(table.time)).hint(
                "rebalance", "day"
            )
            rows = rebalanced_df.withColumn("listen_month", month_of("day"))
        if table.time and table.key:
            months = collect_set("listen_month").cast("array<string>")
            metrics.append(months.alias(f"{table.name}_months"))
        rows = rows.observe(observation, *metrics)
        if table.time:
            rows = rows.sortWithinPartitions("listen_month", "day")
        rows.write.parquet(folder, partitionBy="listen_month" if table.time else None)
        for name, value in observation.get.items():
            self.details[name] = value if isinstance(value, int) else list(value)
        return self.details[f"{table.name}_rows"]


def filter_by_day(rows: DataFrame, table: Table, day: date) -> DataFrame:
    """Filter the rows of a month-partitioned table to a single day."""
    return rows.where(
        (col("listen_month") == day.replace(day=1)) & (day_of(table.time) == day)
    )


def _get_latest_versions(table: Table, versions_df: DataFrame) -> DataFrame:
    # A key never changes partition, so include the partition column to allow partition pruning.
    key_cols = [*table.key, "listen_month"] if table.time else table.key
    return tied_for_first(versions_df, key_cols, [desc("version")])
