"""Warehouse storage for the star schema, staging tables and load logs."""

from collections.abc import Callable
from copy import copy
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index

from playlog.functions.times import month_of
from playlog.schemas import FACT_LISTEN, SURROGATE_KEYS, WAREHOUSE_TABLES, Table
from playlog.sources import filesystem
from playlog.sources.journal import Entry
from playlog.sources.store import Step, Store, filter_by_day

# Step name used for all deletes from the star schema.
REMOVAL = "remove"

# Adds a boolean `goes` column that is true for the rows to delete.
RowMarker = Callable[[DataFrame], DataFrame]

# Sentinel write ID for an adopted external table, which has no write folder.
_ADOPTED = "adopted"


def read_plain_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read `<folder>/<name>.parquet`, adding `listen_month` to facts to match the warehouse."""
    path = filesystem.literal(f"{folder}/{table.name}.parquet")
    df = spark.read.schema(table.columns).parquet(path)
    return df.withColumn("listen_month", month_of(table.time)) if table.time else df


class Warehouse(Store):
    """A store that tracks surrogate keys and can extend external tables."""

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Open a warehouse, raising if it is missing so a mistyped path is not read as empty."""
        if not cls.exists(spark, location):
            raise FileNotFoundError(f"there is no warehouse at {location}")
        return cls(spark, location)

    def create_tables(self) -> None:
        """Create any missing tables, leaving existing ones unchanged."""
        if not self.find("create"):
            with self.step("create"):
                for table in WAREHOUSE_TABLES:
                    filesystem.make_folder(self.spark, f"{self.location}/{table.name}")

    def adopt(self, source_path: str) -> "Warehouse":
        """Register external Parquet dimension and fact tables as the warehouse's initial data.

        The tables are read in place and are never copied or modified.
        """
        source_path = filesystem.qualify_path(self.spark, source_path)
        if self._adopted != source_path:
            warehouse_path = filesystem.qualify_path(self.spark, self.location)
            if source_path == warehouse_path or Store.exists(self.spark, source_path):
                raise ValueError(
                    f"only another folder of plain tables can be adopted: {source_path}"
                )
            if self._adopted or any(
                self.folders(table.name) for table in SURROGATE_KEYS
            ):
                raise ValueError(
                    f"{self.location} already has rows and cannot adopt {source_path}"
                )
            with self.step("adopt") as step:
                step.details["tables"] = source_path
            self._adopted = source_path
        return self

    def read(self, table: Table) -> DataFrame:
        """Read a table's current rows, including adopted rows."""
        if not self._continues(table):
            return super().read(table)
        return (
            super()
            .read(table)
            .unionByName(read_plain_table(self.spark, self._adopted, table))
        )

    def read_day(self, table: Table, day: date) -> DataFrame:
        """Read one day's current rows, including adopted rows."""
        df = super().read_day(table, day)
        if not self._continues(table):
            return df
        adopted_df = read_plain_table(self.spark, self._adopted, table)
        return df.unionByName(filter_by_day(adopted_df, table, day))

    def folders(self, table: str) -> list[str]:
        """List a table's active folders, oldest first."""
        removed_ids = self._removed_pieces(table, self.entries)
        return [
            path
            for path in super().folders(table)
            if _parse_write_id(path) not in removed_ids
        ]

    def remove(
        self, step: Step, table: Table, mark_rows: RowMarker, aside: Table | None = None
    ) -> None:
        """Delete the marked rows in a `REMOVAL` step, appending them to `aside` if given.

        Uses copy-on-write: affected folders are dropped from the table and their remaining rows
        are rewritten.
        """
        folders, should_delete = self.folders(table.name), col("goes").eqNullSafe(True)
        deletes_df = mark_rows(
            self._by_piece(table, folders, self._continues(table))
        ).where(should_delete)
        affected_ids = [
            write_id for (write_id,) in deletes_df.select("piece").distinct().collect()
        ]
        if not affected_ids:
            return
        folders = [
            folder for folder in folders if _parse_write_id(folder) in affected_ids
        ]
        marked_df = mark_rows(
            self._by_piece(table, folders, _ADOPTED in affected_ids).drop("piece")
        )
        step.append(table, marked_df.where(~should_delete).drop("goes"))
        if aside:
            step.append(aside, marked_df.where(should_delete).drop("goes"))
        step.details[f"{table.name}_removed"] = affected_ids
        self.record_last_key(step, table, self.last_key(table))

    def move_unused_folders(self) -> str | None:
        """Archive any `unused_folders` beside the warehouse; return the archive path or None."""
        archive_path = f"{filesystem.qualify_path(self.spark, self.location)}.retired"
        unused = self.unused_folders()
        for folder in unused:
            filesystem.rename(
                self.spark, folder, archive_path + folder.removeprefix(self.location)
            )
        return archive_path if unused else None

    def facts_added_by(self, entries: list[Entry]) -> DataFrame:
        """Read the facts loaded or adopted by the given consecutive steps.

        Incremental consumers cannot process deletes and must be rebuilt after one.
        """
        if self._removed_pieces(FACT_LISTEN.name, entries):
            if entries[0].number > 1:
                raise RuntimeError(
                    f"rows were removed from {self.location}; use a new output"
                )
            snapshot = copy(self)
            snapshot.entries = entries
            return snapshot.read(FACT_LISTEN)
        facts_df = self.written_by(
            FACT_LISTEN, [e for e in entries if e.step != "consolidate"]
        )
        if self.find("adopt") in entries:
            facts_df = facts_df.unionByName(
                read_plain_table(self.spark, self._adopted, FACT_LISTEN)
            )
        return facts_df

    def consolidate(self) -> None:
        """Compact each table that spans multiple write folders into one, preserving its rows."""
        with self.step("consolidate") as step:
            for table in WAREHOUSE_TABLES:
                if len(self.folders(table.name)) > 1:
                    step.replace(table, super().read(table))
                    if table in SURROGATE_KEYS:
                        self.record_last_key(step, table, self.last_key(table))

    def is_blank(self, table: Table) -> bool:
        """Return whether a table is known to be empty without scanning it."""
        return not self._adopted and not self.folders(table.name)

    def last_key(self, table: Table) -> int:
        """Return a table's maximum surrogate key, or 0 if it is empty.

        Loads record this value in the journal, so only adopted tables need a scan.
        """
        if folders := self.folders(table.name):
            latest = next(
                entry for entry in self.entries if folders[-1].endswith(entry.attempt)
            )
            return self.details(latest)[f"last_{SURROGATE_KEYS[table]}"]
        if not self._adopted:
            return 0
        return self.read(table).agg(F.max(SURROGATE_KEYS[table])).first()[0] or 0

    @staticmethod
    def record_last_key(step: Step, table: Table, max_key: int) -> None:
        """Record a table's maximum surrogate key. Every step that adds rows must call this."""
        step.details[f"last_{SURROGATE_KEYS[table]}"] = max_key

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name."""
        for table in WAREHOUSE_TABLES:
            self.read(table).createOrReplaceTempView(table.name)

    def _continues(self, table: Table) -> bool:
        if not self._adopted or table not in SURROGATE_KEYS:
            return False
        return _ADOPTED not in self._removed_pieces(table.name, self.entries)

    def _removed_pieces(self, table: str, entries: list[Entry]) -> set[str]:
        removals = (self.details(entry) for entry in entries if entry.step == REMOVAL)
        return {
            write_id
            for details in removals
            for write_id in details.get(f"{table}_removed", ())
        }

    def _by_piece(
        self, table: Table, folders: list[str], include_adopted: bool
    ) -> DataFrame:
        suffix = (
            substring_index("_metadata.file_path", "/write=", -1)
            if folders
            else lit("")
        )
        df = self._scan(table, folders).withColumn(
            "piece", substring_index(suffix, "/", 1)
        )
        if not include_adopted:
            return df
        adopted_df = read_plain_table(self.spark, self._adopted, table)
        return df.unionByName(adopted_df.withColumn("piece", lit(_ADOPTED)))

    @cached_property
    def _adopted(self) -> str | None:
        entry = self.find("adopt")
        return self.details(entry)["tables"] if entry else None


def _parse_write_id(folder: str) -> str:
    return folder.rpartition("/write=")[2]
