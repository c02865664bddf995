"""A resumable, multi-stage load of one delivery into the warehouse.

    schema      create missing tables and record the load's input files
    parse       validate lines, replace null tokens    -> parsed_lines, rejected_lines
    load        move the parsed rows without copying   -> stg_listens
    dedup       drop duplicate and incomplete rows     -> stg_listens_dedup
    dimensions  insert new users and tracks            -> dim_user, dim_track
    facts       insert new listens                     -> fact_listen
    report      count rows per file and stage          -> load_log

Each stage reads the persisted output of the previous stage and is committed to the journal once
its own output is complete. A rerun skips committed stages and runs the rest, so a load resumed
from any point produces the same rows and keys as an uninterrupted run.
"""

import hashlib
import logging
from collections.abc import Callable
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from playlog.functions.times import utc_now
from playlog.operators.joins import union_all
from playlog.operators.keys import assign_keys
from playlog.operators.pruning import filter_new_listens
from playlog.operators.sizing import broadcast_if_small
from playlog.plans import merge, staging
from playlog.plans.validation import is_accepted, clear_accepted_text, validate_lines
from playlog.schemas import (
    DIM_TRACK,
    DIM_USER,
    FACT_LISTEN,
    LISTEN_SCHEMA,
    LOAD_LOG,
    REJECTED_LINES,
    STG_LISTENS,
    STG_LISTENS_DEDUP,
    SURROGATE_KEYS,
    Table,
)
from playlog.session import run_concurrently
from playlog.sources import filesystem
from playlog.sources.csv_files import read_listens_csv
from playlog.sources.filesystem import FileInfo, TemporaryFolder
from playlog.sources.lines import LandedFile, file_names, number_lines, read_lines
from playlog.sources.store import Step
from playlog.sources.warehouse import REMOVAL, Warehouse

log = logging.getLogger(__name__)

PARSED_LINES = Table("parsed_lines", LISTEN_SCHEMA)


class Load:
    """Runs the stages downstream of staging. Input listens must have a `file_no` column."""

    spans_files = False

    def __init__(self, warehouse: Warehouse, load_id: str, retries: int = 1):
        self.warehouse = warehouse
        self.load_id = load_id
        self.retries = retries

    def has_finished(self, stage: str) -> bool:
        """Check whether a stage has been committed to the journal."""
        return self.warehouse.find(f"{self.load_id}-{stage}") is not None

    def run_stage(
        self, stage: str, stage_fn: Callable[..., object], *inputs: DataFrame
    ) -> None:
        """Call `stage_fn(step, *inputs)` with retries and commit the stage, unless already done."""
        if self.has_finished(stage):
            log.info("load %s: stage %s is already done", self.load_id, stage)
            return
        for retries_left in range(self.retries, -1, -1):
            try:
                with self.warehouse.step(f"{self.load_id}-{stage}") as step:
                    stage_fn(step, *inputs)
            except Exception:
                if not retries_left:
                    raise
                log.exception(
                    "load %s: stage %s failed and is tried again", self.load_id, stage
                )
            else:
                log.info("load %s: stage %s is done", self.load_id, stage)
                return

    def rows(self, table: Table) -> DataFrame:
        """Return the rows this load wrote to a table, with their source `file_no`."""
        entries = [
            e
            for e in self.warehouse.entries
            if e.step.rpartition("-")[0] == self.load_id
        ]
        return self.warehouse.written_by(table.plus("file_no int"), entries)

    def merge(self, staged: DataFrame) -> None:
        """Run the dedup, dimensions and facts stages."""
        self.run_stage("dedup", self.deduplicate, staged)
        listens = self.rows(STG_LISTENS_DEDUP)
        self.run_stage("dimensions", self.add_dimensions, listens)
        self.run_stage("facts", self.add_facts, listens)

    def deduplicate(self, step: Step, staged: DataFrame) -> None:
        """Overwrite stg_listens_dedup with the deduplicated staged rows."""
        step.replace(STG_LISTENS_DEDUP, staging.deduplicate(staged))

    def add_dimensions(self, step: Step, listens: DataFrame) -> None:
        """Append to both dimensions atomically, in a single step."""
        run_concurrently(
            self.warehouse.spark,
            lambda: self.add_users(step, listens),
            lambda: self.add_tracks(step, listens),
        )

    def add_users(self, step: Step, listens: DataFrame) -> None:
        """Append new users to dim_user."""
        users = merge.find_new_users(listens, self.warehouse.read(DIM_USER))
        keyed = self._with_next_keys(
            step, DIM_USER, users, merge.USER_ORDER, users.columns
        )
        step.append(DIM_USER, keyed.withColumn("created_at", utc_now()))

    def add_tracks(self, step: Step, listens: DataFrame) -> None:
        """Append new tracks to dim_track."""
        tracks = merge.find_new_tracks(listens, self.warehouse.read(DIM_TRACK))
        if self.spans_files:
            tracks = merge.keep_first_file_rows(tracks, ["track_id"])
        keyed = self._with_next_keys(
            step, DIM_TRACK, tracks, merge.TRACK_ORDER, tracks.columns
        )
        step.append(DIM_TRACK, keyed.withColumn("created_at", utc_now()))

    def add_facts(self, step: Step, listens: DataFrame) -> None:
        """Append new listens to fact_listen."""
        users, tracks, facts = map(
            self.warehouse.read, (DIM_USER, DIM_TRACK, FACT_LISTEN)
        )
        new_facts = merge.build_facts(listens, users, tracks).select(*merge.FACT_ORDER)
        if self.spans_files:
            new_facts = merge.keep_first_file_rows(new_facts, merge.FACT_IDENTITY)
        if not self.warehouse.is_blank(FACT_LISTEN):
            new_facts = filter_new_listens(new_facts, facts, merge.FACT_IDENTITY)
        columns = [*merge.FACT_IDENTITY, "file_no"]
        keyed = self._with_next_keys(
            step, FACT_LISTEN, new_facts, merge.FACT_ORDER, columns
        )
        step.append(FACT_LISTEN, keyed.withColumn("ingestion_ts", utc_now()))

    def _with_next_keys(
        self,
        step: Step,
        table: Table,
        df: DataFrame,
        order: tuple[str, ...],
        cols: list[str],
    ) -> DataFrame:
        keyed = assign_keys(
            df, order, SURROGATE_KEYS[table], self.warehouse.last_key(table), cols
        )
        self.warehouse.record_last_key(step, table, keyed.last_key)
        return keyed.rows


class FileLoad(Load):
    """Runs all stages for a batch of JSON files, with the same result as loading them in order."""

    kind = "files"

    def __init__(
        self,
        warehouse: Warehouse,
        files: list[LandedFile],
        retries: int = 1,
        load_id: str | None = None,
    ):
        # After a rollback the same files get a new load id, so every stage runs again.
        load_key = "".join(file.fingerprint for file in files) + str(
            warehouse.find(REMOVAL) or ""
        )
        digest = hashlib.sha256(load_key.encode()).hexdigest()[:20]
        super().__init__(warehouse, load_id or f"{self.kind}-{digest}", retries)
        self.files = files
        self.spans_files = len(files) > 1

    def run(self) -> None:
        """Run the stages that have not been committed yet."""
        self.warehouse.create_tables()
        self.run_stage("schema", self._begin)
        self.run_stage("parse", self._parse)
        self.run_stage("load", self._stage)
        self.merge(self.rows(STG_LISTENS))
        self.run_stage("report", self._report)

    @cached_property
    def file_names(self) -> DataFrame:
        """Lookup table from `file_no` to `file_path` for this load."""
        return file_names(self.warehouse.spark, self.files)

    def add_facts(self, step: Step, listens: DataFrame) -> None:
        """Append new listens to fact_listen and record the completion time for rollbacks."""
        super().add_facts(step, listens)
        step.details["loaded_by"] = (
            datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
        )

    def _begin(self, step: Step) -> None:
        step.details["files"] = self.files

    def _parse(self, step: Step) -> None:
        """Write all lines once, partitioned by validity, then move the valid partition."""
        spark = self.warehouse.spark
        lines = clear_accepted_text(validate_lines(read_lines(spark, self.files)))
        lines = staging.replace_null_tokens(lines).withColumn("is_good", is_accepted())
        with TemporaryFolder(
            spark, f"{self.warehouse.location}/_drafts"
        ) as temp_folder:
            folder = f"{temp_folder.path}/lines"
            lines.write.partitionBy("is_good").parquet(folder)
            lines = spark.read.schema(lines.schema).parquet(filesystem.literal(folder))
            self._set_aside(step, number_lines(lines.where(~col("is_good")), lines))
            filesystem.make_folder(spark, f"{folder}/is_good=true")
            filesystem.rename(
                spark, f"{folder}/is_good=true", step.folder(PARSED_LINES)
            )

    def _set_aside(self, step: Step, rejected: DataFrame) -> None:
        with_paths = rejected.join(broadcast_if_small(self.file_names), "file_no")
        with_paths = with_paths.select(
            "file_path", "line_no", "reason", "line_text", "file_no"
        )
        if num_skipped := step.append(REJECTED_LINES, with_paths):
            log.warning(
                "load %s: skipped %d lines, see rejected_lines",
                self.load_id,
                num_skipped,
            )

    def _stage(self, _: Step) -> None:
        parse_entry = self.warehouse.find(f"{self.load_id}-parse")
        self.warehouse.hand_over(parse_entry, PARSED_LINES, STG_LISTENS)

    def _report(self, step: Step) -> None:
        tables = {
            "num_written": STG_LISTENS,
            "num_skipped": REJECTED_LINES,
            "num_staged": STG_LISTENS_DEDUP,
            "new_users": DIM_USER,
            "new_tracks": DIM_TRACK,
            "new_facts": FACT_LISTEN,
        }
        tags = list(tables)
        tagged = (
            self.rows(tables[tag]).select("file_no", lit(tag).alias("tag"))
            for tag in tags
        )
        counts = (
            union_all(tagged)
            .groupBy("file_no")
            .agg(*(count_if(col("tag") == tag).alias(tag) for tag in tags))
        )
        num_lines = (col("num_written") + col("num_skipped")).alias("num_lines")
        file_counts = self.file_names.join(counts, "file_no", "left").fillna(0)
        log_rows = file_counts.select("file_path", num_lines, *tags, "file_no")
        step.append(LOAD_LOG, log_rows.hint("rebalance"))


class CsvLoad(FileLoad):
    """A `FileLoad` for CSV files of flat listens; each record counts as one line."""

    kind = "csv"

    def read_into(self, step: Step, table: Table) -> int:
        """Overwrite a table with the files' valid rows and return the number written.

        Malformed records are quarantined.
        """
        listens, malformed = read_listens_csv(self.warehouse.spark, self.files)
        return run_concurrently(
            self.warehouse.spark,
            lambda: step.replace(table, staging.replace_null_tokens(listens)),
            lambda: self._set_aside(step, malformed),
        )[0]

    def _parse(self, step: Step) -> None:
        self.read_into(step, PARSED_LINES)


def get_parsed_loads(warehouse: Warehouse, retries: int = 1) -> list[FileLoad]:
    """Return the file loads that finished parsing and have not been rolled back, oldest first."""
    load_classes, loads, loaded_at = (
        {cls.kind: cls for cls in (FileLoad, CsvLoad)},
        {},
        {},
    )
    for entry in warehouse.entries:
        load_id, _, stage = entry.step.rpartition("-")
        if stage == "parse" and (
            load_class := load_classes.get(load_id.partition("-")[0])
        ):
            listing = warehouse.details(warehouse.find(f"{load_id}-schema"))["files"]
            files = [
                LandedFile(name, tuple(map(FileInfo._make, parts)))
                for name, parts in listing
            ]
            loads[load_id] = load_class(warehouse, files, retries, load_id)
        elif stage == "facts" and load_id in loads:
            loaded_at[load_id] = warehouse.details(entry).get("loaded_by", "")
        elif entry.step == REMOVAL and (
            cutoff := warehouse.details(entry).get("undoes_since")
        ):
            loads = {
                name: load for name, load in loads.items() if loaded_at[name] < cutoff
            }
    return list(loads.values())
