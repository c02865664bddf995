"""Streaming jobs that load, validate, deduplicate and tag incoming listens."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from playlog.ingest.loader import load_folder
from playlog.operators.sizing import repartition_if_small
from playlog.plans import merge, staging
from playlog.plans.validation import (
    select_accepted,
    clear_accepted_text,
    select_rejected,
    validate_lines,
)
from playlog.schemas import (
    LISTEN_SCHEMA,
    LISTEN_LINES,
    PARSED_LISTENS,
    REJECTED_LINES,
    STG_LISTENS,
    Table,
)
from playlog.session import run_concurrently
from playlog.sources.scratch import materialize, create_scratch_folder, short_lived
from playlog.sources.store import Step, Store
from playlog.sources.tables import read_star, stream_table
from playlog.sources.warehouse import Warehouse
from playlog.streaming.runner import append_new_listens, run_batches, run_in_steps

DISTINCT_LISTENS = Table("distinct_listens", LISTEN_SCHEMA).by_month()
TAGGED_LISTENS = Table(
    "tagged_listens",
    "user_id string, track_id string, listened_at timestamp_ntz, user_sk bigint, track_sk bigint, "
    "status string",
)


def watch_folder(
    folder: str,
    warehouse: Warehouse,
    every: str | None = None,
    skip: Collection[str] = (),
) -> None:
    """Load each new `.json` file under `folder` once. Files must be complete when they appear.

    Spark's file source ignores paths with a component named `_*` or `.*`, so a rate stream is used
    only as a trigger. Each micro-batch calls `load_folder`, which tracks loaded files in the
    warehouse journal. In-progress uploads can be staged in a folder listed in `skip`.
    """
    spark = warehouse.spark
    rate_reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )

    def load_new_files(*_: object) -> None:
        load_folder(folder, warehouse, skip=skip)

    with short_lived():
        run_batches(
            rate_reader.load(), create_scratch_folder(spark), load_new_files, every
        )


def stream_validate_lines(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Route incoming lines to the listens or quarantine table; count them by file and outcome."""
    store = Store(spark, output)

    def validate_batch(batch_df: DataFrame, step: Step) -> None:
        validated_df = validate_lines(
            repartition_if_small(batch_df, "file_path", "line_no")
        )
        lines_df = materialize(clear_accepted_text(validated_df))
        run_concurrently(
            spark,
            lambda: step.append(PARSED_LISTENS, select_accepted(lines_df)),
            lambda: step.append(REJECTED_LINES, select_rejected(lines_df)),
        )

    run_in_steps(
        stream_table(spark, location, LISTEN_LINES),
        store,
        "validate",
        validate_batch,
        every,
    )
    return (
        store.read(PARSED_LISTENS)
        .select("file_path", lit("accepted").alias("outcome"))
        .union(store.read(REJECTED_LINES).select("file_path", "reason"))
        .groupBy("file_path", "outcome")
        .agg(count("*").alias("num_lines"))
    )


def stream_dedup_listens(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate and append complete staged listens, however late the duplicates arrive."""
    store = Store(spark, output)

    def deduplicate_batch(batch_df: DataFrame, step: Step) -> None:
        append_new_listens(batch_df, step, DISTINCT_LISTENS)

    listens_df = staging.filter_complete(stream_table(spark, location, STG_LISTENS))
    run_in_steps(listens_df, store, "dedup", deduplicate_batch, every)
    return store.read(DISTINCT_LISTENS).drop("listen_month")


def stream_resolve_keys(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Look up surrogate keys and flag incoming listens that already exist or have unknown IDs."""
    store = Store(spark, output)
    star = read_star(spark, location)

    def tag_batch(batch_df: DataFrame, step: Step) -> None:
        step.append(TAGGED_LISTENS, merge.with_status(batch_df, star))

    listens_df = staging.filter_complete(stream_table(spark, location, STG_LISTENS))
    run_in_steps(
        listens_df.select("user_id", "track_id", "listened_at"),
        store,
        "resolve",
        tag_batch,
        every,
    )
    return store.read(TAGGED_LISTENS)
