"""Delete rows from the star schema for load rollbacks and user erasure.

Plain tables at `location` are never modified; the result is written to a warehouse at `output`.
To update a warehouse in place, pass its path as both. Surrogate keys are never reused.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from playlog.functions.times import timestamp_ntz_literal
from playlog.ingest.loader import continue_from, load_files
from playlog.operators.joins import Dimension, join_dimensions, union_all
from playlog.operators.sizing import broadcast_if_small
from playlog.schemas import DIM_TRACK, DIM_USER, FACT_LISTEN, SURROGATE_KEYS, Table
from playlog.sources.scratch import materialize
from playlog.sources.warehouse import REMOVAL, RowMarker, Warehouse

log = logging.getLogger(__name__)

LOADED_AT_COLUMNS = {
    DIM_USER: "created_at",
    DIM_TRACK: "created_at",
    FACT_LISTEN: "ingestion_ts",
}
ROLLED_BACK_TABLES = {
    table: table._replace(name=f"rolled_back_{table.name}")
    for table in LOADED_AT_COLUMNS
}


def rollback_loads(
    spark: SparkSession,
    location: str,
    since: datetime = datetime(2019, 3, 25),
    output: str | None = None,
) -> DataFrame:
    """Delete and archive rows loaded at or after `since`, and list the deleted rows.

    Dimension rows referenced by a remaining fact are retained, as are rows with a null load time.
    Deleted rows are archived in full to `rolled_back_<table>` in the same step, and the files of
    the rolled-back loads can be ingested again. Only the affected parts of a table are rewritten.
    """
    warehouse = _recover_warehouse(spark, location, output)

    def in_rollback_range(table: Table) -> Column:
        return (
            col(LOADED_AT_COLUMNS[table]) >= timestamp_ntz_literal(since)
        ).eqNullSafe(True)

    retained_facts = warehouse.read(FACT_LISTEN).where(~in_rollback_range(FACT_LISTEN))
    with warehouse.step(REMOVAL) as step:
        markers = {
            FACT_LISTEN: lambda df: df.withColumn(
                "goes", in_rollback_range(FACT_LISTEN)
            )
        }
        for table in (DIM_USER, DIM_TRACK):
            key = SURROGATE_KEYS[table]
            candidates = materialize(
                warehouse.read(table).where(in_rollback_range(table)).select(key)
            )
            referenced = (
                join_dimensions(retained_facts, Dimension(candidates, [key]))
                .select(key)
                .distinct()
            )
            markers[table] = _mark_by_keys(
                materialize(candidates.join(referenced, key, "left_anti"))
            )
        for table, marker in markers.items():
            warehouse.remove(step, table, marker, aside=ROLLED_BACK_TABLES[table])
        step.details["undoes_since"] = since.isoformat()

    return union_all(
        step.written(ROLLED_BACK_TABLES[table]).select(
            lit(table.name).alias("table_name"),
            col(SURROGATE_KEYS[table]).alias("row_key"),
            col(loaded_at_col).alias("loaded_at"),
        )
        for table, loaded_at_col in LOADED_AT_COLUMNS.items()
    )


def erase_dormant_users(
    spark: SparkSession,
    location: str,
    silent_since: datetime = datetime(2019, 1, 1),
    output: str | None = None,
) -> DataFrame:
    """Erase each user ID with no listens at or after `silent_since`, with all its keys and facts.

    Returns each `user_sk` with its fact counts before and after, read from the stored tables.
    Unreferenced folders, which hold the only copies of the erased rows, are moved out of the
    warehouse to `<warehouse>.retired`. The owner is responsible for purging that folder, as well
    as the current staging tables, the quarantine and any rows archived by a rollback.
    """
    warehouse = _recover_warehouse(spark, location, output)
    is_recent = F.max(col("listened_at") >= timestamp_ntz_literal(silent_since)).alias(
        "is_recent"
    )
    activity = warehouse.read(FACT_LISTEN).groupBy("user_sk").agg(count("*"), is_recent)
    activity = activity.toDF("user_sk", "facts_before", "is_recent")
    users = warehouse.read(DIM_USER).select("user_sk", "user_id")
    counts_before = materialize(
        users.select("user_sk").join(activity, "user_sk", "left")
    )

    with warehouse.step(REMOVAL) as step:
        active = users.join(
            broadcast_if_small(counts_before.where("is_recent")), "user_sk"
        )
        dormant = users.join(
            active.select("user_id").distinct(), "user_id", "left_anti"
        )
        marker = _mark_by_keys(materialize(dormant.select("user_sk")))
        for table in (DIM_USER, FACT_LISTEN):
            warehouse.remove(step, table, marker)
    if retired_path := warehouse.move_unused_folders():
        log.warning("to complete the erasure, destroy %s", retired_path)

    retained_users = warehouse.read(DIM_USER).select(
        "user_sk", lit(False).alias("erased")
    )
    counts_after = (
        warehouse.read(FACT_LISTEN)
        .groupBy("user_sk")
        .agg(count("*").alias("facts_after"))
    )
    return (
        counts_before.join(retained_users, "user_sk", "left")
        .join(counts_after, "user_sk", "left")
        .fillna({"erased": True, "facts_before": 0, "facts_after": 0})
        .select("user_sk", "erased", "facts_before", "facts_after")
    )


def _recover_warehouse(
    spark: SparkSession, location: str, output: str | None
) -> Warehouse:
    """Open the warehouse and finish interrupted loads, which depend on rows they already added."""
    warehouse = continue_from(spark, location, output)
    load_files([], warehouse)
    return warehouse


def _mark_by_keys(keys: DataFrame) -> RowMarker:
    """Return a deletion marker for rows matching `keys`, which must be materialized and unique."""
    delete_flags = Dimension(keys.withColumn("goes", lit(True)), keys.columns, "left")
    return lambda df: join_dimensions(df, delete_flags)
