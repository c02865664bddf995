"""Data exports for downstream consumers.

Each export is published at `<output>/<export name>`, replacing the previous version.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if

from playlog.functions.times import day_of, month_of
from playlog.plans.validation import is_accepted, validate_lines
from playlog.schemas import LISTEN_SCHEMA, LISTEN_COLUMNS, STG_LISTENS, Table
from playlog.sources import filesystem, landing
from playlog.sources.csv_files import read_written_csv, write_listens_csv
from playlog.sources.lines import read_lines
from playlog.sources.publishing import publish
from playlog.sources.scratch import create_scratch_folder
from playlog.sources.tables import read_star, read_table

log = logging.getLogger(__name__)

LISTENS_CSV = "listens_csv"
LISTENING_HISTORY = Table(
    "listening_history", f"listen_sk bigint, {LISTEN_SCHEMA}"
).by_month()


def export_listens_csv(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Export the staged listens as CSV with a header in each file, and read the result back."""
    write = partial(write_listens_csv, read_table(spark, location, STG_LISTENS))
    folder = publish(spark, output or create_scratch_folder(spark), LISTENS_CSV, write)
    return read_written_csv(spark, folder)


def json_file_to_csv(
    spark: SparkSession, json_path: str, csv_folder: str
) -> dict[str, int]:
    """Write a JSON file's valid listens to a new CSV folder; return written and skipped counts."""
    observation = Observation()
    lines = validate_lines(
        read_lines(spark, [landing.find_file(spark, json_path)])
    ).observe(
        observation,
        count_if(is_accepted()).alias("written"),
        count("reason").alias("skipped"),
    )
    write_listens_csv(lines.where(is_accepted()), csv_folder)
    log.info("wrote %(written)d listens and skipped %(skipped)d lines", observation.get)
    return observation.get


def export_history_by_month(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Export denormalized listens as Parquet partitioned by month; return monthly statistics."""
    listens = read_star(spark, location).named_listens(
        "track_id", "track_name", "artist_name"
    )
    # Rebalance by day so each month partition gets a few large files instead of one per task.
    by_day = listens.withColumn("day", day_of("listened_at")).hint("rebalance", "day")
    history = by_day.select(
        "listen_sk", *LISTEN_COLUMNS, month_of("day").alias("listen_month")
    )
    write = history.write.partitionBy("listen_month").parquet
    folder = publish(
        spark, output or create_scratch_folder(spark), LISTENING_HISTORY.name, write
    )
    exported = spark.read.schema(LISTENING_HISTORY.columns).parquet(
        filesystem.literal(folder)
    )
    return exported.groupBy("listen_month").agg(
        count("*").alias("num_rows"),
        count_distinct("user_id").alias("num_users"),
        count_distinct("track_id").alias("num_tracks"),
        F.min("listened_at").alias("first_listened_at"),
        F.max("listened_at").alias("last_listened_at"),
    )
