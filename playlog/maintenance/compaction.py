"""Deduplicate the fact table to one row per play."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, min_by

from playlog.operators.joins import Dimension, join_dimensions
from playlog.schemas import FACT_LISTEN
from playlog.sources.scratch import materialize
from playlog.sources.store import Store
from playlog.sources.tables import read_star

FACT_PLAY = FACT_LISTEN.plus("copies bigint")._replace(name="fact_play")


def compact_fact_table(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write fact_play by deduplicating listens on user, timestamp and canonical track.

    Each play keeps the row with the smallest listen_sk, and `copies` counts the rows merged into
    it. fact_listen is not modified.
    """
    star = read_star(spark, location)
    # Materialize first so Spark knows this table is small and can avoid shuffling the facts.
    track_aliases = materialize(star.track_keys().where("track_sk != track_key"))
    plays = (
        join_dimensions(star.facts, Dimension(track_aliases, ["track_sk"], "left"))
        .groupBy(
            "user_sk", "listened_at", coalesce("track_key", "track_sk").alias("track")
        )
        .agg(
            F.min("listen_sk").alias("listen_sk"),
            min_by("track_sk", "listen_sk").alias("track_sk"),
            min_by("ingestion_ts", "listen_sk").alias("ingestion_ts"),
            count("*").alias("copies"),
        )
        .drop("track")
    )
    return Store(spark, output).replace(FACT_PLAY, plays).drop("listen_month")
