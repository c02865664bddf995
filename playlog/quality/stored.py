"""Audits of the star schema, whose Parquet tables enforce no primary or foreign key constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnull,
    lag,
    lit,
    shiftright,
    when,
    zeroifnull,
)

from playlog.functions.text import normalise_name
from playlog.functions.times import day_of
from playlog.operators.joins import (
    Dimension,
    join_dimensions,
    join_aggregated,
    unpivot_counts,
    union_all,
)
from playlog.plans.merge import FACT_IDENTITY
from playlog.plans.star import Star
from playlog.schemas import FACT_LISTEN, SURROGATE_KEYS
from playlog.sources.scratch import materialize, materialize_with_aggregates
from playlog.sources.tables import read_star, read_table


def warehouse_integrity_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count violations of nine uniqueness, referential and load time checks, including zeros."""
    star = read_star(spark, location)
    users_df = star.users
    tracks_df = star.tracks
    facts_df = star.facts
    keys_df = (
        facts_df.select(lit(0).alias("table"), col("listen_sk").alias("key"))
        .union(users_df.select(lit(1), "user_sk"))
        .union(tracks_df.select(lit(2), "track_sk"))
    )
    is_future_dated = col("listened_at") > col("ingestion_ts")
    return unpivot_counts(
        "check_name",
        "violations",
        _count_duplicated_values(
            _find_duplicate_key_candidates(keys_df), "repeated_key"
        ),
        _count_duplicated_values(users_df.select("user_id"), "repeated_user_id"),
        _count_duplicated_values(tracks_df.select("track_id"), "repeated_track_id"),
        _count_unmatched(facts_df, users_df, "user"),
        _count_unmatched(facts_df, tracks_df, "track"),
        facts_df.agg(
            (count("*") - count_distinct(*FACT_IDENTITY)).alias("surplus_facts")
        ),
        facts_df.agg(count_if(is_future_dated).alias("listened_after_load")),
    )


def track_spelling_fanout(spark: SparkSession, location: str) -> DataFrame:
    """Find tracks with multiple name variants and measure how much each inflates listen counts."""
    star = read_star(spark, location)
    tracks_df = star.tracks.select("track_sk", "track_id")
    multi_variant_df = (
        tracks_df.groupBy("track_id")
        .agg(count("*").alias("spellings"))
        .where("spellings > 1")
    )
    # Materialize first so that Spark knows the table is small and can avoid shuffling the facts.
    variants_df = materialize(join_aggregated(tracks_df, multi_variant_df, "track_id"))
    counts_df = (
        join_dimensions(star.facts, Dimension(variants_df, ["track_sk"]))
        .groupBy("track_id")
        .agg(
            count("*").alias("fact_rows"),
            count_distinct("user_sk", "listened_at").alias("plays"),
        )
    )
    return (
        variants_df.select("track_id", "spellings")
        .distinct()
        .join(counts_df, "track_id", "left")
        .fillna(0)
        .withColumn("surplus_rows", col("fact_rows") - col("plays"))
    )


def late_listens_per_load(
    spark: SparkSession, location: str, grace_days: int = 1
) -> DataFrame:
    """Count late-arriving and future-dated listens per load date, with the maximum delay."""
    delay_days = datediff("load_date", "listen_date")
    return (
        read_table(spark, location, FACT_LISTEN)
        .groupBy(
            day_of("ingestion_ts").alias("load_date"),
            day_of("listened_at").alias("listen_date"),
        )
        .count()
        .groupBy("load_date")
        .agg(
            F.sum("count").alias("num_facts"),
            F.sum(when(delay_days > grace_days, col("count")).otherwise(0)).alias(
                "num_late"
            ),
            F.sum(when(delay_days < 0, col("count")).otherwise(0)).alias("num_ahead"),
            F.max(delay_days).alias("max_delay_days"),
            count("*").alias("days_touched"),
        )
    )


def lookalike_user_ids(spark: SparkSession, location: str) -> DataFrame:
    """Find user ids that differ only in case or padding and may split one user's history."""
    star = read_star(spark, location)
    users_df = star.users.withColumn("plain_id", normalise_name(col("user_id")))
    variant_count = count_distinct("user_id").alias("spellings")
    multi_variant_df = (
        users_df.groupBy("plain_id").agg(variant_count).where(col("spellings") > 1)
    )
    variants_df = materialize(join_aggregated(users_df, multi_variant_df, "plain_id"))
    matched_facts_df = join_dimensions(
        star.facts, Dimension(variants_df.select("user_sk"), ["user_sk"])
    )
    return (
        variants_df.join(matched_facts_df.groupBy("user_sk").count(), "user_sk", "left")
        .groupBy("plain_id", "user_id")
        .agg(
            count("*").alias("num_keys"),
            zeroifnull(F.sum("count")).alias("num_listens"),
            F.max("spellings").alias("spellings"),
        )
    )


def compute_table_growth(snapshots: Sequence[Star]) -> DataFrame:
    """Return each table's row count, rows added and max key per load run into a new warehouse."""
    table_stats_df = union_all(
        snapshot.read(table).agg(
            lit(run_no).alias("run_no"),
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            zeroifnull(F.max(key)).alias("max_key"),
        )
        for run_no, snapshot in enumerate(snapshots, 1)
        for table, key in SURROGATE_KEYS.items()
    )
    previous_count = lag("row_count", 1, 0).over(
        Window.partitionBy("table_name").orderBy("run_no")
    )
    rows_added = (col("row_count") - previous_count).alias("rows_added")
    return table_stats_df.select(
        "run_no", "table_name", "row_count", rows_added, "max_key"
    )


def _find_duplicate_key_candidates(keys_df: DataFrame) -> DataFrame:
    """Return keys in 64-value buckets that contain a duplicate. Dense keys shuffle as bitmaps."""
    bucketed_df = keys_df.withColumn("run", shiftright("key", 6))
    distinct_count = bit_count(bit_or(expr("shiftleft(1L, int(key & 63))")))
    buckets_df = bucketed_df.groupBy("table", "run").agg(
        (count("*") > distinct_count).alias("has_repeat")
    )
    candidate_buckets_df, metrics = materialize_with_aggregates(
        buckets_df.where("has_repeat"), runs=count("*")
    )
    if not metrics["runs"]:
        return keys_df.limit(0)
    return join_dimensions(
        bucketed_df, Dimension(candidate_buckets_df, ["table", "run"])
    )


def _count_duplicated_values(df: DataFrame, check_name: str) -> DataFrame:
    counts_df = df.groupBy(*df.columns).count()
    return counts_df.agg(count_if(col("count") > 1).alias(check_name))


def _count_unmatched(
    facts_df: DataFrame, dimension_df: DataFrame, entity: str
) -> DataFrame:
    join_key = f"{entity}_sk"
    dimension_keys_df = dimension_df.select(join_key, lit(True).alias("known"))
    orphan_count = zeroifnull(F.sum(when(isnull("known"), col("count"))))
    return (
        facts_df.groupBy(join_key)
        .count()
        .join(dimension_keys_df, join_key, "full")
        .agg(
            orphan_count.alias(f"fact_without_{entity}"),
            count_if(isnull("count")).alias(f"{entity}_without_facts"),
        )
    )
