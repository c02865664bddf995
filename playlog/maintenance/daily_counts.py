"""Incrementally maintain listen counts per user and day without reprocessing earlier loads."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_diff, when

from playlog.functions.times import day_of, timestamp_ntz_literal, start_of_day
from playlog.operators.pruning import collect_distinct_days, filter_by_days
from playlog.plans.star import Star
from playlog.schemas import Table
from playlog.sources.scratch import materialize_with_aggregates
from playlog.sources.store import Store
from playlog.sources.tables import read_star
from playlog.sources.warehouse import Warehouse

DAILY_USER_COUNTS = Table(
    "daily_user_counts",
    "user_id string, listen_date date, num_listens bigint, first_loaded_at timestamp_ntz, "
    "last_loaded_at timestamp_ntz",
    key=("user_id", "listen_date"),
).by_month("listen_date")


def refresh_daily_user_counts(
    spark: SparkSession,
    location: str,
    since: date = date(2019, 3, 1),
    output: str | None = None,
) -> DataFrame:
    """Refresh the counts and report each row's `merge_action` for loads on or after `since`.

    If the table does not exist, it is first backfilled from the loads before that date.
    """
    store = Store(spark, output)
    merge_loads(
        location, store, datetime.combine(since, time()) - timedelta(microseconds=1)
    )
    merge_loads(location, store)
    action = (
        when(col("first_loaded_at") >= start_of_day(since), "inserted")
        .when(col("last_loaded_at") >= start_of_day(since), "updated")
        .otherwise("unchanged")
    )
    counts = store.read(DAILY_USER_COUNTS)
    return counts.select(
        "user_id", "listen_date", "num_listens", action.alias("merge_action")
    )


def merge_loads(location: str, store: Store, cutoff: datetime = datetime.max) -> None:
    """Upsert counts for facts at `location` loaded since the last merge, up to `cutoff` inclusive.

    Each merge commits its watermark in the same step as its rows, so nothing is double-counted.
    Facts with a null load time are included in the first merge. For a warehouse, only the folders
    of new loads are read; a plain table is scanned once.
    """
    loaded_at = col("ingestion_ts")
    last_merge = store.find("merge")
    is_pending = loaded_at <= timestamp_ntz_literal(cutoff)
    watermark = datetime.min
    merged_steps = 0
    if last_merge:
        watermark = datetime.fromisoformat(store.details(last_merge)["through"])
        merged_steps = store.details(last_merge)["steps"]
        if cutoff <= watermark:
            return
        is_pending &= loaded_at > timestamp_ntz_literal(watermark)
    else:
        is_pending |= loaded_at.isNull()

    star, total_steps = _read_facts_after_step(store.spark, location, merged_steps)
    with store.step("merge") as step:
        updates, stats = materialize_with_aggregates(
            _count_daily_listens(star.where(is_pending)),
            days=collect_distinct_days("listen_date"),
            micros=timestamp_diff(
                "MICROSECOND",
                timestamp_ntz_literal(datetime.min),
                F.max("last_loaded_at"),
            ),
        )
        if last_merge:
            updates = _merge_with_stored(
                updates, store.read(DAILY_USER_COUNTS), stats["days"]
            )
        step.upsert(DAILY_USER_COUNTS, updates)
        if cutoff == datetime.max:
            max_loaded_at = datetime.min + timedelta(microseconds=stats["micros"] or 0)
            cutoff, merged_steps = max(max_loaded_at, watermark), total_steps
        step.details.update(through=cutoff.isoformat(), steps=merged_steps)


def _read_facts_after_step(
    spark: SparkSession, location: str, offset: int
) -> tuple[Star, int]:
    """Return a star of the facts added after `offset` warehouse steps, and the total step count."""
    if not Warehouse.exists(spark, location):
        return read_star(spark, location), 0
    warehouse = Warehouse(spark, location)
    star = Star(warehouse.read)
    if offset:
        star = star.with_facts(warehouse.facts_added_by(warehouse.entries[offset:]))
    return star, len(warehouse.entries)


def _merge_with_stored(
    new_counts: DataFrame, stored: DataFrame, days: list[int]
) -> DataFrame:
    pruned = filter_by_days(stored, "listen_date", days).drop("listen_month")
    matched = pruned.join(new_counts, list(DAILY_USER_COUNTS.key), "left_semi")
    return _aggregate_counts(new_counts.unionByName(matched), "user_id")


def _count_daily_listens(star: Star) -> DataFrame:
    loaded_at = coalesce("ingestion_ts", timestamp_ntz_literal(datetime.min))
    listens = star.facts.select(
        "user_sk",
        day_of("listened_at").alias("listen_date"),
        lit(1).alias("num_listens"),
        loaded_at.alias("first_loaded_at"),
        loaded_at.alias("last_loaded_at"),
    )
    return _aggregate_counts(
        star.with_user_id(_aggregate_counts(listens, "user_sk")), "user_id"
    )


def _aggregate_counts(counts: DataFrame, user_col: str) -> DataFrame:
    return counts.groupBy(user_col, "listen_date").agg(
        F.sum("num_listens").alias("num_listens"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
