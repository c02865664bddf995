"""The standard reports, updated incrementally by writing only each micro-batch's changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    months_between,
    sequence,
    size,
    struct,
)

from playlog.analytics.questions import (
    ACTIVE_DAYS,
    TOP_DAYS,
    TOP_USERS,
    with_active_user_percentage,
)
from playlog.functions.times import day_of, month_of, seconds_interval
from playlog.operators.joins import union_all
from playlog.operators.pruning import (
    collect_distinct_days,
    prune_month_partitions,
    is_on_days,
    apply_bloom_filter,
    filter_by_days,
)
from playlog.operators.ranking import first_per_group, top_per_group
from playlog.operators.rolling import filter_active_days, count_rolling_users
from playlog.operators.sequences import (
    SESSION_PAUSE_SECONDS,
    number_sessions,
    session_totals,
    to_spans,
)
from playlog.plans import staging
from playlog.plans.star import Star
from playlog.schemas import LISTEN_SCHEMA, STG_LISTENS, Table
from playlog.session import run_concurrently
from playlog.sources.scratch import materialize, materialize_with_aggregates
from playlog.sources.store import Step, Store
from playlog.sources.tables import stream_table
from playlog.streaming.runner import append_new_listens, stream_new_facts, run_in_steps

USER_TOTALS = Table(
    "user_totals", "user_id string, num_listens bigint", key=("user_id",)
)
USER_RANKING = Table("user_ranking", USER_TOTALS.columns)
FIRST_SONGS = Table("first_songs", LISTEN_SCHEMA, key=("user_id",))
BUSIEST_DAYS = Table(
    "busiest_days",
    "user_id string, listen_date date, num_listens bigint",
    key=("user_id",),
)
COUNTED_LISTENS = Table("counted_listens", LISTEN_SCHEMA).by_month()
USER_DAYS = Table("user_days", "user_id string, listen_date date").by_month(
    "listen_date"
)
ACTIVE_USERS = Table(
    "active_users",
    "listen_date date, number_active_users bigint, percentage_active_users double",
    key=("listen_date",),
)
SESSION_PLAYS = Table(
    "session_plays", "user_id string, track_id string, listened_at timestamp_ntz"
).by_month()

# Store a session in every month it overlaps, so a lookup only reads the play's own partition.
_SESSION = ["user_id", "session_start", "session_end", "num_plays"]
SESSIONS = Table(
    "sessions",
    "user_id string, session_start timestamp_ntz, session_end timestamp_ntz, num_plays bigint, "
    "first_day_in_month date",
    key=("user_id", "session_start"),
).by_month("first_day_in_month")


def stream_top_users(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the top ten users by listen count as facts arrive.

    Totals never decrease, so only the previous top ten and the users in the batch need ranking.
    """
    store = Store(spark, output)
    sort_cols = [desc("num_listens"), "user_id"]

    def process_batch(batch_star: Star, step: Step) -> None:
        delta_df = materialize(batch_star.listens_per_user())
        previous_df = store.read(USER_TOTALS).join(delta_df, "user_id", "left_semi")
        totals_df = materialize(
            delta_df.union(previous_df)
            .groupBy("user_id")
            .agg(F.sum("num_listens").alias("num_listens"))
        )
        candidates_df = totals_df.union(
            store.read(USER_RANKING).join(totals_df, "user_id", "left_anti")
        )
        run_concurrently(
            spark,
            lambda: step.upsert(USER_TOTALS, totals_df),
            lambda: step.replace(
                USER_RANKING, candidates_df.orderBy(*sort_cols).limit(TOP_USERS)
            ),
        )

    stream_new_facts(location, store, "top-users", process_batch, every)
    return store.read(USER_RANKING).orderBy(*sort_cols)


def stream_first_song_per_user(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each user's first staged song, updating it when an earlier listen arrives late."""
    store = Store(spark, output)
    sort_cols = ["listened_at", "track_id", "track_name", "artist_name"]

    def process_batch(updates_df: DataFrame, step: Step) -> None:
        step.upsert(FIRST_SONGS, updates_df)

    listens_df = staging.filter_complete(stream_table(spark, location, STG_LISTENS))
    run_in_steps(
        first_per_group(listens_df, ["user_id"], sort_cols),
        store,
        "first-songs",
        process_batch,
        every,
    )
    return store.read(FIRST_SONGS)


def stream_top_days_per_user(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each user's top three days by deduplicated staged listen count.

    Counts never decrease, so only the previous top three and the days in the batch need ranking.
    """
    store = Store(spark, output)
    key_cols = ["user_id", "listen_date"]

    def select_user_days(df: DataFrame) -> DataFrame:
        return df.select(
            "user_id", day_of("listened_at").alias("listen_date"), "listen_month"
        )

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        to_count_df = new_df = select_user_days(
            append_new_listens(batch_df, step, COUNTED_LISTENS)
        )
        if store.folders(COUNTED_LISTENS.name):
            row_count, days = new_df.agg(
                count("*"), collect_distinct_days("listen_date")
            ).first()
            existing_df = filter_by_days(
                select_user_days(store.read(COUNTED_LISTENS)), "listen_date", days
            )
            # The Bloom filter keeps all or none of a user-day's rows, so counts remain exact.
            to_count_df = new_df.union(
                apply_bloom_filter(existing_df, new_df, key_cols, row_count)
            )
        counts_df = materialize(
            to_count_df.groupBy(*key_cols).agg(count("*").alias("num_listens"))
        )
        candidates_df = (
            counts_df.unionByName(
                store.read(BUSIEST_DAYS).join(counts_df, "user_id", "left_semi")
            )
            .repartition("user_id")
            .groupBy(*key_cols)
            .agg(F.max("num_listens").alias("num_listens"))
        )
        sort_cols = [desc("num_listens"), "listen_date"]
        top_days_df = top_per_group(candidates_df, ["user_id"], sort_cols, TOP_DAYS)
        step.upsert(BUSIEST_DAYS, top_days_df.drop("rank"))

    listens_df = staging.filter_complete(stream_table(spark, location, STG_LISTENS))
    run_in_steps(listens_df, store, "top-days", process_batch, every)
    return store.read(BUSIEST_DAYS)


def stream_rolling_active_users(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain rolling seven-day active users, recomputing the dates affected by new activity."""
    store = Store(spark, output)
    key_cols = ["user_id", "listen_date"]

    def process_batch(batch_star: Star, step: Step) -> None:
        user_days_df, stats = materialize_with_aggregates(
            batch_star.user_days().select(*key_cols),
            days=collect_distinct_days("listen_date"),
        )
        affected_days = {
            day + offset for day in stats["days"] for offset in range(ACTIVE_DAYS)
        }
        lookback_days = {
            day - offset for day in affected_days for offset in range(ACTIVE_DAYS)
        }
        existing_df = filter_by_days(
            store.read(USER_DAYS), "listen_date", lookback_days
        ).select(*key_cols)
        new_df = user_days_df.join(existing_df, key_cols, "left_anti")

        is_affected = is_on_days("listen_date", affected_days)
        previous_df = store.read(ACTIVE_USERS)
        recomputed_df = filter_active_days(
            count_rolling_users(existing_df.union(new_df), {"active": ACTIVE_DAYS})
        )
        unaffected_df = previous_df.where(~is_affected).select(
            "listen_date", "number_active_users"
        )
        daily_df = (
            recomputed_df.where(is_affected)
            .select("listen_date", "active")
            .union(unaffected_df)
        )
        # Percentages for unaffected days also change if dim_user has grown.
        updates_df = with_active_user_percentage(
            daily_df, lit(batch_star.users.count())
        ).subtract(previous_df)
        run_concurrently(
            spark,
            lambda: step.append(USER_DAYS, new_df),
            lambda: step.upsert(ACTIVE_USERS, updates_df),
        )

    stream_new_facts(location, store, "active-users", process_batch, every)
    return store.read(ACTIVE_USERS).orderBy("listen_date")


def stream_listening_sessions(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize an out-of-order stream. Late plays can extend or merge existing sessions."""
    store = Store(spark, output)
    gap = seconds_interval(SESSION_PAUSE_SECONDS)
    start = col("session_start")
    end = col("session_end")

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        plays_df = append_new_listens(batch_df, step, SESSION_PLAYS)
        new_df, stats = materialize_with_aggregates(
            to_spans(plays_df, "user_id", SESSION_PAUSE_SECONDS),
            from_days=collect_distinct_days(start - gap),
            to_days=collect_distinct_days(end + gap),
        )
        time_bounds_df = new_df.groupBy("user_id").agg(
            F.min(start - gap), F.max(end + gap)
        )
        existing_df = (
            prune_month_partitions(
                store.read(SESSIONS), {*stats["from_days"], *stats["to_days"]}
            )
            .join(time_bounds_df.toDF("user_id", "earliest", "latest"), "user_id")
            .where((end >= col("earliest")) & (start <= col("latest")))
            .select(_SESSION)
            .distinct()
        )
        spans_df = union_all(
            [
                new_df,
                existing_df.toDF(*new_df.columns).withColumn(
                    "stored", struct(start, end)
                ),
            ]
        )
        # Sessions are over 30 minutes apart, so each collected list is bounded by its time span.
        updates_df = materialize(
            number_sessions(spans_df, SESSION_PAUSE_SECONDS)
            .groupBy("user_id", "session_no")
            .agg(
                *session_totals(),
                collect_list("stored").alias("replaced"),
                count("*").alias("spans"),
            )
            .where(col("spans") > size("replaced"))
            .withColumnRenamed("num_listens", "num_plays")
        )
        superseded = inline(
            F.filter("replaced", lambda session: session.session_start != start)
        )
        deletes_df = _explode_by_month(updates_df.select("user_id", superseded))
        step.upsert(
            SESSIONS, _explode_by_month(updates_df.select(_SESSION)), deletes_df
        )

    listens_df = staging.filter_complete(stream_table(spark, location, STG_LISTENS))
    run_in_steps(
        listens_df.drop("track_name", "artist_name"),
        store,
        "sessions",
        process_batch,
        every,
    )
    return (
        store.read(SESSIONS)
        .where(col("listen_month") == month_of(start))
        .select(_SESSION)
    )


def _explode_by_month(sessions_df: DataFrame) -> DataFrame:
    start_month = month_of("session_start")
    end_month = month_of("session_end")
    month_offsets = sequence(lit(0), months_between(end_month, start_month).cast("int"))
    first_day = greatest(add_months(start_month, "months_on"), day_of("session_start"))
    exploded_df = sessions_df.withColumn("months_on", explode(month_offsets))
    return exploded_df.withColumn("first_day_in_month", first_day).drop("months_on")
