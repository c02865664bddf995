"""Exact distinct user counts over rolling windows of days.

Within a window, each user is counted once, for their latest active day. A user-day therefore
counts from its date until the user's next active day, so user-days with the same date and span can
be pre-aggregated before being exploded over the days they cover. This avoids both a range join and
a distinct count per window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    unix_date,
    when,
)


def days_since_previous() -> Column:
    """Return days since the user's previous active day (null if none), for use in `conditions`."""
    return col("days_since_previous")


def count_rolling_users(
    user_days: DataFrame,
    windows: Mapping[str, int],
    conditions: Mapping[str, Column] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count users in each day's trailing windows, given distinct (`user_id`, `listen_date`) rows.

    `windows` maps output column names to window lengths in days. Each day also gets `day_users`
    (active that day), `new_users` (first seen that day) and, for each entry in `conditions`, the
    number of that day's active users who satisfy it. A row is returned for every day whose longest
    window is non-empty, so the output extends past the last listen.
    """
    if min(windows.values()) < 1:
        raise ValueError("a window is at least one day long")
    day = col("listen_date")
    day_offset = col("age")
    user_window = Window.partitionBy(*by, "user_id").orderBy(day)
    span_days = least(
        datediff(lead(day).over(user_window), day), lit(max(windows.values()))
    )
    conditions = {
        "day_users": lit(True),
        "new_users": days_since_previous().isNull(),
        **(conditions or {}),
    }

    def sum_users(metric: str, days: int) -> Column:
        return F.sum(when(day_offset < days, col(metric)).otherwise(0))

    return (
        user_days.select(
            *by,
            day,
            span_days.alias("reach"),
            datediff(day, lag(day).over(user_window)).alias("days_since_previous"),
        )
        .groupBy(*by, day, "reach")
        .agg(
            *(
                count_if(condition).alias(metric)
                for metric, condition in conditions.items()
            )
        )
        .withColumn("age", explode(sequence(lit(0), col("reach") - 1)))
        .groupBy(*by, date_add(day, day_offset).alias("listen_date"))
        .agg(
            *(
                sum_users("day_users", days).alias(name)
                for name, days in windows.items()
            ),
            *(sum_users(metric, 1).alias(metric) for metric in conditions),
        )
    )


def filter_active_days(daily: DataFrame) -> DataFrame:
    """Filter the output of `count_rolling_users` to days with at least one active user."""
    return daily.where(col("day_users") > 0)


def fill_missing_days(daily: DataFrame) -> DataFrame:
    """Zero-fill `count_rolling_users` from the first listen to the last, and add `all_users`."""
    date_spine = build_date_spine(
        filter_active_days(daily), all_users=F.sum("new_users")
    )
    return date_spine.join(daily, "listen_date", "left").fillna(0)


def build_date_spine(daily: DataFrame, **totals: Column) -> DataFrame:
    """Return every `listen_date` in the date range of `daily`, with `totals` on each row."""
    epoch_day = unix_date("listen_date")
    total_cols = (total.alias(name) for name, total in totals.items())
    return (
        daily.agg(
            sequence(F.min(epoch_day), F.max(epoch_day)).alias("days"), *total_cols
        )
        .select(explode("days").alias("day"), *totals)
        .select(date_from_unix_date("day").alias("listen_date"), *totals)
    )
