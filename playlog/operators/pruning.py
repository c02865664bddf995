"""Prune historical data to the rows an incoming batch can match, before any shuffle.

Days are represented as days since 1970-01-01. The calendar bounds their cardinality, so they can
be collected into a literal filter that prunes `listen_month` partitions before the scan.
"""

from collections.abc import Collection, Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    shiftright,
    unix_date,
    xxhash64,
)

from playlog.functions.times import day_of
from playlog.operators.sizing import (
    broadcast_if_small,
    get_broadcast_limit,
    is_small_by_file_size,
)
from playlog.sources.scratch import materialize, materialize_with_aggregates

# Size of one 64-bit Bloom filter word as a broadcast row.
_WORD_BYTES = 24

# The false positive rate is 1 in 200 at 4 rows per word, and 1 in 6 at 16.
_ROWS_PER_WORD, _MOST_ROWS_PER_WORD = 4, 16


def filter_new_listens(
    batch: DataFrame, history: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the batch's listens that are not in `history`, by a null-safe match on `key_cols`."""
    batch, existing_keys = find_duplicate_candidates(batch, history, key_cols)
    join_condition = [batch[name].eqNullSafe(existing_keys[name]) for name in key_cols]
    return batch.join(broadcast_if_small(existing_keys), join_condition, "left_anti")


def find_duplicate_candidates(
    batch: DataFrame, history: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the batch and the distinct existing keys that it may duplicate.

    Unless the history is small, only the month partitions covered by the batch are read, and rows
    unlikely to match the batch are filtered out during the scan.
    """
    if is_small_by_file_size(history):
        return batch, history.select(*key_cols).distinct()
    batch, stats = materialize_with_aggregates(
        batch, rows=count("*"), days=collect_distinct_days("listened_at")
    )
    pruned_history = filter_by_days(history, "listened_at", stats["days"]).select(
        *key_cols
    )
    candidates = apply_bloom_filter(pruned_history, batch, key_cols, stats["rows"])
    return batch, materialize(candidates.distinct())


def collect_distinct_days(time_col: Column | str) -> Column:
    """Aggregate a timestamp or date column into its distinct epoch days."""
    return collect_set(unix_date(day_of(time_col)))


def is_on_days(time_col: str, days: Iterable[int]) -> Column:
    """Return whether a timestamp or date falls on one of the given days."""
    in_list = ", ".join(map(str, sorted(days)))
    return (
        expr(f"unix_date(date({time_col})) IN ({in_list})") if in_list else lit(False)
    )


def filter_by_days(df: DataFrame, time_col: str, days: Collection[int]) -> DataFrame:
    """Keep rows whose `time_col` falls on one of `days`, reading only those month partitions."""
    return prune_month_partitions(df, days).where(is_on_days(time_col, days))


def prune_month_partitions(df: DataFrame, days: Collection[int]) -> DataFrame:
    """Filter to the `listen_month` partitions that contain the given days."""
    months = np.unique(np.array(list(days), "datetime64[D]").astype("datetime64[M]"))
    month_starts = months.astype("datetime64[D]").astype(int).tolist()
    return df.where(is_on_days("listen_month", month_starts))


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, on: Sequence[str], num_rows: int
) -> DataFrame:
    """Return all rows of `probe_df` that match `build_df`, plus some false positives.

    `build_df`, which has about `num_rows` rows, is aggregated into a Bloom filter that is applied
    while scanning `probe_df`. If the filter would be too large to broadcast, `probe_df` is
    returned unchanged.
    """
    num_words = min(
        num_rows // _ROWS_PER_WORD + 1,
        get_broadcast_limit(probe_df.sparkSession) // _WORD_BYTES,
    )
    if num_rows > num_words * _MOST_ROWS_PER_WORD:
        return probe_df
    bits = (
        f"shiftleft(1L, int(shiftright(digest, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    bloom_cols = {
        "word": pmod(shiftright("digest", 24), lit(num_words)),
        "mask": expr(" | ".join(bits)),
    }

    def add_bloom_cols(df: DataFrame) -> DataFrame:
        return df.withColumn("digest", xxhash64(*on)).withColumns(bloom_cols)

    bloom = (
        add_bloom_cols(build_df).groupBy("word").agg(bit_or("mask").alias("set_bits"))
    )
    candidates = (
        add_bloom_cols(probe_df)
        .join(broadcast(bloom), "word")
        .where("mask & set_bits = mask")
    )
    return candidates.select(*probe_df.columns)
