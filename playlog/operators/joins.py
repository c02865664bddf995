"""Skew-aware joins and other helpers for combining DataFrames."""

from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from playlog.operators.sizing import fits_broadcast, prevent_broadcast

# Fraction of rows sampled to detect hot keys. Which keys are detected never affects the results.
_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 100

Join = Callable[[DataFrame, DataFrame], DataFrame]


class Dimension(NamedTuple):
    """A lookup table to join. If it is derived, `bounded_by` is a stored table at least as big."""

    table: DataFrame
    on: list[str]
    how: str = "inner"
    bounded_by: DataFrame | None = None


def join_dimensions(rows: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Join a large stored table to dimensions, broadcasting if they fit or else salting hot keys.

    Adaptive query execution (AQE) cannot be relied on to split hot keys here. It detects skew by
    compressed size, and large numbers of identical rows compress to almost nothing.
    """
    joined = rows
    for dimension in dimensions:
        joined = choose_join_strategy(rows, dimension)(joined, dimension.table)
    return joined


def choose_join_strategy(rows: DataFrame, dimension: Dimension) -> Join:
    """Return a join function suited to these tables, reusable for others of the same shape."""
    table, on, how, bounded_by = dimension
    if fits_broadcast(table if bounded_by is None else bounded_by):
        return lambda left, right: left.join(broadcast(right), on, how)
    if hot_hashes := _find_hot_keys(rows, on):
        return lambda left, right: _salted_join(
            left, prevent_broadcast(right), on, how, hot_hashes
        )
    return lambda left, right: left.join(prevent_broadcast(right), on, how)


def join_aggregated(
    rows: DataFrame, aggregated: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join distinct `rows` to a table that was just aggregated by the join key.

    Spark would reuse the aggregation's partitioning, but AQE only splits skewed partitions when
    both sides come directly from a shuffle. Rebalancing the small side enables that optimization.
    """
    return rows.join(aggregated.hint("rebalance"), on, how)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_counts(name: str, value: str, *counts: DataFrame) -> DataFrame:
    """Unpivot single-row DataFrames into one (`name`, `value`) row per column."""
    return union_all(df.unpivot([], df.columns, name, value) for df in counts)


def _find_hot_keys(rows: DataFrame, on: list[str]) -> list[int]:
    """Return the hashes of keys estimated to fill at least half a shuffle partition each."""
    top_keys = expr(f"approx_top_k(digest, {_MAX_HOT_KEYS}, {10 * _MAX_HOT_KEYS})")
    sampled_hashes = rows.sample(_SAMPLE_FRACTION, seed=0).select(
        xxhash64(*on).alias("digest")
    )
    # A single task merges the sketches, so coalesce to avoid building one per input split.
    num_partitions = _shuffle_partitions(rows)
    counts, total = (
        sampled_hashes.coalesce(num_partitions).agg(top_keys, F.count("*")).first()
    )
    return [
        key_hash for key_hash, count in counts if 2 * count * num_partitions >= total
    ]


def _salted_join(
    rows: DataFrame, table: DataFrame, on: list[str], how: str, hot: list[int]
) -> DataFrame:
    # Cast first: equal numbers of different types match in a join but hash differently.
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in on))
    num_salts = when(key_hash.isin(hot), _shuffle_partitions(rows)).otherwise(1)
    salt_col = "salt" + "_" * max(map(len, rows.columns + table.columns))
    # Salt by partition ID, which spreads identical rows and is stable across task retries.
    salted = rows.withColumn(salt_col, spark_partition_id() % num_salts)
    replicated = table.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*on, salt_col], how).drop(salt_col)


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
