"""DataFrame and column helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    get,
    lit,
    to_json,
    transform,
    when,
    xxhash64,
)

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(df: DataFrame) -> None:
    """Cap Arrow batches sent to Python at 8 MiB, unless the session already sets a limit.

    Spark only exposes this as a session config. The default is 64 MiB, and each task holds several
    off-heap copies of a batch.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, "8m")


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any in `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Hash all columns. Spark's built-in hash skips nulls and rejects maps and variants."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        is_hashable = "map<" not in dtype and "variant" not in dtype
        hash_inputs += [
            quoted(name).isNull(),
            quoted(name) if is_hashable else to_json(quoted(name)),
        ]
    return xxhash64(lit(seed), *hash_inputs)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it in a lambda."""
    return transform(array(value), func)[0]


def long_array(values: Sequence[int]) -> Column:
    """Build a constant bigint array from a single literal, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def bucket_index(value: Column, boundaries: Sequence[int]) -> Column:
    """Count the ascending `boundaries` that are <= `value`, using binary search."""
    boundary_array = long_array(boundaries)
    strides = [2**power for power in range(len(boundaries).bit_length(), -1, -1)]

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(boundary_array, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    return aggregate(lit(strides), lit(0), advance)


def with_running_offset(
    df: DataFrame,
    name: str,
    amount: Column,
    group_cols: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add column `name` with the exclusive prefix sum of `amount` within each group.

    Rows are ordered by `bucket`, which splits a group into task-sized ranges, and then by `order`.
    The group-level window only sees one subtotal per bucket, so groups can be arbitrarily large.
    `df` is read twice and must be deterministic. Group keys and `bucket` must not be null.
    """
    keys = [*group_cols, "_stretch"]
    df = df.withColumns({"_stretch": bucket, "_amount": amount})

    def sum_preceding(
        partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        running_total = F.sum("_amount").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_total - col("_amount")

    bucket_totals = df.groupBy(*keys).agg(F.sum("_amount").alias("_amount"))
    bucket_offsets = bucket_totals.select(
        *keys, sum_preceding(group_cols, ["_stretch"]).alias("_start")
    )
    return (
        df.withColumn(name, sum_preceding(keys, order))
        .join(bucket_offsets, keys)
        .withColumn(name, col(name) + col("_start"))
        .drop("_stretch", "_amount", "_start")
    )
