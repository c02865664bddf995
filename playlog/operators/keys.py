"""Assign consecutive keys in a global sort order without a single-partition sort."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from playlog.sources.scratch import materialize_with_aggregates

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


class KeyAssignment(NamedTuple):
    """Rows with their assigned keys, and the highest key now in use."""

    rows: DataFrame
    last_key: int


def assign_keys(
    df: DataFrame,
    order: Sequence[Column | str],
    key_col: str,
    after: int = 0,
    keep: Sequence[str] | None = None,
) -> KeyAssignment:
    """Add `key_col` with consecutive keys starting at `after + 1`, in the given order.

    Equivalent to `row_number()` over a global window. Rows are range-partitioned on all `order`
    columns, so a skewed leading value is spread over many tasks, and each partition is then offset
    by the row counts of the preceding partitions. Range bounds are resampled on every run, so the
    sorted rows are materialized before they are counted. `keep` lists the columns to return with
    the key and defaults to all columns.
    """
    row_id = monotonically_increasing_id().alias(key_col)
    partition_id = shiftright(key_col, _ROW_BITS).cast("int")
    sorted_df, stats = materialize_with_aggregates(
        df.orderBy(*order).select(row_id, *(keep or df.columns)),
        rows=count("*"),
        is_split=F.max(partition_id) > 0,
    )
    partition_sizes = {0: stats["rows"]}
    if stats["is_split"]:
        partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())

    offsets, last_key = [], after
    for index in range(max(partition_sizes, default=-1) + 1):
        offsets.append(last_key + 1 - (index << _ROW_BITS))
        last_key += partition_sizes.get(index, 0)

    # Use a single array literal regardless of the number of partitions.
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[partition_id]
    return KeyAssignment(sorted_df.withColumn(key_col, col(key_col) + offset), last_key)
