"""Top-k selection per group.

Spark applies the per-group limit before the shuffle, so even a heavily skewed group sends only a
few rows per input partition to the receiving task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, xxhash64


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `k` rows per group in a total order, with a 1-based rank in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def with_share(
    top_df: DataFrame, counts: DataFrame, by: str, count_col: str
) -> DataFrame:
    """Add each top row's `share` of its group's total in `counts`."""
    totals = counts.groupBy(by).agg(F.sum(count_col).alias("total"))
    return (
        top_df.join(totals, by)
        .withColumn("share", col(count_col) / col("total"))
        .drop("total")
    )


def first_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group in ascending order, nulls first."""
    other_cols = [column for column in df.columns if column not in (*by, *order)]
    first_row = F.min(struct(*order, *other_cols)).alias("first")
    return df.groupBy(*by).agg(first_row).select(*by, "first.*").select(*df.columns)


def tied_for_first(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the rows ranked first in each group, including ties."""
    # Lead with a hash: sorting is fastest when the first column distinguishes most rows.
    rank = F.rank().over(Window.partitionBy("group", *by).orderBy(*order))
    ranked = df.withColumn("group", xxhash64(*by)).withColumn("place", rank)
    return ranked.where(col("place") == 1).drop("group", "place")


def get_nth_largest(df: DataFrame, column: str, n: int) -> int:
    """Return the nth largest value of `column` (1-based), or 0 if there are fewer than `n` rows."""
    top_rows = df.select(column).orderBy(desc(column)).take(n)
    return top_rows[-1][column] if 0 < n == len(top_rows) else 0
