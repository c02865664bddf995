"""Broadcast and repartitioning decisions based on table size."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ifnull,
    lit,
    octet_length,
    struct,
    transform,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

# Maximum measured size of a broadcast table, in uncompressed bytes.
BROADCAST_BYTES = 256 * 2**20

# Spark's default auto-broadcast threshold, which is based on file sizes.
_PLAINLY_SMALL_BYTES = 10 * 2**20

# Approximate size of a Parquet row group, the smallest unit a task can read.
_ROW_GROUP_BYTES = 16 * 2**20

# Within `small_broadcasts`, the broadcast limit is divided by this factor.
_SMALL_TABLE_DIVISOR = 8

_broadcast_shares: ContextVar[int] = ContextVar("shares", default=1)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return `BROADCAST_BYTES`, or less on a small heap or within `small_broadcasts`.

    The heap cap is needed because a hash table is far larger than the rows it contains.
    """
    context = spark.sparkContext._jsc.sc()
    heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    if not context.isLocal():
        heap_bytes = min(heap_bytes, context.executorMemory() * 2**20)
    return min(BROADCAST_BYTES, heap_bytes // 32) // _broadcast_shares.get()


@contextmanager
def small_broadcasts() -> Iterator[None]:
    """Lower the limit returned by `get_broadcast_limit` for joins planned within the block.

    The driver holds each broadcast as collected rows, a hash table and serialized blocks, and only
    frees it in a later garbage collection. That memory accumulates over a long series of joins.
    """
    token = _broadcast_shares.set(_SMALL_TABLE_DIVISOR)
    try:
        yield
    finally:
        _broadcast_shares.reset(token)


def is_small_by_file_size(df: DataFrame) -> bool:
    """Return whether a stored table qualifies for broadcast based on file size alone."""
    return _is_broadcast_enabled(df) and _estimate_bytes(df) <= _PLAINLY_SMALL_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a projection of a stored table is small enough to broadcast.

    File size is sufficient for large tables and for small ones with only fixed-width columns. All
    others are measured, since dictionary encoding stores a repeated string only once. Always
    returns False if automatic broadcasts are disabled in the session.
    """
    estimate = _estimate_bytes(df)
    limit = get_broadcast_limit(df.sparkSession)
    if not _is_broadcast_enabled(df) or estimate > limit:
        return False
    if estimate <= _PLAINLY_SMALL_BYTES and _has_fixed_width(df.schema):
        return True
    return _measure_bytes(df) <= limit


def broadcast_if_small(
    rows: DataFrame, bounded_by: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint if `rows` fits the limit; otherwise fall back to a shuffle join.

    If given, `bounded_by` is checked instead and must be a stored table no smaller than `rows`.
    Adaptive query execution would choose the same join, but only after shuffling the large side.
    """
    can_broadcast = fits_broadcast(rows if bounded_by is None else bounded_by)
    return broadcast(rows) if can_broadcast else prevent_broadcast(rows)


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Prevent Spark from auto-broadcasting an oversized DataFrame whose files are small."""
    return rows.hint("merge") if is_small_by_file_size(rows) else rows


def repartition_if_small(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a table with fewer row groups than cores, ahead of expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = _estimate_bytes(df) < cores * _ROW_GROUP_BYTES
    return (
        df.repartition(cores, *key) if is_small and len(df.inputFiles()) < cores else df
    )


def _is_broadcast_enabled(df: DataFrame) -> bool:
    return not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def _estimate_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _measure_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(_byte_size(struct("*"), df.schema))).first()[0] or 0


def _has_fixed_width(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_has_fixed_width(field.dataType) for field in kind)
    return not isinstance(kind, ArrayType | StringType | BinaryType)


def _byte_size(value: Column, kind: DataType) -> Column:
    base_size = lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_byte_size(value[field.name], field.dataType) for field in kind), base_size
        )
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return base_size + base_size * zeroifnull(array_size(value))
    if isinstance(kind, ArrayType):
        sizes = transform(value, lambda item: _byte_size(item, kind.elementType))
        return ifnull(
            aggregate(sizes, base_size, lambda acc, size: acc + size), base_size
        )
    if isinstance(kind, StringType | BinaryType):
        return base_size + zeroifnull(octet_length(value))
    return base_size
