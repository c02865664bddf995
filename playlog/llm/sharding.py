"""Shuffle a corpus into shards in two passes: scatter rows into buckets, then shuffle each bucket.

Rows are assigned to buckets uniformly and independently, and each bucket is permuted uniformly, so
the concatenated buckets are a uniform permutation of the corpus. Shards are equal slices of it.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from playlog.llm.arrays import GOLDEN_GAMMA, splitmix64
from playlog.llm.columns import (
    quoted,
    row_hash,
    shuffle_partitions,
    with_running_offset,
)
from playlog.operators.joins import Dimension, join_dimensions
from playlog.sources.scratch import materialize, materialize_with_aggregates

# A key with more identical rows than this is a hot key, and is salted to spread it across buckets.
_HOT_KEY_THRESHOLD = 16
_COPIES_PER_TASK = 2**14
_BUCKETS_PER_TASK = 2**12
_ROW_BYTES = 64


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = 2**24
) -> DataFrame:
    """Assign each row a 0-based `shard` and a contiguous, 0-based `slot` within that shard.

    Shard row counts differ by at most one. A task holds one bucket at a time, with about
    `bucket_bytes` of text. The order depends on the rows, `seed` and `bucket_bytes`, but not on
    the input partitioning, so it is deterministic across reruns and task retries.

    Nulls are treated as ordinary values, identical texts are placed independently, and each
    duplicate row gets its own slot. With fewer rows than shards, the last shards are empty.
    Existing `shard` and `slot` columns are replaced; all other columns are preserved.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    docs = docs.drop("shard", "slot")
    row = struct(*map(quoted, docs.columns)).alias("row")
    records = docs.select(row, row_hash(docs, seed).alias("key"))

    row_size = zeroifnull(octet_length("row.text")).cast("long") + _ROW_BYTES
    key_counts, stats = materialize_with_aggregates(
        records.groupBy("key").agg(
            count("*").alias("copies"), F.sum(row_size).alias("bytes")
        ),
        rows=zeroifnull(F.sum("copies")),
        bytes=zeroifnull(F.sum("bytes")),
        has_floods=F.max("copies") > _HOT_KEY_THRESHOLD,
    )
    if stats["has_floods"]:
        records = _salt_hot_keys(
            records, materialize(key_counts.where(col("copies") > _HOT_KEY_THRESHOLD))
        )
        key_counts = records.select("key", lit(1).alias("copies"))

    num_buckets = max(1, math.ceil(stats["bytes"] / bucket_bytes))
    bucket = pmod("key", lit(num_buckets)).cast("int").alias("bucket")
    bucket_counts = key_counts.groupBy(bucket).agg(F.sum("copies").alias("rows"))
    chunk = floor(col("bucket") / _BUCKETS_PER_TASK)
    starts = materialize(
        with_running_offset(bucket_counts, "start", col("rows"), [], chunk, ["bucket"])
    )

    num_partitions = shuffle_partitions(docs)
    bucketed = records.select("row", "key", bucket).repartitionById(
        num_partitions, "bucket"
    )
    shard_fields = [
        StructField("shard", IntegerType()),
        StructField("slot", LongType()),
    ]
    return (
        bucketed.groupBy("bucket")
        .cogroup(starts.repartitionById(num_partitions, "bucket").groupBy("bucket"))
        .applyInArrow(
            partial(_shuffle_bucket, total=stats["rows"], shards=shards),
            StructType([records.schema["row"], *shard_fields]),
        )
        .select("row.*", "shard", "slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0) -> StructType:
    """Write the output of `shuffle_into_shards` to `<path>/shard=N` and return its schema.

    Each file is sorted by slot. Fails if `path` already exists.
    """
    sharded = shuffle_into_shards(docs, shards, seed)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded.schema


def _salt_hot_keys(records: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Collapse each hot key to one row, then explode it across tasks with a salted key per copy."""
    copies = col("copies")
    first_salt = col("first")
    with_counts = join_dimensions(
        records, Dimension(hot_keys.select("key", "copies"), ["key"], "left")
    )
    salts = sequence(first_salt, least(first_salt + _COPIES_PER_TASK, copies) - 1)
    salted = (
        with_counts.where(copies.isNotNull())
        .dropDuplicates(["key"])
        .withColumn(
            "first", explode(sequence(lit(0), copies - 1, lit(_COPIES_PER_TASK)))
        )
        .repartition(shuffle_partitions(records), "key", "first")
        .withColumn("copy", explode(salts))
        .select("row", xxhash64("key", "copy").alias("key"))
    )
    return with_counts.where(copies.isNull()).select("row", "key").union(salted)


def _shuffle_bucket(
    records: pa.Table, starts: pa.Table, total: int, shards: int
) -> pa.Table:
    keys = records["key"].to_numpy()
    permutation = _fisher_yates(
        np.argsort(keys).tolist(), seed=keys.view(np.uint64).sum()
    )
    positions = starts["start"][0].as_py() + np.arange(len(permutation))

    base_size, remainder = divmod(total, shards)
    shard = np.maximum(
        positions // (base_size + 1), (positions - remainder) // max(base_size, 1)
    )
    slot = positions - shard * base_size - np.minimum(shard, remainder)
    rows = records["row"].take(permutation)
    return pa.table({"row": rows, "shard": shard.astype(np.int32), "slot": slot})


def _fisher_yates(items: list[int], seed: np.uint64) -> list[int]:
    bounds = np.arange(1, len(items) + 1, dtype=np.uint64)
    swap_indices = (splitmix64(seed + bounds * GOLDEN_GAMMA) % bounds).tolist()
    for i in range(len(items) - 1, 0, -1):
        items[i], items[swap_indices[i]] = items[swap_indices[i]], items[i]
    return items
