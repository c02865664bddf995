"""Shuffle the columns of integer matrices as compressed blocks.

A corpus has about as many n-grams as tokens, so one Spark row per n-gram would be several times
the size of the text. Instead, each row packs all of a matrix's columns for one partition (`part`).
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from playlog.llm.arrays import run_start_mask
from playlog.llm.columns import shuffle_partitions

BLOCK_SCHEMA = "part int, block binary"

# Maximum number of blocks per matrix. Keeps blocks large regardless of the partition count.
FAN_OUT = 256

COLUMNS_PER_BATCH = 2**18
_SORTED_BITS = 20

MatrixProducer = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]
Partitioner = Callable[[np.ndarray], np.ndarray]


def partition_into_blocks(
    rows: DataFrame, produce: MatrixProducer, part_of: Partitioner, num_partitions: int
) -> DataFrame:
    """Partition the matrices from `produce` into `BLOCK_SCHEMA` rows for `colocate_blocks`.

    Above `FAN_OUT` partitions, routing takes several rounds, each narrowing the partition range.
    """
    num_rounds = max(1, math.ceil(math.log(num_partitions, FAN_OUT)))
    fan_out = math.ceil(num_partitions ** (1 / num_rounds))
    for rounds_left in reversed(range(num_rounds)):
        route = partial(
            _route_columns, produce=produce, part_of=part_of, width=fan_out**rounds_left
        )
        rows = rows.mapInArrow(route, BLOCK_SCHEMA)
        if rounds_left:
            rows, produce = colocate_blocks(rows), matrices_in
    return rows


def colocate_blocks(blocks: DataFrame, *order: str) -> DataFrame:
    """Distribute `part` values evenly across tasks and sort so each one's blocks are contiguous."""
    repartitioned = blocks.repartitionById(
        shuffle_partitions(blocks), blocks["part"].cast("int")
    )
    return repartitioned.sortWithinPartitions("part", *order)


def serialize_block(matrix: np.ndarray) -> bytes:
    """Serialize a matrix to a compressed block. Column order is not preserved."""
    return _compress(matrix.take(np.argsort(_sort_key(matrix)), axis=1))


def deserialize_block(block: pa.BinaryScalar) -> np.ndarray:
    """Deserialize a compressed block to a matrix."""
    payload = np.frombuffer(zstandard.decompress(block.as_buffer()), np.uint8)
    byte_planes = payload[1:].reshape(payload[0], 8, -1)
    return np.ascontiguousarray(byte_planes.transpose(0, 2, 1)).view(np.int64)[:, :, 0]


def iter_matrices(blocks: Iterable[pa.BinaryScalar]) -> Iterator[np.ndarray]:
    """Deserialize blocks and batch them into matrices large enough for efficient vectorization."""
    buffer, num_columns = [], 0
    for block in blocks:
        buffer.append(deserialize_block(block))
        num_columns += buffer[-1].shape[1]
        if num_columns >= COLUMNS_PER_BATCH:
            yield np.hstack(buffer)
            buffer, num_columns = [], 0
    if num_columns:
        yield np.hstack(buffer)


def matrices_in(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Apply `iter_matrices` to the `block` column of all batches, ignoring `part`."""
    return iter_matrices(block for batch in batches for block in batch["block"])


def _route_columns(
    batches: Iterator[pa.RecordBatch],
    produce: MatrixProducer,
    part_of: Partitioner,
    width: int,
) -> Iterator[pa.RecordBatch]:
    """Route each column to its target's range of `width` partitions, salted by task partition ID."""
    salt = TaskContext.get().partitionId() % width
    for matrix in produce(batches):
        partition_ids = part_of(matrix) // width * width + salt
        order = np.argsort(partition_ids << 2 * _SORTED_BITS | _sort_key(matrix))
        run_starts = np.flatnonzero(run_start_mask(partition_ids[order]))
        blocks = [
            _compress(matrix.take(indices, axis=1))
            for indices in np.split(order, run_starts)[1:]
        ]
        block_partitions = pa.array(partition_ids[order[run_starts]], pa.int32())
        yield pa.record_batch(
            {"part": block_partitions, "block": pa.array(blocks, pa.binary())}
        )


def _sort_key(matrix: np.ndarray) -> np.ndarray:
    """Build a column sort key from the low bits of the first two rows to improve compression."""
    first, second = matrix[:2] & (2**_SORTED_BITS - 1)
    return first << _SORTED_BITS | second


def _compress(matrix: np.ndarray) -> bytes:
    """Compress the row count followed by each row's byte planes, which are mostly zeros."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj(1 + matrix.nbytes)
    chunks = [compressor.compress(bytes([len(matrix)]))]
    for row in matrix:
        for byte_plane in np.ascontiguousarray(row.view(np.uint8).reshape(-1, 8).T):
            chunks.append(compressor.compress(byte_plane))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])
