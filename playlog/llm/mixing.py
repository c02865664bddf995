"""Mix sources to target weights on a golden-ratio schedule, using only DataFrame functions.

Each source is shuffled and concatenated once per epoch, then split into fixed-size token blocks.
Sources are assigned proportional ranges of the unit interval. Slot i takes the next block from the
source whose range contains the fractional part of i / golden ratio, so any contiguous section of
the mix stays close to the target proportions.
"""

import json
import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    explode,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
    md5,
    pmod,
    regexp_count,
    sequence,
    struct,
    to_json,
    try_divide,
    unhex,
    xxhash64,
    zeroifnull,
)

from playlog.llm.columns import (
    bucket_index,
    shuffle_partitions,
    unique_column_name,
    with_running_offset,
)
from playlog.operators.joins import Dimension, join_dimensions
from playlog.operators.sizing import small_broadcasts
from playlog.sources.scratch import materialize

Source = str | None

# Every source needs a weight, so the source list is collected and broadcast. This caps its size.
MAX_SOURCES = 100_000

_ROWS_PER_CHUNK = 2**14
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_PLAN_SCHEMA = "source string, source_no int, source_size long, stretches long, target double, quota long"


class Corpus(NamedTuple):
    """Document sizes, plus token and row counts per source in code point order, nulls last."""

    documents: DataFrame
    sizes: dict[Source, int]
    rows: dict[Source, int]


class Mix(NamedTuple):
    """The token spans selected for a mix, with per-document usage.

    Each row of `pieces` is a span of `tokens` tokens from `doc_id`, starting at `first_token`, in
    its source's `epoch`. The span sits at offset `place` in the block assigned to `slot`.
    `documents` holds each document's `size`, `source_size`, source `target` and number of tokens
    `taken`, including repeats.
    """

    pieces: DataFrame
    documents: DataFrame


def measure_corpus(docs: DataFrame) -> Corpus:
    """Count tokens per document and per source, splitting on ASCII whitespace.

    Null text has size 0, and a null `source` or `doc_id` is treated as a regular value. Rows are
    deduplicated on `doc_id`, `source` and `text`. Other columns are ignored.
    """
    token_count = zeroifnull(regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))).cast(
        "long"
    )
    doc_sizes = docs.select(
        "doc_id", "source", _document_key().alias("identity"), token_count.alias("size")
    )
    documents = materialize(doc_sizes.distinct())
    totals = (
        documents.groupBy("source").agg(F.sum("size"), count("*")).head(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources; group them first")
    totals.sort(key=lambda row: (row.source is None, row.source))
    sizes = {source: num_tokens for source, num_tokens, _ in totals}
    return Corpus(
        documents, sizes, {source: num_rows for source, _, num_rows in totals}
    )


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    tokens: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Allocate `tokens` by weight, capping each source at `max_epochs` times its size.

    Any excess is redistributed to the remaining sources, and sources without a weight get 0. If
    every source is capped, the targets sum to less than `tokens`.
    """
    if min(tokens, max_epochs, *weights.values()) < 0:
        raise ValueError("tokens, max_epochs and weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, 0.0)
    tokens_left = Fraction(tokens)
    weight_left = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        share = tokens_left * active_weights[source] / weight_left
        target = min(share, Fraction(max_epochs) * sizes[source])
        targets[source] = float(target)
        tokens_left = tokens_left - target
        weight_left = weight_left - active_weights[source]
    return targets


def mix_sources(
    corpus: Corpus,
    targets: Mapping[Source, float],
    block_tokens: int = 2048,
    seed: int = 0,
) -> Mix:
    """Sample each source up to its target, rounded to a whole token, in blocks of `block_tokens`.

    Only a source's last block may be partial, and only its final document may be truncated. No
    document repeats until its source is exhausted, and empty documents are never sampled. The
    result depends on the rows and `seed`, not on their partitioning.
    """
    spark = corpus.documents.sparkSession
    num_partitions = shuffle_partitions(corpus.documents)
    plan = [
        {
            "source": source,
            "source_no": source_no,
            "source_size": size,
            "stretches": max(num_partitions, corpus.rows[source] // _ROWS_PER_CHUNK),
            "target": targets.get(source, 0.0),
            "quota": round(targets.get(source, 0.0)) if size else 0,
        }
        for source_no, (source, size) in enumerate(corpus.sizes.items())
    ]
    plan_array = from_json(lit(json.dumps(plan)), f"array<struct<{_PLAN_SCHEMA}>>")
    sources = spark.range(1, numPartitions=1).select(inline(plan_array))
    same_source = corpus.documents["source"].eqNullSafe(sources["source"])
    documents = corpus.documents.join(broadcast(sources), same_source).drop(
        sources["source"]
    )

    slots = _schedule_blocks(
        spark, [-(-source["quota"] // block_tokens) for source in plan]
    )
    spans = _split_into_blocks(documents, block_tokens, seed).join(
        slots, ["source_no", "block"]
    )
    sampled_tokens = spans.groupBy("identity").agg(F.sum("tokens").alias("taken"))
    return Mix(
        spans.select(
            "slot", "place", "source", "epoch", "doc_id", "first_token", "tokens"
        ),
        documents.select(
            "identity", "doc_id", "source", "size", "source_size", "target"
        )
        .join(sampled_tokens, "identity", "left")
        .fillna(0, "taken"),
    )


@small_broadcasts()
def mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return each row of `docs`, unchanged, once for every time it is sampled in the mix.

    Each source's truncated document counts if at least half of its tokens were sampled. Duplicate
    rows that `measure_corpus` treated as one document are each repeated the full number of times.
    """
    key_col = unique_column_name(docs, "identity")
    repeats_col = unique_column_name(docs, "times")
    num_repeats = F.round(try_divide("taken", "size")).cast("int")
    counts = mix.documents.select(
        col("identity").alias(key_col), num_repeats.alias(repeats_col)
    )
    counts = materialize(counts.where(col(repeats_col) > 0))
    docs_with_counts = join_dimensions(
        docs.withColumn(key_col, _document_key()), Dimension(counts, [key_col])
    )
    repeated = docs_with_counts.withColumn(
        repeats_col, explode(sequence(lit(1), repeats_col))
    )
    return repeated.drop(key_col, repeats_col)


def _document_key() -> Column:
    key_json = to_json(struct("doc_id", "source", xxhash64("text").alias("text")))
    return unhex(md5(key_json))


def _split_into_blocks(documents: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Shuffle each source's documents and split them into spans per `block`, up to its quota."""
    size = col("size")
    quota = col("quota")
    offset = col("offset")
    epochs = sequence(lit(0), _integer_divide(quota - 1, col("source_size")))
    epoch_docs = (
        documents.where((size > 0) & (quota > 0))
        .withColumn("epoch", explode(epochs))
        .withColumn("draw", pmod(xxhash64(lit(seed), "epoch", "identity"), lit(2**52)))
    )
    chunk_id = floor(col("draw") / 2**52 * col("stretches"))
    partition_cols = ["source_no", "epoch"]
    order_cols = ["draw", "identity"]
    with_offsets = with_running_offset(
        epoch_docs, "offset", size, partition_cols, chunk_id, order_cols
    )
    with_offsets = with_offsets.withColumn(
        "offset", offset + col("epoch") * col("source_size")
    )

    end = least(offset + size, quota)
    block_start = col("block") * block_tokens
    blocks = sequence(
        *(
            _integer_divide(position, lit(block_tokens))
            for position in (offset, end - 1)
        )
    )
    start = greatest(offset, block_start)
    span_cols = {
        "place": start - block_start,
        "first_token": start - offset,
        "tokens": least(end, block_start + block_tokens) - start,
    }
    return (
        with_offsets.where(offset < quota)
        .withColumn("block", explode(blocks))
        .withColumns(span_cols)
    )


def _schedule_blocks(spark: SparkSession, block_counts: list[int]) -> DataFrame:
    """Assign each `slot` a `source_no` and a `block`, its rank among that source's slots.

    Points are integer multiples of 1 / slots and each is visited once, so every source gets
    exactly as many slots as it has blocks.
    """
    num_slots = sum(block_counts)
    slots = spark.range(num_slots).toDF("slot")
    point = (
        col("slot").cast("decimal(19, 0)") * _golden_step(num_slots) % max(num_slots, 1)
    )
    slots = slots.withColumn("point", point.cast("long"))
    source_no = bucket_index(col("point"), list(accumulate(block_counts)))
    slots = slots.select("slot", source_no.alias("source_no"))
    slots_per_chunk = min(_ROWS_PER_CHUNK, num_slots // shuffle_partitions(slots) + 1)
    chunk_id = floor(col("slot") / slots_per_chunk)
    return with_running_offset(
        slots, "block", lit(1), ["source_no"], chunk_id, ["slot"]
    )


def _golden_step(num_slots: int) -> int:
    """Choose the step near num_slots / golden ratio that visits all points most evenly.

    The sequence's discrepancy is bounded by the sum of the continued fraction terms of
    step / num_slots. For the golden ratio itself, every term is 1.
    """

    def sum_partial_quotients(step: int) -> int:
        total, dividend = 0, num_slots
        while step:
            total, dividend, step = total + dividend // step, step, dividend % step
        return total

    ideal_step = round(num_slots * _INVERSE_GOLDEN_RATIO)
    coprime_steps = (
        step
        for step in range(max(1, ideal_step - 64), ideal_step + 65)
        if math.gcd(step, num_slots) == 1
    )
    return min(
        coprime_steps,
        key=lambda step: (sum_partial_quotients(step), abs(step - ideal_step)),
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
