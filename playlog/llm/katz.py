"""A Katz backoff language model (Katz, 1987) with sharded counting, storage and scoring.

    P(w | h) = d(c(h w)) c(h w) / c(h)    if h w occurs in the corpus
             = backoff(h) P(w | h')       otherwise, where h' is h without its first word

Here d is the Good-Turing discount, and backoff(h) normalizes P(. | h) to sum to 1. N-grams are
not pruned. Text is tokenized on ASCII whitespace, with A-Z lowercased and one end token appended.
A null text is treated as empty, so it contains only the end token.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    posexplode,
    rint,
    sequence,
    when,
)

from playlog.llm.arrays import sizes_to_offsets
from playlog.llm.blocks import (
    BLOCK_SCHEMA,
    partition_into_blocks,
    colocate_blocks,
    matrices_in,
)
from playlog.llm.columns import limit_arrow_batches, long_array, shuffle_partitions
from playlog.llm.katz_shards import (
    SCORE_UNIT,
    SUM_COLUMNS,
    Unigrams,
    ModelWeights,
    add_sums,
    context_masses,
    apply_discounts,
    list_rare_contexts,
    merge_counts,
    score_tokens,
)
from playlog.llm.ngrams import (
    EMPTY_CONTEXT,
    hash_ngrams,
    extract_ngrams,
    shard_of,
    sum_ngram_counts,
    iter_text_slices,
    tokenize,
)
from playlog.operators.joins import Dimension, join_dimensions
from playlog.operators.sizing import repartition_if_small
from playlog.sources.scratch import freeing_shuffles, keeps_only_result, materialize

# Number of most frequent words and contexts to broadcast, at up to 40 bytes each. The rest are
# looked up through shuffles. This limit does not affect scores.
MAX_BROADCAST_ENTRIES = 2**19

_SHARD_SCHEMA = f"{BLOCK_SCHEMA}, tokens long, spectra array<long>"


class KatzModel(NamedTuple):
    """A fitted model whose tables have the same lifetime as other scratch tables.

    `ngrams` holds one block of counts per shard, and `shard_tokens` holds each shard's total.
    `contexts` holds each context's log10 `scale` and `backoff` weight, in score units. The mass
    discounted from unigrams is split evenly across `unseen_words` out-of-vocabulary words.
    """

    order: int
    tokens: int
    unseen_words: int
    ngrams: DataFrame
    shard_tokens: np.ndarray
    contexts: DataFrame
    unigrams: Broadcast
    weights: Broadcast


def fit_katz(
    docs: DataFrame,
    order: int = 2,
    discount_cutoff: int = 5,
    shard_tokens: int = 2**21,
    most_frequent: int = MAX_BROADCAST_ENTRIES,
) -> KatzModel:
    """Fit a model on the n-grams up to `order` in `text`, discounting counts <= `discount_cutoff`.

    All rows are counted, including duplicates, and other columns are ignored. If discounting
    leaves a context no backoff mass, its total is incremented to avoid zero probabilities. An
    empty corpus yields a model that assigns probability 1 to every text.
    """
    if order < 2 or discount_cutoff < 1:
        raise ValueError("order must be at least 2, and reliable_above at least 1")
    limit_arrow_batches(docs)
    sc = docs.sparkSession.sparkContext
    num_partitions = shuffle_partitions(docs)
    texts = repartition_if_small(docs.select("text"))
    with freeing_shuffles(docs.sparkSession):
        unigram_stats, spectrum = _count_words(texts, most_frequent)
        unigrams = sc.broadcast(tuple(unigram_stats))

        num_shards = num_partitions * max(
            1, round(unigram_stats.tokens / shard_tokens / num_partitions)
        )
        count_fn = partial(_count_ngrams, unigrams=unigrams, order=order)
        merge_fn = partial(merge_counts, order=order, highest_count=discount_cutoff + 1)
        counts = colocate_blocks(
            partition_into_blocks(
                texts, count_fn, partial(shard_of, shards=num_shards), num_shards
            )
        )
        ngrams = materialize(counts.mapInArrow(merge_fn, _SHARD_SCHEMA))

        spectra = _frequency_spectra(ngrams, spectrum, order, discount_cutoff + 1)
        discounts = np.stack(
            [good_turing_discounts(counts_of_counts) for counts_of_counts in spectra]
        )
        unigram_total, unseen_words, oov_log_prob = _allocate_unseen_mass(
            spectrum, discounts[0]
        )
        contexts = _compute_context_weights(ngrams, unigrams, discounts, unigram_total)

    top_contexts = _most_frequent(
        contexts, "total", _frequency_spectrum(contexts, "total"), most_frequent
    )
    scales, backoffs = (
        np.append(top_contexts[name].to_numpy(), 0) for name in ("scale", "backoff")
    )
    context_index = pd.Index(top_contexts["context"].to_numpy())
    weights = ModelWeights(
        discounts,
        -math.log10(unigram_total),
        oov_log_prob,
        context_index,
        scales,
        backoffs,
    )

    shard_sizes = np.zeros(num_shards, np.int64)
    shard_stats = ngrams.select("part", "tokens").toArrow()
    shard_sizes[shard_stats["part"].to_numpy()] = shard_stats["tokens"].to_numpy()
    weights = sc.broadcast(tuple(weights))
    return KatzModel(
        order,
        unigram_stats.tokens,
        unseen_words,
        ngrams,
        shard_sizes,
        contexts,
        unigrams,
        weights,
    )


@keeps_only_result
def score_documents(
    docs: DataFrame, model: KatzModel, added_count: float = 0.1
) -> DataFrame:
    """Return `n_tokens`, in-vocabulary count `n_known` and two log10 probabilities per `doc_id`.

    `score` comes from the Katz model. `base_score` is a unigram baseline with additive smoothing
    by `added_count`. Rows with a null `doc_id` are dropped, rows that share a `doc_id` are summed,
    and other columns are ignored.

    Each token is routed once, to the shard that holds its entire backoff chain. To mitigate skew,
    oversized shards are replicated across proportionally more tasks.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    num_partitions = max(shuffle_partitions(docs), len(model.shard_tokens))
    replica_counts = np.maximum(
        1, np.rint(model.shard_tokens / max(1, model.tokens) * num_partitions)
    ).astype(int)
    bounds = sizes_to_offsets(replica_counts)

    replica_bounds = long_array(bounds.tolist())
    shard = col("part")
    replica_id = explode(sequence(replica_bounds[shard], replica_bounds[shard + 1] - 1))
    count_blocks = model.ngrams.select(
        replica_id.alias("part"), "block", lit(False).alias("is_text")
    )
    token_blocks = partition_into_blocks(
        repartition_if_small(texts),
        partial(_emit_token_ngrams, unigrams=model.unigrams, order=model.order),
        partial(_assign_lanes, bounds=bounds),
        bounds[-1],
    )
    colocated = colocate_blocks(
        count_blocks.union(token_blocks.withColumn("is_text", lit(True))), "is_text"
    )
    score_kwargs = {
        "unigrams": model.unigrams,
        "weights": model.weights,
        "added_count": added_count,
    }
    with freeing_shuffles(docs.sparkSession):
        scored = colocated.mapInArrow(
            partial(score_tokens, **score_kwargs), "kind string, block binary"
        )
        scored = materialize(scored)

    def partition_by_doc_id(matrix: np.ndarray) -> np.ndarray:
        return (hash_ngrams(matrix[:1]) >> 32) % num_partitions

    partial_sums = (
        colocate_blocks(
            partition_into_blocks(
                scored.where("kind = 'sums'"),
                matrices_in,
                partition_by_doc_id,
                num_partitions,
            )
        )
        .mapInArrow(
            add_sums, ", ".join(f"{name} long" for name in ("doc_id", *SUM_COLUMNS))
        )
        .unionByName(
            _rare_context_weights(scored, model.contexts), allowMissingColumns=True
        )
    )
    return partial_sums.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_tokens") - F.sum("n_unknown")).alias("n_known"),
        (F.sum("base_score") * SCORE_UNIT).alias("base_score"),
        (F.sum("score") * SCORE_UNIT).alias("score"),
    )


def good_turing_discounts(spectrum: np.ndarray) -> np.ndarray:
    """Compute the Katz discount for each count c from the number of n-grams seen c times.

    The last entry is the first count above the discount cutoff. Discounts outside (0, 1], which
    occur on tiny or heavily duplicated corpora, are replaced with 1.
    """
    mass = spectrum * np.arange(len(spectrum))
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_ratio = mass[-1] / mass[1]
        ratios = (mass[2:] / mass[1:-1] - cutoff_ratio) / (1 - cutoff_ratio)
    return np.concatenate([[1], np.where((ratios > 0) & (ratios <= 1), ratios, 1), [1]])


def _count_words(texts: DataFrame, most_frequent: int) -> tuple[Unigrams, np.ndarray]:
    partial_counts = texts.mapInArrow(_word_counts, "word long, count long")
    vocabulary = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    counts, num_words = spectrum = _frequency_spectrum(vocabulary, "count")
    top_words = _most_frequent(vocabulary, "count", spectrum, most_frequent)
    word_index = pd.Index(top_words["word"].to_numpy())
    unigrams = Unigrams(
        word_index,
        top_words["count"].to_numpy(),
        int(counts @ num_words),
        int(num_words.sum()),
    )
    return unigrams, spectrum


def _frequency_spectrum(df: DataFrame, count_col: str) -> np.ndarray:
    """Return the distinct counts (at most sqrt(2 N)), descending, and the number of rows for each."""
    histogram = df.groupBy(count_col).agg(count("*").alias("rows")).toArrow()
    return np.stack(
        [column.to_numpy() for column in histogram.sort_by([(count_col, "descending")])]
    )


def _most_frequent(
    df: DataFrame, count_col: str, spectrum: np.ndarray, limit: int
) -> pa.Table:
    """Collect up to `limit` top rows by descending count, dropping ties that straddle the limit."""
    counts, num_rows = spectrum
    cutoff = int(counts[np.cumsum(num_rows) > limit].max(initial=0))
    return (
        df.where(col(count_col) > cutoff).toArrow().sort_by([(count_col, "descending")])
    )


def _frequency_spectra(
    ngrams: DataFrame, unigram_spectrum: np.ndarray, order: int, max_count: int
) -> np.ndarray:
    """Return the number of n-grams seen 0, 1, ... `max_count` times for each order."""
    spectra, (counts, num_words) = np.zeros((order, max_count + 1)), unigram_spectrum
    spectra[0, counts[counts <= max_count]] = num_words[counts <= max_count]
    for pos, num_ngrams in (
        ngrams.select(posexplode("spectra")).groupBy("pos").sum("col").collect()
    ):
        spectra[1:].flat[pos] = num_ngrams
    return spectra


def _allocate_unseen_mass(
    spectrum: np.ndarray, discounts: np.ndarray
) -> tuple[int, int, float]:
    """Return the unigram denominator, the number of unseen words and the log10 probability of each.

    Assumes the fewest unseen words such that none is more probable than a word seen once.
    """
    counts, num_words = spectrum
    unseen_mass = float((counts - apply_discounts(counts, discounts)) @ num_words)
    total = int(counts @ num_words) + (not unseen_mass)
    unseen_mass = unseen_mass or 1.0
    unseen_words = math.ceil(round(unseen_mass / discounts[1], 6))
    return total, unseen_words, math.log10(unseen_mass / total / unseen_words)


def _compute_context_weights(
    ngrams: DataFrame, unigrams: Broadcast, discounts: np.ndarray, unigram_total: int
) -> DataFrame:
    """Compute the `total`, and the log10 `scale` and `backoff` in score units, per `context`."""
    shard_masses = ngrams.select("part", "block").mapInArrow(
        partial(context_masses, unigrams=unigrams, discounts=discounts),
        "context long, parent long, total long, freed double, in_parent double",
    )
    no_backoff_mass = F.sum("freed") == 0
    masses = shard_masses.groupBy("context", "parent").agg(
        (F.sum("total") + no_backoff_mass.cast("long")).alias("total"),
        when(no_backoff_mass, 1.0).otherwise(F.sum("freed")).alias("freed"),
        F.sum("in_parent").alias("in_parent"),
    )
    parent_total = lit(unigram_total)
    if len(discounts) > 2:
        masses = materialize(masses)
        parents = masses.select("context", "total").toDF("parent", "parent_total")
        masses = join_dimensions(
            masses, Dimension(parents, ["parent"], "left", bounded_by=masses)
        )
        is_parent_empty = col("parent") == EMPTY_CONTEXT
        parent_total = when(is_parent_empty, parent_total).otherwise(
            col("parent_total")
        )

    remaining_parent_mass = (parent_total - col("in_parent")) / parent_total
    scale = _to_log_score_units(1 / col("total")).alias("scale")
    backoff = _to_log_score_units(
        col("freed") / col("total") / remaining_parent_mass
    ).alias("backoff")
    return materialize(masses.select("context", "total", scale, backoff))


def _rare_context_weights(scored: DataFrame, contexts: DataFrame) -> DataFrame:
    """Look up the `score` contribution of non-broadcast contexts. Unseen contexts add nothing."""
    rare_contexts = scored.where("kind = 'rare'")
    rare_contexts = rare_contexts.mapInArrow(
        list_rare_contexts, "doc_id long, context long, backs_off long"
    )
    weight = when(col("backs_off") == 1, col("backoff")).otherwise(col("scale"))
    joined = join_dimensions(
        rare_contexts, Dimension(contexts.drop("total"), ["context"])
    )
    return joined.select("doc_id", weight.alias("score"))


def _to_log_score_units(value: Column) -> Column:
    return rint(log10(value) / SCORE_UNIT).cast("long")


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        words, counts = np.unique(tokenize(batch["text"])[0], return_counts=True)
        yield pa.record_batch({"word": words, "count": counts})


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], unigrams: Broadcast, order: int
) -> Iterator[np.ndarray]:
    for batch in iter_text_slices(batches):
        yield sum_ngram_counts(
            extract_ngrams(batch["text"], Unigrams(*unigrams.value).frequent, order)[0]
        )


def _emit_token_ngrams(
    batches: Iterator[pa.RecordBatch], unigrams: Broadcast, order: int
) -> Iterator[np.ndarray]:
    """Yield matrices with one n-gram column per token and `doc_id` appended as the last row."""
    for batch in iter_text_slices(batches):
        ngrams, lengths = extract_ngrams(
            batch["text"], Unigrams(*unigrams.value).frequent, order
        )
        yield np.vstack([ngrams, np.repeat(batch["doc_id"].to_numpy(), lengths)])


def _assign_lanes(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Assign each token to a replica of its shard by `doc_id` hash, so retries are deterministic."""
    shard_ids = shard_of(tokens, len(bounds) - 1)
    return (
        bounds[shard_ids]
        + (hash_ngrams(tokens[-1:]) >> 32) % np.diff(bounds)[shard_ids]
    )
