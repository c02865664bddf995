"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily split into the longest phrases found in a language's reference text.
A phrase costs the bits needed to encode its position in the reference plus its final byte. The
total cost estimates the text's cross-entropy, and the language with the lowest cost is predicted.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    substring,
    xxhash64,
)

from playlog.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    to_delimited_bytes,
    slice_by_bytes,
)
from playlog.llm.columns import limit_arrow_batches
from playlog.llm.suffix_automaton import SuffixAutomaton, build_automaton, count_phrases

UNDETERMINED = "und"

# Maximum total characters across all reference texts, which bounds the broadcast size.
MODEL_CHARS = 2**22

_PASSAGE_CHARS = 256
_AUTOMATON_SCHEMA = (
    "lang string, length long, symbols array<long>, index array<long>, targets array<long>, "
    "restarts array<long>"
)

# Texts are parsed in parallel lanes of this many bytes; each lane starts a new phrase.
_LANE_BYTES = 256
_SLICE_BYTES = 2**21

# Sentinel bytes that never occur in UTF-8: one pads the last lane, the other separates passages.
_FILLER, _SEPARATOR = 0xFF, 0xFE
_SPACE = ord(" ")
_LETTERS_ONLY = bytes(b if b > 0x7F or chr(b).isalpha() else _SPACE for b in range(256))


class LanguageModel(NamedTuple):
    """Sorted language labels and the broadcast fields of their suffix automata."""

    languages: list[str]
    automata: Broadcast


def fit_languages(
    labelled_df: DataFrame, reference_chars: int = 2**17
) -> LanguageModel:
    """Build one suffix automaton per `lang` from a bounded sample of its `text`.

    Each reference text is capped at `reference_chars` characters or an equal share of
    `MODEL_CHARS`, whichever is smaller. It consists of short passages sampled uniformly from the
    full texts. Sampling is seeded only by a hash of the text, so duplicates count once and reruns
    are deterministic. Rows that are unlabelled, labelled `und` or contain no letters are skipped.
    Other columns are ignored.
    """
    limit_arrow_batches(labelled_df)
    spark = labelled_df.sparkSession
    train_df = labelled_df.select("lang", "text")
    train_df = train_df.where(
        (col("lang") != UNDETERMINED) & col("text").rlike(r"\p{L}")
    )
    train_df = train_df.withColumn(
        "passages", ceil(F.length("text") / _PASSAGE_CHARS).cast("int")
    )

    max_passages = MODEL_CHARS // _PASSAGE_CHARS
    totals = (
        train_df.groupBy("lang")
        .agg(F.sum("passages").alias("total"))
        .limit(max_passages + 1)
        .toArrow()
    )
    if len(totals) > max_passages:
        raise ValueError(f"lang has more than {max_passages} different values")
    sample_size = max(
        1, min(reference_chars // _PASSAGE_CHARS, max_passages // max(1, len(totals)))
    )

    sample = _sample_passages(
        train_df.join(broadcast(spark.createDataFrame(totals)), "lang"), sample_size
    )
    fitted = (
        sample.groupBy("lang")
        .applyInArrow(_fit_automaton, _AUTOMATON_SCHEMA)
        .toArrow()
        .sort_by("lang")
    )
    automata = [
        (length.as_py(), *(field.values.to_numpy() for field in fields))
        for length, *fields in zip(*fitted.drop_columns("lang").columns)
    ]
    return LanguageModel(
        fitted["lang"].to_pylist(), spark.sparkContext.broadcast(automata)
    )


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Predict a text's language as a struct of `lang_pred`, `score` and `mean_match`.

    The full text is used, regardless of length. `score` is the predicted language's softmax
    confidence, from 1 / languages for a tie up to 1; ties go to the first language in code point
    order. `mean_match` is that language's mean phrase length in bytes, which is close to 1 for a
    script absent from all references. Case, ASCII digits and ASCII punctuation are ignored.
    Returns `und` with both metrics 0 if the text is null or has no letters, or the model is empty.
    """
    labels = [*model.languages, UNDETERMINED]
    broadcast_automata = model.automata

    @arrow_udf("lang_pred string, score double, mean_match double")
    def cross_parse(texts: pa.Array) -> pa.Array:
        automata = [SuffixAutomaton(*fields) for fields in broadcast_automata.value]
        chunks = slice_by_bytes(texts, _SLICE_BYTES)
        return pa.concat_arrays(
            [_classify(texts[chunk], labels, automata) for chunk in chunks]
        )

    return cross_parse(text)


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_match: float = 1.5
) -> DataFrame:
    """Keep the rows whose text is in a language the model was trained on.

    Rows are evaluated independently and returned unchanged. Those predicted as `und` or with a
    `mean_match` below `min_match` are dropped. An empty model drops only texts with no letters.
    """
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    prediction = predict_language(col("text"), model)
    return docs.where(
        (prediction.lang_pred != UNDETERMINED) & (prediction.mean_match >= min_match)
    )


def _sample_passages(df: DataFrame, sample_size: int) -> DataFrame:
    """Take the `sample_size` lowest-hash passages per language, prefiltering to limit shuffle."""

    def uniform_hash(index: Column) -> Column:
        return pmod(xxhash64("seed", index), lit(2**52)) / 2**52

    passage_indices = sequence(lit(0), col("passages") - 1)
    candidates = F.filter(
        passage_indices,
        lambda index: uniform_hash(index) * col("total") < 4 * sample_size,
    )
    passage = substring("text", col("number") * _PASSAGE_CHARS + 1, _PASSAGE_CHARS)
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "passage"))
    return (
        df.withColumn("seed", xxhash64("text"))
        .withColumn("number", explode(candidates))
        .groupBy("lang", passage.alias("passage"))
        .agg(F.min(uniform_hash(col("number"))).alias("draw"))
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "lang")
        .withColumn("place", rank)
        .where(col("place") <= sample_size)
    )


def _fit_automaton(sample: pa.Table) -> pa.Table:
    data, offsets = _normalise_texts(
        sample.sort_by("place")["passage"].combine_chunks()
    )
    length, *arrays = build_automaton(
        np.insert(data, offsets[1:], _SEPARATOR).tobytes()
    )
    fields = [
        to_list_array(array.astype(np.int64), np.array([0, len(array)]))
        for array in arrays
    ]
    return pa.table(
        [sample["lang"][:1], pa.array([length]), *fields],
        ["lang", *SuffixAutomaton._fields],
    )


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased bytes, with one space around each run of letters, and the text offsets."""
    delimited, offsets = to_delimited_bytes(pc.utf8_lower(texts), " ", " ")
    data = np.frombuffer(delimited.translate(_LETTERS_ONLY), np.uint8)
    is_extra_space = (data == _SPACE) & (np.roll(data, 1) == _SPACE)
    is_extra_space[offsets[:-1]] = False
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _classify(
    texts: pa.Array, labels: list[str], automata: list[SuffixAutomaton]
) -> pa.StructArray:
    label_ids = np.full(len(texts), len(automata))
    score, mean_match = np.zeros((2, len(texts)))
    valid_rows = np.flatnonzero(
        pc.match_substring_regex(texts, r"\pL").fill_null(False)
    )
    if automata and len(valid_rows):
        phrase_counts, sizes = _count_phrases_by_language(
            texts.take(valid_rows), automata
        )
        bits_per_phrase = 8 + np.log2([automaton.length for automaton in automata])
        cost = phrase_counts * (bits_per_phrase / bits_per_phrase.max())[:, None]
        label_ids[valid_rows] = cost.argmin(axis=0)
        score[valid_rows] = 1 / np.exp(cost.min(axis=0) - cost).sum(axis=0)
        mean_match[valid_rows] = (
            sizes / phrase_counts[label_ids[valid_rows], np.arange(len(valid_rows))]
        )
    return to_struct_array(
        lang_pred=pa.array(labels).take(label_ids), score=score, mean_match=mean_match
    )


def _count_phrases_by_language(
    texts: pa.Array, automata: list[SuffixAutomaton]
) -> tuple[np.ndarray, np.ndarray]:
    """Return phrase counts by language and text, and each text's normalised size in bytes."""
    data, offsets = _normalise_texts(texts)
    sizes = np.diff(offsets)
    pad_sizes = -sizes % _LANE_BYTES
    padded = np.insert(data, np.repeat(offsets[1:], pad_sizes), _FILLER)
    lanes = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)
    lane_offsets = sizes_to_offsets(sizes + pad_sizes)[:-1] // _LANE_BYTES
    counts_by_lane = np.stack(
        [count_phrases(automaton, lanes) for automaton in automata]
    )
    return np.add.reduceat(counts_by_lane, lane_offsets, axis=1) - pad_sizes, sizes
