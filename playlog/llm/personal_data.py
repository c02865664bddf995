"""PII detection by bootstrapping from seed identifiers, using only DataFrame functions.

Well-formed email addresses, IP addresses, card numbers and phone numbers are the seeds. The
words around a seed form context patterns. A pattern that mostly occurs with one kind of
identifier labels the other candidates it occurs with, which in turn support new patterns (Brin,
1998; Agichtein and Gravano, 2000).
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_list,
    concat,
    count,
    explode,
    format_string,
    greatest,
    ifnull,
    inline,
    left,
    length,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from playlog.llm.columns import evaluate_once, unique_column_name
from playlog.operators.joins import Dimension, join_dimensions
from playlog.sources.scratch import (
    keeps_only_result,
    materialize,
    materialize_with_aggregates,
)

_CONTEXT_CHARS = 48


class _Detector(NamedTuple):
    """A match regex (`pattern`), a prefilter regex (`needs`) and a validator (`is_valid`)."""

    pattern: str
    needs: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(length(_extract_digits(value)).between(12, 19), passes_luhn).otherwise(
        False
    )


# Possessive quantifiers and lookbehinds keep time linear and the stack flat; matches are unchanged.
_SEED_DETECTORS = {
    "email": _Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: lit(True),
    ),
    "ip": _Detector(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _is_ip),
    "card": _Detector(r"[0-9](?:[ -]?[0-9]){11,}+", "[0-9]", _is_card),
    "phone": _Detector(
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}
PII_KINDS = tuple(_SEED_DETECTORS)

# Candidate identifiers: six or more letters, digits and separators, including a digit or an @.
_CANDIDATE_DETECTOR = _Detector(
    r"(?<![\w@])(?<![\w@][./+-])(?=(?:[A-Za-z_]++[./+-]?+)*+[0-9@])[\w@]++(?:[./+-][\w@]++)*+",
    "[0-9@]",
    lambda value: length(value) >= 6,
)


def with_pii_spans(
    docs: DataFrame, seeds: DataFrame | None = None, min_confidence: float = 0.7
) -> DataFrame:
    """Add `spans`: the PII in each row's `text`, sorted by start and then in `PII_KINDS` order.

    A span has a `start` and an exclusive `end` (0-based code point offsets), a `kind`, an
    `is_learned` flag and a `confidence`. Every valid seed detector match is a span, even if two
    kinds overlap; learned spans never overlap these matches. `seeds` can supply additional known
    identifiers as `kind` and `value` columns, including new kinds.

    A pattern's confidence is the summed confidence of its distinct identifiers of the dominant
    kind, divided by its distinct identifier count plus two. This discounts low-support patterns
    and counts duplicate documents once. An identifier inherits the confidence of its best
    pattern. The two steps alternate until no new identifiers are found.

    Null or empty texts have no spans, and identical texts have identical spans. All rows and
    columns are preserved, except that an existing `spans` column is replaced.
    """
    key_col = unique_column_name(docs, "text_key")
    spans_col = unique_column_name(docs, "found")
    spans = _spans_by_text(docs, seeds, min_confidence).toDF(key_col, spans_col)
    keyed = docs.withColumn(key_col, _text_key())
    joined = join_dimensions(keyed, Dimension(spans, [key_col], "left"))
    return joined.withColumn("spans", ifnull(spans_col, array())).drop(
        key_col, spans_col
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as `[EMAIL]`, merging overlaps."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = substring(
            text, (acc.end + 1).cast("int"), (span.start - acc.end).cast("int")
        )
        appended = concat(acc.text, gap, format_string("[%s]", upper(span.kind)))
        redacted = when(span.start >= acc.end, appended).otherwise(acc.text)
        return struct(redacted.alias("text"), greatest(acc.end, span.end).alias("end"))

    def append_remainder(acc: Column) -> Column:
        return concat(acc.text, substr(text, (acc.end + 1).cast("int")))

    initial = struct(lit("").alias("text"), lit(0).cast("long").alias("end"))
    return aggregate(spans, initial, redact_span, append_remainder)


@keeps_only_result
def _spans_by_text(
    docs: DataFrame, seeds: DataFrame | None, min_confidence: float
) -> DataFrame:
    mentions = materialize(_find_mentions(docs))
    is_seed = col("kind").isNotNull()
    labeled = mentions.where(is_seed).select("identifier", "kind")
    if seeds is not None:
        valid_seeds = seeds.dropna(subset=["kind", "value"])
        labeled = labeled.union(
            valid_seeds.select(_hash_identifier(col("value")), "kind")
        )
    edges = mentions.select(
        explode("patterns").alias("pattern"), "identifier"
    ).distinct()
    labeled = _bootstrap_identifiers(materialize(edges), labeled, min_confidence)

    seed_mentions = mentions.where(is_seed).withColumn("confidence", lit(1.0))
    candidates = mentions.where(~is_seed).drop("kind")
    learned_mentions = join_dimensions(candidates, Dimension(labeled, ["identifier"]))

    def to_span(mention: Column) -> Column:
        fields = [
            mention[name].alias(name) for name in ("start", "end", "kind", "confidence")
        ]
        return struct(*fields, (mention["shape"] == len(PII_KINDS)).alias("is_learned"))

    mention_list = collect_list(struct("start", "shape", "end", "kind", "confidence"))
    spans = transform(sort_array(mention_list), to_span).alias("spans")
    return seed_mentions.unionByName(learned_mentions).groupBy("text_key").agg(spans)


def _bootstrap_identifiers(
    edges: DataFrame, seeds: DataFrame, min_confidence: float
) -> DataFrame:
    """Propagate `kind` and `confidence` from the seeds through the pattern-identifier graph."""
    degrees = materialize(edges.groupBy("pattern").agg(count("*").alias("identifiers")))
    # Prune patterns with too few identifiers to reach `min_confidence` even if all were seeds.
    is_eligible = col("identifiers") / (col("identifiers") + 2) >= min_confidence
    edges = materialize(
        join_dimensions(edges, Dimension(degrees.where(is_eligible), ["pattern"]))
    )

    seed_confidence = lit(1.0).alias("confidence")
    labeled = materialize(
        seeds.groupBy("identifier").agg(F.min("kind").alias("kind"), seed_confidence)
    )
    best_label = F.max(struct("confidence", "kind")).alias("best")
    support = F.sum(col("confidence").cast("decimal(10, 9)")).cast("double")
    while True:
        patterns = materialize(
            join_dimensions(edges, Dimension(labeled, ["identifier"]))
            .groupBy("pattern", "identifiers", "kind")
            .agg((support / (col("identifiers") + 2)).alias("confidence"))
            .where(col("confidence") >= min_confidence)
            .drop("identifiers")
        )
        newly_labeled, counts = materialize_with_aggregates(
            join_dimensions(edges, Dimension(patterns, ["pattern"]))
            .groupBy("identifier")
            .agg(best_label)
            .join(labeled, "identifier", "left_anti")
            .select("identifier", "best.kind", "best.confidence"),
            identifiers=count("*"),
        )
        if not counts["identifiers"]:
            return labeled
        labeled = labeled.union(newly_labeled)


def _find_mentions(docs: DataFrame) -> DataFrame:
    """Return the valid matches in each distinct text, with their offsets and context `patterns`.

    Candidates have a null `kind` and are dropped if they overlap a seed match.
    """
    text = col("text")
    detectors = {**_SEED_DETECTORS, None: _CANDIDATE_DETECTOR}
    match_arrays = [
        when(
            text.rlike(detector.needs), _extract_matches(text, detector, index, kind)
        ).otherwise(array())
        for index, (kind, detector) in enumerate(detectors.items())
    ]
    matches = (
        docs.select("text")
        .where(text.rlike(_CANDIDATE_DETECTOR.needs))
        .withColumn("text_key", _text_key())
        .select("text_key", inline(concat(*match_arrays)))
        .distinct()
    )
    text_window = Window.partitionBy("text_key")
    detector_window = Window.partitionBy("text_key", "shape").orderBy("ordinal")
    valid_matches = (
        matches.repartition("text_key")
        .withColumn("end", F.sum("advance").over(detector_window))
        .withColumn("start", col("end") - col("length"))
        .where("is_valid")
    )
    start = col("start")
    end = col("end")
    is_seed = col("kind").isNotNull()
    prev_seed_end = F.max(when(is_seed, end)).over(text_window.orderBy(start))
    next_seed_start = F.min(when(is_seed, start)).over(
        text_window.orderBy(start.desc())
    )
    no_overlap = (ifnull(prev_seed_end, start) <= start) & (
        ifnull(next_seed_start, end) >= end
    )
    return (
        valid_matches.withColumn("is_free", no_overlap)
        .where(is_seed | col("is_free"))
        .select("text_key", "start", "end", "shape", "kind", "identifier", "patterns")
    )


def _extract_matches(
    text: Column, detector: _Detector, detector_index: int, kind: str | None
) -> Column:
    """Return one struct per match. Spark gives no offsets, so callers sum `advance` to get them."""

    def build_match(value: Column, ordinal: Column, gaps: Column) -> Column:
        return struct(
            lit(detector_index).alias("shape"),
            lit(kind).cast("string").alias("kind"),
            ordinal.alias("ordinal"),
            length(value).alias("length"),
            (length(gaps[ordinal]) + length(value)).alias("advance"),
            detector.is_valid(value).alias("is_valid"),
            _hash_identifier(value).alias("identifier"),
            _context_patterns(gaps[ordinal], gaps[ordinal + 1]).alias("patterns"),
        )

    values = regexp_extract_all(text, lit(detector.pattern), 0)
    return evaluate_once(
        split(text, detector.pattern),
        lambda gaps: transform(
            values, lambda value, ordinal: build_match(value, ordinal, gaps)
        ),
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the two words before a match and the word on each side, where present."""
    before = lower(right(before, lit(_CONTEXT_CHARS)))
    second_last = regexp_extract(before, r"(\S+)\s+\S+\s*\z", 1)
    last = regexp_extract(before, r"(\S+)\s*\z", 1)
    following = regexp_extract(lower(left(after, lit(_CONTEXT_CHARS))), r"\S+", 0)
    leading = when(second_last != "", format_string("%s %s _", second_last, last))
    surrounding = when(
        (last != "") & (following != ""), format_string("%s _ %s", last, following)
    )
    return array_compact(array(leading, surrounding))


def _hash_identifier(value: Column) -> Column:
    return xxhash64(lower(value))


def _text_key() -> Column:
    return unhex(md5("text"))
