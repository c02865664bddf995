"""Test PII seeds against reference regexes, and pattern bootstrapping. All PII is synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col, lit

from playlog.llm.personal_data import redact, with_pii_spans
from playlog.llm.queries import personal_data_spans
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    read_stored_rows,
    make_stress_session,
)
from tests.support import make_dataframe, collect_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(spark, texts: list, learned: bool, **kwargs) -> list[list[tuple]]:
    spans_df = with_pii_spans(documents(spark, enumerate(texts)), **kwargs).orderBy(
        "doc_id"
    )
    return [
        [
            (span.kind, span.start, span.end)
            for span in spans
            if span.is_learned == learned
        ]
        for (spans,) in spans_df.select("spans").collect()
    ]


def test_report_matches_reference_regexes(spark, sample_tables):
    expected = []
    for doc_id, text in read_stored_rows(sample_tables, "documents", "doc_id", "text"):
        spans = plain_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert sorted(collect_rows(personal_data_spans(spark, sample_tables))) == sorted(
        expected
    )


def test_seeds_match_reference_regexes_on_fuzzed_texts(spark):
    fragments = "a _ @ b.c . - + ( ) 1 0 00 25 255 256 1.2.3 4111111111111111 +1 555-0100 😀 é".split()
    rng, fragments = random.Random(1), [*fragments, " ", " ", "\n", ".", "a@b.c"]
    texts = [
        "".join(rng.choices(fragments, k=25)) for _ in range(1500)
    ] + EDGE_CASE_TEXTS[:-2]
    expected = list(map(plain_spans, texts))
    assert {kind for spans in expected for kind, *_ in spans} == set(PATTERNS)
    assert detect_spans(make_stress_session(spark), texts, learned=False) == expected


def test_long_repetitive_inputs_do_not_overflow_or_hang(spark):
    size = 200_000
    texts = [
        "1" * size,
        "1 " * size,
        "a" * size + " @",
        "+" + "1 " * size,
        "a@b" + ".c" * size,
    ]
    texts += ["a." * size + " 1", "a.." * size + " 1"]
    assert detect_spans(spark, texts, learned=False) == [
        *[[]] * 4,
        [("email", 0, 3 + 2 * size)],
        [],
        [],
    ]


def test_bootstrapping_iteratively_learns_identifiers_and_patterns(spark):
    seed_texts = [f"Please call +1 555 010 {n:04} today" for n in range(120)]
    first_round = [f"please CALL 555-{n:04}." for n in range(12)]
    second_round = [f"fax number 555-{n:04}" for n in range(12)]
    second_round += [f"fax number +1 555 010 {n:04}" for n in range(3)]
    test_texts = [
        "fax number x9-77-21",
        "item number 555-9999",
        "please call anytime",
        "please call 911",
    ]
    learned = detect_spans(
        spark, seed_texts + first_round + second_round + test_texts, learned=True
    )
    assert learned[:120] == [[]] * 120
    assert learned[120:132] == [[("phone", 12, 20)]] * 12
    assert learned[-4:] == [[("phone", 11, 19)], [], [], []]


def test_no_patterns_are_learned_from_a_single_repeated_seed(spark):
    texts = [f"{'x' * n} write to a@b.example" for n in range(30)] + [
        "write to box-1234"
    ]
    assert not any(detect_spans(spark, texts, learned=True))


def test_custom_seeds_bootstrap_a_new_pii_kind(spark):
    seeds_df = make_dataframe(
        spark, [("badge", f"emp-{n:04}") for n in range(10)], "kind", "value"
    )
    texts = [f"staff badge EMP-{n:04}" for n in range(10)] + ["staff badge K77/2031"]
    assert (
        detect_spans(spark, texts, learned=True, seeds=seeds_df)
        == [[("badge", 12, 20)]] * 11
    )


def test_redaction_handles_overlapping_spans_and_preserves_rows_and_columns(spark):
    text = "é😀 1.2.3.4@mail.example or 10.0.0.1."
    docs_df = documents(spark, [(1, text), (1, text), (None, "clean"), (2, None)])
    spans_df = with_pii_spans(docs_df.withColumn("spans", lit(0)))
    assert spans_df.columns == [*docs_df.columns, "spans"]
    redacted = [
        text
        for (text,) in collect_rows(spans_df.select(redact(col("text"), col("spans"))))
    ]
    assert sorted(redacted, key=str) == [None, "clean", *["é😀 [EMAIL] or [IP]."] * 2]


def test_empty_input_returns_no_spans(spark):
    assert detect_spans(spark, [], learned=False) == []
