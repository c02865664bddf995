"""Test closed syncmers against a reference implementation and check their properties."""

import random
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql.functions import col

from playlog.llm.syncmers import (
    CHARACTER_PATTERN,
    SyncmerScheme,
    anchor_set,
    extract_anchors,
    jaccard_similarity,
    decode_fingerprint,
    find_shared_passages,
    with_fingerprint,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text
from tests.support import make_dataframe, collect_rows


def collect_anchors(
    spark, texts: list, scheme: SyncmerScheme = SyncmerScheme()
) -> list[list[tuple]]:
    """Return the (position, hash) pairs decoded from each text's fingerprint."""
    fingerprints_df = with_fingerprint(documents(spark, enumerate(texts)), scheme)
    rows = collect_rows(fingerprints_df.select(decode_fingerprint(col("fingerprint"))))
    return [[divmod(anchor, 2**32) for anchor in anchors] for (anchors,) in rows]


def closed_syncmer_positions(tokens: list[str], k: int, s: int) -> list[int]:
    def hash_smer(smer: list[str]) -> int:
        digest = 42
        for token in smer:
            digest = xxhash.xxh64_intdigest(token.encode(), digest)
        return digest ^ 2**63

    smer_hashes = [
        hash_smer(tokens[pos : pos + s]) for pos in range(len(tokens) - s + 1)
    ]
    windows = (smer_hashes[pos : pos + k - s + 1] for pos in range(len(tokens) - k + 1))
    return [
        pos
        for pos, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]


@pytest.mark.parametrize(
    "scheme",
    [SyncmerScheme(), SyncmerScheme(4, 1), SyncmerScheme(11, 4, CHARACTER_PATTERN)],
)
def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark, scheme):
    text = random_text(random.Random(1), 600, 12)
    tokens = list(text) if scheme.unit == CHARACTER_PATTERN else text.split()
    (anchors,) = collect_anchors(spark, [text], scheme)
    positions = [pos for pos, _ in anchors]
    assert positions == closed_syncmer_positions(tokens, scheme.k, scheme.s)
    assert (
        max(next_pos - pos for pos, next_pos in pairwise(positions))
        <= scheme.k - scheme.s
    )
    hashed_kmers = {
        (digest, tuple(tokens[pos : pos + scheme.k])) for pos, digest in anchors
    }
    assert (
        len(hashed_kmers)
        == len({digest for digest, _ in hashed_kmers})
        == len({kmer for _, kmer in hashed_kmers})
    )


def test_passage_anchors_are_context_independent(spark):
    prefix, passage, suffix = (
        random_text(random.Random(seed), 50) for seed in range(3)
    )
    standalone, embedded = collect_anchors(
        spark, [passage, f"{prefix}\n{passage}  {suffix}"]
    )
    assert standalone == [
        (pos - 50, digest) for pos, digest in embedded if 50 <= pos <= 94
    ]


def test_jaccard_similarity_approximates_text_overlap(spark):
    start, end, other = (random_text(random.Random(seed), 9000) for seed in range(3))
    chinese = "".join(map(chr, range(0x4E00, 0x5200)))
    cases = [
        (f"{start} {end}", f"{start} {other}", 1 / 3),
        (f"{start} {end}", f"{end} {start}", 1),
        (start, other, 0),
        (chinese, chinese[512:], 0.5),
        (None, "", 1),
        ("one", "two", 0),
    ]
    anchor_sets = (anchor_set(extract_anchors(col(column))) for column in "ab")
    actual = collect_rows(
        make_dataframe(spark, cases, "a", "b").select(jaccard_similarity(*anchor_sets))
    )
    assert [value for (value,) in actual] == pytest.approx(
        [case[2] for case in cases], abs=0.03
    )


def test_edge_case_fingerprints_match_only_for_equivalent_texts(spark):
    first, second = (
        collect_anchors(spark, texts)
        for texts in (EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[::-1] * 2)
    )
    assert first[::-1] * 2 == second and first[0] == first[1] == first[2]
    assert len(set(map(tuple, first))) == len(EDGE_CASE_TEXTS) - 2
    assert collect_anchors(spark, []) == []


def test_shared_passages_are_located_in_both_documents(spark):
    filler_a, filler_b, filler_c, shared = (
        random_text(random.Random(seed), 100) for seed in range(4)
    )
    texts = [f"{filler_a} {shared}", f"{filler_b} {filler_c} {shared} {filler_b}", None]
    fingerprints_df = with_fingerprint(
        documents(spark, [*enumerate(texts), (0, texts[0]), (None, filler_a)])
    )
    pairs_df = make_dataframe(spark, [(0, 1), (0, 1), (0, 2), (0, 7)], "a", "b")
    (passage,) = find_shared_passages(fingerprints_df, pairs_df).collect()
    assert (passage.a, passage.b, passage.start_b - passage.start_a) == (0, 1, 100)
    assert (
        100 <= passage.start_a < 104 and 196 < passage.start_a + passage.length <= 200
    )
