"""Test word and shingle hashes against pure-Python tokenization."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playlog.llm.words import ALPHANUMERIC, NON_SPACE, Hashes, shingle_sets, word_hashes
from tests.llm.texts import EDGE_CASE_TEXTS, words_of

TEXTS = st.lists(st.none() | st.text("aaaAb0_.É é\t\n\x00😀", max_size=40), max_size=8)
WORD_PATTERNS = {
    NON_SPACE: r"[^\x20\x09-\x0D]+",
    ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


def split_hashes_by_text(hashes: Hashes) -> list[list[int]]:
    return [hashes.values[start:end].tolist() for start, end in pairwise(hashes.bounds)]


@given(TEXTS, st.sampled_from(list(WORD_PATTERNS)))
@settings(deadline=None, database=None, derandomize=True)
def test_hashes_are_equal_iff_words_are_equal(texts, word_bytes):
    hashed = split_hashes_by_text(
        word_hashes(pa.array(["cut off", *texts], pa.string())[1:], word_bytes)
    )
    tokenized = [words_of(text, WORD_PATTERNS[word_bytes]) for text in texts]
    assert list(map(len, hashed)) == list(map(len, tokenized))
    pairs = {
        pair for hashes, words in zip(hashed, tokenized) for pair in zip(hashes, words)
    }
    assert (
        len(pairs)
        == len({digest for digest, _ in pairs})
        == len({word for _, word in pairs})
    )


def test_shingle_overlap_matches_word_ngram_overlap():
    texts = [
        *EDGE_CASE_TEXTS,
        "two one",
        "one two three four",
        "one one one",
        "one one",
    ]
    hash_sets = list(map(set, split_hashes_by_text(shingle_sets(pa.array(texts), 3))))
    ngram_sets = [
        {tuple(words[pos : pos + 3]) for pos in range(max(len(words) - 2, bool(words)))}
        for words in map(words_of, texts)
    ]
    overlaps = [
        [len(a & b) for a in sets for b in sets] for sets in (hash_sets, ngram_sets)
    ]
    assert overlaps[0] == overlaps[1]
