"""Compare suffix arrays with naive sorting, and benchmark matches with brute-force n-gram lookup."""

import hashlib
import random
from collections import defaultdict
from difflib import SequenceMatcher

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from playlog.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    find_longest_matches,
    count_matched_words,
)
from playlog.llm.queries import benchmark_contamination
from playlog.llm.suffix_array import sort_suffixes
from tests.llm.texts import (
    ITEMS,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_stored_rows,
    make_stress_session,
    words_of,
)
from tests.support import collect_rows

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(
    rows: list[tuple], items: list[tuple], window: int
) -> dict:
    """Return each document's word count, matched word count and matching benchmark item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text, WORD)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[tuple(words[start : start + window])].add(str(item_id))
    results, lengths = {}, set(map(len, ngram_index))
    for doc_id, text in rows:
        words = words_of(text, WORD)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        results[doc_id] = (len(words), len(matched_positions), matched_item_ids)
    return results


@given(st.lists(st.sampled_from([0, 1, 1, 1, 1, 1, 1, 2**30]), max_size=120))
@settings(deadline=None, database=None, derandomize=True)
def test_suffixes_are_sorted_up_to_separator(words):
    text = [*words, 0]
    suffix_array = sort_suffixes(np.array(text, np.int32)).tolist()
    assert sorted(suffix_array) == [offset for offset, word in enumerate(text) if word]
    suffixes = [text[offset : text.index(0, offset)] for offset in suffix_array]
    assert suffixes == sorted(suffixes)


def test_report_matches_brute_force(spark, sample_tables):
    rows = read_stored_rows(sample_tables, "documents", "doc_id", "text")
    items = read_stored_rows(sample_tables, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(ids),
            hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(),
        )
        for doc_id, (n_words, n_matched, ids) in brute_force_contamination(
            rows, items, 10
        ).items()
    ]
    report = sorted(collect_rows(benchmark_contamination(spark, sample_tables)))
    assert [row[:6] for row in report] == [
        (*row, row[2] > 0) for row in sorted(expected)
    ]
    assert any(row[2] for row in expected)


def test_repetitive_and_edge_case_texts_match_across_benchmark_blocks(spark):
    rng = random.Random(1)
    session = make_stress_session(spark)
    rows = [
        *enumerate(
            EDGE_CASE_TEXTS
            + [random_text(rng, rng.randrange(80), 7) for _ in range(99)]
        )
    ]
    texts = [
        None,
        "?!",
        "ONE, two",
        "again " * 300,
        *(random_text(rng, 15, 7) for _ in range(9)),
    ]
    items = [*enumerate(texts), (2, "é é"), (None, "12-34")]

    docs_df = documents(session, rows + rows[:20])
    benchmark_df = documents(session, items * 2, ITEMS)
    matches_df = find_benchmark_matches(
        docs_df, benchmark_df, window=5, block_bytes=2000
    )
    report = matches_df.withColumn("hit", count_matched_words(col("matches"))).collect()
    assert len(report) == len(rows)
    assert brute_force_contamination(rows, items, 5) == {
        row.doc_id: (
            row.n_words,
            row.hit,
            {str(match.item_id) for match in row.matches},
        )
        for row in report
    }


def test_matches_are_maximal_and_never_span_documents(spark):
    benchmark_df = documents(spark, [(7, "a b c d e f g")], ITEMS)
    docs_df = documents(spark, [(1, "x x B, c; d e f x a b c"), (2, "a b"), (3, "c d")])
    actual = find_benchmark_matches(docs_df, benchmark_df, window=3).collect()
    assert {row.doc_id: list(map(tuple, row.matches)) for row in actual} == {
        1: [(2, 5, "7", 1), (8, 3, "7", 0)],
        2: [],
        3: [],
    }


def test_longest_matches_are_longest_common_substrings(spark):
    rng = random.Random(2)
    session = make_stress_session(spark)
    texts, items = (
        [random_text(rng, 40, 9).split() for _ in range(size)] for size in (90, 8)
    )
    docs_df = documents(session, enumerate(map(" ".join, texts)))
    benchmark_df = documents(
        session, [*enumerate(map(" ".join, items)), (99, "absent")], ITEMS
    )
    actual = collect_rows(find_longest_matches(docs_df, benchmark_df))
    assert len(actual) == len(items)
    for item_id, length, item_start, doc_id, start in actual:
        item = items[int(item_id)]
        matches = (
            SequenceMatcher(None, item, text).find_longest_match() for text in texts
        )
        assert length == max(match.size for match in matches)
        assert (
            item[item_start : item_start + length]
            == texts[doc_id][start : start + length]
        )


def test_drop_contaminated_filters_per_row_and_preserves_columns(spark):
    clean_rows = [(1, "clean"), (None, None), (2, ""), (2, "")]
    docs_df = documents(spark, [(1, "A b!"), (None, "a b"), *clean_rows])
    clean_df = drop_contaminated(docs_df, documents(spark, [(1, "a b")], ITEMS))
    assert clean_df.columns == docs_df.columns
    assert collect_rows(clean_df.select("doc_id", "text")) == clean_rows


def test_empty_inputs_return_no_matches(spark):
    docs_df = documents(spark, [(1, "a")])
    benchmark_df = documents(spark, [(1, "a")], ITEMS)
    assert collect_rows(
        find_benchmark_matches(docs_df, documents(spark, [], ITEMS))
    ) == [(1, 1, [])]
    assert find_benchmark_matches(documents(spark, []), benchmark_df).isEmpty()
