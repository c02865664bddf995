"""Tests for source mixing: token targets, block packing and scheduling."""

import random
from collections import Counter, defaultdict

import pytest

from playlog.llm.mixing import (
    capped_targets,
    measure_corpus,
    mix_sources,
    mixed_documents,
)
from playlog.llm.queries import source_mix, build_standard_mix
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_stored_rows,
    make_stress_session,
    words_of,
)
from tests.support import collect_multiset, collect_rows

TARGETS = {"big": 3000.4, "small": 5000.0, None: 1000.0}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    sources = ["big"] * 400 + ["small"] * 100 + [None] * 60 + ["unwanted"] * 10
    return [
        (n, random_text(rng, rng.randrange(60)), None, name)
        for n, name in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def pieces(spark, rows) -> list:
    mix = mix_sources(measure_corpus(documents(spark, rows)), TARGETS, block_tokens=16)
    return mix.pieces.orderBy("slot", "place").collect()


def test_excess_from_capped_sources_is_redistributed():
    sizes = {"a": 10, "b": 100, "c": 1000, "d": 5}
    weights = {"a": 3, "b": 1, "c": 2}
    assert capped_targets(sizes, weights, 920, 2) == {
        "a": 20,
        "b": 200,
        "c": 700,
        "d": 0,
    }
    assert capped_targets(sizes, weights, 320, 2) == {
        "a": 20,
        "b": 100,
        "c": 200,
        "d": 0,
    }
    assert capped_targets(sizes, weights, 9999, 2) == {
        "a": 20,
        "b": 200,
        "c": 2000,
        "d": 0,
    }


def test_slots_hold_fixed_size_single_source_blocks(pieces):
    tokens_by_slot, source_by_slot = Counter(), {}
    for piece in pieces:
        assert piece.place == tokens_by_slot[piece.slot] and piece.tokens > 0
        assert source_by_slot.setdefault(piece.slot, piece.source) == piece.source
        tokens_by_slot[piece.slot] += piece.tokens
    assert list(tokens_by_slot) == list(range(188 + 313 + 63))
    assert Counter(tokens_by_slot.values()) == {16: len(tokens_by_slot) - 3, 8: 3}


def test_every_schedule_prefix_approximates_target_proportions(pieces):
    schedule = list({piece.slot: piece.source for piece in pieces}.values())
    totals = Counter(schedule)
    running_counts = Counter()
    for length, source in enumerate(schedule, 1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[s] - length * totals[s] / len(schedule)) < 3
            for s in totals
        )


def test_documents_are_read_contiguously_and_reshuffled_each_epoch(pieces, rows):
    tokens_read = Counter()
    order_by_epoch = defaultdict(list)
    for piece in pieces:
        assert piece.first_token == tokens_read[piece.doc_id, piece.epoch]
        tokens_read[piece.doc_id, piece.epoch] += piece.tokens
        if piece.source == "small" and not piece.first_token:
            order_by_epoch[piece.epoch].append(piece.doc_id)
    assert (
        sum(
            tokens < len(words_of(rows[n][1])) for (n, _), tokens in tokens_read.items()
        )
        <= 3
    )
    assert sorted(order_by_epoch[0]) == [
        n for n, text, _, source in rows if source == "small" and text
    ]
    assert (
        order_by_epoch[0] != sorted(order_by_epoch[0])
        and order_by_epoch[1] != order_by_epoch[0][: len(order_by_epoch[1])]
    )


def test_mix_is_deterministic_per_seed(spark, rows, pieces):
    corpus = measure_corpus(
        documents(make_stress_session(spark), rows[::-1] + rows[:9]).repartition(5)
    )
    assert collect_multiset(mix_sources(corpus, TARGETS, 16).pieces) == Counter(
        map(tuple, pieces)
    )
    assert collect_multiset(mix_sources(corpus, TARGETS, 16, seed=1).pieces) != Counter(
        map(tuple, pieces)
    )


def test_source_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = [None, "😀", "\uffff", "a", "B", ""]
    rows = [(n, "word " * 60, None, source) for n, source in enumerate(sources)]
    mix = build_standard_mix(documents(spark, rows))
    targets = dict(collect_rows(mix.documents.select("source", "target")))
    assert targets == {"": 120, "B": 50, "a": 100, "\uffff": 120, "😀": 50, None: 100}


def test_report_meets_each_target_to_the_nearest_token(spark, sample_tables):
    texts = dict(read_stored_rows(sample_tables, "documents", "doc_id", "text"))
    report = source_mix(spark, sample_tables).collect()
    sampled_tokens = Counter()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    for row in report:
        assert (
            row.size == len(words_of(texts[row.doc_id])) and row.taken <= 2 * row.size
        )
        sampled_tokens[row.source, row.target] += row.taken
    assert all(
        abs(n_tokens - target) <= 0.5
        for (_, target), n_tokens in sampled_tokens.items()
    )
    assert sum(target for _, target in sampled_tokens) == pytest.approx(
        1.5 * sum(r.size for r in report)
    )


def test_edge_case_rows_are_upsampled_intact_with_all_columns(spark):
    docs_df = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (99, None, None, "wordless")],
    )
    corpus = measure_corpus(docs_df)
    mix = mix_sources(corpus, {None: 2 * corpus.sizes[None], "wordless": 5})
    mixed_df = mixed_documents(docs_df, mix)
    nonempty_doc_ids = [
        None,
        *(n for n, text in enumerate(EDGE_CASE_TEXTS) if words_of(text)),
    ]
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        2 * nonempty_doc_ids
    )


def test_empty_input_returns_empty_mix(spark):
    mix = build_standard_mix(documents(spark, []))
    assert mix.pieces.isEmpty() and mix.documents.isEmpty()
