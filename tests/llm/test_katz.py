"""Compare the sharded Katz backoff model with an in-memory reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from playlog.llm import blocks
from playlog.llm.katz import fit_katz, good_turing_discounts, score_documents
from playlog.llm.queries import language_model_scores
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_stored_rows,
    make_stress_session,
    words_of,
)
from tests.support import collect_rows

END = " "


class ReferenceKatz:
    """Textbook Katz backoff model that computes one probability at a time."""

    def __init__(self, texts: list, order: int):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for history, word in self.events(text):
                for start in range(order):
                    self.after[history[start:]][word] += 1
        self.spectra = defaultdict(Counter)
        for history, next_word_counts in self.after.items():
            self.spectra[len(history)].update(next_word_counts.values())
        self.shares, self.backoff = cache(self.shares), cache(self.backoff)

    def events(self, text: str | None) -> list[tuple]:
        tokens = (*[END] * (self.order - 1), *words_of(text), END)
        ends = range(self.order - 1, len(tokens))
        return [(tokens[end - self.order + 1 : end], tokens[end]) for end in ends]

    def kept(self, history_length: int, count: int) -> float:
        spectrum = self.spectra[history_length]
        if (
            count > 5
            or not spectrum[1]
            or not spectrum[count]
            or 6 * spectrum[6] == spectrum[1]
        ):
            return count
        cutoff_ratio = 6 * spectrum[6] / spectrum[1]
        adjusted_count = (count + 1) * spectrum[count + 1] / spectrum[count]
        discount = (adjusted_count / count - cutoff_ratio) / (1 - cutoff_ratio)
        return count * discount if 0 < discount <= 1 else count

    def shares(self, history: tuple) -> tuple[float, int]:
        counts = self.after[history].values()
        reserved_mass = sum(count - self.kept(len(history), count) for count in counts)
        return reserved_mass or 1, sum(counts) + (not reserved_mass)

    def unseen_words(self) -> int:
        return math.ceil(round(self.shares(())[0] / self.kept(0, 1), 6))

    def backoff(self, history: tuple) -> float:
        reserved_mass, total = self.shares(history)
        lower_order_mass = sum(
            self.probability(history[1:], word) for word in self.after[history]
        )
        return reserved_mass / total / (1 - lower_order_mass)

    def probability(self, history: tuple, word: str) -> float:
        reserved_mass, total = self.shares(history)
        if count := self.after[history][word]:
            return self.kept(len(history), count) / total
        if not history:
            return reserved_mass / total / self.unseen_words()
        return self.backoff(history) * self.probability(history[1:], word)

    def figures(self, text: str | None) -> tuple:
        ngrams, counts = self.events(text), self.after[()]
        smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
        return (
            len(ngrams),
            sum(word in counts for _, word in ngrams),
            sum(
                math.log10((counts[word] + 0.1) / smoothed_total) for _, word in ngrams
            ),
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def score_texts(spark, model, texts: list) -> np.ndarray:
    rows = collect_rows(score_documents(documents(spark, enumerate(texts)), model))
    return np.array([row[1:] for row in sorted(rows)])


@pytest.mark.parametrize("order, most_frequent", [(2, 2**20), (2, 0), (3, 40), (4, 40)])
def test_scores_match_reference_regardless_of_sharding(
    spark, monkeypatch, order, most_frequent
):
    monkeypatch.setattr(blocks, "FAN_OUT", order)
    rng = random.Random(order)
    session = make_stress_session(spark)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(120), 3000) for _ in range(150)),
    ]
    train_texts = texts[3:120] + texts[20:25]
    docs_df = documents(session, enumerate(train_texts))
    model = fit_katz(docs_df, order, shard_tokens=4000, most_frequent=most_frequent)
    reference = ReferenceKatz(train_texts, order)
    expected = list(map(reference.figures, texts))
    np.testing.assert_allclose(
        score_texts(session, model, texts), expected, rtol=1e-9, atol=1e-5
    )

    assert model.unseen_words == reference.unseen_words()
    for history, _ in reference.events(texts[-1])[:10] + reference.events(
        "again again"
    ):
        known_mass = sum(
            reference.probability(history, word) for word in reference.after[()]
        )
        unseen_mass = reference.unseen_words() * reference.probability(
            history, "never seen"
        )
        assert known_mass + unseen_mass == pytest.approx(1, abs=1e-9)


def test_discounts_reserve_mass_equal_to_singleton_count():
    spectrum = np.array([0, 1000, 300, 150, 90, 60, 45])
    reserved_mass = (1 - good_turing_discounts(spectrum)) * np.arange(7) @ spectrum
    assert reserved_mass == pytest.approx(1000)
    assert good_turing_discounts(spectrum)[1] == pytest.approx(
        (0.6 - 0.27) / (1 - 0.27)
    )


def test_report_trains_on_90_percent_and_beats_unigram_baseline(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    texts = dict(read_stored_rows(input_dir, "documents", "doc_id", "text"))
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceKatz(
        [text for doc_id, text in texts.items() if doc_id not in held_out], 2
    )

    rows = language_model_scores(spark, input_dir).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out
    )
    assert {row.train_tokens for row in rows} == {reference.after[()].total()}
    for row in rows:
        actual = (row.n_tokens, row.n_known, row.base_score, row.score)
        assert actual == pytest.approx(reference.figures(texts[row.doc_id]), rel=1e-9)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_scoring_aggregates_by_id_and_drops_null_ids(spark):
    docs_df = documents(spark, [(-(2**63), "a b"), (-(2**63), "a b"), (None, "c")])
    ((doc_id, n_tokens, n_known, *_),) = collect_rows(
        score_documents(docs_df, fit_katz(docs_df))
    )
    assert (doc_id, n_tokens, n_known) == (-(2**63), 6, 6)


def test_empty_tables(spark):
    model = fit_katz(documents(spark, []))
    assert score_texts(spark, model, ["a b", None]).tolist() == [
        [3, 0, 0, 0],
        [1, 0, 0, 0],
    ]
    assert score_texts(spark, model, []).size == 0
