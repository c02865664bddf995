"""Compare cross-parsing with naive substring search, and check accuracy on held-out documents."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from playlog.llm.language_id import (
    fit_languages,
    filter_known_languages,
    predict_language,
)
from playlog.llm.queries import language_id
from playlog.llm.suffix_automaton import build_automaton, count_phrases
from tests.llm.texts import EDGE_CASE_TEXTS, documents, read_stored_rows
from tests.support import collect_rows

LABELLED_DOCS = [
    (1, "the quick brown fox jumps over the lazy dog", "en"),
    (2, "der schnelle braune Fuchs springt über den faulen Hund", "de"),
    (3, "быстрая бурая лиса прыгает через ленивую собаку", "ru"),
    (4, "without a label", None),
    (5, "12 34", "digits"),
    (None, None, "en"),
]


def predict_languages(spark, model, texts: list) -> list[tuple]:
    docs_df = documents(spark, enumerate(texts))
    predictions_df = docs_df.select(
        "doc_id", predict_language(col("text"), model).alias("of")
    )
    return [
        row[1:] for row in sorted(collect_rows(predictions_df.select("doc_id", "of.*")))
    ]


@given(
    st.text("abc", min_size=1, max_size=80), st.text("abcd", min_size=1, max_size=40)
)
@settings(deadline=None, database=None, derandomize=True)
def test_phrase_count_matches_greedy_substring_search(reference, text):
    n_phrases, phrase = 0, "?"
    for letter in text:
        phrase += letter
        if phrase not in reference:
            n_phrases, phrase = n_phrases + 1, letter
    byte_column = np.frombuffer(text.encode(), np.uint8)[:, None]
    assert count_phrases(build_automaton(reference.encode()), byte_column).tolist() == [
        n_phrases
    ]


def test_predicts_language_of_held_out_documents(spark, sample_tables):
    labels = dict(read_stored_rows(sample_tables, "documents", "doc_id", "lang"))
    rows = language_id(spark, sample_tables).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and len(is_correct) > 200
    assert np.mean(is_correct) >= 0.99
    assert all(0.25 <= row.score <= 1 for row in rows)


def test_prediction_uses_full_text_of_long_documents(spark):
    model = fit_languages(documents(spark, LABELLED_DOCS))
    texts = [
        "ÜBER DEN HUND!",
        "ЛИСА",
        "the lazy dog " * 9000 + "den faulen Hund " * 20_000,
    ]
    assert [lang for lang, *_ in predict_languages(spark, model, texts)] == [
        "de",
        "ru",
        "de",
    ]


def test_low_phrase_cost_does_not_favor_language_with_little_training_data(spark):
    rng = random.Random(1)
    *train_texts, test_text = (
        "".join(rng.choices("abcdefghijklmnop ", k=500)) for _ in range(40)
    )
    rows = [(0, "z", "rare"), *((1, text, "usual") for text in train_texts)]
    model = fit_languages(documents(spark, rows))
    assert predict_languages(spark, model, [test_text])[0][0] == "usual"


def test_only_texts_without_letters_are_undetermined(spark):
    predictions = predict_languages(
        spark, fit_languages(documents(spark, LABELLED_DOCS)), EDGE_CASE_TEXTS
    )
    for text, (lang, score, _) in zip(EDGE_CASE_TEXTS, predictions):
        has_letter = any(map(str.isalpha, text or ""))
        assert lang in (
            {"en", "de", "ru"} if has_letter else {"und"}
        ) and has_letter == (score > 0)


def test_ties_are_broken_alphabetically(spark):
    model = fit_languages(
        documents(spark, [(1, "same text", "b"), (2, "same text", "a")] * 3)
    )
    assert predict_languages(spark, model, ["same"]) == [("a", 0.5, 6.0)]


def test_references_are_bounded_and_do_not_depend_on_partitioning(spark, sample_tables):
    docs_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    original, repartitioned = (
        fit_languages(df, 2048).automata.value
        for df in (docs_df, docs_df.repartition(5))
    )
    assert all(1000 < length < 2 * 2048 for length, *_ in original)
    np.testing.assert_equal(original, repartitioned)


@pytest.mark.parametrize(
    "labelled, kept", [(LABELLED_DOCS, [1, 1, None]), ([], [1, 1, None, 2])]
)
def test_filter_keeps_rows_in_known_languages(spark, labelled, kept):
    rows = [
        (1, "the dog"),
        (1, "the dog"),
        (None, "der Hund"),
        (2, "这是中文"),
        (3, "1"),
        (4, None),
    ]
    docs_df = documents(spark, rows)
    filtered_df = filter_known_languages(
        docs_df, fit_languages(documents(spark, labelled))
    )
    assert (
        filtered_df.columns == docs_df.columns
        and [row.doc_id for row in filtered_df.collect()] == kept
    )


def test_handles_empty_training_and_prediction_inputs(spark):
    model = fit_languages(documents(spark, []))
    assert predict_languages(spark, model, ["text"]) == [("und", 0, 0)]
    assert predict_languages(spark, model, []) == []
