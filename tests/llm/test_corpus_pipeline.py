"""End-to-end tests of the five pipeline stages on a synthetic corpus with injected bad records."""

import random
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.test_sharding import assert_balanced
from tests.llm.texts import ITEMS, documents, mutate_text, make_arrow_table


def random_sentence(rng: random.Random, length: int) -> str:
    syllables = ["ta", "ke", "mi", "so", "ru", "na", "pe"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(length))


def run_pipeline(spark, input_dir, rows: list[tuple], items: list[tuple]):
    docs_df = documents(spark, rows)
    docs_df.write.parquet(str(input_dir / "documents.parquet"))
    pq.write_table(make_arrow_table(items, ITEMS), input_dir / "benchmark.parquet")
    result_df = corpus_pipeline.run(spark, str(input_dir))
    assert result_df.columns == [*docs_df.columns, "shard", "slot"]
    return result_df.collect()


def test_drops_bad_records_and_mixes_clean_documents_into_shards(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [random_sentence(rng, 200) for _ in range(40)]
    benchmark_text = random_sentence(rng, 30)
    bad_texts = [
        None,
        "",
        "123",
        clean_texts[0],
        mutate_text(rng, clean_texts[1], 2),
        f"{clean_texts[2][:99]} {benchmark_text}",
    ]
    rows = [
        (n, text, "xx", "ab"[n % 2]) for n, text in enumerate(clean_texts + bad_texts)
    ]
    rows += [rows[5], (None, "tatata", None, None), (99, "这是中文", None, "a")]

    result = run_pipeline(spark, tmp_path, rows, [(1, benchmark_text)])
    # The first source hits its two-epoch cap, leaving exactly one epoch for the second.
    assert Counter(row.doc_id for row in result) == {n: 2 - n % 2 for n in range(40)}
    assert all(
        row.text == clean_texts[row.doc_id] and row["count"] == "extra"
        for row in result
    )
    assert_balanced([(row.shard, row.slot) for row in result], 24)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []) == []
