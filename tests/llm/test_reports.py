"""Check that reports return one row per record and fixed columns for edge-case and empty inputs."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playlog.llm import queries
from tests.llm.texts import ITEMS, EDGE_CASE_TEXTS, documents, make_arrow_table
from tests.support import STRESS_SETTINGS, running

PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string()})
COLUMNS = {
    queries.near_duplicates: "doc_id n_shingles component_id kept",
    queries.language_id: "doc_id held_out lang_pred score mean_match",
    queries.language_model_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    queries.source_mix: "doc_id size source_size target taken source",
    queries.benchmark_contamination: (
        "doc_id n_words n_hit n_items items_sha256 contaminated longest_match"
    ),
    queries.url_verdicts: "page_id host path rule verdict",
    queries.personal_data_spans: "doc_id n_email n_ip n_card n_phone base_sha256 spans",
    queries.shuffled_shards: "doc_id size text_crc32 law shard slot grown_shard",
}


@pytest.fixture(
    scope="module", params=[EDGE_CASE_TEXTS, [None], []], ids=["odd", "null", "empty"]
)
def size_and_results(request, spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("corpus")
    rows = list(enumerate(request.param))
    labelled_rows = [(*row, *[(None, None), ("en", "")][row[0] % 2]) for row in rows]
    documents(spark, labelled_rows).write.parquet(str(input_dir / "documents.parquet"))
    pq.write_table(make_arrow_table(rows[:-1], ITEMS), input_dir / "benchmark.parquet")
    pq.write_table(make_arrow_table(rows, PAGES), input_dir / "pages.parquet")
    reports = {report.__name__: report for report in COLUMNS}
    with running(spark, reports, str(input_dir), STRESS_SETTINGS) as futures:
        yield len(rows), futures


@pytest.mark.parametrize("report", COLUMNS)
def test_one_row_per_record(size_and_results, report):
    n_rows, futures = size_and_results
    table = futures[report.__name__].result()
    assert table.column_names == COLUMNS[report].split()
    assert sorted(table[0].to_pylist()) == list(range(n_rows))
    columns_with_nulls = {name for name in table.column_names if table[name].null_count}
    assert columns_with_nulls <= {"source", "rule", "grown_shard"}
