"""Check that the two-pass shuffle is a complete, balanced, deterministic, uniform permutation."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import create_map, lit

from playlog.llm.queries import shuffled_shards
from playlog.llm.sharding import _fisher_yates, shuffle_into_shards
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    read_stored_rows,
    make_stress_session,
)
from tests.support import collect_multiset, collect_rows


def assert_balanced(assignments: list[tuple], shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots_by_shard[shard].append(slot)
    base_size, remainder = divmod(len(assignments), shards)
    for shard in range(shards):
        assert slots_by_shard[shard] == list(range(base_size + (shard < remainder)))


def ordered_doc_ids(docs_df, **kwargs) -> list:
    sharded_df = shuffle_into_shards(docs_df, 7, bucket_bytes=20_000, **kwargs)
    rows = sorted(collect_rows(sharded_df.select("shard", "slot", "doc_id")))
    assert_balanced([row[:2] for row in rows], 7)
    return [doc_id for *_, doc_id in rows]


def test_written_shards_contain_each_document_once(spark, sample_tables, tmp_path):
    output_dir = tmp_path / "shards"
    report = collect_rows(shuffled_shards(spark, sample_tables, str(output_dir)))
    assert sorted(row[:4] for row in report) == [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows")
        for doc_id, text in sorted(
            read_stored_rows(sample_tables, "documents", "doc_id", "text")
        )
    ]
    assert_balanced([row[4:6] for row in report], 24)
    for file in output_dir.glob("shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)
    with pytest.raises(AnalysisException, match="exists"):
        shuffled_shards(spark, sample_tables, str(output_dir))


def test_order_is_randomized_and_deterministic_per_seed(spark):
    rows = [(doc_id, "equal text") for doc_id in range(2000)]
    order = ordered_doc_ids(documents(spark, rows))
    assert sorted(order) == list(range(2000))
    assert abs(np.corrcoef(order, range(2000))[0, 1]) < 0.07
    assert abs(np.corrcoef(order[1:], order[:-1])[0, 1]) < 0.07
    assert (
        ordered_doc_ids(
            documents(make_stress_session(spark), rows[::-1]).repartition(5)
        )
        == order
    )
    assert ordered_doc_ids(documents(spark, rows), seed=1) != order


def test_bucket_permutations_are_uniformly_distributed():
    permutation_counts = Counter(
        tuple(_fisher_yates([0, 1, 2, 3], np.uint64(seed))) for seed in range(24_000)
    )
    assert len(permutation_counts) == 24 and all(
        880 < count < 1120 for count in permutation_counts.values()
    )


def test_duplicate_rows_are_distributed_across_all_buckets(spark):
    rows = [(-1, "flood")] * 1000 + [(i, "other") for i in range(2000)]
    order = ordered_doc_ids(documents(make_stress_session(spark), rows))
    assert Counter(order) == Counter(doc_id for doc_id, _ in rows)
    assert all(
        60 < order[start : start + 300].count(-1) < 140 for start in range(0, 3000, 300)
    )


def test_preserves_edge_case_rows_and_columns(spark):
    docs_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, None), (None, None), (3, "one")]
    )
    docs_df = docs_df.withColumn("tags", create_map(lit("k"), lit(1)))
    sharded_df = shuffle_into_shards(docs_df.withColumn("Shard", lit("old")), 24)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert collect_multiset(
        sharded_df.drop("shard", "slot", "tags")
    ) == collect_multiset(docs_df.drop("tags"))
    assert_balanced(collect_rows(sharded_df.select("shard", "slot")), 24)


def test_empty_input_returns_empty_shards(spark):
    assert ordered_doc_ids(documents(spark, [])) == []
