"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes the previous stage's output and the corpus directory. All stages except the last
preserve the input schema. See each stage's operator for how it handles edge cases. Empty input
produces empty output.

    spark-submit corpus_pipeline.py CORPUS_FOLDER NEW_OUTPUT_FOLDER
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from playlog.llm.decontamination import drop_contaminated
from playlog.llm.language_id import fit_languages, filter_known_languages
from playlog.llm.mixing import mixed_documents
from playlog.llm.near_duplicates import drop_near_duplicates
from playlog.llm.queries import SHARDS, build_standard_mix
from playlog.llm.sharding import shuffle_into_shards
from playlog.llm.tables import read_corpus_table
from playlog.session import build_session
from playlog.sources.scratch import keeps_only_result


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit on labelled languages and drop texts that are null, have no letters or match none."""
    return filter_known_languages(docs, fit_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (5-word shingle overlap >= 80%), keeping the lowest `doc_id`."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a whole shorter item."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight, emitting each document zero to two times."""
    return mixed_documents(docs, build_standard_mix(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows and add `shard` and `slot` columns."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


@keeps_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table, materializing each stage's output as Parquet."""
    docs, (*upstream_stages, (_, final_stage)) = (
        read_corpus_table(spark, sf_dir, "documents"),
        STAGES,
    )
    for _, stage in upstream_stages:
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    shards = run(build_session(), sys.argv[1]).sortWithinPartitions("shard", "slot")
    shards.write.partitionBy("shard").parquet(sys.argv[2])
