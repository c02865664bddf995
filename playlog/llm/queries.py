"""Corpus reports. Each applies one operator to a whole table and returns one row per record."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    col,
    concat_ws,
    crc32,
    ifnull,
    length,
    lit,
    sha2,
    size,
    transform,
    zeroifnull,
)

from playlog.llm.decontamination import find_benchmark_matches, count_matched_words
from playlog.llm.katz import fit_katz, score_documents
from playlog.llm.language_id import fit_languages, predict_language
from playlog.llm.mixing import Mix, capped_targets, measure_corpus, mix_sources
from playlog.llm.near_duplicates import near_duplicate_groups
from playlog.llm.personal_data import PII_KINDS, with_pii_spans
from playlog.llm.sharding import write_shards
from playlog.llm.tables import read_corpus_table
from playlog.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from playlog.operators.sizing import repartition_if_small
from playlog.sources import filesystem
from playlog.sources.scratch import create_scratch_folder

SHARDS = 24

# Weights are assigned to sources round-robin. `MIX_SIZE` is a multiple of the corpus size.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SIZE = 1.5
MAX_EPOCHS = 2

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose three-word shingles overlap by 85% or more, and keep one per group."""
    docs = read_corpus_table(spark, folder, "documents")
    return near_duplicate_groups(docs, width=3, threshold=0.85).drop("n_rows")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_corpus_table(spark, folder, "documents")
    is_held_out = _assign_fold(4) == 2
    prediction = predict_language(
        col("text"), fit_languages(docs.where(~is_held_out))
    ).alias("found")
    labeled = repartition_if_small(docs, "doc_id").select(
        "doc_id", is_held_out.alias("held_out"), prediction
    )
    return labeled.select("doc_id", "held_out", "found.*")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a Katz bigram model, holding out 10% of them from training."""
    docs = read_corpus_table(spark, folder, "documents")
    is_held_out = _assign_fold(10) == 0
    model = fit_katz(docs.where(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words `build_standard_mix` samples from each document."""
    mix = build_standard_mix(read_corpus_table(spark, folder, "documents"))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def build_standard_mix(docs: DataFrame) -> Mix:
    """Mix sources by `SOURCE_WEIGHTS` to `MIX_SIZE` times the corpus, up to `MAX_EPOCHS` each."""
    corpus = measure_corpus(docs)
    weights = dict(zip(corpus.sizes, cycle(SOURCE_WEIGHTS)))
    token_budget = MIX_SIZE * sum(corpus.sizes.values())
    return mix_sources(
        corpus, capped_targets(corpus.sizes, weights, token_budget, MAX_EPOCHS)
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and the items matched."""
    docs = repartition_if_small(read_corpus_table(spark, folder, "documents"), "doc_id")
    with_matches = find_benchmark_matches(
        docs, read_corpus_table(spark, folder, "benchmark"), window=10
    )
    item_ids = array_sort(array_distinct("matches.item_id"))
    return with_matches.select(
        "doc_id",
        "n_words",
        count_matched_words(col("matches")).alias("n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size("matches") > 0).alias("contaminated"),
        zeroifnull(array_max("matches.length")).alias("longest_match"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the longest rule in `URL_RULES` that matches its URL."""
    verdicts = apply_url_rules(read_corpus_table(spark, folder, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's seed PII spans by kind, and list both seed and learned spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_seed_spans(kind: str) -> Column:
        return size(F.filter(seed_spans, lambda span: span.kind == kind)).cast("long")

    seed_spans = F.filter("spans", lambda span: ~span.is_learned)
    return with_pii_spans(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_seed_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def shuffled_shards(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the documents to `SHARDS` shuffled shards of equal row counts and return a manifest.

    `output` defaults to a scratch folder. A record's size is its text bytes plus 8 for its id.
    """
    path = output or f"{create_scratch_folder(spark)}/shards"
    schema = write_shards(read_corpus_table(spark, folder, "documents"), path, SHARDS)
    text_bytes = ifnull("text", lit("")).cast("binary")
    sharded = spark.read.schema(schema).parquet(filesystem.literal(path))
    return sharded.select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
