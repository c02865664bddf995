"""Synthetic test documents covering typical inputs and edge cases."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import STRESS_SETTINGS, make_isolated_session

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
ITEMS = pa.schema({"item_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "one two",
    "one\ttwo\nthree",
    "É é İ ß 😀 \u00a0 \x00 \x1f",
    "é é İ ß 😀 \u00a0 \x00 \x1f",
    "12 34 ... !!",
    "x" * 30_000,
    "again " * 20_000,
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "a b block bucket component component_id count digest epoch found head identity key kept "
    "n_rows n_words offset part position row score seed set size stretch target taken "
    "text_key times odd.name"
).split()

_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


def words_of(text: str | None, word: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(word, (text or "").translate(_LOWER_CASE))


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate text with a long-tailed word frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random words deleted or replaced."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], [f"typo{rng.randrange(10**9)}"]])
    return " ".join(words)


def make_arrow_table(rows: Iterable[tuple], schema: pa.Schema = DOCUMENTS) -> pa.Table:
    """Build an Arrow table, filling missing trailing values with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema=DOCUMENTS
) -> DataFrame:
    """Build a DataFrame that includes all `CONFLICTING_COLUMNS` to expose name collisions."""
    extra_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in schema.names
    }
    return spark.createDataFrame(make_arrow_table(rows, schema)).withColumns(
        extra_columns
    )


def read_stored_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns)).to_pylist()
    return [tuple(row.values()) for row in rows]


def make_stress_session(spark: SparkSession) -> SparkSession:
    """Create a session with small Arrow batches and automatic broadcast joins disabled."""
    batch_settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    return make_isolated_session(spark, {**STRESS_SETTINGS, **batch_settings})
