"""Read the tables in a corpus folder, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from playlog.sources import filesystem


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the `documents`, `benchmark`, `pages` or `conversations` table."""
    return spark.read.parquet(filesystem.literal(f"{folder}/{name}.parquet"))
