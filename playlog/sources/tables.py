"""Read tables from a warehouse or a folder of `<name>.parquet` tables."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playlog.operators.sizing import repartition_if_small
from playlog.plans.star import Star
from playlog.schemas import FACT_LISTEN, LISTEN_LINES, Table
from playlog.sources import filesystem
from playlog.sources.store import filter_by_day
from playlog.sources.warehouse import Warehouse, read_plain_table

# Limit the micro-batch size so a stream commits progress while processing a backlog.
BATCH_BYTES = 256 * 2**30

# By default, file streams ignore files more than a week older than the newest file.
UNLIMITED_FILE_AGE = "36500d"


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read a table using its declared schema."""
    return _get_table_reader(spark, location)(table)


def read_listen_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the raw input lines, with enough partitions to parse them on every core."""
    return repartition_if_small(
        read_table(spark, location, LISTEN_LINES), "file_path", "line_no"
    )


def read_star(spark: SparkSession, location: str) -> Star:
    """Read both dimensions and the fact table. Warehouse reads share a consistent snapshot."""
    return Star(_get_table_reader(spark, location))


def read_star_of_day(spark: SparkSession, location: str, day: date) -> Star:
    """Read the star schema with one UTC day's facts. Warehouse reads skip other days' files."""
    if Warehouse.exists(spark, location):
        warehouse = Warehouse(spark, location)
        return Star(warehouse.read).with_facts(warehouse.read_day(FACT_LISTEN, day))
    star = Star(partial(read_plain_table, spark, location))
    return star.with_facts(filter_by_day(star.facts, FACT_LISTEN, day))


def stream_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the files arriving in `<folder>/<name>.parquet` as a stream."""
    if not filesystem.exists(spark, f"{folder}/{table.name}.parquet"):
        raise FileNotFoundError(
            f"there is no {table.name}.parquet to watch in {folder}"
        )
    # A glob can match a folder or a single file, whereas a literal path must be a folder.
    path_glob = f"{filesystem.literal(folder)}/{{{table.name}.parquet}}"
    reader = spark.readStream.schema(table.columns)
    return reader.options(
        maxBytesPerTrigger=BATCH_BYTES, maxFileAge=UNLIMITED_FILE_AGE
    ).parquet(path_glob)


def _get_table_reader(
    spark: SparkSession, location: str
) -> Callable[[Table], DataFrame]:
    if Warehouse.exists(spark, location):
        return Warehouse(spark, location).read
    return partial(read_plain_table, spark, location)
