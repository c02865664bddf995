"""Load stages as standalone jobs, for use with a scheduler or with deliveries stored as tables.

Each job reads its tables from `location` and writes to `output`, by default a scratch folder.
Jobs that insert rows start from the existing dimensions and facts at `location`. To update those
in place, pass the same warehouse as both `location` and `output`.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from playlog.ingest.load import Load
from playlog.ingest.loader import (
    with_single_file_no,
    continue_from,
    join_fact_dimensions,
    load_staged,
    new_load,
)
from playlog.plans import staging
from playlog.plans.validation import select_accepted, select_rejected, validate_lines
from playlog.schemas import (
    DIM_TRACK,
    DIM_USER,
    FACT_LISTEN,
    PARSED_LISTENS,
    REJECTED_LINES,
    STG_LISTENS,
    STG_LISTENS_DEDUP,
    Table,
)
from playlog.sources.scratch import materialize, short_lived
from playlog.sources.store import Store
from playlog.sources.tables import read_listen_lines, read_table

log = logging.getLogger(__name__)


def parse_listen_lines(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Validate and normalise JSON lines, and store the accepted ones as flat rows."""
    observation = Observation()
    store = Store(spark, output)
    lines = validate_lines(read_listen_lines(spark, location))
    lines = lines.drop("line_text").observe(
        observation, count("reason").alias("skipped")
    )
    with store.step("parse") as step:
        num_written = step.replace(PARSED_LISTENS, select_accepted(lines))
        step.details.update(observation.get)
    log.info("wrote %d lines and skipped %d", num_written, step.details["skipped"])
    return store.read(PARSED_LISTENS)


def quarantine_rejected_lines(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Store invalid lines with their source location and rejection reason for later repair."""
    lines = validate_lines(read_listen_lines(spark, location))
    return Store(spark, output).replace(REJECTED_LINES, select_rejected(lines))


def dedup_staging(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Overwrite stg_listens_dedup with distinct staged rows that have user, track and timestamp."""
    deduplicated = staging.deduplicate(read_table(spark, location, STG_LISTENS))
    return Store(spark, output).replace(STG_LISTENS_DEDUP, deduplicated)


def upsert_user_dimension(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Insert new staged users into dim_user; return all rows with an `is_new` flag."""
    load, listens = _begin(spark, location, output)
    existing = load.warehouse.read(DIM_USER)
    load.run_stage("users", load.add_users, listens)
    return _union_with_new_flag(existing, load, DIM_USER)


def upsert_track_dimension(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Insert every name variant of new staged tracks into dim_track.

    Returns all rows with an `is_new` flag.
    """
    load, listens = _begin(spark, location, output)
    existing = load.warehouse.read(DIM_TRACK)
    load.run_stage("tracks", load.add_tracks, listens)
    return _union_with_new_flag(existing, load, DIM_TRACK)


def insert_new_facts(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Append and return new staged listens whose user and track exist in the dimensions."""
    load, listens = _begin(spark, location, output)
    with short_lived():
        deduplicated = materialize(listens.distinct().drop("track_name", "artist_name"))
        load.run_stage("facts", load.add_facts, deduplicated)
    return load.rows(FACT_LISTEN).select(
        "listen_sk", "user_sk", "track_sk", "listened_at"
    )


def ingest_staged_delivery(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Merge stg_listens into the star schema and return the new facts with dimension attributes."""
    warehouse = continue_from(spark, location, output)
    load = load_staged(read_table(spark, location, STG_LISTENS), warehouse)
    return join_fact_dimensions(warehouse, load.rows(FACT_LISTEN))


def _begin(
    spark: SparkSession, location: str, output: str | None
) -> tuple[Load, DataFrame]:
    listens = with_single_file_no(
        staging.filter_complete(read_table(spark, location, STG_LISTENS))
    )
    return new_load(continue_from(spark, location, output)), listens


def _union_with_new_flag(existing: DataFrame, load: Load, table: Table) -> DataFrame:
    inserted = load.rows(table).drop("file_no").withColumn("is_new", lit(True))
    return (
        existing.withColumn("is_new", lit(False))
        .unionByName(inserted)
        .drop("created_at")
    )
