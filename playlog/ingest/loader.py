"""Entry points that load files or staged rows into a warehouse. All are safe to rerun."""

import logging
from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playlog.ingest.load import CsvLoad, FileLoad, Load, get_parsed_loads
from playlog.operators.sizing import broadcast_if_small
from playlog.plans.star import Star
from playlog.schemas import FACT_LISTEN, LISTEN_COLUMNS, STG_LISTENS
from playlog.sources import landing
from playlog.sources.lines import LandedFile
from playlog.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FILES_PER_LOAD = 10_000


def continue_from(spark: SparkSession, location: str, output: str | None) -> Warehouse:
    """Open the warehouse at `location`, or initialise one at `output` from its plain tables."""
    if not Warehouse.exists(spark, location):
        return Warehouse(spark, output).adopt(location)
    if output != location:
        raise ValueError(
            f"a warehouse is only changed in place: pass output={location}"
        )
    return Warehouse(spark, location)


def load_file(path: str, warehouse: Warehouse, retries: int = 1) -> list[FileLoad]:
    """Load one newline-delimited JSON file."""
    return load_files(
        [landing.find_file(warehouse.spark, path)], warehouse, retries=retries
    )


def load_folder(
    folder: str,
    warehouse: Warehouse,
    recursive: bool = True,
    files_per_load: int = FILES_PER_LOAD,
    retries: int = 1,
    skip: Collection[str] = (),
) -> list[FileLoad]:
    """Load all `.json` files in a folder in path order, regardless of their base names.

    If `recursive` is set, include subfolders, except those named in `skip`.
    """
    files = landing.find_json_files(warehouse.spark, folder, recursive, skip)
    return load_files(files, warehouse, files_per_load, retries)


def load_csv(
    path: str, warehouse: Warehouse, skip: Collection[str] = ()
) -> list[FileLoad]:
    """Load a CSV file, or all files under a folder in path order.

    Malformed records are written to rejected_lines and counted in load_log.
    """
    return load_files(_list_csv_files(path, warehouse, skip), warehouse, kind=CsvLoad)


def load_files(
    files: list[LandedFile],
    warehouse: Warehouse,
    files_per_load: int = FILES_PER_LOAD,
    retries: int = 1,
    kind: type[FileLoad] = FileLoad,
) -> list[FileLoad]:
    """Resume interrupted loads, then load any new files; return the loads that ran.

    `files_per_load` sets the batch size and has no effect on rows or keys. A stage that still
    fails after `retries` raises, and the remaining files are left for the next run. A load that
    stopped before its files were parsed has stored nothing and is abandoned, so the file that
    caused the failure can be fixed or removed.
    """
    warehouse.create_tables()
    parsed_loads = get_parsed_loads(warehouse, retries)
    seen = {file.fingerprint for load in parsed_loads for file in load.files}
    new_files = [file for file in files if file.parts and file.fingerprint not in seen]

    loads = [load for load in parsed_loads if not load.has_finished("report")]
    for start in range(0, len(new_files), files_per_load):
        loads.append(
            kind(warehouse, new_files[start : start + files_per_load], retries)
        )
    for load in loads:
        load.run()
    return loads


def stage_csv(path: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite stg_listens with the records of a CSV file or folder, and return the table.

    Malformed records are counted and written to rejected_lines.
    """
    load = CsvLoad(warehouse, _list_csv_files(path, warehouse))
    with warehouse.step("csv") as step:
        log.info("staged %d rows from %s", load.read_into(step, STG_LISTENS), path)
    return warehouse.read(STG_LISTENS)


def load_staged(
    staged: DataFrame, warehouse: Warehouse, load_id: str | None = None
) -> Load:
    """Merge rows that have the five staging columns. A `load_id` makes the load resumable."""
    load = new_load(warehouse, load_id)
    load.merge(with_single_file_no(staged))
    return load


def new_load(warehouse: Warehouse, load_id: str | None = None) -> Load:
    """Create a load for staged rows rather than files."""
    warehouse.create_tables()
    return Load(warehouse, f"rows-{load_id or uuid4().hex[:20]}")


def with_single_file_no(listens: DataFrame) -> DataFrame:
    """Mark listens as coming from a single file."""
    return listens.select(*LISTEN_COLUMNS, lit(1).alias("file_no"))


def facts_by_file(warehouse: Warehouse, loads: list[FileLoad]) -> DataFrame:
    """Return the facts inserted by `loads`, with their dimension attributes and `file_path`."""
    facts = warehouse.written_by(FACT_LISTEN.plus("file_path string"), [])
    for load in loads:
        inserted = load.rows(FACT_LISTEN).join(
            broadcast_if_small(load.file_names), "file_no"
        )
        facts = facts.unionByName(inserted.drop("file_no"))
    return join_fact_dimensions(warehouse, facts, "file_path")


def join_fact_dimensions(
    warehouse: Warehouse, facts: DataFrame | None = None, *extra_cols: str
) -> DataFrame:
    """Join `facts` (by default the whole fact table) to the user and track dimensions."""
    star = Star(warehouse.read)
    track_cols = ("track_id", "track_name", "artist_name")
    joined = (star if facts is None else star.with_facts(facts)).named_listens(
        *track_cols
    )
    key_cols = ("listen_sk", "user_sk", "user_id", "track_sk")
    return joined.select(*key_cols, *track_cols, "listened_at", *extra_cols)


def _list_csv_files(
    path: str, warehouse: Warehouse, skip: Collection[str] = ()
) -> list[LandedFile]:
    """List all non-empty files, which excludes marker files such as `_SUCCESS`."""
    files = landing.find_every_file(warehouse.spark, path, skip)
    return [file for file in files if any(part.size for part in file.parts)]
