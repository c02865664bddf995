"""Intermediate tables in the shared checkpoint folder, where they survive executor loss.

Each table gets a new, randomly named folder. It is deleted when the enclosing `short_lived` block
exits or, if there is none, when the application exits.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playlog.sources import filesystem
from playlog.sources.filesystem import TemporaryFolder

P = ParamSpec("P")

_active_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "open_block", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="playlog-"))
    return spark_context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a unique scratch folder under the checkpoint folder and return its path."""
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    if (folders := _active_scope.get()) is not None:
        folders.append(folder)
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads from it.

    This truncates the lineage like `checkpoint()`, and also gives downstream plans column pruning
    and accurate size statistics, which Spark uses to decide whether to broadcast.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    # Dictionary encoding slows the write and would make Spark underestimate a large table's size.
    rows.write.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(rows.schema).parquet(filesystem.literal(path))


def materialize_with_aggregates(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the result with aggregate values observed in the same pass."""
    observation = Observation()
    aliased_aggregates = (
        aggregate.alias(name) for name, aggregate in aggregates.items()
    )
    return materialize(rows.observe(observation, *aliased_aggregates)), observation.get


@contextmanager
def short_lived() -> Iterator[None]:
    """Delete the scratch folders and tables created within the block when it exits."""
    with _cleanup_on_exit() as folders, _track_folders_in(folders):
        yield


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete shuffle files when each query ends instead of waiting for GC."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, True)
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def keeps_only_result(job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to materialize its result and then delete its intermediate scratch tables."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with _cleanup_on_exit() as folders:
            with _track_folders_in(folders):
                result_df = job(*args, **kwargs)
            return materialize(result_df)

    return wrapper


@contextmanager
def _cleanup_on_exit() -> Iterator[list[TemporaryFolder]]:
    folders: list[TemporaryFolder] = []
    try:
        yield folders
    finally:
        for folder in folders:
            folder.remove()


@contextmanager
def _track_folders_in(folders: list[TemporaryFolder]) -> Iterator[None]:
    token = _active_scope.set(folders)
    try:
        yield
    finally:
        _active_scope.reset(token)
