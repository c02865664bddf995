"""Run streaming queries with exactly-once table updates."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from playlog.operators.pruning import filter_new_listens
from playlog.plans.star import Star
from playlog.schemas import FACT_LISTEN, Table
from playlog.sources import filesystem
from playlog.sources.store import Step, Store
from playlog.sources.tables import UNLIMITED_FILE_AGE, read_star, stream_table
from playlog.sources.warehouse import Warehouse


def run_batches(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> None:
    """Call `process_batch(batch_df, batch_id)` per micro-batch. Failures may cause a replay."""
    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode("update")
    writer = writer.option("checkpointLocation", checkpoint_path)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_in_steps(
    stream_df: DataFrame,
    store: Store,
    job: str,
    process_batch: Callable[[DataFrame, Step], object],
    every: str | None = None,
) -> None:
    """Call `process_batch(batch_df, step)` on new or updated rows, one atomic step per batch."""
    checkpoint_path = f"{store.location}/_checkpoints/{job}"
    if store.find(f"{job}-0") and not filesystem.exists(store.spark, checkpoint_path):
        # Batch IDs would restart at 0, so new batches would be skipped as already committed.
        raise RuntimeError(
            f"{job} has lost its checkpoint in {store.location}; use a new output"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        step_name = f"{job}-{batch_id}"
        if store.find(step_name):
            # This batch is already committed, but stateful operators must still process it.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.step(step_name) as step:
            process_batch(batch_df, step)

    run_batches(stream_df, checkpoint_path, commit_batch, every)


def stream_new_facts(
    location: str,
    store: Store,
    job: str,
    process_batch: Callable[[Star, Step], None],
    every: str | None = None,
) -> None:
    """Call `process_batch(star, step)` with each batch of new facts and the current dimensions.

    A warehouse is streamed through its journal, so facts from uncommitted loads are not visible.
    """
    spark = store.spark

    def process_facts(facts_df: DataFrame, step: Step) -> None:
        process_batch(read_star(spark, location).with_facts(facts_df), step)

    def process_entries(entries_df: DataFrame, step: Step) -> None:
        warehouse = Warehouse(spark, location)
        file_names = {name for (name,) in entries_df.collect()}
        committed = [
            entry for entry in warehouse.entries if entry.file_name in file_names
        ]
        process_batch(
            Star(warehouse.read).with_facts(warehouse.facts_added_by(committed)), step
        )

    if not Warehouse.exists(spark, location):
        run_in_steps(
            stream_table(spark, location, FACT_LISTEN), store, job, process_facts, every
        )
        return
    if filesystem.qualify_path(spark, location) == filesystem.qualify_path(
        spark, store.location
    ):
        raise ValueError("a report cannot be kept inside the warehouse that it follows")
    reader = spark.readStream.options(
        pathGlobFilter="*.json", maxFileAge=UNLIMITED_FILE_AGE
    )
    journal_path = filesystem.literal(Warehouse(spark, location).journal.folder)
    journal_df = reader.text(journal_path, recursiveFileLookup=True)
    run_in_steps(
        journal_df.select("_metadata.file_name"), store, job, process_entries, every
    )


def append_new_listens(listens_df: DataFrame, step: Step, table: Table) -> DataFrame:
    """Append and return the distinct listens not already in a month-partitioned table."""
    new_df = listens_df.distinct()
    if step.store.folders(table.name):
        new_df = filter_new_listens(new_df, step.store.read(table), listens_df.columns)
    step.append(table, new_df)
    return step.written(table)
