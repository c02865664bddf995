"""Tests for streaming jobs with out-of-order input, restarts and a replayed micro-batch."""

import random
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from playlog.analytics.questions import rolling_active_users, top_users_by_listens
from playlog.definitions import load_definition
from playlog.ingest.steps import ingest_staged_delivery
from playlog.jobs import JOBS
from playlog.schemas import FACT_LISTEN
from playlog.sources.store import Store
from playlog.sources.warehouse import Warehouse
from playlog.streaming import reports
from tests import odd_rows
from tests.job_kinds import STREAM_DEFINITIONS
from tests.support import (
    add_rows,
    assert_same_table,
    collect_rows,
    run_sql,
    running,
    write_tables,
)

STREAM_INPUT_TABLES = {
    **dict.fromkeys(STREAM_DEFINITIONS, "stg_listens"),
    "stream_validate_lines": "listen_lines",
    "stream_top_users": "fact_listen",
    "stream_rolling_active_users": "fact_listen",
}


def uncommit_last_batch(output: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash just after the stream wrote its tables."""
    (commits_dir,) = output.glob("_checkpoints/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in commits_dir.iterdir():
        if file.name.lstrip(".").partition(".")[0] == str(last_batch_id):
            file.unlink()


def fed_in_pieces(name, spark, root):
    tables = odd_rows.build_input_tables()
    output = Path(root, name, "output")
    rows = tables.pop(STREAM_INPUT_TABLES[name])
    random.Random(name).shuffle(rows)
    input_dir = write_tables(Path(root, name, "input"), **tables)
    for batch_index, batch in enumerate((rows[:300], rows[300:-3], rows[-3:])):
        add_rows(input_dir, STREAM_INPUT_TABLES[name], batch)
        result_df = JOBS[name](spark, input_dir, str(output))
        if batch_index == 1:
            uncommit_last_batch(output)
    return result_df


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    jobs = {name: partial(fed_in_pieces, name) for name in STREAM_INPUT_TABLES}
    root = str(tmp_path_factory.mktemp("streams"))
    with running(spark, jobs, root, {"spark.sql.shuffle.partitions": "2"}) as futures:
        yield futures


@pytest.mark.parametrize("name", STREAM_INPUT_TABLES)
def test_arrival_order_and_restarts_do_not_affect_results(results, odd_tables, name):
    expected = run_sql(load_definition(STREAM_DEFINITIONS[name]), odd_tables)
    assert_same_table(results[name].result(), expected)


def test_late_arriving_play_merges_two_sessions(spark, tmp_path):
    def at_minute(minute):
        return datetime(2019, 3, 1) + timedelta(minutes=minute)

    def ingest_plays(*minutes):
        add_rows(
            tmp_path,
            "stg_listens",
            [("u", "m", None, None, at_minute(minute)) for minute in minutes],
        )
        output = str(tmp_path / "output")
        return sorted(
            collect_rows(
                reports.stream_listening_sessions(spark, str(tmp_path), output)
            )
        )

    assert ingest_plays(0, 60) == [
        ("u", at_minute(0), at_minute(0), 1),
        ("u", at_minute(60), at_minute(60), 1),
    ]
    assert ingest_plays(30, 60) == [("u", at_minute(0), at_minute(60), 3)]


def test_missing_checkpoint_raises_instead_of_skipping_new_rows(spark, odd_tables):
    store = Store(spark)
    with store.step("top-users-0"):
        pass
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        reports.stream_top_users(spark, odd_tables, store.location)


def test_streaming_reports_reflect_only_committed_loads(spark, odd_tables, tmp_path):
    warehouse = Warehouse(spark).adopt(odd_tables)

    def assert_reports_are_current():
        for stream_job, batch_job in (
            (reports.stream_top_users, top_users_by_listens),
            (reports.stream_rolling_active_users, rolling_active_users),
        ):
            report_df = stream_job(
                spark, warehouse.location, str(tmp_path / stream_job.__name__)
            )
            assert collect_rows(report_df) == collect_rows(
                batch_job(spark, warehouse.location)
            )

    assert_reports_are_current()
    with pytest.raises(OSError), warehouse.step("unfinished") as step:
        step.append(FACT_LISTEN, warehouse.read(FACT_LISTEN))
        raise OSError
    ingest_staged_delivery(spark, odd_tables, warehouse.location)
    assert_reports_are_current()
