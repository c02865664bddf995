"""Tests that incremental jobs skip data unaffected by a batch, verified by corrupting that data."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from playlog.analytics.questions import users_listening_on_day
from playlog.ingest.loader import load_staged
from playlog.maintenance.daily_counts import refresh_daily_user_counts
from playlog.schemas import LISTEN_COLUMNS
from playlog.sources.warehouse import Warehouse
from playlog.streaming.reports import stream_listening_sessions
from tests.support import add_rows, make_dataframe, collect_rows, make_isolated_session


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        file.write_bytes(content)


def test_daily_counts_refresh_reads_only_new_loads(spark, tmp_path):
    session = make_isolated_session(spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"})
    warehouse = Warehouse(session, str(tmp_path / "w"))
    output = str(tmp_path / "counts")

    def load_listens(*timestamps: datetime) -> None:
        listens = [("u", "m", "t", "a", ts) for ts in timestamps]
        load_staged(make_dataframe(session, listens, *LISTEN_COLUMNS), warehouse)

    def refresh_counts() -> list[tuple]:
        counts_df = refresh_daily_user_counts(
            session, warehouse.location, output=output
        )
        return sorted(row[1:3] for row in collect_rows(counts_df))

    load_listens(datetime(2019, 3, 1), datetime(2019, 3, 2))
    refresh_counts()
    processed_files = list(tmp_path.glob("w/fact_listen/**/*.parquet"))
    load_listens(datetime(2019, 3, 1, 12))
    with unreadable(processed_files):
        assert (
            refresh_counts()
            == refresh_counts()
            == [(date(2019, 3, 1), 2), (date(2019, 3, 2), 1)]
        )


def test_day_filter_skips_other_days_but_reads_files_without_day_column(
    spark, tmp_path
):
    one_day_per_file = {"spark.sql.files.maxRecordsPerFile": "2"}
    session = make_isolated_session(
        spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ", **one_day_per_file}
    )
    days = [datetime(2019, 3, day, 12) for day in (9, 10, 11)]
    listens = [(f"{user}{day}", "m", "t", "a", day) for user in "uv" for day in days]
    load_staged(
        make_dataframe(session, listens, *LISTEN_COLUMNS),
        Warehouse(session, str(tmp_path)),
    )
    files = tmp_path.glob("fact_listen/**/*.parquet")
    file_by_day = {
        pq.ParquetFile(file).read()["day"][0].as_py().day: file for file in files
    }

    # Corrupt everything except the Parquet footer so that reading any row from these files fails.
    for file in (file_by_day[9], file_by_day[11]):
        content = file.read_bytes()
        footer = content[-pq.read_metadata(file).serialized_size - 8 :]
        file.write_bytes(footer.rjust(len(content), b"\xff"))
    assert collect_rows(
        users_listening_on_day(session, str(tmp_path), date(2019, 3, 10))
    ) == [(2,)]

    pq.write_table(
        pq.ParquetFile(file_by_day[10]).read().drop_columns("day"), file_by_day[10]
    )
    assert collect_rows(
        users_listening_on_day(session, str(tmp_path), date(2019, 3, 10))
    ) == [(2,)]


def test_extending_long_session_reads_only_month_partition_of_new_play(spark, tmp_path):
    def ingest_plays(*timestamps: datetime):
        add_rows(
            tmp_path, "stg_listens", [("u", "m", None, None, ts) for ts in timestamps]
        )
        return stream_listening_sessions(spark, str(tmp_path), str(tmp_path / "output"))

    half_hour = timedelta(minutes=30)
    isolated_ts = datetime(2019, 1, 5)
    session_times = [datetime(2019, 1, 31) + i * half_hour for i in range(48 * 31)]
    ingest_plays(isolated_ts, *session_times)
    with unreadable(
        tmp_path.glob("output/sessions/*/listen_month=2019-0[12]-01/*.parquet")
    ):
        extended_df = ingest_plays(last_ts := session_times[-1] + half_hour)
    assert sorted(collect_rows(extended_df)) == [
        ("u", isolated_ts, isolated_ts, 1),
        ("u", session_times[0], last_ts, 1489),
    ]

    backfilled_df = ingest_plays(
        first_ts := session_times[0] - half_hour, last_ts + half_hour
    )
    assert sorted(collect_rows(backfilled_df))[1:] == [
        ("u", first_ts, last_ts + half_hour, 1491)
    ]
