"""Test helpers for writing small input datasets and comparing results."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playlog import schemas
from playlog.definitions import expand_definitions

_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}

INPUT_TABLES = {
    table.name: pa.schema(
        (name, _TYPES[data_type])
        for name, data_type in map(str.split, table.columns.split(","))
        if name != "listen_month"
    )
    for table in (
        schemas.LISTEN_LINES,
        schemas.LISTEN_CSV,
        schemas.STG_LISTENS,
        schemas.DIM_USER,
        schemas.DIM_TRACK,
        schemas.FACT_LISTEN,
    )
}

# Results must not depend on these settings. Disabling broadcasts mimics joins on large tables.
STRESS_SETTINGS = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def add_rows(folder: Path | str, table: str, rows: Iterable[tuple]) -> None:
    """Append rows to `<folder>/<table>.parquet` as a new Parquet file."""
    schema = INPUT_TABLES[table]
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"{uuid4().hex}.parquet"
    )


def write_tables(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write all input tables. Omitted tables are empty and missing trailing values are null."""
    for table in INPUT_TABLES:
        add_rows(folder, table, rows.get(table, ()))
    return str(folder)


def write_lines(path: Path, lines: Iterable[str], line_ending: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode())
    return str(path)


def listen_line(
    user="u", track="m", time=1_551_400_000, title="Song", artist="Band"
) -> str:
    record = {"user_name": user, "recording_msid": track, "listened_at": time}
    return json.dumps(
        {**record, "track_metadata": {"track_name": title, "artist_name": artist}}
    )


def run_sql(sql: str, folder: Path | str) -> pa.Table:
    """Run a DuckDB statement on the tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def query_with_definitions(sql: str, folder: str) -> list[tuple]:
    """Expand the library's SQL definitions in a query, run it and return the rows."""
    return collect_rows(run_sql(expand_definitions(sql), folder))


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], *columns: str
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in order, rounding floats to nine decimal places."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        tuple(
            round(value, 9) if isinstance(value, float) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    ]


def collect_multiset(result: DataFrame | pa.Table) -> Counter:
    """Collect rows into a multiset, converting list values to tuples."""
    rows = collect_rows(result)
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert actual.schema.names == expected.schema.names, actual.schema.names
    assert actual.schema.types == expected.schema.types, actual.schema.types
    extra = collect_multiset(actual) - collect_multiset(expected)
    missing = collect_multiset(expected) - collect_multiset(actual)
    assert (
        not extra and not missing
    ), f"surplus {list(extra)[:5]}, missing {list(missing)[:5]}"


def exact_pagerank(edges: list[tuple]) -> dict:
    """Compute each node's exact PageRank by solving the linear system."""
    node_index = {
        node: index
        for index, node in enumerate(
            {endpoint for edge in edges for endpoint in edge[:2]}
        )
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for source, target, weight in edges:
        weights[node_index[target], node_index[source]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(node_index)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, np.full(len(node_index), 0.15 / len(node_index))
            ),
        )
    )


def make_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session whose settings do not leak into other tests."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@contextmanager
def running(
    spark: SparkSession,
    jobs: Mapping[str, Callable[[SparkSession, str], DataFrame]],
    folder: str,
    settings: Mapping[str, str] | None = None,
) -> Iterator[dict[str, Future]]:
    """Run jobs concurrently, since small jobs leave most cores idle; yield futures by job name."""

    def run_job(job: Callable[[SparkSession, str], DataFrame]) -> pa.Table:
        return job(make_isolated_session(spark, settings or {}), folder).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_job, job) for name, job in jobs.items()}
        pool.shutdown(cancel_futures=True)
