"""Table definitions for the star schema and the deliveries that feed it.

All timestamps are UTC values stored without a time zone. Job-specific tables are declared in the
job's own module.
"""

from typing import NamedTuple


class Table(NamedTuple):
    """A table definition: name, DDL schema, time column used for partitioning and upsert key."""

    name: str
    columns: str
    time: str | None = None
    key: tuple[str, ...] = ()

    def plus(self, columns: str) -> "Table":
        """Return a copy with `columns` appended to the schema."""
        return self._replace(columns=f"{self.columns}, {columns}")

    def by_month(self, time_column: str = "listened_at") -> "Table":
        """Return a copy partitioned by `listen_month`, the month of a timestamp or date column."""
        return self.plus("listen_month date")._replace(time=time_column)


LISTEN_TEXT_COLUMNS = ("user_id", "track_id", "track_name", "artist_name")
LISTEN_COLUMNS = (*LISTEN_TEXT_COLUMNS, "listened_at")
LISTEN_SCHEMA = (
    "user_id string, track_id string, track_name string, artist_name string, "
    "listened_at timestamp_ntz"
)

LISTEN_LINES = Table(
    "listen_lines", "file_path string, line_no bigint, line_text string"
)
LISTEN_CSV = Table(
    "listen_csv", "file_path string, record_no bigint, record_text string"
)

PARSED_LISTENS = Table(
    "parsed_listens", f"file_path string, line_no bigint, {LISTEN_SCHEMA}"
)
STG_LISTENS = Table("stg_listens", LISTEN_SCHEMA)
STG_LISTENS_DEDUP = Table("stg_listens_dedup", LISTEN_SCHEMA)

DIM_USER = Table("dim_user", "user_sk bigint, user_id string, created_at timestamp_ntz")
DIM_TRACK = Table(
    "dim_track",
    "track_sk bigint, track_id string, track_name string, artist_name string, "
    "created_at timestamp_ntz",
)
FACT_LISTEN = Table(
    "fact_listen",
    "listen_sk bigint, user_sk bigint, track_sk bigint, listened_at timestamp_ntz, "
    "ingestion_ts timestamp_ntz",
).by_month()

REJECTED_LINES = Table(
    "rejected_lines",
    "file_path string, line_no bigint, reason string, line_text string",
)
LOAD_LOG = Table(
    "load_log",
    "file_path string, num_lines bigint, num_written bigint, num_skipped bigint, "
    "num_staged bigint, new_users bigint, new_tracks bigint, new_facts bigint",
)

SURROGATE_KEYS = {DIM_USER: "user_sk", DIM_TRACK: "track_sk", FACT_LISTEN: "listen_sk"}
WAREHOUSE_TABLES = (
    STG_LISTENS,
    STG_LISTENS_DEDUP,
    *SURROGATE_KEYS,
    REJECTED_LINES,
    LOAD_LOG,
)
