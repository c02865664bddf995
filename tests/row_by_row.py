"""Pure-Python reference implementation of per-line validation and per-file loading."""

import json
import math
import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from playlog.functions.text import NULL_TOKENS

_DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", re.ASCII | re.IGNORECASE)
_NAME_FIELDS = ("track_name", "artist_name")


class JsonNumber(float):
    """A JSON number that preserves its source text."""

    def __init__(self, text: str):
        self.text = text

    def __str__(self) -> str:
        return self.text


def validate(line: str) -> str | tuple:
    """Return the parsed listen, or the rejection reason if the line is invalid."""
    record = _parse_strict_object(line, parse_int=JsonNumber, parse_float=JsonNumber)
    if record is None:
        return "not_json"
    *ids, raw_ts = required = [
        record.get(k) for k in ("user_name", "recording_msid", "listened_at")
    ]
    if not all(required):
        return "missing_field"
    if any(isinstance(value, list | dict) for value in ids):
        return "bad_id"
    is_numeric = raw_ts is True or _DECIMAL.fullmatch(str(raw_ts).strip())
    seconds = (
        float(raw_ts.strip() if isinstance(raw_ts, str) else raw_ts)
        if is_numeric
        else math.inf
    )
    if math.isinf(seconds) or not (listened_at := _to_datetime(math.floor(seconds))):
        return "bad_time"
    metadata = record.get("track_metadata", {})
    names = (
        [metadata.get(key, "") for key in _NAME_FIELDS]
        if isinstance(metadata, dict)
        else [None]
    )
    if not all(isinstance(name, str) for name in names):
        return "bad_metadata"
    return (*map(str, ids), *(name.strip().lower() for name in names), listened_at)


def read_leniently(line: str) -> tuple | None:
    """Return the unnormalized (user, title, artist, timestamp), or None for an unusable line."""
    match _parse_strict_object(line.strip()):
        case {
            "user_name": str(user),
            "listened_at": int(seconds) | float(seconds),
            "track_metadata": {"track_name": title, "artist_name": artist},
        } if _to_datetime(seconds):
            return user, _as_text(title), _as_text(artist), _to_datetime(seconds)
    return None


@dataclass
class ReferenceWarehouse:
    """In-memory model of dim_user, dim_track and fact_listen, without load timestamps."""

    users: list[tuple] = field(default_factory=list)
    tracks: list[tuple] = field(default_factory=list)
    facts: list[tuple] = field(default_factory=list)

    def load(self, lines: list[str]) -> tuple[int, ...]:
        """Load one file and return the counts for its load log entry."""
        listens = [row for row in map(validate, lines) if isinstance(row, tuple)]
        staged_rows = {
            tuple(None if value in NULL_TOKENS else value for value in row)
            for row in listens
        }
        return (
            len(lines),
            len(listens),
            len(lines) - len(listens),
            *self.merge(staged_rows),
        )

    def merge(self, staged_rows: Iterable[tuple]) -> tuple[int, ...]:
        """Merge staged rows; return the distinct valid row count and per-table insert counts."""
        rows = {row for row in staged_rows if None not in (row[0], row[1], row[4])}
        existing_track_ids = {row[1] for row in self.tracks}
        new_users = sorted({row[:1] for row in rows} - {row[1:] for row in self.users})
        new_tracks = sorted(
            {row[1:4] for row in rows if row[1] not in existing_track_ids},
            key=lambda variant: [(text is not None, text) for text in variant],
        )
        _append_with_keys(self.users, new_users)
        _append_with_keys(self.tracks, new_tracks)

        existing_facts = {row[1:] for row in self.facts}
        new_facts = sorted(
            (user_id, ts, track_sk, user_sk)
            for user_id, track_id, _, _, ts in rows
            for user_sk in _lookup_keys(self.users, user_id)
            for track_sk in _lookup_keys(self.tracks, track_id)
            if (user_sk, track_sk, ts) not in existing_facts
        )
        _append_with_keys(
            self.facts,
            [(user_sk, track_sk, ts) for _, ts, track_sk, user_sk in new_facts],
        )
        return len(rows), len(new_users), len(new_tracks), len(new_facts)


def _lookup_keys(dimension: list[tuple], natural_key: str) -> list[int]:
    return [row[0] for row in dimension if row[1] == natural_key]


def _append_with_keys(table: list[tuple], rows: list[tuple]) -> None:
    next_key = max((row[0] for row in table), default=0) + 1
    table.extend((key, *row) for key, row in enumerate(rows, next_key))


def _parse_strict_object(text: str, **hooks) -> dict | None:
    try:
        # int() raises on NaN and Infinity, which are not valid in strict JSON.
        value = json.loads(text, parse_constant=int, **hooks)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _to_datetime(seconds: float) -> datetime | None:
    try:
        return datetime(1970, 1, 1) + timedelta(seconds=seconds)
    except OverflowError:
        return None


def _as_text(value: object) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
