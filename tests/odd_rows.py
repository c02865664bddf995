"""Small synthetic test tables covering edge cases and malformed records."""

import random
from datetime import datetime, timedelta

from tests.support import listen_line

LARGE_KEY = 2**40

USERS = [
    (1, "shared"),
    (2, "anna"),
    (3, "Anna"),
    (4, "anna "),
    (5, ""),
    (7, "007"),
    (8, "\uffff"),
    (9, "😀"),
    (10, "twice"),
    (LARGE_KEY, "twice"),
    (-3, "negative"),
    (12, "silent"),
]

TRACKS = [
    (1, "a", "one", "band"),
    (2, "a", "one (live)", "band"),
    (LARGE_KEY, "a", None, "other band"),
    (4, "b", "one (live)", "band"),
    (5, "b", "two", "band"),
    (6, "c", "two", "band"),
    (7, "d", "three", None),
    (8, "e", "three", None),
    (9, "f", None, None),
    (10, "A", 'comma, "quote"\nbreak', ""),
    (11, "", "four", "😀"),
    (12, "g", "five", "\uffff"),
    (13, "g", "five", "\uffff"),
    (-1, "h", "six", "Band"),
    (14, "unplayed", "seven", "nobody"),
]

CSV_RECORDS = [
    "user_id,track_id,track_name,artist_name,listened_at",
    '007,"NA",none,#N/A N/A,2019-03-10 02:30:00',
    'u,m,"never closed',
    "short,m",
    "",
    'u,m,"two\r\nlines, ""quoted""", back\\,2019-03-10 02:30:00',
    "u,m,t,a,2019-03-10 02:30:00,sixth",
    'u,m,"closed" early,a,2019-03-10 02:30:00',
    "u,m,t,a,2019-02-30 00:00:00",
    "v,m,t,a,2019-03-01T00:00:00",
]

# Serialized JSON values of every type, both valid and invalid as an ID, timestamp or name.
JSON_VALUES = (
    "null true false 0 0.0 -0 0e3 7 -7 1.5 1.50 1e3 -0.5 1551400000.75 1551400000000 "
    '253402300799 253402300800 -62135596800 -62135596801 [] [0] {} {"b":1,"a":[null]} '
    '"" "0" "007" "true" "null" "NA" "None" "nan" "1d" "0x10" "1_000" "Infinity" "+1.5e9" ".5" '
    '"5." "1551400000" "1551400000000" "[]" "{x}" "\\"" "\\u00a0ÀÉ\\u3000" "\\t15\\n" '
    '"İSTANBUL" "ΟΔΟΣ" "\\u001fx\\u200b" "\\ud83d\\ude00"'
).split()


def raw_line(**fields: str | None) -> str:
    """Build a JSON line from serialized field values, omitting fields set to None."""

    def to_json_object(**members: str | None) -> str:
        entries = (
            f'"{key}": {value}' for key, value in members.items() if value is not None
        )
        return "{" + ", ".join(entries) + "}"

    defaults = {
        "user": '"u"',
        "track": '"m"',
        "time": "1551400000",
        "title": '"T"',
        "artist": '"A"',
    }
    fields = {**defaults, **fields}
    metadata = to_json_object(track_name=fields["title"], artist_name=fields["artist"])
    return to_json_object(
        user_name=fields["user"],
        recording_msid=fields["track"],
        listened_at=fields["time"],
        track_metadata=fields.get("metadata", metadata),
    )


def malformed_lines() -> list[str]:
    """Return deliberately corrupted JSON lines, along with unusual but valid ones."""
    valid_line = raw_line()
    return [
        *(
            "",
            " ",
            "\u3000",
            "null",
            "7",
            '"text"',
            "[]",
            "{}",
            "not json",
            "]  [",
            f"[{valid_line}]",
        ),
        *(
            valid_line + suffix
            for suffix in (
                " x",
                "]",
                "] x",
                "]}",
                ",",
                f",{valid_line}",
                valid_line,
                " \t",
                "\xa0",
            )
        ),
        *(
            prefix + valid_line
            for prefix in (" ", "\t", "\u2003", "\x1c", "\ufeff", "x", "//")
        ),
        valid_line[:-1],
        valid_line[:40],
        valid_line.replace('"', "'"),
        valid_line.replace("user_name", "User_Name"),
        valid_line.replace("user_name", "user\\u005fname"),
        valid_line.replace('"T"', '"raw\ttab"'),
        valid_line.replace('"T"', '"bad \\x escape"'),
        *(
            f"{valid_line[:-1]}, {member}}}"
            for member in (
                "",
                '"x": NaN',
                '"x": 01',
                '"x": [1,]',
                '"error": "none"',
                '"x": {"user_name": "nested"}',
                '"user_name": "last"',
                '"user_name": null',
                '"listened_at": "soon"',
                '"track_metadata": {"artist_name": "only"}',
                f'"notes": "{"long " * 10_000}"',
            )
        ),
        f'{{"listened_at": "soon", "user_name": [], {valid_line[1:]}',
    ]


def lines_with_every_value() -> list[str]:
    """Return lines with each field in turn set to each of `JSON_VALUES` or omitted."""
    field_names = ("user", "track", "time", "title", "artist", "metadata")
    return [
        raw_line(**{name: value})
        for name in field_names
        for value in (*JSON_VALUES, None)
    ]


def build_input_tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    facts = _generate_facts(rng)
    return {
        "dim_user": USERS,
        "dim_track": TRACKS,
        "fact_listen": facts,
        "stg_listens": _generate_staging_rows(rng, facts),
        "listen_lines": _generate_lines(rng),
        "listen_csv": [("a.csv", *record) for record in enumerate(CSV_RECORDS, 1)],
    }


def _generate_timestamps(rng: random.Random, count: int) -> list[datetime]:
    """Generate timestamps whose gaps exercise session, day and week boundaries."""
    gap_seconds = (
        0,
        0.25,
        200,
        200,
        200,
        1800,
        1800.5,
        1801,
        3600,
        86_400,
        6 * 86_400,
        7 * 86_400,
    )
    timestamps = [datetime(2019, 1, 31, 23, 45)]
    for _ in range(count - 1):
        timestamps.append(timestamps[-1] + timedelta(seconds=rng.choice(gap_seconds)))
    return timestamps


def _generate_facts(rng: random.Random) -> list[tuple]:
    user_keys = [key for key, name in USERS if name != "silent"] + [404]
    track_keys = [key for key, track_id, *_ in TRACKS if track_id != "unplayed"] + [404]
    listens = [
        (user_sk, rng.choice(track_keys), ts)
        for user_sk in user_keys
        for ts in _generate_timestamps(rng, 50)
    ]
    long_session = (
        datetime(2019, 3, 10) + timedelta(minutes=25 * step) for step in range(120)
    )
    listens += [(1, rng.choice(track_keys), ts) for ts in long_session]
    listens += [(1, 1, datetime(2019, 3, 1))] * 300
    listens += [(2, 6, datetime(2019, 2, 22, 9, minute)) for minute in range(60)]
    listens += [
        (2, 404, datetime(2018, 12, 31)),
        (3, 1, datetime(1969, 12, 31, 23, 59, 59, 500_000)),
        (4, 1, datetime(2019, 3, 1, 23, 59, 59, 999_999)),
        (5, 1, datetime(2019, 3, 2)),
    ]
    rng.shuffle(listens)
    load_delays = (None, -2, 0, 1, 1, 1, 2, 40)
    return [
        (
            LARGE_KEY + 3 * index,
            user_sk,
            track_sk,
            ts,
            None if days is None else ts + timedelta(days),
        )
        for index, (user_sk, track_sk, ts) in enumerate(listens)
        for days in [rng.choice(load_delays)]
    ]


def _generate_staging_rows(rng: random.Random, facts: list[tuple]) -> list[tuple]:
    user_ids = [name for _, name in USERS] + ["newcomer", "Zoe", "", "🎧", None]
    track_variants = [row[1:] for row in TRACKS] + [
        ("a", "renamed", "band"),
        ("d", "three", "found"),
        ("new", None, "z"),
        ("new", "", None),
        ("new", " back\\slash\r\n", "NA"),
        ("#newer", '\0"', "\r"),
        (None, "no id", "band"),
    ]
    timestamps = [
        None,
        datetime(1970, 1, 1),
        datetime(2019, 3, 10, 2, 30),
        *_generate_timestamps(rng, 60),
    ]
    rows = [
        (rng.choice(user_ids), *rng.choice(track_variants), rng.choice(timestamps))
        for _ in range(600)
    ]
    users_by_key = dict(USERS)
    tracks_by_key = {key: attributes for key, *attributes in TRACKS}
    for _, user_sk, track_sk, ts, _ in rng.sample(facts, 80):
        if user_sk in users_by_key and track_sk in tracks_by_key:
            rows.append((users_by_key[user_sk], *tracks_by_key[track_sk], ts))
    return rows + rng.sample(rows, 100)


def _generate_lines(rng: random.Random) -> list[tuple]:
    # Listens in the years 1 and 9999 would make the calendar reports millions of rows long.
    extreme_timestamps = ("253402300799", "-62135596800")
    all_lines = [
        line
        for line in lines_with_every_value()
        if not any(ts in line for ts in extreme_timestamps)
    ]
    all_lines += malformed_lines()
    for _ in range(400):
        all_lines.append(
            listen_line(
                rng.choice([name for _, name in USERS] + ["newcomer", "🎧"]),
                rng.choice(["a", "b", "x", "y", "z"]),
                1_551_398_400 + 43_200 * rng.randrange(-8, 30),
                rng.choice(["One", " one ", "ONE", "Uno", "N/A"]),
            )
        )
    rng.shuffle(all_lines)
    paths = [
        "b.json",
        "B file.JSON",
        "sub/a.Json",
        "_sub/deep/.é.json",
        "a.json.bak",
        "notes.txt",
    ]
    files = {path: all_lines[start :: len(paths)] for start, path in enumerate(paths)}
    files |= {"copy.json": files["b.json"], "failed.json": ["", "{"]}
    return [
        (path, *line) for path, lines in files.items() for line in enumerate(lines, 1)
    ]
