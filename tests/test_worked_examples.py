"""Test reports on small synthetic datasets against manually calculated results."""

from datetime import date, datetime, timedelta

from playlog.analytics import audience, charts, listeners, questions
from playlog.ingest.track_details import extract_track_details
from playlog.quality import deliveries, monitors, stored
from tests.support import collect_rows, write_tables

USERS = [(1, "ann"), (2, "ann"), (3, "Ann "), (4, "bo"), (5, "cy"), (6, "silent")]
TRACKS = [
    (1, "a", "one", "x"),
    (2, "a", "uno", "x"),
    (3, "b", "two", "y"),
    (4, "c", None, None),
]


def march_date(day: int) -> date:
    """Return a date in March 2019 (day 1 is a Friday). Out-of-range days roll into other months."""
    return date(2019, 3, 1) + timedelta(day - 1)


def march_timestamp(day: int, hours: float = 0) -> datetime:
    return datetime(2019, 3, 1) + timedelta(day - 1, hours=hours)


def write_example_tables(
    data_dir, facts: list[tuple], users: list[tuple] = USERS, **extra_tables
) -> str:
    """Write the test tables. Facts are (user key, track key, timestamp) in insertion order."""
    keyed_facts = [(key, *fact) for key, fact in enumerate(facts, 1)]
    return write_tables(
        data_dir,
        dim_user=users,
        dim_track=TRACKS,
        fact_listen=keyed_facts,
        **extra_tables,
    )


def test_top_users_sums_across_keys_counts_duplicates_and_breaks_ties_by_code_point(
    spark, tmp_path
):
    user_keys = (1, 2, 3, 3, 4, 4, 4, 5, 5, 9, 9, 9, 9)
    data_dir = write_example_tables(
        tmp_path, [(user, 1, march_timestamp(1)) for user in user_keys]
    )
    top_users_df = questions.top_users_by_listens(spark, data_dir, limit=3)
    assert collect_rows(top_users_df) == [("bo", 3), ("Ann ", 2), ("ann", 2)]


def test_day_filter_includes_midnight_and_excludes_next_midnight(spark, tmp_path):
    microsecond = timedelta(microseconds=1)
    in_range_facts = [
        (1, 1, march_timestamp(1)),
        (2, 1, march_timestamp(1, 5)),
        (3, 99, march_timestamp(2) - microsecond),
        (9, 1, march_timestamp(1)),
    ]
    data_dir = write_example_tables(
        tmp_path,
        [
            *in_range_facts,
            (4, 1, march_timestamp(1) - microsecond),
            (5, 1, march_timestamp(2)),
        ],
    )
    assert collect_rows(questions.users_listening_on_day(spark, data_dir)) == [(2,)]


def test_first_song_skips_unknown_tracks_and_breaks_ties_by_insertion_order(
    spark, tmp_path
):
    facts = [
        (2, 3, march_timestamp(2)),
        (1, 1, march_timestamp(2)),
        (1, 99, march_timestamp(1)),
        (4, 1, march_timestamp(3)),
        (4, 4, march_timestamp(2)),
    ]
    first_songs_df = questions.first_song_per_user(
        spark, write_example_tables(tmp_path, [*facts, (5, 99, march_timestamp(1))])
    )
    assert sorted(collect_rows(first_songs_df)) == [
        ("ann", "two", "y", march_timestamp(2)),
        ("bo", None, None, march_timestamp(2)),
    ]


def test_top_days_breaks_ties_by_earliest_date(spark, tmp_path):
    facts = [(1, 1, march_timestamp(day)) for day in (4, 3, 2, 5)] + [
        (2, 1, march_timestamp(5, 23)),
        (4, 1, march_timestamp(1)),
    ]
    assert collect_rows(
        questions.top_days_per_user(spark, write_example_tables(tmp_path, facts))
    ) == [
        ("ann", 2, march_date(5)),
        ("ann", 1, march_date(2)),
        ("ann", 1, march_date(3)),
        ("bo", 1, march_date(1)),
    ]


def test_rolling_active_users_uses_seven_day_window(spark, tmp_path):
    data_dir = write_example_tables(
        tmp_path,
        [
            (1, 1, march_timestamp(1, 23)),
            (2, 1, march_timestamp(1)),
            (4, 1, march_timestamp(7)),
            (5, 1, march_timestamp(9)),
        ],
    )
    assert collect_rows(questions.rolling_active_users(spark, data_dir)) == [
        (march_date(1), 1, 16.67),
        (march_date(7), 2, 33.33),
        (march_date(9), 2, 33.33),
    ]
    dense_rows = collect_rows(questions.rolling_active_users_dense(spark, data_dir))
    assert [row[1:] for row in dense_rows] == [(1, 33.33)] * 6 + [
        (2, 66.67),
        (1, 33.33),
        (2, 66.67),
    ]


def test_charts_deduplicate_listens_across_surrogate_keys(spark, tmp_path):
    duplicate_facts = [
        (1, 1, march_timestamp(1)),
        (1, 2, march_timestamp(1)),
        (2, 2, march_timestamp(1)),
    ]
    later_facts = [
        (4, 2, march_timestamp(4)),
        (4, 3, march_timestamp(10, 23)),
        (4, 3, march_timestamp(18)),
        (5, 4, march_timestamp(4)),
    ]
    data_dir = write_example_tables(
        tmp_path,
        [
            *duplicate_facts,
            (1, 3, march_timestamp(3, 23)),
            (4, 3, march_timestamp(1)),
            *later_facts,
        ],
    )
    assert collect_rows(charts.top_tracks(spark, data_dir, limit=2)) == [
        (1, "b", "two", "y", 4, 2),
        (2, "a", "one", "x", 2, 2),
    ]
    assert sorted(collect_rows(charts.weekly_artist_chart(spark, data_dir))) == [
        (march_date(-3), 1, "y", 2, None),
        (march_date(-3), 2, "x", 1, None),
        (march_date(4), 1, "x", 1, 2),
        (march_date(4), 2, "y", 1, 1),
        (march_date(18), 1, "y", 1, None),
    ]


def test_streaks_cross_months_and_cohorts_start_on_monday(spark, tmp_path):
    ann_facts = [
        (1, 1, march_timestamp(0)),
        (2, 1, march_timestamp(1)),
        (1, 1, march_timestamp(1)),
        (1, 1, march_timestamp(11)),
        (1, 1, march_timestamp(12)),
    ]
    data_dir = write_example_tables(
        tmp_path,
        [*ann_facts, (4, 1, march_timestamp(3, 23)), (5, 1, march_timestamp(4))],
    )
    assert sorted(
        collect_rows(listeners.longest_listening_streaks(spark, data_dir))
    ) == [
        ("ann", march_date(0), march_date(1), 2, 2),
        ("bo", march_date(3), march_date(3), 1, 1),
        ("cy", march_date(4), march_date(4), 1, 1),
    ]
    assert sorted(collect_rows(audience.weekly_retention_cohorts(spark, data_dir))) == [
        (march_date(-3), 0, 2, 2, 1),
        (march_date(-3), 2, 2, 1, 0.5),
        (march_date(4), 0, 1, 1, 1),
    ]


def test_volume_alerts_flag_surge_drop_and_entire_outage_but_not_recovery(
    spark, tmp_path
):
    daily_counts = {day: 0 if 50 <= day < 85 else 100 for day in range(1, 120)} | {
        30: 200,
        33: 50,
    }
    data_dir = write_example_tables(
        tmp_path,
        [
            (1, 1, march_timestamp(day))
            for day in daily_counts
            for _ in range(daily_counts[day])
        ],
    )
    assert sorted(collect_rows(monitors.daily_volume_alerts(spark, data_dir))) == [
        (march_date(30), 200, 100, "surge"),
        (march_date(33), 50, 100, "drop"),
        *((march_date(day), 0, 100, "missing") for day in range(50, 85)),
    ]


def test_rising_artists_excludes_flat_trend_at_start_and_after_outage(spark, tmp_path):
    flat_artist_facts = [
        (user, 1, march_timestamp(4 + 7 * week))
        for week in (0, 1, 2, 4, 10, 11)
        for user in range(9)
    ]
    rising_artist_facts = [
        (user, 3, march_timestamp(4 + 7 * week))
        for week, user_count in {0: 6, 2: 9}.items()
        for user in range(user_count)
    ]
    data_dir = write_example_tables(
        tmp_path,
        flat_artist_facts + rising_artist_facts,
        [(user, str(user)) for user in range(9)],
    )
    assert collect_rows(charts.rising_artists(spark, data_dir)) == [
        (march_date(18), 1, "y", 9, 3, 3)
    ]


def test_flags_accounts_active_in_at_least_22_distinct_hours_of_day_in_one_week(
    spark, tmp_path
):
    ann_facts = [
        (1 + hour % 2, 1, march_timestamp(4 + hour % 7, hour)) for hour in range(22)
    ] + [(1, 1, march_timestamp(11))] * 3
    cross_week_facts = [(4, 1, march_timestamp(3, hour)) for hour in range(3, 28)]
    flagged_df = monitors.sleepless_accounts(
        spark, write_example_tables(tmp_path, ann_facts + cross_week_facts)
    )
    assert collect_rows(flagged_df) == [("ann", 2, 1, 25, 0.5)]


def test_flags_user_ids_differing_only_in_case_and_surrounding_whitespace(
    spark, tmp_path
):
    data_dir = write_example_tables(
        tmp_path,
        [
            (1, 1, march_timestamp(1)),
            (2, 1, march_timestamp(1)),
            (4, 1, march_timestamp(1)),
        ],
        [*USERS, (7, "bo")],
    )
    assert sorted(collect_rows(stored.lookalike_user_ids(spark, data_dir))) == [
        ("ann", "Ann ", 1, 0, 2),
        ("ann", "ann", 2, 2, 2),
    ]


def test_preview_classifies_every_staged_row(spark, tmp_path):
    user_track_ids = [("ann", "a")] * 3 + [
        ("ann", "b"),
        ("bo", "a"),
        ("new", "z"),
        ("bo", "z"),
        (None, "a"),
    ]
    staged_rows = [(*ids, None, None, march_timestamp(1)) for ids in user_track_ids]
    data_dir = write_example_tables(
        tmp_path, [(2, 2, march_timestamp(1))], stg_listens=staged_rows
    )
    assert dict(
        collect_rows(deliveries.preview_staged_delivery(spark, data_dir))
    ) == dict(
        incomplete=1, repeated=2, stored=1, new=2, unknown_user=1, unknown_track=1
    )


def test_track_details_use_most_frequent_values_and_ignore_invalid_data(
    spark, tmp_path
):
    def build_json_line(track_id: str, release_json: str, info_json: str) -> str:
        key_fields = (
            f'"user_name": "u", "recording_msid": "{track_id}", "listened_at": 5'
        )
        metadata = f'"release_name": {release_json}, "additional_info": {info_json}'
        return f'{{{key_fields}, "track_metadata": {{{metadata}}}}}'

    lines = [
        build_json_line(
            "a",
            '" Live "',
            '{"duration_ms": 2e3, "tracknumber": 7, "tags": ["Pop", 1, " "]}',
        ),
        build_json_line(
            "a",
            '"LIVE"',
            '{"duration_ms": 2000, "tracknumber": 3.0, "tags": ["null", "pop "]}',
        ),
        build_json_line(
            "a", '"best of"', '{"duration_ms": 1, "tracknumber": "1", "tags": "rock"}'
        ),
        build_json_line(
            "b",
            "5",
            '{"duration_ms": 2147483648, "tracknumber": 1.5, "tags": [["x"], null]}',
        ),
        build_json_line("b", '""', "[0]"),
        build_json_line("NA", '"unnamed"', "{}"),
        build_json_line("", '"rejected"', "{}"),
    ]
    data_dir = write_tables(
        tmp_path, listen_lines=[("f", *row) for row in enumerate(lines, 1)]
    )
    assert sorted(collect_rows(extract_track_details(spark, data_dir))) == [
        ("a", 3, "live", 2000, 3, ["null", "pop"]),
        ("b", 2, None, None, None, []),
    ]
