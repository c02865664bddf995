"""Tests that evaluate models against simple baselines on held-out listens."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from playlog.jobs import JOBS
from playlog.models.forecasts import forecast_artist_plays, predict_active_next_week
from playlog.models.recommendations import recommend_tracks
from playlog.models.segments import segment_listeners_by_hour
from tests import odd_rows
from tests.support import STRESS_SETTINGS, collect_rows, running, write_tables


@pytest.fixture(scope="module")
def vector_store(tmp_path_factory):
    return str(tmp_path_factory.mktemp("vectors"))


def area_under_curve(scores, labels):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * num_negatives)


def test_recommends_remaining_tracks_when_user_has_played_nearly_all(spark, tmp_path):
    user_track_pairs = [(1, track) for track in range(200)] + [
        (2, track) for track in range(197)
    ]
    input_dir = write_tables(
        tmp_path,
        dim_user=[(1, "all"), (2, "most")],
        dim_track=[
            (key, f"t{key}", "song", "band" if key % 2 else None) for key in range(200)
        ],
        fact_listen=[
            (key, *pair, datetime(2019, 1, 1))
            for key, pair in enumerate(user_track_pairs)
        ],
    )
    recommendations = collect_rows(
        recommend_tracks(spark, input_dir).select("user_id", "track_id")
    )
    assert sorted(recommendations) == [
        ("most", "t197"),
        ("most", "t198"),
        ("most", "t199"),
    ]


def write_tables_with_plays(folder, days_before_cutoff: dict[int, list[int]]) -> str:
    """Write tables with one user, track and artist per key, and one play per listed day offset."""
    plays = [(key, day) for key, days in days_before_cutoff.items() for day in days]
    return write_tables(
        folder,
        dim_user=[(key, f"user {key}") for key in days_before_cutoff],
        dim_track=[
            (key, f"track {key}", None, f"artist {key}") for key in days_before_cutoff
        ],
        fact_listen=[
            (
                listen_sk,
                key,
                key,
                datetime(2019, 3, 25) - timedelta(day, seconds=-listen_sk),
            )
            for listen_sk, (key, day) in enumerate(plays)
        ],
    )


def test_activity_model_separates_classes_with_only_two_users(spark, tmp_path):
    input_dir = write_tables_with_plays(tmp_path, {1: list(range(1, 60)), 2: [52]})
    active_score, inactive_score = (
        row[-1]
        for row in sorted(collect_rows(predict_active_next_week(spark, input_dir)))
    )
    assert active_score > 0.9 and inactive_score < 0.1


def test_forecast_trains_on_older_history(spark, tmp_path):
    halving_play_days = [
        7 * week for week in range(30, 38) for _ in range(2 ** (week - 30))
    ]
    input_dir = write_tables_with_plays(tmp_path, {1: halving_play_days, 2: [1] * 40})
    old_artist_plays, new_artist_plays = (
        row[-1] for row in sorted(collect_rows(forecast_artist_plays(spark, input_dir)))
    )
    assert (old_artist_plays, new_artist_plays) == pytest.approx((0, 20), abs=0.5)


def test_models_log_and_fall_back_without_training_data(spark, tmp_path, caplog):
    input_dir = write_tables_with_plays(tmp_path, {1: [1, 2, 3]})
    assert collect_rows(predict_active_next_week(spark, input_dir)) == [
        ("user 1", 1, False, 0.5)
    ]
    assert collect_rows(forecast_artist_plays(spark, input_dir)) == [
        ("artist 1", 3, 0, 3)
    ]
    assert caplog.text.count("nothing to fit") == 2


def test_listens_after_cutoff_do_not_leak_into_models(spark, tmp_path, odd_tables):
    cutoff = date(2019, 3, 11)
    tables = odd_rows.build_input_tables()
    tables["fact_listen"] = [
        row for row in tables["fact_listen"] if row[3].date() < cutoff
    ]
    folders = (odd_tables, write_tables(tmp_path, **tables))
    job_names = (
        "recommend_tracks",
        "predict_active_next_week",
        "forecast_artist_plays",
    )

    def make_job(name, folder):
        label_cols = ("was_active", "actual_plays")
        return lambda session, _: JOBS[name](session, folder, cutoff).drop(*label_cols)

    jobs = {
        name + folder: make_job(name, folder)
        for name in job_names
        for folder in folders
    }
    with running(spark, jobs, "", STRESS_SETTINGS) as results:
        for name in job_names:
            full_result, truncated_result = (
                sorted(collect_rows(results[name + folder].result()))
                for folder in folders
            )
            assert full_result and full_result == [
                pytest.approx(row) for row in truncated_result
            ]


@pytest.mark.parametrize("hours", [[0, 0], [0, 1, 1, 2], [0, 1, 2, 3, 4]])
def test_segment_count_is_capped_by_distinct_profiles(spark, tmp_path, hours):
    timestamps = [datetime(2019, 1, 1) + timedelta(hours=hour) for hour in hours]
    input_dir = write_tables(
        tmp_path,
        dim_user=[(key, f"u{key}") for key in range(len(hours))],
        fact_listen=[
            (key, key // 20, 1, timestamps[key // 20]) for key in range(20 * len(hours))
        ],
    )
    segments = {
        row.segment for row in segment_listeners_by_hour(spark, input_dir).collect()
    }
    assert len(segments) == min(4, len(set(hours)))
