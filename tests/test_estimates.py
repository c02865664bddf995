"""Test that sketch estimates match exact results within their error bounds."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from playlog.jobs import JOBS
from tests.support import (
    STRESS_SETTINGS,
    query_with_definitions,
    exact_pagerank,
    collect_rows,
    running,
)

APPROXIMATE_JOBS = [name for name in JOBS if name.startswith("approx_")] + [
    "artist_flow_rank"
]


@pytest.fixture(scope="module", params=["larger_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def estimate(spark, tables):
    jobs = {name: JOBS[name] for name in APPROXIMATE_JOBS}
    with running(spark, jobs, tables, STRESS_SETTINGS) as futures:
        yield lambda name: collect_rows(futures[name].result())


def is_within_tolerance(estimated, exact, rel_tol):
    return estimated >= 1 and abs(estimated - exact) <= max(2, rel_tol * exact)


def test_active_users(tables, estimate):
    exact = sorted(query_with_definitions("FROM {{active_users_by_window}}", tables))
    for actual_row, exact_row in zip(
        sorted(estimate("approx_rolling_active_users")), exact, strict=True
    ):
        day, _, users_7d, users_28d, _ = exact_row
        assert actual_row[0] == day
        assert is_within_tolerance(
            actual_row[1], users_7d, 0.05
        ) and is_within_tolerance(actual_row[2], users_28d, 0.05)


def test_listeners_per_artist(tables, estimate):
    sql = """
        SELECT artist_name, month, count(*) AS listens, count(DISTINCT user_id) AS listeners
        FROM (SELECT *, date_trunc('month', listened_at)::DATE AS month FROM {{named_listens}})
        WHERE artist_name IS NOT NULL
        GROUP BY artist_name, ROLLUP (month)
    """
    exact = {row[:3]: row[3] for row in query_with_definitions(sql, tables)}
    actual = estimate("approx_listeners_per_artist")
    assert len(actual) == len(exact)
    assert all(is_within_tolerance(row[3], exact[row[:3]], 0.05) for row in actual)


def test_heavy_tracks(tables, estimate):
    sql = "SELECT track_id, count(*) FROM stg_listens WHERE track_id IS NOT NULL GROUP BY 1"
    exact = dict(query_with_definitions(sql, tables))
    total = sum(exact.values())
    actual = estimate("approx_heavy_tracks")
    assert {track for track in exact if exact[track] >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for track, listens, reported_total in actual:
        assert reported_total == total
        assert abs(listens - exact[track]) <= 0.001 * total <= exact[track]


def test_daily_listen_quantiles(tables, estimate):
    sql = """
        SELECT date_trunc('month', listen_date)::DATE, list(num_listens ORDER BY num_listens)
        FROM {{user_days}} GROUP BY 1
    """
    exact = dict(query_with_definitions(sql, tables))
    actual = estimate("approx_daily_listen_quantiles")
    assert len(actual) == len(exact)
    for month, count, *quantiles, max_listens in actual:
        values = np.array(exact[month])
        assert (count, max_listens) == (len(values), values[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = np.flatnonzero(values == value) + 1
            assert abs(ranks - probability * count).min() <= 0.005 * count + 1


def test_mirror_accounts(tables, estimate):
    user_tracks = defaultdict(set)
    for user, track in query_with_definitions(
        "SELECT user_id, track_id FROM {{named_listens}}", tables
    ):
        user_tracks[user].add(track)
    similar_pairs = set()
    for a, b in combinations(
        sorted(user for user in user_tracks if len(user_tracks[user]) >= 10), 2
    ):
        if 0.6 <= len(user_tracks[a]) / len(user_tracks[b]) <= 1 / 0.6:
            overlap = len(user_tracks[a] & user_tracks[b])
            similarity = overlap / (len(user_tracks[a]) + len(user_tracks[b]) - overlap)
            if similarity >= 0.6:
                similar_pairs.add((a, b, overlap, round(similarity, 9)))

    actual = estimate("approx_mirror_accounts")
    assert len(actual) == len(set(actual)) > 0
    assert (
        {pair for pair in similar_pairs if pair[3] >= 0.8}
        <= set(actual)
        <= similar_pairs
    )


def test_artist_flow_rank(tables, estimate):
    sql = """
        SELECT artist_name, next_artist_name, count(*)
        FROM {{neighbouring_listens}} WHERE artist_name <> next_artist_name GROUP BY ALL
    """
    transitions = query_with_definitions(sql, tables)
    incoming_counts = defaultdict(int)
    for _, target, count in transitions:
        incoming_counts[target] += count
    actual = estimate("artist_flow_rank")
    assert {row[0]: row[2] for row in actual} == pytest.approx(
        exact_pagerank(transitions), rel=0.01
    )
    assert all(count == incoming_counts[artist] for artist, count, _ in actual)
