"""Test that jobs' shuffle joins distribute hot keys across tasks without changing results."""

from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from playlog.graphs.artists import artist_communities
from playlog.ingest.loader import join_fact_dimensions
from playlog.models.recommendations import recommend_tracks
from playlog.operators import joins
from playlog.sources.warehouse import Warehouse
from tests.support import (
    add_rows,
    collect_multiset,
    make_isolated_session,
    write_tables,
)

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed(tmp_path_factory) -> str:
    """Write skewed tables: user 0 has a third of the listens and every user plays track 0."""
    users = range(3000)
    listened_at = datetime(2019, 3, 1)
    folder = write_tables(
        tmp_path_factory.mktemp("skewed"),
        dim_user=[(user, str(user)) for user in users],
        dim_track=[(track, str(track), None, str(track)) for track in range(4)],
    )
    pairs = [
        pair for user in users for pair in ((user, 0), (user, 1 + user % 3), (0, 1))
    ]
    facts = [(listen_sk, *pair, listened_at) for listen_sk, pair in enumerate(pairs)]
    for start in range(4):
        add_rows(folder, "fact_listen", facts[start::4])
    return folder


def described_facts(spark, folder: str):
    return join_fact_dimensions(Warehouse(spark).adopt(folder))


@pytest.mark.parametrize(
    "job, hot_columns",
    [
        (described_facts, ["user_sk"]),
        (recommend_tracks, ["track_key", "entry"]),
        (artist_communities, ["item"]),
    ],
)
def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, monkeypatch, job, hot_columns
):
    max_partition_counts = defaultdict(list)
    salted_join = joins._salted_join

    def salted_join_spy(left_df, right_df, on, *args):
        joined_df = salted_join(left_df, right_df, on, *args)
        if on[0] in hot_columns:
            partition_counts_df = (
                joined_df.select(*on, spark_partition_id())
                .distinct()
                .groupBy(*on)
                .count()
            )
            max_partition_counts[on[0]].append(
                partition_counts_df.agg(F.max("count")).first()[0]
            )
        return joined_df

    expected = collect_multiset(job(spark, skewed))
    monkeypatch.setattr(joins, "_salted_join", salted_join_spy)
    assert (
        collect_multiset(
            job(make_isolated_session(spark, SHUFFLE_JOIN_SETTINGS), skewed)
        )
        == expected
    )
    assert all(
        min(max_partition_counts[column], default=0) > 1 for column in hot_columns
    )
