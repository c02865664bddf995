"""Tests for key assignment, pruning, size estimation, rounding and scale-critical query plans."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import col, input_file_name, spark_partition_id

from playlog.analytics import charts, questions
from playlog.definitions import load_definition
from playlog.functions.ratios import percentage
from playlog.functions.times import month_of
from playlog.ingest.steps import ingest_staged_delivery
from playlog.operators import pruning, sizing
from playlog.operators.joins import Dimension, join_dimensions
from playlog.operators.keys import assign_keys
from playlog.plans.staging import filter_complete
from playlog.quality.stored import warehouse_integrity_audit
from playlog.schemas import DIM_TRACK, FACT_LISTEN, STG_LISTENS
from playlog.sources.scratch import materialize
from playlog.sources.store import Store
from playlog.sources.tables import read_table
from tests import odd_rows
from tests.support import (
    assert_same_table,
    collect_multiset,
    make_dataframe,
    collect_rows,
    run_sql,
    make_isolated_session,
    write_tables,
)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_keys_are_consecutive_and_skewed_value_spans_tasks(spark):
    session = make_isolated_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    rng = random.Random(5)
    rows = [
        (rng.choice(["hot"] * 4 + ["a", "z"]), rng.randrange(900)) for _ in range(6000)
    ]
    keyed = assign_keys(
        make_dataframe(session, rows, "user", "time"),
        ["user", "time"],
        "key",
        after=2**40,
    )
    assert sorted(collect_rows(keyed.rows)) == [
        (key, *row) for key, row in enumerate(sorted(rows), 2**40 + 1)
    ]
    assert keyed.last_key == 2**40 + len(rows)
    assert (
        max(
            row[1]
            for row in collect_rows(keyed.rows.groupBy(input_file_name()).count())
        )
        < 1500
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_key_is_spread_across_partitions(spark, how):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    session = make_isolated_session(spark, settings)
    skewed_df = session.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 7, id % 1000) AS key"
    )
    dim_df = session.range(1800).selectExpr("int(id % 900) AS key", "id AS salt")

    joined_df = join_dimensions(skewed_df, Dimension(dim_df, ["key"], how))
    assert collect_multiset(joined_df) == collect_multiset(
        skewed_df.join(dim_df, "key", how)
    )
    partitions_df = (
        joined_df.select("key", spark_partition_id()).where("key = 7").distinct()
    )
    assert partitions_df.count() >= 4


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 100)
    matched_keys = {
        key
        for (key,) in collect_rows(
            pruning.apply_bloom_filter(df, keys_df, ["id"], 1000)
        )
    }
    assert matched_keys >= set(range(0, 100_000, 100)) and len(matched_keys) < 2000
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 240)
    assert pruning.apply_bloom_filter(df, keys_df, ["id"], 1000) is df


@pytest.mark.parametrize("plainly_small", [0, 2**30])
def test_filter_new_listens_is_unaffected_by_history_pruning(
    spark, odd_tables, monkeypatch, plainly_small
):
    monkeypatch.setattr(sizing, "_PLAINLY_SMALL_BYTES", plainly_small)
    staged_df = filter_complete(read_table(spark, odd_tables, STG_LISTENS))
    existing_df = staged_df.where("hash(*) % 2 = 0")
    history_df = materialize(
        existing_df.withColumn("listen_month", month_of("listened_at"))
    )
    assert collect_multiset(
        pruning.filter_new_listens(staged_df, history_df, staged_df.columns)
    ) == collect_multiset(staged_df) - collect_multiset(existing_df)


def test_fits_broadcast_uses_measured_size_not_file_size(spark, tmp_path, monkeypatch):
    input_dir = write_tables(
        tmp_path, dim_track=[(key, "x" * 1000) for key in range(1000)]
    )
    tracks_df = read_table(spark, input_dir, DIM_TRACK)
    monkeypatch.setattr(sizing, "_PLAINLY_SMALL_BYTES", 0)
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 100_000)
    assert sizing.fits_broadcast(tracks_df.select("track_sk"))
    assert not sizing.fits_broadcast(tracks_df.select("track_sk", "track_id"))
    assert not sizing.fits_broadcast(tracks_df.select(col("track_id").cast("binary")))


@pytest.mark.parametrize("key", ["id", "id % 2"])
def test_large_compressible_strings_are_not_broadcast(
    spark, tmp_path, monkeypatch, capsys, key
):
    input_dir = write_tables(
        tmp_path, dim_track=[(track_sk, "x" * 1000) for track_sk in range(1000)]
    )
    tracks_df = read_table(spark, input_dir, DIM_TRACK).select("track_sk", "track_id")
    listens_df = spark.range(100_000).selectExpr(f"{key} AS track_sk")
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 100_000)
    assert sizing.is_small_by_file_size(tracks_df)
    for joined_df in (
        listens_df.join(sizing.broadcast_if_small(tracks_df), "track_sk"),
        join_dimensions(listens_df, Dimension(tracks_df, ["track_sk"])),
    ):
        assert "Broadcast" not in get_query_plan(joined_df, capsys)


def test_day_filter_prunes_other_month_partitions(spark, odd_tables, tmp_path):
    ingest_staged_delivery(spark, odd_tables, str(tmp_path))
    facts_df = Store(spark, str(tmp_path)).read(FACT_LISTEN)
    expected_count = facts_df.where("date(listened_at) = '2019-03-10'").count()
    # Corrupt the February partition so that reading any of its files fails.
    for file in tmp_path.glob("fact_listen/*/listen_month=2019-02-01/*.parquet"):
        file.write_text("not Parquet")

    day = date(2019, 3, 10)
    filtered_df = pruning.filter_by_days(
        facts_df, "listened_at", [(day - date(1970, 1, 1)).days]
    )
    assert filtered_df.count() == expected_count > 0
    assert (
        questions.users_listening_on_day(spark, str(tmp_path), day).first().num_users
        > 0
    )


def test_percentage_supports_half_up_and_half_even_rounding(spark):
    numerator = col("part")
    denominator = col("whole")
    counts_df = make_dataframe(
        spark, [(1, 32), (3, 32), (201, 20_000), (2, 3), (0, 0)], "part", "whole"
    )
    rounded_df = counts_df.select(
        percentage(numerator, denominator),
        percentage(numerator, denominator, halves_to_even=True),
    )
    assert collect_rows(rounded_df) == [
        (3.13, 3.12),
        (9.38, 9.38),
        (1.01, 1.0),
        (66.67, 66.67),
        (0, 0),
    ]


def test_top_tracks_is_exact_when_duplicates_dominate_raw_counts(spark, tmp_path):
    timestamps = sorted(
        {row[3] for row in odd_rows.build_input_tables()["fact_listen"]}
    )
    listens = [(1, 1, timestamps[0])] * 90 + [(404, 4, ts) for ts in timestamps[:80]]
    listens += [(1, 6, ts) for ts in timestamps[:3]] + [
        (2, 7, ts) for ts in timestamps[:2]
    ]
    facts = [(key, *listen) for key, listen in enumerate(listens)]
    input_dir = write_tables(
        tmp_path, dim_user=odd_rows.USERS, dim_track=odd_rows.TRACKS, fact_listen=facts
    )
    chart_df = charts.top_tracks(spark, input_dir, limit=2)
    assert collect_rows(chart_df.select("track_id", "num_plays")) == [
        ("c", 3),
        ("d", 2),
    ]


def test_audit_detects_duplicate_keys(spark, tmp_path):
    tables = odd_rows.build_input_tables()
    tables["fact_listen"] += tables["fact_listen"][:2] * 2
    tables["dim_user"] = [*tables["dim_user"], (-3, "again")]
    input_dir = write_tables(tmp_path, **tables)
    audit = warehouse_integrity_audit(spark, input_dir).toArrow()
    assert ("repeated_key", 3) in collect_rows(audit)
    assert_same_table(
        audit, run_sql(load_definition("warehouse_integrity_audit"), input_dir)
    )


def test_rolling_active_users_reads_two_columns_and_avoids_range_join(
    spark, sample_tables, capsys
):
    plan = get_query_plan(questions.rolling_active_users(spark, sample_tables), capsys)
    assert "ReadSchema: struct<user_sk:bigint,listened_at:timestamp_ntz>" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_no_broadcast_when_auto_broadcast_is_disabled(spark, sample_tables, capsys):
    session = make_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    assert "Broadcast" not in get_query_plan(
        charts.weekly_artist_chart(session, sample_tables), capsys
    )
