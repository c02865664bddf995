"""Recommend unheard tracks to each user based on their artist preferences.

The model assumes a user picks an artist in proportion to their past plays, then one of that
artist's tracks in proportion to its listener count. Scores are smoothed with a global popularity
prior worth a few plays, which dominates for users with little history.

Within an artist, scores follow popularity. A user's top tracks are therefore among the first
unheard entries of a few popularity charts: one per artist they played, plus the overall chart.
Scanning each chart only that far gives the exact top k without a user-track cross join.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    getbit,
    least,
    lit,
    sequence,
    struct,
    when,
)

from playlog.operators.joins import Dimension, join_dimensions
from playlog.operators.keys import assign_keys
from playlog.operators.ranking import top_per_group
from playlog.sources.scratch import (
    keeps_only_result,
    materialize,
    materialize_with_aggregates,
)
from playlog.sources.tables import read_star

CUTOFF = date(2019, 3, 18)
OVERALL_CHART_PLAYS = 20

# Chart positions per page, chosen so a page's bitmask of heard tracks fits in one bigint.
_PAGE_SIZE = 64


@keeps_only_result
def recommend_tracks(
    spark: SparkSession, location: str, cutoff: date = CUTOFF, tracks: int = 10
) -> DataFrame:
    """Return the top-scoring unheard tracks as of `cutoff` for each user with an earlier play."""
    star = read_star(spark, location).before(cutoff)
    user_plays, stats = materialize_with_aggregates(
        star.plays_per_user("track_key"), pairs=count("*")
    )
    entries = _chart_entries(user_plays, star.tracks)

    overall_share = col("listeners") / max(stats["pairs"], 1)
    score = col("plays") * col("artist_share") + OVERALL_CHART_PLAYS * overall_share
    popularity = entries.select("entry", "track_key", "listeners", "artist_share")
    candidates = _unheard_entries(user_plays, entries, tracks)
    scored = join_dimensions(candidates, Dimension(popularity, ["entry"]))
    scored = scored.select("user_key", "track_key", score.alias("score"))

    # A track can come from both its artist's chart and, with a lower score, the overall chart.
    order = [desc("score"), "track_key"]
    deduplicated = (
        top_per_group(scored, ["user_key"], order, 2 * tracks)
        .groupBy("user_key", "track_key")
        .agg(F.max("score").alias("score"))
    )
    top_tracks = top_per_group(deduplicated, ["user_key"], order, tracks, "rec_rank")
    recommendations = star.with_track_id(star.with_user_id(top_tracks, "user_key"))
    return recommendations.select("user_id", "rec_rank", "track_id", "score")


def _chart_entries(user_plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Build all charts, numbered consecutively by `entry`. The overall chart has a null artist."""
    artists = tracks.select(col("track_sk").alias("track_key"), "artist_name")
    chart_keys = array_distinct(array(lit(None).cast("string"), "artist_name"))
    chart_tracks = (
        user_plays.groupBy("track_key")
        .agg(count("*").alias("listeners"))
        .join(artists, "track_key")
        .select("track_key", "listeners", explode(chart_keys).alias("artist_name"))
    )
    entries = assign_keys(
        chart_tracks, ["artist_name", desc("listeners"), "track_key"], "entry"
    ).rows
    # Wrap the join key in a struct to make the join null-safe for the overall chart.
    entries = entries.withColumn("chart", struct("artist_name"))
    chart_stats = entries.groupBy("chart").agg(
        F.min("entry").alias("first_entry"),
        count("*").alias("places"),
        F.sum("listeners").alias("chart_listeners"),
    )
    artist_track_listeners = when(
        col("artist_name").isNotNull(), col("listeners")
    ).otherwise(0)
    share = (artist_track_listeners / col("chart_listeners")).alias("artist_share")
    columns = ["entry", "first_entry", "places", "track_key", "listeners", share]
    chart_dim = Dimension(materialize(chart_stats), ["chart"])
    return materialize(join_dimensions(entries, chart_dim).select(*columns))


def _unheard_entries(
    user_plays: DataFrame, entries: DataFrame, top_k: int
) -> DataFrame:
    """Return at least the first `top_k` unheard entries per user and chart, with their `plays`.

    These are almost always on the first page. If a user has heard most of that page, the chart is
    scanned to a depth of their heard count plus `top_k`, with the pages distributed across tasks.
    """
    page = col("page")
    mask = col("mask")
    key_cols = ["user_key", "first_entry"]
    position = col("entry") - col("first_entry")
    track_positions = entries.select(
        "track_key", "first_entry", "places", position.alias("place")
    )
    chart_plays = join_dimensions(
        user_plays, Dimension(track_positions, ["track_key"])
    ).withColumns(
        {
            "page": expr(f"place div {_PAGE_SIZE}"),
            "mask": expr(f"1L << int(place % {_PAGE_SIZE})"),
        }
    )
    fits_first_page = bit_count(mask) + top_k <= _PAGE_SIZE
    scan_depth = least(col("heard") + top_k, col("places"))
    user_charts = materialize(
        chart_plays.groupBy(*key_cols, "places")
        .agg(
            F.sum("num_plays").alias("plays"),
            count("*").alias("heard"),
            bit_or(when(page == 0, mask).otherwise(0)).alias("mask"),
        )
        .where(col("heard") < col("places"))
        .withColumn(
            "pages", when(fits_first_page, 1).otherwise(ceil(scan_depth / _PAGE_SIZE))
        )
    )

    multipage = materialize(user_charts.where(col("pages") > 1).drop("mask"))
    multipage_plays = join_dimensions(
        chart_plays, Dimension(multipage.select(key_cols), key_cols)
    )
    masks = materialize(multipage_plays.groupBy(*key_cols, page).agg(bit_or(mask)))
    later_pages = multipage.withColumn(
        "page", explode(sequence(lit(1), col("pages") - 1))
    )
    later_pages = later_pages.join(
        masks.toDF(*key_cols, "page", "mask"), [*key_cols, "page"], "left"
    )

    page_limit = least(
        bit_count(mask) + top_k, col("places") - page * _PAGE_SIZE, lit(_PAGE_SIZE)
    )
    entry = col("first_entry") + page * _PAGE_SIZE + col("bit")
    return (
        user_charts.withColumn("page", lit(0))
        .unionByName(later_pages.fillna(0, "mask"))
        .withColumn("bit", explode(sequence(lit(0), page_limit.cast("int") - 1)))
        .where(getbit(mask, "bit") == 0)
        .select("user_key", "plays", entry.alias("entry"))
    )
