"""Forecasts for the week after a cutoff, returned alongside the actual outcomes.

Each model is trained on historical snapshots: point-in-time features from weeks before the cutoff
are labeled with the outcome of the following week.
"""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    ceil,
    col,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from playlog.functions.times import day_of
from playlog.sources.scratch import materialize_with_aggregates
from playlog.sources.tables import read_star

log = logging.getLogger(__name__)

CUTOFF = date(2019, 3, 25)

# Window sizes, in weeks, of the moving averages used to forecast an artist's plays.
_AVERAGED_WEEKS = (1, 4, 12)


def predict_active_next_week(
    spark: SparkSession, location: str, cutoff: date = CUTOFF, training_weeks: int = 6
) -> DataFrame:
    """Predict each user's probability of listening in the week starting at `cutoff`.

    Fits a logistic regression on every user's labels from the last `training_weeks` weeks, which
    caps the examples per user; features use the full history. If the labels do not include both
    classes, no model can be fitted and every user gets the smoothed base rate.
    """
    star = read_star(spark, location).before(cutoff + timedelta(weeks=1))
    age_days = datediff(lit(cutoff), "listen_date") - 7 * col("weeks_back")
    days_idle = F.min(when(age_days > 0, age_days))
    tenure = F.max(age_days)

    def log_activity_rate(window_days: int) -> Column:
        observed_days = least(greatest(tenure, lit(1)), lit(window_days))
        return F.log(
            (count_if(age_days.between(1, window_days)) + 0.5) / (observed_days + 7)
        )

    features = [
        F.log(days_idle),
        days_idle / 100,
        F.log(tenure),
        *map(log_activity_rate, (7, 28, 84)),
    ]
    examples, stats = materialize_with_aggregates(
        star.user_days()
        .withColumn("weeks_back", explode(sequence(lit(0), lit(training_weeks))))
        .groupBy("user_id", "weeks_back")
        .agg(
            days_idle.alias("days_idle"),
            F.max(age_days.between(-6, 0)).alias("was_active"),
            array(*features).alias("features"),
        )
        .where(col("days_idle").isNotNull()),
        examples=count_if(_is_past()),
        active=count_if(_is_past() & col("was_active")),
    )
    if 0 < stats["active"] < stats["examples"]:
        train_df = examples.where(_is_past()).select(
            array_to_vector(col("features")).alias("features"),
            col("was_active").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=1e-3).fit(train_df)
        probability = 1 / (
            1
            + exp(
                -_weighted_feature_sum(model.coefficients.toArray()) - model.intercept
            )
        )
    else:
        log.warning(
            "%(active)d of %(examples)d past outcomes are active: nothing to fit", stats
        )
        probability = lit((stats["active"] + 1) / (stats["examples"] + 2))
    return examples.where(~_is_past()).select(
        "user_id", "days_idle", "was_active", probability.alias("probability")
    )


def forecast_artist_plays(
    spark: SparkSession, location: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast each artist's plays in the week starting at `cutoff` from weekly moving averages.

    The averages are weighted by a regression on all earlier weeks. It minimizes absolute error so
    that the largest artists do not dominate the fit. If there are no training examples, the
    forecast falls back to the previous week's play count.
    """
    star = read_star(spark, location).before(cutoff + timedelta(weeks=1))
    weeks_ago = ceil(datediff(lit(cutoff), day_of("listened_at")) / 7).alias(
        "weeks_ago"
    )
    weekly_plays = star.plays("artist_key").groupBy("artist_key", weeks_ago).count()
    age_weeks = col("weeks_ago") - col("weeks_back")

    def sum_plays(min_age: int, max_age: int) -> Column:
        return F.sum(
            when(age_weeks.between(min_age, max_age), col("count")).otherwise(0)
        )

    # A play affects neither the features nor the label of training snapshots outside this range.
    affected_weeks = sequence(col("weeks_ago") - max(_AVERAGED_WEEKS), col("weeks_ago"))
    cutoffs = array_prepend(
        F.filter(affected_weeks, lambda weeks_back: weeks_back > 0), 0
    )
    examples, stats = materialize_with_aggregates(
        weekly_plays.repartition("artist_key")
        .withColumn("weeks_back", explode(cutoffs))
        .groupBy("artist_key", "weeks_back")
        .agg(
            sum_plays(1, 1).alias("last_week_plays"),
            sum_plays(0, 0).alias("actual_plays"),
            array(*(sum_plays(1, weeks) / weeks for weeks in _AVERAGED_WEEKS)).alias(
                "features"
            ),
            F.max(age_weeks).alias("weeks_known"),
        )
        .where(col("weeks_known") > 0),
        examples=count_if(_is_past()),
    )
    forecast = col("features")[0]
    if stats["examples"]:
        forecast = _fit_least_absolute_deviations(
            examples.where(_is_past()), col("actual_plays")
        )
    else:
        log.warning("no week before %s has a week before it: nothing to fit", cutoff)
    return star.with_artist_name(examples.where(~_is_past())).select(
        "artist_name",
        "last_week_plays",
        "actual_plays",
        greatest(forecast, lit(0.0)).alias("predicted_plays"),
    )


def _is_past() -> Column:
    return col("weeks_back") > 0


def _fit_least_absolute_deviations(
    train_df: DataFrame, label: Column, tolerance: float = 1e-3
) -> Column:
    """Fit by iteratively reweighted least squares (IRLS) and return the prediction column.

    Rows are weighted by the inverse of their previous absolute error. Iteration stops when the
    relative improvement in loss is at most `tolerance`.
    """
    num_features = len(_AVERAGED_WEEKS)
    terms = [*(col("features")[i] for i in range(num_features)), label]
    weights = np.full(num_features, 1 / num_features)
    prev_loss = np.inf
    while True:
        abs_error = F.abs(label - _weighted_feature_sum(weights))
        scale = greatest(abs_error, lit(0.25))
        products = (F.sum(x * y / scale) for x in terms[:num_features] for y in terms)
        loss, *sums = train_df.agg(F.sum(abs_error), *products).first()
        if loss >= (1 - tolerance) * prev_loss:
            return _weighted_feature_sum(weights)
        equations = np.reshape(sums, (num_features, num_features + 1))
        weights = np.linalg.lstsq(
            equations[:, :num_features], equations[:, num_features], rcond=1e-10
        )[0]
        prev_loss = loss


def _weighted_feature_sum(weights: Sequence[float]) -> Column:
    return sum(col("features")[i] * float(weight) for i, weight in enumerate(weights))
