"""Propensity models that predict lapse (churn) and spend for recent buyers over the next 30 days.

A snapshot holds the features of recent buyers as of a given date, computed from earlier purchases only, along with
their spend over the following 30 days. The models are trained on all snapshots whose horizon ends by the cutoff and
score the snapshot taken at the cutoff, so data created on or after the cutoff cannot leak into predictions.
"""

from collections.abc import Callable
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    exp,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    when,
)

from tallygrid.functions.periods import date_literal

HORIZON_DAYS = 30
RECENT_DAYS = 90
RIDGE_PENALTY = 0.001

FEATURE_COLUMNS = (
    "recency_days",
    "tenure_days",
    "previous_days",
    "recent_days",
    "pay_days",
    "previous_dollars",
    "recent_dollars",
    "dollars",
)

# Round coefficients so that floating-point noise from task completion order does not affect predictions.
_COEFFICIENT_DIGITS = 8


def build_buyer_snapshots(daily_purchases_df: DataFrame, cutoff: date) -> DataFrame:
    """Compute recent buyers' ``FEATURE_COLUMNS`` and ``actual_dollars`` as of the cutoff and each earlier horizon."""
    # A purchase contributes to the snapshot whose horizon contains it and to all later snapshots.
    horizons_back = ceil(datediff(date_literal(cutoff), "day") / HORIZON_DAYS).cast(
        "int"
    )
    age_days = datediff("as_of", "day")
    is_past = age_days >= 1
    in_previous_horizon = age_days.between(1, HORIZON_DAYS)
    is_recent = age_days.between(1, RECENT_DAYS)

    def sum_dollars_if(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("dollars"))).cast("double"), lit(0.0))

    return (
        daily_purchases_df.filter(horizons_back >= 0)
        .repartition("userid")
        .withColumn("back", explode(sequence(lit(0), horizons_back)))
        .withColumn("as_of", date_sub(date_literal(cutoff), col("back") * HORIZON_DAYS))
        .groupBy("userid", "as_of")
        .agg(
            F.min(when(is_past, age_days)).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            count_if(in_previous_horizon).alias("previous_days"),
            count_if(is_recent).alias("recent_days"),
            count_if(is_past).alias("pay_days"),
            sum_dollars_if(in_previous_horizon).alias("previous_dollars"),
            sum_dollars_if(is_recent).alias("recent_dollars"),
            sum_dollars_if(is_past).alias("dollars"),
            sum_dollars_if(~is_past).alias("actual_dollars"),
        )
        .filter(col("recent_days") > 0)
    )


def predict_lapse(snapshots_df: DataFrame, cutoff: date) -> DataFrame:
    """Return each recent buyer's lapse (zero spend) probability from logistic regression, with the actual outcome."""
    is_lapsed = col("actual_dollars") == 0
    probability = _fit_glm(
        snapshots_df,
        cutoff,
        is_lapsed.cast("double"),
        "binomial",
        lambda score: 1 / (1 + exp(-score)),
    )
    scoring_df = snapshots_df.filter(col("as_of") == date_literal(cutoff))
    return scoring_df.select(
        "userid",
        "recency_days",
        is_lapsed.alias("lapsed"),
        probability.alias("lapse_probability"),
    )


def predict_spend(snapshots_df: DataFrame, cutoff: date) -> DataFrame:
    """Return each recent buyer's predicted spend from log-scale linear regression, with the actual spend."""
    log_dollars = _fit_glm(
        snapshots_df, cutoff, log1p("actual_dollars"), "gaussian", lambda score: score
    )
    scoring_df = snapshots_df.filter(col("as_of") == date_literal(cutoff))
    predicted_dollars = expm1(log_dollars).alias("predicted_dollars")
    return scoring_df.select(
        "userid", "previous_dollars", "actual_dollars", predicted_dollars
    )


def _fit_glm(
    snapshots_df: DataFrame,
    cutoff: date,
    label: Column,
    family: str,
    inverse_link: Callable[[Column], Column],
) -> Column:
    """Fit a GLM on log-transformed features and return a prediction expression clipped to the training label range."""
    features = {f"log_{name}": log1p(name) for name in FEATURE_COLUMNS}
    training_df = snapshots_df.filter(col("as_of") < date_literal(cutoff)).withColumns(
        {**features, "label": label}
    )
    min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return inverse_link(lit(0.0)) if min_label is None else lit(min_label)

    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(training_df)
    model = GeneralizedLinearRegression(family=family, regParam=RIDGE_PENALTY).fit(
        assembled_df
    )
    intercept, *weights = (
        round(float(value), _COEFFICIENT_DIGITS)
        for value in (model.intercept, *model.coefficients)
    )
    prediction = inverse_link(
        intercept
        + sum(feature * weight for feature, weight in zip(features.values(), weights))
    )
    return least(greatest(prediction, lit(min_label)), lit(max_label))
