"""Entry points that run the models on a directory of Parquet tables.

Predictions are backtested: the cutoff is chosen so that the horizon ends at the report date, which allows each
prediction to be compared with actuals.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallygrid.analytics.spenders import build_buyer_profiles
from tallygrid.functions.money import cast_decimals_to_double
from tallygrid.functions.periods import REPORT_DATE
from tallygrid.models.forecast import FORECAST_DAYS, forecast_revenue
from tallygrid.models.propensity import (
    HORIZON_DAYS,
    build_buyer_snapshots,
    predict_lapse,
    predict_spend,
)
from tallygrid.models.segments import assign_segments
from tallygrid.operators.reuse import checkpoint_to_parquet
from tallygrid.reports.payments import aggregate_daily_purchases
from tallygrid.sources.schemas import CHECKOUTS
from tallygrid.sources.tables import read_table


def _load_snapshots(spark: SparkSession, data_dir: str, cutoff: date) -> DataFrame:
    return checkpoint_to_parquet(
        build_buyer_snapshots(
            aggregate_daily_purchases(read_table(spark, data_dir, CHECKOUTS)), cutoff
        )
    )


def payer_lapse_model(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Predict each recent buyer's probability of making no purchase within 30 days."""
    cutoff = report_date - timedelta(days=HORIZON_DAYS)
    return predict_lapse(_load_snapshots(spark, data_dir, cutoff), cutoff)


def payer_value_model(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Predict each recent buyer's 30-day spend."""
    cutoff = report_date - timedelta(days=HORIZON_DAYS)
    return predict_spend(_load_snapshots(spark, data_dir, cutoff), cutoff)


def payer_segments(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Cluster buyers into five segments, as an alternative to the fixed crown tiers."""
    profiles_df = build_buyer_profiles(
        read_table(spark, data_dir, CHECKOUTS), report_date
    )
    return assign_segments(checkpoint_to_parquet(cast_decimals_to_double(profiles_df)))


def revenue_forecast(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Forecast each store's daily cash revenue over a two-week horizon."""
    return forecast_revenue(
        read_table(spark, data_dir, CHECKOUTS),
        report_date - timedelta(days=FORECAST_DAYS),
    )
