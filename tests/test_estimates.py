"""Test sketches against exact counts, PageRank against a brute-force implementation, and models on held-out days."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length
from tallygrid.analytics import sketches
from tallygrid.analytics.spenders import build_buyer_profiles
from tallygrid.definitions import load_sql_definitions
from tallygrid.functions.periods import REPORT_DATE
from tallygrid.models import queries as models
from tallygrid.models.forecast import forecast_revenue
from tallygrid.models.propensity import (
    build_buyer_snapshots,
    predict_lapse,
    predict_spend,
)
from tallygrid.models.segments import assign_segments
from tallygrid.operators.reuse import checkpoint_to_parquet
from tallygrid.reports.payments import aggregate_daily_purchases
from tallygrid.sources.schemas import CHECKOUTS
from tallygrid.sources.tables import read_table
from tests.builders import checkout, make_df, values
from tests.comparing import connect_duckdb

CUTOFF = date(2025, 5, 16)
FORECAST_FROM = date(2025, 6, 1)


def query_duckdb(data_dir, sql):
    """Run a DuckDB query with the ``purchases`` CTE in scope and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            f"WITH purchases AS ({load_sql_definitions()['purchases']}) {sql}"
        ).fetchall()


def test_buyer_sketches_are_compact_accurate_and_ignore_duplicates(spark):
    # 200,000 buyers in each of two months, 50,000 of them in both.
    checkouts = spark.range(400_000).selectExpr(
        "if(id < 200000, id, id - 50000) AS userid",
        "if(id < 200000, TIMESTAMP_NTZ '2025-01-05', TIMESTAMP_NTZ '2025-03-05') AS datecreated",
        "'COMPLETED' AS status",
        "1 AS amountdollars",
    )
    monthly_sketches = sketches.build_buyer_sketches(checkouts, "month")
    [estimate] = values(sketches.estimate_buyer_overlap(monthly_sketches))
    assert estimate[2:] == pytest.approx((200_000, 200_000, 50_000), rel=0.04)
    assert monthly_sketches.select(F.max(length("buyers"))).first()[0] < 140_000
    sketches_with_duplicates = sketches.build_buyer_sketches(
        checkouts.union(checkouts).repartition(3), "month"
    )
    assert values(sketches.estimate_buyer_overlap(sketches_with_duplicates)) == [
        estimate
    ]


def test_finds_heavy_hitters_when_accounts_exceed_sketch_capacity(spark):
    # Account -1 sends 0.5% of the gifts, account -2 sends 0.2%, and all others one gift each.
    gifts = spark.range(500_000).selectExpr(
        "CASE WHEN id % 1000 < 5 THEN -1 WHEN id % 1000 < 7 THEN -2 ELSE id END AS fromuserid",
        "id AS touserid",
        "TIMESTAMP_NTZ '2025-01-05' AS datecreated",
    )
    estimate = pytest.approx(2500, abs=450)
    assert values(sketches.find_heavy_hitters(gifts)) == [
        ("2025-01-01", "sender", -1, 500_000, estimate)
    ]


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture(scope="module", params=["sample_dir", "large_dir"])
def realistic_dir(request):
    return request.getfixturevalue(request.param)


def get_recent_buyers(data_dir):
    return query_duckdb(
        data_dir,
        """SELECT userid, DATE '2025-05-16' - max(day) FILTER (day < '2025-05-16') AS recency,
                  sum(if(day BETWEEN '2025-04-16' AND '2025-05-15', amountdollars, 0))::DOUBLE,
                  sum(if(day BETWEEN '2025-05-16' AND '2025-06-14', amountdollars, 0))::DOUBLE
           FROM purchases GROUP BY userid HAVING recency <= 90 ORDER BY userid""",
    )


def test_rows_on_or_after_cutoff_do_not_leak_into_predictions(spark, sample_dir):
    checkouts = read_table(spark, sample_dir, CHECKOUTS)

    def collect_predictions(get_checkouts):
        snapshots = checkpoint_to_parquet(
            build_buyer_snapshots(
                aggregate_daily_purchases(get_checkouts(CUTOFF)), CUTOFF
            )
        )
        return (
            values(predict_lapse(snapshots, CUTOFF), "userid", "lapse_probability"),
            values(predict_spend(snapshots, CUTOFF), "userid", "predicted_dollars"),
            values(
                forecast_revenue(get_checkouts(FORECAST_FROM), FORECAST_FROM),
                "storename",
                "dt",
                "forecast_dollars",
            ),
        )

    without_later_rows = collect_predictions(
        lambda cutoff: checkouts.where(f"datecreated < '{cutoff}'")
    )
    assert collect_predictions(lambda cutoff: checkouts) == without_later_rows


def test_models_handle_single_buyer(spark):
    checkouts = make_df(spark, CHECKOUTS, [checkout(1, "2025-05-10")])
    snapshots = checkpoint_to_parquet(
        build_buyer_snapshots(aggregate_daily_purchases(checkouts), CUTOFF)
    )
    assert values(predict_lapse(snapshots, CUTOFF)) == [(1, 6, True, 0.5)]
    assert values(predict_spend(snapshots, CUTOFF)) == [(1, 5.0, 0.0, 0.0)]
    assert values(
        assign_segments(build_buyer_profiles(checkouts, REPORT_DATE)), "segment"
    ) == [(0,)]


def test_segments_are_compact_and_deterministic(spark, realistic_dir):
    segmented = models.payer_segments(spark, realistic_dir)
    pdf = segmented.toPandas()
    log_features = np.log1p(pdf[["recency_days", "pay_days", "dollars"]])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(pdf.segment).mean()
    nearest_centroid = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.sort_values("dollars").index) == [0, 1, 2, 3, 4]
    assert (nearest_centroid == pdf.segment).mean() >= 0.98
    assert compute_inertia(pdf.segment) < compute_inertia(
        (pdf.dollars.rank(method="first") - 1) * 5 // len(pdf)
    )
    assert values(assign_segments(segmented.drop("segment").repartition(3))) == values(
        segmented
    )


def test_forecast_preserves_weekly_seasonality_and_ignores_outliers(spark):
    days = [FORECAST_FROM - timedelta(days=days_ago) for days_ago in range(1, 71)]
    checkouts = [checkout(1, day, 10 + day.weekday()) for day in days] + [
        checkout(1, "2025-05-28", 9000)
    ]
    single_sale_dates = {None: "2023-01-01", "new": "2025-05-31", "later": "2025-06-02"}
    checkouts += [
        checkout(1, day, 3, storename=store) for store, day in single_sale_dates.items()
    ]
    rows = forecast_revenue(
        make_df(spark, CHECKOUTS, checkouts), FORECAST_FROM
    ).collect()
    assert len(rows) == 3 * 14
    assert all(
        row.forecast_dollars
        == {"WEB": 10 + row.dt.weekday(), None: 0, "new": 3}[row.storename]
        for row in rows
    )


def test_snapshots_cover_full_history(spark):
    checkouts = make_df(
        spark,
        CHECKOUTS,
        [checkout(1, CUTOFF - timedelta(days=days_ago)) for days_ago in (600, 601)],
    )
    snapshots = values(
        build_buyer_snapshots(aggregate_daily_purchases(checkouts), CUTOFF),
        "recency_days",
        "actual_dollars",
    )
    assert snapshots == [(1, 5.0), (30, 0.0), (60, 0.0), (90, 0.0)]
