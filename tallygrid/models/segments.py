"""Segments of buyers learned from recency, frequency and spend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tallygrid.operators.reuse import cached

NUM_SEGMENTS = 5
FEATURE_COLUMNS = ("recency_days", "pay_days", "dollars")

_SEED = 7
_MAX_ITERATIONS = 50
_TOLERANCE = 0.005
_BUYERS_PER_TASK = 100_000
_SCALE_DIGITS = 9


def assign_segments(profiles: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add a k-means ``segment`` to ``buyer_profiles``, numbered from the lowest typical spend to the highest.

    Buyers are compared by the standardized logs of their measures. The random start depends on the order of the
    rows, so they are laid out by account first, in the same way on any cluster.
    """
    logs = {f"scaled_{name}": log1p(name) for name in FEATURE_COLUMNS}
    moments = [
        struct(
            F.round(avg(log), _SCALE_DIGITS), F.round(stddev_pop(log), _SCALE_DIGITS)
        )
        for log in logs.values()
    ]
    buyers, *scales = profiles.agg(count("*"), *moments).first()
    if not any(deviation for _, deviation in scales):
        return profiles.withColumn("segment", lit(0))

    scaled = {
        name: (log - mean) / deviation if deviation else lit(0.0)
        for (name, log), (mean, deviation) in zip(logs.items(), scales)
    }
    points = VectorAssembler(inputCols=list(scaled), outputCol="features").transform(
        profiles.withColumns(scaled)
    )
    laid_out = points.repartition(
        buyers // _BUYERS_PER_TASK + 1, "userid"
    ).sortWithinPartitions("userid")
    with cached(laid_out.select("features")) as training:
        model = KMeans(
            k=segments, seed=_SEED, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
        ).fit(training)

    spend = [
        center[FEATURE_COLUMNS.index("dollars")] for center in model.clusterCenters()
    ]
    by_spend = sorted(range(len(spend)), key=spend.__getitem__)
    segment = array_position(lit(by_spend), col("prediction")) - 1
    return model.transform(points).select(
        *profiles.columns, segment.cast("int").alias("segment")
    )
