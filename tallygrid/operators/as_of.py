"""As-of (point-in-time) join that matches each row to the latest state of its key at that timestamp."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, last, struct

from tallygrid.functions.periods import time_bucket
from tallygrid.operators.joins import broadcast_if_small, union_all
from tallygrid.operators.reuse import checkpoint_with_metrics

HOT_KEY_ROW_THRESHOLD = 10_000

_TIME_BUCKET = timedelta(hours=1)


def as_of_join(
    df: DataFrame,
    states_df: DataFrame,
    key: str,
    time_col: str,
    hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Add a ``state`` struct with the key's latest ``states_df`` row at or before each row's timestamp, or null if none.

    ``key`` and ``time_col`` must be non-null in both inputs. Timestamp ties are resolved by taking the greatest state.

    Each key's rows and states are sorted together and the state is forward-filled. Keys with at least
    ``hot_key_threshold`` rows across both inputs are too large for a single task, so their state is computed per
    distinct timestamp and joined back.
    """
    value_cols = [name for name in states_df.columns if name not in (key, time_col)]
    events_df = union_all(
        [
            df,
            states_df.select(
                key, time_col, struct(time_col, *value_cols).alias("state")
            ),
        ]
    )
    hot_keys_df, hot_key_count = checkpoint_with_metrics(
        events_df.groupBy(key).count().filter(f"count >= {hot_key_threshold}"),
        count("*"),
    )
    hot_keys_df = broadcast_if_small(hot_keys_df, hot_key_count)

    states_first_window = Window.partitionBy(key).orderBy(
        time_col, asc_nulls_last("state")
    )
    non_hot_df = (
        events_df.join(hot_keys_df, key, "left_anti")
        .withColumn("_latest", _last_state(states_first_window))
        .filter("state IS NULL")
        .select(*df.columns, col("_latest").alias("state"))
    )
    if not hot_key_count:
        return non_hot_df
    hot_states_df = _get_states_by_timestamp(
        events_df.join(hot_keys_df, key, "left_semi"), key, time_col
    )
    return non_hot_df.unionByName(
        df.join(hot_keys_df, key, "left_semi").join(hot_states_df, [key, time_col])
    )


def _get_states_by_timestamp(
    events_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Return each key's state at every distinct timestamp.

    Timestamps are sorted within hourly buckets, so the per-key sort only handles one row per bucket.
    """
    bucket_key = [key, "_slot"]
    hour_bucket = time_bucket(col(time_col), _TIME_BUCKET).alias("_slot")
    timestamps_df = events_df.groupBy(key, time_col).agg(
        F.max("state").alias("state"), hour_bucket
    )
    opening_states_df = (
        timestamps_df.groupBy(*bucket_key)
        .agg(F.max("state").alias("state"))
        .select(
            *bucket_key,
            _last_state(Window.partitionBy(key).orderBy("_slot"), up_to=-1).alias(
                "_opening"
            ),
        )
    )
    state_in_bucket = _last_state(Window.partitionBy(*bucket_key).orderBy(time_col))
    return timestamps_df.join(opening_states_df, bucket_key).select(
        key, time_col, coalesce(state_in_bucket, "_opening").alias("state")
    )


def _last_state(window_spec: WindowSpec, up_to: int = Window.currentRow) -> Column:
    return last("state", ignorenulls=True).over(
        window_spec.rowsBetween(Window.unboundedPreceding, up_to)
    )
