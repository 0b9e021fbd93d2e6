"""Join helpers for skewed keys, nullable keys and small key sets."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr, isnull, when

BROADCAST_ROW_LIMIT = 1_000_000
MAX_IN_FILTER_KEYS = 500


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table that was aggregated on the join key.

    Adaptive query execution (AQE) only splits a skewed partition if both join inputs come directly from a
    shuffle. The join would otherwise reuse the aggregate's partitioning, leaving the hot key in a single task.
    Adding the key's hash to the join key forces a separate shuffle of the aggregate. It also lets the sort
    compare integers instead of long strings with a common prefix.

    Null keys never match, so a left join can distribute those rows across tasks by the ``spread_nulls_by`` column.
    """
    key_hash = row_hash = F.hash(*key)
    if spread_nulls_by:
        has_null_key = reduce(or_, map(isnull, key))
        row_hash = when(has_null_key, F.hash(spread_nulls_by)).otherwise(key_hash)
    hashed_df = df.withColumn("_key_hash", row_hash)
    hashed_lookup_df = lookup_df.withColumn("_key_hash", key_hash)
    return hashed_df.join(hashed_lookup_df, ["_key_hash", *key], how).drop("_key_hash")


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join with null-safe key equality, keeping the key columns of ``left_df``."""
    right_aliases = {name: f"_right_{name}" for name in key}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def is_broadcastable(row_count: int) -> bool:
    return row_count <= BROADCAST_ROW_LIMIT


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the broadcast limit. Assumes narrow, fixed-width rows."""
    return broadcast(df) if is_broadcastable(row_count) else df


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose key is in ``keys_df``, plus a few false positives, without shuffling either input's rows.

    Each key sets one bit in a Bloom filter of at most ``BROADCAST_ROW_LIMIT`` 64-bit words. Beyond tens of millions of
    keys the filter saturates and the false positive rate rises, which hurts performance but never drops a matching row.
    """
    return _bloom_join(df, keys_df, key, "left_semi")


def anti_join_keys(
    df: DataFrame, excluded_df: DataFrame, key: Sequence[str], prefilter_by: str | None
) -> DataFrame:
    """Return the rows whose key is not in ``excluded_df``, using null-safe equality.

    ``prefilter_by`` optionally names a key column with few excluded values. A Bloom filter on that column lets most
    non-matching rows bypass the shuffle.
    """
    if not prefilter_by:
        return null_safe_join(df, excluded_df.select(*key), key, "left_anti")
    false_positives_df = anti_join_keys(
        bloom_prefilter(df, excluded_df, prefilter_by), excluded_df, key, None
    )
    return _bloom_join(df, excluded_df, prefilter_by, "left_anti").unionByName(
        false_positives_df
    )


def _bloom_join(df: DataFrame, keys_df: DataFrame, key: str, how: str) -> DataFrame:
    word_index = expr(f"pmod(shiftright(xxhash64({key}), 6), {BROADCAST_ROW_LIMIT})")
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    # Cast to a common type, since equal numbers of different types can hash differently.
    cast_keys_df = keys_df.select(col(key).try_cast(df.schema[key].dataType).alias(key))
    bloom_df = cast_keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        broadcast(bloom_df),
        (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0),
        how,
    )


def semi_join_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is in ``keys_df``.

    Small key sets are applied as an IN filter, so predicate pushdown can skip pages in sorted files.
    """
    distinct_keys_df = keys_df.select(key).distinct()
    key_values = [row[key] for row in distinct_keys_df.take(MAX_IN_FILTER_KEYS + 1)]
    if len(key_values) <= MAX_IN_FILTER_KEYS:
        return df.filter(col(key).isin(key_values))
    return bloom_prefilter(df, keys_df, key).join(distinct_keys_df, key, "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
