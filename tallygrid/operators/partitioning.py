"""Repartitioning based on row count."""

from math import ceil

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def repartition_by_row_count(df: DataFrame, row_count: int, *key: str) -> DataFrame:
    """Repartition narrow rows by key, scaling the number of partitions with the approximate ``row_count``.

    Spark sizes tasks by compressed bytes, which underestimates narrow rows: they take many times more memory in a sort
    or a hash table.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, ceil(row_count / ROWS_PER_TASK)
    )
    return df.repartition(num_partitions, *key)
