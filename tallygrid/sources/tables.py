"""Batch and streaming readers for the input tables."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygrid.functions.money import DIAMONDS_PER_DOLLAR
from tallygrid.functions.periods import date_literal
from tallygrid.sources.schemas import (
    BOOKINGS,
    LEDGERS,
    MOVEMENTS,
    enforce_schema,
    get_schema_ddl,
)

Transform = Callable[[DataFrame], DataFrame]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, a file or a directory, and fail on a missing or mistyped column.

    Timestamps stored as instants (Spark's default) are read as ``timestamp_ntz`` in UTC.
    """
    path = f"{data_dir}/{table}.parquet"
    df = spark.read.parquet(path)
    if timestamp_cols := [
        name for name, data_type in df.dtypes if data_type == "timestamp"
    ]:
        ntz_df = df.withColumns(
            {name: col(name).cast("timestamp_ntz") for name in timestamp_cols}
        )
        df = spark.read.schema(ntz_df.schema).parquet(path)
    return enforce_schema(df, table)


def read_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's Parquet files recursively from ``input_dir``."""
    reader = spark.readStream.schema(get_schema_ddl(table)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


class Tables:
    """A catalog of the ledger and account tables by name. Each table is loaded lazily on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open = cache(load_table)

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "Tables":
        return cls(lambda table: read_table(spark, data_dir, table))

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame]) -> "Tables":
        return cls(lambda table: enforce_schema(frames[table], table))

    def __getitem__(self, table: str) -> DataFrame:
        return self._open(table)

    def reopened(self) -> "Tables":
        """Return a refreshed catalog that picks up files added since the tables were first loaded."""
        return Tables(self._open.__wrapped__)

    def changed(self, transforms: Mapping[str, Transform]) -> "Tables":
        """Return a catalog with the given per-table transforms applied."""
        return Tables(
            lambda table: (
                transforms[table](self[table]) if table in transforms else self[table]
            )
        )

    def loaded_before(self, cutoff: date) -> "Tables":
        """Return a catalog with the ledgers filtered to rows loaded before the start of the ``cutoff`` date."""
        is_before_cutoff = col("dateloaded") < date_literal(cutoff)
        return self.changed(
            dict.fromkeys(LEDGERS, lambda df: df.filter(is_before_cutoff))
        )

    def with_whole_dollar_diamonds(self) -> "Tables":
        """Truncate diamond amounts to whole dollars, matching a warehouse that uses integer division."""
        diamonds = col("totaldiamonds")
        truncated = (diamonds - diamonds % DIAMONDS_PER_DOLLAR).cast("decimal(18,4)")
        return self.changed(
            dict.fromkeys(
                (BOOKINGS, MOVEMENTS),
                lambda df: df.withColumn("totaldiamonds", truncated),
            )
        )
