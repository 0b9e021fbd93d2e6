"""An append-only change log table, whose write cost scales with the size of the changes rather than the table."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallygrid.sources.stored_table import StoredTable

Reducer = Callable[[DataFrame], DataFrame]

WRITES_PER_COMPACTION = 100


class ChangeLog(StoredTable):
    """A merge-on-read table: ``fold`` reduces log rows, each tagged with its write ``version``, to the current state.

    Rows are sorted by ``order`` so that filters on those columns skip most Parquet pages. The log is periodically
    compacted by replacing it with the current state.
    """

    def __init__(
        self, spark: SparkSession, path: str, fold: Reducer, order: Sequence[str]
    ):
        super().__init__(spark, path, order=order)
        self.fold = fold

    def current(self) -> DataFrame:
        return self.fold(self.read())

    def add(self, changes_df: DataFrame, **progress: Any) -> None:
        version = self.progress.get("version", 0)
        if len(self.folders()) >= WRITES_PER_COMPACTION:
            self.replace(
                self.current()
                .withColumn("version", lit(version))
                .repartitionByRange(*self.order)
            )
        self.append(
            changes_df.withColumn("version", lit(version + 1)),
            version=version + 1,
            **progress
        )


def latest_version_reducer(*key: str) -> Reducer:
    """Return a reducer that keeps only the rows from the latest version of each key."""

    def keep_latest_version(logged: DataFrame) -> DataFrame:
        latest_version = F.max("version").over(Window.partitionBy(*key))
        return (
            logged.withColumn("latest", latest_version)
            .filter("version = latest")
            .drop("version", "latest")
        )

    return keep_latest_version


def distinct_reducer(logged: DataFrame) -> DataFrame:
    """Deduplicate log rows across versions, so that appending the same row again is idempotent."""
    return logged.drop("version").distinct()
