"""Caching and checkpointing helpers that tolerate executor loss."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallygrid.sources.workspace import fresh_folder

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back to truncate its lineage.

    Parquet lets the optimizer plan later joins on the actual data size. ``DataFrame.checkpoint`` would propagate a
    size estimate instead, which grows across iterative self-joins until query planning stalls.
    """
    path = fresh_folder(rows.sparkSession, "checkpoint")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_with_metrics(
    rows: DataFrame, *measures: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Checkpoint a DataFrame and return it, followed by the aggregate ``measures`` computed in the same pass."""
    return written_with(
        rows, fresh_folder(rows.sparkSession, "checkpoint"), "error", *measures
    )


def written_with(
    rows: DataFrame, path: str, mode: str, *measures: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Like ``checkpoint_with_metrics``, but write to a temporary ``path`` that a loop appends to or overwrites.

    The returned DataFrame contains all rows at ``path``, while the metrics cover only the rows written by this call.
    """
    observation = Observation()
    named_metrics = {f"measure{i}": metric for i, metric in enumerate(measures)}
    rows.observe(
        observation, *[metric.alias(name) for name, metric in named_metrics.items()]
    ).write.mode(mode).parquet(path)
    metric_values = observation.get
    return rows.sparkSession.read.schema(rows.schema).parquet(path), *[
        metric_values[name] for name in named_metrics
    ]


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
