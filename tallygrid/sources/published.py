"""Publish outputs that are fully overwritten on each run, as plain directories that any tool can read.

Output is written to a staging directory and then renamed into place, so a failed run leaves the previous output intact.
Nothing is deleted: the previous output is archived in the sibling ``_versions`` directory.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallygrid.operators.reuse import run_concurrently
from tallygrid.sources.files import HadoopFolder

PUBLISH_MARKER = "_published"


@contextmanager
def staged_overwrite(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``path`` if the block exits without an error.

    Only an empty directory or a previously published output is replaced, so a mistyped path cannot displace other data.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    parent_dir = HadoopFolder(spark, parent or ".")
    if not parent_dir.exists(f"{name}/{PUBLISH_MARKER}") and parent_dir.names(name):
        raise FileExistsError(f"{path} holds files that are not an earlier result")
    version_path = f"_versions/{name}-{uuid.uuid4().hex}"
    yield posixpath.join(parent, f"{version_path}.new")
    parent_dir.write_text(f"{version_path}.new/{PUBLISH_MARKER}", "")
    if parent_dir.exists(name):
        parent_dir.rename(name, f"{version_path}.old")
    parent_dir.rename(f"{version_path}.new", name)


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and return a DataFrame that reads it back."""
    with staged_overwrite(rows.sparkSession, path) as staging_dir:
        rows.write.parquet(staging_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish_all(output_dir: str, **tables: DataFrame) -> list[DataFrame]:
    """Publish the tables concurrently, each to ``<output_dir>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        [partial(publish, df, f"{output_dir}/{name}") for name, df in tables.items()],
    )
