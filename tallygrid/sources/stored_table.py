"""Versioned Parquet tables with atomic commits, used by the merge and streaming jobs.

Every write goes to a new directory under ``data/``. It is committed by a small JSON manifest under ``versions/``
that lists the table's current directories together with the job's progress. A run that fails before the commit
leaves the previous version readable, and the data always stays consistent with the recorded progress.

A table supports one writer at a time. Files are never deleted: see ``StoredTable.unused_folders``.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallygrid.operators.joins import anti_join_keys
from tallygrid.operators.reuse import checkpoint_to_parquet
from tallygrid.sources.files import HadoopFolder

# Partition column values, as strings.
Partition = tuple[str | None, ...]

_HIVE_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StoredTable:
    """A table at ``path``, partitioned by low-cardinality columns such as month, with each file sorted by ``order``.

    Extra keyword arguments to the write methods are committed to ``progress`` atomically with the data. A job whose
    rows are already evenly distributed across tasks can disable ``rebalance`` to avoid a shuffle on every write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        order: Sequence[str] = (),
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self.order = list(order)
        self.rebalance = rebalance
        self._files = HadoopFolder(spark, path)
        self._version = {"number": 0, "folders": [], "progress": {}}

    def exists(self) -> bool:
        return self._current()["number"] > 0

    @property
    def progress(self) -> dict[str, Any]:
        return self._current()["progress"]

    def folders(self, partitions: Collection[Partition] | None = None) -> list[str]:
        """Return the data directories of the current version, optionally limited to ``partitions``."""
        return [
            f"{self.path}/data/{folder}"
            for folder in self._current()["folders"]
            if partitions is None or _parse_partition_path(folder) in partitions
        ]

    def unused_folders(self) -> list[str]:
        """Return write directories the current version does not reference. Expire them only when no job is running."""
        referenced_dirs = {
            folder.split("/")[0] for folder in self._current()["folders"]
        }
        return [
            f"{self.path}/data/{name}"
            for name in self._files.names("data")
            if name not in referenced_dirs
        ]

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table. Before the first write, return an empty DataFrame with ``like``'s schema."""
        manifest = self._current()
        if not manifest["number"]:
            if like is None:
                raise FileNotFoundError(f"no table at {self.path}")
            return like.limit(0)
        schema = StructType.fromJson(manifest["schema"])
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*self.folders(partitions)).select(*schema.names)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        if not self.partition_by:
            return {()}
        partition_values_df = df.select(
            *[col(name).cast("string") for name in self.partition_by]
        )
        return {tuple(row) for row in partition_values_df.distinct().collect()}

    def replace(self, df: DataFrame, **progress: Any) -> "StoredTable":
        return self._commit(self._current(), [], df, progress)

    def append(self, df: DataFrame, **progress: Any) -> "StoredTable":
        manifest = self._current()
        return self._commit(manifest, manifest["folders"], df, progress)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[Partition], **progress: Any
    ) -> "StoredTable":
        """Overwrite ``partitions`` with ``df``, leaving the files of other partitions untouched."""
        manifest = self._current()
        retained_dirs = [
            folder
            for folder in manifest["folders"]
            if _parse_partition_path(folder) not in partitions
        ]
        return self._commit(manifest, retained_dirs, df, progress)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        retired: DataFrame | None = None,
        prefilter_by: str | None = None,
        **progress: Any,
    ) -> "StoredTable":
        """Upsert ``df`` by ``key``, rewriting only the affected partitions.

        If rows are deleted or move between partitions, pass ``retired`` with the key and partition of every stored
        row to delete instead. Key comparison is null-safe. For ``prefilter_by`` see ``anti_join_keys``.
        """
        if not self.exists():
            return self.replace(df, **progress)
        df = checkpoint_to_parquet(df)
        columns = list(dict.fromkeys([*key, *self.partition_by]))
        upsert_keys = df.select(*columns)
        delete_keys = upsert_keys if retired is None else retired.select(*columns)
        affected_partitions = self.partitions_of(
            upsert_keys if retired is None else upsert_keys.union(delete_keys)
        )
        retained_df = anti_join_keys(
            self.read(affected_partitions), delete_keys, key, prefilter_by
        )
        return self.replace_partitions(
            df.unionByName(retained_df), affected_partitions, **progress
        )

    def _current(self) -> dict[str, Any]:
        """Return the latest manifest. Once one is cached, ``versions/`` is listed only if a newer one exists."""
        cached_version = self._version["number"]
        if not cached_version or self._files.exists(
            _get_version_path(cached_version + 1)
        ):
            manifest_names = [
                name for name in self._files.names("versions") if name.endswith(".json")
            ]
            if manifest_names:
                self._version = json.loads(
                    self._files.read_text(f"versions/{manifest_names[-1]}")
                )
        return self._version

    def _commit(
        self,
        base_manifest: dict,
        retained_dirs: list[str],
        df: DataFrame,
        progress: dict,
    ) -> "StoredTable":
        write_dir = f"write_id=w{uuid.uuid4().hex}"
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        output_df = (
            df.hint("rebalance", *self.partition_by)
            if self.partition_by and self.rebalance
            else df
        )
        if self.order:
            output_df = output_df.sortWithinPartitions(*self.partition_by, *self.order)
        output_df.write.partitionBy(*self.partition_by).parquet(
            f"{self.path}/data/{write_dir}"
        )

        new_dirs = [write_dir]
        for _ in self.partition_by:
            new_dirs = [
                f"{parent}/{name}"
                for parent in new_dirs
                for name in self._files.names(f"data/{parent}", folders_only=True)
            ]
        manifest = {
            "number": base_manifest["number"] + 1,
            "schema": df.schema.jsonValue(),
            "folders": retained_dirs + new_dirs,
            "progress": {**base_manifest["progress"], **progress},
        }
        self._files.write_text(f"versions/{write_dir}.pending", json.dumps(manifest))
        self._files.rename(
            f"versions/{write_dir}.pending", _get_version_path(manifest["number"])
        )
        self._version = manifest
        return self


def _get_version_path(version: int) -> str:
    return f"versions/{version:012d}.json"


def _parse_partition_path(path: str) -> Partition:
    values = (part.partition("=")[2] for part in path.split("/")[1:])
    return tuple(
        None if value == _HIVE_NULL_PARTITION else unquote(value) for value in values
    )
