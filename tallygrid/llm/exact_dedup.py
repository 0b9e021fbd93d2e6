"""Exact deduplication of Parquet documents with stateful Structured Streaming.

State is kept in RocksDB and never expires. For each digest it stores the id, length and locator (file path and row
index) of the first document seen. A later document with the same digest is a candidate duplicate. Both texts are then
fetched by locator and compared in full, so a hash collision never merges different texts. No other text is shuffled,
and no text is stored in the state.
"""

import re
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    current_timestamp,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    sha2,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallygrid.llm.text import text_or_empty, remove_white_space
from tallygrid.operators.joins import broadcast_if_small, skew_safe_join, union_all
from tallygrid.operators.reuse import checkpoint_to_parquet, checkpoint_with_metrics
from tallygrid.sources.files import HadoopFolder
from tallygrid.sources.published import publish
from tallygrid.sources.workspace import fresh_folder

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Without this, each partition's store stays open after its task ends and holds off-heap executor memory.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    # Without this, each partition's store preallocates megabytes of disk, even if it is nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_DOCUMENT_SCHEMA = "doc_id long, text string"
_LOCATOR_COLUMNS = ["file", "row"]
# Approximate broadcast size of a locator, including its file path, as a multiple of a narrow numeric row.
_LOCATOR_WEIGHT = 5
_FIRST_LOCATOR_COLUMNS = ["first_file", "first_row"]
_OCCURRENCE_SCHEMA = (
    "doc_id long, file string, row long, chars long, digest binary, "
    "first_id long, first_file string, first_row long, colliding_text string"
)


@dataclass(frozen=True)
class DedupStream:
    """Incremental deduplication of a growing corpus. ``folder`` stores the state and a log of all ingested documents.

    Source files must not be moved after ingestion. Each micro-batch reads up to ``batch_bytes`` of input. The state is
    keyed by the first ``key_bytes`` of the SHA-256 digest; a shorter key shrinks the state without affecting results.
    """

    spark: SparkSession
    folder: str
    batch_bytes: int = 1 << 40
    key_bytes: int = 16

    def catch_up(self, path: str) -> StreamingQuery:
        """Ingest new files from ``path``, a Parquet file or directory. An interrupted call is safe to retry.

        Returns the terminated query so that callers can inspect its progress reports.
        """
        parent, _, name = path.rstrip("/").rpartition("/")
        # The file stream source only accepts a single file as a glob pattern, hence the braces.
        pattern = f"{_escape_glob(parent or '.')}/{{{_escape_glob(name)}}}"
        reader = _clone_session(self.spark, STATE_STORE_CONF).readStream.schema(
            _DOCUMENT_SCHEMA
        )
        docs = reader.option("maxBytesPerTrigger", self.batch_bytes).parquet(pattern)
        hashed = docs.select(
            col("doc_id").alias("id"),
            *_locator_columns(docs),
            length(text_or_empty()).cast("long").alias("chars"),
            unhex(sha2(_normalised_text(), 256)).alias("digest"),
        )
        # The state and the log read the same columns from this shuffle, so each text is read and hashed only once.
        # Spark reuses the exchange only if no column passes through it under its source name.
        occurrences = hashed.repartition(*_LOCATOR_COLUMNS).withColumnRenamed(
            "id", "doc_id"
        )
        incoming = occurrences.withColumn("key", substring("digest", 1, self.key_bytes))
        # In a stream, current_timestamp() is the micro-batch timestamp, even on replay, so state entries never change.
        timestamped = incoming.withColumn("seen_at", current_timestamp())
        first_seen = timestamped.groupBy("key").agg(
            F.min(struct("seen_at", *occurrences.columns)).alias("first")
        )
        query = (
            union_all([incoming, first_seen])
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/state")
            .trigger(availableNow=True)
            .foreachBatch(self._log_batch)
            .start()
        )
        query.awaitTermination()
        return query

    def verdicts(self) -> DataFrame:
        """Return ``(doc_id, keep_id, group_size, kept, text_sha256, file, row)`` for each row ingested so far.

        Texts are duplicates if they are identical after removing whitespace, so null, empty and blank texts all match.
        Each group keeps the row with the most code points, breaking ties by smallest id with nulls last. Every row
        counts towards ``group_size``, and exactly one row is kept even among identical rows. Texts are compared in
        full, regardless of length. Empty input gives empty output.
        """
        occurrences = self.sightings()
        dedup_key = [*_FIRST_LOCATOR_COLUMNS, "colliding_text"]
        sort_key = struct(-col("chars"), isnull("doc_id"), "doc_id", *_LOCATOR_COLUMNS)
        groups = occurrences.groupBy(*dedup_key).agg(
            F.min(sort_key).alias("best"), count("*").alias("group_size")
        )
        return skew_safe_join(occurrences, groups, dedup_key).select(
            "doc_id",
            col("best.doc_id").alias("keep_id"),
            "group_size",
            _locator_join_condition("best").alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            *_LOCATOR_COLUMNS,
        )

    def sightings(self) -> DataFrame:
        """Return the occurrence log: each row's locator and digest, with the first id and locator seen for its key.

        ``colliding_text`` is empty unless the row's normalised text differs from that of the first document.
        """
        if not HadoopFolder(self.spark, self.folder).exists("log"):
            return self.spark.createDataFrame([], _OCCURRENCE_SCHEMA)
        return (
            self.spark.read.schema(_OCCURRENCE_SCHEMA)
            .parquet(f"{self.folder}/log")
            .drop("batch")
        )

    def _log_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Verify a micro-batch's candidate duplicates and log its rows. A replay overwrites the earlier output."""
        batch_df = checkpoint_to_parquet(batch_df)
        incoming = batch_df.filter(isnull("first")).drop("first")
        first_seen = batch_df.filter(isnotnull("first")).select("key", "first")
        is_candidate = ~_locator_join_condition("first")
        joined, candidate_count = checkpoint_with_metrics(
            skew_safe_join(incoming, first_seen, ["key"]), count_if(is_candidate)
        )
        first_fields = {
            "first_id": "first.doc_id",
            "first_file": "first.file",
            "first_row": "first.row",
        }
        joined = joined.withColumns(
            {name: col(field) for name, field in first_fields.items()}
        )
        verified = joined.filter(~is_candidate).withColumn("colliding_text", lit(""))
        if candidate_count:
            verified = verified.unionByName(
                _with_colliding_text(joined.filter(is_candidate), candidate_count)
            )
        publish(verified.drop("key", "first"), f"{self.folder}/log/batch={batch_id}")


def find_exact_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Return ``DedupStream.verdicts`` for a Parquet file or directory, starting from empty state."""
    stream = DedupStream(spark, fresh_folder(spark, "exact-dedup"))
    stream.catch_up(path)
    return stream.verdicts()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``DedupStream.verdicts`` marks as kept, with all their columns.

    Both the stream and the locators need files, so ``docs`` is first staged in the shared directory unless it is a
    plain scan of a Parquet file or directory.
    """
    spark = docs.sparkSession
    path = _get_source_path(docs)
    if path is None:
        path = fresh_folder(spark, "landed-documents")
        docs.write.parquet(path)
    duplicates, duplicate_count = checkpoint_with_metrics(
        find_exact_duplicates(spark, path)
        .filter(~col("kept"))
        .select(*_LOCATOR_COLUMNS),
        count("*"),
    )
    source_df = spark.read.schema(docs.schema).parquet(path)
    join_condition = [
        column == duplicates[name]
        for name, column in zip(_LOCATOR_COLUMNS, _locator_columns(source_df))
    ]
    return source_df.join(
        broadcast_if_small(duplicates, _LOCATOR_WEIGHT * duplicate_count),
        join_condition,
        "left_anti",
    )


def _get_source_path(docs: DataFrame) -> str | None:
    """Return the source path if ``docs`` is an untransformed scan of a Parquet file or directory, otherwise None."""
    files = docs.inputFiles()
    directories = {file.rpartition("/")[0] for file in files}
    if len(directories) != 1:
        return None
    # sameSemantics only matches scans whose paths are written identically, so try with and without the URI scheme.
    for path in (
        unquote(variant)
        for uri in (*directories, files[0])
        for variant in (uri, urlsplit(uri).path)
    ):
        if (
            path == _escape_glob(path)
            and HadoopFolder(docs.sparkSession, path).exists()
        ):
            scan = docs.sparkSession.read.schema(docs.schema).parquet(path)
            if docs.sameSemantics(scan) and set(scan.inputFiles()) == set(files):
                return path
    return None


def _with_colliding_text(candidates: DataFrame, candidate_count: int) -> DataFrame:
    """Add ``colliding_text``: empty if the normalised text matches the first document's, else ``!`` plus that text."""
    locators = (
        candidates.select(*_LOCATOR_COLUMNS)
        .union(candidates.select(*_FIRST_LOCATOR_COLUMNS))
        .distinct()
    )
    # Collects only one path per file, so the list is no larger than the stream's own file listing.
    files = [
        _escape_glob(unquote(row.file))
        for row in locators.select("file").distinct().collect()
    ]
    source_df = candidates.sparkSession.read.schema(_DOCUMENT_SCHEMA).parquet(*files)
    texts = checkpoint_to_parquet(
        source_df.select(*_locator_columns(source_df), "text")
        .join(
            broadcast_if_small(locators, _LOCATOR_WEIGHT * 2 * candidate_count),
            _LOCATOR_COLUMNS,
            "left_semi",
        )
        .select(*_LOCATOR_COLUMNS, _normalised_text().alias("text"))
    )
    pairs = candidates.join(texts, _LOCATOR_COLUMNS).join(
        texts.toDF(*_FIRST_LOCATOR_COLUMNS, "first_text"), _FIRST_LOCATOR_COLUMNS
    )
    colliding_text = when(col("text") == col("first_text"), "").otherwise(
        concat(lit("!"), "text")
    )
    return pairs.select(*candidates.columns, colliding_text.alias("colliding_text"))


def _normalised_text() -> Column:
    return remove_white_space(text_or_empty())


def _locator_columns(scan: DataFrame) -> list[Column]:
    metadata = scan.metadataColumn("_metadata")
    return [metadata["file_path"].alias("file"), metadata["row_index"].alias("row")]


def _locator_join_condition(struct_col: str) -> Column:
    return (col("file") == col(f"{struct_col}.file")) & (
        col("row") == col(f"{struct_col}.row")
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark reads the path literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def _clone_session(spark: SparkSession, conf_overrides: dict[str, str]) -> SparkSession:
    """Return a copy of the session with config overrides applied, so that other streams are unaffected."""
    session = spark.newSession()
    inherited_conf = {
        name: value
        for name, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(name)
    }
    for name, value in (inherited_conf | conf_overrides).items():
        session.conf.set(name, value)
    return session
