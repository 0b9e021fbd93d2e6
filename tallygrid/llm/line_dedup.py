"""Dropping boilerplate: lines that many documents share. Native expressions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from tallygrid.llm.text import WHITE_SPACE, ascii_lower, id_and_text
from tallygrid.operators.joins import broadcast_if_small, skew_safe_join
from tallygrid.operators.reuse import checkpoint_to_parquet, checkpoint_with_metrics

_LINE_HASH_COLUMNS = ["hash_a", "hash_b"]
_TEXT_KEY = ["doc_id", "text_hash"]


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)`` for every row: its text without the lines that many documents share.

    Lines end at a line feed. A line's key is the line without white space at its ends and with A-Z in lower case. A
    key of at least ``min_chars`` code points that is found in at least ``min_documents`` documents loses all its
    lines, except in the largest ``doc_id`` that holds it. The other lines keep their order and spelling.

    A null or empty text is one empty line, and a text that loses every line is empty. Rows that share an id count as
    one document and each get a result. A row without an id counts for nothing and keeps its lines. Work is linear in
    the length of a text. No rows give no rows.

    Lines are shuffled only as 128-bit hashes, and counted in each task first, so a line may be in every document.
    """
    texts = docs.select(*id_and_text()).withColumn("text_hash", xxhash64("text"))
    lines = checkpoint_to_parquet(_explode_and_hash_lines(texts, min_chars))
    repeated = (
        lines.groupBy(*_LINE_HASH_COLUMNS)
        .agg(
            count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper")
        )
        .filter(col("documents") >= min_documents)
    )
    losses, lost_lines = checkpoint_with_metrics(
        skew_safe_join(lines, repeated, _LINE_HASH_COLUMNS)
        .filter(col("doc_id") != col("keeper"))
        .groupBy(*_TEXT_KEY)
        .agg(collect_set("position").alias("dropped")),
        F.sum(size("dropped")),
    )
    marked = texts.join(broadcast_if_small(losses, lost_lines or 0), _TEXT_KEY, "left")
    return marked.withColumn("lines", split("text", "\n")).select(
        "doc_id",
        when(isnull("dropped"), col("text"))
        .otherwise(_join_remaining_lines("lines", "dropped"))
        .alias("text"),
        size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    )


def _explode_and_hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    stripped = btrim("line", lit(WHITE_SPACE))
    return (
        texts.filter(isnotnull("doc_id"))
        .select(*_TEXT_KEY, posexplode(split("text", "\n")).alias("position", "line"))
        .filter(length(stripped) >= min_chars)
        .select(*_TEXT_KEY, "position", ascii_lower(stripped).alias("key"))
        .select(
            *_TEXT_KEY,
            "position",
            *[xxhash64(lit(name), "key").alias(name) for name in _LINE_HASH_COLUMNS]
        )
    )


def _join_remaining_lines(lines: str, dropped: str) -> Column:
    positions = array_except(sequence(lit(0), size(lines) - 1), dropped)
    return array_join(transform(positions, lambda position: get(lines, position)), "\n")
