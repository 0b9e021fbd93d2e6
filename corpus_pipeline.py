"""Training corpus pipeline: language filtering, exact and near deduplication, PII pseudonymisation and packing.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the columns of ``docs``. The logic depends
only on ``doc_id``, ``text`` and ``lang``. Texts may have any length, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from tallygrid.llm.defaults import build_packed_layout, get_pseudonym_key, read_table
from tallygrid.llm.exact_dedup import drop_exact_duplicates
from tallygrid.llm.language_id import filter_by_language_score, train_language_model
from tallygrid.llm.minhash import MinHash, drop_near_duplicates
from tallygrid.llm.pii import pseudonymise_text
from tallygrid.sources.published import publish
from tallygrid.sources.workspace import fresh_folder


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a model on the labelled languages and drop texts that are null, have no letters or match no language.

    A row's ``lang`` and id may be null. Duplicate rows get the same result.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id (nulls last).

    Null, empty and blank texts count as duplicates of each other, as do identical rows.
    """
    return drop_exact_duplicates(docs)


def deduplicate_minhash(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near duplicates, linked by 80% overlap of their five-word shingles.

    Rows with no words or a null id are kept. Rows that share an id are evaluated separately on their own text.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, min_percent=80))


def pseudonymise_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and adjust ``n_chars`` by the change in length. Null text stays null."""
    pseudonymised = pseudonymise_text(col("text"), get_pseudonym_key(spark))
    if "n_chars" not in docs.columns:
        return docs.withColumn("text", pseudonymised)
    text_length = zeroifnull(length("text"))
    updated_docs = docs.withColumns(
        {"text": pseudonymised, "n_chars": col("n_chars") - text_length}
    )
    return updated_docs.withColumn("n_chars", col("n_chars") + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, regardless of id, into 2,048-token sequences. Null or empty text yields only an end token."""
    return build_packed_layout(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", deduplicate_exact),
    ("minhash_near_dedup", deduplicate_minhash),
    ("pii", pseudonymise_pii),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes to ``<output>/<stage name>``, which the next stage reads."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output or fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
