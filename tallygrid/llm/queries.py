"""Queries that run each operator on its full input table with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2

from tallygrid.llm.bpe import ByteBpe, decode_ids, encode_texts
from tallygrid.llm.defaults import (
    URL_RULES,
    in_fold,
    build_packed_layout,
    get_pseudonym_key,
    read_table,
    resolve_tokenizer_path,
)
from tallygrid.llm.embedding_dedup import find_embedding_duplicates
from tallygrid.llm.exact_dedup import find_exact_duplicates
from tallygrid.llm.language_id import identify_languages, train_language_model
from tallygrid.llm.line_dedup import drop_repeated_lines
from tallygrid.llm.lm_scoring import score_texts, train_maxent
from tallygrid.llm.minhash import MinHash, find_near_duplicates
from tallygrid.llm.pii import pseudonymise
from tallygrid.llm.tokens import TOKEN_ID_DTYPE
from tallygrid.llm.url_filter import classify_urls, lacks_prose


def feistel_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise card, phone and social security numbers, IBANs, email and IP addresses, and dates in documents."""
    return pseudonymise(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )


def streaming_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(spark, f"{data_dir}/documents.parquet").drop(
        "file", "row"
    )


def least_squares_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return build_packed_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def hierarchical_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, holding out one fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def url_template_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to whether pages with its path template contain prose."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, label=lacks_prose(col("html"))
    )


def maxent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log10 probability of each document, holding out one seventh of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(7, 2)
    model = train_maxent(docs.filter(~is_held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    scores = score_texts(docs, model)
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's same-label near-duplicates (cosine similarity >= 0.98) and their canonical vector."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def bpe_encode_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE token ids and of the decoded bytes."""
    bpe = ByteBpe(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    return decode_ids(
        encode_texts(read_table(spark, data_dir, "documents"), bpe), bpe
    ).select(
        "doc_id",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's boilerplate line count and a SHA-256 digest of the remaining text."""
    cleaned_df = drop_repeated_lines(
        read_table(spark, data_dir, "documents"), min_chars=40, min_documents=5
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its near-duplicate cluster (80% overlap of 4-word shingles)."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        MinHash(shingle_words=4, min_percent=80),
    )
