"""Input helpers and production defaults shared by the queries and the pipeline."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from tallygrid.llm.packing import pack_documents
from tallygrid.llm.tokens import WordEncoder
from tallygrid.llm.url_filter import ALLOW, BLOCK, UrlRule

PSEUDONYM_KEY_CONF = "spark.tallygrid.pseudonym.secret"
DEMO_PSEUDONYM_KEY = "a public key for trial runs"

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold`` of a deterministic split by ``doc_id``. Null ids are in no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def build_packed_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence and position of each packed document segment, with a checksum instead of its token ids."""
    encoder = WordEncoder(resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    return pack_documents(
        docs,
        encoder,
        SEQUENCE_LENGTH,
        EOS_TOKEN_ID,
        content=crc32("ids").alias("ids_crc32"),
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymisation key from the session config, falling back to the insecure public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can reverse these pseudonyms", PSEUDONYM_KEY_CONF
        )
    return key or DEMO_PSEUDONYM_KEY
