"""Small test corpora. All texts are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "x",
    "12 345 !!",
    "It's  ÉCOLE\u00a0école İstanbul ΟΔΟΣ\r\n",
    "日本語のテキスト 🙂👍🏽 e\u0301 \x00\x1c\u2028end",
    "<|endoftext|> we'll   see\n\n\nthey're",
]

SYLLABLES = {
    "en": "th ing er wh sh ea ly ed on",
    "de": "sch ung ein keit ü ß ver tz on",
    "nl": "ij oe aa sch ge uit lijk ee on",
    "fr": "eau é è oi ment que aux ç on",
    "es": "ción ado ñ ll rr que os í on",
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "_metadata key row file first kept line lines position node score component host path template purity found "
    "start length offset ids digest block shard text_hash group weight first_file"
).split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, **columns: list
) -> DataFrame:
    """Build a documents DataFrame with optional extra string columns. IDs default to 0, 1, 2, ..."""
    table = {"doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())}
    table |= {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **columns}.items()
    }
    return spark.createDataFrame(pa.table(table))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def collect_sorted(df: DataFrame, column: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(column).to_pylist()


def tokenize_lowercase(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )


def reference_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "EvalPython|InPandas|InArrow",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )
