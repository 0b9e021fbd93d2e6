import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tallygrid.operators.reuse import checkpoint_to_parquet
from tests.llm.corpus import (
    collect_sorted,
    documents,
    generate_text,
    with_conflicting_columns,
)

# This card number is synthetic test data.
CARD_NUMBER = "4111111111111111"


@pytest.fixture(scope="module")
def docs(spark):
    languages = ["en", "de", "fr", "es"] * 10
    texts = [generate_text(seed, 200, lang) for seed, lang in enumerate(languages)]
    texts[4] += f" {CARD_NUMBER} on 1 May 1999"
    texts += [
        None,
        "",
        "12 34",
        texts[0],
        f"{texts[1]} ende",
        generate_text(99, 30_000),
    ]
    df = documents(
        spark, texts, lang=languages + [None] * 6, source=[None] * len(texts)
    )
    df = df.withColumn("n_chars", length("text").cast("long"))
    return with_conflicting_columns(df.union(df.filter("doc_id = 2")))


def test_each_stage_processes_previous_stage_output(spark, docs):
    results, df = {}, docs
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == docs.dtypes
        df = checkpoint_to_parquet(stage(spark, df, "unused"))
        results[name] = collect_sorted(df)

    ids = {name: [row["doc_id"] for row in rows] for name, rows in results.items()}
    assert ids["language_id"] == sorted([*range(40), 2, 43, 44, 45])
    assert ids["exact_dedup"] == [*range(40), 44, 45]
    assert (
        ids["minhash_near_dedup"]
        == ids["pii"]
        == sorted(set(ids["packing"]))
        == [*range(40), 45]
    )
    (changed_row,) = [
        after
        for before, after in zip(results["minhash_near_dedup"], results["pii"])
        if before != after
    ]
    assert (
        changed_row["doc_id"] == 4
        and CARD_NUMBER not in changed_row["text"]
        and changed_row["n_chars"] == len(changed_row["text"])
    )


def test_empty_corpus_produces_no_sequences(spark, docs, tmp_path):
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() == 0 and "sequence_id" in packed.columns
