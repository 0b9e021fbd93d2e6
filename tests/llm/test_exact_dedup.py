from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallygrid.llm.exact_dedup import (
    DedupStream,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tallygrid.sources.workspace import get_shared_dir
from tests.llm.corpus import (
    collect_sorted,
    documents,
    generate_text,
    with_conflicting_columns,
)


def write_documents(spark, path, texts, ids=None):
    path.parent.mkdir(exist_ok=True)
    pq.write_table(documents(spark, texts, ids).toArrow(), path)


def collect_duplicate_groups(result_df):
    return [
        (row["keep_id"], row["group_size"], row["kept"])
        for row in collect_sorted(result_df)
    ]


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark, tmp_path):
    path = tmp_path / "odd name, [1] 100%" / "documents.parquet"
    long_text = generate_text(1, 200_000)
    write_documents(
        spark,
        path,
        [
            "a é",
            "a\t\né",
            " a é",
            "A é",
            "a\u00a0é",
            None,
            "",
            "\r\v\f",
            long_text,
            long_text + ".",
        ],
    )
    result_df = find_exact_duplicates(spark, str(path))
    assert collect_duplicate_groups(result_df) == [
        *[(1, 3, False), (1, 3, True), (1, 3, False), (3, 1, True), (4, 1, True)],
        *[(7, 3, False), (7, 3, False), (7, 3, True), (8, 1, True), (9, 1, True)],
    ]
    assert (
        collect_sorted(result_df)[0]["text_sha256"] == sha256("aé".encode()).hexdigest()
    )


def test_state_survives_restarts_and_batch_replay_is_idempotent(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    stream = DedupStream(spark, str(tmp_path / "job"))
    write_documents(spark, input_dir / "1.parquet", ["one two", "three"], ids=[5, 6])
    stream.catch_up(str(input_dir))
    write_documents(spark, input_dir / "2.parquet", ["one  two", "four"], ids=[1, 2])
    log_batch = DedupStream._log_batch

    def log_and_fail(*args):
        log_batch(*args)
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DedupStream, "_log_batch", log_and_fail)
        stream.catch_up(str(input_dir))
    stream.catch_up(str(input_dir))

    assert collect_duplicate_groups(stream.verdicts()) == [
        (1, 2, True),
        (2, 1, True),
        (1, 2, False),
        (6, 1, True),
    ]
    assert [row["first_id"] for row in collect_sorted(stream.sightings())] == [
        5,
        2,
        5,
        6,
    ]
    assert list((tmp_path / "job" / "state").rglob("*.changelog"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_hash_collisions_do_not_merge_different_texts(spark, tmp_path):
    texts = [f"text {i % 300}" for i in range(600)]
    write_documents(spark, tmp_path / "inbox" / "1.parquet", texts[:200])
    write_documents(
        spark, tmp_path / "inbox" / "2.parquet", texts[200:], ids=list(range(200, 600))
    )
    stream = DedupStream(spark, str(tmp_path / "job"), batch_bytes=1, key_bytes=1)
    stream.catch_up(str(tmp_path / "inbox"))
    assert collect_duplicate_groups(stream.verdicts()) == [
        (i % 300, 2, i < 300) for i in range(600)
    ]
    for row in collect_sorted(stream.sightings()):
        assert bool(row["colliding_text"]) == (
            texts[row["doc_id"]] != texts[row["first_id"]]
        )


def test_drop_duplicates_preserves_columns_and_keeps_one_of_identical_rows(spark):
    docs = with_conflicting_columns(
        documents(
            spark, ["a", "a", "a", "b", "b", None], ids=[None, 3, 3, None, None, 4]
        )
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [
        (row["doc_id"], row["text"], row["row"]) for row in collect_sorted(deduplicated)
    ] == [
        (3, "a", "mine"),
        (4, None, "mine"),
        (None, "b", "mine"),
    ]
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_batch_reads_each_text_once(spark, tmp_path):
    write_documents(spark, tmp_path / "inbox" / "1.parquet", ["a", "b", "a"])
    (progress,) = (
        DedupStream(spark, str(tmp_path / "job"))
        .catch_up(str(tmp_path / "inbox"))
        .recentProgress
    )
    assert progress.numInputRows == 3 and progress.stateOperators[0].numRowsTotal == 2


def test_input_is_staged_only_when_it_differs_from_source_files(spark, tmp_path):
    def get_kept_ids_and_staging_count(docs):
        shared_dir = Path(get_shared_dir(spark))
        before = set(shared_dir.glob("landed-*"))
        return [
            row["doc_id"] for row in collect_sorted(drop_exact_duplicates(docs))
        ], len(set(shared_dir.glob("landed-*")) - before)

    corpus_dir = tmp_path / "a corpus"
    write_documents(spark, corpus_dir / "1.parquet", ["a", "b", "a"])
    docs = spark.read.parquet(str(corpus_dir))
    assert get_kept_ids_and_staging_count(docs) == ([0, 1], 0)
    assert get_kept_ids_and_staging_count(docs.filter("doc_id > 0")) == ([1, 2], 1)
    write_documents(spark, corpus_dir / "2.parquet", ["a "], ids=[3])
    assert get_kept_ids_and_staging_count(docs) == ([0, 1], 1)


def test_state_store_is_unloaded_after_batch(spark, tmp_path, monkeypatch):
    state_package = spark._jvm.org.apache.spark.sql.execution.streaming.state
    log_batch = DedupStream._log_batch
    is_loaded = []

    def log_and_check_store(stream, batch, batch_id):
        log_batch(stream, batch, batch_id)
        run_id = spark._jvm.java.util.UUID.fromString(
            spark.sparkContext.getLocalProperty("spark.jobGroup.id")
        )
        store_id = state_package.StateStoreId(
            f"file:{stream.folder}/state/state", 0, 0, "default"
        )
        is_loaded.append(
            state_package.StateStore.isLoaded(
                state_package.StateStoreProviderId(store_id, run_id)
            )
        )

    monkeypatch.setattr(DedupStream, "_log_batch", log_and_check_store)
    write_documents(spark, tmp_path / "inbox" / "1.parquet", ["a", "b", "a"])
    DedupStream(spark, str(tmp_path / "job")).catch_up(str(tmp_path / "inbox"))
    assert is_loaded == [False]
