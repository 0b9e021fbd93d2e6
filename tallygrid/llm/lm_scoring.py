"""Train the maximum-entropy language model on a full corpus and score documents with it."""

import math
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tallygrid.llm.maxent import MaxEnt, MaxEntSettings, Vocabulary, hash_tokens
from tallygrid.llm.tasks import (
    Batches,
    to_list_array,
    map_batches,
    map_groups,
    map_text_slices,
    lengths_to_offsets,
    slice_batches,
)
from tallygrid.llm.text import id_and_text, text_or_empty
from tallygrid.operators.reuse import checkpoint_to_parquet

# Weight updates are shuffled in stripes of STRIPE_ROWS rows. A task sums at most FAN_IN partial updates per stripe.
STRIPE_ROWS = 512
FAN_IN = 256

_SLICES_PER_COUNT_BATCH = 16


@dataclass(frozen=True)
class CorpusModel:
    """A trained model with its corpus's ``(word, count)`` table, total ``tokens`` and number of distinct ``words``."""

    maxent: MaxEnt
    counts: DataFrame
    tokens: int
    words: int


def train_maxent(
    docs: DataFrame, settings: MaxEntSettings = MaxEntSettings()
) -> CorpusModel:
    """Count words and train the model on every token in ``text``.

    Duplicate rows are counted each time, and null texts are treated as empty. Word counts stay in a DataFrame, so they
    can be any size. Only the frequent words and the weights, both bounded by ``settings``, are collected and broadcast.
    Weights vary slightly with the input partitioning; counts do not.
    """
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = map_batches(texts, _count_words, "word long, count long")
    counts = checkpoint_to_parquet(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )

    frequency_bucket = floor(log2("count"))
    histogram = sorted(
        counts.groupBy(frequency_bucket).agg(count("*"), F.sum("count")).collect(),
        reverse=True,
    )
    num_words = 0
    num_tokens = 0
    min_head_bucket = math.inf
    for bucket, bucket_words, bucket_tokens in histogram:
        num_words = num_words + bucket_words
        num_tokens = num_tokens + bucket_tokens
        if num_words <= settings.head_words:
            min_head_bucket = bucket
    head = counts.filter(frequency_bucket >= min_head_bucket).toArrow()
    hashes = head["word"].to_numpy().view(np.uint64)
    head_counts = head["count"].to_numpy()
    vocabulary = Vocabulary(
        hashes,
        head_counts,
        num_tokens + num_words + 1 - int((head_counts + 1).sum()),
        settings,
    )

    maxent = MaxEnt.untrained(settings, vocabulary)
    task_count = max(1, math.ceil(texts.rdd.getNumPartitions() / settings.merges))
    for shard_id in range(settings.merges):
        shard = texts.filter(
            pmod(xxhash64("text"), settings.merges) == shard_id
        ).coalesce(task_count)
        maxent = maxent.updated(_tree_aggregate_updates(shard, task_count, maxent))
    return CorpusModel(maxent, counts, num_tokens, num_words)


def score_texts(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for each row.

    Tokens are the whitespace-separated, ASCII-lowercased words plus one end-of-text token; ``n_known`` counts those
    seen in training. ``base_score`` is the text's log10 probability under a unigram model with add-one smoothing, where
    all unseen words map to one unknown word. ``score`` is its log10 probability under the trained model. A null or
    empty text has only the end-of-text token, and texts can be any length. Rows are scored independently, so ids may be
    null or duplicated. A model trained on an empty corpus scores every text 0. Empty input gives empty output.

    Only words too rare for the broadcast vocabulary are joined with the counts table.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model.maxent)

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = broadcast_model.value.vocabulary.tokens(batch["text"])
        starts = tokens.text_offsets[:-1]
        is_rare = tokens.counts == 0
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(tokens.text_offsets),
                "head_known": np.add.reduceat(~is_rare, starts, dtype=np.int64),
                "head_logs": np.add.reduceat(np.log10(tokens.counts + 1), starts),
                "gain": np.add.reduceat(
                    broadcast_model.value.log10_gains(tokens), starts
                ),
                "rare": to_list_array(
                    tokens.hashes[is_rare].view(np.int64),
                    lengths_to_offsets(is_rare)[tokens.text_offsets],
                ),
            }
        )

    schema = "doc_id long, n_tokens long, head_known long, head_logs double, gain double, rare array<long>"
    scored = map_text_slices(docs.select(*id_and_text()), score_batch, schema)
    scored = checkpoint_to_parquet(
        scored.withColumn("row", monotonically_increasing_id())
    )
    rare_word_stats = (
        scored.select("row", explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_logs"),
        )
    )
    log_total = math.log10(model.tokens + model.words + 1)
    base_score = (
        col("head_logs") + coalesce("rare_logs", lit(0.0)) - col("n_tokens") * log_total
    )
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("head_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + col("gain")).alias("score"),
    )


def _count_words(batches: Batches) -> Batches:
    token_hashes = (hash_tokens(batch["text"])[0] for batch in slice_batches(batches))
    while chunk := list(islice(token_hashes, _SLICES_PER_COUNT_BATCH)):
        words, counts = np.unique(np.concatenate(chunk), return_counts=True)
        yield pa.record_batch({"word": words.view(np.int64), "count": counts})


def _tree_aggregate_updates(
    texts: DataFrame, task_count: int, maxent: MaxEnt
) -> np.ndarray:
    """Compute a weight update for each partition, then sum the updates per stripe with a tree aggregation."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(maxent)

    def train_partition(batches: Batches) -> Batches:
        update = broadcast_model.value.update_from(
            batch["text"] for batch in slice_batches(batches)
        )
        for start in range(0, len(update), STRIPE_ROWS):
            if (stripe := update[start : start + STRIPE_ROWS]).any():
                partition_id = TaskContext.get().partitionId()
                yield pa.record_batch(
                    {
                        "start": [start],
                        "sender": [partition_id],
                        "stripe": [stripe.tobytes()],
                    }
                )

    def sum_stripes(group: pa.RecordBatch) -> pa.RecordBatch:
        total = sum(
            np.frombuffer(stripe.as_buffer(), np.float32) for stripe in group["stripe"]
        )
        keys = {"start": group["start"][:1], "sender": group["receiver"][:1]}
        return pa.record_batch({**keys, "stripe": [total.tobytes()]})

    schema = "start long, sender long, stripe binary"
    stripes = map_batches(texts, train_partition, schema)
    while task_count > 1:
        keyed_stripes = stripes.withColumn("receiver", floor(col("sender") / FAN_IN))
        stripes = map_groups(
            keyed_stripes, ["start", "receiver"], ["sender"], sum_stripes, schema
        )
        task_count = math.ceil(task_count / FAN_IN)

    update = np.zeros((len(maxent.uses), maxent.settings.branching + 1), np.float32)
    for start, _, stripe in stripes.collect():
        update[start : start + STRIPE_ROWS] = np.frombuffer(stripe, np.float32).reshape(
            -1, update.shape[1]
        )
    broadcast_model.destroy()
    return update
