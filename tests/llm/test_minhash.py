import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallygrid.llm import tiles
from tallygrid.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    reference_components,
    documents,
    tokenize_lowercase,
    generate_text,
    with_conflicting_columns,
)


def shingles(text, width):
    words = tokenize_lowercase(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_numbered_text(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_components_match_brute_force_when_groups_span_many_blocks(spark):
    passage = generate_text(2, 60)
    long_text = generate_text(3, 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[
            "one two",
            "ONE\ttwo",
            "two one",
            "one two three",
            "é",
            "É",
            "y" * 40,
            "Y" * 40,
            "y" * 41,
        ],
        *[
            apply_random_edits(generate_text(1, 150), 1 + seed % 4, seed)
            for seed in range(80)
        ],
        *[
            f"{passage} {generate_text(100 + seed, 4 + seed % 12)}"
            for seed in range(60)
        ],
        *[make_numbered_text(8 * step, 8 * step + 100) for step in range(12)],
        *[
            make_numbered_text(1000, 1103),
            make_numbered_text(1000, 1083),
            make_numbered_text(2000, 2103),
            make_numbered_text(2000, 2082),
        ],
        *[
            long_text,
            apply_random_edits(long_text, 500, 1),
            long_text[: len(long_text) // 2],
        ],
    ]
    shingle_sets = [shingles(text, 4) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    expected = reference_components(list(range(len(texts))), edges)

    result_df = find_near_duplicates(
        documents(spark, texts), MinHash(shingle_words=4, block_rows=16)
    )
    assert [tuple(row.values()) for row in collect_sorted(result_df)] == [
        (doc_id, len(shingle_set), expected[doc_id], expected[doc_id] == doc_id)
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]


def test_long_chain_is_verified_within_lsh_buckets(spark, monkeypatch):
    shuffled_row_counts = []
    map_groups = tiles.map_groups

    def map_groups_spy(df, *args):
        if "text" in df.columns:
            shuffled_row_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr(tiles, "map_groups", map_groups_spy)
    # Each text is a near-duplicate of the next, except across the one wider gap, where similarity is just below the threshold.
    starts = [9 * step + 3 * (step >= 200) for step in range(400)]
    minhash = MinHash(shingle_words=1, permutations=128, block_shingles=100)
    result_df = find_near_duplicates(
        documents(spark, [make_numbered_text(start, start + 100) for start in starts]),
        minhash,
    )
    assert [row["component_id"] for row in collect_sorted(result_df)] == [0] * 200 + [
        200
    ] * 200
    assert sum(shuffled_row_counts) < len(starts) ** 2 / 3


def test_rows_with_duplicate_ids_are_compared_by_their_own_text(spark):
    distinct_texts = [generate_text(seed, 100) for seed in range(300)]
    texts = [
        *distinct_texts,
        *[distinct_texts[1]] * 3000,
        f"{distinct_texts[0]} end",
        f"{distinct_texts[1]} end",
    ]
    ids = [7] * 3300 + [1, 9]
    docs = documents(spark, texts, ids)
    actual = Counter(
        (row["doc_id"], row["component_id"])
        for row in collect_sorted(find_near_duplicates(docs))
    )
    assert actual == {(1, 1): 1, (7, 1): 1, (7, 7): 3299, (9, 7): 1}
    assert {row["text"] for row in collect_sorted(drop_near_duplicates(docs))} == {
        *distinct_texts[1:],
        f"{distinct_texts[0]} end",
    }


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 50, 80])
def test_jaccard_estimate_corrects_for_random_collisions(bits, shared):
    minhash = MinHash(shingle_words=1, bits=bits)
    num_unique_words = (100 - shared) // 2
    spans = (0, 100 - num_unique_words), (num_unique_words, 100)
    texts = [
        make_numbered_text(base + start, base + stop)
        for base in range(0, 20_000, 100)
        for start, stop in spans
    ]
    signatures = minhash.signatures(
        minhash.sketch(pa.record_batch({"doc_id": range(len(texts)), "text": texts}))
    )
    estimates = minhash.estimate(signatures[0::2], signatures[1::2])
    assert np.mean(estimates) == pytest.approx(shared / 100, abs=0.015)
    assert (estimates.min() >= minhash.lowest_estimate) == (shared == 80)


def test_drop_duplicates_preserves_columns_and_handles_duplicate_and_null_ids(spark):
    text = generate_text(1, 200)
    docs = documents(
        spark,
        [
            text,
            text,
            apply_random_edits(text, 1, 1),
            apply_random_edits(text, 1, 1),
            text,
            None,
        ],
        ids=[1, 1, 2, 2, None, 3],
    )
    docs = with_conflicting_columns(docs)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row["doc_id"] for row in collect_sorted(deduplicated)] == [1, 1, 3, None]


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
