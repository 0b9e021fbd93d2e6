from collections import Counter
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallygrid.llm.defaults import build_packed_layout, resolve_tokenizer_path
from tallygrid.llm.packing import assemble_sequences, pack_documents
from tallygrid.llm.packing_plan import (
    plan_extra_splits,
    plan_least_squares_packs,
    non_negative_least_squares,
    plan_packs,
)
from tallygrid.llm.tokens import TextEncoder, WordEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path("word_bpe_49k.json")


def assert_gapless(chunks, window):
    sorted_chunks = sorted(
        chunks, key=lambda chunk: (chunk["sequence_id"], chunk["offset"])
    )
    for expected_id, (sequence_id, sequence_chunks) in enumerate(
        groupby(sorted_chunks, lambda chunk: chunk["sequence_id"])
    ):
        num_tokens = 0
        for chunk in sequence_chunks:
            assert chunk["offset"] == num_tokens
            num_tokens += chunk["length"]
        assert sequence_id == expected_id and num_tokens <= window


def test_nnls_solution_satisfies_kkt_conditions():
    rng = np.random.default_rng(1)
    matrix = rng.random((20, 50))
    target = rng.normal(size=20) + 1
    solution = non_negative_least_squares(matrix, target)
    negative_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and negative_gradient.max() < 1e-7
        and np.abs(negative_gradient[solution > 0]).max() < 1e-7
    )


def test_least_squares_finds_exact_fit_missed_by_greedy_packing():
    packs = plan_packs({4: 100, 3: 200}, window=10)
    assert [(pack.parts, pack.repeats) for pack in packs] == [(((4, 1), (3, 2)), 100)]


@pytest.mark.parametrize("typical, least_solved", [(650, 0.9), (20, 0)])
def test_plan_packs_every_chunk_with_little_padding(typical, least_solved):
    lengths = (
        np.random.default_rng(1).lognormal(np.log(typical), 1, 100_000).astype(int)
        % 2048
        + 1
    )
    histogram = Counter(lengths.tolist())
    packed_counts = Counter()
    packs = plan_packs(histogram, 2048)
    for pack in packs:
        assert (
            0
            <= pack.space
            == 2048 - sum(length * copies for length, copies in pack.parts)
        )
        for length, copies in pack.parts:
            packed_counts[length] += copies * pack.repeats
    num_sequences = sum(pack.repeats for pack in packs)
    assert packed_counts == histogram and lengths.sum() > 0.99 * 2048 * num_sequences
    assert not plan_extra_splits(histogram, 2048, max_padding=0.02)
    assert (
        sum(pack.repeats for pack in plan_least_squares_packs(histogram, 2048, 3, 256))
        >= least_solved * num_sequences
    )


def test_rejects_chunk_longer_than_window():
    with pytest.raises(ValueError, match="1 to 8"):
        plan_packs({9: 1}, window=8)


def test_cached_word_encoding_matches_full_text_encoding(vocabulary):
    text_encoder = TextEncoder(vocabulary)
    word_encoder = WordEncoder(vocabulary, capacity=1500)
    for seed in range(4):
        texts = pa.array(
            [
                *(text or "" for text in EDGE_CASE_TEXTS),
                generate_text(seed, 400, "fr"),
                "z" * 100,
            ]
        )
        assert all(
            np.array_equal(actual, expected)
            for actual, expected in zip(
                word_encoder.encode(texts), text_encoder.encode(texts)
            )
        )


def test_every_token_is_in_exactly_one_chunk(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(1, 300)] * 30,
        *(generate_text(seed, 9 * seed) for seed in range(120)),
        generate_text(2, 50_000),
    ]
    chunks = collect_sorted(
        build_packed_layout(with_conflicting_columns(documents(spark, texts)))
    )
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 2048]),
            crc32(ids[start : start + 2048]),
            len(ids),
        )
        for doc_id, text in enumerate(texts)
        for ids in [
            np.array(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
            )
        ]
        for start in range(0, len(ids), 2048)
    ]
    assert sorted(tuple(chunk.values())[:5] for chunk in chunks) == expected
    assert_gapless(chunks, 2048)


def test_packs_rows_with_duplicate_and_null_ids_and_pads_sequences(spark, vocabulary):
    docs = documents(spark, ["a a a a"] * 3 + ["a a a"], ids=[1, 1, None, 2])
    packed = pack_documents(
        docs, TextEncoder(vocabulary), window=8, end_id=1, max_padding=0.5
    )
    assert_gapless(collect_sorted(packed), 8)
    a_id = Tokenizer.from_file(vocabulary).token_to_id("a</w>")
    sequences = [
        np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed, 8, pad_id=7).collect()
    ]
    assert (
        sorted(sequences)
        == [[a_id, a_id, a_id, 1]] + [[a_id, a_id, a_id, a_id, 1, 7, 7, 7]] * 3
    )


@pytest.mark.parametrize("length", [700, 1100, 1900])
def test_splits_equal_length_documents_to_avoid_excess_padding(
    spark, vocabulary, length
):
    docs = documents(spark, [" ".join(str(i % 7) for i in range(length - 1))] * 300)
    chunks = collect_sorted(
        pack_documents(docs, WordEncoder(vocabulary), window=2048, end_id=1)
    )
    assert_gapless(chunks, 2048)
    assert 300 * length > 0.97 * 2048 * len({chunk["sequence_id"] for chunk in chunks})
    ids, _ = TextEncoder(vocabulary).encode(pa.array([docs.first().text]))
    for chunk in chunks:
        assert (
            chunk["ids"]
            == np.append(ids, np.uint32(1))[chunk["start"] :][
                : chunk["length"]
            ].tobytes()
        )
    assert sum(chunk["length"] for chunk in chunks) == 300 * length


def test_layout_of_null_id_rows_is_independent_of_input_order(spark):
    texts = [f"{left} {right}" for left in "abcdef" for right in "abcdef"]
    layouts = [
        sorted(
            build_packed_layout(
                documents(spark, ordered_texts, ids=[None] * 36)
            ).collect()
        )
        for ordered_texts in (texts, texts[::-1])
    ]
    assert layouts[0] == layouts[1]


def test_handles_empty_input(spark):
    assert build_packed_layout(documents(spark, [])).count() == 0
