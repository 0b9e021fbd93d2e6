import base64
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tallygrid.llm.bpe import SPLIT_PATTERN, ByteBpe, decode_ids, encode_texts
from tallygrid.llm.defaults import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    with_conflicting_columns,
)

# With this pattern, two overlapping chunks can tokenize part of a long number identically and both be wrong.
DIGIT_TRIPLES_PATTERN = r"\p{N}{1,3}|\p{L}+|[^\p{L}\p{N}]"


@pytest.fixture(scope="module")
def ranks_file():
    return resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")


def make_reference_encoder(ranks_file, pattern=SPLIT_PATTERN):
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode_and_decode(docs, bpe, **chunk_options):
    rows = collect_sorted(decode_ids(encode_texts(docs, bpe, **chunk_options), bpe))
    return [
        (np.frombuffer(row["ids"], "<u4").tolist(), row["decoded"].decode())
        for row in rows
    ]


@pytest.mark.parametrize(
    "pattern, chunk_chars, overlap",
    [(SPLIT_PATTERN, 7, 5), (SPLIT_PATTERN, 40, 24), (DIGIT_TRIPLES_PATTERN, 21, 12)],
)
def test_chunked_encoding_matches_full_text_encoding(
    spark, ranks_file, pattern, chunk_chars, overlap
):
    rng = random.Random(1)
    parts = [*" \n\t \x1c'!.é語🙂s7", "  ", "\n\n", "'re", "'ll", "word", " the"]
    texts = [*EDGE_CASE_TEXTS, "a b " + "x" * 200 + " c d" * 30, "ab" + "1234567" * 30]
    texts += ["".join(rng.choices(parts, k=rng.randrange(150))) for _ in range(300)]
    encode = make_reference_encoder(ranks_file, pattern)
    docs = with_conflicting_columns(documents(spark, texts))
    actual = encode_and_decode(
        docs, ByteBpe(ranks_file, pattern), chunk_chars=chunk_chars, overlap=overlap
    )
    assert actual == [(encode(text or ""), text or "") for text in texts]


def test_handles_long_texts_duplicate_and_null_ids_and_empty_input(spark, ranks_file):
    bpe = ByteBpe(ranks_file)
    text = generate_text(1, 100_000, "de")
    padded_text = " " * 1_200_000 + "x"
    first, *rest = encode_and_decode(
        documents(spark, [padded_text, text, text, text], ids=[0, 1, 1, None]), bpe
    )
    assert first[1] == padded_text
    assert rest == [(make_reference_encoder(ranks_file)(text), text)] * 3
    assert encode_and_decode(documents(spark, []), bpe) == []


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(ranks_file):
    bpe = ByteBpe(ranks_file)
    ids = bpe.encode("𓀀")
    parts = bpe.decode(
        pa.array([ids[:1].tobytes(), None, ids[1:].tobytes()])
    ).to_pylist()
    assert b"".join(parts) == "𓀀".encode() and 0 < len(parts[0]) < 4
    with pytest.raises(IndexError):
        bpe.decode(pa.array([np.uint32(99_999).tobytes()]))
