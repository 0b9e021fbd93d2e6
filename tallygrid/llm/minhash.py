"""Near-duplicate document detection with b-bit MinHash (Li and König, 2010).

1. Sketch every document once, and deduplicate documents with identical shingle sets.
2. Hash bands of MinHash values into LSH buckets. Within each bucket, find candidate pairs using bit counts over the
   packed signatures, then group the candidates into connected components. No text is shuffled up to this point.
3. Join the texts to each component, and verify its edges against the full shingle sets.

Bucket sizes are not capped. See ``tiles`` for how large buckets are split.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tallygrid.llm.tasks import (
    factorise,
    to_list_array,
    map_text_slices,
    lengths_to_offsets,
)
from tallygrid.llm.text import id_and_text, splitmix64_mix, split_words, text_or_empty
from tallygrid.llm.tiles import Buckets, find_spanning_edges
from tallygrid.operators.graph import connected_components
from tallygrid.operators.joins import broadcast_if_small, skew_safe_join
from tallygrid.operators.reuse import checkpoint_to_parquet, checkpoint_with_metrics

# Maximum probability that a pair exactly at the similarity threshold shares no LSH band.
LSH_FALSE_NEGATIVE_RATE = 1e-5
# A pair is pruned only if its estimated similarity is this many standard errors below the threshold.
ESTIMATE_MARGIN = 5

_SHINGLES_PER_BATCH = 512
_TEXT_KEY = ["doc_id", "text_hash"]
# Approximate broadcast size of a row with a signature, relative to a row of a few numeric columns.
_SIGNATURE_WEIGHT = 4
_SKETCH_SCHEMA = "doc_id long, text_hash long, n_shingles long, set_digest binary, signature binary, bands array<long>"


@dataclass(frozen=True)
class MinHash:
    """Matches documents whose word shingle sets satisfy ``100 * intersection >= min_percent * union``.

    A signature keeps the lowest ``bits`` bits of ``permutations`` MinHash values. Buckets are split into blocks of
    about ``block_rows`` documents; blocks that include text are also limited to about ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    min_percent: int = 80
    permutations: int = 256
    bits: int = 2
    block_rows: int = 512
    block_shingles: int = 500_000

    def __post_init__(self):
        if (
            self.permutations % 64
            or not 0 < self.min_percent <= 100
            or min(self.shingle_words, self.bits) < 1
        ):
            raise ValueError(
                f"unusable settings, or permutations that do not fill 64-bit words: {self}"
            )

    @cached_property
    def band_rows(self) -> int:
        """The most rows per band that ``LSH_FALSE_NEGATIVE_RATE`` allows, which minimises false positives."""

        def false_negative_rate(rows: int) -> float:
            return (1 - (self.min_percent / 100) ** rows) ** (self.permutations // rows)

        return max(
            (
                rows
                for rows in range(1, self.permutations + 1)
                if false_negative_rate(rows) <= LSH_FALSE_NEGATIVE_RATE
            ),
            default=1,
        )

    @property
    def bands(self) -> int:
        return self.permutations // self.band_rows

    @cached_property
    def lowest_estimate(self) -> float:
        collision_prob = 2.0**-self.bits
        threshold = self.min_percent / 100
        match_prob = collision_prob + (1 - collision_prob) * threshold
        return threshold - ESTIMATE_MARGIN * math.sqrt(
            match_prob * (1 - match_prob) / self.permutations
        ) / (1 - collision_prob)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = split_words(pc.ascii_lower(texts))
        word_counts = np.diff(words.text_offsets)
        remaining_words = np.repeat(words.text_offsets[1:], word_counts) - np.arange(
            len(words.hashes)
        )
        shingles = words.hashes
        for shift in range(1, self.shingle_words):
            shingles = splitmix64_mix(shingles) + np.roll(words.hashes, -shift) * (
                remaining_words > shift
            )
        shingle_sets = []
        for start, end in pairwise(words.text_offsets.tolist()):
            doc_shingles = np.sort(
                shingles[start : max(end - self.shingle_words + 1, min(start + 1, end))]
            )
            shingle_sets.append(
                np.concatenate(
                    [
                        doc_shingles[:1],
                        doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                    ]
                )
            )
        return shingle_sets

    def sketch(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Replace each text with its shingle count, shingle set digest, packed signature and one bucket per band."""
        shingle_sets = self.shingle_sets(docs["text"])
        seeds = splitmix64_mix(np.arange(1, self.permutations + 1, dtype=np.uint64))
        multipliers = (seeds.astype(np.uint32) | 1)[:, None]
        increments = (seeds >> 32).astype(np.uint32)[:, None]
        min_hashes = np.full(
            (len(shingle_sets), self.permutations), 0xFFFFFFFF, np.uint32
        )
        for doc_min_hashes, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                permuted = multipliers * shingles[
                    start : start + _SHINGLES_PER_BATCH
                ].astype(np.uint32)
                permuted += increments
                np.minimum(doc_min_hashes, permuted.min(axis=1), out=doc_min_hashes)
        # The low bits of an affine permutation depend only on the shingle's low bits, so rehash before truncating.
        mixed_hashes = splitmix64_mix(min_hashes + seeds)
        bit_planes = np.hstack(
            [
                np.packbits(mixed_hashes.astype(np.uint8) >> bit & 1, axis=1)
                for bit in range(self.bits)
            ]
        )
        buckets = (
            mixed_hashes[:, : self.bands * self.band_rows]
            .reshape(-1, self.band_rows)
            .sum(axis=1)
            .view(np.int64)
        )
        return pa.record_batch(
            {
                **{name: docs[name] for name in docs.column_names if name != "text"},
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "set_digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "signature": [signature.tobytes() for signature in bit_planes],
                "bands": to_list_array(
                    buckets, self.bands * np.arange(len(shingle_sets) + 1)
                ),
            }
        )

    def signatures(self, sketches: pa.RecordBatch) -> np.ndarray:
        """Return the signatures as 64-bit words, indexed by document and bit plane."""
        packed = np.frombuffer(b"".join(sketches["signature"].to_pylist()), np.uint64)
        return packed.reshape(len(sketches), self.bits, -1)

    def estimate(
        self, signature: np.ndarray, candidate_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate Jaccard similarities, correcting for random collisions in the low bits of the MinHash values."""
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(candidate_signatures ^ signature, axis=1)
        ).sum(axis=1)
        return 1 - mismatches / (self.permutations * (1 - 2.0**-self.bits))

    def plausible(
        self, batch: pa.RecordBatch
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        signatures = self.signatures(batch)
        return lambda row, candidates: candidates[
            self.estimate(signatures[row], signatures[candidates])
            >= self.lowest_estimate
        ]

    def confirmed(
        self, batch: pa.RecordBatch
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        prefilter = self.plausible(batch)
        shingle_sets = self.shingle_sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        unique_shingles, codes = factorise(np.concatenate(shingle_sets))
        encoded_sets = np.split(codes, lengths_to_offsets(sizes)[1:-1])
        in_query_set = np.zeros(len(unique_shingles), bool)

        def verify_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
            if not len(candidates := prefilter(row, candidates)):
                return candidates
            in_query_set[encoded_sets[row]] = True
            hits = in_query_set.take(
                np.concatenate(
                    [encoded_sets[candidate] for candidate in candidates.tolist()]
                )
            )
            in_query_set[encoded_sets[row]] = False
            intersection = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            return candidates[
                100 * intersection
                >= self.min_percent * (sizes[row] + sizes[candidates] - intersection)
            ]

        return verify_candidates


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` per row, keeping the smallest id in each connected component.

    Texts are ASCII-lowercased and split on whitespace, and are never truncated. A text shorter than a shingle counts as
    one shingle. A null text or one without words has no shingles and no matches. Pairs below the threshold never match.
    The false negative rate is about 1 in 100,000 at the threshold, and far lower above it.

    Rows that share an id are each evaluated on their own text, so duplicate rows get the same result. A row with a null
    id has no matches and no component, and is kept. Empty input produces empty output.
    """
    return _flag_near_duplicates(docs, minhash).drop("text_hash")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their original columns."""
    duplicates, duplicate_count = checkpoint_with_metrics(
        _flag_near_duplicates(docs, minhash).filter(~col("kept")).select(*_TEXT_KEY),
        count("*"),
    )
    join_condition = [
        docs["doc_id"] == duplicates["doc_id"],
        xxhash64(text_or_empty()) == duplicates["text_hash"],
    ]
    return docs.join(
        broadcast_if_small(duplicates, duplicate_count), join_condition, "left_anti"
    )


def _flag_near_duplicates(docs: DataFrame, minhash: MinHash) -> DataFrame:
    texts = docs.select(*id_and_text()).withColumn("text_hash", xxhash64("text"))
    sketches = checkpoint_to_parquet(
        map_text_slices(texts, minhash.sketch, _SKETCH_SCHEMA)
    )
    is_matchable = isnotnull("doc_id") & (col("n_shingles") > 0)
    unique_sketches = _deduplicate_shingle_sets(sketches.filter(is_matchable))

    components = connected_components(
        _find_verified_edges(texts, unique_sketches, minhash)
    )
    min_doc_ids = (
        components.join(unique_sketches, "node")
        .groupBy("component")
        .agg(F.min("doc_id").alias("lowest"))
    )
    labelled_sketches = unique_sketches.join(
        skew_safe_join(components, min_doc_ids, ["component"]), "node", "left"
    )
    canonical_ids = labelled_sketches.select(
        "set_digest", coalesce("lowest", "doc_id").alias("class")
    )
    keyed_sketches = sketches.withColumn(
        "set_digest", when(is_matchable, col("set_digest"))
    )
    component_id = coalesce("class", "doc_id")
    return skew_safe_join(
        keyed_sketches, canonical_ids, ["set_digest"], "left", spread_nulls_by="doc_id"
    ).select(
        *_TEXT_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Keep the sketch with the smallest id per shingle set. Ids may repeat, so each set gets a unique ``node`` id."""
    sketch_aggs = [
        first(name).alias(name) for name in ("n_shingles", "signature", "bands")
    ]
    unique_sketches = sketches.groupBy("set_digest").agg(
        F.min(struct(*_TEXT_KEY)).alias("first"), *sketch_aggs
    )
    return checkpoint_to_parquet(
        unique_sketches.select(
            "*", "first.*", monotonically_increasing_id().alias("node")
        ).drop("first")
    )


def _find_verified_edges(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    row_weight = lit(1 / minhash.block_rows)
    buckets = sketches.select(explode("bands").alias("group"), "node")
    signatures = sketches.select("node", "signature")
    candidate_edges = find_spanning_edges(
        buckets.withColumn("weight", row_weight), signatures, minhash.plausible
    )

    candidate_nodes = (
        connected_components(candidate_edges)
        .withColumnRenamed("component", "group")
        .join(sketches, "node")
    )
    weight = greatest(
        row_weight, least(col("n_shingles") / minhash.block_shingles, lit(1.0))
    )
    members, member_count = checkpoint_with_metrics(
        candidate_nodes.select(
            "group", "node", weight.alias("weight"), "signature", *_TEXT_KEY
        ),
        count("*"),
    )
    member_lookup = broadcast_if_small(
        members.drop("group", "weight"), _SIGNATURE_WEIGHT * member_count
    )
    payload = checkpoint_to_parquet(
        texts.join(member_lookup, _TEXT_KEY).drop(*_TEXT_KEY).dropDuplicates(["node"])
    )
    return find_spanning_edges(
        members.select("group", "node", "weight"),
        payload,
        minhash.confirmed,
        Buckets(buckets, minhash.bands),
    )
