"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

Words are assigned by frequency to the leaves of a class tree. A word's probability is the product of one small softmax
per level, times its relative frequency within its leaf. A logit is the class's log frequency plus one weight per
context feature: the previous word (bigram), the previous two (trigram), and the word two positions back (skip-gram),
with each word represented by its leaf id. Weights are stored in a single fixed-size hash table.

This module implements training and scoring on token batches. ``lm_scoring`` runs it over a corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygrid.llm.tasks import factorise, lookup_sorted
from tallygrid.llm.text import split_words

# Sentinel hash for the end-of-sequence (EOS) token appended to every text.
EOS_HASH = np.uint64(0)

_NUM_FEATURES = 3
_TOKENS_PER_BATCH = 2048
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MaxEntSettings:
    """Hyperparameters for a class tree of depth ``levels`` and fan-out ``branching``, with ``2 ** hash_bits`` weight rows.

    Tasks receive the counts of up to ``head_words`` frequent words; rarer words share a leaf. The learning rate for a
    row that has been updated n times is ``1 / (prior_precision + curvature * n)``. Task updates are merged ``merges``
    times during the single pass over the corpus.
    """

    branching: int = 16
    levels: int = 3
    hash_bits: int = 18
    head_words: int = 1 << 19
    prior_precision: float = 8.0
    curvature: float = 0.2
    merges: int = 3

    def __post_init__(self):
        if self.branching % 2 or min(self.branching, self.levels, self.merges) < 1:
            raise ValueError(f"unusable settings, or an odd number of classes: {self}")


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text offsets, lowercasing ASCII letters and appending EOS to each text."""
    words = split_words(pc.ascii_lower(texts))
    return np.insert(
        words.hashes, words.text_offsets[1:], EOS_HASH
    ), words.text_offsets + np.arange(len(texts) + 1)


class TokenBatch(NamedTuple):
    """The concatenated tokens of several texts. ``counts`` is 0 for out-of-vocabulary tokens."""

    hashes: np.ndarray
    counts: np.ndarray
    leaves: np.ndarray
    text_offsets: np.ndarray


class Vocabulary:
    """Counts and leaf ids of the most frequent words. ``oov_mass`` is the smoothed count of all other words."""

    def __init__(
        self,
        hashes: np.ndarray,
        counts: np.ndarray,
        oov_mass: int,
        settings: MaxEntSettings,
    ):
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        counts = counts[order]
        self.leaf_count = settings.branching**settings.levels
        self._counts = np.append(counts, 0)
        self._leaves = np.append(
            _assign_leaves_by_frequency(counts, self.leaf_count - 1),
            self.leaf_count - 1,
        )

        class_counts = np.bincount(
            self._leaves, np.append(counts + 1, oov_mass), self.leaf_count
        )
        self.class_shares = []
        for _ in range(settings.levels):
            sibling_counts = class_counts.reshape(-1, settings.branching)
            class_counts = sibling_counts.sum(axis=1)
            self.class_shares.insert(
                0,
                (sibling_counts / np.maximum(class_counts, 1)[:, None]).astype(
                    np.float32
                ),
            )

    def tokens(self, texts: pa.Array) -> TokenBatch:
        hashes, offsets = hash_tokens(texts)
        unique_hashes, codes = factorise(hashes)
        indices, in_vocabulary = lookup_sorted(self._hashes, unique_hashes)
        indices[~in_vocabulary] = len(self._hashes)
        return TokenBatch(
            hashes,
            self._counts[indices].take(codes),
            self._leaves[indices].take(codes),
            offsets,
        )


@dataclass
class MaxEnt:
    """A maximum-entropy model, stored as a hashed weight table with per-row update counts."""

    settings: MaxEntSettings
    vocabulary: Vocabulary
    weights: np.ndarray
    uses: np.ndarray

    @classmethod
    def untrained(cls, settings: MaxEntSettings, vocabulary: Vocabulary) -> "MaxEnt":
        """Create a zero-weight model, equivalent to a unigram model with add-one smoothing."""
        num_rows = 1 << settings.hash_bits
        return cls(
            settings,
            vocabulary,
            np.zeros((num_rows, settings.branching), np.float32),
            np.zeros(num_rows, np.int64),
        )

    def log10_gains(self, tokens: TokenBatch) -> np.ndarray:
        """Return the log10 ratio of each token's conditional probability to its add-one unigram probability."""
        gains = np.zeros(len(tokens.leaves))
        for batch, rows, priors, targets in self._decisions(tokens):
            exp_logits = self._factors(rows)
            gains[batch] += np.log10(
                exp_logits.take(targets) / np.einsum("ij,ij->i", exp_logits, priors)
            )
        return gains

    def update_from(self, batches: Iterator[pa.Array]) -> np.ndarray:
        """Train a copy of the weights by mini-batch gradient ascent and return the update.

        Each row of the update holds the precision-weighted weight deltas, followed by the increase in its update count.
        Updates from multiple tasks can be summed.
        """
        # Unlike ``copy``, ``astype`` drops the unpickled dtype that would send ``np.add.at`` down its slow path.
        local_model = MaxEnt(
            self.settings,
            self.vocabulary,
            self.weights.astype(np.float32),
            self.uses.astype(np.int64),
        )
        for texts in batches:
            local_model._learn(self.vocabulary.tokens(texts))
        local_model.weights -= self.weights
        local_model.weights *= self._precision(local_model.uses)[:, None]
        return np.column_stack(
            [local_model.weights, (local_model.uses - self.uses).astype(np.float32)]
        )

    def updated(self, update: np.ndarray) -> "MaxEnt":
        """Return a model with the summed updates applied. Deltas add up for rare rows and average for frequent ones."""
        update_counts = self.uses + update[:, -1].astype(np.int64)
        weights = (
            self.weights + update[:, :-1] / self._precision(update_counts)[:, None]
        )
        return MaxEnt(self.settings, self.vocabulary, weights, update_counts)

    def _learn(self, tokens: TokenBatch) -> None:
        # Scatter-add cost scales with element count, so each pair of weights is added as one complex number.
        weight_pairs = self.weights.reshape(-1).view(np.complex64)
        pairs_per_row = self.settings.branching // 2
        column_offsets = np.tile(
            np.arange(pairs_per_row), _NUM_FEATURES * _TOKENS_PER_BATCH
        )
        for _, rows, priors, targets in self._decisions(tokens):
            # The gradient is ``errors / -normalisers``; that division is folded into the step sizes.
            errors = self._factors(rows)
            errors *= priors
            normalisers = np.einsum("ij->i", errors)
            errors.reshape(-1)[targets] -= normalisers
            np.add.at(self.uses, rows.reshape(-1), 1)
            step_sizes = -1 / (normalisers * self._precision(self.uses.take(rows)))
            deltas = (
                np.einsum("ij,ki->kij", errors, step_sizes, order="C")
                .reshape(-1)
                .view(np.complex64)
            )
            indices = np.repeat(rows * pairs_per_row, pairs_per_row)
            indices += column_offsets[: len(deltas)]
            np.add.at(weight_pairs, indices, deltas)

    def _precision(self, update_counts: np.ndarray) -> np.ndarray:
        return (
            self.settings.prior_precision + self.settings.curvature * update_counts
        ).astype(np.float32)

    def _factors(self, rows: np.ndarray) -> np.ndarray:
        logits = self.weights.take(rows[0], axis=0)
        for feature_rows in rows[1:]:
            logits += self.weights.take(feature_rows, axis=0)
        return np.exp(logits.clip(-40, 40, out=logits), out=logits)

    def _decisions(
        self, tokens: TokenBatch
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (token slice, weight rows by feature, class priors, flat target indices) per mini-batch and level."""
        branching = self.settings.branching
        levels = self.settings.levels
        features = self._features(tokens)
        leaves = np.arange(self.vocabulary.leaf_count)
        paths = [
            np.divmod(leaves // branching ** (levels - 1 - level), branching)
            for level in range(levels)
        ]
        token_offsets = branching * np.arange(_TOKENS_PER_BATCH)
        for start in range(0, len(tokens.leaves), _TOKENS_PER_BATCH):
            batch = slice(start, start + _TOKENS_PER_BATCH)
            for level, priors in enumerate(self.vocabulary.class_shares):
                parents, labels = (
                    lookup.take(tokens.leaves[batch]) for lookup in paths[level]
                )
                keys = (features[:, batch] + (parents + branching**level)).view(
                    np.uint64
                )
                rows = (keys * _GOLDEN_RATIO >> (64 - self.settings.hash_bits)).view(
                    np.int64
                )
                yield batch, rows, priors.take(parents, axis=0), token_offsets[
                    : len(labels)
                ] + labels

    def _features(self, tokens: TokenBatch) -> np.ndarray:
        """Return each token's bigram, skip-gram and trigram feature ids, spaced so that a class id can be added."""
        bos_leaf = self.vocabulary.leaf_count

        def lag(leaves: np.ndarray) -> np.ndarray:
            shifted = np.roll(leaves, 1)
            shifted[tokens.text_offsets[:-1]] = bos_leaf
            return shifted

        lag1 = lag(tokens.leaves)
        lag2 = lag(lag1)
        return np.stack(
            [lag1, lag2 + bos_leaf + 1, lag1 + (lag2 + 2) * (bos_leaf + 1)]
        ) * (2 * bos_leaf + 1)


def _assign_leaves_by_frequency(counts: np.ndarray, leaf_count: int) -> np.ndarray:
    """Assign one frequent word each to half of the leaves, and bin the remaining words by equal token count."""
    order = np.argsort(-counts, kind="stable")
    leaves = np.arange(len(counts))
    if len(counts) > leaf_count:
        num_singletons = leaf_count // 2
        tail_counts = counts[order[num_singletons:]]
        leaves[num_singletons:] = num_singletons + (
            np.cumsum(tail_counts) - tail_counts
        ) / tail_counts.sum() * (leaf_count - num_singletons)
    return leaves[np.argsort(order)]
