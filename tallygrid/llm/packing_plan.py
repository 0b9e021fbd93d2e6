"""Plan which chunk lengths to pack into each sequence, using only the length histogram.

Implements non-negative least squares histogram packing (Krell et al., 2021). The problem size depends on the
window size, not the corpus size.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Pack(NamedTuple):
    """A layout shared by ``repeats`` sequences: ordered ``(length, count)`` pairs, leaving ``space`` tokens free."""

    space: int
    parts: tuple[tuple[int, int], ...]
    repeats: int


def plan_packs(
    histogram: Mapping[int, int],
    window: int,
    max_depth: int = 3,
    max_buckets: int = 256,
) -> list[Pack]:
    """Return packs that exactly cover a histogram of chunk lengths from 1 to ``window``.

    Lengths are rounded up into at most ``max_buckets`` buckets, and every combination of up to ``max_depth`` buckets
    that fills the window is enumerated. Repeat counts are fitted to the histogram and rounded. Remaining chunks are
    packed with best-fit decreasing, with no depth limit.
    """
    if any(length is None or not 0 < length <= window for length in histogram):
        raise ValueError(f"pieces must hold 1 to {window} tokens")
    remaining = Counter(histogram)
    packs = (
        plan_least_squares_packs(remaining, window, max_depth, max_buckets)
        if remaining
        else []
    )
    return _pack_best_fit(packs, remaining, window)


def plan_extra_splits(
    histogram: Mapping[int, int], window: int, max_padding: float
) -> dict[int, list[int]]:
    """Map each length that would force corpus padding above ``max_padding`` to the lengths to split it into.

    For example, many chunks of just over half a window leave gaps that no remaining chunk can fill. Such a length is
    split at the largest unit fraction of the window (1/2, 1/3, ...) that it contains.
    """
    splits = {length: [length] for length in histogram}
    max_sequences = math.ceil(
        sum(length * count for length, count in histogram.items())
        / window
        / (1 - max_padding)
    )
    while True:
        counts, padding = Counter(), Counter()
        for length, parts in splits.items():
            for part in parts:
                counts[part] += histogram[length]
        packs = _pack_best_fit([], counts, window)
        for pack in packs:
            padding[pack.parts[0][0]] += pack.space * pack.repeats
        parts_to_split = [
            part
            for part in padding
            if padding[part] > max_padding * part * counts[part] and window % part
        ]
        if not parts_to_split or sum(pack.repeats for pack in packs) <= max_sequences:
            return {length: parts for length, parts in splits.items() if len(parts) > 1}
        new_splits = {
            part: [head := window // math.ceil(window / part), part - head]
            for part in parts_to_split
        }
        splits = {
            length: [
                subpart for part in parts for subpart in new_splits.get(part, [part])
            ]
            for length, parts in splits.items()
        }


def plan_least_squares_packs(
    remaining: Counter, window: int, max_depth: int, max_buckets: int
) -> list[Pack]:
    """Build packs from fitted repeat counts while chunks are available, subtracting them from ``remaining`` in place."""
    bucket_width = -(-window // max_buckets)
    num_buckets = window // bucket_width
    lengths_by_bucket = {bucket: [] for bucket in range(1, num_buckets + 1)}
    for length in sorted(remaining):
        lengths_by_bucket[min(-(-length // bucket_width), num_buckets)].append(length)

    combinations = list(_integer_partitions(num_buckets, max_depth, num_buckets))
    packing_matrix = np.array(
        [
            np.bincount(combination, minlength=num_buckets + 1)[1:]
            for combination in combinations
        ],
        float,
    )
    counts = np.array(
        [
            sum(remaining[length] for length in lengths)
            for lengths in lengths_by_bucket.values()
        ],
        float,
    )
    # Weight by length: a shortfall or surplus of long chunks costs more padding than one of short chunks.
    weights = np.sqrt(np.arange(1, num_buckets + 1) / num_buckets)
    repeats = np.rint(
        non_negative_least_squares((packing_matrix * weights).T, counts * weights)
    )

    packs = []
    for combination, pending_repeats in zip(
        combinations, repeats.astype(np.int64).tolist()
    ):
        while pending_repeats and (
            selected := _select_longest_available(
                combination, lengths_by_bucket, remaining
            )
        ):
            num_sequences = min(
                pending_repeats,
                *(remaining[length] // copies for length, copies in selected.items()),
            )
            packs.append(
                Pack(
                    window - sum(selected.elements()),
                    tuple(selected.items()),
                    num_sequences,
                )
            )
            remaining.subtract(
                {length: num_sequences * copies for length, copies in selected.items()}
            )
            pending_repeats -= num_sequences
    return packs


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimises ``|matrix @ x - target|``, using the Lawson-Hanson active set method.

    The solution has no more non-zero entries than the matrix has rows, so rounding it introduces little error.
    """
    solution = np.zeros(matrix.shape[1])
    active = np.zeros(matrix.shape[1], bool)
    tolerance = 1e-9 * np.abs(target).max()
    for _ in range(3 * matrix.shape[1]):
        negative_gradient = np.where(
            active, 0, (target - matrix[:, active] @ solution[active]) @ matrix
        )
        if negative_gradient.max() <= tolerance:
            break
        active[negative_gradient.argmax()] = True
        while True:
            columns = matrix[:, active]
            current = solution[active]
            unconstrained = np.linalg.solve(columns.T @ columns, target @ columns)
            if not (infeasible := unconstrained < 0).any():
                solution[active] = unconstrained
                break
            step_size = np.min(
                current[infeasible] / (current[infeasible] - unconstrained[infeasible])
            )
            solution[active] = current + step_size * (unconstrained - current)
            active &= solution > tolerance
            solution[~active] = 0
    return solution


def _integer_partitions(
    total: int, max_terms: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield the partitions of ``total`` into up to ``max_terms`` non-increasing terms, each at most ``max_value``."""
    if not total:
        yield ()
    elif max_terms:
        for first in range(min(total, max_value), -(-total // max_terms) - 1, -1):
            yield from (
                (first, *rest)
                for rest in _integer_partitions(total - first, max_terms - 1, first)
            )


def _select_longest_available(
    combination: tuple[int, ...],
    lengths_by_bucket: dict[int, list[int]],
    remaining: Counter,
) -> Counter | None:
    selected = Counter()
    for bucket in combination:
        available = [
            length
            for length in lengths_by_bucket[bucket]
            if remaining[length] > selected[length]
        ]
        if not available:
            return None
        selected[available[-1]] += 1
    return selected


def _pack_best_fit(packs: list[Pack], remaining: Counter, window: int) -> list[Pack]:
    packs = sorted(packs)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            best_fit_index = bisect_left(packs, (length,))
            pack = (
                packs.pop(best_fit_index)
                if best_fit_index < len(packs)
                else Pack(window, (), count)
            )
            copies = min(pack.space // length, count)
            num_sequences = min(pack.repeats, count // copies)
            insort(
                packs,
                Pack(
                    pack.space - copies * length,
                    (*pack.parts, (length, copies)),
                    num_sequences,
                ),
            )
            if pack.parts and num_sequences < pack.repeats:
                insort(packs, pack._replace(repeats=pack.repeats - num_sequences))
            count -= num_sequences * copies
    return packs
