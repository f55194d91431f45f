"""Weighted shingling, ProbMinHash signatures and exact probability Jaccard similarity.

See Ertl, "ProbMinHash" (2020), and Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard
Index of Probability Distributions" (2018).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfcast.llm.arrays import (
    GOLDEN_GAMMA,
    as_strings,
    dense_codes,
    mix_bits,
    split_words,
    start_offsets,
)

# Floating-point tolerance, so rounding cannot reject a similarity equal to the threshold.
ROUNDING = 1e-9


class Shingles(NamedTuple):
    """A text's distinct shingles as sorted hashes, with weights that sum to 1."""

    keys: np.ndarray
    weights: np.ndarray


def weighted_shingles(texts: pa.Array, width: int) -> list[Shingles]:
    """Split texts into lowercase ``width``-word shingles weighted by 1 + ln(count). A shorter text is one shingle."""
    words, row_ids = split_words(pc.utf8_lower(as_strings(texts)))
    encoded = words.view(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    padded = np.zeros(len(words) + width * len(texts), np.uint64)
    padded[np.arange(len(words)) + width * row_ids] = hashes[encoded.indices.to_numpy()]
    keys = fold_hashes(np.lib.stride_tricks.sliding_window_view(padded, width))

    n_words = np.bincount(row_ids, minlength=len(texts))
    shingles = []
    for start, n_shingles in zip(
        start_offsets(n_words + width), np.maximum(n_words - width + 1, 1)
    ):
        unique_keys, counts = np.unique(
            keys[start : start + n_shingles], return_counts=True
        )
        weights = 1 + np.log(counts)
        shingles.append(Shingles(unique_keys, weights / weights.sum()))
    return shingles


def fold_hashes(hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence of hashes along the last axis into a single hash."""
    acc = hashes[..., 0]
    for index in range(1, hashes.shape[-1]):
        acc = acc * GOLDEN_GAMMA + hashes[..., index]
    return mix_bits(acc)


def signatures(texts: Sequence[Shingles], n_slots: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``n_slots`` shingle hashes per text.

    The chance that two texts match in a slot equals their probability Jaccard similarity.

    Each shingle seeds a Poisson process whose rate is its weight. Every arrival is assigned to a random slot,
    and each slot keeps the earliest. Sampling stops for a shingle once its arrival time exceeds the text's largest
    slot minimum, so a text costs about ``shingles + n_slots * ln(n_slots)`` draws rather than ``shingles * n_slots``.
    """
    keys, rates = (np.concatenate(values) for values in zip(*texts))
    row_ids = np.repeat(np.arange(len(texts)), [len(text.keys) for text in texts])
    min_arrivals = np.full(len(texts) * n_slots, np.inf)
    slot_keys = np.zeros(len(texts) * n_slots, np.uint64)
    last_arrivals = np.zeros(len(keys))
    total_draws = 0
    while len(keys):
        n_draws = max(1, total_draws // 2)
        bits = mix_bits(
            keys
            + GOLDEN_GAMMA
            * np.arange(total_draws + 1, total_draws + n_draws + 1, dtype=np.uint64)[
                :, None
            ]
        )
        wait_times = -np.log(((bits >> 32).view(np.int64) + 0.5) / 2**32) / rates
        arrivals = last_arrivals + (
            wait_times if n_draws == 1 else np.cumsum(wait_times, axis=0)
        )
        slot_ids = (
            row_ids * n_slots + ((bits.view(np.int64) & 0xFFFFFFFF) * n_slots >> 32)
        ).ravel()
        np.minimum.at(min_arrivals, slot_ids, arrivals.ravel())
        min_indices = np.flatnonzero(arrivals.ravel() == min_arrivals[slot_ids])
        slot_keys[slot_ids[min_indices]] = keys[min_indices % len(keys)]
        active = np.flatnonzero(
            arrivals[-1] < min_arrivals.reshape(-1, n_slots).max(axis=1)[row_ids]
        )
        keys = keys[active]
        rates = rates[active]
        row_ids = row_ids[active]
        last_arrivals = arrivals[-1][active]
        total_draws = total_draws + n_draws
    return slot_keys.reshape(-1, n_slots)


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Compute probability Jaccard similarity: the sum over shared i of 1 / sum over all j of max(x_j / x_i, y_j / y_i).

    If no shingle repeats within a text, this equals the Jaccard similarity of the two sets.
    """
    _, left_indices, right_indices = np.intersect1d(
        left.keys, right.keys, assume_unique=True, return_indices=True
    )
    x = left.weights[left_indices]
    y = right.weights[right_indices]
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    return float(
        np.sum(1 / ((1 - x.sum() + np.cumsum(x)) / x + (1 - np.cumsum(y)) / y))
    )


def merge_similar(
    texts: Sequence[Shingles], labels: np.ndarray, pivots: np.ndarray, threshold: float
) -> np.ndarray:
    """Return class labels after merging each pivot's class with those of texts at least ``threshold`` similar to it.

    Merged classes take the smaller label, and texts already in the same class are not compared. If the
    shared shingles of two texts have total weight a in one and b in the other, their similarity is at most
    ab / (a + b - ab). This upper bound is computed for each pivot against all texts at once.
    """
    labels = labels.copy()
    keys, weights = (np.concatenate(values) for values in zip(*texts))
    row_ids = np.repeat(np.arange(len(texts)), [len(text.keys) for text in texts])
    codes = dense_codes(keys)
    is_shared = np.bincount(codes)[codes] > 1
    row_ids, codes, weights = row_ids[is_shared], codes[is_shared], weights[is_shared]
    offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
    pivot_weights = np.zeros(len(keys))
    min_similarity = threshold - ROUNDING
    for pivot in pivots:
        pivot_slice = slice(offsets[pivot], offsets[pivot + 1])
        if (
            weights[pivot_slice].sum() < min_similarity
            or (labels == labels[pivot]).all()
        ):
            continue
        pivot_weights[codes[pivot_slice]] = weights[pivot_slice]
        matched_weights = pivot_weights[codes]
        pivot_weights[codes[pivot_slice]] = 0
        a, b = (
            np.bincount(row_ids, values, len(texts))
            for values in (matched_weights, weights * (matched_weights > 0))
        )
        for candidate in np.flatnonzero(
            (a * b > min_similarity * (a + b - a * b)) & (labels != labels[pivot])
        ):
            if (
                labels[candidate] != labels[pivot]
                and probability_jaccard(texts[pivot], texts[candidate])
                >= min_similarity
            ):
                min_label, max_label = sorted(labels[[pivot, candidate]])
                labels[labels == max_label] = min_label
    return labels
