"""Word shingle sets for a batch of texts, and blocking keys that guarantee a match between similar sets."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfcast.llm.arrays import (
    as_strings,
    list_array,
    mix_bits,
    ranges,
    split_words,
    start_offsets,
)
from shelfcast.llm.count_tree import assign_hash_groups
from shelfcast.llm.probminhash import fold_hashes

_SIZE_CLASS_RATIO = Fraction(3, 2)
# Extra groups let each set skip its smallest ones, whose keys would also match unrelated sets.
_GROUPS_PER_DIFFERENCE = Fraction(6, 5)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, concatenated, and the set sizes.

    Only ASCII letters are lowercased. A text shorter than ``width`` words has one shingle, or none if it has no words.
    """
    words, rows = split_words(pc.ascii_lower(as_strings(texts)))
    encoded_words = words.view(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest,
            encoded_words.dictionary.to_numpy(zero_copy_only=False),
        ),
        np.uint64,
    )
    padded = np.zeros(len(words) + width * len(texts), np.uint64)
    padded[np.arange(len(words)) + width * rows] = word_hashes[
        encoded_words.indices.to_numpy()
    ]
    n_words = np.bincount(rows, minlength=len(texts))
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    shingles = fold_hashes(np.lib.stride_tricks.sliding_window_view(padded, width))
    shingles = shingles[ranges(start_offsets(n_words + width), n_shingles)]
    starts = start_offsets(n_shingles)
    for start, stop in zip(starts.tolist(), (starts + n_shingles).tolist()):
        shingles[start:stop].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[starts[n_shingles > 0]] = True
    return shingles[is_first], _segment_sums(is_first.astype(np.int64), n_shingles)


def group_keys(
    tokens: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> pa.ListArray:
    """Hash each set's largest token groups into blocking keys. Sets that meet the similarity threshold share a key.

    Two sets that differ in d tokens differ in at most d groups, so an identical group is among the d + 1 largest of
    each. The number of groups depends on the size class of the larger set, so a set near the upper bound of its
    class also gets keys for the next class.
    """
    ratio = max(_SIZE_CLASS_RATIO, 1 / threshold)
    class_bounds = [1]
    max_match_sizes = sizes * threshold.denominator // threshold.numerator
    while class_bounds[-1] < max_match_sizes.max():
        class_bounds.append(math.ceil(class_bounds[-1] * ratio))
    groups_per_class = np.array(
        [
            math.floor(bound * (1 / threshold - 1) * _GROUPS_PER_DIFFERENCE) + 1
            for bound in class_bounds
        ]
    )
    min_class = np.searchsorted(class_bounds, sizes)
    max_class = np.searchsorted(class_bounds, max_match_sizes)
    n_classes = (max_class - min_class + 1) * (sizes > 0)
    n_keys = max_match_sizes - sizes + 1

    set_ids = np.repeat(np.arange(len(sizes)), n_classes)
    n_groups = groups_per_class[ranges(min_class, n_classes)]
    tokens = tokens[ranges(start_offsets(sizes)[set_ids], sizes[set_ids])]
    group_ids = np.repeat(start_offsets(n_groups), sizes[set_ids]) + assign_hash_groups(
        tokens, np.repeat(n_groups, sizes[set_ids])
    )
    group_sizes = np.bincount(group_ids, minlength=n_groups.sum())
    group_salts = mix_bits(ranges(n_groups << 32, n_groups).view(np.uint64))
    keys = mix_bits(_segment_sums(tokens, group_sizes) + group_salts)
    largest_first = np.argsort(
        np.repeat(np.arange(len(set_ids)) << 32, n_groups) - group_sizes, kind="stable"
    )
    return list_array(
        keys[largest_first[ranges(start_offsets(n_groups), n_keys[set_ids])]].view(
            np.int64
        ),
        n_keys * n_classes,
    )


def _segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.diff(
        np.cumulative_sum(values, include_initial=True)[
            np.cumulative_sum(lengths, include_initial=True)
        ]
    )
