"""NumPy and Arrow steps that several operators run inside their tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTES_PER_ROW = 256


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Pseudorandom 64-bit numbers that depend on nothing but the given ones."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each item begins when items of these lengths lie end to end."""
    return np.cumsum(lengths) - lengths


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after the other."""
    positions = np.repeat(starts - start_offsets(lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def dense_codes(values: pa.Array | np.ndarray) -> np.ndarray:
    """Number the distinct values from 0, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def list_array(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.ListArray:
    """Cut flat values into consecutive lists."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values)
    )


def iter_batch_slices(texts: pa.Array, size: int = 1 << 20) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about ``size`` bytes, which bounds a task's working memory."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    firsts = np.flatnonzero(np.diff(start_offsets(lengths) // size, prepend=-1))
    return (
        slice(first, stop) for first, stop in pairwise([*firsts.tolist(), len(texts)])
    )


def as_strings(texts: pa.Array) -> pa.Array:
    """Valid UTF-8 bytes as strings, without a copy."""
    return texts.cast(pa.binary()).view(pa.string())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a batch of strings, and for each the number of its text."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), pc.list_parent_indices(lists).to_numpy()[is_word]
