"""Route a batch of binned rows through many small trees, representing row sets as bitmaps."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache, reduce
from itertools import chain

import numpy as np

from shelfcast.models.trees import LEAF, Tree

# Sized so that a chunk's scores stay in the CPU cache while all trees are accumulated.
_ROWS_PER_CHUNK = 16_384


class BinnedRows:
    """Bin indices with shape (feature, row). Split results are cached, as trees in one fit share many splits."""

    def __init__(self, columns: np.ndarray) -> None:
        self.columns = columns
        self.everyone = np.packbits(np.ones(columns.shape[1], bool))
        self._answers: dict[tuple[int, int], np.ndarray] = {}
        self._ends: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}

    def _above(self, feature: int, last_left_bin: int) -> np.ndarray:
        if (feature, last_left_bin) not in self._answers:
            self._answers[feature, last_left_bin] = np.packbits(
                self.columns[feature] > last_left_bin
            )
        return self._answers[feature, last_left_bin]

    def members(
        self, tree: Tree, nodes: np.ndarray, row_mask: np.ndarray
    ) -> np.ndarray:
        """Return a bitmap per node of the rows in ``row_mask`` that reach it, skipping unrelated branches."""
        features, last_left_bins, lefts = _splits_as_tuples(tree)
        parents = {
            left + side: node
            for node, left in enumerate(lefts)
            if features[node] != LEAF
            for side in (0, 1)
        }
        node_masks = {0: row_mask}
        bitmaps = np.empty((len(nodes), len(row_mask)), np.uint8)
        for node, bitmap in zip(nodes.tolist(), bitmaps):
            path = [node]
            while path[0] not in node_masks:
                path.insert(0, parents[path[0]])
            for parent, child in zip(path, path[1:]):
                if (right := lefts[parent] + 1) not in node_masks:
                    node_masks[right] = node_masks[parent] & self._above(
                        features[parent], last_left_bins[parent]
                    )
                if child != right:
                    node_masks[child] = node_masks[parent] ^ node_masks[right]
            bitmap[:] = node_masks[node]
        return bitmaps

    def ends(self, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
        """Return a compact leaf code for each row, and a lookup array from code to leaf index."""
        if (cache_key := tree_structure_key(tree)) not in self._ends:
            steps, leaves = _walk(*_splits_as_tuples(tree))
            planes = [
                np.zeros(len(self.everyone), np.uint8)
                for _ in range(len(leaves).bit_length() - 1)
            ]
            stack = [self.everyone]
            for (
                feature,
                last_left_bin,
                flipped_bits,
                left_is_split,
                right_is_split,
            ) in steps:
                parent_mask = stack.pop()
                right_mask = parent_mask & self._above(feature, last_left_bin)
                for bit in flipped_bits:
                    planes[bit] ^= right_mask
                if left_is_split:
                    stack.append(parent_mask ^ right_mask)
                if right_is_split:
                    stack.append(right_mask)
            self._ends[cache_key] = (
                _decode_bit_planes(planes)[: self.columns.shape[1]],
                leaves,
            )
        return self._ends[cache_key]

    def leaves(self, tree: Tree) -> np.ndarray:
        """Return the leaf index for each row."""
        codes, leaves = self.ends(tree)
        return leaves.take(codes, mode="wrap")

    def with_trees(self, scores: np.ndarray, trees: Sequence[Tree]) -> np.ndarray:
        """Return the scores with each tree's leaf values added in order."""
        updates = [
            (tree.value.take(leaves), codes)
            for tree, (codes, leaves) in zip(trees, map(self.ends, trees))
        ]
        scores = scores.copy() if updates else scores
        for start in range(0, len(scores), _ROWS_PER_CHUNK):
            chunk = scores[start : start + _ROWS_PER_CHUNK]
            for values, codes in updates:
                chunk += values.take(
                    codes[start : start + _ROWS_PER_CHUNK], mode="wrap"
                )
        return scores


def _splits_as_tuples(tree: Tree) -> list[tuple[int, ...]]:
    return [
        tuple(values.astype(int).tolist())
        for values in (tree.feature, tree.threshold, tree.left)
    ]


@lru_cache(1024)
def _walk(
    features: tuple, last_left_bins: tuple, lefts: tuple
) -> tuple[list[tuple], np.ndarray]:
    """Return a tree's splits, ordered depth first to keep few bitmaps in memory, and its code-to-leaf lookup.

    A left child inherits its parent's code. A right child gets an unused code, preferably differing by a single bit.
    """
    bits = range(max((len(features) // 2).bit_length(), 1))
    codes, node_by_code = {0: 0}, {0: 0}
    for node, left in enumerate(lefts):
        if features[node] != LEAF:
            candidates = chain(
                (codes[node] ^ 1 << bit for bit in bits), range(1 << len(bits))
            )
            codes[left], codes[left + 1] = codes[node], next(
                code for code in candidates if code not in node_by_code
            )
            node_by_code[codes[left]], node_by_code[codes[left + 1]] = left, left + 1
    steps, stack = [], [0]
    while stack:
        if features[node := stack.pop()] != LEAF:
            stack += (children := (lefts[node], lefts[node] + 1))
            flipped_bits = [
                bit for bit in bits if (codes[node] ^ codes[children[1]]) >> bit & 1
            ]
            steps.append(
                (
                    features[node],
                    last_left_bins[node],
                    flipped_bits,
                    *(features[i] != LEAF for i in children),
                )
            )
    return steps, np.array(
        [node_by_code.get(code, 0) for code in range(1 << len(bits))]
    )


def tree_structure_key(tree: Tree) -> bytes:
    """Return a key that identifies a tree's splits, ignoring its leaf values."""
    return b"".join(
        values.tobytes() for values in (tree.feature, tree.threshold, tree.left)
    )


def listed(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices set in disjoint bitmaps, and the index of the bitmap containing each row."""
    planes = [
        np.zeros(bitmaps.shape[1], np.uint8)
        for _ in range((len(bitmaps) - 1).bit_length())
    ]
    for bit, plane in enumerate(planes):
        for index in range(len(bitmaps)):
            if index >> bit & 1:
                plane |= bitmaps[index]
    if not (union := reduce(np.bitwise_or, planes, bitmaps[0])).max():
        return np.zeros(0, np.intp), np.zeros(0, np.uint8)
    rows = np.flatnonzero(np.unpackbits(union).view(bool))
    return rows, (
        _decode_bit_planes(planes).take(rows, mode="wrap")
        if planes
        else np.zeros(len(rows), np.uint8)
    )


def _decode_bit_planes(planes: Sequence[np.ndarray]) -> np.ndarray:
    """Decode bit planes, given least significant first, into one integer per row."""
    codes = np.unpackbits(planes[-1]).astype(
        np.min_scalar_type((1 << len(planes)) - 1), copy=False
    )
    for plane in reversed(planes[:-1]):
        codes += codes
        codes += np.unpackbits(plane)
    return codes
