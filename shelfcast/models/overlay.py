"""Share histogram computation across trees so that each row is aggregated once per batch of trees.

Trees trained together make similar splits, so their nodes overlap. Intersecting the nodes divides the rows into
disjoint sets with identical node membership (*patches*). Histograms are built per patch and then summed per node.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

# Each patch needs its own histogram, so allow at most one patch per this many rows in a block.
ROWS_PER_PATCH = 1024


@dataclass(frozen=True)
class NodeGrouping:
    """Row indices (``chosen``) for selected nodes of a tree, each row's node (``group``), and a feature mask."""

    chosen: np.ndarray
    group: np.ndarray
    groups: int
    features: np.ndarray


class GroupingBatch:
    """A batch of groupings over the same rows, with a group-by-patch membership matrix in insertion order."""

    def __init__(self, row_count: int) -> None:
        self.groupings: list[NodeGrouping] = []
        # Patch 0 holds the rows that are in no group.
        self._patch = np.zeros(row_count, np.int32)
        self._sizes = np.array([row_count])
        self._makeup = np.zeros((0, 1), bool)

    def add(self, grouping: NodeGrouping) -> bool:
        """Subdivide the patches by ``grouping``, or return False if that would exceed the patch limit.

        The first grouping is always accepted.
        """
        pair_ids = (
            self._patch.take(grouping.chosen, mode="wrap") * grouping.groups
            + grouping.group
        ).astype(np.intp)
        sizes = np.bincount(pair_ids, minlength=len(self._sizes) * grouping.groups)
        nonempty = np.flatnonzero(sizes)
        remaining = self._sizes - sizes.reshape(len(self._sizes), -1).sum(axis=1)
        if self.groupings and (
            len(nonempty) + np.count_nonzero(remaining)
        ) * ROWS_PER_PATCH > len(self._patch):
            return False
        new_patch_ids = np.zeros(len(sizes), np.int32)
        new_patch_ids[nonempty] = len(remaining) + np.arange(len(nonempty))
        self._patch[grouping.chosen] = new_patch_ids.take(pair_ids, mode="wrap")
        old_patch_ids, group_ids = np.divmod(nonempty, grouping.groups)
        membership = (
            np.append(np.full(len(remaining), -1), group_ids)
            == np.arange(grouping.groups)[:, None]
        )
        self._makeup = np.vstack(
            [
                np.hstack([self._makeup, self._makeup.take(old_patch_ids, axis=1)]),
                membership,
            ]
        )
        self._sizes = np.append(remaining, sizes[nonempty])
        self.groupings.append(grouping)
        return True

    def patches(self) -> tuple[NodeGrouping, np.ndarray]:
        """Return the rows of all groupings, grouped by patch, and the group-by-patch membership matrix."""
        is_nonempty = np.append(False, self._sizes[1:] > 0)
        row_indices = np.flatnonzero(self._patch != 0)
        patch_ids = (np.cumsum(is_nonempty, dtype=np.int32) - 1).take(
            self._patch.take(row_indices, mode="wrap"), mode="wrap"
        )
        feature_mask = np.any(
            [grouping.features for grouping in self.groupings], axis=0
        )
        return (
            NodeGrouping(row_indices, patch_ids, int(is_nonempty.sum()), feature_mask),
            self._makeup[:, is_nonempty],
        )


def batch_groupings(
    groupings: Iterable[NodeGrouping], row_count: int
) -> Iterator[GroupingBatch]:
    """Batch the groupings in order, starting a new batch whenever the patch limit would be exceeded."""
    batch = GroupingBatch(row_count)
    for grouping in groupings:
        if not batch.add(grouping):
            yield batch
            batch = GroupingBatch(row_count)
            batch.add(grouping)
    if batch.groupings:
        yield batch
