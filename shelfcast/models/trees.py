"""Regression trees stored as flat arrays, and additive ensembles evaluated as Spark columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shelfcast.errors import ModelError
from shelfcast.settings import MAX_MODEL_NODES

LEAF = -1
_NODE_FIELDS = ("feature", "threshold", "left", "value")
_STEPS_PER_LOOK = 4


@dataclass(frozen=True, eq=False)
class Tree:
    """A regression tree. Node 0 is the root, parents precede children, and a right child follows its left sibling.

    A row goes right if its feature is above the threshold, so a missing value (NaN) goes left.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def leaf(cls, value: float = 0.0) -> Tree:
        """Create a tree with a single leaf."""
        return cls(
            np.array([LEAF]), np.zeros(1), np.zeros(1, int), np.array([float(value)])
        )

    def __len__(self) -> int:
        return len(self.feature)

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, name) for name in _NODE_FIELDS]

    def split(
        self, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
    ) -> Tree:
        """Return a copy with each given leaf split into two children, appended in the order of ``nodes``."""
        leaf_arrays = Tree.leaf().arrays()
        tree = Tree(
            *(
                np.append(old, new.repeat(2 * len(nodes)))
                for old, new in zip(self.arrays(), leaf_arrays)
            )
        )
        tree.feature[nodes] = features
        tree.threshold[nodes] = thresholds
        tree.left[nodes] = len(self) + 2 * np.arange(len(nodes))
        return tree

    def with_values(self, values: np.ndarray) -> Tree:
        return replace(self, value=values)

    def leaves(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row, given inputs with shape (feature, row)."""
        return self._sweep(columns) if len(self) < 256 else self._descend(columns)

    def _sweep(self, columns: np.ndarray) -> np.ndarray:
        """Find leaves with one vectorized uint8 pass per split, which is faster than pointer chasing in small trees."""
        node_ids = np.zeros(columns.shape[1], np.uint8)
        splits = zip(
            self.feature.tolist(),
            self.threshold.astype(columns.dtype),
            self.left.tolist(),
        )
        for node, (feature, threshold, left) in enumerate(splits):
            if feature != LEAF:
                offset = (columns[feature] > threshold).view(np.uint8)
                offset += left - node
                offset *= (node_ids == node).view(np.uint8)
                node_ids += offset
        return node_ids

    @cached_property
    def _walk(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature, threshold and left-child arrays for traversal, with each leaf pointing to itself."""
        is_leaf = self.feature == LEAF
        pairs = (
            (0, self.feature.astype(np.intp)),
            (np.inf, self.threshold),
            (np.arange(len(self)), self.left),
        )
        return tuple(np.where(is_leaf, *pair) for pair in pairs)

    def _descend(self, columns: np.ndarray) -> np.ndarray:
        """Advance all rows level by level. Filtering out rows already at a leaf costs more than their no-op steps."""
        feature, threshold, left = self._walk
        rows = np.arange(columns.shape[1])
        values = columns.ravel()
        node_ids = np.zeros(len(rows), np.intp)
        feature_offsets = feature * len(rows)
        while (self.feature.take(node_ids) != LEAF).any():
            for _ in range(_STEPS_PER_LOOK):
                feature_values = values.take(
                    feature_offsets.take(node_ids, mode="wrap") + rows, mode="wrap"
                )
                node_ids = left.take(node_ids, mode="wrap") + (
                    feature_values > threshold.take(node_ids, mode="wrap")
                )
        return node_ids

    def predict(self, columns: np.ndarray) -> np.ndarray:
        return self.value.take(self.leaves(columns))


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """An additive model: a base score plus one leaf value per tree, exponentiated if ``log_link`` is set."""

    base_score: float
    trees: Sequence[Tree]
    log_link: bool = False

    def predict(self, columns: np.ndarray) -> np.ndarray:
        scores = np.full(columns.shape[1], float(self.base_score))
        for tree in self.trees:
            scores += tree.predict(columns)
        return np.exp(scores) if self.log_link else scores

    def column(self, inputs: Sequence[Column]) -> Column:
        """Return the raw prediction column for the given numeric input columns."""
        return self._function(*(value.cast("double") for value in inputs))

    @cached_property
    def _function(self):
        if sum(map(len, self.trees)) > MAX_MODEL_NODES:
            raise ModelError(
                f"a model of more than {MAX_MODEL_NODES} nodes is too large to send to every task"
            )
        model = replace(self)

        @arrow_udf("double")
        def predict_trees(*inputs: pa.Array) -> pa.Array:
            return pa.array(
                model.predict(
                    np.stack(
                        [values.to_numpy(zero_copy_only=False) for values in inputs]
                    )
                )
            )

        return predict_trees

    def to_table(self) -> pa.Table:
        """Serialize the node arrays to an Arrow table with one row per tree."""
        return pa.table(
            {
                name: [getattr(tree, name) for tree in self.trees]
                for name in _NODE_FIELDS
            }
        )

    @classmethod
    def from_table(
        cls, table: pa.Table, base_score: float, log_link: bool
    ) -> TreeEnsemble:
        """Deserialize an ensemble from the output of ``to_table``."""
        rows = zip(*(table[name] for name in _NODE_FIELDS))
        return cls(
            base_score,
            [Tree(*(cell.values.to_numpy() for cell in row)) for row in rows],
            log_link,
        )

    def to_nodes(self, names: Sequence[str]) -> pa.StructArray:
        """Serialize the trees using the ``tree_nodes`` schema of a registered bundle."""
        sizes = np.array([len(tree) for tree in self.trees], int)
        empty = [array[:0] for array in Tree.leaf().arrays()]
        feature, threshold, left, value = map(
            np.concatenate, zip(empty, *(tree.arrays() for tree in self.trees))
        )
        is_leaf = feature == LEAF
        fields = {
            "tree_no": np.arange(len(sizes)).repeat(sizes),
            "node_no": _indices_within_groups(sizes),
            "feature_name": pa.array(names, pa.string()).take(
                pa.array(feature, mask=is_leaf)
            ),
            "threshold": pa.array(threshold, mask=is_leaf),
            "left_node": pa.array(left, mask=is_leaf),
            "right_node": pa.array(left + 1, mask=is_leaf),
            "leaf_value": pa.array(value, mask=~is_leaf),
        }
        return pa.record_batch(fields).to_struct_array()

    @classmethod
    def from_nodes(
        cls, nodes: pa.StructArray, names: Sequence[str], base_score: float
    ) -> TreeEnsemble:
        """Deserialize ``to_nodes`` output. Any other node order or numbering falls back to node-by-node parsing."""
        if trees := _trees_from_ordered_nodes(nodes, names):
            return cls(base_score, trees)
        by_tree = groupby(
            sorted(nodes.to_pylist(), key=itemgetter("tree_no")),
            key=itemgetter("tree_no"),
        )
        return cls(
            base_score,
            [
                _renumber({node["node_no"]: node for node in tree}, names)
                for _, tree in by_tree
            ],
        )


def _indices_within_groups(sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) - (sizes.cumsum() - sizes).repeat(sizes)


def _trees_from_ordered_nodes(
    nodes: pa.StructArray, names: Sequence[str]
) -> list[Tree]:
    """Build trees from complete nodes in ``Tree`` order and numbering; otherwise return an empty list."""
    fields = {field.name: values for field, values in zip(nodes.type, nodes.flatten())}
    feature = pc.index_in(
        fields["feature_name"], pa.array(names, pa.string()), skip_nulls=True
    )
    ids = (fields[name] for name in ("tree_no", "node_no", "left_node", "right_node"))
    feature, tree_no, node_no, left, right = (
        np.asarray(values.fill_null(LEAF), int) for values in (feature, *ids)
    )
    threshold, value = (
        np.asarray(fields[name], float) for name in ("threshold", "leaf_value")
    )
    is_leaf = np.asarray(fields["feature_name"].is_null())
    sizes = np.unique(tree_no, return_counts=True)[1]
    has_valid_children = (
        (node_no < left) & (right == left + 1) & (right < sizes.repeat(sizes))
    )
    is_complete = np.where(
        is_leaf,
        ~np.isnan(value),
        (feature != LEAF) & ~np.isnan(threshold) & has_valid_children,
    )
    is_ordered = (np.diff(tree_no, prepend=0) >= 0) & (
        node_no == _indices_within_groups(sizes)
    )
    if not len(nodes) or not np.all(is_complete & is_ordered):
        return []
    arrays = (
        feature,
        np.where(is_leaf, 0.0, threshold),
        np.where(is_leaf, 0, left),
        np.where(is_leaf, value, 0.0),
    )
    return [
        Tree(*tree_arrays)
        for tree_arrays in zip(
            *(np.split(values, sizes.cumsum()[:-1]) for values in arrays)
        )
    ]


def _renumber(nodes: Mapping[int, Mapping], names: Sequence[str]) -> Tree:
    queue = [nodes[0]]
    rows = []
    for node in queue:
        if node.get("feature_name") is None:
            rows.append((LEAF, 0.0, 0, node["leaf_value"]))
        else:
            rows.append(
                (names.index(node["feature_name"]), node["threshold"], len(queue), 0.0)
            )
            queue += [nodes[node["left_node"]], nodes[node["right_node"]]]
    return Tree(*map(np.array, zip(*rows)))
