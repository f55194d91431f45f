"""Model bundles are serialized, transferred and deserialized in columnar form."""

import numpy as np
import pyarrow as pa

from shelfcast.models import trees
from shelfcast.models.trees import LEAF, Tree, TreeEnsemble
from shelfcast.operators import bundles

INPUTS = np.arange(50.0)[None]


def make_full_forest(depth):
    rng, tree = np.random.default_rng(0), Tree.leaf()
    for _ in range(depth):
        leaves = np.flatnonzero(tree.feature == LEAF)
        tree = tree.split(
            leaves, np.zeros(len(leaves), int), rng.integers(50, size=len(leaves))
        )
    return TreeEnsemble(
        1.0, [tree.with_values(rng.random(len(tree))) for _ in range(10)]
    )


def test_only_out_of_order_nodes_are_renumbered(monkeypatch):
    forest = make_full_forest(3)
    calls = []
    renumber = trees._renumber
    monkeypatch.setattr(
        trees, "_renumber", lambda *args: calls.append(1) or renumber(*args)
    )
    nodes = forest.to_nodes(["x"])
    for input_nodes, expected_calls in (
        (nodes, 0),
        (pa.array(nodes.to_pylist()[::-1], nodes.type), 10),
    ):
        assert np.array_equal(
            TreeEnsemble.from_nodes(input_nodes, ["x"], 1.0).predict(INPUTS),
            forest.predict(INPUTS),
        )
        assert len(calls) == expected_calls
