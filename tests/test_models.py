import json
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from shelfcast.errors import DataQualityError, ModelError
from shelfcast.models import booster, boosting, forest, losses
from shelfcast.models.examples import Examples, summarize
from shelfcast.models.forecaster import Forecaster
from shelfcast.models.histograms import Bins, Tally, find_best_splits
from shelfcast.models.linear import LinearModel
from shelfcast.models.routing import BinnedRows
from shelfcast.models.training import fit_trials
from shelfcast.models.trees import LEAF, Tree, TreeEnsemble
from shelfcast.settings import DEFAULTS, Boosting, Forest, Trial
from shelfcast.sources.folders import Folder
from tests.support import collect_by_key, frame, write_tables

FEATURES = ["busy", "noise", "constant"]
FAST_BOOSTING_PARAMS = Boosting(
    trees=96, learning_rate=0.1, leaves=4, min_leaf_rows=400, feature_share=1.0
)
TRIALS = [
    Trial("median", "boosted", boosting=replace(FAST_BOOSTING_PARAMS, row_share=0.8)),
    Trial("counts", "boosted", boosting=replace(FAST_BOOSTING_PARAMS, loss="poisson")),
    Trial(
        "forest",
        "forest",
        forest=Forest(trees=10, max_depth=4, min_leaf_rows=200, feature_share=1.0),
    ),
    Trial("ridge", "ridge", alpha=100.0),
    Trial("gated", "two_stage", boosting=FAST_BOOSTING_PARAMS, threshold=0.5),
]


@pytest.fixture(scope="module")
def table():
    """Build training data with label median 0 and mean 30 for busy=0, and median 100 and mean 70 for busy=1."""
    rng, num_rows = np.random.default_rng(5), 6_000
    busy = np.arange(num_rows) % 2
    labels = 100.0 * (rng.random(num_rows) < np.where(busy, 0.7, 0.3))
    columns = {
        "busy": busy,
        "noise": rng.normal(size=num_rows),
        "constant": np.full(num_rows, 0.1),
    }
    return pa.table({"id": np.arange(num_rows), **columns, "label": labels})


@pytest.fixture(scope="module")
def rows(spark, table):
    return spark.createDataFrame(table)


def fit(rows, *trials):
    return fit_trials(
        Examples(rows, FEATURES, "label", ["id"], {"all": lit(True)}), trials, DEFAULTS
    )["all"]


@pytest.fixture(scope="module")
def models(rows):
    return fit(rows, *TRIALS)


def predictions(model, rows):
    return model.transform(rows).toArrow().sort_by("id")["prediction"].to_numpy()


@pytest.mark.parametrize(
    ("trial_id", "idle", "busy"),
    [
        ("median", 0, 100),
        ("gated", 0, 100),
        ("counts", 30, 70),
        ("forest", 30, 70),
        ("ridge", 30, 70),
    ],
)
def test_models_estimate_mean_or_median_according_to_loss(
    rows, models, trial_id, idle, busy
):
    predicted = predictions(models[trial_id], rows)
    assert (predicted[::2].mean(), predicted[1::2].mean()) == pytest.approx(
        (idle, busy), abs=2
    )


def test_ridge_matches_closed_form_solution(table, rows, models):
    inputs = np.column_stack([table[name] for name in FEATURES[:2]])
    labels = table["label"].to_numpy()
    inputs = (inputs - inputs.mean(axis=0)) / inputs.std(axis=0)
    weights = np.linalg.solve(inputs.T @ inputs + 100 * np.eye(2), inputs.T @ labels)

    assert models["ridge"].regressor.weights == pytest.approx([*weights, 0], rel=1e-9)
    assert predictions(models["ridge"], rows) == pytest.approx(
        inputs @ weights + labels.mean(), rel=1e-9
    )


def test_ensembles_respect_tree_count_and_leaf_constraints(table, models):
    columns = np.stack([table[name].to_numpy().astype(float) for name in FEATURES])
    for trial_id, num_trees, max_leaves, min_leaf_rows in (
        ("median", 96, 4, 400),
        ("forest", 10, 16, 200),
    ):
        assert len(models[trial_id].regressor.trees) == num_trees
        for tree in models[trial_id].regressor.trees:
            leaf_sizes = np.bincount(tree.leaves(columns), minlength=len(tree))[
                tree.feature == LEAF
            ]
            assert len(leaf_sizes) <= max_leaves and leaf_sizes.min() >= min_leaf_rows


def test_fit_is_invariant_to_partitioning_excluded_rows_and_cache_eviction(
    spark, rows, models, monkeypatch
):
    """Small batches, extra median refinement passes and checkpointing must produce identical models."""
    monkeypatch.setattr(boosting, "BATCH_ROWS", 2048)
    monkeypatch.setattr(losses, "LISTED_ROWS", 0)
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 6)
    run_round = boosting._run_round
    monkeypatch.setattr(
        boosting,
        "_run_round",
        lambda *args: spark.catalog.clearCache() or run_round(*args),
    )
    excluded_df = rows.withColumns(
        {"id": -1 - col("id"), "noise": lit(1e6), "label": lit(1e9)}
    )
    examples = Examples(
        rows.union(excluded_df).repartition(5),
        FEATURES,
        "label",
        ["id"],
        {"own": col("id") >= 0},
    )

    for trial_id, model in fit_trials(examples, [TRIALS[0], TRIALS[2]], DEFAULTS)[
        "own"
    ].items():
        assert np.array_equal(
            predictions(model, rows), predictions(models[trial_id], rows)
        )


def test_step_function_is_learned_regardless_of_feature_offset(rows):
    shifted_df = rows.withColumn("noise", expr("id div 2 % 40 + 1000 * busy"))
    step_df = shifted_df.withColumn("label", expr("noise % 1000 div 23 * 100"))
    examples = Examples(
        step_df,
        FEATURES,
        "label",
        ["id"],
        {"near": col("busy") == 0, "far": col("busy") == 1},
    )
    trials = [
        Trial(
            "median",
            "boosted",
            boosting=replace(FAST_BOOSTING_PARAMS, trees=10, trees_per_round=10),
        ),
        TRIALS[2],
    ]
    for subset, models in fit_trials(examples, trials, DEFAULTS).items():
        for model in models.values():
            scored_df = model.transform(step_df.filter(examples.subsets[subset]))
            assert (
                scored_df.agg(F.max(F.abs(col("prediction") - col("label")))).first()[0]
                < 1e-9
            )


def make_synthetic_data(num_rows, seed):
    """Return synthetic inputs, shaped (feature, row), and labels. This data was not used to tune any setting."""
    rng = np.random.default_rng(seed)
    x = rng.random((5, num_rows))
    signal = (
        10 * np.sin(np.pi * x[0] * x[1]) + 20 * (x[2] - 0.5) ** 2 + 10 * x[3] + 5 * x[4]
    )
    return x, signal * rng.lognormal(sigma=0.4, size=num_rows)


def make_examples(spark, columns, labels):
    feature_names = [f"x{index}" for index in range(len(columns))]
    table = pa.table(
        {
            "id": np.arange(len(labels)),
            **dict(zip(feature_names, columns)),
            "label": labels,
        }
    )
    return Examples(
        spark.createDataFrame(table), feature_names, "label", ["id"], {"all": lit(True)}
    )


def test_leaf_values_are_exact_medians_of_current_residuals(spark, monkeypatch):
    monkeypatch.setattr(boosting, "BATCH_ROWS", 2048)
    monkeypatch.setattr(boosting, "MERGE_FAN_IN", 3)
    monkeypatch.setattr(losses, "LISTED_ROWS", 4)
    columns, labels = make_synthetic_data(6001, 0)
    labels = np.where(
        columns[3] < 0.3,
        labels * 1e-9,
        np.where(columns[3] > 0.7, labels.round(), labels),
    )
    trial = Trial(
        "t",
        "boosted",
        boosting=Boosting(trees=3, learning_rate=0.5, leaves=12, trees_per_round=1),
    )
    model = fit_trials(make_examples(spark, columns, labels), [trial], DEFAULTS)["all"][
        "t"
    ].regressor

    assert model.base_score == np.median(labels)
    tree_scores = np.zeros(len(labels))
    for tree in model.trees:
        leaves, residuals = tree.leaves(columns), labels - (
            model.base_score + tree_scores
        )
        assert all(
            tree.value[leaf] == 0.5 * np.median(residuals[leaves == leaf])
            for leaf in set(leaves)
        )
        tree_scores += tree.predict(columns)


@pytest.mark.parametrize(("loss", "most_rows"), [("absolute", 0.65), ("poisson", 0.85)])
def test_histogram_subtraction_aggregates_fewer_rows_and_grows_identical_trees(
    spark, monkeypatch, loss, most_rows
):
    columns, labels = make_synthetic_data(8000, 3)
    summary = summarize(make_examples(spark, columns, labels))["all"]
    params = Boosting(loss, trees=96, row_share=0.8)
    draws = np.random.default_rng(0).integers(2**32, size=8000, dtype=np.uint32)
    row_counts = []
    original_listed = booster.listed
    monkeypatch.setattr(
        booster,
        "listed",
        lambda bitsets: row_counts.append(np.bitwise_count(bitsets).sum())
        or original_listed(bitsets),
    )

    def train_booster(subtract_siblings):
        monkeypatch.setattr(booster, "SUBTRACT_SIBLINGS", subtract_siblings)
        row_counts.clear()
        trainer = booster.Booster(params, summary, 42)
        rows = BinnedRows(np.stack(trainer.bins.encode(columns)))
        while not trainer.is_done:
            trainer.begin_round()
            for grow in (True, True, False):
                trainer.advance(
                    dict(
                        trainer.for_tasks().measure(
                            rows, labels, draws, np.zeros(8000), grow
                        )
                    )
                )
            trainer.end_round()
        return trainer.model().to_table(), sum(row_counts)

    (optimized_trees, optimized_rows), (baseline_trees, baseline_rows) = train_booster(
        True
    ), train_booster(False)
    assert (
        optimized_trees == baseline_trees
        and len(baseline_trees) == 96
        and optimized_rows < most_rows * baseline_rows
    )


def fit_reference_boosting(columns, labels, bin_edges, params):
    """Fit sequential leaf-wise boosting in NumPy, recomputing residuals and resampling features for each tree."""
    rng = np.random.default_rng(0)
    trees = []
    scores = np.full(len(labels), np.median(labels))
    binned = [
        np.searchsorted(edges, values) for edges, values in zip(bin_edges, columns)
    ]

    def find_best_split(rows, signs, features):
        candidates = [(0.0, 0, 0.0)]
        for feature in features:
            num_bins = len(bin_edges[feature]) + 1
            n, total = (
                np.bincount(binned[feature][rows], w, num_bins).cumsum()
                for w in (None, signs[rows])
            )
            valid_bins = np.flatnonzero(
                np.minimum(n, n[-1] - n) >= params.min_leaf_rows
            )
            gains = total[valid_bins] ** 2 / n[valid_bins] + (
                total[-1] - total[valid_bins]
            ) ** 2 / (n[-1] - n[valid_bins])
            if len(valid_bins):
                candidates.append(
                    (
                        gains.max() - total[-1] ** 2 / n[-1],
                        feature,
                        bin_edges[feature][valid_bins[gains.argmax()]],
                    )
                )
        return max(candidates)

    for _ in range(params.trees):
        num_features = round(params.feature_share * len(bin_edges))
        signs, features = (
            np.sign(labels - scores),
            rng.permutation(len(bin_edges))[:num_features],
        )
        tree = Tree.leaf()
        leaf_rows = {0: np.arange(len(labels))}
        best_splits = {0: find_best_split(leaf_rows[0], signs, features)}
        while (
            len(leaf_rows) < params.leaves
            and best_splits[node := max(best_splits, key=best_splits.get)][0] > 0
        ):
            (_, feature, threshold), rows = best_splits.pop(node), leaf_rows.pop(node)
            for child, mask in enumerate(
                (
                    columns[feature][rows] <= threshold,
                    columns[feature][rows] > threshold,
                ),
                len(tree),
            ):
                leaf_rows[child], best_splits[child] = rows[mask], find_best_split(
                    rows[mask], signs, features
                )
            tree = tree.split(np.array([node]), feature, threshold)
        for node, rows in leaf_rows.items():
            tree.value[node] = params.learning_rate * np.median((labels - scores)[rows])
        trees.append(tree)
        scores += tree.predict(columns)
    return TreeEnsemble(np.median(labels), trees)


def test_overlapping_rounds_mae_is_within_two_percent_of_sequential_boosting(spark):
    (columns, labels), (holdout_columns, holdout_labels) = make_synthetic_data(
        20_000, 1
    ), make_synthetic_data(20_000, 2)
    examples = make_examples(spark, columns, labels)
    params = Boosting()
    overlapping = fit_trials(
        examples, [Trial("t", "boosted", boosting=params)], DEFAULTS
    )["all"]["t"].regressor
    sequential = fit_reference_boosting(
        columns, labels, summarize(examples)["all"].bins(params.bins).cuts, params
    )
    overlapping_mae, sequential_mae = (
        np.abs(model.predict(holdout_columns) - holdout_labels).mean()
        for model in (overlapping, sequential)
    )
    assert (
        sequential_mae < 0.85 * np.abs(np.median(labels) - holdout_labels).mean()
        and overlapping_mae < 1.02 * sequential_mae
    )


def test_forest_recovers_step_function(rows):
    step_df = rows.withColumn("noise", col("id") % 23).withColumn(
        "label", expr("noise * noise + 50.0 * busy")
    )
    trial = Trial(
        "forest", "forest", forest=Forest(trees=5, min_leaf_rows=5, feature_share=1.0)
    )
    model = fit(step_df.filter("id < 5000"), trial)["forest"]
    holdout_df = model.transform(step_df.filter("id >= 5000"))
    assert (
        holdout_df.agg(F.max(F.abs(col("prediction") - col("label")))).first()[0] < 1e-9
    )


def test_forest_distinguishes_rare_top_sellers(spark):
    sales = expr("CASE WHEN id < 160 THEN 200.0D * (1 + id % 20) ELSE id % 40 END")
    sales_df = spark.range(200_000).withColumns(
        {"busy": sales, "noise": lit(0), "constant": lit(0), "label": sales}
    )
    trial = Trial(
        "forest",
        "forest",
        forest=Forest(trees=2, max_depth=8, min_leaf_rows=1, feature_share=1.0),
    )
    top_sellers_df = fit(sales_df, trial)["forest"].transform(
        sales_df.filter("id < 160")
    )
    assert (
        top_sellers_df.agg(F.max(F.abs(col("prediction") - col("label")))).first()[0]
        < 1e-6
    )


def test_aggregating_identically_binned_rows_preserves_row_count_and_label_sum(
    table, rows
):
    examples = Examples(rows, ["busy", "constant"], "label", ["id"], {"all": lit(True)})
    packs = forest._pack_examples(
        examples, "all", len(table), Bins([np.zeros(1), np.zeros(0)])
    ).collect()

    assert len(packs) == 2 * forest.PACKS
    for busy in (0, 1):
        bin_packs, labels = [pack for pack in packs if pack.features[0] == busy], table[
            "label"
        ].to_numpy()[busy::2]
        assert sum(pack.rows for pack in bin_packs) == len(labels)
        assert sum(pack.rows * pack.label for pack in bin_packs) == pytest.approx(
            labels.sum()
        )


def test_forest_min_leaf_rows_applies_to_unaggregated_row_count(rows):
    trials = (
        Trial(str(min_rows), "forest", forest=Forest(2, 3, min_rows, feature_share=1.0))
        for min_rows in (500, 3000, 3001)
    )
    models = fit(rows.withColumn("noise", lit(0)), *trials)
    node_counts = {
        name: [len(tree) for tree in model.regressor.trees]
        for name, model in models.items()
    }
    assert node_counts == {"500": [3, 3], "3000": [1, 1], "3001": [1, 1]}


def test_best_split_matches_brute_force_search():
    rng = np.random.default_rng(2)
    columns = np.stack(
        [rng.integers(0, 6, 300), rng.poisson(0.3, 300), rng.poisson(3, 300)]
    ).astype(float)
    labels = rng.normal(size=300) + 2 * (columns[1] > 0) * (np.arange(300) % 3 == 0)
    group_ids = np.arange(300) % 3
    bins = Bins([np.unique(values)[:-1] for values in columns])
    aggregator = Tally(np.stack(bins.encode(columns)), bins)
    histogram = aggregator.sums(group_ids, 2, labels, np.ones(300))
    splits = find_best_splits(histogram, bins, np.ones(3, bool), min_leaf_rows=10)

    def squared_error(node, feature, threshold):
        child_labels = [
            labels[(group_ids == node) & mask]
            for mask in (columns[feature] <= threshold, columns[feature] > threshold)
        ]
        return sum(
            len(values) * values.var() if len(values) >= 10 else np.inf
            for values in child_labels
        )

    assert splits.line.tolist() == [0, 1]
    for node, feature, last_left_bin in zip(
        splits.line, splits.feature, splits.last_left_bin
    ):
        candidates = [
            (feature_index, edge)
            for feature_index, edges in enumerate(bins.cuts)
            for edge in edges
        ]
        assert (feature, bins.cuts[feature][last_left_bin]) == min(
            candidates, key=lambda c: squared_error(node, *c)
        )


@pytest.mark.parametrize("splits", [0, 20, 300])
def test_routing_matches_recursive_traversal_for_small_and_large_trees(splits):
    rng, tree = np.random.default_rng(splits), Tree.leaf()
    for _ in range(splits):
        node = rng.choice(np.flatnonzero(tree.feature == LEAF), 1)
        tree = tree.split(node, rng.integers(3, size=1), rng.integers(9, size=1))
    tree = replace(tree, value=rng.random(len(tree)))
    columns = rng.choice([*range(10), np.nan], (3, 400))

    def traverse(row, node=0):
        if tree.feature[node] == LEAF:
            return tree.value[node]
        return traverse(
            row, tree.left[node] + (row[tree.feature[node]] > tree.threshold[node])
        )

    binned = np.nan_to_num(columns).astype(np.uint8)
    assert np.array_equal(BinnedRows(binned).leaves(tree), tree.leaves(columns))
    deserialized = TreeEnsemble.from_nodes(
        TreeEnsemble(0.0, [tree]).to_nodes(FEATURES), FEATURES, 0.0
    )
    assert (
        tree.predict(columns).tolist()
        == deserialized.predict(columns).tolist()
        == list(map(traverse, columns.T))
    )


@pytest.mark.parametrize("trial_id", [trial.trial_id for trial in TRIALS])
def test_save_load_round_trip_preserves_predictions(spark, rows, models, out, trial_id):
    models[trial_id].save(Folder(spark, str(out)))
    reloaded = Forecaster.load(Folder(spark, str(out)))
    assert np.array_equal(
        predictions(reloaded, rows), predictions(models[trial_id], rows)
    )


def test_save_rejects_overwrite_and_load_rejects_checksum_mismatch(spark, models, out):
    saved_dir = Folder(spark, f"{out}/saved")
    tampered_dir = Folder(spark, f"{out}/altered")
    models["ridge"].save(saved_dir)
    with pytest.raises(ModelError, match="never overwritten"):
        models["median"].save(saved_dir)

    tampered_dir.write_bytes("checksum.json", saved_dir.read_bytes("checksum.json"))
    tampered_dir.write_document(
        "model", saved_dir.read_document("model") | {"medians": {"busy": 1}}
    )
    with pytest.raises(ModelError, match="checksum"):
        Forecaster.load(tampered_dir)


def test_transform_clips_imputes_applies_threshold_and_validates_feature_order(spark):
    df = frame(
        spark, "x double, y double", [(-2.0, 9.0), (None, 9.0), (3.0, 0.0), (4.0, -0.1)]
    )
    model = Forecaster(
        ["x", "y"],
        LinearModel.copying(0, 2),
        LinearModel.copying(1, 2),
        threshold=0.5,
        medians={"x": 7.0},
    )

    assert collect_by_key(model.transform(df), "x", "prediction") == {
        -2: 0,
        None: 7,
        3: 3,
        4: 0,
    }
    for invalid_df in (df.select("y", "x"), df.drop("y")):
        with pytest.raises(ModelError):
            model.transform(invalid_df)


@pytest.mark.parametrize(
    ("column", "value"),
    [("label", 0.0), ("label", -1.0), ("noise", np.nan), ("busy", None)],
)
def test_invalid_training_rows_are_rejected(rows, column, value):
    trial = TRIALS[-1] if value == 0 else TRIALS[0]
    with pytest.raises(DataQualityError):
        fit(rows.withColumn(column, lit(value).cast("double")), trial)
