"""Fit multiple trials on multiple subsets of one table, sharing data scans between them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql.functions import col

from shelfcast.errors import SettingsError
from shelfcast.models.boosting import fit_boosted
from shelfcast.models.examples import Examples, summarize
from shelfcast.models.forecaster import Forecaster
from shelfcast.models.forest import fit_forests
from shelfcast.models.linear import LinearModel, fit_demand_odds, fit_ridge
from shelfcast.models.trees import TreeEnsemble
from shelfcast.session import run_in_parallel
from shelfcast.settings import Boosting, Forest, Settings, Trial

_TreeFitKey = tuple[Boosting | Forest, str]


def fit_trials(
    examples: Examples, trials: Sequence[Trial], settings: Settings
) -> dict[str, dict[str, Forecaster]]:
    """Fit every trial on every subset. The result is keyed by subset name, then by trial id.

    Trials that differ only in their threshold share both fitted stages.
    """
    pairs = [(trial, subset) for subset in examples.subsets for trial in trials]
    tree_fits = list(
        dict.fromkeys(
            _tree_fit_key(*pair) for pair in pairs if pair[0].forest or pair[0].boosting
        )
    )
    linear_jobs = {
        _linear_fit_key(*pair): job
        for pair in pairs
        if (job := _build_linear_job(examples, *pair))
    }
    tree_models, *linear_results = run_in_parallel(
        examples.rows.sparkSession,
        partial(_fit_trees, examples, tree_fits, settings.training.seed),
        *linear_jobs.values(),
    )
    linear_models = dict(zip(linear_jobs, linear_results))

    def build_model(trial: Trial, subset: str) -> Forecaster:
        if trial.family == "baseline":
            return last_week_baseline(examples.features, settings.horizon_days)
        if trial.family == "ridge":
            return Forecaster(
                examples.features, linear_models[_linear_fit_key(trial, subset)]
            )
        odds_model = linear_models.get(_linear_fit_key(trial, subset))
        return Forecaster(
            examples.features,
            tree_models[_tree_fit_key(trial, subset)],
            odds_model,
            trial.threshold,
        )

    return {
        subset: {trial.trial_id: build_model(trial, subset) for trial in trials}
        for subset in examples.subsets
    }


def last_week_baseline(features: Sequence[str], horizon_days: int) -> Forecaster:
    """Build a naive baseline that predicts the same sales as in the previous ``horizon_days``."""
    name = f"sales_rolling_sum_{horizon_days}"
    if name not in features:
        raise SettingsError(f"the baseline needs the feature {name}")
    return Forecaster(
        features, LinearModel.copying(features.index(name), len(features))
    )


def _positive_subset_name(subset: str) -> str:
    return f"{subset} with a positive target"


def _tree_fit_key(trial: Trial, subset: str) -> _TreeFitKey:
    return trial.forest or trial.boosting, (
        _positive_subset_name(subset) if trial.family == "two_stage" else subset
    )


def _linear_fit_key(trial: Trial, subset: str) -> tuple:
    return trial.family, trial.alpha, subset


def _build_linear_job(
    examples: Examples, trial: Trial, subset: str
) -> Callable[[], LinearModel] | None:
    solvers = {
        "ridge": partial(fit_ridge, alpha=trial.alpha),
        "two_stage": fit_demand_odds,
    }
    if trial.family not in solvers:
        return None
    subset_df = examples.rows.filter(examples.subsets[subset])
    return partial(solvers[trial.family], subset_df, examples.features, examples.label)


def _fit_trees(
    examples: Examples, fits: Sequence[_TreeFitKey], seed: int
) -> Mapping[_TreeFitKey, TreeEnsemble]:
    """Fit all forests as one batch and all boosted models as another, running both in parallel."""
    if not fits:
        return {}
    positive_subsets = {
        _positive_subset_name(name): subset & (col(examples.label) > 0)
        for name, subset in examples.subsets.items()
    }
    all_subsets = {**examples.subsets, **positive_subsets}
    examples = replace(examples, subsets={name: all_subsets[name] for _, name in fits})
    summaries = summarize(examples)

    def fit_family(
        params_type: type, fit_fn: Callable
    ) -> dict[_TreeFitKey, TreeEnsemble]:
        fit_keys = [fit for fit in fits if isinstance(fit[0], params_type)]
        dataset = replace(
            examples, subsets={name: all_subsets[name] for _, name in fit_keys}
        )
        return (
            fit_fn(
                dataset,
                {name: summaries[name] for name in dataset.subsets},
                fit_keys,
                seed,
            )
            if fit_keys
            else {}
        )

    jobs = partial(fit_family, Forest, fit_forests), partial(
        fit_family, Boosting, fit_boosted
    )
    forest_models, boosted_models = run_in_parallel(examples.rows.sparkSession, *jobs)
    return forest_models | boosted_models
