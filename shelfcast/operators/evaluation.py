"""Evaluate trials using their scored validation rows.

Scores are aggregated to one row per trial and fold before any join or ranking, so downstream
tables scale with the size of the experiment rather than the size of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    stddev_pop,
    struct,
    when,
)

from shelfcast.functions.logic import first_match, holds
from shelfcast.functions.metrics import (
    METRICS,
    SEGMENTS,
    round_for_ranking,
    demand_segment,
    error_metrics,
    improvement_pct,
)
from shelfcast.functions.numbers import is_finite_non_negative, is_close, is_finite
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.panel import ORIGIN, SKU, TARGET
from shelfcast.operators.ranking import exact_quantiles, top_rows

TRIAL = "trial_no"
FOLD = "fold"

# (absolute, relative) tolerances within which two predictions are considered equal.
TOLERANCES = {"serving": (1e-6, 0.0), "export": (1e-5, 0.0), "replay": (1e-5, 1e-5)}
METRIC_TOLERANCE = 1e-8


def is_valid_score() -> Column:
    """Return whether a scored row has a finite prediction and a finite, non-negative actual."""
    return is_finite_non_negative(col("actual")) & is_finite(col("prediction"))


def valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a valid actual and prediction, and clip negative predictions to zero."""
    return scores.filter(is_valid_score()).withColumn(
        "prediction", greatest("prediction", lit(0.0))
    )


def fold_metrics(scores: DataFrame) -> DataFrame:
    """Compute valid, invalid and clipped row counts, the origin range and error metrics per trial and fold."""
    is_valid = col("usable")
    clipped = scores.withColumn("usable", is_valid_score()).withColumns(
        {
            "forecast": when(is_valid, greatest("prediction", lit(0.0))),
            "actual": when(is_valid, col("actual")),
        }
    )
    return clipped.groupBy(TRIAL, FOLD).agg(
        count_if(is_valid).alias("row_count"),
        count_if(~is_valid).alias("bad_rows"),
        count_if(is_valid & (col("prediction") < 0)).alias("floored_rows"),
        F.min(when(is_valid, col(ORIGIN))).alias("first_origin"),
        F.max(when(is_valid, col(ORIGIN))).alias("last_origin"),
        *error_metrics(prediction="forecast"),
    )


def high_demand_cutoff(train: DataFrame) -> int | None:
    """Return the high-demand threshold: the 95th percentile of the training target, rounded down."""
    return (
        exact_quantiles(train, [], TARGET, {"p95": 0.95})
        .select(floor("p95"))
        .first()[0]
    )


def errors_by_segment(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute errors and bias per group and demand segment. Requires ``actual``, ``prediction`` and ``high_cutoff``."""
    segment = demand_segment(col("actual"), col("high_cutoff")).alias("segment")
    return df.groupBy(*group_cols, segment).agg(
        count("*").alias("row_count"),
        *error_metrics(),
        avg("actual").alias("mean_actual"),
        avg("prediction").alias("mean_prediction"),
        (avg("prediction") - avg("actual")).alias("bias"),
    )


def segment_metrics(scores: DataFrame, trials: DataFrame) -> DataFrame:
    """Compute errors and bias per listed trial, fold and demand segment, using each trial's own cutoff."""
    cutoffs = Lookup(trials.select(TRIAL, "high_cutoff"), [TRIAL])
    return errors_by_segment(cutoffs.join(valid_scores(scores)), [TRIAL, FOLD])


def _non_empty_folds(folds: DataFrame) -> DataFrame:
    return folds.filter(col("row_count") > 0)


def trial_summaries(folds: DataFrame) -> DataFrame:
    """Compute each fold metric's unweighted mean and population stddev per trial; null if any fold lacks the metric."""
    aggregates = [
        when(count(metric) == count("*"), agg_fn(metric)).alias(metric + suffix)
        for metric in METRICS
        for suffix, agg_fn in (("", avg), ("_std", stddev_pop))
    ]
    return (
        _non_empty_folds(folds)
        .groupBy(TRIAL)
        .agg(count("*").cast("int").alias("fold_count"), *aggregates)
    )


def leaderboard(folds: DataFrame, trials: DataFrame) -> DataFrame:
    """Rank trials within their experiment and add their improvement over the baseline and incumbent.

    ``family_rank`` ranks them within their model family, with ties broken by the lowest trial number.
    """
    summaries = results = trials.join(trial_summaries(folds), TRIAL)
    for reference in ("baseline", "incumbent"):
        reference_maes = summaries.select(
            col(TRIAL).alias(f"{reference}_no"), col("mae").alias(f"{reference}_mae")
        )
        improvement = improvement_pct(col("mae"), col(f"{reference}_mae"))
        results = results.join(reference_maes, f"{reference}_no", "left").withColumn(
            f"improvement_vs_{reference}_pct", improvement
        )
    sort_keys = (round_for_ranking("mae"), round_for_ranking("rmse"))
    experiment_window = Window.partitionBy("experiment")
    family_window = Window.partitionBy("experiment", "model_family")
    ranked = results.withColumns(
        {
            "rank_no": row_number().over(
                experiment_window.orderBy(*sort_keys, "trial_id", TRIAL)
            ),
            "family_rank": row_number().over(family_window.orderBy(*sort_keys, TRIAL)),
            "trial_count": count("*").over(family_window).cast("int"),
        }
    )
    best_challenger_rank = F.min(
        when(col(TRIAL) != col("baseline_no"), col("rank_no"))
    ).over(experiment_window)
    return ranked.withColumn(
        "is_candidate", holds(col("rank_no") == best_challenger_rank)
    )


def wins_over_baseline(folds: DataFrame, trials: DataFrame) -> DataFrame:
    """For each listed trial, count the folds shared with its baseline and strictly won, and find its worst fold."""
    fold_maes = _non_empty_folds(folds).select(TRIAL, FOLD, "mae")
    baseline_maes = fold_maes.toDF("baseline_no", FOLD, "baseline_mae")
    joined = fold_maes.join(trials.select(TRIAL, "baseline_no"), TRIAL).join(
        baseline_maes, ["baseline_no", FOLD], "left"
    )
    worst_fold = F.min(struct(-round_for_ranking("mae"), FOLD, "mae"))
    return joined.groupBy(TRIAL).agg(
        count("baseline_mae").cast("int").alias("folds_compared"),
        count_if(round_for_ranking("mae") < round_for_ranking("baseline_mae"))
        .cast("int")
        .alias("folds_won"),
        worst_fold[FOLD].alias("worst_fold"),
        worst_fold["mae"].alias("worst_fold_mae"),
    )


def segment_summaries(segments: DataFrame) -> DataFrame:
    """Compute each segment's MAE per trial, averaged over the folds that contain the segment."""
    segment_maes = {
        f"{name.split('_')[0]}_mae": when(col("segment") == name, col("mae"))
        for name in SEGMENTS
    }
    return segments.groupBy(TRIAL).agg(
        *(avg(mae).alias(name) for name, mae in segment_maes.items())
    )


def last_fold_errors(scores: DataFrame) -> DataFrame:
    """Return the valid rows of each trial's last fold, with their ``absolute_error``."""
    valid_rows = valid_scores(scores)
    last_folds = Lookup(
        valid_rows.select(TRIAL, FOLD)
        .distinct()
        .groupBy(TRIAL)
        .agg(F.max(FOLD).alias(FOLD)),
        [TRIAL, FOLD],
    )
    return last_folds.join(valid_rows).withColumn(
        "absolute_error", F.abs(col("prediction") - col("actual"))
    )


def worst_predictions(errors: DataFrame, limit: int = 10) -> DataFrame:
    """Return the rows with the largest ``absolute_error`` for each trial."""
    top_errors = top_rows(errors, [desc("absolute_error"), SKU, ORIGIN], limit, [TRIAL])
    return top_errors.select(
        TRIAL, "rank_no", FOLD, SKU, ORIGIN, "actual", "prediction", "absolute_error"
    )


def worst_skus(
    errors: DataFrame, group_cols: Sequence[str] = (TRIAL, FOLD), limit: int = 10
) -> DataFrame:
    """Return the SKUs with the largest total ``absolute_error`` for each group."""
    totals = errors.groupBy(*group_cols, SKU).agg(
        count("*").alias("row_count"),
        F.sum("absolute_error").alias("total_absolute_error"),
    )
    top_errors = top_rows(
        totals, [F.round("total_absolute_error", 6).desc(), SKU], limit, group_cols
    )
    return top_errors.select(group_cols[0], "rank_no", *totals.columns[1:])


def experiment_comparison(ranked_trials: DataFrame, trials: DataFrame) -> DataFrame:
    """Compare all experiments in a ``leaderboard``. For a single holdout, keep only each family's best trial.

    The final candidate comes from the highest-numbered experiment in ``trials``, so there is none until it has scores.
    """
    is_holdout = col("fold_count") == 1
    reported_trials = ranked_trials.filter(~is_holdout | (col("family_rank") == 1))
    latest_experiment = trials.agg(F.max("experiment")).scalar()
    decision = first_match(
        {
            "historical_record": col("experiment") < latest_experiment,
            "final_candidate": col("is_candidate"),
        },
        "reference_or_rejected",
    )
    return reported_trials.select(
        TRIAL,
        "experiment",
        "trial_id",
        "params_json",
        when(is_holdout, "single_holdout")
        .otherwise("expanding_folds")
        .alias("protocol"),
        "mae",
        when(~is_holdout, col("mae_std")).alias("mae_std"),
        "rmse",
        "wape",
        "improvement_vs_baseline_pct",
        decision.alias("decision"),
    )


def _pair_reruns_with_originals(df: DataFrame, trials: DataFrame) -> DataFrame:
    """Return the rows of each rerun and its original, keyed by the rerun's trial number and flagged by ``is_rerun``."""
    pair_entries = explode(
        create_map(lit(True), col(TRIAL), lit(False), col("rerun_of"))
    )
    rerun_mapping = trials.dropna(subset="rerun_of").select(
        col(TRIAL).alias("rerun_no"), pair_entries.alias("is_rerun", TRIAL)
    )
    return (
        Lookup(rerun_mapping, [TRIAL])
        .join(df)
        .drop(TRIAL)
        .withColumnRenamed("rerun_no", TRIAL)
    )


def _rerun_and_original_values(value: Column) -> list[Column]:
    """Return aggregate expressions that pivot ``value`` into ``rerun`` and ``original`` columns."""
    is_rerun = col("is_rerun")
    return [
        F.max(when(is_rerun, value)).alias("rerun"),
        F.max(when(~is_rerun, value)).alias("original"),
    ]


def prediction_parity(scores: DataFrame, trials: DataFrame) -> DataFrame:
    """Summarize row-level differences from the original trial's raw predictions, per rerun and fold.

    Grouping by the row key pairs both sides and deduplicates them in a single shuffle.
    """
    grouped = _pair_reruns_with_originals(scores, trials).groupBy(
        TRIAL, FOLD, SKU, ORIGIN
    )
    pairs = grouped.agg(
        bool_or("is_rerun").alias("in_rerun"),
        bool_or(~col("is_rerun")).alias("in_original"),
        *_rerun_and_original_values(col("prediction")),
    )
    rerun = col("rerun")
    original = col("original")
    is_paired = col("in_rerun") & col("in_original")
    exceeds_tolerance = {
        name: is_paired & ~is_close(rerun, original, *tolerance)
        for name, tolerance in TOLERANCES.items()
    }
    return pairs.groupBy(TRIAL, FOLD).agg(
        count_if(is_paired).alias("paired_rows"),
        count_if(~col("in_original")).alias("only_rerun"),
        count_if(~col("in_rerun")).alias("only_original"),
        *(
            count_if(condition).alias(f"beyond_{name}")
            for name, condition in exceeds_tolerance.items()
        ),
        F.max(
            when(is_finite(rerun) & is_finite(original), F.abs(rerun - original))
        ).alias("max_difference"),
    )


def reproducibility(
    folds: DataFrame, trials: DataFrame, relative_tolerance: float = 0.0
) -> DataFrame:
    """Check whether parameters, row count, origin range and metrics match the original's, per rerun and fold."""
    fold_stats = struct("row_count", "first_origin", "last_origin", *METRICS)
    pairs = (
        _pair_reruns_with_originals(folds, trials)
        .groupBy(TRIAL, FOLD)
        .agg(*_rerun_and_original_values(fold_stats))
    )
    originals = trials.select(
        col(TRIAL).alias("rerun_of"), col("params_json").alias("original_params")
    )
    joined = pairs.join(trials.select(TRIAL, "rerun_of", "params_json"), TRIAL).join(
        originals, "rerun_of", "left"
    )
    rerun = col("rerun")
    original = col("original")
    exact_matches = {
        name: rerun[name] == original[name]
        for name in ("row_count", "first_origin", "last_origin")
    }
    metric_matches = [
        is_close(rerun[name], original[name], METRIC_TOLERANCE, relative_tolerance)
        for name in METRICS
    ]
    checks = {
        "same_params": col("params_json") == col("original_params"),
        "same_rows": exact_matches["row_count"],
        "same_bounds": exact_matches["first_origin"] & exact_matches["last_origin"],
        "same_metrics": least(*metric_matches),
    }
    check_results = joined.select(
        TRIAL,
        FOLD,
        "rerun_of",
        rerun["mae"].alias("mae"),
        original["mae"].alias("original_mae"),
        *(holds(condition).alias(name) for name, condition in checks.items()),
    )
    return check_results.withColumn("reproduced", least(*checks))
