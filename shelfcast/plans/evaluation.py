"""Reports on stored backtests, and the quality and promotion gates a trial must pass to reach production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.errors import ModelError
from shelfcast.operators import evaluation, fingerprint, gates
from shelfcast.operators.checks import require_empty
from shelfcast.operators.evaluation import TRIAL
from shelfcast.plans.service import serving_gate
from shelfcast.session import run_in_parallel, materialize
from shelfcast.settings import DEFAULTS, Settings, to_document
from shelfcast.sources.folders import output_folder
from shelfcast.sources.tables import read_table

__all__ = [
    "fold_metrics",
    "segment_metrics",
    "trial_leaderboard",
    "fold_wins",
    "best_per_family",
    "worst_predictions",
    "worst_skus",
    "experiment_comparison",
    "prediction_parity",
    "backtest_reproducibility",
    "candidate_quality_gate",
    "promotion_review",
]


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "backtest_scores")


def _read_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "backtest_trials")


def _stored_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the fold metrics to avoid recomputing them in reports that read them multiple times."""
    return materialize(evaluation.fold_metrics(_read_scores(spark, data_dir)))


def _leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.leaderboard(
        _stored_fold_metrics(spark, data_dir), _read_trials(spark, data_dir)
    )


def _quality_gate(
    folds: DataFrame, trials_df: DataFrame, settings: Settings
) -> DataFrame:
    return gates.quality_gate(
        folds, trials_df, settings.training.fold_names, settings.gates
    )


def fold_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute forecast error metrics per stored trial and fold, with predictions floored at zero."""
    scores_df = _read_scores(spark, data_dir)
    if settings.strict:
        require_empty(
            scores_df.filter(~evaluation.is_valid_score()),
            "some scored rows are unusable",
        )
    return evaluation.fold_metrics(scores_df)


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error and bias of each stored trial by fold and demand segment."""
    return evaluation.segment_metrics(
        _read_scores(spark, data_dir), _read_trials(spark, data_dir)
    )


def trial_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trials per experiment by mean fold error, with standard deviations and gains over baseline and incumbent."""
    metric_cols = ("mae", "mae_std", "rmse", "rmse_std", "wape", "wape_std")
    rank_cols = (
        "improvement_vs_baseline_pct",
        "improvement_vs_incumbent_pct",
        "rank_no",
        "is_candidate",
    )
    return _leaderboard(spark, data_dir).select(
        TRIAL, "experiment", "trial_id", "fold_count", *metric_cols, *rank_cols
    )


def fold_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how consistently each trial beats its baseline: folds won, worst fold, and error per demand segment."""
    fold_metrics_df, segment_metrics_df = run_in_parallel(
        spark,
        lambda: _stored_fold_metrics(spark, data_dir),
        lambda: segment_metrics(spark, data_dir),
    )
    wins_df = evaluation.wins_over_baseline(
        fold_metrics_df, _read_trials(spark, data_dir)
    )
    return wins_df.join(evaluation.segment_summaries(segment_metrics_df), TRIAL)


def best_per_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best trial of each model family in each experiment."""
    best_trials_df = _leaderboard(spark, data_dir).filter(col("family_rank") == 1)
    return best_trials_df.select(
        "experiment", "model_family", "trial_count", TRIAL, "params_json", "mae", "rmse"
    )


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten largest errors in each trial's last fold, with SKU and forecast origin."""
    return evaluation.worst_predictions(
        evaluation.last_fold_errors(_read_scores(spark, data_dir))
    )


def worst_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten SKUs that contribute most to each trial's error in its last fold."""
    return evaluation.worst_skus(
        evaluation.last_fold_errors(_read_scores(spark, data_dir))
    )


def experiment_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a CSV and JSON report comparing each experiment with its baseline and identifying the final candidate."""
    report_df = evaluation.experiment_comparison(
        _leaderboard(spark, data_dir), _read_trials(spark, data_dir)
    ).orderBy(TRIAL)
    with output_folder(spark, output_dir).publish() as writer:
        return writer.write_report("experiment_comparison", report_df)


def prediction_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rerun with its original trial row by row, using the serving, export and replay tolerances."""
    return evaluation.prediction_parity(
        _read_scores(spark, data_dir), _read_trials(spark, data_dir)
    )


def backtest_reproducibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each rerun matches the settings, folds and fold metrics of its original trial."""
    return evaluation.reproducibility(
        evaluation.fold_metrics(_read_scores(spark, data_dir)),
        _read_trials(spark, data_dir),
    )


def candidate_quality_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    trial_no: int | None = None,
) -> DataFrame:
    """Check each trial against the quality gate for registration, recomputing its metrics from scored rows.

    Publishes the result with digests of the input tables and policy. If ``trial_no`` is given, raises
    ``ModelError`` after publishing unless that trial passed.
    """
    scores_df = _read_scores(spark, data_dir)
    trials_df = _read_trials(spark, data_dir)
    with output_folder(spark, output_dir).publish() as writer:
        quality_gate_df, digests = run_in_parallel(
            spark,
            lambda: writer.write_table(
                "quality_gate",
                _quality_gate(
                    _stored_fold_metrics(spark, data_dir), trials_df, settings
                ),
            ),
            lambda: fingerprint.digests(
                {"backtest_scores": scores_df, "backtest_trials": trials_df}
            ),
        )
        digests["policy"] = settings.digest("gates")
        writer.write_document(
            "evidence", {"policy": to_document(settings.gates), "digests": digests}
        )
    if trial_no is not None:
        result = quality_gate_df.filter(col(TRIAL) == trial_no).first()
        if not (result and result.passed):
            raise ModelError(
                f"trial {trial_no} does not pass the quality gate: {result}"
            )
    return quality_gate_df


def promotion_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Use backtests and benchmarks to decide which registered model versions may replace their champion.

    Publishes the decisions with the policy used. Nothing is deployed.
    """
    trials_df = _read_trials(spark, data_dir)
    registry_df = read_table(spark, data_dir, "model_bundles")

    def evaluate_backtests() -> tuple[DataFrame, DataFrame]:
        metrics_df = _stored_fold_metrics(spark, data_dir)
        return metrics_df.join(trials_df, TRIAL, "left_semi"), materialize(
            _quality_gate(metrics_df, trials_df, settings)
        )

    (fold_metrics_df, quality_gate_df), benchmarks_df = run_in_parallel(
        spark,
        evaluate_backtests,
        lambda: materialize(serving_gate(spark, data_dir, settings)),
    )
    decisions_df = gates.promotion_review(
        registry_df, fold_metrics_df, quality_gate_df, benchmarks_df, settings.gates
    )
    with output_folder(spark, output_dir).publish() as writer:
        writer.write_document(
            "policy", {**to_document(settings.gates), "run_time": settings.run_time}
        )
        return writer.write_table("decisions", decisions_df)
