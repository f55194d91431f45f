"""Single-model jobs that fit on the train split, save the model and score the validation split.

Jobs read the splits that ``data_preparation_run`` stored in ``prepared_dir``. If ``prepared_dir``
is not set, they build the splits from the raw invoice lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    map_from_arrays,
)

from shelfcast.errors import DataQualityError, SettingsError
from shelfcast.functions.metrics import (
    LOW_DEMAND_UNITS,
    METRICS,
    SEGMENTS,
    error_metrics,
)
from shelfcast.models.examples import Examples
from shelfcast.models.forecaster import Forecaster
from shelfcast.models.training import fit_trials, last_week_baseline
from shelfcast.operators import evaluation, imputation, splits
from shelfcast.operators.evaluation import FOLD
from shelfcast.operators.imputation import LAGGED_FEATURES
from shelfcast.operators.panel import DAY, ORIGIN, SKU, TARGET
from shelfcast.operators.splits import SPLIT
from shelfcast.plans.preparation import get_or_create_splits, pretest_rows
from shelfcast.session import materialize
from shelfcast.settings import DEFAULTS, Settings, Trial, to_document
from shelfcast.sources.folders import output_folder
from shelfcast.sources.split_store import SplitStore
from shelfcast.sources.tables import read_table

__all__ = [
    "baseline_backtest",
    "baseline_segment_errors",
    "ridge_forecast",
    "forest_forecast",
    "l1_boosted_forecast",
    "poisson_boosted_forecast",
    "two_stage_forecast",
    "lagged_rolling_mean",
    "median_imputation",
    "imputed_forest_bundle",
]

_CALENDAR_RANGES = {
    "day_of_week": (0.0, 6.0),
    "month": (1.0, 12.0),
    "is_weekend": (0.0, 1.0),
}


def _baseline_scores(pretest_df: DataFrame, settings: Settings) -> DataFrame:
    baseline = last_week_baseline(settings.features.names, settings.horizon_days)
    return baseline.transform(pretest_df).select(
        SPLIT, ORIGIN, TARGET, col(TARGET).alias("actual"), "prediction"
    )


def baseline_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute per-fold error metrics for the naive last-week baseline, which every model must outperform."""
    scores = _baseline_scores(pretest_rows(spark, data_dir, settings), settings)
    scores_by_fold = splits.fold_validation_rows(
        scores, settings.training.folds
    ).groupBy(FOLD)
    return scores_by_fold.agg(count("*").alias("row_count"), *error_metrics())


def baseline_segment_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute last-week baseline errors by fold and demand segment, deriving segments from the training target."""
    scores = materialize(
        _baseline_scores(pretest_rows(spark, data_dir, settings), settings)
    )
    cutoff = evaluation.high_demand_cutoff(scores.filter(col(SPLIT) == "train"))
    validation_scores = splits.fold_validation_rows(scores, settings.training.folds)
    segment_errors = evaluation.errors_by_segment(
        validation_scores.withColumn("high_cutoff", lit(cutoff).cast("long")),
        [FOLD, "high_cutoff"],
    )
    if settings.strict and (cutoff or 0) <= LOW_DEMAND_UNITS:
        raise DataQualityError(
            f"high demand would begin above {cutoff} units, which leaves no medium segment"
        )
    if settings.strict and segment_errors.count() < len(SEGMENTS) * len(
        settings.training.folds
    ):
        raise DataQualityError("a demand segment is empty in some fold")
    return segment_errors.select(
        FOLD, "segment", "high_cutoff", "row_count", *METRICS, "bias"
    )


def fit_forecasters(
    df: DataFrame, features: Sequence[str], trials: Sequence[Trial], settings: Settings
) -> list[Forecaster]:
    """Fit one model per trial on all rows of ``df``."""
    examples = Examples(df, features, TARGET, [SKU, ORIGIN], {"the model": lit(True)})
    return list(fit_trials(examples, trials, settings)["the model"].values())


def _fit_and_save(
    store: SplitStore,
    trials: Sequence[Trial],
    output_dir: str | None,
    settings: Settings,
) -> tuple[list[Forecaster], DataFrame]:
    """Fit each trial on the train split and publish it by trial ID. Return the models and the validation split."""
    models = fit_forecasters(store.load("train"), store.features, trials, settings)
    with output_folder(store.edition.spark, output_dir).publish() as version_dir:
        for trial, model in zip(trials, models):
            model.save(
                version_dir / trial.trial_id,
                **store.provenance("train"),
                trial=to_document(trial),
            )
    return models, store.load("validation")


def filter_by_family(trials: Sequence[Trial], family: str) -> list[Trial]:
    matching_trials = [trial for trial in trials if trial.family == family]
    if not matching_trials:
        raise SettingsError(f"the settings list no {family} trial")
    return matching_trials


def _actual_columns() -> list[Column]:
    return [col(SKU), col(ORIGIN), col(TARGET).alias("actual")]


def _forecast(
    store: SplitStore, trial: Trial, output_dir: str | None, settings: Settings
) -> DataFrame:
    (model,), val_df = _fit_and_save(store, [trial], output_dir, settings)
    return model.transform(val_df).select(*_actual_columns(), "prediction")


def ridge_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Forecast with ridge regression on standardised features for each regularisation strength."""
    trials = filter_by_family(settings.training.holdout_trials, "ridge")
    models, val_df = _fit_and_save(
        get_or_create_splits(spark, data_dir, settings, prepared_dir),
        trials,
        output_dir,
        settings,
    )
    alphas = [
        int(trial.alpha) if trial.alpha == int(trial.alpha) else trial.alpha
        for trial in trials
    ]
    forecasts = map_from_arrays(
        lit(alphas), array(*(model.prediction(val_df) for model in models))
    )
    scored = val_df.select("*", explode(forecasts).alias("alpha", "prediction"))
    return scored.select("alpha", *_actual_columns(), "prediction")


def forest_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Forecast with a random forest, which estimates mean demand."""
    trial = filter_by_family(settings.training.holdout_trials, "forest")[0]
    return _forecast(
        get_or_create_splits(spark, data_dir, settings, prepared_dir),
        trial,
        output_dir,
        settings,
    )


def l1_boosted_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Forecast with the main model: L1 boosted trees, which estimate median demand and so predict 0 for inactive SKUs."""
    store = get_or_create_splits(spark, data_dir, settings, prepared_dir)
    return _forecast(store, settings.training.main_model, output_dir, settings)


def poisson_boosted_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Forecast mean demand using boosted trees with a Poisson loss. Predictions are strictly positive."""
    store = get_or_create_splits(spark, data_dir, settings, prepared_dir)
    return _forecast(store, settings.training.poisson_model, output_dir, settings)


def two_stage_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Forecast intermittent demand at each threshold with a two-stage model: sale probability, then quantity."""
    trials = filter_by_family(settings.training.backtest_trials, "two_stage")
    models, val_df = _fit_and_save(
        get_or_create_splits(spark, data_dir, settings, prepared_dir),
        trials,
        output_dir,
        settings,
    )
    stages = {
        "probability": models[0].probability(val_df),
        "positive_units": models[0].units(val_df),
    }
    threshold_pcts = lit([round(100 * trial.threshold) for trial in trials])
    predictions = array(
        *(model.gated(col("probability"), col("positive_units")) for model in models)
    )
    forecasts = explode(map_from_arrays(threshold_pcts, predictions)).alias(
        "threshold_pct", "prediction"
    )
    return (
        val_df.withColumns(stages)
        .select("*", forecasts)
        .select("threshold_pct", *_actual_columns(), *stages, "prediction")
    )


def lagged_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lag features and a trailing 7-day mean. Features that depend on a missing day are null."""
    return imputation.lagged_features(read_table(spark, data_dir, "sku_history"))


def median_imputation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Impute missing lag features with medians from the training period only, and publish the medians for scoring."""
    is_training = (col(DAY) <= settings.training.imputed_train_end).alias("is_training")
    features_df = materialize(
        lagged_rolling_mean(spark, data_dir).select(
            SKU, DAY, is_training, *LAGGED_FEATURES
        )
    )
    medians = imputation.fit_medians(features_df.filter("is_training"), LAGGED_FEATURES)
    with output_folder(spark, output_dir).publish() as version_dir:
        version_dir.write_document("medians", medians)
    return imputation.impute(features_df, medians)


def fit_imputed_forest(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[Forecaster, DataFrame]:
    """Fit a random forest that imputes missing lags with training medians. Return the model and the holdout set."""
    features = [*LAGGED_FEATURES, "day_of_week"]
    train_end = settings.training.imputed_train_end
    labels = read_table(spark, data_dir, "history_targets")
    examples = materialize(
        imputation.labelled_examples(lagged_rolling_mean(spark, data_dir), labels)
    )
    train_df = examples.filter(col(ORIGIN) <= train_end)
    holdout_df = examples.filter(
        col(ORIGIN) > train_end + timedelta(days=settings.horizon_days)
    )
    # Trees cannot split on a feature that is all null in training, so any constant works as its fill value.
    medians = {
        name: median or 0.0
        for name, median in imputation.fit_medians(train_df, LAGGED_FEATURES).items()
    }
    trial = Trial("imputed_forest", "forest", forest=settings.training.imputed_forest)
    (model,) = fit_forecasters(
        imputation.impute(train_df, medians), features, [trial], settings
    )
    feature_specs = {name: {"min_value": 0.0} for name in LAGGED_FEATURES}
    feature_specs["day_of_week"] = integer_feature_spec("day_of_week")
    return replace(model, medians=medians, limits=feature_specs), holdout_df


def integer_feature_spec(feature: str) -> dict:
    """Return the input constraints for a panel feature: a non-negative count or a bounded calendar field."""
    min_value, max_value = _CALENDAR_RANGES.get(feature, (0.0, None))
    return {"value_type": "integer", "min_value": min_value, "max_value": max_value}


def imputed_forest_bundle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a random forest, export it with its imputation medians, and score the holdout with the reloaded model."""
    model, holdout_df = fit_imputed_forest(spark, data_dir, settings)
    with output_folder(spark, output_dir).publish() as version_dir:
        model.save(
            version_dir / "bundle", forest=to_document(settings.training.imputed_forest)
        )
        scored = Forecaster.load(version_dir / "bundle").transform(holdout_df)
        is_imputed = greatest(*map(isnull, LAGGED_FEATURES)).alias("imputed")
        forecasts = version_dir.write_table(
            "holdout", scored.select(*_actual_columns(), is_imputed, "prediction")
        )
        version_dir.write_document(
            "holdout_metrics", forecasts.agg(*error_metrics()).first().asDict()
        )
    return forecasts
