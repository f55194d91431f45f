"""Data preparation pipeline: transform raw invoice lines into the persisted splits used for model training."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, explode, lit

from shelfcast.errors import DataQualityError, StaleInputError
from shelfcast.operators import cleaning, features, fingerprint, panel, splits
from shelfcast.operators.panel import DAY, ORIGIN, SKU, TARGET, UNITS
from shelfcast.operators.splits import SPLIT, SPLIT_NAMES
from shelfcast.plans import validation
from shelfcast.session import run_in_parallel, materialize
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.folders import Folder, output_folder
from shelfcast.sources.split_store import SplitStore
from shelfcast.sources.tables import read_table, small_table

__all__ = [
    "clean_invoice_lines",
    "dense_daily_panel",
    "preparation_summary",
    "prepare_demand_panel",
    "build_feature_splits",
    "data_preparation_run",
    "fold_manifest",
    "capped_training_sample",
]

DAILY_PANEL = f"{SKU} string, {DAY} date, {UNITS} bigint"
LABELLED_PANEL = f"{SKU} string, {ORIGIN} date, {UNITS} bigint, {TARGET} bigint"


def cleaned_lines(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Read and normalise the invoice lines, recording each line's classification in the ``fate`` column."""
    return cleaning.clean_lines(
        read_table(spark, data_dir, "invoice_lines"), settings.non_product_codes
    )


def stored_daily_sales(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Materialize daily sales for jobs that read them repeatedly, and repartition by SKU for densification."""
    daily_df = materialize(
        panel.daily_sales(cleaned_lines(spark, data_dir, settings)).drop("line_count")
    )
    return daily_df.repartition(panel.estimate_panel_partitions(daily_df), SKU)


def dense_panel(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Build the zero-filled daily panel lazily. Only the partition count estimate is computed eagerly."""
    cleaned_df = cleaned_lines(spark, data_dir, settings)
    num_partitions = panel.estimate_panel_partitions(
        cleaning.sales(cleaned_df).withColumn(DAY, col("invoice_datetime").cast("date"))
    )
    daily_df = panel.daily_sales(cleaned_df)
    return panel.densify(
        daily_df.repartition(num_partitions, SKU), panel.last_sale_date(daily_df)
    )


def split_rows(dense_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute the features, target and split name for every usable forecast origin in a dense panel."""
    features_df = features.training_rows(
        dense_df, settings.features, settings.horizon_days
    )
    return splits.with_split(features_df, settings.splits, settings.horizon_days)


def pretest_rows(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Return the train and validation rows as a lazy plan, which rescans the raw lines after sizing the panel."""
    return split_rows(dense_panel(spark, data_dir, settings), settings).filter(
        col(SPLIT) != "test"
    )


def clean_invoice_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Normalise every invoice line and tag it as a sale or with the reason it is excluded.

    Publishes the invalid lines as ``quarantine``, along with invalid value counts per column.
    """
    cleaned_df = cleaned_lines(spark, data_dir, settings)
    with output_folder(spark, output_dir).publish() as snapshot:
        _quarantine_invalid_lines(snapshot, cleaned_df, settings)
    return cleaned_df.select(*cleaning.REQUIRED_COLUMNS, "fate")


def _quarantine_invalid_lines(
    snapshot: Folder, cleaned_df: DataFrame, settings: Settings
) -> None:
    quarantine_df = snapshot.write_table(
        "quarantine", cleaning.invalid_lines(cleaned_df)
    )
    invalid_counts = cleaning.invalid_value_counts(quarantine_df).first().asDict()
    snapshot.write_document("invalid_values", invalid_counts)
    if settings.strict and any(invalid_counts.values()):
        raise DataQualityError(
            f"invoice lines have invalid values {invalid_counts}; see {snapshot.path}"
        )


def dense_daily_panel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return zero-filled daily units for each SKU, from its first sale to the end of the data."""
    return dense_panel(spark, data_dir, settings).select(SKU, DAY, UNITS)


def preparation_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report raw line counts by classification, plus the size and date range of the resulting panels."""
    totals_df = materialize(panel.line_totals(cleaned_lines(spark, data_dir, settings)))
    return panel.preparation_summary(totals_df, settings.horizon_days)


def prepare_demand_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    export_csv: bool = False,
) -> DataFrame:
    """Build the dense daily panel and label each origin with the demand over its forecast horizon.

    Publishes ``daily_panel`` and ``labelled_panel`` sorted by SKU and date (optionally also as gzip
    CSV), along with the quarantine table and the preparation summary. Returns the labelled panel.
    """
    with output_folder(spark, output_dir).publish() as snapshot:
        _write_panels(
            snapshot, cleaned_lines(spark, data_dir, settings), settings, export_csv
        )
    return snapshot.read_table("labelled_panel", LABELLED_PANEL)


def _write_panels(
    snapshot: Folder,
    cleaned_df: DataFrame,
    settings: Settings,
    export_csv: bool = False,
) -> None:
    totals_df, _ = run_in_parallel(
        snapshot.spark,
        lambda: materialize(panel.line_totals(cleaned_df)),
        lambda: _quarantine_invalid_lines(snapshot, cleaned_df, settings),
    )
    summary = (
        panel.preparation_summary(totals_df, settings.horizon_days).first().asDict()
    )
    if not summary["sale_rows"]:
        raise DataQualityError("no sale remains after cleaning")
    if not summary["labelled_rows"]:
        raise DataQualityError(
            f"the sales span less than the horizon of {settings.horizon_days} days"
        )
    snapshot.write_document("preparation_summary", summary)
    write_dense_panels(
        snapshot,
        cleaning.sales(totals_df),
        summary["last_sale_date"],
        settings,
        export_csv,
    )


def write_dense_panels(
    snapshot: Folder,
    daily_df: DataFrame,
    end_date: date,
    settings: Settings,
    export_csv: bool = False,
) -> None:
    """Build ``daily_panel`` and ``labelled_panel`` from daily sales and write them sorted by SKU and date."""
    # Range-partition by SKU while the table is still sparse, so the files are ordered without shuffling dense rows.
    dense_df = panel.densify(
        daily_df.repartitionByRange(panel.estimate_panel_partitions(daily_df), SKU),
        lit(end_date),
    )
    panels = {
        "daily_panel": dense_df.select(SKU, DAY, UNITS).sortWithinPartitions(SKU, DAY),
        "labelled_panel": panel.with_labels(
            dense_df, settings.horizon_days
        ).sortWithinPartitions(SKU, ORIGIN),
    }

    def write_panel(name: str) -> None:
        snapshot.write_table(name, panels[name])
        if export_csv:
            snapshot.write_csv(name, panels[name], gzip=True)

    run_in_parallel(
        snapshot.spark,
        lambda: write_panel("daily_panel"),
        lambda: write_panel("labelled_panel"),
    )


def write_validated_splits(
    snapshot: Folder,
    labelled_df: DataFrame,
    validation_snapshot: Folder,
    settings: Settings,
    input_digests: dict[str, str],
) -> SplitStore:
    """Build and write the splits from a labelled panel, which must match the one that passed validation."""
    digests = validation.require_validated(validation_snapshot, labelled_df, settings)
    panel_counts = Observation()
    features_df = features.training_rows_from_labels(
        labelled_df, settings.features, panel_counts
    )
    features_df = splits.with_split(features_df, settings.splits, settings.horizon_days)
    return SplitStore.write(
        snapshot,
        features_df,
        settings.features.names,
        {**input_digests, **digests},
        panel_counts,
    )


def get_or_create_panels(
    spark: SparkSession, data_dir: str, output: Folder, settings: Settings
) -> Folder:
    """Return the panels snapshot matching the current invoice lines and settings, building it if none exists."""
    lines_df = read_table(spark, data_dir, "invoice_lines")
    input_digests = fingerprint.digests({"invoice_lines": lines_df})
    input_digests["settings"] = settings.digest(
        "strict", *validation.PREPARATION_SECTIONS
    )
    cleaned_df = cleaning.clean_lines(lines_df, settings.non_product_codes)
    return (output / "panels").resume(
        input_digests, lambda snapshot: _write_panels(snapshot, cleaned_df, settings)
    )


def run_preparation(
    spark: SparkSession, data_dir: str, output: Folder, settings: Settings
) -> SplitStore:
    """Run the panel, validation and split stages in order, skipping any stage whose inputs are unchanged."""
    panels_snapshot = get_or_create_panels(spark, data_dir, output, settings)
    input_digests = panels_snapshot.read_document("inputs")
    daily_df = panels_snapshot.read_table("daily_panel", DAILY_PANEL)
    labelled_df = panels_snapshot.read_table("labelled_panel", LABELLED_PANEL)
    validation_snapshot = (output / "validation").resume(
        input_digests,
        lambda snapshot: validation.write_validation(
            snapshot, daily_df, labelled_df, settings, even_series=True
        ),
    )
    splits_snapshot = (output / "splits").resume(
        input_digests,
        lambda snapshot: write_validated_splits(
            snapshot, labelled_df, validation_snapshot, settings, input_digests
        ),
    )
    return SplitStore(splits_snapshot)


def build_feature_splits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build backward-looking features from validated labels, and write purged train, validation and test splits."""
    store = run_preparation(spark, data_dir, output_folder(spark, output_dir), settings)
    return store.rows(*SPLIT_NAMES).select(SKU, ORIGIN, SPLIT, *store.features, TARGET)


def data_preparation_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run preparation, validation and feature engineering as one resumable job, and return per-split statistics."""
    store = run_preparation(spark, data_dir, output_folder(spark, output_dir), settings)
    store.load(*SPLIT_NAMES)
    panel_counts = {
        name: store.manifest[name]
        for name in ("labelled_rows", "warmup_rows", "boundary_rows")
    }
    rows = [{SPLIT: name, **store.size(name), **panel_counts} for name in SPLIT_NAMES]
    for row in rows:
        row.update(
            {
                bound: date.fromisoformat(row[bound])
                for bound in ("first_origin", "last_origin")
            }
        )
    schema = f"""{SPLIT} string, row_count bigint, sku_count bigint, first_origin date, last_origin date,
        labelled_rows bigint, warmup_rows bigint, boundary_rows bigint"""
    return small_table(spark, rows, schema)


def get_or_create_splits(
    spark: SparkSession, data_dir: str, settings: Settings, prepared_dir: str | None
) -> SplitStore:
    """Load the splits ``data_preparation_run`` wrote to ``prepared_dir`` if given, or build them from raw lines."""
    settings_digest = settings.digest(*validation.PREPARATION_SECTIONS)
    if prepared_dir:
        store = SplitStore(
            (output_folder(spark, prepared_dir) / "splits").require_latest()
        )
        if store.manifest["digests"]["settings"] != settings_digest:
            raise StaleInputError(
                f"the splits in {prepared_dir} were built with other settings"
            )
        return store
    daily_df, digests = run_in_parallel(
        spark,
        lambda: stored_daily_sales(spark, data_dir, settings),
        lambda: fingerprint.digests(
            {"invoice_lines": read_table(spark, data_dir, "invoice_lines")}
        ),
    )
    with output_folder(spark, None).publish() as snapshot:
        splits_df = split_rows(panel.densify(daily_df), settings)
        return SplitStore.write(
            snapshot,
            splits_df,
            settings.features.names,
            {**digests, "settings": settings_digest},
        )


def validated_fold_manifest(pretest_df: DataFrame, settings: Settings) -> DataFrame:
    """Build the fold manifest from pre-test rows, raising if any fold has an empty training or validation set."""
    manifest_df = splits.fold_manifest(
        pretest_df, settings.training.folds, settings.horizon_days
    )
    folds = [row.asDict() for row in manifest_df.collect()]
    valid_folds = {
        fold["fold"] for fold in folds if fold["train_rows"] and fold["validation_rows"]
    }
    empty_folds = [
        fold.name for fold in settings.training.folds if fold.name not in valid_folds
    ]
    if empty_folds:
        raise DataQualityError(
            f"the folds {empty_folds} have no training or no validation rows"
        )
    return small_table(pretest_df.sparkSession, folds, manifest_df.schema)


def fold_manifest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the training and validation row counts and origin ranges of each expanding-window backtest fold."""
    return validated_fold_manifest(pretest_rows(spark, data_dir, settings), settings)


def capped_training_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Draw deterministic uniform samples of each fold's training rows, at the quick-fit and smoke-test sizes."""
    training = settings.training
    row_caps = sorted({training.sample_rows, training.smoke_sample_rows})
    pretest_df = materialize(
        pretest_rows(spark, data_dir, settings).select(SKU, ORIGIN, TARGET)
    )
    train_df = splits.fold_train_rows(pretest_df, training.folds, settings.horizon_days)
    ranked_df = splits.sample_per_group(
        train_df, ["fold"], [SKU, ORIGIN], max(row_caps), training.seed
    )
    sampled_df = ranked_df.withColumn("row_cap", explode(lit(row_caps))).filter(
        col("draw_rank") <= col("row_cap")
    )
    return sampled_df.select("fold", "row_cap", SKU, ORIGIN, TARGET)
