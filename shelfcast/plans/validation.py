"""Validate input tables and ensure that downstream stages use exactly the data that was validated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.errors import DataQualityError, StaleInputError
from shelfcast.operators import fingerprint, history
from shelfcast.operators.panel import DAY, ORIGIN, TARGET, UNITS
from shelfcast.session import run_in_parallel
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.folders import Folder, output_folder
from shelfcast.sources.tables import read_table, small_table

__all__ = [
    "history_row_faults",
    "history_gaps",
    "target_audit",
    "validate_demand_tables",
    "dataset_fingerprint",
]

FINGERPRINTED_TABLES = (
    "invoice_lines",
    "sku_history",
    "history_targets",
    "prediction_log",
    "delayed_labels",
)
PREPARATION_SECTIONS = ("horizon_days", "non_product_codes", "features", "splits")


def history_row_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record and violated rule in the input history and label tables."""
    table_columns = {
        "sku_history": (DAY, [UNITS]),
        "history_targets": (ORIGIN, [UNITS, TARGET]),
    }

    def find_violations(table_name: str) -> DataFrame:
        violations = history.row_faults(
            read_table(spark, data_dir, table_name), *table_columns[table_name]
        )
        return violations.select(lit(table_name).alias("table_name"), "*")

    history_violations, label_violations = run_in_parallel(
        spark,
        lambda: find_violations("sku_history"),
        lambda: find_violations("history_targets"),
    )
    return history_violations.unionByName(label_violations)


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing date ranges in each SKU's history, including series that end early."""
    return history.gaps(
        history.history_days(read_table(spark, data_dir, "sku_history"))
    )


def target_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute labels from the input history and return all mismatches with the input labels."""
    daily_history = history.history_days(read_table(spark, data_dir, "sku_history"))
    labels = read_table(spark, data_dir, "history_targets")
    return history.audit_labels(daily_history, labels, settings.horizon_days).drop(
        "label_rows"
    )


def validate_demand_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run all data quality checks on the input history and labels, and count violations per check.

    Publishes ``validation.json`` regardless of the outcome, then raises in strict mode if any check failed.
    """
    daily_history, labels = (
        read_table(spark, data_dir, name) for name in ("sku_history", "history_targets")
    )
    with output_folder(spark, output_dir).publish() as version_folder:
        checks = write_validation(version_folder, daily_history, labels, settings)
    if settings.strict:
        require_passed(version_folder)
    return checks


def write_validation(
    version_folder: Folder,
    daily_history: DataFrame,
    labels: DataFrame,
    settings: Settings,
    even_series: bool = False,
) -> DataFrame:
    """Validate the history and labels, and write a report with digests of both tables and the settings.

    For ``even_series`` see ``history.validation_checks``.
    """

    def run_checks() -> list[dict]:
        checks = history.validation_checks(
            daily_history, labels, settings.horizon_days, even_series
        )
        return [row.asDict() for row in checks.collect()]

    checks, digests, history_totals, label_totals = run_in_parallel(
        version_folder.spark,
        run_checks,
        lambda: fingerprint.digests(
            {"sku_history": daily_history, "history_targets": labels}
        ),
        lambda: history.table_totals(daily_history, DAY).first().asDict(),
        lambda: history.table_totals(labels, ORIGIN).first().asDict(),
    )
    report = {
        "passed": all(check["passed"] for check in checks),
        "checks": checks,
        "totals": {"sku_history": history_totals, "history_targets": label_totals},
        "digests": {**digests, "settings": settings.digest(*PREPARATION_SECTIONS)},
    }
    version_folder.write_document("validation", report)
    return small_table(
        version_folder.spark,
        checks,
        "table_name string, check_name string, violations bigint, passed boolean",
    )


def require_passed(validation: Folder) -> dict:
    """Return the stored validation report, or raise ``DataQualityError`` if any check failed."""
    report = validation.read_document("validation")
    failed = [
        f"{check['table_name']}.{check['check_name']}"
        for check in report["checks"]
        if not check["passed"]
    ]
    if failed:
        raise DataQualityError(f"validation failed: {', '.join(failed)}")
    return report


def require_validated(
    validation: Folder, labels: DataFrame, settings: Settings
) -> dict[str, str]:
    """Return the recorded digests, or raise if validation failed or the labels or settings have since changed."""
    digests = require_passed(validation)["digests"]
    if digests["settings"] != settings.digest(*PREPARATION_SECTIONS):
        raise StaleInputError("the settings changed after the labels were validated")
    fingerprint.require_unchanged({"history_targets": labels}, digests)
    return digests


def dataset_fingerprint(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recorded_dir: str | None = None,
) -> DataFrame:
    """Hash the contents of each main input table and publish the digests as ``fingerprints.json``.

    If ``recorded_dir`` points to a previous run's output, raises instead when any table has changed since that run.
    """
    fingerprints = fingerprint.fingerprints(
        {name: read_table(spark, data_dir, name) for name in FINGERPRINTED_TABLES}
    )
    rows = [row.asDict() for row in fingerprints.collect()]
    if recorded_dir:
        recorded_rows = (
            output_folder(spark, recorded_dir)
            .require_latest()
            .read_document("fingerprints")
        )
        changed_tables = [row["table_name"] for row in rows if row not in recorded_rows]
        if changed_tables:
            raise StaleInputError(f"changed since they were recorded: {changed_tables}")
    with output_folder(spark, output_dir).publish() as version_folder:
        version_folder.write_document("fingerprints", rows)
    return small_table(spark, rows, fingerprints.schema)
