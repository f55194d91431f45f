"""Ingestion jobs for the workbooks and CSV exports delivered by branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, sha2, struct, when
from pyspark.sql.types import StructType

from shelfcast.errors import DataQualityError
from shelfcast.operators import cleaning, fingerprint, panel
from shelfcast.operators.checks import require_empty
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.measured import store_with_metrics
from shelfcast.operators.panel import DAY, ORIGIN, SKU, TARGET, UNITS
from shelfcast.plans import validation
from shelfcast.plans.preparation import get_or_create_panels, write_dense_panels
from shelfcast.session import run_in_parallel, materialize
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources import workbooks
from shelfcast.sources.csv_tables import read_checked_csv
from shelfcast.sources.folders import Folder, output_folder
from shelfcast.sources.schemas import TABLES
from shelfcast.sources.tables import read_table

__all__ = [
    "workbook_intake_audit",
    "ingest_workbook_archives",
    "ingest_invoice_csv",
    "restate_panel_from_deliveries",
]


def workbook_intake_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each delivered archive can be loaded, with the reason for any rejection."""
    archives = read_table(spark, data_dir, "workbook_archives")
    return workbooks.get_archive_outcomes(
        workbooks.unpack_archives(archives, settings.workbook_name, with_lines=False)
    )


def ingest_workbook_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load all sheets from the valid archives into one typed table of invoice lines.

    Publishes ``invoice_lines`` and ``refused_archives``, so the output folder can be used as ``data_dir``
    for the preparation jobs. Returns the lines without their descriptive columns.
    """
    archives = read_table(spark, data_dir, "workbook_archives")
    unpacked = materialize(workbooks.unpack_archives(archives, settings.workbook_name))
    rejected = workbooks.get_archive_outcomes(unpacked).filter(
        col("outcome") != "accepted"
    )
    if settings.strict:
        require_empty(rejected, "some archives cannot be loaded")
    with output_folder(spark, output_dir).publish() as version_dir:
        version_dir.write_table("refused_archives", rejected)
        lines = version_dir.write_table(
            "invoice_lines.parquet", workbooks.invoice_lines(unpacked)
        )
    return lines.drop(*workbooks.DESCRIPTIVE_COLUMNS)


def ingest_csv(
    output: Folder, paths: list[str], name: str, schema: str, strict: bool = False
) -> DataFrame:
    """Publish plain or gzipped CSV files as the typed table ``name``. Large uncompressed files are read in splits.

    Malformed records go to ``quarantine`` with their location and error. If ``strict``, they abort the publish.
    """
    parsed = read_checked_csv(output.spark, paths, StructType.fromDDL(schema))
    with output.publish() as version_dir:

        def write_valid(records: DataFrame) -> DataFrame:
            return version_dir.write_table(
                f"{name}.parquet", records.filter(isnull("fault")).select("row.*")
            )

        table, counts = store_with_metrics(
            parsed, write_valid, records=count("*"), malformed=count("fault")
        )
        malformed = parsed.dropna(subset="fault").drop("row")
        quarantine = version_dir.write_table(
            "quarantine", malformed if counts["malformed"] else malformed.limit(0)
        )
        version_dir.write_document("counts", counts)
        if strict:
            require_empty(quarantine, "some records are malformed")
    return table


def ingest_invoice_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest the invoice lines CSV export from ``data_dir``, preserving embedded quotes and line breaks.

    No cleaning is applied. Publishes ``invoice_lines``, so downstream jobs can use the output folder as ``data_dir``.
    """
    exports = (
        Folder(spark, str(data_dir)) / f"invoice_lines{suffix}"
        for suffix in (".csv", ".csv.gz")
    )
    paths = [export.path for export in exports if export.exists()]
    if not paths:
        raise DataQualityError(
            f"{data_dir} holds no invoice_lines.csv or invoice_lines.csv.gz"
        )
    output = output_folder(spark, output_dir)
    return ingest_csv(
        output, paths, "invoice_lines", TABLES["invoice_lines"], settings.strict
    )


def restate_panel_from_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the delivered workbooks into the stored demand panel and return the added or revised days and labels.

    The base ``panels`` are built once from the invoice lines. Each ``restated`` version adds all deduplicated
    deliveries to that base, never to an earlier restatement, to avoid double counting. Labels are
    validated by independent recomputation before publishing.
    """
    output = output_folder(spark, output_dir)
    archives = read_table(spark, data_dir, "workbook_archives")
    base_dir, digests = run_in_parallel(
        spark,
        lambda: get_or_create_panels(spark, data_dir, output, settings),
        lambda: fingerprint.digests({"workbook_archives": archives}),
    )

    def restate(version_dir: Folder) -> None:
        base_sales = base_dir.read_table("daily_panel").filter(col(UNITS) > 0)
        all_sales = base_sales.unionByName(
            panel.daily_sales(_ingest_archives(version_dir, archives, settings)).drop(
                "line_count"
            )
        )
        daily_sales = materialize(
            all_sales.groupBy(SKU, DAY).agg(F.sum(UNITS).alias(UNITS))
        )
        write_dense_panels(
            version_dir, daily_sales, daily_sales.agg(F.max(DAY)).first()[0], settings
        )
        labelled_panel = version_dir.read_table("labelled_panel")
        validation.write_validation(
            version_dir,
            version_dir.read_table("daily_panel"),
            labelled_panel,
            settings,
            even_series=True,
        )
        validation.require_passed(version_dir)
        version_dir.write_table(
            "changes",
            _diff_panels(labelled_panel, base_dir.read_table("labelled_panel")),
        )

    inputs = {
        **base_dir.read_document("inputs"),
        **digests,
        "workbook_name": settings.workbook_name,
    }
    return (output / "restated").resume(inputs, restate).read_table("changes")


def _ingest_archives(
    version_dir: Folder, archives: DataFrame, settings: Settings
) -> DataFrame:
    """Return cleaned lines from deduplicated archives. Record duplicate and rejected archives; quarantine invalid lines."""
    hashes = materialize(
        archives.select("archive_id", sha2("zip_bytes", 256).alias("content")).dropna()
    )
    canonical_ids = hashes.groupBy("content").agg(
        F.min("archive_id").alias("archive_id")
    )
    duplicates = hashes.join(canonical_ids, "archive_id", "left_anti").select(
        "archive_id", lit("resent").alias("outcome")
    )
    duplicate_lookup = Lookup(duplicates, ["archive_id"])
    deduplicated = duplicate_lookup.join(archives, "left").filter(isnull("outcome"))
    unpacked = materialize(
        workbooks.unpack_archives(deduplicated, settings.workbook_name)
    )
    rejected = workbooks.get_archive_outcomes(unpacked).filter(
        col("outcome") != "accepted"
    )
    cleaned = cleaning.clean_lines(
        workbooks.invoice_lines(unpacked), settings.non_product_codes
    )
    if settings.strict:
        require_empty(rejected, "some archives cannot be loaded")
        require_empty(
            cleaning.invalid_lines(cleaned), "some delivered lines are invalid"
        )
    version_dir.write_tables(
        refused_archives=rejected.unionByName(
            duplicate_lookup.table, allowMissingColumns=True
        ),
        quarantine=cleaning.invalid_lines(cleaned),
    )
    return cleaned


def _diff_panels(new: DataFrame, old: DataFrame) -> DataFrame:
    before = old.select(SKU, ORIGIN, struct(UNITS, TARGET).alias("old"))
    # Both panels have unique join keys, so partitions are balanced and fit in a task's hash table, avoiding a sort.
    num_partitions = panel.partition_count_for_rows(new.sparkSession, new.count())
    after, before = (
        df.repartition(num_partitions, SKU, ORIGIN) for df in (new, before)
    )
    joined = after.join(before.hint("shuffle_hash"), [SKU, ORIGIN], "left")
    changed = joined.filter(~struct(UNITS, TARGET).eqNullSafe(col("old")))
    change_kind = when(isnull("old"), "added").otherwise("revised").alias("change_kind")
    old_values = (col("old")[name].alias(f"old_{name}") for name in (UNITS, TARGET))
    return changed.select(SKU, ORIGIN, change_kind, UNITS, TARGET, *old_values)
