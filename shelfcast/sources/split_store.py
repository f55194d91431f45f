"""Storage for train, validation and test splits, with a manifest to validate them against."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr

from shelfcast.errors import DataQualityError
from shelfcast.operators.panel import TARGET
from shelfcast.operators.splits import SPLIT, SPLIT_NAMES, split_sizes
from shelfcast.session import default_options
from shelfcast.sources.folders import Folder

# One concurrent file writer per split lets a task avoid buffering all its rows to sort them by split.
_WRITE_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": str(len(SPLIT_NAMES) + 1)}


class SplitStore:
    """One edition of the splits, partitioned by split so that loading one never scans another."""

    def __init__(self, edition: Folder) -> None:
        self.edition = edition
        self.manifest = edition.read_document("manifest")
        self.features: list[str] = self.manifest["feature_order"]

    @classmethod
    def write(
        cls,
        edition: Folder,
        df: DataFrame,
        features: list[str],
        digests: Mapping[str, str],
        panel_counts: Observation | None = None,
    ) -> SplitStore:
        """Write rows partitioned by ``split_name``, raising on empty or overlapping splits.

        If ``panel_counts`` observes ``labelled_rows`` and ``warmup_rows`` during the write, the manifest also
        records counts for all rows excluded from the splits.
        """
        with default_options(edition.spark, _WRITE_OPTIONS):
            written_df = edition.write_table("splits", df, partition_by=[SPLIT])
        split_stats = _measure(written_df, features)
        empty_splits = [name for name in SPLIT_NAMES if name not in split_stats]
        if empty_splits:
            raise DataQualityError(f"no rows fall in the splits {empty_splits}")
        for earlier, later in zip(SPLIT_NAMES, SPLIT_NAMES[1:]):
            if (
                split_stats[earlier]["last_origin"]
                >= split_stats[later]["first_origin"]
            ):
                raise DataQualityError(f"the {earlier} and {later} splits overlap")
        manifest = {
            "feature_order": features,
            "target": TARGET,
            "schema": df.schema.toDDL(),
            "splits": split_stats,
        }
        if panel_counts:
            assigned_count = sum(stats["row_count"] for stats in split_stats.values())
            counts = panel_counts.get
            manifest.update(
                counts,
                boundary_rows=counts["labelled_rows"]
                - counts["warmup_rows"]
                - assigned_count,
            )
        edition.write_document("manifest", {**manifest, "digests": digests})
        return cls(edition)

    def rows(self, *names: str) -> DataFrame:
        """Read the named splits using the manifest's schema, without validation."""
        table = self.edition / "splits"
        reader = self.edition.spark.read.schema(self.manifest["schema"]).option(
            "basePath", table.path
        )
        return reader.parquet(*((table / f"{SPLIT}={name}").path for name in names))

    def load(self, *names: str) -> DataFrame:
        """Read the named splits, validate their values, and check counts and date ranges against the manifest."""
        df = self.rows(*names)
        actual_stats = _measure(df, self.features)
        expected_stats = {name: self.size(name) for name in names}
        if actual_stats != expected_stats:
            raise DataQualityError(
                f"the stored splits are {actual_stats}, but the manifest says {expected_stats}"
            )
        return df

    def size(self, name: str) -> Mapping[str, Any]:
        """Return a split's ``row_count``, ``sku_count``, ``first_origin`` and ``last_origin``."""
        return self.manifest["splits"][name]

    def provenance(self, *names: str) -> dict[str, Any]:
        """Return lineage metadata for a model fitted on the named splits, which must be in chronological order."""
        return {
            "fit_rows": sum(self.size(name)["row_count"] for name in names),
            "first_origin": self.size(names[0])["first_origin"],
            "last_origin": self.size(names[-1])["last_origin"],
            "digests": self.manifest["digests"],
        }


def _measure(df: DataFrame, features: list[str]) -> dict[str, dict[str, Any]]:
    is_invalid = expr(
        " or ".join(
            [*(f"{name} is null" for name in (*features, TARGET)), f"{TARGET} < 0"]
        )
    )
    date_strings = {
        name: col(name).cast("string") for name in ("first_origin", "last_origin")
    }
    split_stats = [
        row.asDict()
        for row in split_sizes(df, unusable=is_invalid)
        .withColumns(date_strings)
        .collect()
    ]
    if sum(stats.pop("unusable") for stats in split_stats):
        raise DataQualityError("the splits hold missing values or negative targets")
    return {
        stats.pop(SPLIT): stats
        for stats in sorted(split_stats, key=lambda stats: stats["first_origin"])
    }
