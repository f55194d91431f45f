"""Measure feature drift between live predictions and each model version's reference period.

Features are inferred from the keys in the log. A missing key counts as null, and null counts are derived
by subtracting from the row count, so no table is ever expanded to a dense row-by-feature cross product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_prepend,
    bround,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    map_entries,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from shelfcast.functions import json_values
from shelfcast.operators.bundles import VERSION
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.measured import SizedTable, StoreFn
from shelfcast.operators.ranking import approximate_quantiles, exact_quantiles
from shelfcast.settings import MonitoringPolicy
from shelfcast.sources.folders import stored

FEATURE_KEY = [VERSION, "feature_name"]
WINDOW_KEY = [VERSION, "window_no"]
WINDOW_FEATURE_KEY = [*WINDOW_KEY, "feature_name"]
BUCKET_KEY = ["bin_no", "category_json"]
DECILES = {f"decile_{decile}": decile / 10 for decile in range(1, 10)}

_MIN_SHARE = 1e-6
_EDGE_DECIMALS = 9
_SCORE_DECIMALS = 6


def _explode_features(df: DataFrame) -> DataFrame:
    """Explode features into one row per observation and key, with the value in ``token``."""
    return df.select(
        VERSION,
        explode(json_values.parse_token_map(col("features"))).alias(
            "feature_name", "token"
        ),
    )


def _explode_features_with_row_marker(
    df: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    """Explode like ``_explode_features``, adding a marker row with a null ``feature_name`` per observation."""
    entries = map_entries(json_values.parse_token_map(col("features")))
    row_marker = lit(None).cast("struct<key:string,value:string>")
    return df.select(
        *passthrough_columns,
        inline(array_append(entries, row_marker)).alias("feature_name", "token"),
    )


def _with_numeric_value(df: DataFrame) -> DataFrame:
    return df.withColumn("number", json_values.finite_number(col("token")))


def _is_numeric() -> Column:
    """Return an aggregate that checks that a group has non-null values and all of them are finite numbers."""
    return (F.count("token") > 0) & (F.count("number") == F.count("token"))


def _with_bucket(df: DataFrame) -> DataFrame:
    """Assign each value a ``bin_no`` or ``category_json``. Both are null for values treated as null."""
    is_numeric = isnotnull("edges")
    number = col("number")
    is_categorical = isnotnull("reference_rows") & ~is_numeric
    # Unrolled because a higher-order function over the edges would disable codegen for the whole step.
    bin_index = expr(
        " + ".join(
            f"if(get(edges, {index}) <= number, 1, 0)" for index in range(len(DECILES))
        )
    )
    buckets = {
        "bin_no": when(is_numeric & number.isNotNull(), bin_index),
        "category_json": when(
            is_categorical & isnotnull("token"),
            json_values.canonical_text(col("token")),
        ),
    }
    return _with_numeric_value(df).withColumns(buckets)


def _bin_counts() -> Column:
    """Aggregate a feature's bins (at most ten) into a map from bin number to count."""
    return map_from_entries(collect_list(struct("bin_no", "count")))


def _dense_bin_counts(counts_column: str, total_column: str) -> Column:
    """Return a dense array of bin counts. The null bin comes first and holds the total minus all other bins."""
    bins = sequence(lit(0), size("edges"))
    counts = transform(
        bins, lambda bin_no: coalesce(col(counts_column)[bin_no], lit(0))
    )
    return array_prepend(
        counts,
        aggregate(
            counts, col(total_column), lambda remaining, count: remaining - count
        ),
    )


class ReferenceDistributions:
    """Feature distributions for each model version's reference period.

    ``features`` has one row per version and feature, with ``reference_rows``, ``null_rows`` and the
    decile ``edges``, which are null for a categorical feature. ``counts`` has the ``count`` of each
    non-null bin or category.
    """

    def __init__(self, features: DataFrame | Lookup, counts_df: DataFrame) -> None:
        self._lookup = (
            features if isinstance(features, Lookup) else Lookup(features, FEATURE_KEY)
        )
        self.features = self._lookup.measured.compact
        self.counts = counts_df

    @classmethod
    def of(
        cls, df: DataFrame, store_features: StoreFn = stored
    ) -> ReferenceDistributions:
        """Compute distributions from reference observations, parsing their JSON once into distinct value counts."""
        table = SizedTable.of(
            _explode_features_with_row_marker(df, VERSION)
            .groupBy(*FEATURE_KEY, "token")
            .count(),
            stored,
        )
        values_df = table.compact.dropna(subset="feature_name")
        totals_df = table.compact.filter(isnull("feature_name")).select(
            VERSION, col("count").alias("reference_rows")
        )
        parsed_df = _with_numeric_value(values_df)
        deciles_df = exact_quantiles(
            parsed_df, FEATURE_KEY, "number", DECILES, "count", table.fits_one_task
        )
        stats_df = parsed_df.groupBy(*FEATURE_KEY).agg(
            _is_numeric().alias("numeric"),
            F.sum(when(isnotnull("token"), col("count")).otherwise(0)).alias(
                "filled_rows"
            ),
        )
        # Round the edges so that floating-point error cannot shift tied values into another bin.
        edges = array_distinct(
            array(*(bround(name, _EDGE_DECIMALS) for name in DECILES))
        )
        features_df = (
            stats_df.join(deciles_df, FEATURE_KEY, "left")
            .join(totals_df, VERSION)
            .select(
                *FEATURE_KEY,
                "reference_rows",
                (col("reference_rows") - col("filled_rows")).alias("null_rows"),
                when(col("numeric"), edges).alias("edges"),
            )
        )
        lookup = Lookup(features_df, FEATURE_KEY, store_features)
        joined_df = (
            values_df.join(lookup.measured.compact, FEATURE_KEY)
            if table.fits_one_task
            else lookup.join(values_df)
        )
        by_bucket = _with_bucket(joined_df.dropna(subset="token")).groupBy(
            *FEATURE_KEY, *BUCKET_KEY
        )
        return cls(lookup, by_bucket.agg(F.sum("count").alias("count")))

    def with_counts(self, counts_df: DataFrame) -> ReferenceDistributions:
        """Return the same distributions, backed by a persisted copy of their counts."""
        return ReferenceDistributions(self._lookup, counts_df)

    def _numeric(self) -> DataFrame:
        """Return numeric features with their ``reference_counts``, ordered from the null bin to the highest bin."""
        bins_df = (
            self.counts.dropna(subset="bin_no")
            .groupBy(*FEATURE_KEY)
            .agg(_bin_counts().alias("reference_counts"))
        )
        numeric_df = self.features.dropna(subset="edges").join(
            bins_df, FEATURE_KEY, "left"
        )
        return numeric_df.withColumn(
            "reference_counts", _dense_bin_counts("reference_counts", "reference_rows")
        )

    def bins(self) -> DataFrame:
        """Return one row per numeric feature and bin, including empty bins. The null bin is -1."""
        bins_df = self._numeric().select(
            "*", posexplode("reference_counts").alias("position", "row_count")
        )
        bin_no = col("position") - 1
        return bins_df.select(
            *FEATURE_KEY,
            bin_no.alias("bin_no"),
            get("edges", bin_no - 1).alias("lower_edge"),
            get("edges", bin_no).alias("upper_edge"),
            "row_count",
            (col("row_count") / col("reference_rows")).alias("row_share"),
        )

    def categories(self) -> DataFrame:
        """Return one row per categorical feature and value, including null if it occurs."""
        categorical_df = self.features.filter(isnull("edges"))
        non_null_df = self._lookup.join(self.counts.dropna(subset="category_json"))
        nulls_df = categorical_df.withColumns(
            {"category_json": lit("null"), "count": col("null_rows")}
        )
        return non_null_df.unionByName(
            nulls_df.filter(col("count") > 0), allowMissingColumns=True
        ).select(
            *FEATURE_KEY,
            "category_json",
            col("count").alias("row_count"),
            (col("count") / col("reference_rows")).alias("row_share"),
        )

    def window_counts(
        self, live_df: DataFrame, sign_column: str | None = None
    ) -> DataFrame:
        """Count windowed observations per bin or category, weighted by ``sign_column`` if given.

        The row with a null ``feature_name`` holds the window's total observation count.
        """
        values_df = _explode_features_with_row_marker(
            live_df,
            *WINDOW_KEY,
            (col(sign_column) if sign_column else lit(1)).alias("count"),
        )
        by_bucket = _with_bucket(self._lookup.join(values_df, "left")).groupBy(
            *WINDOW_FEATURE_KEY, *BUCKET_KEY
        )
        return by_bucket.agg(F.sum("count").alias("count"))

    def psi(self, counts_df: DataFrame, policy: MonitoringPolicy) -> DataFrame:
        """Compute the population stability index per numeric feature and window from ``window_counts`` output."""
        live_df = (
            counts_df.dropna(subset="bin_no")
            .groupBy(*WINDOW_FEATURE_KEY)
            .agg(_bin_counts().alias("live_counts"))
        )
        joined_df = _expand_to_windows(self._numeric(), counts_df).join(
            live_df, WINDOW_FEATURE_KEY, "left"
        )

        def compute_psi_term(reference_count: Column, live_count: Column) -> Column:
            reference_share = greatest(
                reference_count / col("reference_rows"), lit(_MIN_SHARE)
            )
            live_share = greatest(live_count / col("row_count"), lit(_MIN_SHARE))
            return (live_share - reference_share) * log(live_share / reference_share)

        terms = zip_with(
            "reference_counts",
            _dense_bin_counts("live_counts", "row_count"),
            compute_psi_term,
        )
        psi_score = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
        return _with_drift_score(joined_df, "psi", psi_score, policy.psi_alert)

    def tvd(self, counts_df: DataFrame, policy: MonitoringPolicy) -> DataFrame:
        """Compute the total variation distance per categorical feature and window from ``window_counts`` output.

        Computing it as one minus the overlap of the two distributions avoids replicating the reference
        categories per window. The overlap is summed with integer arithmetic, which keeps rounding ties exact.
        """
        categorical_df = self.features.filter(isnull("edges")).drop("edges")
        grid_df = _expand_to_windows(categorical_df, counts_df)
        reference_rows, live_rows = (
            col(name).cast("decimal(16,0)") for name in ("reference_rows", "row_count")
        )

        def compute_overlap(reference_count: Column, live_count: Column) -> Column:
            return least(
                coalesce(reference_count, lit(0)) * live_rows,
                live_count * reference_rows,
            )

        reference_df = self.counts.select(
            *FEATURE_KEY, "category_json", col("count").alias("reference_count")
        )
        live_df = counts_df.dropna(subset="category_json").join(
            reference_df, [*FEATURE_KEY, "category_json"], "left"
        )
        # Pre-aggregate by count to avoid hot keys: even high-cardinality features have few distinct counts.
        grouped_df = live_df.groupBy(
            *WINDOW_FEATURE_KEY, "reference_count", "count"
        ).agg(F.count("*").alias("categories"))
        weighted_counts = (
            col(name) * col("categories") for name in ("reference_count", "count")
        )
        aggs = F.sum(expr("count * categories")).alias("filled_rows"), F.sum(
            compute_overlap(*weighted_counts)
        ).alias("overlap")
        overlap_df = (
            grid_df.join(grouped_df, WINDOW_FEATURE_KEY, "left")
            .groupBy(*grid_df.columns)
            .agg(*aggs)
        )
        totals_df = overlap_df.fillna(0, ["filled_rows", "overlap"])
        scale = reference_rows * live_rows
        scaled_tvd = (
            scale
            - col("overlap")
            - compute_overlap(col("null_rows"), col("row_count") - col("filled_rows"))
        )
        return _with_drift_score(
            totals_df,
            "tvd",
            scaled_tvd.cast("double") / scale.cast("double"),
            policy.tvd_alert,
        )

    def scores(self, counts_df: DataFrame, policy: MonitoringPolicy) -> DataFrame:
        """Return the union of the ``psi`` and ``tvd`` scores."""
        return self.psi(counts_df, policy).unionByName(self.tvd(counts_df, policy))


def _expand_to_windows(features: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Expand each feature to one row per weekly window of its version, adding ``window_no`` and ``row_count``."""
    window = struct("window_no", col("count").alias("row_count"))
    weeks_df = (
        counts_df.filter(isnull("feature_name"))
        .groupBy(VERSION)
        .agg(collect_list(window).alias("weeks"))
    )
    return features.join(weeks_df, VERSION, "left").select(
        *features.columns, inline(sort_array("weeks"))
    )


def _with_drift_score(
    df: DataFrame, metric_name: str, score: Column, alert_threshold: float
) -> DataFrame:
    rounded_score = bround(score, _SCORE_DECIMALS).alias("score")
    scored_df = df.select(
        *WINDOW_FEATURE_KEY,
        lit(metric_name).alias("metric_name"),
        "row_count",
        rounded_score,
    )
    return scored_df.withColumn("drifted", col("score") >= alert_threshold)


def approximate_edges(df: DataFrame) -> DataFrame:
    """Approximate the nine decile edges of each numeric feature with a quantile sketch, in one pass without sorting."""
    values_df = _with_numeric_value(_explode_features(df))
    features_df = values_df.groupBy(*FEATURE_KEY).agg(
        _is_numeric().alias("numeric"),
        F.count("number").alias("value_count"),
        approximate_quantiles("number", list(DECILES.values())).alias("edges"),
    )
    deciles_df = features_df.filter("numeric").select(
        "*", posexplode("edges").alias("position", "edge")
    )
    return deciles_df.select(
        *FEATURE_KEY, (col("position") + 1).alias("decile"), "value_count", "edge"
    )
