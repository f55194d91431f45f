"""Linear models on standardised features: logistic via Spark ML, ridge and least squares via the Gram matrix."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, posexplode, stddev_pop

from shelfcast.errors import DataQualityError

# Singular values below this fraction of the largest are treated as rounding error.
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """``intercept + sum(weight * (input - mean) / scale)``, evaluated as a plain Spark expression."""

    intercept: float
    weights: Sequence[float]
    means: Sequence[float]
    scales: Sequence[float]

    @classmethod
    def copying(cls, input_index: int, num_inputs: int) -> LinearModel:
        """Create a passthrough model that returns the input at ``input_index``."""
        return cls(
            0.0,
            [float(i == input_index) for i in range(num_inputs)],
            [0.0] * num_inputs,
            [1.0] * num_inputs,
        )

    def column(self, inputs: Sequence[Column]) -> Column:
        """Build the raw prediction expression from numeric input columns."""
        return sum(self._terms(inputs), lit(self.intercept))

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Compute raw predictions from an array of shape (feature, row)."""
        return sum(
            self._terms(columns), np.full(columns.shape[1], float(self.intercept))
        )

    def _terms(self, inputs: Sequence) -> Iterator:
        terms = zip(inputs, self.weights, self.means, self.scales)
        return (
            (value - mean) * (weight / scale)
            for value, weight, mean, scale in terms
            if weight
        )


class _StandardizedRows:
    """Feature vectors scaled to zero mean and unit population variance. A constant feature becomes all zeros."""

    def __init__(self, rows: DataFrame, features: Sequence[str], label: Column) -> None:
        self.row_count, self.label_mean, self.label_spread, self.means, stddevs = (
            rows.agg(
                count("*"),
                avg(label),
                stddev_pop(label),
                array(*map(avg, features)),
                array(*map(stddev_pop, features)),
            ).first()
        )
        if not self.row_count:
            raise DataQualityError("there are no training rows")
        self.scales = [stddev or 1.0 for stddev in stddevs]
        self.inputs = [
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(features, self.means, stddevs)
        ]
        self.frame = rows.select(
            array_to_vector(array(*self.inputs)).alias("features"), label.alias("label")
        )

    def model(
        self, intercept: float, weights: Sequence[float] | None = None
    ) -> LinearModel:
        return LinearModel(
            intercept, weights or [0.0] * len(self.means), self.means, self.scales
        )


def fit_ridge(
    rows: DataFrame, features: Sequence[str], label: str, alpha: float
) -> LinearModel:
    """Minimise the sum of squared errors plus ``alpha`` times the sum of squared standardised weights."""
    data = _StandardizedRows(rows, features, col(label).cast("double"))
    if not data.label_spread:
        return data.model(data.label_mean)
    gram = _compute_gram_matrix(
        rows, [*data.inputs, col(label).cast("double") - data.label_mean]
    )
    if not np.isfinite(gram).all():
        raise DataQualityError("the training rows hold missing or infinite values")
    weights = np.linalg.solve(
        gram[:-1, :-1] + alpha * np.eye(len(features)), gram[:-1, -1]
    )
    return data.model(data.label_mean, weights.tolist())


def _compute_gram_matrix(rows: DataFrame, columns: Sequence[Column]) -> np.ndarray:
    """Compute the Gram matrix (X^T X) of the columns per partition, then sum the partial results in Spark."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            np.stack(
                [values.to_numpy(zero_copy_only=False) for values in batch.columns]
            )
            for batch in batches
        )
        products = np.ravel(sum((matrix @ matrix.T for matrix in matrices), 0.0))
        yield pa.record_batch({"pair": np.arange(len(products)), "product": products})

    numeric_df = rows.select(
        *(
            column.cast("double").alias(f"input_{index}")
            for index, column in enumerate(columns)
        )
    )
    sums_df = (
        numeric_df.mapInArrow(compute_partial_gram, "pair long, product double")
        .groupBy("pair")
        .sum("product")
    )
    return np.reshape(
        [total for _, total in sorted(sums_df.collect())], (len(columns), -1)
    )


def fit_least_squares(
    rows: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit ordinary least squares using the minimum-norm solution, so a constant feature gets weight 0."""
    columns = [col(name).cast("double") for name in (*features, label)]
    means, stddevs = rows.agg(
        array(*map(avg, columns)), array(*map(stddev_pop, columns))
    ).first()
    if means[-1] is None:
        raise DataQualityError("there are no training rows")
    scales = [stddev or 1.0 for stddev in stddevs]
    column_stats = zip(columns, means, stddevs)
    standardized = (
        (column - mean) / stddev if stddev else lit(0.0)
        for column, mean, stddev in column_stats
    )
    exploded_df = rows.select(array(*standardized).alias("row")).select(
        "row", posexplode("row")
    )
    mean_products = array(
        *(avg(col("col") * col("row")[index]) for index in range(len(columns)))
    )
    correlations = np.nan_to_num(
        [
            row
            for _, row in sorted(
                exploded_df.groupBy("pos").agg(mean_products).collect()
            )
        ]
    )
    weights = np.linalg.lstsq(
        correlations[:-1, :-1],
        correlations[:-1, -1] * scales[-1],
        rcond=_COLLINEARITY_TOLERANCE,
    )[0]
    return LinearModel(means[-1], weights.tolist(), means[:-1], scales[:-1])


def fit_demand_odds(
    rows: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit a logistic model for the log odds of a positive label, with a unit L2 penalty on the standardised weights."""
    data = _StandardizedRows(rows, features, (col(label) > 0).cast("double"))
    if not data.label_spread:
        positives = data.label_mean * data.row_count
        return data.model(
            math.log((positives + 0.5) / (data.row_count - positives + 0.5))
        )
    fitted = LogisticRegression(regParam=1 / data.row_count).fit(data.frame)
    return data.model(fitted.intercept, fitted.coefficients.toArray().tolist())
