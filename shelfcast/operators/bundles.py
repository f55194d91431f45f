"""Score each row with the registered model bundle that it references."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrow_udf,
    col,
    exists,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from shelfcast.errors import ModelError
from shelfcast.functions import json_values
from shelfcast.functions.logic import all_matches, holds, with_computed_columns
from shelfcast.functions.numbers import is_finite
from shelfcast.models.forecaster import Forecaster
from shelfcast.operators.measured import store_with_metrics
from shelfcast.session import materialize

VERSION = "model_version"
IDENTITY_COLUMNS_BASE = (VERSION, "model_name", "data_kind")

MAX_RECORDS = 10_000
MAX_FEATURES = 200
MAX_REGISTRY_BYTES = 64 << 20
ROWS_PER_SLICE = 100_000


def select_contracts(bundles_df: DataFrame) -> DataFrame:
    """Select each bundle's identity columns and input contract, excluding the trees."""
    feature_order = col("feature_specs.feature_name").alias("feature_order")
    return bundles_df.select(
        *IDENTITY_COLUMNS_BASE, "max_batch_size", "feature_specs", feature_order
    )


def contract_errors() -> Column:
    """Return the sorted names of the validation rules that a bundle's identity and input contract violate."""

    def has_invalid_bounds(spec: Column) -> Column:
        low = spec["min_value"]
        high = spec["max_value"]
        is_string = spec["value_type"] == "string"
        violations = (
            bound.isNotNull() & (is_string | ~is_finite(bound)) for bound in (low, high)
        )
        return greatest(*violations, low > high)

    def has_invalid_choices(spec: Column) -> Column:
        return spec["choices"].isNotNull() & ~holds(spec["value_type"] == "string")

    specs = col("feature_specs")
    distinct_names = array_distinct(
        F.filter(specs["feature_name"], lambda name: name != "")
    )
    rules = {
        "bad_identity": ~least(
            *(holds(col(name) != "") for name in IDENTITY_COLUMNS_BASE)
        ),
        "bad_batch_size": ~holds(col("max_batch_size").between(1, MAX_RECORDS)),
        "bad_feature_count": ~holds(array_size(specs).between(1, MAX_FEATURES)),
        "bad_name": array_size(distinct_names) < array_size(specs),
        "bad_type": exists(
            specs,
            lambda spec: ~holds(spec["value_type"].isin("number", "integer", "string")),
        ),
        "bad_bounds": exists(specs, has_invalid_bounds),
        "bad_choices": exists(specs, has_invalid_choices),
    }
    return sort_array(all_matches(rules))


def filter_production(bundles_df: DataFrame) -> DataFrame:
    """Return the production-stage bundles, which are used for batch forecasts."""
    return bundles_df.where(col("stage") == "production")


def matches_feature_order(feature_names: Sequence[str]) -> Column:
    """Check whether a bundle expects exactly these features in this order."""
    return col("feature_specs.feature_name") == lit(list(feature_names))


def model_inputs(record: Column, feature_order: Column) -> Column:
    """Extract a record's values in the bundle's feature order, with null for non-numeric values."""
    return transform(
        json_values.select_tokens(record, feature_order), json_values.number
    )


def with_predictions(df: DataFrame, bundles_df: DataFrame) -> DataFrame:
    """Replace ``inputs``, an array of ``model_inputs`` per row, with an array of ``predictions``.

    Rows with inputs must reference a known bundle. Bundles are loaded lazily, so an invalid bundle causes no
    failure unless it is referenced. If the compressed registry fits in ``MAX_REGISTRY_BYTES``, it is broadcast
    to avoid shuffling the rows. Otherwise, the compressed bundles are joined to slices of the rows.
    """
    payload_df = bundles_df.select(
        VERSION, "base_score", "feature_specs", "tree_nodes", "stages_json"
    )
    serialized_df = payload_df.mapInArrow(
        _serialize_bundles, f"{VERSION} string, bundle binary"
    )
    models_df, metrics = store_with_metrics(
        serialized_df, materialize, size=F.sum(length("bundle"))
    )
    if (metrics["size"] or 0) > MAX_REGISTRY_BYTES:
        return _predict_by_slices(materialize(df), models_df).drop("inputs")
    forecasters = _ForecasterCache(models_df.toArrow())

    @arrow_udf("array<double>")
    def predict_bundles(versions: pa.Array, inputs: pa.Array) -> pa.Array:
        return _predict(forecasters, versions, inputs)

    # Spark cannot evaluate a Python UDF argument that contains inlined nested lambdas.
    prepared_df = with_computed_columns(df, inputs=col("inputs"))
    return prepared_df.withColumn(
        "predictions", predict_bundles(VERSION, "inputs")
    ).drop("inputs")


def _predict_by_slices(df: DataFrame, models_df: DataFrame) -> DataFrame:
    num_slices = df.count() // ROWS_PER_SLICE + 1
    scalar_columns = [name for name, dtype in df.dtypes if not dtype.endswith(">")]
    salted_df = df.withColumn(
        "slice", pmod(F.hash(spark_partition_id(), *scalar_columns), lit(num_slices))
    )
    replicated_df = models_df.withColumn(
        "slice", explode(sequence(lit(0), lit(num_slices - 1)))
    )
    schema = StructType(
        [*df.schema, StructField("predictions", ArrayType(DoubleType()))]
    )

    def predict_slice(rows: pa.Table, model: pa.Table) -> pa.Table:
        predictions = _predict(
            _ForecasterCache(model),
            *(rows[name].combine_chunks() for name in (VERSION, "inputs")),
        )
        return (
            rows.drop_columns("slice")
            .append_column("predictions", [predictions])
            .cast(to_arrow_schema(schema))
        )

    cogrouped = salted_df.groupBy(VERSION, "slice").cogroup(
        replicated_df.groupBy(VERSION, "slice")
    )
    return cogrouped.applyInArrow(predict_slice, schema)


def _serialize_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def serialize_row(row: pa.RecordBatch) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, row.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as stream:
            stream.write_batch(row)
        return sink.getvalue().to_pybytes()

    for batch in batches:
        serialized = pa.array(
            [serialize_row(batch.slice(row, 1)) for row in range(len(batch))],
            pa.binary(),
        )
        yield pa.record_batch({VERSION: batch[VERSION], "bundle": serialized})


def _deserialize_forecaster(serialized: pa.BinaryScalar) -> Forecaster:
    row = pa.ipc.open_stream(serialized.as_buffer()).read_next_batch()
    if not (nodes := row["tree_nodes"][0]).is_valid:
        raise ValueError("its tree_nodes are null")
    return Forecaster.from_bundle(
        {**row.drop_columns("tree_nodes").to_pylist()[0], "tree_nodes": nodes.values}
    )


class _ForecasterCache(dict):
    """Forecasters keyed by model version, each deserialized from its bundle on first access."""

    def __init__(self, models: pa.Table) -> None:
        super().__init__()
        self._models = models

    def __missing__(self, version: str) -> Forecaster:
        try:
            (serialized,) = self._models["bundle"].filter(
                pc.equal(self._models[VERSION], version)
            )
            return self.setdefault(version, _deserialize_forecaster(serialized))
        except (LookupError, TypeError, ValueError) as error:
            raise ModelError(
                f"version {version} has no bundle that can be loaded: {error}"
            ) from error


def _predict(
    forecasters: _ForecasterCache, versions: pa.Array, inputs: pa.Array
) -> pa.Array:
    counts = pc.list_value_length(inputs).fill_null(0).to_numpy()
    records = inputs.flatten()
    record_versions = versions.take(np.arange(len(inputs)).repeat(counts))
    predictions = np.zeros(len(records))
    for version in record_versions.unique():
        mask = pc.equal(record_versions, version).to_numpy(zero_copy_only=False)
        matrix = (
            records.filter(mask)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(mask.sum(), -1)
        )
        predictions[mask] = forecasters[version.as_py()].predict(
            np.ascontiguousarray(matrix.T)
        )
    offsets = pa.array(np.append(0, counts.cumsum()), pa.int32())
    return pa.ListArray.from_arrays(offsets, predictions, mask=inputs.is_null())
