"""Prediction and serialization for a fitted model with a fixed feature order."""

from __future__ import annotations

import hashlib
import io
import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, greatest, least, lit, when

from shelfcast.errors import ModelError
from shelfcast.functions.numbers import clip_prediction
from shelfcast.models.linear import LinearModel
from shelfcast.models.trees import TreeEnsemble
from shelfcast.sources.folders import Folder

_FILES = ("model.json", "trees.parquet")

# Prevents a best seller's probability from reaching exactly 1, where log loss is unbounded.
_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class Forecaster:
    """Forecasts non-negative unit demand.

    With ``odds`` it is a two-stage model: the regressor's output is used only where the probability of nonzero
    demand reaches ``threshold``. Nulls are imputed for the features in ``medians``. ``limits`` adds input
    constraints to individual features, given as feature spec fields.
    """

    features: Sequence[str]
    regressor: LinearModel | TreeEnsemble
    odds: LinearModel | None = None
    threshold: float | None = None
    medians: Mapping[str, float] | None = None
    limits: Mapping[str, Mapping[str, Any]] | None = None

    def transform(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a forecast column to ``df``, which must contain the model's features in the expected order."""
        return df.withColumn(output_col, self.prediction(df))

    def prediction(self, df: DataFrame) -> Column:
        """Return the forecast as a column expression over ``df``."""
        return (
            self.units(df)
            if self.odds is None
            else self.gated(self.probability(df), self.units(df))
        )

    def gated(self, probability: Column, units: Column) -> Column:
        """Return ``units`` where the threshold is met, else 0. Weighting by probability would never forecast 0."""
        return when(probability >= self.threshold, units).otherwise(0.0)

    def units(self, df: DataFrame) -> Column:
        """Return the regressor's output, floored at zero."""
        return clip_prediction(self.raw_output(df))

    def raw_output(self, df: DataFrame) -> Column:
        """Return the regressor's unclipped output."""
        return self.regressor.column(self._inputs(df))

    def probability(self, df: DataFrame) -> Column:
        """Return the first-stage probability of nonzero demand."""
        log_odds = self.odds.column(self._inputs(df))
        return 1 / (
            1 + exp(-least(greatest(log_odds, lit(-_MAX_LOG_ODDS)), lit(_MAX_LOG_ODDS)))
        )

    def _inputs(self, df: DataFrame) -> list[Column]:
        input_cols = [name for name in df.columns if name in self.features]
        if input_cols != list(self.features):
            raise ModelError(
                f"the model takes the features {list(self.features)} in that order, not {input_cols}"
            )
        medians = self.medians or {}
        return [
            coalesce(name, lit(medians[name])) if name in medians else col(f"`{name}`")
            for name in input_cols
        ]

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Compute forecasts inside a task from an array shaped (feature, row), with NaN for null."""
        if self.medians:
            fill_values = np.array(
                [self.medians.get(name, np.nan) for name in self.features], float
            )
            columns = np.where(np.isnan(columns), fill_values[:, None], columns)
        units = np.maximum(self.regressor.predict(columns), 0.0)
        if self.odds is None:
            return units
        probability = 1 / (
            1
            + np.exp(
                -np.clip(self.odds.predict(columns), -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
            )
        )
        return np.where(probability >= self.threshold, units, 0.0)

    def feature_specs(self) -> list[dict[str, Any]]:
        """Return the schema for request records, in the format used by registered bundles."""
        nullable = self.medians or {}
        limits = self.limits or {}
        return [
            {
                "feature_name": name,
                "value_type": "number",
                "allow_null": name in nullable,
                **limits.get(name, {}),
            }
            for name in self.features
        ]

    def _stages(self) -> dict[str, Any]:
        """Return all parameters needed for prediction, except the tree nodes."""
        if isinstance(self.regressor, TreeEnsemble):
            regressor = {
                "trees": {
                    "base_score": self.regressor.base_score,
                    "log_link": self.regressor.log_link,
                }
            }
        else:
            regressor = {"linear": asdict(self.regressor)}
        classifier = {
            "odds": self.odds and asdict(self.odds),
            "threshold": self.threshold,
        }
        return {"medians": self.medians, **regressor, **classifier}

    @classmethod
    def _from_stages(
        cls,
        features: Sequence[str],
        stages: Mapping[str, Any],
        trees: TreeEnsemble | None,
    ) -> Forecaster:
        odds = stages.get("odds") and LinearModel(**stages["odds"])
        regressor = (
            LinearModel(**stages["linear"])
            if "linear" in stages
            else replace(trees, **stages.get("trees", {}))
        )
        return cls(
            features, regressor, odds, stages.get("threshold"), stages.get("medians")
        )

    def to_bundle(self) -> dict[str, Any]:
        """Serialize the model's fields of a ``model_bundles`` row, with ``tree_nodes`` as an Arrow array."""
        trees = (
            self.regressor
            if isinstance(self.regressor, TreeEnsemble)
            else TreeEnsemble(0.0, [])
        )
        return {
            "feature_specs": self.feature_specs(),
            "base_score": trees.base_score,
            "tree_nodes": trees.to_nodes(self.features),
            "stages_json": json.dumps(self._stages()),
        }

    @classmethod
    def from_bundle(cls, bundle: Mapping[str, Any]) -> Forecaster:
        """Deserialize the output of ``to_bundle``. Without ``stages_json`` the model is the plain sum of its trees."""
        features = [spec["feature_name"] for spec in bundle["feature_specs"]]
        trees = TreeEnsemble.from_nodes(
            bundle["tree_nodes"], features, bundle["base_score"]
        )
        return cls._from_stages(
            features, json.loads(bundle["stages_json"] or "{}"), trees
        )

    def save(self, folder: Folder, **metadata: Any) -> str:
        """Save the model to a folder that must not exist yet, and return its checksum."""
        if folder.exists():
            raise ModelError(
                f"{folder.path} already exists; a saved model is never overwritten"
            )
        if isinstance(self.regressor, TreeEnsemble):
            buffer = io.BytesIO()
            pq.write_table(self.regressor.to_table(), buffer, compression="zstd")
            folder.write_bytes("trees.parquet", buffer.getvalue())
        folder.write_document(
            "model", {"feature_specs": self.feature_specs(), **self._stages()}
        )
        folder.write_document(
            "metadata", {"feature_order": list(self.features), **metadata}
        )
        checksum = _compute_checksum(_read_files(folder))
        folder.write_document("checksum", {"sha256": checksum})
        return checksum

    @classmethod
    def load(cls, folder: Folder) -> Forecaster:
        """Load a saved model, raising ``ModelError`` on a checksum mismatch."""
        files = _read_files(folder)
        if _compute_checksum(files) != read_checksum(folder):
            raise ModelError(f"the model in {folder.path} does not match its checksum")
        document = folder.read_document("model")
        trees = None
        if "trees" in document:
            trees = TreeEnsemble.from_table(
                pq.read_table(io.BytesIO(files["trees.parquet"])), **document["trees"]
            )
        specs = {spec["feature_name"]: spec for spec in document["feature_specs"]}
        return replace(cls._from_stages(list(specs), document, trees), limits=specs)


def read_checksum(folder: Folder) -> str:
    """Read the checksum recorded when the model in ``folder`` was saved."""
    return folder.read_document("checksum")["sha256"]


def _read_files(folder: Folder) -> dict[str, bytes]:
    return {
        name: folder.read_bytes(name) for name in _FILES if (folder / name).exists()
    }


def _compute_checksum(files: Mapping[str, bytes]) -> str:
    return hashlib.sha256(b"".join(files.values())).hexdigest()
