"""Synthetic model bundles, prediction logs and labels for the scoring and monitoring tests."""

import json
from datetime import datetime, timedelta, timezone

START_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)
MODEL = {"model_name": "weekly", "data_kind": "group_project"}


def make_feature_spec(name, value_type="number", **constraints):
    return {
        "feature_name": name,
        "value_type": value_type,
        "allow_null": False,
        **constraints,
    }


def bundle(version, feature_specs, **overrides):
    """Build a model bundle that predicts 12 when its first feature exceeds 4, otherwise -3 (clipped to 0)."""
    root = {
        "feature_name": feature_specs[0]["feature_name"],
        "threshold": 4.0,
        "left_node": 7,
        "right_node": 2,
    }
    nodes = [
        {"tree_no": 0, "node_no": 2, "leaf_value": 10.0},
        {"tree_no": 5, "node_no": 0, "leaf_value": 1.0},
        {"tree_no": 0, "node_no": 0, **root},
        {"tree_no": 0, "node_no": 7, "leaf_value": -5.0},
    ]
    metadata = {
        "model_version": version,
        "max_batch_size": 3,
        "base_score": 1.0,
        **MODEL,
    }
    return {
        **metadata,
        "feature_specs": feature_specs,
        "tree_nodes": nodes,
        **overrides,
    }


class TrafficBuilder:
    """Builds rows for the ``prediction_log`` and ``delayed_labels`` tables."""

    def __init__(self):
        self.log, self.labels = [], []

    def line(self, request_id, hours=0.0, features=None, **overrides):
        row = {
            "line_no": len(self.log),
            "log_name": "live",
            "logged_at": (START_TIME + timedelta(hours=hours)).isoformat(),
            "request_id": request_id,
            "row_index": 0,
            "model_version": "1",
            "features": (
                features
                if isinstance(features, str)
                else json.dumps(features or {"lag": 1})
            ),
            "prediction": 0.0,
            **MODEL,
        }
        self.log.append(row | overrides)

    def label(self, request_id, hours, actual=1.0, **overrides):
        observed_at = (START_TIME + timedelta(hours=hours)).isoformat()
        row = {
            "line_no": len(self.labels),
            "request_id": request_id,
            "row_index": 0,
            "observed_at": observed_at,
        }
        self.labels.append(row | {"actual": actual} | overrides)

    def week(self, version, week_no, error=0.0, shift=0, per_day=20, **overrides):
        """Add a week of predictions matching ``bundle``. Week 0 is the reference period; ``error=None`` omits labels."""
        for index in range(7 * per_day):
            request_id = f"{version}-{week_no}-{index}"
            hours = 168 * week_no + 24 * (index // per_day)
            lag = index % 10 + shift
            metadata = {
                "model_version": version,
                "log_name": "live" if week_no else "reference",
            }
            prediction = 12.0 if lag > 4 else 0.0
            self.line(
                request_id,
                hours,
                **{
                    **metadata,
                    "features": {"lag": lag},
                    "prediction": prediction,
                    **overrides,
                },
            )
            if error is not None:
                self.label(request_id, hours + 192, prediction + error)

    def weeks(self, version, weekly_errors, **overrides):
        for week_no, error in enumerate(weekly_errors):
            self.week(version, week_no, error, **overrides)

    def tables(self):
        return {"prediction_log": self.log, "delayed_labels": self.labels}
