"""Typed settings for all jobs, with JSON serialization."""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, dataclass, fields, is_dataclass, replace
from datetime import date, datetime, timedelta, timezone
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from shelfcast.errors import SettingsError

# Stock codes for postage, fees, discounts, samples and accounting entries.
NON_PRODUCT_CODES = (
    "POST",
    "DOT",
    "BANK CHARGES",
    "AMAZONFEE",
    "ADJUST",
    "D",
    "B",
    "S",
)

# The ``data_kind`` value for models trained on real sales.
REAL_DATA = "group_project"

# Upper bounds of the service's latency buckets, in milliseconds.
LATENCY_BUCKETS_MS = (1, 5, 10, 25, 50, 100, 250, 500, 1000, 2000, 5000)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise SettingsError(message)


@dataclass(frozen=True)
class FeatureSettings:
    """Lag and rolling-sum features for each forecast origin, and the warm-up period they require."""

    lags: tuple[int, ...] = (1, 7, 14, 28)
    windows: tuple[int, ...] = (7, 14, 28)
    warmup_days: int = 28

    def __post_init__(self) -> None:
        _require(
            all(days > 0 for days in self.lags + self.windows),
            "lags and windows must be positive",
        )
        _require(
            len(set(self.names)) == len(self.names), "lags and windows must not repeat"
        )
        lookback = max([*self.lags, *(days - 1 for days in self.windows)], default=0)
        _require(
            self.warmup_days >= lookback,
            f"the warm-up must cover the {lookback} days that features look back",
        )

    @property
    def names(self) -> list[str]:
        """Feature names in the order used for training and scoring."""
        return [
            "daily_sold_units",
            "days_since_first_sale",
            *(f"sales_lag_{days}" for days in self.lags),
            *(f"sales_rolling_sum_{days}" for days in self.windows),
            "day_of_week",
            "month",
            "is_weekend",
        ]


@dataclass(frozen=True)
class SplitSettings:
    """Train/validation/test boundaries: each split's label cutoff and the next split's first forecast origin."""

    train_label_end: date = date(2011, 6, 30)
    validation_start: date = date(2011, 7, 1)
    validation_label_end: date = date(2011, 9, 30)
    test_start: date = date(2011, 10, 1)

    def __post_init__(self) -> None:
        is_ordered = (
            self.train_label_end
            < self.validation_start
            <= self.validation_label_end
            < self.test_start
        )
        _require(is_ordered, "train, validation and test periods overlap")


@dataclass(frozen=True)
class Fold:
    """A backtest fold: train on labels known by a cutoff date, validate on a later range of forecast origins."""

    name: str
    train_label_end: date
    validation_start: date
    validation_end: date

    def __post_init__(self) -> None:
        _require(
            self.train_label_end < self.validation_start,
            f"{self.name} leaks labels into validation",
        )
        _require(
            self.validation_start <= self.validation_end,
            f"{self.name} validates no day",
        )


# Four quarterly expanding-window folds, each training on all data before its quarter.
FOLDS = (
    Fold("fold_1", date(2010, 9, 30), date(2010, 10, 1), date(2010, 12, 23)),
    Fold("fold_2", date(2010, 12, 31), date(2011, 1, 1), date(2011, 3, 23)),
    Fold("fold_3", date(2011, 3, 31), date(2011, 4, 1), date(2011, 6, 23)),
    Fold("fold_4", date(2011, 6, 30), date(2011, 7, 1), date(2011, 9, 23)),
)


# Each scoring task holds the entire model in memory, at 32 bytes per node.
MAX_MODEL_NODES = 1 << 24


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters. Splits use the edges of at most ``bins`` quantile bins per feature.

    ``trees_per_round`` trees fit their leaf values to the same residuals; 1 recomputes residuals for every tree.
    """

    loss: str = "absolute"
    trees: int = 120
    learning_rate: float = 0.05
    leaves: int = 31
    min_leaf_rows: int = 50
    max_depth: int | None = None
    row_share: float = 1.0
    feature_share: float = 0.8
    l1_penalty: float = 0.0
    l2_penalty: float = 0.0
    bins: int = 64
    trees_per_round: int = 8

    def __post_init__(self) -> None:
        _require(self.loss in ("absolute", "poisson"), f"unknown loss {self.loss!r}")
        sizes = (
            self.trees,
            self.leaves,
            self.min_leaf_rows,
            self.max_depth,
            self.trees_per_round,
        )
        _require(
            all(size is None or size > 0 for size in sizes),
            "boosting sizes must be positive",
        )
        _require(4 <= self.bins <= 256, "boosting takes 4 to 256 bins")
        rates = (self.learning_rate, self.row_share, self.feature_share)
        _require(
            all(0 < rate <= 1 for rate in rates),
            "boosting rate and shares must lie in (0, 1]",
        )


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters (squared error). Each split samples ``feature_share`` of the features."""

    trees: int = 60
    max_depth: int = 16
    min_leaf_rows: int = 20
    feature_share: float = 0.8
    bins: int = 64

    def __post_init__(self) -> None:
        _require(
            min(self.trees, self.max_depth, self.min_leaf_rows) > 0,
            "forest sizes must be positive",
        )
        _require(4 <= self.bins <= 256, "a forest takes 4 to 256 bins")
        _require(0 < self.feature_share <= 1, "the feature share must lie in (0, 1]")
        _require(
            self.trees * 2 ** (self.max_depth + 1) <= MAX_MODEL_NODES,
            "the forest could outgrow one machine",
        )


_FAMILY_PARAMETERS = {
    "baseline": set(),
    "ridge": {"alpha"},
    "forest": {"forest"},
    "boosted": {"boosting"},
    "two_stage": {"boosting", "threshold"},
}


@dataclass(frozen=True)
class Trial:
    """A named model configuration: a model family and exactly the hyperparameters it requires."""

    trial_id: str
    family: str
    alpha: float | None = None
    forest: Forest | None = None
    boosting: Boosting | None = None
    threshold: float | None = None

    def __post_init__(self) -> None:
        _require(
            self.family in _FAMILY_PARAMETERS, f"unknown model family {self.family!r}"
        )
        required_params = _FAMILY_PARAMETERS[self.family]
        _require(
            set(self.parameters) == required_params,
            f"{self.trial_id} must set exactly {sorted(required_params)}",
        )
        _require(self.alpha is None or self.alpha > 0, "alpha must be positive")
        _require(
            self.threshold is None or 0 < self.threshold < 1,
            "the threshold must lie in (0, 1)",
        )

    @property
    def parameters(self) -> dict[str, Any]:
        """The configured hyperparameters as a plain dict."""
        configured = {
            name: value for name, value in asdict(self).items() if value is not None
        }
        return {
            name: value
            for name, value in configured.items()
            if name not in ("trial_id", "family")
        }


# The models compared in the holdout, backtest and tuning experiments.
BASELINE = Trial("historical_7d_sum", "baseline")
MAIN_MODEL = Trial(
    "l1_more_trees",
    "boosted",
    boosting=Boosting(trees=240, row_share=0.8, l1_penalty=0.1, l2_penalty=1.0),
)
POISSON_MODEL = Trial("poisson_count", "boosted", boosting=Boosting(loss="poisson"))
_QUICK_BOOSTING = Boosting(
    trees=80, learning_rate=0.1, min_leaf_rows=30, feature_share=1.0, l2_penalty=1.0
)

HOLDOUT_TRIALS = (
    BASELINE,
    Trial("ridge_1", "ridge", alpha=1.0),
    Trial("ridge_100", "ridge", alpha=100.0),
    Trial("forest", "forest", forest=Forest()),
    Trial("boosted_15", "boosted", boosting=replace(_QUICK_BOOSTING, leaves=15)),
    Trial("boosted_31", "boosted", boosting=replace(_QUICK_BOOSTING, leaves=31)),
)
BACKTEST_TRIALS = (
    BASELINE,
    Trial(
        "rf_regularized",
        "forest",
        forest=Forest(trees=40, max_depth=12, min_leaf_rows=40, feature_share=0.7),
    ),
    Trial("rf_deeper", "forest", forest=Forest(trees=50)),
    Trial("boosted_l1", "boosted", boosting=Boosting()),
    Trial("two_stage_t0.35", "two_stage", boosting=Boosting(), threshold=0.35),
    Trial("two_stage_t0.5", "two_stage", boosting=Boosting(), threshold=0.5),
    Trial("two_stage_t0.65", "two_stage", boosting=Boosting(), threshold=0.65),
)
TUNING_TRIALS = (
    BASELINE,
    Trial("incumbent", "boosted", boosting=Boosting()),
    MAIN_MODEL,
    Trial(
        "l1_capacity",
        "boosted",
        boosting=replace(MAIN_MODEL.boosting, trees=200, leaves=63, min_leaf_rows=30),
    ),
    Trial(
        "l1_regularized",
        "boosted",
        boosting=Boosting(
            trees=200,
            learning_rate=0.04,
            leaves=15,
            min_leaf_rows=80,
            max_depth=8,
            row_share=0.8,
            l1_penalty=0.5,
            l2_penalty=2.0,
        ),
    ),
    POISSON_MODEL,
)


@dataclass(frozen=True)
class TrainingSettings:
    """Experiment settings. ``incumbent_id`` identifies the tuning trial that reproduces a backtest trial."""

    seed: int = 42
    folds: tuple[Fold, ...] = FOLDS
    holdout_trials: tuple[Trial, ...] = HOLDOUT_TRIALS
    backtest_trials: tuple[Trial, ...] = BACKTEST_TRIALS
    tuning_trials: tuple[Trial, ...] = TUNING_TRIALS
    incumbent_id: str = "incumbent"
    main_model: Trial = MAIN_MODEL
    poisson_model: Trial = POISSON_MODEL
    sample_rows: int = 150_000
    smoke_sample_rows: int = 1_000
    imputed_forest: Forest = Forest(
        trees=80, max_depth=12, min_leaf_rows=3, feature_share=1.0
    )
    imputed_train_end: date = date(2011, 11, 20)

    def __post_init__(self) -> None:
        _require(
            len({fold.name for fold in self.folds}) == len(self.folds) > 0,
            "folds need distinct names",
        )
        for earlier, later in zip(self.folds, self.folds[1:]):
            _require(
                earlier.validation_end < later.validation_start,
                f"{earlier.name} overlaps {later.name}",
            )
            _require(
                earlier.train_label_end <= later.train_label_end,
                f"{later.name} does not expand",
            )
        for trials in (self.holdout_trials, self.backtest_trials, self.tuning_trials):
            _require(
                len({trial.trial_id for trial in trials}) == len(trials),
                "trial ids must not repeat",
            )
            baseline_count = sum(trial.family == "baseline" for trial in trials)
            _require(
                baseline_count == 1 < len(trials),
                "an experiment needs one baseline and another trial",
            )
        tuning_ids = [trial.trial_id for trial in self.tuning_trials]
        _require(
            self.incumbent_id in tuning_ids,
            "the incumbent must be one of the tuning trials",
        )

    @property
    def fold_names(self) -> list[str]:
        return [fold.name for fold in self.folds]


@dataclass(frozen=True)
class MonitoringPolicy:
    """Drift, degradation and retraining thresholds for weekly windows of live predictions.

    The retraining trigger evaluates each model version's latest window. Under steady traffic that window's
    labels are still pending; ``mature_only`` uses the latest window with enough labels instead.
    """

    window_days: int = 7
    min_window_rows: int = 30
    min_labelled_rows: int = 30
    psi_alert: float = 0.2
    tvd_alert: float = 0.2
    mae_ratio_alert: float = 1.25
    mae_increase_alert: float = 2.0
    retrain_streak: int = 2
    mature_only: bool = False
    real_data_kinds: tuple[str, ...] = (REAL_DATA,)
    holdout_start_share: float = 0.8
    min_retraining_dates: int = 3
    min_retraining_rows: int = 100
    min_train_rows: int = 50
    min_holdout_rows: int = 20

    def __post_init__(self) -> None:
        _require(self.window_days > 0, "windows must be at least a day long")
        _require(
            0 < self.holdout_start_share < 1,
            "the holdout must start inside the labelled dates",
        )


@dataclass(frozen=True)
class ServiceObjectives:
    """Service level objectives (SLOs) for the scoring service."""

    max_p50_ms: float = 100.0
    max_p95_ms: float = 250.0
    min_requests_per_second: float = 20.0
    max_error_pct: float = 1.0
    records_per_request: int = 1


@dataclass(frozen=True)
class GatePolicy:
    """Backtest and benchmark criteria a model must meet before deployment."""

    min_fold_wins: int = 3
    max_regression_pct: float = 0.0
    max_p50_ms: float = 200.0
    max_p95_ms: float = 500.0
    min_predictions_per_second: float = 100.0
    batch_size: int = 32
    concurrency: int = 4
    min_requests: int = 30
    max_age_hours: int = 24


@dataclass(frozen=True)
class ReleaseSettings:
    """Client-facing metadata and batch size limit for an exported model."""

    model_name: str = "weekly-units"
    data_kind: str = REAL_DATA
    max_batch_size: int = 64


@dataclass(frozen=True)
class StreamSettings:
    """Streaming micro-batch settings. Without a file limit, batches are sized in bytes to suit the cluster.

    The first run partitions its history into ``buckets`` by request id, defaulting to one bucket per core.
    """

    max_files_per_batch: int | None = None
    max_label_delay_days: int = 30
    buckets: int | None = None

    def __post_init__(self) -> None:
        _require(
            self.buckets is None or self.buckets > 0,
            "a stream needs at least one bucket",
        )


@dataclass(frozen=True)
class Settings:
    """Top-level job configuration.

    ``strict`` raises on violations that would otherwise be quarantined or reported. ``run_time`` is the
    reference timestamp for age and maturity checks, which keeps reruns deterministic.
    ``workbook_name`` is the file to extract from each archive, or ``None`` if workbooks are not archived.
    """

    strict: bool = False
    horizon_days: int = 7
    non_product_codes: tuple[str, ...] = NON_PRODUCT_CODES
    workbook_name: str | None = "ledger.xlsx"
    scoring_origin: date = date(2011, 12, 4)
    run_time: datetime = datetime(2011, 12, 19, tzinfo=timezone.utc)
    features: FeatureSettings = FeatureSettings()
    splits: SplitSettings = SplitSettings()
    training: TrainingSettings = TrainingSettings()
    monitoring: MonitoringPolicy = MonitoringPolicy()
    service: ServiceObjectives = ServiceObjectives()
    gates: GatePolicy = GatePolicy()
    release: ReleaseSettings = ReleaseSettings()
    streams: StreamSettings = StreamSettings()

    def __post_init__(self) -> None:
        _require(self.horizon_days > 0, "the horizon must be positive")
        _require(self.run_time.tzinfo is not None, "the run time needs a UTC offset")

    @property
    def last_validation_origin(self) -> date:
        """The latest forecast origin whose label window ends within the validation period."""
        return self.splits.validation_label_end - timedelta(days=self.horizon_days)

    def digest(self, *sections: str) -> str:
        """Return a checksum of the given sections, used to detect stale results."""
        document = to_document(self)
        serialized = json.dumps(
            {name: document[name] for name in sections}, sort_keys=True
        )
        return hashlib.sha256(serialized.encode()).hexdigest()


DEFAULTS = Settings()


def to_document(settings: Any) -> dict[str, Any]:
    """Serialize a settings object to a JSON-compatible dict."""
    return json.loads(json.dumps(asdict(settings), default=lambda dt: dt.isoformat()))


def from_document(target_type: Any, value: Any, base: Any = None) -> Any:
    """Deserialize JSON values into ``target_type``; omitted keys keep their value from ``base``."""
    if value is None:
        return None
    if get_origin(target_type) is UnionType:
        return from_document(get_args(target_type)[0], value, base)
    if get_origin(target_type) is tuple:
        return tuple(from_document(get_args(target_type)[0], item) for item in value)
    if target_type in (date, datetime):
        return target_type.fromisoformat(value)
    if not is_dataclass(target_type):
        accepted_types = (int, float) if target_type is float else (target_type,)
        _require(
            type(value) in accepted_types,
            f"expected {target_type.__name__}, got {value!r}",
        )
        return target_type(value)
    unknown_keys = sorted(set(value) - {field.name for field in fields(target_type)})
    _require(not unknown_keys, f"{target_type.__name__} has no setting {unknown_keys}")
    hints = get_type_hints(target_type)
    kwargs = {
        name: from_document(hints[name], item, getattr(base, name, None))
        for name, item in value.items()
    }
    return target_type(**kwargs) if base is None else replace(base, **kwargs)
