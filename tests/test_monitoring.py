import json

import numpy as np
import pytest

from shelfcast.errors import StaleInputError
from shelfcast.models.forecaster import Forecaster
from shelfcast.plans import (
    logs_sql,
    monitoring,
    monitoring_sql,
    retraining,
    retraining_sql,
    scoring_sql,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    frame,
    latest,
    run_sql,
    write_tables,
)
from tests.traffic import TrafficBuilder, bundle, make_feature_spec


@pytest.fixture(scope="module")
def scenario(tmp_path_factory):
    """Write input tables with one model version per monitoring outcome."""
    traffic = TrafficBuilder()
    traffic.weeks("degrading", [0, 0, 0, 15, 15], per_day=40)
    traffic.weeks("unlike its bundle", [0, 8, 8, 8])
    traffic.weeks("little data", [0, 8, 8], per_day=5)
    traffic.weeks("wordy", [0, 8, 8, 8], features='{"lag": "high"}')
    traffic.weeks("labels pending", [0, 8, 8, None])
    traffic.weeks("slightly worse", [1, 2.9, 2.9])
    traffic.weeks("demo", [0, 8, 8], data_kind="synthetic_demo_only")
    traffic.weeks("unlabelled reference", [None, 8, 8])
    traffic.weeks("renamed", [0, 8])
    traffic.week("renamed", 2, 8, model_name="other")
    traffic.weeks("paused", [0, 8])
    traffic.week("paused", 3, 8)
    traffic.week("shifted", 0)
    traffic.week("shifted", 1, None, shift=100)
    traffic.week("shifted", 2, 8, shift=100)
    traffic.week("shifted", 3, 8, shift=100, per_day=4)
    registry = [
        bundle("degrading", [make_feature_spec("lag")]),
        bundle("unlike its bundle", [make_feature_spec("lag")], base_score=2.0),
    ]
    return write_tables(
        tmp_path_factory.mktemp("scenario"), **traffic.tables(), model_bundles=registry
    )


@pytest.fixture(scope="module")
def monitored(spark, scenario, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("monitored")
    monitoring.build_drift_reference(spark, scenario, output_dir / "stored")
    retraining.daily_monitoring_run(
        spark, scenario, output_dir, reference_dir=output_dir / "stored"
    )
    return output_dir


def test_retrain_trigger_requires_checked_version_with_ongoing_degradation(
    spark, monitored
):
    status_df = latest(spark, monitored / "report").read_table("status")
    assert collect_by_key(
        status_df, "model_version", "run_status", "last_streak", "retrain_trigger"
    ) == {
        "degrading": ("checked", 2, True),
        "unlike its bundle": ("checked", 3, True),
        "little data": ("checked", 2, True),
        "wordy": ("checked", 3, True),
        "labels pending": ("checked", 0, False),
        "slightly worse": ("checked", 0, False),
        "paused": ("checked", 1, False),
        "shifted": ("checked", 0, False),
        "demo": ("not_real_data", None, False),
        "unlabelled reference": ("no_reference", None, False),
        "renamed": ("mixed_identity", None, False),
    }


def test_mature_trigger_is_evaluated_at_latest_labelled_week(spark, scenario):
    triggers_df = retraining.mature_retrain_trigger(spark, scenario)
    triggers_by_version = collect_by_key(triggers_df, *triggers_df.columns)
    assert triggers_by_version["labels pending"] == ("checked", 0, 1, 8, 1, 2, True)
    assert triggers_by_version["paused"] == ("checked", 0, 2, 8, 0, 1, False)
    assert triggers_by_version["demo"] == (
        "not_real_data",
        None,
        None,
        None,
        None,
        None,
        False,
    )


def test_alerts_distinguish_data_drift_from_concept_drift(spark, scenario, monitored):
    report = latest(spark, monitored / "report")
    windows_df = report.read_table("windows")

    def collect_windows(version):
        version_df = windows_df.where(windows_df.model_version == version)
        return collect_by_key(
            version_df, "window_no", "window_status", "labels_pending", "alerts"
        )

    assert collect_windows("shifted") == {
        0: ("alert", True, ["data_drift"]),
        1: ("alert", False, ["data_drift", "performance_degradation"]),
        2: ("insufficient_data", False, []),
    }
    concept_drift = (
        "alert",
        False,
        ["performance_degradation", "suspected_concept_drift"],
    )
    assert collect_windows("labels pending") == {
        0: concept_drift,
        1: concept_drift,
        2: ("ok", True, []),
    }
    scores = collect_by_key(
        report.read_table("scores").where("window_no = 0"), "model_version", "score"
    )
    assert (scores["degrading"], scores["shifted"]) == (0, 12.433856)
    assert_same_rows(windows_df, run_sql(scenario, monitoring_sql.DRIFT_CHECK))
    assert collect_by_key(
        report.read_table("identity_changes"), "model_version", "model_name"
    ) == {"renamed": "other"}
    assert (report / "alerts.jsonl").exists()
    problems_df = latest(spark, monitored / "stored").read_table("problems")
    assert problems_df.collect() == [("unlabelled reference", "too_few_labels")]


def test_challenger_learns_new_demand_and_is_saved_for_review(
    spark, scenario, monitored
):
    challengers = latest(spark, monitored / "challengers")
    outcomes_df = challengers.read_table("outcomes")

    assert collect_by_key(
        outcomes_df, "model_version", "outcome", "train_rows", "holdout_rows"
    ) == {
        "degrading": ("trained", 600, 240),
        "unlike its bundle": ("replay_mismatch", 180, 100),
        "little data": ("too_few_rows", 20, 15),
        "wordy": ("non_numeric_features", 180, 100),
    }
    (name,) = (name for name in challengers.names() if name.startswith("challenger-"))
    review = (challengers / name).read_document("review")
    assert review["champion"]["mae"] == 15 and not review["promoted"]
    scored_df = Forecaster.load(challengers / name).transform(
        frame(spark, "lag int", [(0,), (9,)])
    )
    assert collect_by_key(scored_df, "lag", "prediction") == pytest.approx(
        {0: 0, 9: 12}, abs=0.01
    )


def test_retraining_matches_sql_on_real_traffic(spark, small):
    outcomes_df = retraining.retrain_challenger(spark, small)
    expected = run_sql(small, retraining_sql.RETRAINING_OUTCOMES)
    assert_same_rows(outcomes_df.select(expected.column_names), expected)

    sql = f"SELECT model_version, actual FROM ({retraining_sql.SPLIT_OBSERVATIONS}) WHERE split_role = 'train'"
    actuals = run_sql(small, sql).to_pandas().groupby("model_version").actual
    trained_rows = outcomes_df.where("outcome = 'trained'").collect()
    assert trained_rows
    for row in trained_rows:
        version_actuals = actuals.get_group(row.model_version)
        assert row.fit_mae <= (version_actuals - version_actuals.median()).abs().mean()
        assert row.challenger_wins == (row.challenger_mae < row.champion_mae)


def test_retraining_rejects_inputs_changed_since_report(spark, monitored, tiny):
    with pytest.raises(StaleInputError):
        retraining.retrain_challenger(spark, tiny, monitoring_dir=monitored)


def test_daily_run_waits_for_inputs_then_counts_new_labels(spark, data, out):
    assert retraining.daily_monitoring_run(spark, data, out).isEmpty()
    assert latest(spark, out / "pending").read_document("summary")["awaited"] == [
        "prediction_log"
    ]

    traffic = TrafficBuilder()
    traffic.weeks("1", [0, 0])
    for labels in (traffic.labels[:200], traffic.labels):
        write_tables(data, prediction_log=traffic.log, delayed_labels=labels)
        retraining.daily_monitoring_run(spark, data, out)

    report = latest(spark, out / "report")
    assert (
        report.read_document("summary").items()
        >= {"labels": 280, "new_labels": 80, "alerts": 0}.items()
    )
    assert not (report / "alerts.jsonl").exists() and not (out / "challengers").exists()
    assert (
        report.read_document("summary").items()
        >= {"status": "pending", "awaited": ["service_log"]}.items()
    )


def test_retraining_is_pending_without_a_registry(spark, data, out):
    traffic = TrafficBuilder()
    traffic.weeks("1", [0, 8, 8])
    retraining.daily_monitoring_run(
        spark, write_tables(data, **traffic.tables(), service_log=[]), out
    )
    summary = latest(spark, out / "report").read_document("summary")
    assert (summary["status"], summary["awaited"], summary["triggered_versions"]) == (
        "pending",
        ["model_bundles"],
        1,
    )


@pytest.fixture
def odd_features(data):
    traffic = TrafficBuilder()
    reference = [
        {"size": 1, "shelf": "a", "code": 1, "void": None},
        {"size": 2.5, "shelf": "a", "code": "1"},
        {"size": None, "shelf": "b", "code": "null", "flag": True},
        {"shelf": "b", "code": "棚", "flag": [1, "x"]},
    ]
    live = [
        {"size": "2.5", "shelf": "a", "code": "1", "new": 1},
        {"size": True, "code": 1, "void": 0},
    ]
    for index, features in enumerate(reference + live):
        traffic.line(
            str(index),
            features=features,
            log_name="reference" if features in reference else "live",
        )
    return write_tables(data, **traffic.tables())


@pytest.mark.parametrize(
    "name", ["numeric_reference_bins", "categorical_reference_shares", "psi_drift"]
)
def test_results_match_sql_for_missing_null_and_mistyped_features(
    spark, odd_features, name
):
    expected = run_sql(odd_features, getattr(monitoring_sql, name.upper()))
    assert_same_rows(getattr(monitoring, name)(spark, odd_features), expected)


def test_total_variation_counts_null_as_a_category(spark, odd_features):
    distances = collect_by_key(
        monitoring.tvd_drift(spark, odd_features), "feature_name", "tvd"
    )
    assert distances == {"shelf": 0.5, "code": 0.5, "void": 0.5, "flag": 0.5}


def test_equivalent_nested_json_is_canonicalized_to_one_category(spark, data):
    traffic = TrafficBuilder()
    original_json = r"""{"v": {"b": [0.0001, 1.0, 1, -2.5e20, "#1"], "#a": {"y": null, "'x": "'é\":1"}}}"""
    equivalent_json = r"""{"v": {"#a": {"'x": "'\u00e9\":1", "y": null}, "b": [1e-4, 1.00, 1, -25e19, "#1"]}}"""
    traffic.line("then", features=original_json, log_name="reference")
    traffic.line("now", features=equivalent_json)
    write_tables(data, **traffic.tables())

    (category,) = monitoring.categorical_reference_shares(spark, data).collect()
    canonical_json = json.dumps(
        json.loads(original_json)["v"],
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert (
        category.category_json == canonical_json
        and monitoring.tvd_drift(spark, data).first().tvd == 0
    )


def test_decile_edges_are_deduplicated_and_bins_are_left_inclusive(spark, data):
    traffic = TrafficBuilder()
    for index, units in enumerate([0, 0, 0, 0, 0, 0, 0, 1, 1, 4, 9, None]):
        traffic.line(str(index), features={"units": units}, log_name="reference")
    bins_df = monitoring.numeric_reference_bins(
        spark, write_tables(data, **traffic.tables())
    )
    assert collect_by_key(
        bins_df, "bin_no", "lower_edge", "upper_edge", "row_count", "row_share"
    ) == {
        -1: (None, None, 1, 1 / 12),
        0: (None, 0, 0, 0),
        1: (0, 1, 7, 7 / 12),
        2: (1, 4, 2, 2 / 12),
        3: (4, None, 2, 2 / 12),
    }


def test_approximate_quantile_edges_are_within_error_bound(spark, small):
    sql = f"""WITH records AS (SELECT line_no AS id, model_version, features AS record
                               FROM ({logs_sql.OBSERVATIONS}) WHERE log_name = 'reference')
        SELECT model_version, feature_name, list(number) AS numbers FROM ({scoring_sql.RECORD_FIELDS})
        WHERE kind <> 'NULL' GROUP BY ALL HAVING count(number) = count(*)"""
    columns = run_sql(small, sql).to_pydict().values()
    feature_values = {
        (version, name): np.array(values) for version, name, values in zip(*columns)
    }
    edges = monitoring.approx_drift_edges(spark, small).collect()

    assert sorted(row[:3] for row in edges) == [
        (*key, decile) for key in sorted(feature_values) for decile in range(1, 10)
    ]
    for row in edges:
        values = feature_values[row[:2]]
        assert row.value_count == len(values)
        assert (
            np.mean(values < row.edge) - 0.001
            <= row.decile / 10
            <= np.mean(values <= row.edge) + 0.001
        )
