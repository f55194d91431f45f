import json
from dataclasses import replace
from datetime import date
from unittest.mock import Mock

import pytest

from shelfcast import __main__ as cli
from shelfcast.errors import SettingsError
from shelfcast.session import shared_dir
from shelfcast.settings import DEFAULTS, FOLDS, Settings, from_document, to_document
from tests.support import day, write_tables


def test_settings_round_trip_through_json():
    assert (
        from_document(Settings, json.loads(json.dumps(to_document(DEFAULTS))))
        == DEFAULTS
    )


def test_partial_config_overrides_only_specified_fields():
    settings = from_document(
        Settings,
        {"splits": {"test_start": "2011-10-08"}, "features": {"lags": [2]}},
        DEFAULTS,
    )
    assert settings.splits == replace(DEFAULTS.splits, test_start=date(2011, 10, 8))
    assert settings.features.names[2:4] == ["sales_lag_2", "sales_rolling_sum_7"]
    assert settings.digest("splits") != DEFAULTS.digest("splits")
    assert settings.digest("monitoring") == DEFAULTS.digest("monitoring")


@pytest.mark.parametrize(
    "changes",
    [
        {"horizon_days": 0},
        {"horizon_days": "7"},
        {"horizon": 7},
        {"run_time": "2011-12-19T00:00:00"},
        {"features": {"warmup_days": 27}},
        {"features": {"lags": [1, 1]}},
        {"splits": {"validation_start": "2011-06-30"}},
        {"training": {"folds": [to_document(FOLDS[1]), to_document(FOLDS[0])]}},
        {
            "training": {
                "folds": [to_document(FOLDS[0]) | {"train_label_end": "2010-10-01"}]
            }
        },
        {"training": {"main_model": {"family": "forest"}}},
        {"training": {"main_model": {"boosting": {"learning_rate": 0}}}},
        {"training": {"incumbent_id": "nobody"}},
    ],
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(SettingsError):
        from_document(Settings, changes, DEFAULTS)


@pytest.mark.parametrize("configured", ["hdfs:///shared", None])
def test_shared_dir_is_resolved_from_session_config(configured):
    options = {
        "spark.checkpoint.dir": configured,
        "spark.sql.warehouse.dir": "hdfs:///warehouse",
    }
    session = Mock(
        **{
            "conf.get.side_effect": options.get,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    shared_dir(session)
    expected = configured or "hdfs:///warehouse/shelfcast-checkpoints"
    session.sparkContext.setCheckpointDir.assert_called_once_with(expected)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])
