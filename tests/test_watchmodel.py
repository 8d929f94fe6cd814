"""Tests for watch model persistence and training config validation."""

import datetime
from math import log, sqrt

import pytest

from tests.building import view, write_dataset
from viewtrail.watchmodel.settings import TrainingConfig
from viewtrail.watchmodel.training import WatchModel


def test_load_rejects_partially_saved_model(spark, tmp_path):
    df = spark.range(1)
    WatchModel(df, df).save(str(tmp_path))
    with pytest.raises(Exception, match="stop"):
        WatchModel(df.selectExpr("int(raise_error('stop')) AS id"), df).save(
            str(tmp_path)
        )
    with pytest.raises(ValueError, match="not saved to the end"):
        WatchModel.load(spark, str(tmp_path))


@pytest.mark.parametrize(
    "wrong",
    [
        {"keep_fraction": 2},
        {"smoothing": -1},
        {"watched_scope": "test"},
        {"left_out": "x"},
    ],
)
def test_rejects_invalid_training_config(wrong):
    with pytest.raises(ValueError):
        TrainingConfig(**wrong)
