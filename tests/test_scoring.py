"""Scoring with networks trained elsewhere, and column helpers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.operators.clean import drop_columns, select_numeric


def _fixed_network():
    # Fixed weights standing in for a network trained elsewhere.
    w = np.arange(12, dtype=np.float32).reshape(4, 3) / 10 - 0.5
    b = np.array([0.1, -0.2, 0.05], dtype=np.float32)

    def load():
        return lambda x: x.reshape(x.shape[0], -1) @ w + b

    return load, w, b


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "n long, s string, x double")
    assert select_numeric(df).columns == ["n", "x"]
    assert drop_columns(df, ["s", "swim"], strict=False).columns == ["n", "x"]
    with pytest.raises(ValueError):
        drop_columns(df, ["s", "swim"])
