"""Preparation presets and models on the smallest table folder."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.plans import jobs, models
from flowlens.plans.prepare import prepare
from support import tables_dir

FEATURES = {"balanced": 46, "neural": 42, "base": 36}


@pytest.fixture(scope="module")
def clean(spark):
    return jobs.cleaned(spark, tables_dir("sf0.001")).flows.persist()


@pytest.mark.parametrize("preset", sorted(FEATURES))
def test_preset_shapes(spark, clean, preset):
    result = prepare(clean, preset, trees=20)
    rows = result.rows.collect()
    assert len(result.feature_names) == FEATURES[preset]
    assert all(len(r.features) == FEATURES[preset] for r in rows)
    assert "Label" not in result.feature_names and "row_id" not in result.feature_names
    train = np.array([r.features for r in rows if r.split == "train"])
    assert np.allclose(train.mean(axis=0), 0.0, atol=1e-9)
    test_ids = [r.row_id for r in rows if r.split == "test"]
    assert min(test_ids) >= 0
    removed = sum(r.removed for r in result.removed_per_class.collect())
    assert 0 < removed <= 0.02 * clean.count() + 1
    if preset == "balanced":
        counts = {}
        for r in rows:
            if r.split == "train":
                counts[r.class_id] = counts.get(r.class_id, 0) + 1
        assert len(set(counts.values())) == 1
    else:
        kept = {r.row_id for r in rows}
        assert len(kept) == len(rows)


def test_one_hot_preset_names(spark, clean):
    result = prepare(clean, "one_hot", trees=20)
    names = result.feature_names
    indicators = [n for n in names if n.split("_")[0] in ("proto", "state", "service")
                  and n not in ("state_ttl",)]
    assert names[-len(indicators):] == indicators
    assert indicators == sorted(indicators, key=lambda n: (["proto", "state", "service"].index(n.split("_")[0]), n))


def test_decision_tree_predicts_every_test_row(spark):
    where = tables_dir("sf0.001")
    preds = models.decision_tree(spark, where)
    prepared = jobs.prepare_balanced(spark, where)
    test_ids = {r.row_id for r in prepared.where("split = 'test'").collect()}
    rows = preds.collect()
    assert {r.row_id for r in rows} == test_ids
    train_classes = {r.class_id for r in prepared.where("split = 'train'").select("class_id").distinct().collect()}
    assert {r.prediction for r in rows} <= train_classes
    assert all(len(r.probability) == 10 for r in rows)
    assert all(r.prediction == int(np.argmax(r.probability)) for r in rows)
