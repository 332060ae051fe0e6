"""What the model and outlier jobs promise about their results, on the small tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from support import tables_dir

from flowlens.plans import jobs, models
from flowlens.session import path_exists


def test_stored_tree_scores_every_prepared_row(spark):
    where = tables_dir("sf0.001")
    tested = models.decision_tree(spark, where)
    model = models._model_path(spark, where, "decision_tree")
    assert path_exists(spark, f"{model}/data/_SUCCESS")
    scored = models.predict(spark, where)
    assert scored.count() == jobs.prepare_balanced(spark, where).count()
    columns = ["row_id", "prediction"]
    assert tested.count() > 0
    assert tested.select(columns).exceptAll(scored.where("split = 'test'").select(columns)).count() == 0


def test_boosting_beats_the_largest_class(spark):
    where = tables_dir("sf0.001")
    tested = models.boosted_trees(spark, where)
    right, largest, n = tested.agg(F.sum((F.col("prediction") == F.col("class_id")).cast("int")),
                                   F.sum((F.col("class_id") == 6).cast("int")), F.count("*")).first()
    assert n == jobs.prepare_neural(spark, where).where("split = 'test'").count()
    assert right > largest


def test_experiment_report_counts_the_test_rows(spark):
    where = tables_dir("sf0.001")
    report = {r.row: r for r in models.run_experiment(spark, where).collect()}
    tests = jobs.prepare_balanced(spark, where).where("split = 'test'").count()
    assert report["weighted avg"].support == tests
    assert all(0 <= r.precision <= 1 for r in report.values() if r.precision is not None)


def test_encoder_gives_64_values_for_every_row(spark):
    where = tables_dir("sf0.001")
    latent = models.encode_features(spark, where)
    assert latent.count() == jobs.prepare_base(spark, where).count()
    assert latent.where((F.size("latent") != 64) | (F.array_min("latent") < 0)).count() == 0


def test_removed_outliers_are_one_in_a_hundred(spark):
    where = tables_dir("sf0.001")
    found = jobs.outlier_removals(spark, where).agg(F.sum("rows").alias("n"), F.sum("removed").alias("removed")).first()
    kept = jobs.drop_outliers(spark, where)
    assert 0 < found.removed <= found.n / 100 + 1
    assert kept.count() == found.n - found.removed


def test_results_of_two_inputs_stay_apart(spark):
    first = jobs.ingest_flows(spark, tables_dir("sf0.001"))
    n = first.count()
    other = jobs.ingest_flows(spark, tables_dir("odd"))
    assert other.count() != n and first.count() == n
    assert {os.path.dirname(f) for f in first.inputFiles()}.isdisjoint(os.path.dirname(f) for f in other.inputFiles())
