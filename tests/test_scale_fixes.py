"""Exactness where numbers are large, infinite or awkwardly named."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.functions.numeric import parse_decimal
from flowlens.operators import outliers, sampling, transforms
from flowlens.operators.clean import distinct_flows
from flowlens.operators.selection import exact_quantiles
from flowlens.plans.prepare import stored_scores


def test_quotas_are_exact_for_large_classes(spark):
    sizes = spark.createDataFrame([(0, 2_250_002), (1, 249_999), (2, 500_000)], "class_id int, n long")
    got = {r.class_id: r.train for r in sampling.split_quotas(sizes).collect()}
    assert got == {0: 1_800_001, 1: 199_999, 2: 400_000}


def test_quartiles_beside_infinite_values(spark):
    rows = spark.range(30_000).select(F.lit("a").alias("key"), F.when(F.col("id") == 7, float("inf"))
                                      .otherwise(F.col("id").cast("double")).alias("value"))
    finite = np.delete(np.arange(30_000.0), 7)  # the infinite value ranks last
    n, quartiles = exact_quantiles(rows, [0.25, 0.5, 0.75])["a"]
    assert n == 30_000
    assert quartiles == [np.interp(p * 29_999, np.arange(29_999), finite) for p in (0.25, 0.5, 0.75)]


def test_indicators_of_values_that_differ_in_case_or_hold_dots(spark):
    rows = spark.createDataFrame([(1, "tcp"), (2, "TCP"), (3, "a.b"), (4, None)], "row_id long, proto string")
    found, names = transforms.apply_one_hot(rows, transforms.collect_vocabulary(rows, ["proto"]))
    assert list(names.values()) == ["proto_TCP", "proto_a.b", "proto_tcp"]
    assert [list(r)[1:] for r in found.orderBy("row_id").collect()] == [[0, 0, 1], [1, 0, 0], [0, 1, 0], [0, 0, 0]]


def test_label_index_refuses_unseen_classes(spark):
    index = transforms.index_labels(spark.createDataFrame([(2,), (7,), (2,)], "class_id int"))
    rows = spark.createDataFrame([(1, 7), (2, 2)], "row_id long, class_id int")
    found = transforms.apply_label_index(rows, index)
    assert {r.row_id: r.label_index for r in found.collect()} == {1: 1, 2: 0}
    unseen = spark.createDataFrame([(3, 5)], "row_id long, class_id int")
    with pytest.raises(Exception, match="class not in the label index: 5"):
        transforms.apply_label_index(unseen, index).collect()


def test_outlier_scores_need_no_join(spark, capsys):
    rows = spark.range(500).select(F.col("id").alias("row_id"), F.sqrt("id").alias("a"))
    scored = outliers.isolation_scores(rows, ["a"], trees=10)
    assert scored.columns == ["row_id", "a", "score"]
    scored.explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan and "Join" not in plan and "Exchange" not in plan


def test_box_cox_does_not_depend_on_partitions(spark):
    values = [(float(v), None if i % 7 == 0 else float(v) ** 3, 2.0)
              for i, v in enumerate(np.random.default_rng(3).lognormal(0.0, 1.0, 900))]
    df = spark.createDataFrame(values, "a double, b double, c double")
    one, many = (transforms.fit_box_cox(df.repartition(n), ["a", "b", "c"]) for n in (1, 7))
    assert one["c"] == 1.0 and all(abs(one[c] - many[c]) < 1e-3 for c in one)


def test_text_numbers_with_outer_blanks_are_read(spark):
    texts = [" 12 ", "\t1.5e2\n", ".5", "-3.", "", " ", "NaN", "Infinity", "1e999", "0x10", "1d", "1 2", None]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", parse_decimal("t").alias("x"))
    assert {r.i: r.x for r in found.collect() if r.x is not None} == {0: 12.0, 1: 150.0, 2: 0.5, 3: -3.0}


def test_flows_recorded_once_are_not_grouped(spark):
    raw = spark.createDataFrame([(1, 2, "b"), (1, 1, "c"), (2, 1, "x"), (None, 3, "y"), (None, 3, "z")],
                                "flow_id long, shard int, srcip string")
    flows = distinct_flows(raw)
    assert sorted(tuple(r) for r in flows.select("srcip", "row_id", "shard", "n_copies").collect()) == [
        ("c", 1, 1, 2), ("x", 2, 1, 1), ("y", None, 3, 2)]
    assert "LeftAnti" in flows._jdf.queryExecution().optimizedPlan().toString()


def test_isolation_forest_reads_the_rows_for_its_samples_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def value(key):
        seen.add(1)
        return float(key % 17)

    rows = spark.range(500).select(F.col("id").alias("row_id"), F.udf(value, "double")("id").alias("x"))
    outliers.fit_isolation_forest(rows, ["x"], trees=3, sample=8)
    assert seen.value == 500


def test_threshold_reads_only_the_scores(spark):
    scored = stored_scores(spark.range(10).select("id", F.lit(0.5).alias("score"), F.lit("wide").alias("rest")))
    assert "ReadSchema: struct<score:double>" in scored.select("score")._jdf.queryExecution().executedPlan().toString()


def test_path_lengths_follow_each_tree_to_its_leaf():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 4))
    nodes = outliers._grow(x[:64], rng, 6)
    names = ("node", "feature", "threshold", "left", "right", "size", "depth")
    forest = {n: np.array(v) for n, v in zip(names, zip(*nodes))} | {"roots": np.array([0]), "max_depth": 6}
    forest["leaf_path"] = forest["depth"] + np.array([outliers.average_path(s) for s in forest["size"]])

    def walk(row, node=0):
        _, feature, threshold, left, right, _, _ = nodes[node]
        return node if feature < 0 else walk(row, left if row[feature] < threshold else right)

    assert outliers.path_lengths(forest, x).tolist() == [forest["leaf_path"][walk(row)] for row in x]
