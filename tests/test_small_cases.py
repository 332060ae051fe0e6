"""Known answers on small hand-made inputs."""

import math

import pytest
from pyspark.sql import functions as F

from flowlens.functions.labels import encode_label
from flowlens.functions.numeric import parse_decimal
from flowlens.operators import metrics, profile, sampling, transforms
from flowlens.operators.smote import smote


def test_label_rules(spark):
    rows = [(None,), (" Fuzzers ",), ("Backdoors",), ("\tDoS",), ("Unlisted",), (" ",),
            (" Exploits",), ("Generic​",)]
    df = spark.createDataFrame(rows, "attack_cat string")
    got = [r[0] for r in df.select(encode_label("attack_cat")).collect()]
    assert got == [6, 4, 1, 2, None, None, 3, None]


def test_plain_decimal_parsing(spark):
    texts = [" 12 ", "1e3", "+5", "0x000b", "-", " ", "", "1d", "1f", "0x1p3", "NaN", "inf", "-2.5", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = [r[0] for r in df.select(parse_decimal("raw")).collect()]
    assert got == [12.0, 1000.0, 5.0, None, None, None, None, None, None, None, None, None, -2.5, 0.5]


@pytest.fixture
def six(spark):
    return spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 10, 50)], "x double")


def test_statistics(spark, six):
    sd = transforms.fit_standard(six, ["x"])["x"][1]
    assert math.isclose(sd, 17.384540, rel_tol=1e-6)
    skew = profile.skewness_table(profile.long_values(six, ["x"])).first()["skewness"]
    assert math.isclose(skew, 2.306746, rel_tol=1e-6)
    box = profile.box_stats(six, ["x"]).first()
    assert (box.q1, box.median, box.q3) == (2.25, 3.5, 8.5)
    assert (box.whisker_low, box.whisker_high, box.n_outliers) == (1.0, 10.0, 1)
    med, iqr = transforms.fit_robust(six, ["x"])["x"]
    assert (med, iqr) == (3.5, 6.25)


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([(7.0,)] * 5, "x double")
    for fit in (transforms.fit_standard, transforms.fit_minmax, transforms.fit_robust):
        out = transforms.apply_affine(df, fit(df, ["x"])).collect()
        assert all(r.x == 0.0 for r in out)
    assert profile.skewness_table(profile.long_values(df, ["x"])).first()["skewness"] == 0.0


def test_rebalancing_sizes(spark):
    rows = []
    rid = 0
    for cls, n in ((0, 100), (1, 21), (2, 10), (3, 6)):
        for i in range(n):
            rid += 1
            rows.append((rid, cls, [float(i), float(i * i % 7)]))
    df = spark.createDataFrame(rows, "row_id long, class_id int, features array<double>")
    plan = sampling.rebalance_plan(sampling.class_sizes(df)).collect()
    targets = {r.class_id: r.target for r in plan}
    assert set(targets.values()) == {15}
    kept = sampling.undersample(df, targets)
    out = smote(kept, targets)
    counts = {r.class_id: r["count"] for r in out.groupBy("class_id").count().collect()}
    assert counts == {0: 15, 1: 15, 2: 15, 3: 15}
    synth = out.where("synthetic")
    assert synth.count() == 14
    assert synth.where(F.col("row_id") >= 0).count() == 0
    assert out.select("row_id").distinct().count() == 60


@pytest.fixture
def predictions(spark):
    # Six made-up predictions: row 5 is a tie and class 2 is never predicted.
    rows = [(1, 0, 0, [0.7, 0.2, 0.1]), (2, 0, 0, [0.5, 0.3, 0.2]), (3, 0, 1, [0.3, 0.6, 0.1]),
            (4, 1, 1, [0.2, 0.6, 0.2]), (5, 1, 0, [0.4, 0.4, 0.2]), (6, 2, 1, [0.2, 0.5, 0.3])]
    df = spark.createDataFrame(rows, "flow_id long, class_id int, prediction int, probability array<double>")
    return df.withColumn("model", F.lit("m")).withColumn("logits", F.lit(None).cast("array<double>"))


def test_hard_label_metrics(predictions):
    pairs = metrics.pair_counts(predictions)
    cm = {(r.true_class, r.predicted_class): r["count"] for r in metrics.confusion_matrix(pairs).collect()}
    assert [[cm[(t, p)] for p in range(3)] for t in range(3)] == [[2, 1, 0], [1, 1, 0], [0, 1, 0]]
    assert metrics.accuracy(pairs).first().accuracy == 0.5
    assert metrics.label_mse(predictions).first().label_mse == 0.5
    f1 = {r.class_id: r.f1 for r in metrics.per_class(pairs).collect()}
    assert [round(f1[c], 6) for c in range(3)] == [0.666667, 0.4, 0.0]
    w = metrics.weighted_metrics(pairs).first()
    assert [round(x, 6) for x in (w.precision, w.recall, w.f1)] == [0.444444, 0.5, 0.466667]
    auc = {r.class_id: r.auc for r in metrics.roc_from_labels(pairs).collect()}
    assert [round(auc[c], 6) for c in range(3)] == [0.666667, 0.5, 0.5]
    assert metrics.roc_micro(pairs).first().auc == 0.625


def test_score_metrics(predictions, spark):
    auc = {r.class_id: r.auc for r in metrics.roc_from_scores(predictions).collect()}
    assert [round(auc[c], 6) for c in range(3)] == [0.888889, 0.6875, 1.0]
    loss = metrics.focal_loss(predictions).first()
    assert loss.input == "probability" and round(loss.mean_loss, 6) == 0.299480
    by_class = [metrics.focal_loss(predictions, alpha={c: 1.0 if c == k else 0.0 for c in range(3)}).first().sum_loss
                for k in range(3)]
    assert abs(sum(by_class) - loss.sum_loss) < 1e-12 and min(by_class) > 0
    weights = {r.class_id: r.weight for r in profile.class_weights(predictions).collect()}
    assert [round(weights[c], 6) for c in range(3)] == [0.666667, 1.0, 2.0]


def test_roc_curve_ends_at_one(predictions):
    pts = metrics.roc_curve_points(predictions).where(F.col("threshold").isNotNull())
    for c in (0, 1, 2):
        rows = sorted(pts.where(F.col("class_id") == c).collect(), key=lambda r: -r.threshold)
        tprs = [r.tpr for r in rows]
        fprs = [r.fpr for r in rows]
        assert tprs == sorted(tprs) and fprs == sorted(fprs)
        assert (tprs[-1], fprs[-1]) == (1.0, 1.0)


def test_box_stats_with_infinite_values(spark):
    # 1, 2, 3, 4, 100, inf: q1 2.25, q3 76, fences -108.375 and 186.625.
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (float("inf"),)], "x double")
    box = profile.box_stats(df, ["x"]).first()
    assert (box.q1, box.q3, box.whisker_low, box.whisker_high, box.n_outliers) == (2.25, 76.0, 1.0, 100.0, 1)
    # Quartiles of 1, inf, inf, inf give a NaN upper fence: no value counts as beyond it.
    df = spark.createDataFrame([(1.0,)] + [(float("inf"),)] * 3, "x double")
    assert profile.box_stats(df, ["x"]).first().n_outliers == 0
