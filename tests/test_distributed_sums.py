"""Running sums, kernel sums and streaming state checked against brute force."""

import math
import os
import random
import tempfile

import numpy as np
from pyspark.sql import functions as F

from flowlens.operators import metrics, profile
from flowlens.sources.flows import read_catalog, read_flow_records


def _brute_auc(pairs, cls):
    pos = [p[cls] for t, p in pairs if t == cls]
    neg = [p[cls] for t, p in pairs if t != cls]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_roc_with_crowded_scores_matches_pair_count(spark):
    # Most scores sit in a sliver near zero, a few repeat exactly, as a
    # confident model's probabilities do.
    rnd = random.Random(7)
    rows, pairs = [], []
    for i in range(600):
        t = rnd.randrange(3)
        raw = [rnd.random() * 1e-4 for _ in range(3)]
        if i % 5 == 0:
            raw[t] = 0.5
        elif i % 3 == 0:
            raw[t] += rnd.random()
        if i % 11 == 0:
            raw = [1e-5, 1e-5, 1e-5]
        total = sum(raw)
        p = [x / total for x in raw]
        rows.append(("m", i, t, int(np.argmax(p)), p))
        pairs.append((t, p))
    preds = spark.createDataFrame(
        rows, "model string, flow_id long, class_id int, prediction int, probability array<double>")
    got = {r["class_id"]: r["auc"] for r in metrics.roc_from_scores(preds).collect()}
    for cls in range(3):
        assert math.isclose(got[cls], _brute_auc(pairs, cls), rel_tol=1e-12)
    curve = metrics.roc_curve_points(preds).where(F.col("threshold").isNotNull()).collect()
    for r in rnd.sample(curve, 40):
        cls, thr = r["class_id"], r["threshold"]
        pos = [p[cls] for t, p in pairs if t == cls]
        neg = [p[cls] for t, p in pairs if t != cls]
        assert math.isclose(r["tpr"], sum(s >= thr for s in pos) / len(pos), abs_tol=1e-12)
        assert math.isclose(r["fpr"], sum(s >= thr for s in neg) / len(neg), abs_tol=1e-12)


def test_density_matches_direct_sum(spark):
    rnd = random.Random(3)
    values = [rnd.choice([0.0, 1.0, 1.0, 2.5]) for _ in range(300)] + \
             [rnd.gauss(5, 2) for _ in range(300)] + [None, float("nan"), 40.0]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    got = sorted(profile.density_curve(df, ["x"]).collect(), key=lambda r: r["point"])
    clean_v = np.array([v for v in values if v is not None and not math.isnan(v)])
    n, lo, hi = clean_v.size, clean_v.min(), clean_v.max()
    h = clean_v.std(ddof=1) * n ** (-0.2)
    q1, q3 = np.percentile(clean_v, [25, 75])
    _, bw = profile.bin_layout(n, lo, hi, q1, q3)
    assert len(got) == profile.DENSITY_POINTS
    for r in got[::17]:
        x = lo + r["point"] * (hi - lo) / (profile.DENSITY_POINTS - 1)
        direct = bw / (h * math.sqrt(2 * math.pi)) * np.exp(-(x - clean_v) ** 2 / (2 * h * h)).sum()
        assert math.isclose(r["density"], direct, rel_tol=1e-9, abs_tol=1e-12)
