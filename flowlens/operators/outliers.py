"""Isolation-forest anomaly scores and the outlier cut.

Fit: each tree draws ``min(256, n)`` rows without replacement -- the rows
with the smallest seeded draws for that tree. Each row is joined with the trees
for which its draw is small enough to be a candidate, so the per-tree window sees
about a thousand rows whatever the table size. Trees grow in ``applyInPandas`` (one
small group per tree) with a generator seeded by (seed, tree), so the forest
does not depend on partitioning.

Score: the forest (at most trees x 511 nodes) is broadcast and a pandas UDF
adds the score to every row in place, without a shuffle or a join.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.hashing import seeded_uniform
from flowlens.operators.selection import exact_quantiles
from flowlens.session import checkpoint_dir, ship_package

EULER_GAMMA = 0.5772156649
NODE_SCHEMA = ("tree int, node int, feature int, threshold double, left int, right int, "
               "size long, depth int")


def average_path(m: float) -> float:
    """c(m): expected path length of an unsuccessful search among m points."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1) + EULER_GAMMA) - 2.0 * (m - 1) / m


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Nodes (node, feature, threshold, left, right, size, depth); leaves have feature -1."""
    nodes = []

    def build(idx, depth):
        node = len(nodes)
        nodes.append(None)
        sub = x[idx]
        if depth >= max_depth or len(idx) <= 1:
            nodes[node] = (node, -1, 0.0, -1, -1, len(idx), depth)
            return node
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            nodes[node] = (node, -1, 0.0, -1, -1, len(idx), depth)
            return node
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        if go_left.all() or not go_left.any():
            nodes[node] = (node, -1, 0.0, -1, -1, len(idx), depth)
            return node
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        nodes[node] = (node, f, t, left, right, len(idx), depth)
        return node

    build(np.arange(len(x)), 0)
    return nodes


def fit_isolation_forest(df: DataFrame, features: list[str], trees: int = 100,
                         sample: int = 256, seed: int = 42, key: str = "row_id") -> dict:
    """Grow the forest; returns flat node arrays plus psi (the per-tree sample size)."""
    ship_package(df.sparkSession)
    n = df.count()
    psi = min(sample, n)
    max_depth = max(1, math.ceil(math.log2(max(psi, 2))))
    p = 1.0 if n <= 4 * psi + 64 else (4 * psi + 64) / n
    cols = [F.col(c).cast("double").alias(f"f{i}") for i, c in enumerate(features)]
    base = df.select(F.col(key).alias("key"), *cols)
    checkpoint_dir(df.sparkSession)
    numbers = F.broadcast(df.sparkSession.range(trees).select(F.col("id").cast("int").alias("tree")))
    u = seeded_uniform(seed, "iforest", "tree", "key")
    while True:
        ranked = base.join(numbers, u < F.lit(p)).withColumn("r", F.row_number().over(
            Window.partitionBy("tree").orderBy(u, "key")))
        # Some 256 rows a tree, stored because both the check below and the trees read them.
        picked = ranked.where(F.col("r") <= psi).drop("r").checkpoint(eager=True)
        if p >= 1.0:
            break
        full = picked.groupBy("tree").count().where(F.col("count") >= psi).count()
        if full == trees:
            break
        p = min(1.0, p * 4)
    names = [f"f{i}" for i in range(len(features))]

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values("key")
        rng = np.random.default_rng([seed, t])
        nodes = _grow(pdf[names].to_numpy(dtype=float), rng, max_depth)
        out = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left", "right",
                                           "size", "depth"])
        out.insert(0, "tree", t)
        return out

    rows = picked.groupBy("tree").applyInPandas(grow, NODE_SCHEMA).collect()
    table = pd.DataFrame(rows, columns=["tree", "node", "feature", "threshold", "left", "right",
                                        "size", "depth"]).sort_values(["tree", "node"])
    offsets = table.groupby("tree").size().cumsum().shift(fill_value=0)
    shift = table["tree"].map(offsets).to_numpy()
    left = np.where(table["left"] >= 0, table["left"] + shift, -1)
    right = np.where(table["right"] >= 0, table["right"] + shift, -1)
    leaf_path = table["depth"].to_numpy(float) + np.array([average_path(s) for s in table["size"]])
    return {"feature": table["feature"].to_numpy(np.int64), "threshold": table["threshold"].to_numpy(float),
            "left": left.astype(np.int64), "right": right.astype(np.int64), "leaf_path": leaf_path,
            "roots": offsets.to_numpy(np.int64), "psi": psi, "max_depth": max_depth,
            "features": list(features)}


def path_lengths(forest: dict, x: np.ndarray) -> np.ndarray:
    """Mean path length over trees for each row of x (rows x features), some rows at a time, which the processor's cache holds."""
    inner = forest["feature"] >= 0
    own = np.arange(len(inner))
    feature, threshold = np.where(inner, forest["feature"], 0), forest["threshold"]
    # Both children of a node side by side; a leaf leads back to itself.
    child = np.column_stack([np.where(inner, forest["right"], own), np.where(inner, forest["left"], own)]).ravel()
    found = np.empty(len(x))
    for start in range(0, len(x), 128):
        part = np.ascontiguousarray(x[start:start + 128])
        first = np.arange(0, part.size, part.shape[1])[:, None]
        node = np.broadcast_to(forest["roots"], (len(part), forest["roots"].size))
        for _ in range(forest["max_depth"]):
            # No place is outside its array; "wrap" only spares NumPy a slower check of that.
            value = part.take(first + feature.take(node, mode="wrap"), mode="wrap")
            node = child.take(2 * node + (value < threshold.take(node, mode="wrap")), mode="wrap")
        found[start:start + 128] = forest["leaf_path"].take(node).mean(axis=1)
    return found


def score_isolation(df: DataFrame, forest: dict) -> DataFrame:
    """``df`` with ``score`` = 2^(-mean path / c(psi)) of each row."""
    ship_package(df.sparkSession)
    bc = df.sparkSession.sparkContext.broadcast(forest)
    norm = average_path(forest["psi"]) or 1.0

    def score(*features: pd.Series) -> pd.Series:
        x = np.column_stack([f.to_numpy(dtype=float) for f in features])
        return pd.Series(np.power(2.0, -path_lengths(bc.value, x) / norm))

    return df.withColumn("score", F.pandas_udf(score, "double")(
        *[F.col(f"`{c}`").cast("double") for c in forest["features"]]))


def isolation_scores(df: DataFrame, features: list[str], trees: int = 100, sample: int = 256,
                     seed: int = 42, key: str = "row_id") -> DataFrame:
    """``df`` with the anomaly ``score`` of each row, from a forest grown on ``df`` itself."""
    return score_isolation(df, fit_isolation_forest(df, features, trees, sample, seed, key))


def outlier_threshold(scores: DataFrame, contamination: float = 0.01) -> float:
    """The (1 - contamination) quantile of all scores, linearly interpolated, exact."""
    keyed = scores.select(F.lit("score").alias("key"), F.col("score").alias("value"))
    q = exact_quantiles(keyed, [1.0 - contamination])
    return q["score"][1][0]


def drop_outliers(scored: DataFrame, contamination: float = 0.01) -> tuple[DataFrame, DataFrame, float]:
    """Rows scoring strictly above the threshold are removed.

    Returns (kept rows, removals per class, threshold).
    """
    threshold = outlier_threshold(scored, contamination)
    out = F.col("score") > F.lit(threshold)
    kept = scored.where(~out)
    removed = scored.where(out).groupBy("class_id").agg(F.count(F.lit(1)).alias("removed"))
    return kept, removed, threshold
