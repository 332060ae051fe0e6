"""SMOTE oversampling with exact nearest neighbours, computed block by block.

For a class below its target, ``target - n`` synthetic rows are drawn: a base
row (with replacement), one of its k = min(5, n - 1) nearest same-class rows
(Euclidean, itself excluded, ties by row_id) and one gap u in [0, 1):
``x + u (neighbour - x)``. All draws hash (seed, purpose, class, draw index).

Neighbours are searched only from the distinct drawn base rows. Each class is cut
into cells around pivot rows, and a large cell into blocks of about ``block``
rows. A base first meets its own block; the k nearest there bound how far its
neighbours can be. By the triangle inequality it then needs only those cells whose
pivot is no farther than that bound plus the cell's radius. Every needed (base
block, candidate block) pair is one ``applyInPandas`` group that keeps the k best
candidates per base, and a final window over these picks the overall k nearest. No
group holds a whole class and no (base, candidate) pair is ever emitted as a row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.hashing import seeded_hash, seeded_uniform
from flowlens.operators.sampling import class_sizes, positions
from flowlens.session import ship_package

KNN_SCHEMA = "cls int, base long, nb long, dist double"
# Pivots of a class. They travel to every task, so their number is bounded.
MOST_PIVOTS = 512


def _knn_blocks(k_by_class: dict):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        cls = int(pdf["cls"].iloc[0])
        k = k_by_class[cls]
        bases = pdf[pdf["role"] == 0]
        cands = pdf[pdf["role"] == 1]
        if bases.empty or cands.empty or k == 0:
            return pd.DataFrame({"cls": [], "base": [], "nb": [], "dist": []})
        xb = np.stack(bases["features"].to_numpy()).astype(float)
        xc = np.stack(cands["features"].to_numpy()).astype(float)
        kb = bases["key"].to_numpy()
        kc = cands["key"].to_numpy()
        out_b, out_n, out_d = [], [], []
        for lo in range(0, len(kb), 64):
            d = ((xb[lo:lo + 64, None, :] - xc[None, :, :]) ** 2).sum(axis=2)
            d[kb[lo:lo + 64, None] == kc[None, :]] = np.inf
            for i in range(d.shape[0]):
                order = np.lexsort((kc, d[i]))[:k]
                order = order[np.isfinite(d[i][order])]
                out_b.extend([kb[lo + i]] * len(order))
                out_n.extend(kc[order])
                out_d.extend(np.sqrt(d[i][order]))
        return pd.DataFrame({"cls": cls, "base": out_b, "nb": out_n, "dist": out_d})
    return run


def _pivot_distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every row to every pivot, a few hundred rows at a time."""
    return np.concatenate([np.sqrt(((x[i:i + 256, None, :] - pivots) ** 2).sum(axis=2)) for i in range(0, len(x), 256)])


def _by_class(cls: pd.Series):
    return ((int(c), np.flatnonzero(cls.to_numpy() == c)) for c in cls.unique())


def into_blocks(placed: DataFrame, sizes: dict, block: int) -> tuple[DataFrame, dict, dict]:
    """``placed`` with ``blk`` (cell and part of the cell), the pivots of each class, and its cells.

    ``placed`` has ``class_id``, ``row_id``, ``features`` and ``pos``, a position in
    random order. A class of at most ``block`` rows is one cell. Cells come as
    {class: (radius, parts)}, an array each with one entry for every pivot.
    """
    steps = {c: -(-n // min(MOST_PIVOTS, -(-2 * n // block))) if n > block else n for c, n in sizes.items()}
    step = F.element_at(F.create_map(*[x for c, v in steps.items() for x in (F.lit(c), F.lit(v))]), F.col("class_id"))
    found = placed.where(F.col("pos") % step == 0).select("class_id", "pos", "features").orderBy("class_id", "pos").collect()
    pivots = {c: np.array([r["features"] for r in found if r["class_id"] == c], float) for c in sizes}

    def nearest(cls: pd.Series, features: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"cell": np.zeros(len(cls), np.int32), "away": np.zeros(len(cls))})
        for c, rows in _by_class(cls):
            d = _pivot_distances(np.stack(features.iloc[rows].to_numpy()).astype(float), pivots[c])
            out.loc[rows, "cell"], out.loc[rows, "away"] = d.argmin(axis=1), d.min(axis=1)
        return out

    homed = placed.withColumn("_home", F.pandas_udf(nearest, "cell int, away double")("class_id", "features"))
    cells = {c: (np.zeros(len(p)), np.zeros(len(p), int)) for c, p in pivots.items()}
    for r in homed.groupBy("class_id", "_home.cell").agg(F.max("_home.away").alias("radius"), F.count("*").alias("n")).collect():
        radius, parts = cells[r["class_id"]]
        radius[r["cell"]], parts[r["cell"]] = r["radius"], -(-r["n"] // block)

    def part(cls: pd.Series, cell: pd.Series, draw: pd.Series) -> pd.Series:
        parts = np.array([cells[c][1][i] for c, i in zip(cls, cell)], np.int64)
        return pd.Series((cell.to_numpy(np.int64) << 32) + draw.to_numpy() % np.maximum(parts, 1))

    blk = F.pandas_udf(part, "long")("class_id", "_home.cell", seeded_hash(block, "smote-part", "row_id"))
    return homed.withColumn("blk", blk).drop("_home"), pivots, cells


def needed_blocks(pivots: dict, cells: dict):
    """Column function of (class, features, own block, bound): other blocks that may hold a row within the bound."""
    def needed(cls: pd.Series, features: pd.Series, own: pd.Series, bound: pd.Series) -> pd.Series:
        out = np.empty(len(cls), object)
        for c, rows in _by_class(cls):
            radius, parts = cells[c]
            home = np.repeat(np.arange(len(parts)), parts)
            blocks = (home << 32) + np.arange(len(home)) - np.repeat(np.cumsum(parts) - parts, parts)
            d = _pivot_distances(np.stack(features.iloc[rows].to_numpy()).astype(float), pivots[c])
            near = (d - radius) <= bound.to_numpy(float)[rows, None] + 1e-9 * (d + radius)
            for i, row in enumerate(rows):
                out[row] = blocks[near[i][home] & (blocks != own.iloc[row])]
        return pd.Series(out)

    return F.pandas_udf(needed, "array<long>")


def _nearest_in_pairs(wanted: DataFrame, placed: DataFrame, k_by: dict) -> DataFrame:
    """The k best candidates of each base in each block that ``wanted`` pairs it with."""
    base_side = wanted.select(F.col("class_id").alias("cls"), "key", "features", "bblk", "cblk", F.lit(0).alias("role"))
    pairs = wanted.select("class_id", "bblk", "cblk").distinct()
    cand_side = (placed.withColumnRenamed("blk", "cblk").join(pairs, ["class_id", "cblk"])
                 .select(F.col("class_id").alias("cls"), F.col("row_id").alias("key"), "features", "bblk", "cblk",
                         F.lit(1).alias("role")))
    return base_side.unionByName(cand_side).groupBy("cls", "bblk", "cblk").applyInPandas(_knn_blocks(k_by), KNN_SCHEMA)


def nearest_neighbours(bases: DataFrame, placed: DataFrame, k_by: dict, pivots: dict, cells: dict) -> DataFrame:
    """The k nearest rows of the same class of every base: ``cls``, ``base``, ``j`` (from 0) and ``nb``."""
    found = _nearest_in_pairs(bases.select("*", F.col("bblk").alias("cblk")), placed, k_by)
    if any(parts.sum() > 1 for _, parts in cells.values()):
        found = found.checkpoint(eager=True)
        k = F.element_at(_literal_map(k_by), F.col("cls"))
        bound = found.groupBy("cls", "base").agg(F.max("dist").alias("far"), F.count("*").alias("n")).select(
            F.col("cls").alias("class_id"), F.col("base").alias("key"), F.when(F.col("n") >= k, F.col("far")).alias("bound"))
        other = needed_blocks(pivots, cells)("class_id", "features", "bblk", F.coalesce("bound", F.lit(float("inf"))))
        wanted = bases.join(bound, ["class_id", "key"], "left").select(*bases.columns, F.explode(other).alias("cblk"))
        found = found.unionByName(_nearest_in_pairs(wanted, placed, k_by))
    rank = F.row_number().over(Window.partitionBy("cls", "base").orderBy("dist", "nb")) - 1
    return found.withColumn("j", rank.cast("int")).where(F.col("j") < F.element_at(_literal_map(k_by), F.col("cls")))


def _literal_map(values: dict) -> Column:
    return F.create_map(*[x for c, v in values.items() for x in (F.lit(c), F.lit(v))])


def smote(train: DataFrame, targets: dict, k: int = 5, seed: int = 42, block: int = 2048,
          label: str = "class_id", key: str = "row_id", features: str = "features",
          with_sources: bool = False) -> DataFrame:
    """Originals plus synthetic rows: (row_id, class_id, synthetic, features).

    Classes below ``targets[c]`` grow to exactly that size; synthetic rows get
    distinct negative row ids. ``with_sources`` adds the base and neighbour
    row ids and the gap of each synthetic row (null for originals).
    """
    spark = train.sparkSession
    ship_package(spark)
    originals = train.select(F.col(key).alias("row_id"), F.col(label).cast("int").alias("class_id"),
                             F.lit(False).alias("synthetic"),
                             F.col(features).cast("array<double>").alias("features"))
    sizes = {r[label]: r["n"] for r in class_sizes(train, label).collect()}
    grow = {c: targets[c] - n for c, n in sorted(sizes.items()) if c in targets and n < targets[c]}
    if not grow:
        return originals if not with_sources else originals.select(
            "*", F.lit(None).cast("long").alias("base"), F.lit(None).cast("long").alias("neighbour"),
            F.lit(None).cast("double").alias("gap"))
    n_by = {c: sizes[c] for c in grow}
    k_by = {c: min(k, n_by[c] - 1) for c in grow}

    members = originals.where(F.col("class_id").isin(list(grow)))
    keyed = members.withColumn("_h", seeded_hash(seed, "smote-order", "row_id"))
    placed = positions(keyed, ["_h", "row_id"], ["class_id"], "pos").drop("_h")
    placed, pivots, cells = into_blocks(placed, n_by, block)

    # Draw index s (0..M-1) over all growing classes, mapped to (class, local index).
    offsets, total = {}, 0
    for c, m in grow.items():
        offsets[c] = total
        total += m
    cls_expr = F.lit(None).cast("int")
    for c in reversed(list(grow)):
        inside = F.col("id") >= F.lit(offsets[c])
        cls_expr = F.when(inside & cls_expr.isNull(), F.lit(c)).otherwise(cls_expr)
    draws = spark.range(total).withColumn("class_id", cls_expr)
    off_map, n_map, k_map = map(_literal_map, (offsets, n_by, k_by))
    draws = (draws.withColumn("s", F.col("id") - F.element_at(off_map, F.col("class_id")))
             .withColumn("pos", F.floor(seeded_uniform(seed, "smote-base", "class_id", "s")
                                        * F.element_at(n_map, F.col("class_id"))).cast("long"))
             .withColumn("j", F.floor(seeded_uniform(seed, "smote-neighbour", "class_id", "s")
                                      * F.element_at(k_map, F.col("class_id"))).cast("int"))
             .withColumn("gap", seeded_uniform(seed, "smote-gap", "class_id", "s"))
             .withColumn("new_id", -(F.col("id") + 1)))

    with_base = draws.join(placed.select("class_id", "pos", F.col("row_id").alias("base"),
                                         F.col("features").alias("x"), "blk"), ["class_id", "pos"])

    bases = with_base.select("class_id", F.col("base").alias("key"), F.col("x").alias("features"),
                             F.col("blk").alias("bblk")).distinct()
    nearest = nearest_neighbours(bases, placed, k_by, pivots, cells)

    with_nb = with_base.join(nearest.select(F.col("cls").alias("class_id"), "base", "j", "nb"),
                             ["class_id", "base", "j"], "left")
    with_y = with_nb.join(placed.select(F.col("row_id").alias("nb"), F.col("features").alias("y")),
                          "nb", "left")
    z = F.when(F.col("y").isNull(), F.col("x")).otherwise(
        F.zip_with("x", "y", lambda a, b: a + F.col("gap") * (b - a)))
    synthetic = with_y.select(F.col("new_id").alias("row_id"), F.col("class_id").cast("int"),
                              F.lit(True).alias("synthetic"), z.alias("features"),
                              F.col("base"), F.col("nb").alias("neighbour"), F.col("gap"))
    if not with_sources:
        return originals.unionByName(synthetic.drop("base", "neighbour", "gap"))
    return originals.unionByName(synthetic, allowMissingColumns=True)
