"""Nearest neighbours for oversampling against exhaustive search, on rows made for the test."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowlens.operators import smote
from flowlens.plans import jobs

BLOCK = 16


@pytest.fixture(scope="module")
def placed(spark):
    """Class 0: clusters far apart; class 1: one point 60 times beside a few others; class 2: a single row."""
    rng = np.random.default_rng(6)
    far = np.concatenate([rng.normal(100 * i, 1, (40, 3)) for i in range(8)])
    crowd = np.concatenate([np.zeros((60, 3)), rng.integers(0, 3, (20, 3))])
    rows = [(c, i) for c, x in enumerate((far, crowd, np.ones((1, 3)))) for i in x.tolist()]
    order = rng.permutation(len(rows)).tolist()
    seen = {0: 0, 1: 0, 2: 0}
    out = []
    for row_id, i in enumerate(order):
        c, x = rows[i]
        out.append((row_id, c, x, seen[c]))
        seen[c] += 1
    return spark.createDataFrame(out, "row_id long, class_id int, features array<double>, pos long").cache(), seen


def test_neighbours_equal_exhaustive_search_and_skip_far_blocks(placed):
    rows, sizes = placed
    k_by = {c: min(5, n - 1) for c, n in sizes.items()}
    blocked, pivots, cells = smote.into_blocks(rows, sizes, BLOCK)
    bases = blocked.select("class_id", F.col("row_id").alias("key"), "features", F.col("blk").alias("bblk"))
    found = {}
    for r in smote.nearest_neighbours(bases, blocked, k_by, pivots, cells).orderBy("cls", "base", "j").collect():
        found.setdefault(r.base, []).append(r.nb)
    plain, held = {}, rows.collect()
    for a in held:
        others = sorted((sum((x - y) ** 2 for x, y in zip(a.features, b.features)), b.row_id)
                        for b in held if b.class_id == a.class_id and b.row_id != a.row_id)
        if others:
            plain[a.row_id] = [i for _, i in others[:5]]
    assert found == plain
    needed = smote.needed_blocks(pivots, cells)("class_id", "features", "bblk", F.lit(10.0))
    looked = bases.where("class_id = 0").select(F.avg(F.size(needed)).alias("n")).first().n
    assert looked < 0.3 * sum(cells[0][1])


def test_needed_blocks_take_eight_bytes_each(spark):
    cells = {0: (np.array([1.0, 1.0, 1.0]), np.array([2, 0, 300]))}
    needed = smote.needed_blocks({0: np.array([[0.0], [50.0], [4.0]])}, cells).func
    found = needed(pd.Series([0, 0]), pd.Series([[0.0], [5.0]]), pd.Series([1, (2 << 32) + 7]), pd.Series([1.0, 2.0]))
    assert [b.tolist() for b in found] == [[0], [(2 << 32) + k for k in range(300) if k != 7]]
    assert sum(b.nbytes for b in found) == 8 * 300


def test_registered_rows_come_after_the_outlier_cut(spark):
    from support import tables_dir
    where = tables_dir("sf0.001")
    train = {r.row_id: (r.class_id, r.features) for r in jobs._balanced_training_features(spark, where).collect()}
    sizes = {c: sum(k == c for k, _ in train.values()) for c in {k for k, _ in train.values()}}
    target = int(np.median(list(sizes.values())))
    grown = jobs.smote(spark, where).collect()
    assert {r.row_id: (r.class_id, r.features) for r in grown if not r.synthetic} == train
    made = {c: sum(r.class_id == c for r in grown) for c in sizes}
    assert made == {c: max(n, target) for c, n in sizes.items()}
    even = jobs.rebalance(spark, where).collect()
    assert {c: sum(r.class_id == c for r in even) for c in sizes} == dict.fromkeys(sizes, target)
    assert all(train[r.row_id] == (r.class_id, r.features) for r in even if not r.synthetic)
    counts = {(r.class_id, r.stage): r.n for r in jobs.rebalance_counts(spark, where).collect()}
    assert counts == {(c, s): n for c in sizes for s, n in (("before", sizes[c]), ("after", target))}
