"""Vector codes against exhaustive search."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from flowlens.llm.metric_tree import MetricTree
from flowlens.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error long"


@pytest.mark.parametrize("entries, width", [(1, 2), (2, 1), (16, 3), (16, 8), (60, 2)])
def test_tree_finds_the_lowest_of_the_nearest_entries(entries, width):
    rng = np.random.default_rng(entries + width)
    for spread in (2, 50, 1 << 20):  # few values give many ties and equal entries
        book = rng.integers(-spread, spread + 1, (entries, width))
        queries = np.vstack([rng.integers(-2 * spread, 2 * spread + 1, (500, width)), book])
        squared = ((queries[:, None, :] - book[None]) ** 2).sum(axis=2)
        index, found = MetricTree(book).nearest(queries)
        assert index.tolist() == squared.argmin(axis=1).tolist()
        assert found.tolist() == squared.min(axis=1).tolist()


def test_tree_skips_entries_that_cannot_be_near(monkeypatch):
    from flowlens.llm import metric_tree
    rng = np.random.default_rng(1)
    book = np.vstack([rng.normal(centre, 20, (4, 4)) for centre in (0, 5000, -9000, 30000)]).astype(int)
    measured = []
    exact = metric_tree.squared_distances
    tree = MetricTree(book)
    monkeypatch.setattr(metric_tree, "squared_distances", lambda x, y: (measured.append(len(x)), exact(x, y))[1])
    tree.nearest(np.repeat(book, 100, axis=0))
    assert sum(measured) < 0.6 * 16 * 1600


def compressed(vectors, parts, entries=16, rounds=6):
    """The same codes by comparing every part with every entry."""
    usable = [(i, v, label) for i, v, label in vectors if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    x = np.floor(np.array([v for _, v, _ in usable], np.float32).astype(float) * 4096).astype(int).reshape(len(usable), parts, -1)
    ids = [i for i, _, _ in usable]
    books = np.stack([x[ids.index(i)] for i in sorted({i for i in ids if i is not None})[:entries]], axis=1)
    for step in range(rounds + 1):
        squared = ((x[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        near = squared.argmin(axis=2)
        for p, e in np.ndindex(books.shape[:2]):
            chosen = x[near[:, p] == e, p]
            if step < rounds and len(chosen):
                books[p, e] = chosen.sum(axis=0) // len(chosen)
    errors, by_label = squared.min(axis=2).sum(axis=1).tolist(), Counter()
    for (_, _, label), error in zip(usable, errors):
        by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return [(i, "".join(f"{e:02x}" for e in near[k]), errors[k], by_label[label], digest) for k, (i, _, label) in enumerate(usable)]


def ordered(found):
    return sorted(found, key=lambda r: (r[0] is None, r[0] or 0, r[1:]))


@pytest.mark.parametrize("n", [5, 300])
def test_codes_equal_those_of_exhaustive_search(spark, n):
    rng = np.random.default_rng(n)
    made = [(int(i) * 3 + 1, (rng.normal(0, 0.3, 16) if i % 4 else np.full(16, 0.25)).astype(np.float32).tolist(), int(i) % 3)
            for i in rng.permutation(n)]
    odd = [(0, None, 1), (2, [None] + [0.0] * 15, 1), (5, [math.nan] * 16, 2), (6, [math.inf] + [0.0] * 15, 2), made[0], made[0],
           (8, [0.5] * 16, None), (9, [-0.5] * 16, None), (None, [0.1] * 16, 1)]
    df = spark.createDataFrame([(*r, "c", 7) for r in made + odd], SCHEMA).repartition(4)
    assert ordered(map(tuple, compress_vectors(df).collect())) == ordered(compressed(made + odd, 8))


def test_empty_and_unusable_vectors(spark):
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert compress_vectors(spark.createDataFrame([(1, None, 1, "", 0)], SCHEMA)).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(spark.createDataFrame([(1, [0.5] * 12, 1, "", 0)], SCHEMA))
