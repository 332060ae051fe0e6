"""Invariants of the distributed operators, checked against brute force on small inputs."""

import math
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.operators import outliers, sampling, transforms
from flowlens.operators.selection import exact_quantiles, nth_smallest
from flowlens.operators.smote import smote
from support import tables_dir


def test_nth_smallest_matches_sorting(spark):
    rnd = random.Random(3)
    rows = []
    for key in ("a", "b"):
        for i in range(3000):
            v = rnd.choice([0.0, 1.0, 1.0, 2.5]) if key == "a" else rnd.lognormvariate(0, 3)
            rows.append((key, v, i))
    df = spark.createDataFrame(rows, "key string, value double, tb long")
    ranks = [0, 1, 17, 1499, 2998, 2999]
    got = nth_smallest(df, {"a": ranks, "b": ranks}, tiebreak="tb", buckets=16, fetch_limit=50)
    for key in ("a", "b"):
        ordered = sorted((v, t) for k, v, t in rows if k == key)
        for r in ranks:
            assert got[(key, r)] == ordered[r]


def test_exact_quantiles_match_numpy(spark):
    values = [float(x) for x in np.random.default_rng(5).exponential(10, 2001)]
    df = spark.createDataFrame([("x", v) for v in values], "key string, value double")
    q = exact_quantiles(df, [0.1, 0.25, 0.5, 0.99])["x"][1]
    assert np.allclose(q, np.quantile(values, [0.1, 0.25, 0.5, 0.99]))


@pytest.fixture(scope="module")
def flows(spark):
    from flowlens.plans.jobs import cleaned
    return cleaned(spark, tables_dir("sf0.01")).flows.persist()


def test_split_is_exact_and_partition_independent(spark, flows):
    a = sampling.stratified_split(flows)
    b = sampling.stratified_split(flows.repartition(7, "srcip"))
    assert a.count() == flows.count()
    diff = a.select("row_id", "split").exceptAll(b.select("row_id", "split")).count()
    assert diff == 0
    quotas = {r.class_id: r.test for r in sampling.split_quotas(sampling.class_sizes(flows)).collect()}
    got = {r.class_id: r["count"] for r in a.where("split = 'test'").groupBy("class_id").count().collect()}
    assert got == {c: t for c, t in quotas.items() if t}


def test_shuffle_positions_are_a_seeded_permutation(spark, flows):
    ids = flows.select("row_id")
    a = sampling.shuffle_rows(ids)
    b = sampling.shuffle_rows(ids.repartition(5))
    c = sampling.shuffle_rows(ids, seed=7)
    n = ids.count()
    pos = sorted(r.position for r in a.collect())
    assert pos == list(range(n))
    assert a.exceptAll(b).count() == 0
    assert a.exceptAll(c).count() > 0


def test_undersample_keeps_exact_subset(spark, flows):
    base = flows.select("row_id", "class_id")
    targets = {6: 100, 5: 50}
    kept = sampling.undersample(base, targets)
    counts = {r.class_id: r["count"] for r in kept.groupBy("class_id").count().collect()}
    assert counts[6] == 100 and counts[5] == 50
    assert kept.exceptAll(base).count() == 0
    assert kept.exceptAll(sampling.undersample(base.repartition(3), targets)).count() == 0


def test_smote_rows_lie_between_neighbours(spark):
    rng = np.random.default_rng(1)
    rows = [(i, 0 if i < 40 else 1, [float(x) for x in rng.normal(size=3)]) for i in range(47)]
    df = spark.createDataFrame(rows, "row_id long, class_id int, features array<double>")
    out = smote(df, {0: 40, 1: 30}, with_sources=True, block=4).collect()
    feats = {r[0]: np.array(r[2]) for r in rows}
    cls1 = [r[0] for r in rows if r[1] == 1]
    synth = [r for r in out if r.synthetic]
    assert len(synth) == 23
    for r in synth:
        x, y = feats[r.base], feats[r.neighbour]
        assert 0 <= r.gap < 1
        assert np.allclose(np.array(r.features), x + r.gap * (y - x))
        dists = sorted((np.linalg.norm(feats[o] - x), o) for o in cls1 if o != r.base)
        assert r.neighbour in [o for _, o in dists[:5]]


def test_isolation_scores_find_planted_outliers(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(v) for v in rng.normal(size=4)]) for i in range(2000)]
    for i in range(5):
        rows[i] = (i, [40.0 + i, -40.0, 40.0, 40.0])
    df = spark.createDataFrame(rows, "row_id long, f array<double>")
    df = df.select("row_id", *[F.col("f")[j].alias(f"c{j}") for j in range(4)])
    cols = [f"c{j}" for j in range(4)]
    forest = outliers.fit_isolation_forest(df, cols, trees=50)
    scores = outliers.score_isolation(df, forest)
    top = [r.row_id for r in scores.orderBy(F.desc("score")).limit(5).collect()]
    assert sorted(top) == [0, 1, 2, 3, 4]
    again = outliers.score_isolation(df.repartition(3), outliers.fit_isolation_forest(df.repartition(5), cols, trees=50))
    assert scores.exceptAll(again).count() == 0
    assert scores.where((F.col("score") <= 0) | (F.col("score") > 1)).count() == 0


def test_assign_batches_layout(spark):
    prepared = spark.range(3000).select(F.col("id").alias("row_id"),
                                        F.when(F.col("id") % 5 == 0, "test").otherwise("train").alias("split"))
    b = sampling.assign_batches(prepared, epochs=(0, 1), batch_size=100, shards=3)
    sizes = b.groupBy("epoch", "split", "shard", "batch").count().collect()
    groups = {}
    for r in sizes:
        groups.setdefault((r.epoch, r.split, r.shard), []).append((r.batch, r["count"]))
    for batches in groups.values():
        batches.sort()
        assert [x for x, _ in batches] == list(range(len(batches)))
        assert all(c == 100 for _, c in batches[:-1]) and 0 < batches[-1][1] <= 100
    e0 = b.where("epoch = 0").select("row_id", "split", "shard", "batch")
    e1 = b.where("epoch = 1").select("row_id", "split", "shard", "batch")
    assert e0.where("split = 'test'").exceptAll(e1.where("split = 'test'")).count() == 0
    assert e0.where("split = 'train'").exceptAll(e1.where("split = 'train'")).count() > 0


def _numeric_grad(f, params, key, idx, eps=1e-6):
    old = params[key][idx]
    params[key][idx] = old + eps
    up = f()
    params[key][idx] = old - eps
    down = f()
    params[key][idx] = old
    return (up - down) / (2 * eps)


def test_box_cox_lambda_maximizes_likelihood(spark):
    values = [float(v) for v in np.random.default_rng(9).lognormal(1.0, 0.7, 500)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    lam = transforms.fit_box_cox(df, ["x"])["x"]
    x = np.array(values)

    def ll(l):
        y = np.log(x) if l == 0 else (x ** l - 1) / l
        return (l - 1) * np.log(x).sum() - len(x) / 2 * np.log(y.var())

    grid = np.linspace(-5, 5, 100001)
    best = grid[np.argmax([ll(g) for g in grid])]
    assert abs(lam - best) < 1e-3 or abs(ll(lam) - ll(best)) <= 1e-6 * abs(ll(best))


def test_csv_shards_round_trip(spark):
    from flowlens.sources.flows import catalog_names, read_catalog, read_flow_csv, read_flow_records
    src = tables_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="flowlens-csv-")
    stored = read_flow_records(spark, src)
    names = catalog_names(read_catalog(spark, src))
    paths = []
    for s in (1, 2, 3, 4):
        p = os.path.join(out, f"flows_{s}")
        (stored.where(F.col("shard") == s).select(*names).write.option("header", False)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(p))
        paths.append(p)
    back = read_flow_csv(spark, paths, names)
    expected = stored.drop("flow_id")
    assert back.count() == expected.count()
    assert back.select(*expected.columns).exceptAll(expected).count() == 0
    many = read_flow_csv(spark, paths[:1] * 9 + [paths[1]], names)  # flows_1 stands in ten places
    assert many.select("shard").distinct().count() == 10


def test_imported_csv_cleans_like_the_stored_records(spark):
    from flowlens.operators.clean import clean_flows
    from flowlens.sources.flows import catalog_names, import_flow_csv, read_catalog, read_flow_records
    src = tables_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="flowlens-import-")
    stored = read_flow_records(spark, src).dropDuplicates(["flow_id"])
    names = catalog_names(read_catalog(spark, src))
    paths = [os.path.join(out, f"flows_{s}") for s in (1, 2, 3, 4)]
    for s, path in enumerate(paths, start=1):
        (stored.where(F.col("shard") == s).select(*names).write.option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(path))
    imported = import_flow_csv(spark, paths, names, os.path.join(out, "table"))
    assert imported.select("flow_id").distinct().count() == stored.count()
    got, want = (clean_flows(df).typed.drop("row_id") for df in (imported, stored))
    assert want.count() > 0 and got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_catalog_mismatch_is_an_error(spark):
    from flowlens.sources.flows import check_catalog, read_catalog
    catalog = read_catalog(spark, tables_dir("sf0.001"))
    from flowlens.schema import FLOW_COLUMNS
    check_catalog(catalog, FLOW_COLUMNS)
    with pytest.raises(ValueError):
        check_catalog(catalog, FLOW_COLUMNS[:-1])
    with pytest.raises(ValueError):
        check_catalog(catalog, ["sport", "srcip"] + FLOW_COLUMNS[2:])


def test_every_epoch_has_full_batches_of_its_own(spark):
    prepared = spark.range(3000).select(F.col("id").alias("row_id"), F.when(F.col("id") % 5 == 0, "test").otherwise("train").alias("split"))
    found = sampling.assign_batches(prepared, batch_size=64).cache()
    assert found.count() == 100 * 3000 == found.select("epoch", "row_id").distinct().count()
    sizes = found.groupBy("epoch", "split", "shard", "batch").count().groupBy("epoch", "split", "shard").agg(
        F.sort_array(F.collect_list(F.struct("batch", "count"))).alias("batches"))
    for r in sizes.collect():
        numbers, counts = zip(*r.batches)
        assert numbers == tuple(range(len(numbers))) and set(counts[:-1]) <= {64} and counts[-1] <= 64
    held = found.groupBy("row_id", "split").agg(F.count_distinct("batch").alias("n"), F.count_distinct("shard").alias("shards"))
    assert held.where("shards > 1 or (split = 'test' and n > 1)").count() == 0
    assert held.where("split = 'train'").agg(F.min("n")).first()[0] > 5
    # Two rows that share a batch once share it about as often as any two rows do.
    mates = found.where("split = 'train' and shard = 0")
    first = mates.where("epoch = 0 and batch = 0").select("row_id")
    again = mates.join(first, "row_id").where("epoch > 0").groupBy("epoch", "batch").count().agg(F.max("count")).first()[0]
    assert again < 30
    some = sampling.assign_batches(prepared, epochs=(7,), batch_size=64)
    assert some.exceptAll(found.where("epoch = 7")).count() == 0


def test_exported_training_set(spark, tmp_path):
    from flowlens.plans.export import export_training_set
    rows = [(i, "test" if i % 4 == 0 else "train", (2, 5, 9)[i % 3], [i / 3, 1.0]) for i in range(90)]
    prepared = spark.createDataFrame(rows, "row_id long, split string, class_id int, features array<double>")
    found = {r.row_id: r for r in export_training_set(prepared, str(tmp_path / "set"), batch_size=8).collect()}
    assert {(r.class_id, r.label) for r in found.values()} == {(2, 0), (5, 1), (9, 2)}
    assert all(r.features == [float(np.float32(i / 3)), 1.0] for i, r in found.items()) and len(found) == 90
    unseen = prepared.union(spark.createDataFrame([(200, "test", 7, [0.0, 0.0])], prepared.schema))
    with pytest.raises(ValueError, match="without training rows: 7"):
        export_training_set(unseen, str(tmp_path / "other"))
    assert not (tmp_path / "other").exists()
