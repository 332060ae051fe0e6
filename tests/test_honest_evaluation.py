"""Held-out preparation, folds, permutation importance and reconstruction errors."""

import pytest
from pyspark.sql import functions as F
from flowlens.operators import sampling
from flowlens.plans import jobs
from flowlens.plans.prepare import prepare_holdout
from support import tables_dir


def test_test_rows_change_nothing_but_themselves(spark):
    rows = sampling.stratified_split(jobs.typed(spark, tables_dir("sf0.001"))).persist()
    changed_id = rows.where("split = 'test'").agg(F.min("row_id")).first()[0]
    changed = F.when(F.col("row_id") == changed_id, F.lit(9e9)).otherwise(F.col("sbytes"))
    first, second = ({r.row_id: r for r in prepare_holdout(df, trees=10).rows.collect()}
                     for df in (rows, rows.withColumn("sbytes", changed)))
    assert {i for i, r in first.items() if r.split == "test"} == {r.row_id for r in rows.where("split = 'test'").collect()}
    assert {i for i in first.keys() | second.keys() if first.get(i) != second.get(i)} == {changed_id}
    train = [r for r in first.values() if r.split == "train"]
    sizes = {c: sum(r.class_id == c for r in train) for c in {r.class_id for r in train}}
    assert len(set(sizes.values())) == 1
    assert len(train[0].features) == 46
    assert all(abs(sum(r.features[i] for r in train)) < 1e-6 for i in range(46))


def test_folds_are_even_and_do_not_depend_on_partitions(spark):
    rows = spark.createDataFrame([(i, 0 if i < 23 else 1 if i < 26 else 2) for i in range(500)], "row_id long, class_id int")
    folds = {r.row_id: (r.class_id, r.fold) for r in sampling.stratified_folds(rows).collect()}
    for c in range(3):
        sizes = [list(folds.values()).count((c, f)) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    again = sampling.stratified_folds(rows.repartition(7).orderBy(F.desc("row_id")))
    assert folds == {r.row_id: (r.class_id, r.fold) for r in again.collect()}
