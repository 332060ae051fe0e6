"""Drift: how far each flow column has moved in a shard against all earlier shards."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.labels import encode_label
from flowlens.functions.numeric import coerce_numeric_column
from flowlens.schema import CATEGORICAL, FLOW_COLUMNS, LABEL_TEXT
from flowlens.session import checkpoint_dir, ship_package

# Addresses and times always move, so they say nothing about drift.
NOT_COMPARED = ("srcip", "dstip", "Stime", "Ltime")
CATEGORIES = [*CATEGORICAL, LABEL_TEXT]
NUMBERS = [c for c in FLOW_COLUMNS if c not in (*NOT_COMPARED, *CATEGORIES)]


def _value_counts(rows: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, shard, n) of all values that are not null."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
    return (rows.select("shard", F.inline(pairs)).where(F.col("value").isNotNull())
            .groupBy("column", "value", "shard").agg(F.count("*").alias("n")))


def category_distances(rows: DataFrame, columns: list[str], totals: DataFrame) -> DataFrame:
    """Half the summed difference of the shares of all values, per shard and column.

    Shares sum to one on both sides, so that is the sum of what values gained.
    """
    earlier = Window.partitionBy("column", "value").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = _value_counts(rows, columns).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    gained = F.col("n") / F.col("total") - F.try_divide("before", "total_before")
    return (counts.join(F.broadcast(totals), ["shard", "column"])  # one row for each shard and column
            .groupBy("shard", "column").agg(F.sum(F.greatest(gained, F.lit(0.0))).alias("distance")))


def number_distances(rows: DataFrame, columns: list[str], totals: dict) -> DataFrame:
    """Largest difference of the shares of values up to any x, per shard and column.

    Distinct values are sorted over all tasks, each with its count in every shard.
    ``totals`` has the number of values of each column in every shard. The driver sums
    up the counts of whole tasks: one row for each task, column and shard.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    entries = F.collect_list(F.struct("shard", "n"))
    values = (_value_counts(rows, columns).groupBy("column", "value").agg(entries.alias("e"))
              .orderBy("column", "value")
              .select("column", "e.shard", "e.n", F.spark_partition_id().alias("task")).checkpoint(eager=True))
    place = {s: i for i, s in enumerate(sorted({s for s, _ in totals}))}
    sums = (values.select("task", "column", F.inline(F.arrays_zip("shard", "n")))
            .groupBy("task", "column", "shard").agg(F.sum("n").alias("n")).collect())
    started, by_task = {}, {}
    for r in sums:
        by_task.setdefault((r["column"], r["task"]), np.zeros(len(place), dtype=np.int64))[place[r["shard"]]] += r["n"]
    running = {}
    for column, task in sorted(by_task):
        before = running.get(column, np.zeros(len(place), dtype=np.int64))
        started[task, column] = before
        running[column] = before + by_task[column, task]
    shared = spark.sparkContext.broadcast(started)
    shards = list(place)
    everything = {c: np.array([totals[s, c] for s in shards]) for c in columns}

    def largest(batches):
        seen, found = {}, {}
        for pdf in batches:
            for column, part in pdf.groupby("column", sort=False):
                counts = np.zeros((len(part), len(shards)), dtype=np.int64)
                at = np.repeat(np.arange(len(part)), part["shard"].str.len())
                counts[at, [place[s] for s in np.concatenate(part["shard"].to_numpy())]] = np.concatenate(part["n"].to_numpy())
                if column not in seen:
                    seen[column] = shared.value[int(part["task"].iloc[0]), column]
                upto = seen[column] + counts.cumsum(axis=0)
                seen[column] = upto[-1]
                total = everything[column]
                with np.errstate(all="ignore"):  # a side without values has no shares
                    gap = np.abs(upto / total - (upto.cumsum(axis=1) - upto) / (total.cumsum() - total)).max(axis=0)
                found[column] = np.maximum(found.get(column, 0.0), gap)
        for column, gap in found.items():
            yield pd.DataFrame({"shard": shards, "column": column, "distance": gap})

    return (values.mapInPandas(largest, "shard int, column string, distance double")
            .groupBy("shard", "column").agg(F.max("distance").alias("distance")))


def feature_drift(flows: DataFrame) -> DataFrame:
    """Distance of each column's values in a shard from those in all lower shards together.

    Categories are compared by the shares of their values, numbers by their
    cumulative shares. Values that are null or not finite are left out; without
    values on either side the distance is null. The lowest shard has no rows.
    """
    columns = [*CATEGORIES, *NUMBERS]
    rows = flows.select("shard", *CATEGORICAL, encode_label(LABEL_TEXT).cast("string").alias(LABEL_TEXT),
                        *[(coerce_numeric_column(flows, c) + 0.0).alias(c) for c in NUMBERS])
    sizes = rows.groupBy("shard").agg(*[F.count(c).alias(c) for c in columns]).orderBy("shard").collect()
    totals = {(r["shard"], c): r[c] for r in sizes for c in columns}
    table = []
    for c in columns:
        upto = list(accumulate((r[c] for r in sizes), initial=0))
        table += [(r["shard"], c, r[c], before) for r, before in zip(sizes, upto[:-1], strict=True)]
    known = flows.sparkSession.createDataFrame(table, "shard int, column string, total long, total_before long")
    distances = category_distances(rows, CATEGORIES, known).unionByName(number_distances(rows, NUMBERS, totals))
    both = (F.col("total") > 0) & (F.col("total_before") > 0)
    lowest = sizes[0]["shard"] if sizes else 0
    return (known.where(F.col("shard") > lowest).join(distances, ["shard", "column"], "left")
            .select("shard", "column", F.col("total").alias("n"), F.col("total_before").alias("n_before"),
                    F.when(both, F.col("distance")).alias("distance")))
