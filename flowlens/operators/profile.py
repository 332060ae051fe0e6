"""Profiling: null census, stage shapes, class tables and per-column distributions.

Per-column statistics work on a long (column, value) view so that one
partial-aggregated pass covers every column. Quantiles are exact (rank
selection) or approximate (mergeable sketches); nothing sorts a column in one
task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, FloatType, IntegerType, LongType, NumericType,
                               StringType, StructField, StructType)

from flowlens.functions.labels import binary_label, decode_label, encode_label
from flowlens.operators.selection import exact_quantiles, key_stats
from flowlens.schema import LABEL_TEXT

SQRT_2PI = math.sqrt(2 * math.pi)
DENSITY_POINTS = 200


def _isnan_or_null(df: DataFrame, c: str):
    dtype = df.schema[c].dataType
    col = F.col(f"`{c}`")
    if isinstance(dtype, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_census(stages: dict[str, DataFrame]) -> DataFrame:
    """Null (or NaN) cells per column and in total ('*') for each named stage.

    One wide aggregate per stage; the single result row is unpivoted.
    """
    out = None
    for stage, df in stages.items():
        cols = df.columns
        agg = df.agg(*[F.count_if(_isnan_or_null(df, c)).cast("long").alias(f"c{i}")
                       for i, c in enumerate(cols)])
        pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"c{i}").alias("nulls"))
                          for i, c in enumerate(cols)])
        long = agg.select(F.inline(pairs))
        total = long.agg(F.lit("*").alias("column"), F.sum("nulls").cast("long").alias("nulls"))
        part = long.unionByName(total).select(F.lit(stage).alias("stage"), "column", "nulls")
        out = part if out is None else out.unionByName(part)
    return out


def label_spellings(labelled: DataFrame) -> DataFrame:
    """Distinct raw label texts (null included), their count and class id."""
    return (labelled.groupBy(F.col(LABEL_TEXT).alias("raw"))
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("class_id", encode_label("raw")))


def class_counts(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("class_id").agg(F.count(F.lit(1)).alias("n"))
            .select("class_id", decode_label("class_id").alias("class_name"), "n"))


def rank_classes(clean: DataFrame) -> DataFrame:
    """Classes by descending count, equal counts by name. The window sees one row per class."""
    counts = class_counts(clean)
    w = Window.orderBy(F.col("n").desc(), F.col("class_name"))
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), "class_name", "n")


def binary_distribution(clean: DataFrame) -> DataFrame:
    """Normal vs Attack counts and percentages (half-up to one decimal)."""
    counts = clean.groupBy(binary_label("class_id").alias("group")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    pct = F.round(F.col("n").cast("decimal(38,6)") * 100 / total, 1).cast("double")
    return counts.select("group", "n", pct.alias("percent"))


def distinct_classes(clean: DataFrame) -> DataFrame:
    d = clean.select("class_id").distinct()
    return d.select("class_id",
                    (F.row_number().over(Window.orderBy("class_id")) - 1).cast("int").alias("position"),
                    F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("n_classes"))


def class_weights(df: DataFrame, label: str = "class_id") -> DataFrame:
    """Balanced weights n / (K n_c), one row per present class."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    w = F.sum("n").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("n"))
    return counts.select(F.col(label), "n", w.cast("double").alias("weight"))


def numeric_columns(df: DataFrame, exclude=("row_id",)) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value) for every non-null, non-NaN cell of the given columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"),
                               F.col(f"`{c}`").cast("double").alias("value")) for c in cols])
    long = df.select(F.inline(pairs))
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def skewness_table(long: DataFrame) -> DataFrame:
    """Bias-corrected skewness per column; constant -> 0, fewer than 3 values -> null."""
    agg = long.groupBy("column").agg(F.count("value").alias("n"), F.skewness("value").alias("g1"))
    n = F.col("n").cast("double")
    corrected = F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)
    skew = F.when(F.col("n") < 3, F.lit(None)).otherwise(F.coalesce(corrected, F.lit(0.0)))
    return agg.select("column", "n", skew.alias("skewness"))


def _stats_frame(spark, rows: list[tuple], fields: list[tuple]) -> DataFrame:
    schema = StructType([StructField(n, t, True) for n, t in fields])
    return spark.createDataFrame(rows, schema)


def quartile_stats(long: DataFrame, stats: dict | None = None) -> dict:
    """{column: (n, q1, median, q3)} from exact interpolated quantiles."""
    stats = stats if stats is not None else key_stats(long, "column", "value")
    qs = exact_quantiles(long, [0.25, 0.5, 0.75], key="column", stats=stats)
    return {c: (n, *q) for c, (n, q) in qs.items()}


def box_table(long: DataFrame, quartiles: dict, all_columns: list[str]) -> DataFrame:
    """Whiskers and outlier counts from given quartiles: one more aggregate pass.

    The fences table has one row per column (a proven small size) and is broadcast.
    """
    spark = long.sparkSession
    rows = []
    for c in all_columns:
        if c in quartiles:
            n, q1, med, q3 = quartiles[c]
            iqr = q3 - q1
            rows.append((c, int(n), q1, med, q3, q1 - 1.5 * iqr, q3 + 1.5 * iqr))
        else:
            rows.append((c, 0, None, None, None, None, None))
    fences = _stats_frame(spark, rows, [("column", StringType()), ("n", LongType()),
                                        ("q1", DoubleType()), ("median", DoubleType()),
                                        ("q3", DoubleType()), ("lo_fence", DoubleType()),
                                        ("hi_fence", DoubleType())])
    v, lo_f, hi_f = F.col("value"), F.col("lo_fence"), F.col("hi_fence")
    # The low whisker is the smallest value at or above the low fence, so a
    # value lies below the whisker exactly when it lies below the fence (and
    # likewise above): whiskers and outliers come from the same pass.
    outside = ((~F.isnan(lo_f) & (v < lo_f)) | (~F.isnan(hi_f) & (v > hi_f)))
    whiskers = (long.join(F.broadcast(fences.select("column", "lo_fence", "hi_fence")), "column")
                .groupBy("column")
                .agg(F.min(F.when(v >= lo_f, v)).alias("whisker_low"),
                     F.max(F.when(v <= hi_f, v)).alias("whisker_high"),
                     F.count_if(outside).cast("long").alias("n_outliers")))
    out = fences.join(whiskers, "column", "left")
    return out.select("column", "n", "q1", "median", "q3", "whisker_low", "whisker_high",
                      F.when(F.col("n") > 0, F.coalesce("n_outliers", F.lit(0)))
                      .cast("long").alias("n_outliers"))


def box_stats(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    cols = cols or numeric_columns(df)
    long = long_values(df, cols)
    return box_table(long, quartile_stats(long), cols)


def approx_quartiles(long: DataFrame, accuracy: int = 10000) -> dict:
    """{column: (n, q1, median, q3)} from mergeable quantile sketches (rank error 1/accuracy)."""
    rows = (long.groupBy("column")
            .agg(F.count("value").alias("n"),
                 F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"))
            .collect())
    return {r["column"]: (r["n"], *r["q"]) for r in rows}


def approx_box_stats(df: DataFrame, cols: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    cols = cols or numeric_columns(df)
    long = long_values(df, cols)
    return box_table(long, approx_quartiles(long, accuracy), cols)


def bin_layout(n: int, lo: float, hi: float, q1: float, q3: float) -> tuple[int, float]:
    """Automatic equal-width layout: the smaller of Sturges and (bounded) Freedman-Diaconis."""
    rng = hi - lo
    if rng == 0:
        return 1, 0.0
    sturges = rng / (math.log2(n) + 1.0)
    fd = max(2.0 * (q3 - q1) * n ** (-1.0 / 3.0), rng / (2.0 * math.sqrt(n)))
    width = min(sturges, fd) if fd > 0 else sturges
    bins = max(1, math.ceil(rng / width))
    return bins, rng / bins


def _layouts(stats: dict, quartiles: dict) -> dict:
    out = {}
    for c, (n, lo, hi) in stats.items():
        if not n:
            continue
        _, q1, _, q3 = quartiles[c]
        bins, bw = bin_layout(n, lo, hi, q1, q3)
        out[c] = (int(n), float(lo), float(hi), bins, bw)
    return out


def _layout_frame(spark, layouts: dict) -> DataFrame:
    rows = [(c, n, lo, hi, b, bw) for c, (n, lo, hi, b, bw) in layouts.items()]
    return _stats_frame(spark, rows, [("column", StringType()), ("n", LongType()),
                                      ("lo", DoubleType()), ("hi", DoubleType()),
                                      ("bins", IntegerType()), ("bw", DoubleType())])


def histogram_table(long: DataFrame, layouts: dict) -> DataFrame:
    """Counts per column and bin, empty bins included.

    Bin i is [lo + i*bw, lo + (i+1)*bw); the last bin also holds the maximum.
    Counting is a partial aggregate; the bin grid is generated per column.
    """
    spark = long.sparkSession
    lay = _layout_frame(spark, layouts)
    v, lo, bw, bins = F.col("value"), F.col("lo"), F.col("bw"), F.col("bins")
    raw = F.when(bw > 0, F.floor((v - lo) / bw)).otherwise(F.lit(0)).cast("int")
    clamped = F.least(F.greatest(raw, F.lit(0)), bins - 1)
    # Correct floating-point drift at bin edges.
    down = F.when((clamped > 0) & (v < lo + clamped * bw), clamped - 1).otherwise(clamped)
    fixed = F.when((down < bins - 1) & (v >= lo + (down + 1) * bw), down + 1).otherwise(down)
    counts = (long.join(F.broadcast(lay), "column")
              .groupBy("column", fixed.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    grid = lay.select("column", "lo", "hi", "bins", "bw",
                      F.explode(F.sequence(F.lit(0), bins - 1)).alias("bin"))
    lower = lo + F.col("bin") * bw
    upper = F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(lo + (F.col("bin") + 1) * bw)
    return (grid.join(counts, ["column", "bin"], "left")
            .select("column", F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def histogram(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    cols = cols or numeric_columns(df)
    long = long_values(df, cols)
    stats = key_stats(long, "column", "value")
    return histogram_table(long, _layouts(stats, quartile_stats(long, stats)))


# Distinct values per kernel block: a block is points x DENSITY_BLOCK doubles (3.2 MB).
DENSITY_BLOCK = 2048


def _kernel_sums(grid: dict, points: int):
    """mapInPandas body: Gaussian kernel sums of one partition at every grid point.

    Each Arrow batch is reduced to its distinct values and their counts per
    column, and a block of distinct values is evaluated against all points at
    once with NumPy. The partition emits one row per (column, point), so the
    shuffle that follows carries points, not values.
    """
    def run(batches):
        import numpy as np
        import pandas as pd

        xs = {c: lo + np.arange(points) * step for c, (lo, step, _) in grid.items()}
        acc = {c: np.zeros(points) for c in grid}
        for pdf in batches:
            for c, (_, _, h) in grid.items():
                v = pdf[c].to_numpy(dtype="float64", na_value=np.nan)
                v = v[~np.isnan(v)]
                if v.size == 0:
                    continue
                u, w = np.unique(v, return_counts=True)
                two_h2 = 2.0 * h * h
                for s in range(0, u.size, DENSITY_BLOCK):
                    d = xs[c][:, None] - u[None, s:s + DENSITY_BLOCK]
                    acc[c] += np.exp(-(d * d) / two_h2) @ w[s:s + DENSITY_BLOCK].astype("float64")
        cols = list(grid)
        yield pd.DataFrame({"column": np.repeat(np.array(cols, dtype=object), points),
                            "point": np.tile(np.arange(points, dtype="int32"), len(cols)),
                            "k": np.concatenate([acc[c] for c in cols]) if cols else np.zeros(0)})
    return run


def density_table(df: DataFrame, layouts: dict, sd: dict, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density at ``points`` grid points, scaled to counts per bin.

    The kernel sums are map-side: every partition adds up its own distinct
    values (weighted by their counts) at each grid point, and only
    partitions x columns x points partial sums are shuffled and added.
    """
    from flowlens.session import ship_package
    spark = df.sparkSession
    rows, grid = [], {}
    for c, (n, lo, hi, _, bw) in layouts.items():
        s = sd.get(c)
        if n < 2 or hi == lo or not s or s <= 0:
            continue
        h = s * n ** (-0.2)
        step = (hi - lo) / (points - 1)
        grid[c] = (lo, step, h)
        rows.append((c, lo, step, h, bw / (h * SQRT_2PI)))
    frame = _stats_frame(spark, rows, [("column", StringType()), ("lo", DoubleType()),
                                       ("step", DoubleType()), ("h", DoubleType()),
                                       ("scale", DoubleType())])
    if not grid:
        return frame.select("column", F.lit(0).alias("point"), F.lit(0.0).alias("x"),
                            F.lit(0.0).alias("density")).where(F.lit(False))
    ship_package(spark)
    values = df.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in grid])
    sums = (values.mapInPandas(_kernel_sums(grid, points), "column string, point int, k double")
            .groupBy("column", "point").agg(F.sum("k").alias("k")))
    all_points = frame.select("column", "lo", "step", "scale",
                              F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    return (all_points.join(sums, ["column", "point"], "left")
            .select("column", F.col("point").cast("int"),
                    (F.col("lo") + F.col("point") * F.col("step")).alias("x"),
                    (F.col("scale") * F.coalesce("k", F.lit(0.0))).alias("density")))


def density_curve(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    cols = cols or numeric_columns(df)
    long = long_values(df, cols)
    rows = (long.groupBy("column")
            .agg(F.count("value").alias("n"), F.min("value").alias("lo"),
                 F.max("value").alias("hi"), F.stddev_samp("value").alias("sd")).collect())
    stats = {r["column"]: (r["n"], r["lo"], r["hi"]) for r in rows}
    sd = {r["column"]: r["sd"] for r in rows}
    return density_table(df, _layouts(stats, quartile_stats(long, stats)), sd)


def profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Skewness, box statistics and bin layout per numeric column, sharing the passes."""
    cols = cols or numeric_columns(df)
    long = long_values(df, cols)
    stats = key_stats(long, "column", "value")
    quart = quartile_stats(long, stats)
    box = box_table(long, quart, cols)
    skew = skewness_table(long).drop("n")
    layouts = _layouts(stats, quart)
    lay = _layout_frame(long.sparkSession, layouts).select(
        "column", F.col("bins"), F.col("bw").alias("bin_width"))
    return (box.join(skew, "column", "left").join(lay, "column", "left")
            .select("column", "n", "skewness", "q1", "median", "q3", "whisker_low",
                    "whisker_high", "n_outliers", "bins", "bin_width"))
