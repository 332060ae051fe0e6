"""Fitted column transforms: scalers, Box-Cox, one-hot indicators, label index.

Each ``fit_*`` runs a small number of aggregate jobs and returns plain
parameters (a few numbers per column); each ``apply_*`` is a projection with
those numbers as literals, so it stays inside whole-stage codegen. Fit on the
training rows and apply to every split.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.numeric import positive_or
from flowlens.operators.profile import long_values
from flowlens.operators.selection import exact_quantiles
from flowlens.session import ship_package


def _divisor(v):
    return 1.0 if v is None or v == 0 or (isinstance(v, float) and math.isnan(v)) else v


def fit_standard(df: DataFrame, cols: list[str]) -> dict:
    """{col: (mean, population sd)}; one aggregate job."""
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def fit_minmax(df: DataFrame, cols: list[str]) -> dict:
    """{col: (min, max - min)}; one aggregate job."""
    row = df.agg(*[F.min(c).cast("double").alias(f"a{i}") for i, c in enumerate(cols)],
                 *[F.max(c).cast("double").alias(f"b{i}") for i, c in enumerate(cols)]).first()
    out = {}
    for i, c in enumerate(cols):
        lo, hi = row[f"a{i}"], row[f"b{i}"]
        out[c] = (lo, None if lo is None else hi - lo)
    return out


def fit_robust(df: DataFrame, cols: list[str]) -> dict:
    """{col: (median, q3 - q1)} from exact interpolated quartiles."""
    qs = exact_quantiles(long_values(df, cols).withColumnRenamed("column", "key"),
                         [0.25, 0.5, 0.75])
    out = {}
    for c in cols:
        if c in qs:
            _, (q1, med, q3) = qs[c]
            out[c] = (med, q3 - q1)
        else:
            out[c] = (None, None)
    return out


def apply_affine(df: DataFrame, params: dict) -> DataFrame:
    """x -> (x - center) / scale; a zero or missing scale divides by 1."""
    return df.withColumns({
        c: ((F.col(c).cast("double") - F.lit(center if center is not None else 0.0))
            / F.lit(float(_divisor(scale))))
        for c, (center, scale) in params.items()})


def _transform_spread(logs: DataFrame, means: dict, grids: dict) -> dict:
    """{column: population variance of (exp(lambda z) - 1) / lambda for each lambda of its grid}.

    ``z`` is the centred logarithm. Each task sums up its rows in NumPy and
    returns one row per column and lambda, which Spark then merges.
    """
    ship_package(logs.sparkSession)
    columns = list(grids)

    def moments(batches):
        found = {}
        for pdf in batches:
            for c in columns:
                z = pdf[c].to_numpy(dtype=float) - means[c]
                z = z[~np.isnan(z)]
                if not z.size:
                    continue
                lams = np.array(grids[c])[:, None]
                with np.errstate(all="ignore"):  # a far lambda may overflow; it is skipped later
                    y = np.where(lams == 0, z, np.expm1(lams * z) / np.where(lams == 0, 1.0, lams))
                    mean = y.mean(axis=1)
                    inner = ((y - mean[:, None]) ** 2).sum(axis=1)
                    n0, mean0, inner0 = found.get(c, (0, 0.0, 0.0))
                    n, gap = n0 + z.size, mean - mean0
                    found[c] = (n, mean0 + gap * z.size / n, inner0 + inner + gap ** 2 * n0 * z.size / n)
        for c, (n, mean, inner) in found.items():
            yield pd.DataFrame({"column": c, "place": np.arange(len(mean)), "n": float(n), "mean": mean,
                                "inner": inner})

    n, mean = F.col("n"), F.col("mean")
    between = F.sum(n * mean * mean) - F.pow(F.sum(n * mean), 2) / F.sum(n)
    rows = (logs.select(*[F.col(f"`{c}`") for c in columns])
            .mapInPandas(moments, "column string, place int, n double, mean double, inner double")
            .groupBy("column", "place").agg(((F.sum("inner") + between) / F.sum(n)).alias("v")).collect())
    out = {c: [math.nan] * len(grids[c]) for c in columns}
    for r in rows:
        out[r["column"]][r["place"]] = r["v"]
    return out


def fit_box_cox(df: DataFrame, cols: list[str], eps: float = 1e-6, bound: float = 5.0,
                grid: int = 41, refine: int = 3) -> dict:
    """Maximum-likelihood Box-Cox lambda per column, within [-bound, bound].

    Working on z = ln x' - mean(ln x') the profile likelihood is, up to a
    constant, -(n/2) ln var_pop((exp(lambda z) - 1) / lambda), so each pass
    over the rows evaluates a grid of lambdas of every column, and the next
    pass zooms in around the best one. A constant column gets lambda 1.
    """
    logs = df.select(*[F.log(positive_or(c, eps)).alias(c) for c in cols])
    stats = {r["column"]: r for r in long_values(logs, cols).groupBy("column").agg(
        F.avg("value").alias("mean"), F.min("value").alias("lo"), F.max("value").alias("hi")).collect()}
    lam = {c: 1.0 if c in stats else None for c in cols}
    means = {c: r["mean"] for c, r in stats.items() if r["lo"] != r["hi"]}
    centre, half = dict.fromkeys(means, 0.0), bound
    for _ in range(refine + 1 if means else 0):
        grids = {c: np.linspace(max(-bound, m - half), min(bound, m + half), grid).tolist()
                 for c, m in centre.items()}
        for c, spread in _transform_spread(logs, means, grids).items():
            usable = [(v, x) for v, x in zip(spread, grids[c], strict=True) if v is not None and 0 < v < math.inf]
            centre[c] = min(usable)[1] if usable else 1.0
        half = half * 2 / (grid - 1)
    return lam | centre


def box_cox_value(c: str, lam: float | None, eps: float = 1e-6):
    x = positive_or(c, eps)
    if lam is None:
        return F.lit(None).cast("double")
    if lam == 0:
        return F.log(x)
    return (F.pow(x, F.lit(lam)) - 1) / F.lit(lam)


def apply_box_cox(df: DataFrame, lambdas: dict, eps: float = 1e-6) -> DataFrame:
    return df.withColumns({c: box_cox_value(c, lam, eps) for c, lam in lambdas.items()})


def one_hot_vocabulary(df: DataFrame, cols: list[str]) -> DataFrame:
    """(source, value, index): sorted distinct values per column (byte order = code point order)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("source"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    distinct = df.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("source").orderBy("value")
    return distinct.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def one_hot_long(df: DataFrame, cols: list[str], key: str = "row_id") -> DataFrame:
    """One row per (record, source column) naming its indicator and index."""
    vocab = one_hot_vocabulary(df, cols)
    pairs = F.array(*[F.struct(F.lit(c).alias("source"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    long = df.select(F.col(key), F.inline(pairs))
    joined = long.join(vocab, ["source", "value"], "left")
    feature = F.when(F.col("value").isNotNull(), F.concat_ws("_", "source", "value"))
    return joined.select(key, "source", feature.alias("feature"),
                         F.when(F.col("value").isNotNull(), F.col("index")).alias("index"))


def collect_vocabulary(df: DataFrame, cols: list[str]) -> dict:
    """{column: sorted values} for building indicator columns, of which each value becomes one."""
    rows = one_hot_vocabulary(df, cols).collect()
    out = {c: [] for c in cols}
    for r in sorted(rows, key=lambda r: (r["source"], r["index"])):
        out[r["source"]].append(r["value"])
    return out


def apply_one_hot(df: DataFrame, vocab: dict) -> tuple[DataFrame, dict[str, str]]:
    """Replace each categorical column by 0/1 doubles, ordered by column and value.

    Returns the rows and ``{indicator column: column_value}``. Indicators are
    named by position, because values may differ in case only or hold dots.
    """
    names, exprs = {}, []
    for c, values in vocab.items():
        for v in values:
            name = f"indicator_{len(names)}"
            names[name] = f"{c}_{v}"
            exprs.append(F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)).alias(name))
    keep = [F.col(f"`{x}`") for x in df.columns if x not in vocab]
    return df.select(*keep, *exprs), names


def index_labels(df: DataFrame, label: str = "class_id") -> DataFrame:
    """Sorted distinct class ids -> dense 0-based label_index (one row per class)."""
    d = df.select(label).distinct()
    return d.select(F.col(label).cast("int").alias(label),
                    (F.row_number().over(Window.orderBy(label)) - 1).cast("int").alias("label_index"))


def apply_label_index(df: DataFrame, index: DataFrame, label: str = "class_id") -> DataFrame:
    """Add ``label_index`` from ``index_labels`` of the training rows; an unseen class is an error."""
    unseen = F.raise_error(F.concat(F.lit("class not in the label index: "),
                                    F.coalesce(F.col(label).cast("string"), F.lit("null"))))
    return (df.join(F.broadcast(index), label, "left")  # one row per class
            .withColumn("label_index", F.coalesce("label_index", unseen.cast("int"))))
