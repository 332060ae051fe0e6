"""Exact k-th smallest values per key without sorting a whole group in one task.

``percentile`` and a window ordered within one key both put every value of a
key into a single task, which does not survive a key holding a third of a
100 TB table. Here each pass is a partial-aggregated histogram:

1. per target, a bracket ``[lo, hi]`` of values known to contain the k-th
   smallest value, and the number of values below ``lo``;
2. one job counts the values of each open bracket in ``buckets`` equal-width
   bins (with each bin's actual min and max) -- at most brackets x buckets
   rows reach the driver;
3. the bin holding rank k becomes the new bracket.

A bracket holding a single value, or at most ``fetch_limit`` rows, is resolved
by fetching just those rows; many rows sharing one value are then ordered by
the tiebreak column with the same procedure. Ranks are 0-based. With a ``tiebreak`` column the
order is (value, tiebreak) and the row's tiebreak is returned too, so a cut at
rank k splits equal values exactly.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

DEFAULT_BUCKETS = 4096
DEFAULT_FETCH = 100


def key_stats(long_df: DataFrame, key: str = "key", value: str = "value") -> dict:
    """Per key: n (non-null values), min and max. One aggregate job; one row per key."""
    rows = (long_df.where(F.col(value).isNotNull())
            .groupBy(key).agg(F.count(value).alias("n"), F.min(value).alias("lo"),
                              F.max(value).alias("hi")).collect())
    return {r[key]: (r["n"], r["lo"], r["hi"]) for r in rows}


def nth_smallest(long_df: DataFrame, targets: dict, key: str = "key", value: str = "value",
                 tiebreak: str | None = None, stats: dict | None = None,
                 buckets: int = DEFAULT_BUCKETS, fetch_limit: int = DEFAULT_FETCH) -> dict:
    """Exact value at each requested 0-based rank.

    ``targets`` maps a key to the ranks wanted for it. Returns
    ``{(key, rank): value}``, or ``{(key, rank): (value, tiebreak)}`` when a
    tiebreak column is given. Nulls are ignored; ranks outside ``0..n-1`` are
    skipped.
    """
    spark = long_df.sparkSession
    cols = [F.col(key).alias("key"), F.col(value).cast("double").alias("value")]
    if tiebreak:
        cols.append(F.col(tiebreak).cast("long").alias("tb"))
    data = long_df.select(*cols).where(F.col("value").isNotNull())
    stats = stats if stats is not None else key_stats(data, "key", "value")
    key_type = data.schema["key"].dataType

    # open[tid] = [key, rank, lo, hi, below, count]
    open_ = {}
    result = {}
    for k, ranks in targets.items():
        if k not in stats:
            continue
        n, lo, hi = stats[k]
        for r in sorted(set(int(x) for x in ranks)):
            if 0 <= r < n:
                open_[len(open_)] = [k, r, float(lo), float(hi), 0, n]

    bracket_schema = StructType([StructField("bid", LongType()), StructField("key", key_type),
                                 StructField("lo", DoubleType()), StructField("hi", DoubleType())])

    def brackets_df(items):
        ids = {}
        for tid in items:
            k, _, lo, hi, _, _ = open_[tid]
            ids.setdefault((k, lo, hi), len(ids))
        bdf = spark.createDataFrame([(bid, k, lo, hi) for (k, lo, hi), bid in ids.items()],
                                    bracket_schema)
        return bdf, ids

    def in_bracket(bdf):
        # The bracket table has one row per open target: small by construction.
        j = data.join(F.broadcast(bdf), "key")
        return j.where((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))

    for _ in range(200):
        for t in [t for t, s in open_.items() if s[2] == s[3] and not tiebreak]:
            k, r, lo, _, _, _ = open_.pop(t)
            result[(k, r)] = lo
        fetch = [t for t, s in open_.items() if s[5] <= fetch_limit]
        # Fetch only once no bracket needs another histogram pass: one job fewer per round.
        if fetch and len(fetch) == len(open_):
            bdf, ids = brackets_df(fetch)
            sel = in_bracket(bdf).select("bid", "value", *(["tb"] if tiebreak else []))
            rows = defaultdict(list)
            for row in sel.collect():
                rows[row["bid"]].append((row["value"], row["tb"]) if tiebreak else (row["value"],))
            for vals in rows.values():
                vals.sort()
            for t in fetch:
                k, r, lo, hi, below, _ = open_.pop(t)
                vals = rows[ids[(k, lo, hi)]]
                v = vals[r - below]
                result[(k, r)] = (v[0], v[1]) if tiebreak else v[0]
        if not open_:
            break
        tids = [t for t in open_ if open_[t][5] > fetch_limit]
        bdf, ids = brackets_df(tids)
        # Halves, so that the width of finite bounds is finite. A bracket with an
        # infinite bound is first parted into -inf, finite values and +inf.
        width = F.col("hi") / 2 - F.col("lo") / 2
        endless = F.abs(width) == F.lit(math.inf)
        sign = F.when(F.col("value") == F.lit(-math.inf), 0).when(F.col("value") == F.lit(math.inf), 2).otherwise(1)
        bucket = F.when(endless, sign).when(width > 0, F.least(
            F.floor((F.col("value") / 2 - F.col("lo") / 2) / width * F.lit(buckets)).cast("int"),
            F.lit(buckets - 1))).otherwise(F.lit(0))
        hist = (in_bracket(bdf).groupBy("bid", bucket.alias("b"))
                .agg(F.count(F.lit(1)).alias("c"), F.min("value").alias("mn"),
                     F.max("value").alias("mx")).collect())
        per = defaultdict(list)
        for row in hist:
            per[row["bid"]].append((row["b"], row["c"], row["mn"], row["mx"]))
        for bins in per.values():
            bins.sort()
        for t in tids:
            k, r, lo, hi, below, count = open_[t]
            cum = below
            for _, c, mn, mx in per[ids[(k, lo, hi)]]:
                if r < cum + c:
                    if tiebreak and mn == mx and c > fetch_limit:
                        # Many rows share this value: select on the tiebreak among them.
                        open_.pop(t)
                        same = data.where((F.col("key") == F.lit(k)) & (F.col("value") == F.lit(mn)))
                        inner = nth_smallest(
                            same.select("key", F.col("tb").cast("double").alias("value"), "tb"),
                            {k: [r - cum]}, tiebreak="tb", buckets=buckets, fetch_limit=fetch_limit)
                        result[(k, r)] = (float(mn), inner[(k, r - cum)][1])
                    else:
                        open_[t] = [k, r, float(mn), float(mx), cum, c]
                    break
                cum += c
    if open_:
        raise RuntimeError("rank selection did not converge")
    return result


def exact_quantiles(long_df: DataFrame, probs: list[float], key: str = "key",
                    value: str = "value", stats: dict | None = None) -> dict:
    """Linearly interpolated quantiles (position p(n-1)) per key.

    Returns ``{key: (n, [q for p in probs])}``; keys without values are absent.
    """
    data = long_df.select(F.col(key).alias("key"), F.col(value).cast("double").alias("value"))
    stats = stats if stats is not None else key_stats(data)
    targets = {}
    plan = {}
    for k, (n, _, _) in stats.items():
        if not n:
            continue
        wanted = []
        for p in probs:
            pos = p * (n - 1)
            lo_rank = math.floor(pos)
            hi_rank = min(lo_rank + 1, n - 1)
            wanted.append((lo_rank, hi_rank, pos - lo_rank))
        plan[k] = wanted
        targets[k] = [r for w in wanted for r in w[:2]]
    found = nth_smallest(data, targets, stats=stats)
    out = {}
    for k, wanted in plan.items():
        qs = []
        for lo_rank, hi_rank, frac in wanted:
            a, b = found[(k, lo_rank)], found[(k, hi_rank)]
            qs.append(a + frac * (b - a) if frac else a)
        out[k] = (stats[k][0], qs)
    return out
