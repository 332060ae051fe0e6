"""URL filtering by rules and, where none fits, by two character language models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.common import store

ORDER = 5          # characters a model sees at once, the predicted one included
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null or a text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, _CAPITALS, _CAPITALS.lower()), path


def match_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) whose host is the url's or above it and whose path starts the url's; else null."""
    def fits(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(f"/{start}"))

    ranked = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(rule), rule) for rule in ranked], F.lit(None).cast("string"))


def runs(text: Column) -> Column:
    """Every character with those before it, up to ``ORDER`` in all; the start is marked and the end counts."""
    padded = F.concat(F.lit("\x02" * (ORDER - 1)), text, F.lit("\x03"))
    return F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda i: F.substring(padded, i, F.lit(ORDER)))


def run_scores(counts: DataFrame, smoothing: float) -> DataFrame:
    """``model``, ``run`` and ``gain``: how much likelier the accepted texts make its last character.

    ``counts`` has ``model``, ``run``, ``good`` and ``bad``.  A model of each order adds its
    counts to ``smoothing`` times the estimate of the next shorter one; the
    shortest adds to an even chance among 256.  Where a context is rare the short
    orders decide, so the order varies with what has been seen.
    """
    tails = counts.select("model", "run", "good", "bad", F.explode(F.sequence(F.lit(1), F.lit(ORDER))).alias("n")).select(
        "model", "run", "good", "bad", "n", F.expr("right(run, n)").alias("tail"),
        F.expr(f"substring(run, {ORDER} - n + 1, n - 1)").alias("context"))
    sums = lambda key, name: tails.groupBy("model", "n", key).agg(F.sum("good").alias(f"{name}_good"), F.sum("bad").alias(f"{name}_bad"))
    hits = tails.select("model", "run", "n", "tail", "context").join(sums("tail", "hit"), ["model", "n", "tail"])
    # Every run of a model has the same, empty context at order 1: one row for each of the three models.
    first = hits.where("n = 1").join(F.broadcast(sums("context", "all").where("n = 1")), ["model", "n", "context"])
    seen = (hits.where("n > 1").join(sums("context", "all").where("n > 1"), ["model", "n", "context"]).union(first)
            .groupBy("model", "run").agg(F.sort_array(F.collect_list(F.struct("n", "hit_good", "hit_bad", "all_good", "all_bad")))
                                .alias("orders")))

    def chance(kind: str) -> Column:
        return F.aggregate("orders", F.lit(1 / 256), lambda p, o: (
            (o[f"hit_{kind}"] + smoothing * p) / (o[f"all_{kind}"] + smoothing)))

    return seen.select("model", "run", (F.ln(chance("good")) - F.ln(chance("bad"))).alias("gain"))


def score_texts(texts: DataFrame, smoothing: float) -> DataFrame:
    """``text``, ``class`` and ``score``, the mean gain over a text's characters.

    ``texts``: distinct ``text`` and ``class`` (1 accepted, 0 rejected, null not
    known).  Each half of the known texts, by hash, is scored by what the other
    half teaches, so their scores are honest for setting a threshold; all known
    texts teach the model for the others.
    """
    half = F.when(F.col("class").isNull(), 2).otherwise(F.pmod(F.xxhash64("text"), F.lit(2)).cast("int"))
    placed = store(texts.select("text", "class", half.alias("model"), F.explode(runs(F.col("text"))).alias("run"))
                   .groupBy("text", "class", "model", "run").agg(F.count("*").alias("times")), "runs")
    times = lambda model, kind: F.sum(F.when((F.col("model") == model) & (F.col("class") == kind), F.col("times")).otherwise(0))
    halves = placed.groupBy("run").agg(times(0, 1).alias("good_0"), times(0, 0).alias("bad_0"),
                                       times(1, 1).alias("good_1"), times(1, 0).alias("bad_1"))
    taught = lambda model, good, bad: F.struct(F.lit(model).alias("model"), good.alias("good"), bad.alias("bad"))
    good_0, bad_0, good_1, bad_1 = map(F.col, ("good_0", "bad_0", "good_1", "bad_1"))
    counts = halves.select("run", F.explode(F.array(taught(0, good_1, bad_1), taught(1, good_0, bad_0),
                                                    taught(2, good_0 + good_1, bad_0 + bad_1))).alias("of"))
    gains = store(run_scores(store(counts.select("run", "of.*"), "run_counts"), smoothing), "gains")
    return (placed.join(gains, ["model", "run"]).groupBy("text", "class")
            .agg((F.sum(F.col("gain") * F.col("times")) / F.sum("times")).alias("score")))


def calibrated_threshold(scores: DataFrame, steps: int = 200) -> float:
    """The score that best parts accepted from rejected texts, each scored without itself.

    Scores are counted in ``steps`` bins; both classes weigh the same.  Without
    texts of both classes it is 0, where both models find a text equally likely.
    """
    known = scores.where("class is not null")
    low, high = known.agg(F.min("score"), F.max("score")).first()
    if low is None or low == high:
        return 0.0
    width = (high - low) / steps
    rows = known.groupBy(F.floor((F.col("score") - low) / width).alias("bin")).agg(
        F.sum("class").alias("good"), F.sum(1 - F.col("class")).alias("bad")).orderBy("bin").collect()
    all_good, all_bad = sum(r.good for r in rows), sum(r.bad for r in rows)
    if not all_good or not all_bad:
        return 0.0
    good = bad = 0
    quality = []
    for r in rows:  # cut before this bin
        quality.append((bad / all_bad - good / all_good, low + r.bin * width))
        good, bad = good + r.good, bad + r.bad
    best = max(q for q, _ in quality)
    cuts = [cut for q, cut in quality if q == best]
    return cuts[len(cuts) // 2]


def filter_urls(pages: DataFrame, rules: dict[str, str], url_col: str = "url", smoothing: float = 5.0) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` to every row.

    The longest fitting rule decides.  The others are allowed if the mean
    log-likelihood difference of two character models, one learnt from the urls
    that rules allow and one from those they block, reaches a threshold that is
    set on urls scored by models that have not seen them.  Urls are scored once per distinct host
    and path.  Null urls and those without a host have empty texts and are
    judged as such.  Columns of ``pages`` with one of the new names are replaced.
    """
    host, path = host_and_path(F.col(url_col))
    named = pages.withColumns({"host": host, "path": path})
    named = named.withColumn("rule", match_rule(F.col("host"), F.col("path"), rules))
    allowed = reduce(lambda c, r: c.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), ""))
    named = named.withColumn("_text", F.concat("host", "path")).withColumn("_by_rule", allowed)
    texts = named.groupBy(F.col("_text").alias("text")).agg(
        F.max(F.when(F.col("_by_rule") == "allow", 1).when(F.col("_by_rule") == "block", 0)).alias("class"))
    scores = store(score_texts(texts, smoothing), "url_scores")
    threshold = calibrated_threshold(scores)
    scored = scores.select(F.col("text").alias("_text"), "score")
    return (named.drop("score").join(scored, "_text", "left")
            .withColumn("verdict", F.coalesce("_by_rule", F.when(F.col("score") >= threshold, "allow").otherwise("block")))
            .drop("_text", "_by_rule"))
