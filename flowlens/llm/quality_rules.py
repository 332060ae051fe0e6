"""Quality rules that vote, weighed by what their agreement says about them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.common import let, split_words, store

SIGNS = r"[#*$%&|<>]"
WHITE = " \t\n\r\x0b\x0c"


def _repeated_words(words: Column) -> Column:
    """Words inside a run of three that stands in the text at least twice."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = lambda s: F.filter(s, lambda x, i: (
            (i > 0) & F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))
        places = F.sort_array(F.transform(let(placed, again), lambda x: x["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(places, start, lambda s, p: F.struct(
            (s["n"] + F.least(F.lit(3), p - s["last"])).alias("n"), p.alias("last")), lambda s: s["n"])

    counted = let(runs, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) < 4, 0).otherwise(counted)


def text_counts(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """What the rules look at, for every whole text; null counts as empty.

    Words end at ASCII white space.  Columns: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_lines`` (with a word), ``n_dup_lines`` (of these, equal to
    an earlier one), ``n_repeat_words``, ``n_upper`` (A-Z), ``n_stops``, ``n_marks``
    (neither letters nor white space), ``n_mark_runs`` (two or more signs
    in a row), ``n_distinct``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    by_word = let(split_words(F.col(text_col)), lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words"), F.size(F.array_distinct(w)).alias("n_distinct")))
    by_line = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"),
                                            (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    count = lambda pattern, name: F.regexp_count(text, F.lit(pattern)).cast("long").alias(name)
    found = docs.select(*keep, by_word.alias("_w"), by_line.alias("_l"), count(SIGNS, "n_symbols"),
                        count("[A-Z]", "n_upper"), count(r"[.!?]", "n_stops"),
                        count(r"[^\p{L}\x20\x09-\x0D]", "n_marks"), count(r"[#*$%&|<>!?=~_]{2,}", "n_mark_runs"))
    named = [F.col(f"{s}.{c}").cast("long").alias(c) for s, c in
             [("_w", "n_words"), ("_w", "word_chars"), ("_w", "n_repeat_words"), ("_w", "n_distinct"),
              ("_l", "n_lines"), ("_l", "n_dup_lines")]]
    return found.select(*keep, *named, "n_symbols", "n_upper", "n_stops", "n_marks", "n_mark_runs")


def rule_votes() -> dict[str, Column]:
    """1 for good text, 0 for bad, null where a rule has nothing to say."""
    def between(value: Column, good: float, bad: float) -> Column:
        return F.when(value <= good, 1).when(value >= bad, 0)

    words = F.greatest("n_words", F.lit(1))
    length = F.col("word_chars") / words
    return {
        "signs": between(F.col("n_symbols") / words, 0.05, 0.2),
        "marks": between(F.col("n_marks") / F.greatest("word_chars", F.lit(1)), 0.06, 0.12),
        "mark_runs": between(F.col("n_mark_runs") / words, 0.03, 0.15),
        "repeats": between(F.col("n_repeat_words") / words, 0.1, 0.4),
        "lines": F.when(F.col("n_lines") > 1, between(F.col("n_dup_lines") / F.col("n_lines"), 0.1, 0.3)),
        "capitals": between(F.col("n_upper") / F.greatest("word_chars", F.lit(1)), 0.15, 0.4),
        "stops": between(F.col("n_stops") / words, 0.3, 0.6),
        "word_length": F.when(length.between(3, 10), 1).when((length < 2) | (length > 14), 0),
        "variety": F.when(F.col("n_distinct") / words < 0.1, 0).when(F.col("n_distinct") / words > 0.3, 1),
    }


def estimate_accuracies(patterns: list[tuple[tuple[int | None, ...], int]], rules: int,
                        rounds: int = 100) -> tuple[float, list[tuple[float, float]]]:
    """Share of good documents and each rule's chance to be right on good and on bad ones.

    Expectation-maximisation over vote patterns with their counts.  It starts
    from what such rules are made for: they rarely accuse good text, and each
    sees only its own kind of bad text.  The start counts as a hundred votes on
    good and ten on bad documents, so that a rule which never disagrees with the
    others is not taken for certain.  Without votes the start values stay.
    """
    prior, right = 0.5, [(0.97, 0.4)] * rules
    for _ in range(rounds):
        good = bad = 1.0
        hits = [[97.0, 100.0, 4.0, 10.0] for _ in range(rules)]
        for votes, n in patterns:
            p = 1 / (1 + math.exp(-log_odds(votes, prior, right)))
            good, bad = good + n * p, bad + n * (1 - p)
            for h, v in zip(hits, votes, strict=True):
                if v is not None:
                    h[0] += n * p * v
                    h[1] += n * p
                    h[2] += n * (1 - p) * (1 - v)
                    h[3] += n * (1 - p)
        prior, right = good / (good + bad), [(h[0] / h[1], h[2] / h[3]) for h in hits]
    return prior, right


def log_odds(votes: tuple[int | None, ...], prior: float, right: list[tuple[float, float]]) -> float:
    """Log-odds that a document with these votes is good."""
    total = math.log(prior / (1 - prior))
    for v, (on_good, on_bad) in zip(votes, right, strict=True):
        if v is not None:
            total += math.log(on_good / (1 - on_bad)) if v else math.log((1 - on_good) / on_bad)
    return max(-50.0, min(50.0, total))


def judge_quality(counts: DataFrame) -> DataFrame:
    """Add ``quality``, the probability that a document is good given all rules' votes.

    ``counts`` comes from ``text_counts``.  Only the counts of vote patterns, at
    most three to the power of the number of rules, reach the driver.
    """
    counts, votes = store(counts, "counts"), rule_votes()
    rows = counts.groupBy(*[v.alias(k) for k, v in votes.items()]).count().collect()
    prior, right = estimate_accuracies([(tuple(r)[:-1], r["count"]) for r in rows], len(votes))
    total = F.lit(math.log(prior / (1 - prior)))
    for vote, (on_good, on_bad) in zip(votes.values(), right, strict=True):
        total += F.coalesce(F.when(vote == 1, math.log(on_good / (1 - on_bad)))
                            .when(vote == 0, math.log((1 - on_good) / on_bad)), F.lit(0.0))
    return counts.withColumn("quality", 1 / (1 + F.exp(-total)))
