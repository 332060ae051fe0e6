"""How document filters overlap, and what each would remove at every place of every order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.byte_scan import blocks, scan_block
from flowlens.llm.common import python_ready, store

MEASURES = ("words", "distinct_words", "characters", "capitals", "symbols")


def measure_texts(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, counts of each whole text (``MEASURES``, long) and its ``digest``.

    Words end at ASCII white space, ``capitals`` are A to Z, ``symbols`` are #$%&*|.
    ``digest`` has 128 bits and is equal for equal texts.  Null counts as the
    empty text.  A task holds a block of texts and about ten times its bytes.
    """
    python_ready(docs.sparkSession)
    kept = docs.select(*keep)
    names = [*(f"_kept{i}" for i in range(len(keep))), *MEASURES, "digest"]
    schema = ", ".join([*(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, kept.schema)),
                        *(f"{m} long" for m in MEASURES), "digest binary"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in blocks(batch.column(0)):
                found = scan_block(texts)
                digests = [hashlib.blake2b(t, digest_size=16).digest() for t in texts]
                rest = [c.slice(done, len(texts)) for c in batch.columns[1:]]
                done += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [*rest, *(pa.array(found[m].astype(np.int64)) for m in MEASURES), pa.array(digests, pa.binary())], names)

    measured = docs.select(F.col(text_col), *keep).mapInArrow(measure, schema)
    return measured.select(*(F.col(n).alias(k) for n, k in zip(names, keep)), *MEASURES, "digest")


def with_repeats(rows: DataFrame, id_col: str = "doc_id", digest_col: str = "digest") -> DataFrame:
    """``rows`` and ``repeats``: a smaller id has the same digest.

    Rows that share id and digest do not repeat each other; null ids never repeat.
    The smallest ids are joined on id and digest, so a text with very many copies
    spreads over all tasks.
    """
    first = rows.groupBy(digest_col).agg(F.min(id_col).alias(id_col)).withColumn("_first", F.lit(True))
    return (rows.join(first, [digest_col, id_col], "left")
            .withColumn("repeats", F.col("_first").isNull() & F.col(id_col).isNotNull()).drop("_first"))


def filter_interactions(rows: DataFrame, filters: dict[str, str], losses: dict[str, str], part_col: str = "part") -> DataFrame:
    """What each filter removes from each part at every place of every order of the filters.

    ``filters`` maps one-letter names to boolean columns that are true where a row
    fails; ``losses`` maps result columns to boolean columns of rows one would
    rather keep or be rid of.  ``n`` says how many documents a row stands for.

    One row per part, ``filter_order`` and ``step`` (from 1): documents ``kept``
    after the step, ``removed`` by it, ``redundant`` (failing, removed before),
    ``unique_fails`` (failing this filter only), each loss among the removed, and
    ``shapley``, what the filter removes summed over all orders.  Nulls count as
    false, a null part stays one; an empty table gives no rows.  Orders are
    applied to counts per set of failed filters, never to documents.
    """
    def when(column: str) -> F.Column:
        return F.coalesce(F.col(column), F.lit(False))

    failed = F.concat(*[F.when(when(c), F.lit(f)).otherwise("") for f, c in filters.items()])
    counts = rows.groupBy(F.col(part_col).alias("part"), failed.alias("failed")).agg(
        F.sum("n").alias("n"), *[F.sum(F.when(when(c), F.col("n")).otherwise(0)).alias(name) for name, c in losses.items()])
    orders = F.array(*[F.lit("".join(p)) for p in permutations(sorted(filters))])
    steps = (counts.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
             .withColumn("earlier", F.expr("substring(filter_order, 1, step - 1)"))
             .withColumn("now", F.expr("substring(filter_order, step, 1)")))
    fails = F.expr("contains(failed, now)")
    gone = F.expr("translate(earlier, failed, '') <> earlier")

    def total(condition: F.Column, value: F.Column) -> F.Column:
        return F.sum(F.when(condition, value).otherwise(0)).cast("long")

    n = F.col("n")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone, n).alias("kept"),
        total(fails & ~gone, n).alias("removed"),
        total(fails & gone, n).alias("redundant"),
        total(F.expr("failed = now"), n).alias("unique_fails"),
        *[total(fails & ~gone, F.col(name)).alias(name) for name in losses],
        # Each of the failed filters comes first in an equal share of the orders.
        total(fails, F.expr(f"n * {factorial(len(filters))} div length(failed)")).alias("shapley"))


def marked_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measured documents with what their labels say, counted by equal rows.

    Columns: ``part`` (language, null as empty), the measures, ``repeats``,
    ``good`` and ``toxic`` (any label row of the id says 1) and ``n``.
    """
    measured = store(measure_texts(docs, keep=("doc_id", "lang")), "measured")
    counted = measured.groupBy(measured.columns).agg(F.count("*").alias("n"))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return with_repeats(counted).join(known, "doc_id", "left").withColumn("part", F.coalesce("lang", F.lit("")))
