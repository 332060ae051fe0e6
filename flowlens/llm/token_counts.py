"""Exact length histogram of encoded documents and the answers it gives for context limits."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.common import python_ready
from flowlens.llm.encoding import TextEncoder


def document_lengths(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """``n_tokens`` of every document; null and empty texts have 0."""
    python_ready(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as source:
        definition = source.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.shared(definition)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                packed = encoder.encode_all(batch.column(0).slice(i, 500).to_pylist())
                sizes = pa.array([len(ids) // encoder.width for ids in packed], pa.int64())
                yield pa.RecordBatch.from_arrays([sizes], ["n_tokens"])

    return docs.select(text_col).mapInArrow(count, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """For each length that occurs, what a context limit of that length means.

    Columns: ``context_limit``, ``n_docs`` of exactly that length, ``n_fitting``
    (documents no longer than the limit), ``fraction_fitting`` (so the smallest
    limit with a fraction of q or more is the q-quantile), ``kept_tokens`` (each
    document truncated to the limit), ``cut_tokens`` and ``total_tokens``.
    An empty table gives no rows.  The histogram has at most about the square
    root of twice the corpus's tokens as rows, so its running sums are small.
    """
    counts = lengths.groupBy(F.col("n_tokens").alias("context_limit")).agg(F.count("*").alias("n_docs"))
    longer = Window.orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, -1)
    sums = counts.withColumns({
        "_docs_above": F.coalesce(F.sum("n_docs").over(longer), F.lit(0)),
        "_tokens_above": F.coalesce(F.sum(F.col("n_docs") * F.col("context_limit")).over(longer), F.lit(0)),
    })
    everything = Window.orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding,
                                                                     Window.unboundedFollowing)
    cut = F.col("_tokens_above") - F.col("_docs_above") * F.col("context_limit")
    return (sums.withColumns({
                "_docs": F.sum("n_docs").over(everything),
                "total_tokens": F.sum(F.col("n_docs") * F.col("context_limit")).over(everything)})
            .select("context_limit", "n_docs",
                    (F.col("_docs") - F.col("_docs_above")).alias("n_fitting"),
                    ((F.col("_docs") - F.col("_docs_above")) / F.col("_docs")).alias("fraction_fitting"),
                    (F.col("total_tokens") - cut).alias("kept_tokens"),
                    cut.alias("cut_tokens"), "total_tokens"))


def truncated_total(histogram: DataFrame, limit: int) -> DataFrame:
    """``kept_tokens`` when every document is cut to ``limit``, which need not occur as a length."""
    return histogram.agg(F.coalesce(F.sum(F.least("context_limit", F.lit(limit)) * F.col("n_docs")), F.lit(0))
                         .alias("kept_tokens"))
