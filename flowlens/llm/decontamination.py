"""Benchmark passages in training text: exact windows found through their rarest shingle."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.common import python_ready, row_key, store

# Every ASCII character but digits and letters separates words; the rest of Unicode belongs to them.
_SEPARATE = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_STEP = 0x9E3779B97F4A7C15


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z in lower case."""
    words = text.encode().lower().translate(_SEPARATE).split() if text else []
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words, as a polynomial in their hashes."""
    n = max(0, len(words) - length + 1)
    out, factor = np.full(n, length, np.uint64), 1
    for i in range(length):
        factor = factor * _STEP % (1 << 64) | 1
        out += words[i:i + n] * np.uint64(factor)
    return out


def item_windows(items: DataFrame, window: int, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``item``, ``size`` and ``marks`` (shingle hashes in order) of all windows of each item."""
    kind = items.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0), batch.column(1), strict=True):
                words = word_hashes(text.as_py())
                size = min(window, len(words))
                if size:
                    marks = run_hashes(words, min(shingle, size)).view(np.int64)
                    span = size - min(shingle, size) + 1
                    rows = [marks[i:i + span] for i in range(len(words) - size + 1)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item.as_py()] * len(rows), batch.schema.field(0).type),
                         pa.array([size] * len(rows), pa.int32()), pa.array(rows, pa.list_(pa.int64()))],
                        ["item", "size", "marks"])

    return items.select(id_col, text_col).mapInArrow(cut, f"item {kind}, size int, marks array<long>")


def shingle_hits(docs: DataFrame, lengths: list[int], marks: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Every document with its word count and the places where a wanted shingle stands."""
    shared = docs.sparkSession.sparkContext.broadcast(np.sort(marks.view(np.uint64)))
    kind = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        seen = np.zeros(1 << 22, bool)  # most shingles end at this table
        seen[(wanted >> np.uint64(42)).astype(np.int64)] = True
        for batch in batches:
            counts, places, found = [], [], []
            for text in batch.column(2):
                words = word_hashes(text.as_py())
                at, what = [], []
                for length in lengths if len(wanted) else []:
                    runs = run_hashes(words, length)
                    maybe = np.flatnonzero(seen[(runs >> np.uint64(42)).astype(np.int64)])
                    some = runs[maybe]
                    sure = wanted[np.minimum(np.searchsorted(wanted, some), len(wanted) - 1)] == some
                    at.append(maybe[sure])
                    what.append(some[sure])
                counts.append(len(words))
                places.append(np.concatenate([np.zeros(0, np.int64), *at]))
                found.append(np.concatenate([np.zeros(0, np.uint64), *what]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()),
                 pa.array(places, pa.list_(pa.int64())), pa.array(found, pa.list_(pa.int64()))],
                ["row", "id", "n_words", "places", "marks"])

    return (docs.select(row_key(docs, id_col, text_col).alias("row"), F.col(id_col).alias("id"), F.col(text_col))
            .mapInArrow(scan, f"row long, id {kind}, n_words long, places array<long>, marks array<long>"))


def find_windows(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 5, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text: str = "text",
                 block_size: int = 4_000_000) -> DataFrame:
    """Words of each document that belong to an exact copy of a benchmark window.

    A window is ``window`` consecutive words of an item; a shorter item is one
    window.  All shingles of a window must occur in a text that holds it, so the
    one that is rarest in the corpus finds the candidates; bounds on its place
    drop those that would leave the text, and the rest are verified in full.

    One row per document: ``row`` (see ``row_key``), ``id_col``, ``n_words``,
    ``n_hit`` (words inside a window), ``items`` (ids with an occurring window,
    as sorted strings).  Null and empty texts have no words; repeated rows get a
    row each with the same result; without items nothing is hit.

    The wanted shingles go to the tasks ``block_size`` at a time, so a larger
    benchmark takes more scans and not more memory.
    """
    spark = docs.sparkSession
    python_ready(spark)
    windows = store(item_windows(items, window, shingle, item_col, item_text)
                    .withColumn("window", F.xxhash64("size", "marks")), "windows")
    lengths = [r[0] for r in windows.select(F.least("size", F.lit(shingle))).distinct().collect()]  # at most `shingle`
    wanted = windows.select(F.explode("marks").alias("mark")).distinct()
    blocks = max(1, -(-wanted.count() // block_size))
    scans = []
    for block in range(blocks):
        rows = wanted.where(F.pmod("mark", F.lit(blocks)) == block).toArrow().column(0).to_numpy()
        scans.append(store(shingle_hits(docs, lengths, rows, id_col, text_col), "shingles"))

    hits = reduce(DataFrame.union, scans).where(F.size("places") > 0)
    hits = hits.select("row", "n_words", F.explode(F.arrays_zip("places", "marks")).alias("hit")).select(
        "row", "n_words", F.col("hit.places").alias("place"), F.col("hit.marks").alias("mark"))
    rarity = hits.groupBy("mark").agg(F.count("*").alias("n"))
    distinct = windows.select("window", "size", "marks").dropDuplicates(["window"])
    rarest = (distinct.select("window", "size", "marks", F.posexplode("marks").alias("offset", "mark"))
              .join(rarity, "mark", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "mark", "offset")).alias("rarest"),
                   F.first("size").alias("size"), F.first("marks").alias("marks"))
              .where("rarest.n > 0").select("window", "size", "marks", "rarest.mark", "rarest.offset"))
    start = F.col("place") - F.col("offset")
    candidates = (hits.join(rarest, "mark").withColumn("start", start)
                  .where((F.col("start") >= 0) & (F.col("start") + F.col("size") <= F.col("n_words")))
                  .select("row", "start", "window", "size", F.size("marks").alias("needed"),
                          F.posexplode("marks").alias("offset", "mark"))
                  .withColumn("place", F.col("start") + F.col("offset")).distinct())
    verified = store(candidates.join(hits.select("row", "place", "mark").distinct(), ["row", "place", "mark"])
                     .groupBy("row", "start", "window", "size", "needed").agg(F.count("*").alias("matched"))
                     .where("matched = needed"), "matches")

    before = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    spans = verified.groupBy("row", "start").agg((F.col("start") + F.max("size")).alias("end"))
    covered = spans.withColumn("reached", F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
    n_hit = covered.groupBy("row").agg(F.sum(F.greatest(F.col("end") - F.col("reached"), F.lit(0))).alias("n_hit"))
    found = (verified.select("row", "window").distinct().join(windows.select("window", "item").distinct(), "window")
             .groupBy("row").agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items")))
    return (scans[0].select("row", F.col("id").alias(id_col), "n_words").join(n_hit.join(found, "row"), "row", "left")
            .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)),
                          "items": F.coalesce("items", F.array().cast("array<string>"))}))
