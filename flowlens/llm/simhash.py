"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.common import python_ready, store
from flowlens.llm.components import connected_components

HASH_SEED = 42


def shingle_hashes(text: str | None, shingle: int) -> np.ndarray:
    """XXH64 of every run of ``shingle`` words; a shorter text is one run, a text without words none."""
    words = text.encode().lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    # bytes.lower() changes A-Z only and bytes.split() cuts at ASCII white space only.
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    return np.array([xxhash.xxh64_intdigest(run, HASH_SEED) for run in runs], np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """64 bits, each set where more than half of the hashes have it."""
    if not len(hashes):
        return 0
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):  # stays in the processor's cache
        bits = np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``fingerprint`` (a long with the 64 bits) of every document."""
    python_ready(docs.sparkSession)
    kept = docs.select(*keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema) + ", fingerprint long"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(shingle_hashes(t.as_py(), shingle)) for t in batch.column(0)], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(marks.view(np.int64))],
                                             [*keep, "fingerprint"])

    return docs.select(F.col(text_col).alias("_text"), *keep).mapInArrow(sign, schema)


def spanning_links(marks: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links from the smallest to each other member that steps of ``max_bits`` or fewer bits lead to."""
    left, links = np.unique(marks), []
    while len(left):
        first, reached, left = int(left[0]), [left[0]], left[1:]
        while reached and len(left):
            here = reached.pop()
            near = np.bitwise_count((left ^ here).view(np.uint64)) <= max_bits
            if near.any():
                found = left[near]
                links += [(first, int(x)) for x in found]
                reached.extend(found)
                left = left[~near]
    return links


def fingerprint_links(marks: DataFrame, max_bits: int = 3, blocks: int = 6, chunk: int = 2000) -> DataFrame:
    """Links ``a``, ``b`` that join every two fingerprints within ``max_bits`` bits of each other, if by others.

    ``marks`` holds distinct fingerprints.  Two fingerprints that differ in
    ``max_bits`` bits agree on all but as many of the ``blocks`` blocks, so they
    meet under the key of at least one choice of the others.  Members of a key
    are compared with NumPy and only spanning links leave the task.  A key with
    more than ``chunk`` members is dealt out: its members get a chunk number and
    each pair of chunks is one group, so that every pair still meets.
    """
    python_ready(marks.sparkSession)
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen)
             for chosen in combinations(range(blocks), blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = marks.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long"))
                                                              for m in signed])).alias("choice", "key"))
    sizes = (keyed.groupBy("choice", "key").agg(F.count("*").alias("members")).where("members > 1")
             .withColumn("chunks", F.ceil(F.col("members") / chunk)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks"))
    other = F.explode(F.when(F.col("chunks") == 1, F.array(F.lit(0).cast("long")))
                      .otherwise(F.array_except(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), F.array(own))))
    dealt = (keyed.join(sizes, ["choice", "key"]).select("choice", "key", "fingerprint", own.alias("own"), other.alias("other"))
             .groupBy("choice", "key", F.least("own", "other").alias("c"), F.greatest("own", "other").alias("d"))
             .agg(F.collect_list("fingerprint").alias("members")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for members in batch.column(0) for x in spanning_links(members.values.to_numpy(), max_bits)]
            a, b = zip(*set(found), strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return dealt.select("members").mapInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest id reachable by links of ``max_bits`` or
    fewer differing bits, the document's own included; ids may be of any type
    that has an order.  Null, empty and blank texts have fingerprint 0 and are
    linked like any other; repeated rows and ids keep a row each, and null ids
    never name a group that has others.
    """
    signed = store(fingerprints(docs, shingle, text_col, (id_col,)), "fingerprints")
    marks = store(signed.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "marks")
    groups = store(connected_components(fingerprint_links(marks.select("fingerprint"), max_bits)), "groups")
    members = marks.join(groups, marks["fingerprint"] == groups["node"])
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    grouped = groups.join(smallest, "component").select(F.col("node").alias("fingerprint"), "component_id")
    alone = marks.join(groups, marks["fingerprint"] == groups["node"], "left_anti")
    named = grouped.union(alone.select("fingerprint", F.col("first").alias("component_id")))
    return signed.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
