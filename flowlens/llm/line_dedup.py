"""Lines that nearly repeat an earlier line, by an exact set-similarity join.

Hashing and sorting of word runs happens in NumPy on Arrow batches; Spark
partitions, shuffles and joins the results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.common import python_ready, row_key, store
from flowlens.llm.components import connected_components
from flowlens.llm.line_runs import line_keys, line_runs, text_blocks

BUCKET_BITS = 14   # rarity is counted in 2**14 buckets of hashes, whatever the corpus
_KEPT_BITS = 49    # of a hash, below its bucket's rank
_BROADCAST_ROWS = 5_000_000
_RUNS_PER_PART = 4_000_000    # of the corpus, for each part of the index
_ENTRIES_AT_ONCE = 4_000_000  # of the index in the memory of one task
_ENTRY = ("token", "key", "n", "place")


def _lists(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.Array:
    """Consecutive values as lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values))


def document_lines(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``copy``, ``row``, ``id``, ``lines`` (numbers of those with a word) and ``keys`` (a hash of each) per document.

    ``copy`` tells all rows apart; rows that repeat id and text share ``row``.
    One more row for each task, without ``lines``, holds in ``tally`` how many
    runs fell into each bucket of hashes.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, names = np.zeros(1 << BUCKET_BITS, np.int64), ["copy", "row", "id", "lines", "keys", "tally"]
        id_type = pa.null()
        for batch in batches:
            id_type = batch.schema.field(2).type
            for first, texts in text_blocks(batch, 3):
                text, line, counts, runs = line_runs(texts, shingle)
                tally += np.bincount((runs >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=len(tally))
                per_text = np.bincount(text, minlength=len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(i).slice(first, len(texts)) for i in range(3)],
                     _lists(line.astype(np.int32), per_text), _lists(line_keys(counts, runs).view(np.int64), per_text),
                     pa.nulls(len(texts), pa.list_(pa.int64()))], names)
        if tally.any():
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, id_type),
                 pa.nulls(1, pa.list_(pa.int32())), pa.nulls(1, pa.list_(pa.int64())), _lists(tally, np.array([len(tally)]))], names)

    return (docs.select(F.monotonically_increasing_id().alias("copy"), row_key(docs, id_col, text_col).alias("row"),
                        F.col(id_col).alias("id"), F.col(text_col))
            .mapInArrow(scan, f"copy long, row long, id {kind}, lines array<int>, keys array<long>, tally array<long>"))


def _rarest_first(counts: np.ndarray, runs: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Size of each line's set, and its distinct runs in order of rarity, line after line."""
    bucket = (runs >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    tokens = ranks[bucket] << _KEPT_BITS | (runs & np.uint64((1 << _KEPT_BITS) - 1)).astype(np.int64)
    line = np.repeat(np.arange(len(counts)), counts)
    tokens = tokens[np.lexsort((tokens, line))]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (line[1:] != line[:-1])
    return np.bincount(line[new], minlength=len(counts)), tokens[new]


def prefix_index(docs: DataFrame, ranks: np.ndarray, parts: int, similarity: float, shingle: int,
                 text_col: str) -> DataFrame:
    """The rarest runs of every line, packed into one row for each block of texts and part of the index."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_blocks(batch, 0, 1 << 22):
                _, _, counts, runs = line_runs(texts, shingle)
                n, tokens = _rarest_first(counts, runs, ranks)
                of = np.repeat(np.arange(len(n)), n)
                place = np.arange(len(tokens)) - np.repeat(np.cumsum(n) - n, n)
                prefix = np.flatnonzero(place < (n - np.ceil(similarity * n - 1e-9).astype(np.int64) + 1)[of])
                part = tokens[prefix] % parts
                prefix = prefix[np.argsort(part, kind="stable")]
                of, sizes = of[prefix], np.bincount(part, minlength=parts)
                used = np.flatnonzero(sizes)
                columns = [tokens[prefix], line_keys(counts, runs).view(np.int64)[of], n[of].astype(np.int32),
                           place[prefix].astype(np.int32)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used, pa.int32()), *[_lists(c, sizes[used]) for c in columns]], ["part", *_ENTRY])

    return docs.select(text_col).mapInArrow(
        scan, "part int, token array<long>, key array<long>, n array<int>, place array<int>")


def shared_entries(index: DataFrame, parts: int) -> DataFrame:
    """Distinct entries whose run stands in the prefix of several different lines.

    A task merges its part in portions.  It carries on one entry for each
    distinct run, so it holds a bounded number of others however many lines
    share a run, and every entry that meets another leaves the task.
    """
    def merge(entries: pa.Table) -> tuple[pa.Table, pa.Table]:
        """One entry of each run, and all entries of the runs that different lines share."""
        token = entries["token"].to_numpy()
        order = np.argsort(token)
        same = token[order][1:] == token[order][:-1]
        often = np.zeros(len(token), bool)
        often[order[1:][same]] = often[order[:-1][same]] = True
        single, entries = entries.filter(pa.array(~often)), entries.filter(pa.array(often)).combine_chunks()
        token, key = entries["token"].to_numpy(), entries["key"].to_numpy()
        order = np.lexsort((key, token))
        token, key = token[order], key[order]
        new = np.ones(len(order), bool)  # equal lines count once
        new[1:] = (token[1:] != token[:-1]) | (key[1:] != key[:-1])
        order, token = order[new], token[new]
        new = np.ones(len(order), bool)
        new[1:] = token[1:] != token[:-1]
        met = np.diff(np.append(np.flatnonzero(new), len(order)))
        return (pa.concat_tables([single, entries.take(pa.array(order[new]))]),
                entries.take(pa.array(order[np.repeat(met > 1, met)])))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, waiting, size = [], [], 0
        for batch in batches:
            waiting.append(pa.table([batch.column(i + 1).flatten() for i in range(len(_ENTRY))], _ENTRY))
            size += len(waiting[-1])
            if size >= _ENTRIES_AT_ONCE:
                first, found = merge(pa.concat_tables([*known, *waiting]))
                yield from found.to_batches(100_000)
                known, waiting, size = [first], [], 0
        if waiting:
            yield from merge(pa.concat_tables([*known, *waiting]))[1].to_batches(100_000)

    return (index.repartitionById(parts, "part").mapInArrow(scan, "token long, key long, n int, place int")
            .distinct())  # portions can repeat an entry


def _needed(similarity: float) -> Column:
    """How many runs two sets of sizes ``n`` and ``n_2`` must share."""
    return similarity / (1 + similarity) * (F.col("n") + F.col("n_2")) - 1e-9


def _possible(similarity: float) -> Column:
    """Length and position bounds: can two sets that share a token at these places be similar enough?"""
    n, place, other_n, other_place = map(F.col, ("n", "place", "n_2", "place_2"))
    return ((F.least(n, other_n) >= similarity * F.greatest(n, other_n) - 1e-9)
            & (F.least(place, other_place) + F.least(n - place, other_n - other_place) >= _needed(similarity)))


def candidate_pairs(entries: DataFrame, similarity: float) -> DataFrame:
    """``key`` < ``key_2`` of all different lines that their shared prefix runs allow to be similar enough."""
    other = entries.select("token", *[F.col(c).alias(f"{c}_2") for c in _ENTRY[1:]])
    # What two lines share is in both prefixes or stands behind the last run that both prefixes have.
    behind = F.min(F.least(F.col("n") - F.col("place"), F.col("n_2") - F.col("place_2"))) - 1
    return (entries.join(other, "token").where((F.col("key") < F.col("key_2")) & _possible(similarity))
            .groupBy("key", "key_2").agg(F.first("n").alias("n"), F.first("n_2").alias("n_2"),
                                         (F.count("*") + behind).alias("most"))
            .where(F.col("most") >= _needed(similarity)).select("key", "key_2"))


def repeated_lines(docs: DataFrame, similarity: float = 0.8, shingle: int = 5, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Lines to remove because an earlier line is equal or has a Jaccard similarity of ``similarity`` or more.

    Lines are compared as sets of runs of ``shingle`` words.  Two similar sets
    share a run among their rarest, so lines meet in an index of these prefixes.
    Every two different lines that can be similar are compared whole; which of
    them is earlier is decided by their first occurrences in the whole corpus.

    One row per document: ``id_col``, ``n_lines`` (with a word), ``removed``
    (ascending line numbers from 0), ``n_links`` (for each of its lines, how many
    different lines of the corpus are similar to it) and ``class_id`` (the smallest
    id that equal or similar lines lead to, its own included).  Earlier means a smaller id (null first),
    then a smaller line number, then a smaller hash.  Null and blank texts have
    no lines.  Of rows that repeat id and text, one counts as the earliest.
    """
    python_ready(docs.sparkSession)
    scanned = store(document_lines(docs, shingle, id_col, text_col), "lines")
    tally = np.zeros(1 << BUCKET_BITS, np.int64)
    for bucket, count in (scanned.where("tally is not null").select(F.posexplode("tally")).groupBy("pos")
                          .agg(F.sum("col")).collect()):  # 2**BUCKET_BITS rows at most
        tally[bucket] = count
    ranks = np.argsort(np.argsort(tally, kind="stable"))
    parts = 1 + int(tally.sum()) // _RUNS_PER_PART

    documents = scanned.where("lines is not null")
    lines = documents.select("copy", "row", "id", F.explode(F.arrays_zip("lines", "keys")).alias("at")).select(
        "copy", "row", "id", F.col("at.lines").alias("line"), F.col("at.keys").alias("key"))
    place = F.struct("id", "line", "row", "copy")
    firsts = store(lines.groupBy("key").agg(F.min(place).alias("first")), "firsts")

    entries = store(shared_entries(prefix_index(docs, ranks, parts, similarity, shingle, text_col), parts), "entries")
    pairs = store(candidate_pairs(entries, similarity), "pairs")
    links = similar_pairs(pairs, firsts, docs, ranks, similarity, shingle, id_col, text_col)

    ends = store(links.join(firsts, "key").join(firsts.select(F.col("key").alias("key_2"), F.col("first").alias("first_2")),
                                                "key_2"), "ends")
    turned = ends.select(F.col("key_2").alias("key"), F.col("first_2").alias("first"), F.col("key").alias("key_2"),
                         F.col("first").alias("first_2"))
    earlier = F.struct("first_2.id", "first_2.line", "key_2") < F.struct("first.id", "first.line", "key")
    linked = ends.select(turned.columns).union(turned).groupBy("key").agg(
        F.count("*").alias("links"), F.max(earlier).alias("similar"))

    again = place != F.col("first")
    marked = store(lines.join(firsts, "key").join(linked, "key", "left").where(again | F.col("links").isNotNull())
                   .groupBy("copy").agg(
                       F.array_sort(F.collect_set(F.when(again | F.col("similar"), F.col("line")))).alias("removed"),
                       F.sum("links").alias("n_links"), F.collect_set(F.when(again, F.col("first.copy"))).alias("copied")), "marked")
    classes = document_classes(documents.select("copy", "id"), marked.select("copy", F.explode("copied")).union(
        ends.select("first.copy", "first_2.copy")).toDF("a", "b"))
    return (documents.join(marked, "copy", "left").join(classes, "copy", "left")
            .select(F.col("id").alias(id_col), F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("class_id", "id").alias("class_id")))


def document_classes(documents: DataFrame, edges: DataFrame) -> DataFrame:
    """``copy`` and ``class_id``, the smallest id that links lead to, of every document with a link to another."""
    groups = store(connected_components(edges), "classes")
    members = groups.join(documents, groups["node"] == documents["copy"])
    smallest = members.groupBy("component").agg(F.min("id").alias("class_id"))
    return groups.join(smallest, "component").select(F.col("node").alias("copy"), "class_id")


def similar_pairs(pairs: DataFrame, firsts: DataFrame, docs: DataFrame, ranks: np.ndarray, similarity: float,
                  shingle: int, id_col: str, text_col: str) -> DataFrame:
    """The pairs of lines whose whole run sets are similar enough."""
    wanted = pairs.select("key").union(pairs.select("key_2")).distinct()
    holders = store(firsts.join(wanted, "key").select("key", "first.row"), "wanted")
    rows = holders.groupBy(F.col("row").alias("_row")).agg(F.collect_list("key").alias("_keys"))
    if holders.count() <= _BROADCAST_ROWS:  # 8 bytes each; beyond that Spark shuffles the texts
        rows = F.broadcast(rows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch, 0):
                _, _, counts, runs = line_runs(texts, shingle)
                keys = line_keys(counts, runs).view(np.int64)
                used = np.isin(keys, batch.column(1).slice(first, len(texts)).flatten().to_numpy())
                n, tokens = _rarest_first(counts[used], runs[np.repeat(used, counts)], ranks)
                yield pa.RecordBatch.from_arrays([pa.array(keys[used]), _lists(tokens, n)], ["key", "tokens"])

    some = docs.join(rows, row_key(docs, id_col, text_col) == F.col("_row")).select(docs[text_col], "_keys")
    sets = store(some.mapInArrow(scan, "key long, tokens array<long>").dropDuplicates(["key"]), "sets")
    shared = F.size(F.array_intersect("tokens", "tokens_2"))
    return store(pairs.join(sets, "key")
                 .join(sets.select(F.col("key").alias("key_2"), F.col("tokens").alias("tokens_2")), "key_2")
                 .where(shared >= similarity * (F.size("tokens") + F.size("tokens_2") - shared) - 1e-9)
                 .select("key", "key_2"), "links")


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines whose numbers are in ``removed``."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(removed, i)), "\n")
