"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.common import python_ready, store
from flowlens.llm.metric_tree import MetricTree

SCALE = 4096
# Sums of squared differences of such components fit 64 bits for parts of up to 2,048 of them.
LARGEST = 1 << 25
ROWS_AT_ONCE = 4096


def whole_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is there and has finite components only."""
    broken = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col(vector_col).isNotNull() & ~broken)


def to_integers(vectors: pa.Array) -> np.ndarray:
    """One row of floor(4096 x) for each vector; all must have the same length."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    scaled = np.floor(values * SCALE)
    if np.any(np.abs(scaled) > LARGEST):
        raise ValueError(f"vector components must lie between -{LARGEST // SCALE} and {LARGEST // SCALE}")
    return scaled.astype(np.int64).reshape(len(vectors), -1)


def _integer_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS_AT_ONCE):
            piece = batch.slice(i, ROWS_AT_ONCE)
            yield piece, to_integers(piece.column(0))


def first_codebooks(rows: DataFrame, id_col: str, vector_col: str, parts: int, entries: int) -> np.ndarray:
    """The parts of the ``entries`` vectors of smallest id, as (part, entry, position); of equal ids the smallest vector."""
    ids = [r[0] for r in rows.select(id_col).where(F.col(id_col).isNotNull()).distinct().orderBy(id_col).limit(entries).collect()]
    first = (rows.where(F.col(id_col).isin(ids)).groupBy(id_col).agg(F.min(vector_col).alias("vector"))
             .orderBy(id_col).collect())
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    vectors = to_integers(pa.array([r["vector"] for r in first], pa.list_(pa.float64())))
    if vectors.shape[1] % parts:
        raise ValueError(f"vectors of {vectors.shape[1]} components cannot be cut into {parts} equal parts")
    return vectors.reshape(len(first), parts, -1).transpose(1, 0, 2)


def nearest_entries(vectors: np.ndarray, trees: list[MetricTree]) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of every part of every vector."""
    cut = vectors.reshape(len(vectors), len(trees), -1)
    found = [tree.nearest(np.ascontiguousarray(cut[:, p])) for p, tree in enumerate(trees)]
    return np.stack([i for i, _ in found], axis=1), np.stack([d for _, d in found], axis=1)


def improved(rows: DataFrame, vector_col: str, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the floored means of the parts nearest to them; unused entries stay.

    Each task sends one sum per entry in use, so what travels does not grow with the rows of a task.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [MetricTree(book) for book in codebooks]
        sums, used = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for _, vectors in _integer_blocks(batches):
            index, _ = nearest_entries(vectors, trees)
            for p, cut in enumerate(np.split(vectors, len(trees), axis=1)):
                np.add.at(sums[p], index[:, p], cut)
                used[p] += np.bincount(index[:, p], minlength=len(used[p]))
        part, entry = np.nonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(used[part, entry]),
                                          pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
                                         ["part", "entry", "used", "sums"])

    width = codebooks.shape[2]
    totals = (rows.select(vector_col).mapInArrow(add_up, "part long, entry long, used long, sums array<long>")
              .groupBy("part", "entry").agg(F.sum("used").alias("used"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)]))
    better = codebooks.copy()
    for part, entry, used, *sums in totals.collect():
        better[part, entry] = [s // used for s in sums]
    return better


def fit_codebooks(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 8,
                  entries: int = 16, rounds: int = 6) -> np.ndarray | None:
    """Integer codebooks (part, entry, position) after ``rounds`` rounds over all rows; none for a table without ids."""
    python_ready(rows.sparkSession)
    books = first_codebooks(rows, id_col, vector_col, parts, entries)
    if not books.size:
        return None
    for _ in range(rounds):
        books = improved(rows, vector_col, books)
    return books


def codebook_digest(codebooks: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def encode_vectors(rows: DataFrame, codebooks: np.ndarray, vector_col: str = "embedding",
                   keep: tuple[str, ...] = ("vec_id", "label")) -> DataFrame:
    """The ``keep`` columns, ``code`` (two hexadecimal digits for each part) and ``error`` (squared distance) of every row."""
    python_ready(rows.sparkSession)
    kept = rows.select(*keep)
    schema = ", ".join(f"_kept{i} {f.dataType.simpleString()}" for i, f in enumerate(kept.schema)) + ", code string, error long"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [MetricTree(book) for book in codebooks]
        for piece, vectors in _integer_blocks(batches):
            index, squared = nearest_entries(vectors, trees)
            codes = [row.tobytes().hex() for row in index.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([*piece.columns[1:], pa.array(codes, pa.string()), pa.array(squared.sum(axis=1))],
                                             [*(f"_kept{i}" for i in range(len(keep))), "code", "error"])

    coded = rows.select(F.col(vector_col), *keep).mapInArrow(encode, schema)
    return coded.select(*(F.col(f"_kept{i}").alias(k) for i, k in enumerate(keep)), "code", "error")


def compress_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """Code and error of every usable vector, the error summed over its label, and a digest of the codebooks.

    Vectors that are null or hold null or non-finite components are left out.
    Repeated rows keep a row each and count each time; repeated ids start one
    entry; null labels are one label.  Fewer than ``entries`` ids give smaller
    codebooks, a table without any id no rows.  Vectors of different lengths, and
    components too large for exact sums, are errors.
    """
    usable = whole_vectors(rows, vector_col)
    books = fit_codebooks(usable, id_col, vector_col, parts, entries, rounds)
    if books is None:
        return usable.where(F.lit(False)).select(id_col, F.lit("").alias("code"), *[F.lit(0).cast("long").alias(c) for c in ("error", "label_error")],
                             F.lit("").alias("codebooks_sha256"))
    coded = store(encode_vectors(usable, books, vector_col, (id_col, label_col)), "codes")
    sums = coded.groupBy(F.col(label_col).alias("_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(sums, F.col(label_col).eqNullSafe(F.col("_label")))
            .select(id_col, "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")))
