"""Token ids of a corpus as raw binary shards with constant-time access by document key.

Layout of a written folder:

* ``shard-<number>-<attempt>.bin``: token ids of whole documents, one after the
  other, as little-endian unsigned integers of ``width`` bytes and nothing else,
  so a trainer can map the file into memory.
* ``shard-<number>-<attempt>.off``: little-endian signed 64-bit integers, where
  each document of the shard begins, counted in ids, and the end of the last.
* ``index-<number>-<attempt>.npz``: a minimal perfect hash from the keys of one
  hash part to slots that hold a fingerprint, the first document with the key
  and how many have it.
* ``manifest.json``: the valid files in order, with their documents and ids.

Files carry the name of the task attempt that wrote them, so a repeated task
never touches a file that another one has finished.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.common import file_system, python_ready, read_bytes, store, write_bytes
from flowlens.llm.encoding import TextEncoder
from flowlens.llm.perfect_hash import PerfectHash, pack, unpack


def _hashes(key: Column) -> list[Column]:
    """Two independent hashes of a key; null is a key like any other."""
    text = F.coalesce(key.cast("string"), F.lit("\x00null"))
    return [F.xxhash64(text).alias("h1"), F.xxhash64(text, F.lit("fingerprint")).alias("h2")]


def write_shards(docs: DataFrame, out_dir: str, tokenizer_path: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> dict:
    """Encode whole texts in ascending key order and return the manifest.

    ``end_id`` closes each document; a null or empty text has only that id.
    Null keys come first.  Rows that repeat a key stay separate documents that
    follow one another, ordered by a hash of their text so that a frequent key
    spreads over several shards.  An empty table gives a manifest without files.
    """
    spark = docs.sparkSession
    python_ready(spark)
    with open(tokenizer_path, encoding="utf-8") as source:
        definition = source.read()
    schema = pa.schema([("shard", pa.int64()), ("entry", pa.int64()), ("n_tokens", pa.int64()),
                        ("file", pa.string()), ("h1", pa.int64()), ("h2", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.shared(definition)
        end = np.array([end_id], encoder.code).tobytes()
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06d}-{uuid.uuid4().hex[:12]}"
        fs, folder = file_system(out_dir)
        out, ends = None, [0]
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                if out is None and part.num_rows:
                    fs.create_dir(folder, recursive=True)
                    out = fs.open_output_stream(f"{folder}/{name}.bin")
                packed = encoder.encode_all(part.column(2).to_pylist())
                sizes = np.array([len(ids) // encoder.width + 1 for ids in packed], np.int64)
                out.write(b"".join(x for ids in packed for x in (ids, end)))
                first = len(ends) - 1
                ends.extend((ends[-1] + np.cumsum(sizes)).tolist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sizes), shard)), pa.array(np.arange(first, first + len(sizes))),
                     pa.array(sizes), pa.array([name] * len(sizes)), part.column(0), part.column(1)],
                    schema=schema)
        if out is not None:
            out.close()
            write_bytes(f"{out_dir}/{name}.off", np.array(ends, "<i8").tobytes())

    tie = F.xxhash64(text_col, F.monotonically_increasing_id())
    ordered = (docs.select(F.col(id_col).alias("_key"), tie.alias("_tie"), *_hashes(F.col(id_col)),
                           F.col(text_col).alias("_text"))
               .repartitionByRange("_key", "_tie").sortWithinPartitions("_key", "_tie"))
    entries = store(ordered.select("h1", "h2", "_text")
                    .mapInArrow(write, "shard long, entry long, n_tokens long, file string, h1 long, h2 long"),
                    "entries")
    shards = [{"file": r.file, "documents": r.documents, "ids": r.ids} for r in  # one row per file
              entries.groupBy("shard", "file").agg(F.count("*").alias("documents"), F.sum("n_tokens").alias("ids"))
              .orderBy("shard").collect()]
    manifest = {"width": TextEncoder(definition).width, "end_id": end_id, "shards": shards,
                "index": _write_index(spark, entries, shards, out_dir) if shards else []}
    write_bytes(f"{out_dir}/manifest.json", json.dumps(manifest).encode())
    return manifest


def _write_index(spark: SparkSession, entries: DataFrame, shards: list[dict], out_dir: str) -> list[str]:
    """Build one perfect hash per part; there are as many parts as shards, so parts stay as small as they."""
    firsts = np.cumsum([0, *(s["documents"] for s in shards)])
    first = spark.createDataFrame([(s["file"], int(n)) for s, n in zip(shards, firsts, strict=False)], "file string, first long")
    n_parts = len(shards)

    def build(rows: pa.Table) -> pa.Table:
        keys = rows["h1"].to_numpy().view(np.uint64)
        table = PerfectHash.build(keys)
        order = np.argsort(table.slots(keys))
        name = f"index-{rows['part'][0].as_py():06d}-{uuid.uuid4().hex[:12]}.npz"
        write_bytes(f"{out_dir}/{name}", pack(
            sizes=table.sizes, bits=table.bits, fingerprint=rows["h2"].to_numpy()[order],
            first=rows["first"].to_numpy()[order], documents=rows["documents"].to_numpy()[order]))
        return pa.table({"part": rows["part"].slice(0, 1), "file": [name]})

    keys = (entries.join(F.broadcast(first), "file")
            .groupBy("h1", "h2").agg(F.min(F.col("first") + F.col("entry")).alias("first"),
                                     F.count("*").alias("documents"))
            .withColumn("part", F.pmod(F.col("h2"), F.lit(n_parts))))
    built = store(keys.groupBy("part").applyInArrow(build, "part long, file string"), "index")
    names = dict.fromkeys(range(n_parts), "")
    names.update({r.part: r.file for r in built.collect()})
    return [names[i] for i in range(n_parts)]


def find_documents(keys: DataFrame, out_dir: str, id_col: str = "doc_id") -> DataFrame:
    """Where the documents with the given keys stand, through the perfect hash.

    One row per document: the key, ``place`` (its number in corpus order) and
    ``shard`` (place of its file in the manifest).
    A key asked for twice is looked up once; keys that no document has give no row.
    """
    python_ready(keys.sparkSession)
    manifest = json.loads(read_bytes(f"{out_dir}/manifest.json"))
    kind = keys.schema[id_col].dataType.simpleString()
    if not manifest["shards"]:
        nowhere = F.lit(0).cast("long")
        return keys.select(id_col).where(F.lit(False)).withColumns({"place": nowhere, "shard": nowhere})
    firsts = np.cumsum([0, *(s["documents"] for s in manifest["shards"])])

    def resolve(rows: pa.Table) -> pa.Table:
        name = manifest["index"][rows["part"][0].as_py()]
        found = unpack(read_bytes(f"{out_dir}/{name}")) if name else {"first": np.zeros(0, np.int64)}
        if not len(found["first"]):
            known, slots = np.zeros(0, np.int64), np.zeros(0, np.int64)
        else:
            slots = PerfectHash(found["sizes"], found["bits"]).slots(rows["h1"].to_numpy().view(np.uint64))
            known = np.flatnonzero((slots >= 0) & (found["fingerprint"][slots] == rows["h2"].to_numpy()))
            slots = slots[known]
        return pa.table({"key": rows["key"].take(pa.array(known)), "first": found["first"][slots],
                         "documents": found["documents"][slots] if len(slots) else slots})

    def shard_of(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(firsts, places.to_numpy(), "right") - 1)

    asked = (keys.select(F.col(id_col).alias("key")).distinct().select("key", *_hashes(F.col("key")))
             .withColumn("part", F.pmod(F.col("h2"), F.lit(len(manifest["index"])))))
    # Places come out in blocks, as one key may have very many documents.
    last = F.col("first") + F.col("documents") - 1
    return (asked.groupBy("part").applyInArrow(resolve, f"key {kind}, first long, documents long")
            .select(F.col("key").alias(id_col), last.alias("last"),
                    F.explode(F.sequence("first", last, F.lit(1000).cast("long"))).alias("block"))
            .select(id_col, F.explode(F.sequence("block", F.least("last", F.col("block") + 999))).alias("place"))
            .withColumn("shard", F.pandas_udf(shard_of, "long")("place")))


def read_digests(places: DataFrame, out_dir: str, id_col: str = "doc_id") -> DataFrame:
    """Read documents back and return their place in the corpus and a checksum of their ids.

    Columns: the key, ``start`` (ids of all documents before it), ``n_tokens``
    (with the closing id) and ``ids_crc32`` (of the ids as 32-bit integers).
    """
    manifest = json.loads(read_bytes(f"{out_dir}/manifest.json"))
    kind = places.schema[id_col].dataType.simpleString()
    shards, ids_type = manifest["shards"], f"<u{manifest['width']}"
    first_docs = np.cumsum([0, *(s["documents"] for s in shards)])
    first_ids = np.cumsum([0, *(s["ids"] for s in shards)])

    def read(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        name, rows = shards[shard]["file"], rows.sort_by("place")
        offsets = np.frombuffer(read_bytes(f"{out_dir}/{name}.off"), "<i8")
        entry = rows["place"].to_numpy() - first_docs[shard]
        starts, ends, sums = offsets[entry], offsets[entry + 1], []
        fs, folder = file_system(out_dir)
        with fs.open_input_file(f"{folder}/{name}.bin") as source:
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
                data = source.read_at((end - start) * manifest["width"], start * manifest["width"])
                sums.append(zlib.crc32(np.frombuffer(data, ids_type).astype("<u4")))
        return pa.table({"key": rows["key"], "start": starts + first_ids[shard], "n_tokens": ends - starts,
                         "ids_crc32": np.array(sums, np.int64)})

    return (places.withColumnRenamed(id_col, "key").groupBy("shard")
            .applyInArrow(read, f"key {kind}, start long, n_tokens long, ids_crc32 long")
            .withColumnRenamed("key", id_col))
