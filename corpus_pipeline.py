"""From raw documents to token shards of a clean, mixed corpus.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that the next
one gets as ``docs``.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.common import row_key, store, table
from flowlens.llm.decontamination import find_windows
from flowlens.llm.encoding import default_tokenizer
from flowlens.llm.mixing import mix_sources
from flowlens.llm.quality_classifier import quality_score, train_quality_model
from flowlens.llm.queries import END_ID, WORD, by_turns, held_out
from flowlens.llm.simhash import near_duplicate_groups
from flowlens.llm.token_shards import find_documents, read_digests, write_shards
from flowlens.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = train_quality_model(docs, table(spark, tables_dir, "labels").where(~held_out()))
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def keyed(docs: DataFrame, key: Column) -> DataFrame:
    """Whole documents as one column ``doc`` beside their ``key``, so that no column names can clash."""
    return docs.select(key.alias("key"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"))


def keep_first_of_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near duplicates.

    Of rows that share id and text, the smallest record stays.
    """
    rows = keyed(docs, row_key(docs, "doc_id", "text"))
    groups = near_duplicate_groups(rows.select(F.struct("doc.doc_id", "key").alias("_id"), "doc.text"), id_col="_id")
    first = groups.where("_id = component_id or (_id.doc_id is null and _id.key = component_id.key)").select("_id.key")
    return rows.join(first, "key", "left_semi").groupBy("key").agg(F.min("doc").alias("doc")).select("doc.*")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    found = find_windows(docs, table(spark, tables_dir, "benchmark")).where("n_hit > 0")
    rows = keyed(docs, row_key(docs, "doc_id", "text"))
    return rows.join(found.select(F.col("row").alias("key")), "key", "left_anti").select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target sizes."""
    # Hashes pass over nulls, so which columns are null counts too.
    everything = F.xxhash64(*[docs[f"`{c}`"].isNull() for c in docs.columns], *[docs[f"`{c}`"] for c in docs.columns])
    rows = keyed(docs, everything)
    sized = rows.select("key", "doc.source", F.coalesce(F.regexp_count("doc.text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    copies = mix_sources(sized, by_turns(docs.select("source").distinct())).where("copies > 0").select("key", "copies")
    # One row of copies for each document, equal ones too, meets one of the equal documents.
    repeated = rows.dropDuplicates(["key"]).join(copies, "key")
    return repeated.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the corpus into binary shards; returns where each document stands and a checksum of its ids."""
    out = scratch_path(spark, "tokens")
    write_shards(docs, out, default_tokenizer(), END_ID)
    return read_digests(find_documents(docs, out), out)


STAGES = [
    ("quality_classifier", keep_good),
    ("simhash_near_dedup", keep_first_of_group),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("source_mixing", mix),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder before the next."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name)
    return docs
