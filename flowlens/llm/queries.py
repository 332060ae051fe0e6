"""Text jobs over a folder of tables; each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.common import python_ready, row_key, table
from flowlens.llm.decontamination import find_windows
from flowlens.llm.encoding import default_tokenizer
from flowlens.llm.filter_audit import filter_interactions, marked_documents
from flowlens.llm.license_scan import scan_licenses
from flowlens.llm.license_templates import NOTICES, PHRASES
from flowlens.llm.line_dedup import repeated_lines
from flowlens.llm.mixing import mix_sources, ordered_ranks
from flowlens.llm.quality_classifier import quality_score, train_quality_model
from flowlens.llm.quality_rules import judge_quality, text_counts
from flowlens.llm.secret_scan import ACCESS, ASSIGN, HEX, NOVEL, secret_spans
from flowlens.llm.simhash import near_duplicate_groups
from flowlens.llm.token_counts import document_lengths, length_histogram
from flowlens.llm.token_shards import find_documents, read_digests, write_shards
from flowlens.llm.url_filter import filter_urls
from flowlens.llm.vector_codes import compress_vectors
from flowlens.session import scratch_path

END_ID = 2
SOURCE_WEIGHTS = (3, 1, 2)
WORD = r"[^\x20\x09-\x0D]+"


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into binary shards, then find and read each one by its key."""
    docs = table(spark, tables_dir, "documents")
    out = scratch_path(spark, "tokens")
    write_shards(docs, out, default_tokenizer(), END_ID)
    return read_digests(find_documents(docs, out), out)


def token_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many documents and tokens each context limit keeps."""
    return length_histogram(document_lengths(table(spark, tables_dir, "documents"), default_tokenizer()))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(table(spark, tables_dir, "documents"), shingle=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def by_turns(sources: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, 3, ... for distinct sources in order, null last."""
    turns = F.array(*map(F.lit, SOURCE_WEIGHTS))
    return (ordered_ranks(sources, "source")
            .select("source", turns[(F.col("rank") % len(SOURCE_WEIGHTS)).cast("int")].alias("weight")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = table(spark, tables_dir, "documents")
    sized = docs.select(row_key(docs, "doc_id", "text").alias("key"), "doc_id", "source",
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    return mix_sources(sized, by_turns(docs.select("source").distinct())).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def held_out(doc_id: str = "doc_id"):
    """The third of the ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document by a model that learnt from two thirds of the labels."""
    docs = table(spark, tables_dir, "documents")
    model = train_quality_model(docs, table(spark, tables_dir, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat ten words in a row of a benchmark item."""
    found = find_windows(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page may stay, by its url."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def quality_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the fixed limits and the weighted vote of the quality rules."""
    judged = judge_quality(text_counts(table(spark, tables_dir, "documents")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    found = scan_licenses(table(spark, tables_dir, "documents"), PHRASES, NOTICES)
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min("places").cast("long").alias("first_word"),
                        F.array_max("places").cast("long").alias("last_word"),
                        F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def repeated_line_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each document that nearly repeat an earlier line of the corpus, and the class that such lines join."""
    found = repeated_lines(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", F.size("removed").cast("long").alias("n_removed"), "removed",
                        "n_links", "class_id")


# Each is true where a document fails.
FILTERS = {"A": "words < 100", "B": "100 * distinct_words < 80 * words", "C": "100 * capitals > 10 * characters",
           "D": "symbols > 0", "E": "repeats"}


def filter_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five document filters removes, by language, in every order of the filters."""
    rows = marked_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    rows = rows.select("part", "n", "good", "toxic", *[F.expr(rule).alias(f"fails_{f}") for f, rule in FILTERS.items()])
    return filter_interactions(rows, {f: f"fails_{f}" for f in FILTERS}, {"good_lost": "good", "toxic_lost": "toxic"})


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-byte codes of all embeddings, fitted on all of them."""
    return compress_vectors(table(spark, tables_dir, "embeddings"))


def secret_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    python_ready(spark)
    found = table(spark, tables_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in (ASSIGN, ACCESS, HEX)]
    known = written(F.filter("found", lambda s: s["kind"] != NOVEL))
    return found.select("doc_id", *counts, F.sha2(known, 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
