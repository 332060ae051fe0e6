"""Licence notices in whole texts by diagonal voting over rolling word hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.common import let, row_key, split_words, store

# Capitals belong to words here because they are put in lower case afterwards.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASE_GRAM, NOTICE_GRAM = 2, 4


def notice_words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, in lower case."""
    # The Kelvin sign is the one character beyond ASCII whose lower case is an ASCII letter.
    return split_words(F.lower(F.replace(text, F.lit("K"), F.lit("Å"))), SEPARATORS)


def word_grams(words: Column, length: int) -> Column:
    """``place`` and ``gram`` (a hash) of every run of ``length`` words."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - length), lambda i: F.struct(
        i.alias("place"), F.xxhash64(*[words[i + k] for k in range(length)], F.lit(length)).alias("gram")))
    return F.when(F.size(words) >= length, runs).otherwise(F.array().cast("array<struct<place:int,gram:bigint>>"))


def template_grams(spark: SparkSession, templates: dict[str, str], length: int, exact: bool) -> DataFrame:
    """One row per gram of each template: ``template``, ``label``, ``exact``, ``offset``, ``gram``, ``size`` in grams."""
    rows = spark.createDataFrame([(i, text, label, exact) for i, (text, label) in enumerate(templates.items())],
                                 "template int, text string, label string, exact boolean")
    grams = let(notice_words(F.col("text")), lambda w: word_grams(w, length))
    return (rows.withColumn("grams", grams).select("template", "label", "exact", F.size("grams").alias("size"),
                                                   F.explode("grams").alias("g"))
            .select("template", "label", "exact", "size", F.col("g.place").alias("offset"), "g.gram"))


def runs_in_order(span: Column) -> Column:
    """Length of the longest series of places in a span at which a template's runs stand in the template's order.

    A span is a list of diagonals with the offsets that vote for them; it holds at
    most as many places as there are diagonals times runs.
    """
    places = F.array_sort(F.flatten(F.transform(span, lambda d: F.transform(
        d["offsets"], lambda o: F.struct((d["diagonal"] + o).alias("place"), o.alias("offset"))))))
    # For every place, the longest series that ends there: one more than the best that it continues.
    kind = "array<struct<place:int,offset:int,length:int>>"

    def longer(done: Column, here: Column) -> Column:
        before = F.filter(done, lambda p: (p["place"] < here["place"]) & (p["offset"] < here["offset"]))
        length = F.coalesce(F.array_max(F.transform(before, lambda p: p["length"])), F.lit(0)) + 1
        return F.concat(done, F.array(F.struct(here["place"].alias("place"), here["offset"].alias("offset"), length.alias("length"))))

    series = F.aggregate(places, F.array().cast(kind), longer)
    return F.array_max(F.transform(series, lambda p: p["length"]))


def scan_licenses(docs: DataFrame, phrases: dict[str, str], notices: dict[str, tuple[str, ...]], id_col: str = "doc_id",
                  text_col: str = "text", slack: int = 8, least_match: float = 0.6) -> DataFrame:
    """Licence phrases and notices of every document.

    ``phrases`` (text to label) count where all their words stand in a row;
    ``notices`` (label to texts) where at least ``least_match`` of a text's word runs
    stand in order, so changed or missing words do not hide them.

    Each place of a text where a template's run stands votes for a diagonal, its
    place less the run's offset.  A phrase needs every vote on one diagonal.  For
    notices, diagonals within ``slack`` words are merged, as an inserted word moves
    the rest to the next diagonal. Such a span can be no more than ``slack`` words
    longer than the notice. It is verified by the longest series of the notice's
    runs that stand in the notice's order in it.

    One row per document: ``id_col``, ``n_words``, ``places`` (starts of phrases,
    ascending), ``phrase_labels``, ``labels`` (of both, sorted) and ``score`` (the
    best matched share, 1 for a phrase, else 0).  Null and empty texts have no
    words; repeated rows get a row each with the same result.
    """
    spark = docs.sparkSession
    templates = template_grams(spark, phrases, PHRASE_GRAM, True).union(
        template_grams(spark, {text: label for label, texts in notices.items() for text in texts}, NOTICE_GRAM, False))
    # The templates are an argument of this program, a few hundred rows whatever the corpus.
    templates = F.broadcast(templates)
    key = row_key(docs, id_col, text_col).alias("row")
    grams = let(notice_words(F.col(text_col)),
                lambda w: F.concat(word_grams(w, PHRASE_GRAM), word_grams(w, NOTICE_GRAM)))
    votes = (docs.select(key, F.explode(grams).alias("g")).select("row", "g.place", "g.gram").join(templates, "gram")
             .select("row", "template", "label", "exact", "size", "offset",
                     (F.col("place") - F.col("offset")).alias("diagonal")))
    diagonals = store(votes.groupBy("row", "exact", "template", "label", "size", "diagonal")
                      .agg(F.collect_set("offset").alias("offsets")), "diagonals")

    whole = diagonals.where("exact and size(offsets) = size").select("row", "label", F.col("diagonal").alias("place"))
    near = Window.partitionBy("row", "template").orderBy("diagonal").rangeBetween(0, slack)
    enough = F.col("size") * least_match
    spans = (diagonals.where(~F.col("exact")).withColumn("votes", F.sum(F.size("offsets")).over(near))
             .withColumn("span", F.when(F.col("votes") >= enough, F.collect_list(F.struct("diagonal", "offsets")).over(near)))
             .where(F.col("span").isNotNull()).withColumn("share", runs_in_order(F.col("span")) / F.col("size"))
             .where(F.col("share") >= least_match))
    found = (whole.select("row", "label", "place", F.lit(1.0).alias("share"))
             .union(spans.select("row", "label", F.lit(None).cast("int"), "share"))
             .groupBy("row").agg(
                 F.array_sort(F.collect_list("place")).alias("places"),
                 F.array_sort(F.collect_set(F.when(F.col("place").isNotNull(), F.col("label")))).alias("phrase_labels"),
                 F.array_sort(F.collect_set("label")).alias("labels"), F.max("share").alias("score")))
    none = F.array().cast("array<string>")
    return (docs.select(key, F.col(id_col), F.size(notice_words(F.col(text_col))).cast("long").alias("n_words"))
            .join(found, "row", "left")
            .select(id_col, "n_words", F.coalesce("places", F.array().cast("array<int>")).alias("places"),
                    F.coalesce("phrase_labels", none).alias("phrase_labels"), F.coalesce("labels", none).alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))
