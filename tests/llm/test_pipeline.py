"""The corpus pipeline on documents made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _key string, _copies int"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good prose and junk with labels, a group of copies, a quoted benchmark item, odd texts."""
    rng = random.Random(12)
    words = ["".join(rng.choice(["ta", "ri", "no", "sel", "mu", "ke"]) for _ in range(rng.randint(1, 4))) for _ in range(3000)]
    prose = lambda n: ". ".join(" ".join(rng.choice(words) for _ in range(9)) for _ in range(n)) + "."
    item = " ".join(rng.choice(words) for _ in range(20))
    texts = {i: prose(12) if i % 3 else "$$$ ### win win win *** " * 30 for i in range(600)}
    texts |= {600 + i: texts[1] for i in range(30)} | {700: prose(5) + " " + item + " " + prose(5), 701: None, 702: ""}
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 1, "k", 5) for i, t in texts.items()] + [(4, texts[4], "de", "s1", 1, "k", 5)]
    folder = tmp_path_factory.mktemp("corpus")
    tables = {"documents": spark.createDataFrame(rows, COLUMNS),
              "labels": spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(600)], "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string")}
    for name, table in tables.items():
        table.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder), texts


def test_each_stage_takes_effect(spark, corpus):
    where, texts = corpus
    docs = spark.read.parquet(f"{where}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, where).checkpoint()
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        kept[name] = [r.doc_id for r in docs.collect()]
    good, single, clean, mixed = kept.values()
    assert not {i for i in range(600) if i % 3 == 0} & set(good) and {i for i in range(600) if i % 3} <= set(good)
    assert {1, *range(600, 630)} & set(single) == {1} and len(single) == len(set(single))
    assert set(single) - set(clean) == {700}
    assert set(mixed) <= set(clean) and max(map(mixed.count, mixed)) == 2
    written = corpus_pipeline.write_tokens(spark, docs, where)
    assert sorted(r.doc_id for r in written.collect()) == sorted(mixed)


def test_no_documents(spark, corpus):
    where, _ = corpus
    docs = spark.read.parquet(f"{where}/documents.parquet").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs, where).count() == 0
