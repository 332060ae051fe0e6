"""The byte transducer and the table of filter orders against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from flowlens.llm import byte_scan, queries
from flowlens.llm.filter_audit import filter_interactions, marked_documents

from . import plain, rows


def measures(text):
    words = plain.SPACED.findall(text)
    return len(words), len(set(words)), len(text), len(re.findall("[A-Z]", text)), len(re.findall(r"[#$%&*|]", text))


def test_transducer_counts_what_patterns_count():
    rng = random.Random(8)
    long = "x" * 40
    words = ["a", "B", "é", "漢字", "#a", "$", "abcdefgh", "abcdefghi", long + "1" + long, long + "2" + long, "\x85", "\xa0", "😀"]
    texts = [t or "" for t in rows.texts()] + [
        "".join(rng.choice(words) + rng.choice(["", " ", "\n", "\t ", "\v"]) for _ in range(rng.randint(0, 300))) for _ in range(300)]
    found = byte_scan.scan_block([t.encode() for t in texts])
    assert list(zip(*(found[k].tolist() for k in ("words", "distinct_words", "characters", "capitals", "symbols")))) == [
        measures(t) for t in texts]


def test_long_words_that_share_ends_and_checksum_are_told_apart(monkeypatch):
    monkeypatch.setattr(byte_scan.zlib, "crc32", lambda data: 0)
    texts = [b" ".join(b"12345678%04d12345678" % (i % 50) for i in range(120)), b"12345678000012345678"]
    assert byte_scan.scan_block(texts)["distinct_words"].tolist() == [50, 1]


def audited(documents, labels):
    """The same table by applying the filters to every document in every order."""
    first = {}
    for i, text, _ in documents:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    marked = []
    for i, text, lang in documents:
        words, distinct, characters, capitals, symbols = measures(text or "")
        fails = {"A": words < 100, "B": 100 * distinct < 80 * words, "C": 100 * capitals > 10 * characters, "D": symbols > 0,
                 "E": i is not None and i > first[text or ""]}
        marked.append((lang or "", {f for f in fails if fails[f]}, (i, "good") in labels, (i, "toxic") in labels))
    out, removed_by = {}, Counter()
    for part in {m[0] for m in marked}:
        for order in map("".join, permutations("ABCDE")):
            left = [m for m in marked if m[0] == part]
            for step, name in enumerate(order, 1):
                gone = [m for m in left if name in m[1]]
                failing = [m for m in marked if m[0] == part and name in m[1]]
                left = [m for m in left if name not in m[1]]
                removed_by[part, name] += len(gone)
                out[part, order, step] = [len(left), len(gone), len(failing) - len(gone), sum(m[1] == {name} for m in failing),
                                          sum(m[2] for m in gone), sum(m[3] for m in gone)]
    return {key: (*counts, removed_by[key[0], key[1][key[2] - 1]]) for key, counts in out.items()}


def test_every_order_removes_what_the_filters_remove_one_by_one(spark, monkeypatch):
    texts = rows.texts()
    documents = [(i, t, [None, "", "en", "de"][i % 4]) for i, t in enumerate(texts)]
    documents += [(3, texts[3], "en"), (None, texts[5], "de"), (None, None, None), (900, texts[5], "en"), (901, None, "de")]
    labels = [(i, i % 2, i % 3) for i in range(0, 40)] + [(3, 1, None), (None, 1, 1), (None, None, None), (5, 0, 0)]
    tables = {"documents": spark.createDataFrame([(*d, 1, "k", b"d") for d in documents],
                                                 "doc_id long, text string, lang string, n long, part string, digest binary"),
              "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int")}
    monkeypatch.setattr(queries, "table", lambda spark, where, name: tables[name].repartition(3))
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in queries.filter_order_audit(spark, "").collect()}
    marks = {(i, name) for i, good, toxic in labels if i is not None for name, one in (("good", good), ("toxic", toxic)) if one == 1}
    assert found == audited(documents, marks)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    marked = marked_documents(docs, labels).withColumn("fails", F.expr("words < 5"))
    assert filter_interactions(marked, {"A": "fails"}, {"good_lost": "good"}).count() == 0
