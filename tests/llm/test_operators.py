"""Text operators against plain versions, exact round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowlens.llm import quality_rules
from flowlens.llm.additive_model import AdditiveModel
from flowlens.llm.common import row_key
from flowlens.llm.components import connected_components
from flowlens.llm.decontamination import find_windows
from flowlens.llm.encoding import TextEncoder, default_tokenizer
from flowlens.llm.license_scan import scan_licenses
from flowlens.llm.license_templates import NOTICES, PHRASES
from flowlens.llm.line_dedup import repeated_lines, without_lines
from flowlens.llm.mixing import mix_sources, ordered_ranks
from flowlens.llm.perfect_hash import PerfectHash
from flowlens.llm.quality_classifier import FEATURES, quality_score, text_features, train_quality_model
from flowlens.llm.simhash import fingerprint_links, near_duplicate_groups, spanning_links
from flowlens.llm.token_counts import document_lengths, length_histogram, truncated_total
from flowlens.llm.token_shards import find_documents, read_digests, write_shards
from flowlens.llm.url_filter import filter_urls, score_texts
from flowlens.session import scratch_path

from . import plain, rows


@pytest.fixture(scope="module")
def docs(spark):
    return rows.documents(spark).repartition(3).cache()


def empty(docs):
    return docs.where(F.lit(False))


def encoder():
    with open(default_tokenizer(), encoding="utf-8") as source:
        return TextEncoder(source.read(), max_words=500)


def library_tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def test_encoding_by_words_equals_encoding_whole_texts():
    rng = random.Random(5)
    signs = " \n\t.a B'é1\r &́日s\x85"
    texts = [t for t in rows.texts() if t] + ["".join(rng.choice(signs) for _ in range(rng.randint(0, 12))) for _ in range(5000)]
    plain_tokenizer = library_tokenizer()
    for text, ids in zip(texts, encoder().encode_all(texts), strict=True):
        assert plain_tokenizer.encode(text, add_special_tokens=False).ids == list(np.frombuffer(ids, "<u2")), repr(text)


def test_shards_return_every_document_by_key(spark, docs):
    more = docs.union(docs.where("doc_id in (3, 7)")).union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    out = scratch_path(spark, "test-tokens")
    manifest = write_shards(more, out, default_tokenizer(), 2)
    got = sorted((r.start, -1 if r.doc_id is None else r.doc_id, r.n_tokens, r.ids_crc32)
                 for r in read_digests(find_documents(more, out), out).collect())
    known, start, want = library_tokenizer(), 0, []
    for r in sorted(more.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id):
        ids = [*known.encode(r.text or "", add_special_tokens=False).ids, 2]
        want.append((start, -1 if r.doc_id is None else r.doc_id, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert got == want and sum(s["ids"] for s in manifest["shards"]) == start
    unknown = spark.createDataFrame([(10 ** 9,)], "doc_id long")
    assert find_documents(unknown, out).count() == 0


def test_shards_of_an_empty_table(spark, docs):
    out = scratch_path(spark, "test-tokens")
    assert write_shards(empty(docs), out, default_tokenizer(), 2)["shards"] == []
    assert read_digests(find_documents(docs, out), out).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 63, 5000).astype(np.uint64))
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))
    assert len(PerfectHash.build(keys[:0]).slots(keys[:3])) == 3


def test_length_histogram_answers_every_limit(docs):
    lengths = document_lengths(docs, default_tokenizer())
    n = np.array([r[0] for r in lengths.collect()])
    found = length_histogram(lengths)
    for r in found.collect():
        assert r.kept_tokens == np.minimum(n, r.context_limit).sum() and r.n_fitting == (n <= r.context_limit).sum()
        assert r.cut_tokens + r.kept_tokens == r.total_tokens == n.sum()
    assert truncated_total(found, 17).first()[0] == np.minimum(n, 17).sum()
    assert length_histogram(document_lengths(empty(docs), default_tokenizer())).count() == 0


def test_near_duplicate_groups(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    marks = {i: plain.fingerprint(t) for i, t in texts.items()}
    links = [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 3]
    want = plain.groups(marks, links)
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (marks[i], want[i]) for i in marks}
    assert near_duplicate_groups(empty(docs)).count() == 0


def test_dense_fingerprints_lose_no_link_when_dealt_in_chunks(spark):
    rng = random.Random(1)
    marks = sorted({rng.getrandbits(63) >> 3 << 3 for _ in range(40)} | {sum(1 << b for b in rng.sample(range(0, 60, 4), 4))
                                                                       for _ in range(150)})
    links = fingerprint_links(spark.createDataFrame([(m,) for m in marks], "fingerprint long"), 3, chunk=20)
    found = [(r.a, r.b) for r in links.collect()]
    near = [(a, b) for a in marks for b in marks if a < b and (a ^ b).bit_count() <= 3]
    assert plain.groups(marks, found) == plain.groups(marks, near)
    assert plain.groups(marks, spanning_links(np.array(marks), 3)) == plain.groups(marks, near)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    nodes = {x for e in edges for x in e}
    assert {r.node: r.component for r in found.collect()} == plain.groups(nodes, edges)


def test_benchmark_windows(spark, docs):
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    items = [(1, " ".join(texts[0].split()[2:20])), (2, texts[5].upper()), (3, "two words"), (4, None), (5, ""),
             (6, "same same"), (7, "ONE"), (1, "a repeated id"), (8, "never seen here at all")]
    table = spark.createDataFrame(items, "item_id long, text string")
    for blocks in (4_000_000, 5):
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_windows(docs, table, block_size=blocks).collect()}
        assert got == {i: plain.overlap(t, items) for i, t in enumerate(texts)}
    assert find_windows(docs, table.where(F.lit(False))).agg(F.sum("n_hit")).first()[0] == 0
    assert find_windows(empty(docs), table).count() == 0


def test_sources_meet_their_targets(spark):
    rng = random.Random(2)
    data = [(i, f"s{i % 3}" if i % 10 else None, rng.randint(0, 90)) for i in range(3000)] + [(9001, "small", 0)]
    sized = spark.createDataFrame(data, "key long, source string, size long")
    weights = ordered_ranks(sized.select("source").distinct(), "source")
    assert [r.source for r in weights.orderBy("rank").collect()] == ["s0", "s1", "s2", "small", None]
    weights = weights.withColumn("weight", F.col("rank") + 1)
    found = mix_sources(sized, weights)
    assert sorted(found.collect(), key=str) == sorted(mix_sources(sized, weights).collect(), key=str)
    for r in found.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"),
                                         F.first("source_size").alias("size"), F.max("copies").alias("most")).collect():
        assert abs(r.taken - r.target) <= 90 and r.target <= 2 * r["size"] and r.most <= 2
    total = found.groupBy("source").agg(F.first("target").alias("t"), F.first("source_size").alias("s")).agg(F.sum("t") / F.sum("s"))
    assert total.first()[0] == pytest.approx(1.5)
    assert mix_sources(empty(sized), weights).count() == 0


def test_equal_rows_are_mixed_one_by_one(spark):
    data = [(1, "a", 10)] * 1500 + [(1, "b", 10)] * 2 + [(i, "a", 10) for i in range(2, 1000)] + [(7, None, 10)] * 3
    sized = spark.createDataFrame(data, "key long, source string, size long")
    weights = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "source string, weight int")
    found = mix_sources(sized, weights, share=0.5).collect()
    assert sorted((r.key, r.source or "", r["size"]) for r in found) == sorted((k, s or "", n) for k, s, n in data)
    for source in ("a", "b", None):
        mine = [r for r in found if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in mine) - mine[0].target) <= 10


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = AdditiveModel.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.9
    assert (AdditiveModel.fit(x[:0], y[:0]).score(x[:5]) == 0.5).all()


def test_quality_scores_part_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = train_quality_model(docs, labels.where("doc_id % 3 <> 1"))
    scored = docs.withColumn("score", quality_score(F.col("text"), model)).join(labels.where("doc_id % 3 = 1"), "doc_id")
    right = scored.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "a " * 50_000)], "doc_id long, text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(quality_score(F.col("text"), model)).collect())


def test_top_word_is_the_most_frequent_one():
    assert text_features("same " * 4 + "other " + "same " * 5)[FEATURES.index("top_word")] == 0.9


def test_a_repeated_id_crowds_no_label_out(spark):
    good, bad = "Some plain words make a sentence, and it ends here. ", "# $ % # $ % <> | "
    texts = [(i, (bad if i % 2 else good) * (1 + i % 7)) for i in range(200)] + [(1, bad)] * 1000  # made up
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(1, 0)] * 1000, "doc_id long, quality int")
    model = train_quality_model(docs, labels, max_rows=200)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", quality_score(F.col("text"), model).alias("score")).collect()}
    assert scores[0] > 0.5 > scores[1]


def test_rule_counts_and_votes(docs):
    counts = quality_rules.text_counts(docs)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in counts.collect()}
    assert got == {r.doc_id: plain.counts(r.text) for r in docs.collect()}
    assert all(0 <= r.quality <= 1 for r in quality_rules.judge_quality(counts).collect())
    assert quality_rules.judge_quality(quality_rules.text_counts(empty(docs))).count() == 0


def test_accuracies_tell_a_random_rule_from_good_ones():
    rng, seen = random.Random(4), {}
    for _ in range(5000):
        good = rng.random() < 0.7
        votes = tuple(int(good == (rng.random() < p)) for p in (0.95, 0.9, 0.9, 0.5))
        seen[votes] = seen.get(votes, 0) + 1
    prior, right = quality_rules.estimate_accuracies(list(seen.items()), 4)
    assert abs(prior - 0.7) < 0.05 and right[0][0] > 0.9 and right[0][1] > 0.85 and abs(right[3][0] - 0.5) < 0.05


def test_licence_phrases_and_changed_notices(spark, docs):
    changed = NOTICES["bsd"][0].replace("binary forms", "compiled binary forms").replace("permitted", "allowed")
    texts = ["Under the MIT-License; mit license", "APACHE\nLicense and CC by, GNU General Public License", changed,
             "gnu general license public", "cc", None, "lİcense mit lİcense"]
    found = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in scan_licenses(found, PHRASES, NOTICES).collect()}
    assert [(r.places, r.phrase_labels) for _, r in sorted(got.items())] == [
        ([2, 4], ["mit"]), ([0, 3, 5], ["apache", "cc-by", "gpl"]), ([], []), ([], []), ([], []), ([], []), ([], [])]
    assert got[2].labels == ["bsd"] and 0.6 <= got[2].score < 1 and got[3].score == 0
    assert scan_licenses(empty(docs), PHRASES, NOTICES).count() == 0


def test_notices_are_verified_like_a_plain_search(spark):
    rng = random.Random(9)
    pieces = [NOTICES["bsd"][0].split()[i:i + 4] for i in range(0, 24, 4)]
    texts = [" ".join(w for p in reversed(pieces) for w in p), " ".join(w for p in pieces for w in [*p, *"put in by the test".split()])]
    for paragraph in [t for texts in NOTICES.values() for t in texts]:
        for changes in (0, 2, 5, 9):  # made-up changes: words replaced, left out, put in or moved
            words = paragraph.split()
            for _ in range(changes):
                i = rng.randrange(len(words))
                words[i:i + 1] = rng.choice([["other"], [], [words[i], "more"], [words[i], *words[:3]]])
            texts.append("Some file. " + " ".join(words) + " The end.")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.labels, r.score) for r in scan_licenses(rows, {}, NOTICES).collect()}
    for i, text in enumerate(texts):
        shares = {label: max(plain.quoted_share(text, t) for t in paragraphs) for label, paragraphs in NOTICES.items()}
        want = {label: share for label, share in shares.items() if share >= 0.6}
        assert got[i] == (sorted(want), pytest.approx(max(want.values(), default=0))), text
    assert got[0][0] == got[1][0] == []


def test_lines_that_repeat_earlier_ones(docs):
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    got = {r.doc_id: r.removed for r in repeated_lines(docs).collect()}
    assert got == plain.repeated_lines(texts)
    kept = docs.where("doc_id = 0").select(without_lines(F.col("text"), F.array(F.lit(0)))).first()[0]
    assert kept == "\n".join(dict(texts)[0].split("\n")[1:])
    assert repeated_lines(empty(docs)).count() == 0


def test_lines_meet_across_portions_of_the_index(spark, monkeypatch):
    monkeypatch.setattr("flowlens.llm.line_dedup._ENTRIES_AT_ONCE", 20)
    rng = random.Random(3)
    base, texts = [f"w{i}" for i in range(40)], []
    for i in range(60):  # made-up variants of one line, most with another word somewhere
        words = list(base)
        if i % 7:
            words[rng.randrange(40)] = f"v{i}"
        texts.append((i, " ".join(words) + f"\nown line {i}"))
    rng.shuffle(texts)
    found = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.removed for r in repeated_lines(found).collect()}
    assert got == plain.repeated_lines(texts)


def test_first_copy_stays_when_similar_lines_arrive_in_several_portions(spark, monkeypatch):
    monkeypatch.setattr("flowlens.llm.line_dedup._ENTRIES_AT_ONCE", 1)
    base = [f"w{i}" for i in range(40)]
    line, similar = " ".join(base), " ".join([*base[:-1], "other"])
    texts = [(3, line), (2, similar), (1, line)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        found = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
        assert {r.doc_id: r.removed for r in repeated_lines(found).collect()} == {1: [], 2: [0], 3: [0]}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_lines_keep_all_links_to_different_lines(spark):
    base = [f"w{i}" for i in range(60)]
    texts = [(9, "alone"), (8, "a line of its own\nshared by two"), (7, "shared by two"), (6, None)]
    for i in range(12):  # made-up variants that are similar to some of the others
        texts.append((20 + i, " ".join([*base[i:], *[f"v{k}" for k in range(i)]])))
    found = repeated_lines(spark.createDataFrame(texts, "doc_id long, text string").repartition(3))
    got = {r.doc_id: (r.n_links, r.class_id) for r in found.collect()}
    assert got == plain.line_links(texts) and max(n for n, _ in got.values()) > 2


def test_one_of_several_equal_rows_keeps_its_lines(spark):
    texts = [(1, "a b c\nd e f")] * 3 + [(None, "g h i")] * 2
    found = repeated_lines(spark.createDataFrame(texts, "doc_id long, text string").repartition(2))
    assert sorted((r.doc_id or 0, r.removed) for r in found.collect()) == [
        (0, []), (0, [0]), (1, []), (1, [0, 1]), (1, [0, 1])]


def test_urls_follow_the_longest_rule_then_the_models(spark):
    rules = {"org/": "allow", "a.org/x": "block", "com/": "block"}
    urls = [(1, "http://A.org/x?q"), (2, "http://b.a.org/xy#z"), (3, "https://a.org/y"), (4, "no url"), (5, None),
            (6, "http://org"), (7, "http://aorg/"), (8, "ftp://c.com/")]
    urls += [(100 + i, f"http://good{i}.org/paper/{i}") for i in range(40)] + [(200 + i, f"http://bad{i}.com/spam/{i}") for i in range(40)]
    urls += [(300, "http://good7.net/paper/3"), (301, "http://bad3.net/spam/9")]
    got = {r.page_id: r for r in filter_urls(spark.createDataFrame(urls, "page_id long, url string"), rules).collect()}
    assert [got[i].rule for i in range(1, 9)] == ["a.org/x", "a.org/x", "org/", None, None, None, None, "com/"]
    assert (got[1].host, got[1].path, got[4].host, got[5].path) == ("a.org", "/x", "", "")
    assert got[300].verdict == "allow" and got[301].verdict == "block"
    assert filter_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def test_every_known_url_teaches(spark):
    known = [(f"{word}.org/{word}", kind) for kind, words in enumerate((["bbbb", "cccc", "dddd", "eeee"], ["vvvv", "wwww", "xxxx", "yyyy"]))
             for word in words]
    asked = [(f"{text}/more", None) for text, _ in known]
    scores = {r.text: r.score for r in score_texts(spark.createDataFrame(known + asked, "text string, class int"), 5.0).collect()}
    assert all((scores[f"{text}/more"] > 0.1) == bool(kind) and abs(scores[f"{text}/more"]) > 0.1 for text, kind in known)


def test_row_key_tells_null_from_empty(spark):
    found = spark.createDataFrame([(1, None), (1, ""), (None, ""), (None, None)], "doc_id long, text string")
    assert found.select(row_key(found, "doc_id", "text")).distinct().count() == 4
