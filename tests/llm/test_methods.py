"""Operators against brute-force versions, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelkit.llm import (
    decontamination,
    jobs,
    language_id,
    license_scan,
    mixing,
    quality_classifier,
    quality_rules,
    repeated_text,
    sharding,
    simhash,
    url_filter,
)


def _texts(spark, texts, **more):
    rows = [(i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({k: F.lit(v) for k, v in more.items()})


def _words(rng, n, vocabulary=500):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def test_repeated_words_and_lines(spark):
    rng = random.Random(1)
    texts = [" ".join(_words(rng, rng.randrange(60), 3)) + "\n" + "\n".join(["a b", "c|d", " ", "a b"]) for _ in range(60)]
    got = quality_rules.measure(_texts(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, got):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        assert (row["n_words"], row["n_repeat_words"], row["n_dup_lines"], row["n_symbols"]) == (
            len(words), len(inside), 1, 1,
        )


def test_texts_unlike_the_trusted_set_are_dropped(spark):
    rng = random.Random(2)
    texts = [" ".join(w + "%%%" * (i % 4 == 3) for w in _words(rng, 50, 20)) for i in range(80)]
    docs = _texts(spark, texts)
    kept = quality_rules.judge(docs, docs.where("doc_id % 4 < 2")).where("kept").collect()
    assert {r["doc_id"] for r in kept} == {i for i in range(80) if i % 4 != 3}


def test_verdicts_do_not_depend_on_how_much_of_a_source_is_trusted(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(f"{s}{w}" for w in _words(rng, 50, 20)), s) for i, s in enumerate("ab" * 150)]
    rows += [(i, "a text that was copied very often but is trusted in one place only", "a") for i in range(300, 500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    trusted = docs.where("source = 'a' and doc_id < 301 or doc_id % 10 = 1")
    assert quality_rules.judge(docs, trusted).where("not kept").count() == 0


def test_every_trusted_document_counts(spark):
    rng = random.Random(9)
    docs = _texts(spark, [" ".join(w + "%%%" * (i % 4 == 3) for w in _words(rng, 50, 20)) for i in range(80)])
    trusted = docs.where("doc_id % 4 < 2").select("doc_id").union(spark.range(1000, 4_000_000))
    kept = quality_rules.judge(docs, trusted).where("kept").collect()
    assert {r["doc_id"] for r in kept} == {i for i in range(80) if i % 4 != 3}


@pytest.mark.parametrize(("job", "wrong"), [(jobs.judge_quality, 0), (jobs.classify_quality, 10)])
def test_toxic_documents_without_a_label_are_rejected(spark, scratch, job, wrong):
    rng = random.Random(12)
    # Made-up texts: words that start with "vile" stand for toxic ones.
    docs = _texts(spark, [" ".join(("calm", "vile")[i % 2] + w for w in _words(rng, 50, 40)) for i in range(400)], lang="en", source="web")
    docs.withColumn("n_chars", F.length("text")).write.parquet(f"{scratch}/documents.parquet")
    labels = docs.where("doc_id < 200").selectExpr("doc_id", "1 as quality", "doc_id % 2 as toxic")
    labels.write.parquet(f"{scratch}/labels.parquet")
    assert job(spark, scratch).where("doc_id >= 200 and kept != (doc_id % 2 = 0)").count() <= wrong  # of 200


def test_large_vocabularies_keep_texts_apart(spark):
    rng = random.Random(10)
    docs = _texts(spark, [" ".join("xy"[i % 2] + w for w in _words(rng, 500, 20_000)) for i in range(1600)])
    judged = quality_rules.judge(docs, docs.where("doc_id % 4 = 0"))
    assert judged.where("kept != (doc_id % 2 = 0)").count() == 0


@pytest.mark.parametrize("index_rows", [4000, 2])
def test_repeated_bytes_match_brute_force(spark, index_rows):
    rng = random.Random(3)
    shared = [" ".join(_words(rng, 60)) for _ in range(4)]
    texts = [" ".join([*_words(rng, 20), rng.choice(shared)[rng.randrange(80) :], *_words(rng, 9)]) for _ in range(40)]
    texts += [texts[0], "ab" * 300, "é" * 250, "short", ""]
    raw, length = [t.encode() for t in texts], 100
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    got = repeated_text.summarize(_texts(spark, texts), length, index_rows).orderBy("doc_id").collect()
    for text, row in zip(raw, got):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (row["n_removed"], row["n_spans"]) == (sum(gone), len(re.findall(b"\1+", bytes(gone))))
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_trie_join_finds_all_links():
    rng = np.random.default_rng(4)
    base = rng.integers(1 << 63, size=40, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, 2, replace=False)) for _ in range(400)], np.uint64)
    prints = np.unique(np.concatenate((base, rng.choice(base, 400) ^ flips)))
    root = simhash.trie_self_join(np.zeros(len(prints), np.int64), prints, 3)
    parent = list(range(len(prints)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, j in combinations(range(len(prints)), 2):
        if int(prints[i] ^ prints[j]).bit_count() <= 3:
            a, b = find(i), find(j)
            parent[max(a, b)] = min(a, b)
    assert root.tolist() == [find(i) for i in range(len(prints))]


def test_links_form_chains_across_tries(spark):
    chain = [(1 << k) - 1 for k in range(0, 61, 3)]
    pairs = simhash.links(spark.createDataFrame([(x,) for x in chain], "_fp long"))
    roots = simhash.connect(pairs).collect()
    assert {r["root"] for r in roots} == {0} and {r["node"] for r in roots} == set(chain[1:])


def _best_fit(sizes, capacity):
    """Plain best-fit decreasing, one size at a time: the shard of each."""
    rooms, found = [], []
    for size in sizes:
        fits = [(room, i) for i, room in enumerate(rooms) if room >= size]
        if not fits:
            fits = [(capacity, len(rooms))]
            rooms.append(capacity)
        rooms[min(fits)[1]] -= size
        found.append(min(fits)[1])
    return found


def test_packing_runs_equals_packing_one_by_one():
    assert _best_fit([7, 6, 4, 3], 10) == [0, 1, 1, 0]
    rng = random.Random(5)
    for top in (5, 40, 1000):
        sizes = sorted((rng.randrange(1, top) for _ in range(500)), reverse=True)
        runs = sorted(Counter(sizes).items(), reverse=True)
        for capacity in (top, 3 * top, sum(sizes) // 7 + top):
            got = [shard for run in sharding.pack(runs, capacity) for n, shard in run for _ in range(n)]
            assert got == _best_fit(sizes, capacity)


def test_shards_are_as_small_as_they_can_be():
    rng = random.Random(5)
    sizes = sorted((rng.randrange(1, 100) for _ in range(500)), reverse=True)
    runs = sorted(Counter(sizes).items(), reverse=True)
    loads = Counter()
    for (size, _), run in zip(runs, sharding.pack_into(runs, 16)):
        for n, shard in run:
            loads[shard] += n * size
    assert len(loads) == 16 and max(loads.values()) - min(loads.values()) <= 2


def test_groups_are_packed_by_falling_size(spark):
    rng = random.Random(8)
    texts = [f"{i:03d}" + "x" * rng.randrange(40) for i in range(200)]
    rows = sharding.assign(_texts(spark, texts + texts[:50]), 4).collect()
    groups = Counter(texts + texts[:50])
    sized = sorted(((len(t) + 1) * n for t, n in groups.items()), reverse=True)
    want, got = Counter(), Counter()
    for (size, _), run in zip(sorted(Counter(sized).items(), reverse=True), sharding.pack_into(sorted(Counter(sized).items(), reverse=True), 4)):
        for n, shard in run:
            want[size, shard] += n
    for text, shard in {(r["text"], r["shard"]) for r in rows}:
        got[(len(text) + 1) * groups[text], shard] += 1
    assert len(rows) == 250 and got == want


def test_groups_stay_whole_and_slots_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RUN_ROWS", 7)
    texts = [f"text {i % 90} " + "x" * (i % 90) for i in range(300)]
    rows = sharding.layout(_texts(spark, texts), 4).collect()
    assert len({(texts[r["doc_id"]], r["shard"]) for r in rows}) == 90
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_a_group_larger_than_a_shard_is_spread(spark):
    loads = Counter()
    for r in sharding.layout(_texts(spark, ["same text"] * 4000 + ["other"] * 400), 4).collect():
        loads[r["shard"]] += r["size"]
    assert max(loads.values()) < 1.02 * min(loads.values())


def test_targets_follow_weights_and_limits(spark):
    rows = [(i, " ".join(["w"] * 10), s) for i, s in enumerate("a" * 10 + "b" * 60 + "c" * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["source"]: r["target"] for r in mixing.targets(docs).collect()}
    # 1500 words by 3:1:2; a is full at 200 and c at 600, so b takes the other 700
    assert got == pytest.approx({"a": 200, "b": 700, "c": 600})
    taken = mixing.plan(docs).collect()
    assert sorted(taken) == sorted(mixing.plan(docs).collect())
    assert mixing.mix(docs).count() == sum(r["copies"] for r in taken)


def test_benchmark_items_are_found_with_small_changes(spark):
    rng = random.Random(6)
    items = [_words(rng, n, 5000) for n in (60, 40, 20, 3)]
    edited = [*items[0][:30], "changed", *items[0][31:]]
    bodies = [[*_words(rng, 50, 5000), *p, *_words(rng, 50, 5000)] for p in (edited, items[1], items[2], items[3], items[0][:30], [])]
    docs = _texts(spark, [" ".join(b) for b in bodies])
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = decontamination.find(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["start_word"]) for r in found} == {(0, 0, 50), (1, 1, 50), (2, 2, 50), (3, 3, 50)}
    assert {r["doc_id"] for r in decontamination.clean(docs, benchmark).collect()} == {4, 5}


def test_long_items_with_a_replaced_stretch_are_found():
    rng = random.Random(11)
    items = [_words(rng, 1000, 5000) for _ in range(10)]
    index = decontamination.ItemIndex([(i, " ".join(t)) for i, t in enumerate(items)])
    for stretch in ([f"x{i}" for i in range(95)], ["x"] * 95, ["w1"] * 95):
        found = [[m[0] for m in index.match(" ".join([*t[:905], *stretch]))] for t in items]
        assert found == [[i] for i in range(10)]


def test_notices_are_aligned_through_small_changes():
    gpl = license_scan.NOTICES["GPL-3.0"]
    prepared = license_scan.Notices(license_scan.NOTICES, 0.9)
    text = f"the of under {gpl.replace('is ', 'is hereby ')}. the License the MIT of\n{gpl}"
    assert [(n, s) for n, _, s, _ in prepared.scan(text)] == [("GPL-3.0", 3), ("GPL-3.0", 22)]
    assert license_scan.align(list("abcxde"), list("zabcyde")) == [(0, 1), (1, 2), (2, 3), (4, 5), (5, 6)]


@pytest.mark.parametrize(("text", "license"), [
    ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 3", "LGPL-3.0"),
    ("under the terms of the GNU Affero General Public License, version 3", "AGPL-3.0"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "CC-BY-NC-4.0"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991\n Copyright (C) 1989, 1991", "GPL-2.0"),
    ("Apache License\n Version 2.0, January 2004", "Apache-2.0"),
    ("the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 9", None),
])
def test_versions_and_variants_are_told_apart(text, license):
    found = license_scan.Notices(license_scan.NOTICES, 0.9).scan(f"some words {text} and more")
    assert [x[0] for x in found] == ([license] if license else [])


def test_rules_decide_before_the_trees(spark):
    urls = ["http://EXAMPLE.org/es/1?a=/b", "https://a.b.org/x#y", "http://org/", "http://notorg.net/", "http://x.com/de/#", "com/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [(r["host"], r["path"], r["rule"]) for r in url_filter.judge(pages).orderBy("page_id").collect()]
    assert got == [
        ("example.org", "/es/1", "example.org/es/"), ("a.b.org", "/x", "org/"), ("org", "/", "org/"),
        ("notorg.net", "/", None), ("x.com", "/de/", "com/de/"), ("", "", None),
    ]


def test_gradients_match_differences():
    network = language_id.ByteNetwork(["a", "b"], hidden=3)
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    rng = np.random.default_rng(7)
    data, labels = rng.integers(97, 100, (6, 4)).astype(np.uint8), np.array([0, 1, 1, 0])
    found = network.gradients(data, labels)

    def loss():
        return -np.log(network.probabilities(data)[labels, :, np.arange(4)]).mean()

    for name, at in (("xf", (4, 98)), ("hr", (7, 1)), ("of", (1, 2)), ("hf", (1, 0)), ("b", (0, 0))):
        weight = network.weights[name]
        weight[at] += 1e-2
        high = loss()
        weight[at] -= 2e-2
        low = loss()
        weight[at] += 1e-2
        assert found[name][at] == pytest.approx((high - low) / 2e-2, rel=0.05, abs=1e-4)


def test_held_out_languages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    network = language_id.fit(docs.where("doc_id % 4 != 1"))
    tested = language_id.identify(docs.where("doc_id % 4 = 1"), network)
    assert tested.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_held_out_quality(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    fitted = quality_classifier.fit(docs, labels.where("doc_id % 3 != 0"))
    tested = quality_classifier.score(docs, fitted).join(labels.where("doc_id % 3 = 0"), "doc_id")
    assert tested.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.9


def test_sources_without_labels_learn_from_the_texts(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        good = i % 2 == 0
        source = ("fine" if good else "junk") if i >= 400 else "a" if (i % 10 < 8) == good else "b"
        rows.append((i, " ".join(rng.choice(["calm", "clear", "sound"] if good else ["buy", "spam", "click"]) for _ in range(20)), source, "en", 100))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars int")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int")
    scored = quality_classifier.score(docs, quality_classifier.fit(docs, labels, rounds=2))
    by_source = {r["source"]: r["m"] for r in scored.groupBy("source").agg(F.avg("meta_score").alias("m")).collect()}
    assert by_source["fine"] > by_source["junk"] + 0.2


def test_benchmark_blocks_find_what_one_block_finds(spark, monkeypatch):
    rng = random.Random(6)
    items = [" ".join(_words(rng, 12, 5000)) for _ in range(30)]
    texts = [" ".join(_words(rng, 30, 5000) + ([items[i]] if i % 3 == 0 else [])) for i in range(30)] + [None, ""]
    docs = _texts(spark, texts)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    one = sorted(decontamination.find(docs, benchmark).collect())
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 8)
    assert sorted(decontamination.find(docs, benchmark).collect()) == one
    assert {(r["doc_id"], r["item_id"]) for r in one} == {(i, i) for i in range(0, 30, 3)}
    kept = {r["doc_id"] for r in decontamination.clean(docs, benchmark).collect()}
    assert kept == {i for i in range(32) if i % 3 or i >= 30}
