"""The filter audit against a brute-force version, on ordinary and odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from reelkit.llm import jobs


def _fails(docs):
    found = {}
    for doc_id, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found[doc_id] = {
            name for name, failed in {
                "A": len(words) < 100,
                "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)),
                "E": any((other or "") == text and i < doc_id for i, other, _ in docs),
            }.items() if failed
        }
    return found


def _expected(docs, labels):
    fails, rows = _fails(docs), {}
    for part in {lang or "" for _, _, lang in docs}:
        ids = [i for i, _, lang in docs if (lang or "") == part]
        shapley, part_rows = Counter(), {}
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in fails[i]}
                redundant = sum(name in fails[i] for i in ids) - len(gone)
                left -= gone
                shapley[name] += len(gone)
                part_rows["".join(order), step] = [
                    len(left), len(gone), redundant, sum(fails[i] == {name} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone),
                ]
        rows |= {(part, *k): (*v, shapley[k[0][k[1] - 1]]) for k, v in part_rows.items()}
    return rows


def test_audit_matches_brute_force(spark, scratch):
    rng = random.Random(21)
    docs = [(1, None, None), (2, "", "en"), (3, "é" * 30_000, "fr"), (4, "ONE TWO", "")]
    for i in range(5, 90):  # made-up words, some repeated, shouted or with symbols
        words = [f"w{rng.randrange(rng.choice([60, 5000]))}" for _ in range(rng.choice([20, 120, 140]))]
        text = " ".join(words) + rng.choice(["", "", " 5%"])
        docs.append((i, text.upper() if rng.random() < 0.2 else text, rng.choice(["en", "fr", None])))
    docs += [(100 + i, docs[i][1], rng.choice(["en", "fr"])) for i in range(0, 80, 7)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 110, 2)}
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = {tuple(r[:3]): tuple(r[3:]) for r in jobs.audit_filters(spark, scratch).collect()}
    assert found == _expected(docs, labels)


def test_audit_of_repeated_rows_and_of_nothing(spark, scratch):
    schema = "doc_id long, text string, lang string, part int, n string"  # the last two clash with the audit's own columns
    rows = [(1, "short", "en", 1, "x"), (1, "short", "en", 1, "x"), (None, "short", "en", None, None)]
    labels = spark.createDataFrame([(1, 1, 0), (1, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/some/labels.parquet")
    labels.write.parquet(f"{scratch}/none/labels.parquet")
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/some/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/none/documents.parquet")
    first = jobs.audit_filters(spark, f"{scratch}/some").where("filter_order = 'ABCDE' and step = 1").first()
    assert tuple(first)[3:] == (0, 3, 0, 3, 2, 2, 360)
    assert jobs.audit_filters(spark, f"{scratch}/none").collect() == []
