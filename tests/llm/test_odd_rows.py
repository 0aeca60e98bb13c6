"""Every operator on nulls, empty and long texts, repeated rows, clashing columns and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelkit.llm import (
    decontamination,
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

LONG = "The quick brown fox jumps over the lazy dog. " * 3000
# Made-up rows: ids, texts and metadata are missing, empty, repeated or very long.
ROWS = [
    (1, "a plain text of a few words", "en", "web", 27),
    (1, "a plain text of a few words", "en", "web", 27),
    (2, None, None, None, None),
    (None, "", "en", None, 0),
    (None, None, "de", "web", None),
    (3, LONG, "en", "book", len(LONG)),
    (4, " \t\n ", "fr", "web", 4),
    (5, "ein kurzer Text mit Umlauten: äöü €😀", "de", "book", 37),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = ["size", "shard", "score", "kept", "target", "raw", "spans", "licenses", "n_words", "lang_pred", "copies", "key"]


def _docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in CLASHING})


def _labels(docs):
    return docs.select("doc_id", F.col("doc_id").isin(1, 3).cast("int").alias("quality"))


def _items(docs):
    return docs.select(F.col("doc_id").alias("item_id"), "text").where("item_id is null or item_id != 3")


PER_ROW = {
    "rules": lambda d: quality_rules.judge(d, _labels(d).where("quality = 1")),
    "classifier": lambda d: quality_classifier.score(d, quality_classifier.fit(d, _labels(d))),
    "language": lambda d: language_id.identify(d, language_id.fit(d.where("doc_id = 5"))),
    "licenses": license_scan.scan,
    "shards": sharding.assign,
    "layout": sharding.layout,
    "repeats": repeated_text.summarize,
    "groups": simhash.groups,
    "mixing": mixing.plan,
    "urls": lambda d: url_filter.judge(d.withColumn("url", F.col("text"))),
}


@pytest.mark.parametrize("name", PER_ROW)
def test_operators_answer_for_every_row(spark, name):
    found = PER_ROW[name](_docs(spark, ROWS)).collect()
    assert len(found) == len(ROWS)
    assert PER_ROW[name](_docs(spark, [])).collect() == []


def test_filters_keep_columns(spark):
    docs = _docs(spark, ROWS)
    for stage in (
        lambda d: quality_rules.keep(d, _labels(d)), simhash.keep_one, mixing.mix,
        lambda d: decontamination.clean(d, _items(d)),
    ):
        out = stage(docs)
        assert out.columns == docs.columns
        out.collect()
        assert stage(_docs(spark, [])).collect() == []


def test_one_document_of_each_group_stays(spark):
    kept = simhash.keep_one(_docs(spark, ROWS)).collect()
    # texts without words form one group, whose smallest id is 2
    assert sorted(r["doc_id"] for r in kept) == [1, 2, 3, 5]
