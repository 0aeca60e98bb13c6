"""Review normalisation, quarantine, de-duplication, upserts and part combination."""

from __future__ import annotations

from datetime import datetime

from reelkit.operators import reviews as R

# Invented review records; the reviewer 'café' exercises non-ASCII ids.
RAW = [
    ("rw1", "u1", "A", "8", "Good", "1 May 2020", 0, "Long text", "1/2", "part-01.json", datetime(2020, 5, 3)),
    ("rw2", "u1", "B", None, "Unrated", "2 May 2020", 1, "More text", "0/0", "part-01.json", datetime(2020, 5, 4)),
    ("rw3", "u1", "A", " 6 ", "Again", "3 May 2020", 0, None, "2/2", "part-02.json", datetime(2020, 5, 5)),
    ("rw4", "café", "C", "7.5", None, "4 May 2020", 0, "Text", "3/4", "part-02.json", datetime(2020, 5, 6)),
    ("rw1", "u1", "A", "9", "Good", "1 May 2020", 0, "Long text EDIT: more", "2/2", "part-03.json", datetime(2020, 6, 1)),
    ("rw1", "u1", "A", "9", "Good", "1 May 2020", 0, "Long text EDIT: more", "2/2", "part-03.json", datetime(2020, 6, 1)),
]


def _raw(spark):
    return spark.createDataFrame(RAW, R.RAW_SCHEMA)


def test_normalize_keeps_every_row(spark):
    out = R.normalize(_raw(spark)).collect()
    assert len(out) == len(RAW)
    assert out[0]["review_id"] == 20878362 and out[0]["reviewer"] == 52495096
    assert [r["rating"] for r in out] == [8, 0, 6, None, 9, 9]
    assert "review_detail" not in R.normalize(_raw(spark)).columns


def test_valid_rows_and_quarantine_partition_the_input(spark):
    raw = _raw(spark)
    valid = R.normalize_valid(raw).count()
    bad = R.quarantine(raw).collect()
    assert valid + len(bad) == len(RAW)
    assert [(r["review_id"], r["rating"]) for r in bad] == [("rw4", "7.5")]


def test_dedup_and_latest(spark):
    raw = _raw(spark)
    assert R.dedup_exact(raw).count() == 5
    latest = {r["review_id"]: (r["rating"], r["source_file"]) for r in R.latest_per_key(raw).collect()}
    assert latest == {"rw1": ("9", "part-03.json"), "rw2": (None, "part-01.json"), "rw3": (" 6 ", "part-02.json"),
                      "rw4": ("7.5", "part-02.json")}


def test_merge_is_order_and_repeat_independent(spark):
    raw = _raw(spark)
    a, b = raw.where("source_file = 'part-03.json'"), raw.where("source_file <> 'part-03.json'")
    one = R.merge_latest(R.merge_latest(None, a), b)
    two = R.merge_latest(R.merge_latest(R.merge_latest(None, b), a), a)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect()))


def test_id_collisions_on_a_tiny_modulus(spark):
    codes = R.id_codes(_raw(spark), modulus=2)
    collisions = R.id_collisions(codes).collect()
    assert sum(r["n_values"] for r in collisions) == codes.count()
    assert all(r["values"] == sorted(r["values"]) for r in collisions)


def test_combine_and_join_parts(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "id int, v string")
    right = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (4, "d")], "id int, v string")
    joined = R.join_parts([left, right], ["id", "v"]).collect()
    assert [tuple(r) for r in joined] == [(1, "a")] * 4
    assert R.combine_parts([left, right]).count() == 8
