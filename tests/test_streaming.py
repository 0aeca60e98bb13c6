"""Streaming jobs on files delivered in rounds, with a restart between rounds."""

from __future__ import annotations

from datetime import datetime

from reelkit.operators import reviews as R
from reelkit.streaming import baskets as SB
from reelkit.streaming import corpus as SC
from reelkit.streaming import reviews as SR


def _deliver(df, path):
    df.coalesce(1).write.mode("overwrite").parquet(path)


def _raw_rows():
    # Invented crawl rows: a copy fetched twice, a re-fetch, a late row and a bad rating.
    t = datetime(2021, 1, 1)
    return [
        ("rw1", "u1", "A", "8", "s", "1 May 2020", 0, "b", "1/2", "part-01.json", t),
        ("rw1", "u1", "A", "8", "s", "1 May 2020", 0, "b", "1/2", "part-01.json", t),
        ("rw2", "u2", "B", None, "s", "2 May 2020", 1, "b", "0/0", "part-01.json", t),
        ("rw1", "u1", "A", "9", "s", "1 May 2020", 0, "b EDIT", "2/2", "part-02.json", datetime(2022, 1, 1)),
        ("rw3", "u3", "A", "N/A", "s", "3 May 2015", 0, "b", "1/1", "part-02.json", datetime(2024, 1, 1)),
    ]


def test_normalize_and_dedup_streams_resume(spark, scratch):
    raw = spark.createDataFrame(_raw_rows(), R.RAW_SCHEMA)
    src = f"{scratch}/src"
    _deliver(raw.where("source_file = 'part-01.json'"), f"{src}/1")

    def read():
        return spark.readStream.schema(raw.schema).parquet(f"{src}/*/*.parquet")

    for round_no in range(2):
        SR.normalize_stream(read(), f"{scratch}/norm", f"{scratch}/bad", f"{scratch}/ck1").awaitTermination()
        SR.dedup_stream(read(), f"{scratch}/dedup", f"{scratch}/ck2").awaitTermination()
        if round_no == 0:
            _deliver(raw.where("source_file = 'part-02.json'"), f"{src}/2")
    # A run with no new files adds nothing.
    SR.normalize_stream(read(), f"{scratch}/norm", f"{scratch}/bad", f"{scratch}/ck1").awaitTermination()
    norm = spark.read.parquet(f"{scratch}/norm").drop("batch_id")
    assert sorted(map(tuple, norm.collect())) == sorted(map(tuple, R.normalize_valid(raw).collect()))
    assert spark.read.parquet(f"{scratch}/bad").count() == 1
    dedup = spark.read.schema(raw.schema).parquet(f"{scratch}/dedup")
    assert sorted(map(tuple, dedup.collect())) == sorted(map(tuple, raw.distinct().collect()))


def test_normalize_stream_does_not_hold_reviews_in_memory(spark, scratch, monkeypatch):
    raw = spark.createDataFrame(_raw_rows(), R.RAW_SCHEMA)
    _deliver(raw, f"{scratch}/src/1")
    held = []
    monkeypatch.setattr(type(raw), "persist", lambda df, *level: held.append(df) or df)
    stream = spark.readStream.schema(raw.schema).parquet(f"{scratch}/src/*/*.parquet")
    SR.normalize_stream(stream, f"{scratch}/norm", f"{scratch}/bad", f"{scratch}/ck").awaitTermination()
    assert (spark.read.parquet(f"{scratch}/norm").count(), spark.read.parquet(f"{scratch}/bad").count()) == (4, 1)
    assert not held


def test_basket_stream_ignores_redelivered_rows(spark, scratch):
    rows = [(1, "A"), (1, "B"), (2, "A"), (3, None), (2, "C")]
    df = spark.createDataFrame(rows, "reviewer int, movie string")
    src = f"{scratch}/src"

    def run():
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*/*.parquet")
        SB.basket_stream(stream, f"{scratch}/pairs", f"{scratch}/baskets", f"{scratch}/ck", buckets=4).awaitTermination()

    _deliver(df.limit(2), f"{src}/1")
    run()
    first = SB.refresh_itemsets(spark, f"{scratch}/baskets", f"{scratch}/itemsets", min_support=0.5)
    assert sorted(r["items"] for r in first.collect()) == [["A"], ["A", "B"], ["B"]]
    _deliver(df, f"{src}/2")
    _deliver(df, f"{src}/3")
    run()
    got = {r["reviewer"]: r["movies"] for r in SB.read_baskets(spark, f"{scratch}/baskets").collect()}
    assert got == {1: ["A", "B"], 2: ["A", "C"], 3: []}
    mined = SB.refresh_itemsets(spark, f"{scratch}/baskets", f"{scratch}/itemsets", min_support=0.5).collect()
    assert [(r["items"], r["freq"]) for r in mined] == [(["A"], 2)]
    # a refresh that never finished is passed over, and the next one does not write into its folder
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/itemsets/version=2")
    assert SB.read_itemsets(spark, f"{scratch}/itemsets").collect() == mined
    assert SB.refresh_itemsets(spark, f"{scratch}/baskets", f"{scratch}/itemsets", min_support=0.5).collect() == mined


def test_a_batch_adds_one_file_to_each_bucket(spark, scratch):
    batch = spark.range(400).selectExpr("cast(id % 90 as int) as reviewer", "concat('m', id) as movie").repartition(16)
    SB.refresh_baskets(spark, batch, 0, f"{scratch}/pairs", f"{scratch}/baskets", "reviewer", "movie", 4)
    for path in (f"{scratch}/pairs", f"{scratch}/baskets"):
        assert len(spark.read.parquet(path).inputFiles()) == 4
    assert SB.read_baskets(spark, f"{scratch}/baskets").count() == 90


def test_corpus_stream_matches_batch(spark, scratch):
    # Invented mail lines.
    lines = spark.createDataFrame(
        [("f1", 1, "id\tlabel\tcontent"), ("f1", 2, "1\tspam\tcats and dogs"), ("f2", 1, "ID\tLabel\tEmail"),
         ("f2", 2, "2\tham\t\"The bus\"\r")],
        "file string, line_no int, line string",
    )
    stop = spark.createDataFrame([("en", "and"), ("en", "The")], "lang string, word string")
    src = f"{scratch}/src"
    _deliver(lines.where("file = 'f2'"), f"{src}/2")
    def stream():
        return spark.readStream.schema(lines.schema).parquet(f"{src}/*/*.parquet")

    SC.corpus_stream(stream(), stop, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    _deliver(lines.where("file = 'f1'"), f"{src}/1")
    SC.corpus_stream(stream(), stop, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").select("file", "line_no", "id", "label", "processed").collect())
    assert got == [("f1", 2, "1", 1, "cat dog"), ("f2", 2, "2", 0, "bu")]
