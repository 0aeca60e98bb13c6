"""Joins with keys of which a few hold most rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelkit.llm.lookup import lookup


def test_common_keys_take_no_join_over_all_other_rows(spark):
    rows = spark.createDataFrame([(1, i) for i in range(3000)] + [(i, i) for i in range(2, 40)] + [(None, 5)], "key long, row long")
    table = spark.createDataFrame([(1, 3000, "hot")] + [(i, 1, f"cold{i}") for i in range(2, 30)], "key long, n long, name string")
    found = lookup(rows, table, "key")
    assert "LeftAnti" not in found._jdf.queryExecution().optimizedPlan().toString()
    got = sorted(map(tuple, found.collect()))
    assert got == sorted([(1, i, "hot") for i in range(3000)] + [(i, i, f"cold{i}") for i in range(2, 30)])
    pair = lambda df: df.withColumn("key", F.struct("key", F.lit("x").alias("b"))).where("key.key is not null")
    by_pair = lookup(pair(rows), pair(table), "key").selectExpr("key.key", "row", "name")
    assert sorted(map(tuple, by_pair.collect())) == got
