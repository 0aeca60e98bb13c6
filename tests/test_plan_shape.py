"""Physical plans stay in the JVM, prune columns at the scan and pre-aggregate before shuffles."""

from __future__ import annotations

import pytest

from reelkit.operators import metrics as M
from reelkit.plans import evaluation, mining, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [ text.preprocess_corpus, evaluation.rating_metrics,
     evaluation.ranking_metrics, mining.set_baskets],
)
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(mining.basket_size_profile(spark, sf001))
    assert "ReadSchema: struct<reviewer:int,movie:string>" in plan


def test_top_k_limits_before_the_shuffle(spark, sf001):
    from reelkit.sources.tables import table

    ranked = M.top_k(M.clean_predictions(table(spark, sf001, "candidate_scores")), 100)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = ranked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan
    assert plan.index("WindowGroupLimit") < plan.rindex("Exchange hashpartitioning")


def test_latest_version_pre_aggregates(spark, sf001):
    from reelkit.operators.reviews import latest_per_key
    from reelkit.sources.tables import table

    plan = _plan(latest_per_key(table(spark, sf001, "raw_reviews")))
    assert plan.count("max_by") >= 2, "expected a partial and a final max_by around the shuffle"


def test_ranking_metrics_read_the_truth_table_once(spark, sf001):
    plan = _plan(evaluation.ranking_metrics(spark, sf001))
    assert plan.count("review_history.parquet") == 1


@pytest.mark.parametrize(
    "job", [evaluation.rating_metrics, evaluation.ranking_metrics, evaluation.cold_start_filter, mining.basket_size_profile]
)
def test_no_pairing_joins(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_one_row_results_are_combined_without_a_join(spark):
    from reelkit.plans.models import side_by_side

    a = spark.range(5).agg({"id": "max"}).withColumnRenamed("max(id)", "a")
    b = spark.range(7).agg({"id": "count"}).withColumnRenamed("count(id)", "b")
    out = side_by_side([a, b])
    assert out.collect()[0].asDict() == {"a": 4, "b": 7}
    plan = _plan(out)
    assert "Join" not in plan and "CartesianProduct" not in plan


def test_set_baskets_shuffle_once(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(mining.set_baskets(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_collect_set" in plan


def test_title_keys_are_made_for_titles_not_rows(spark, sf001):
    found = mining.title_spellings(spark, sf001)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 2, "expected one call for each side of the join, above the grouping"
    found.collect()
    assert "ReusedExchange" in _plan(found), "both sides read the same grouped titles"
