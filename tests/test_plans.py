"""Plan checks: text and metric operators stay in the JVM; filters and columns reach the scan."""

from __future__ import annotations

import pytest

from tessera.plans import catalogue, evaluation, monitoring, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    text.word_count, text.word_count_ascii, text.tokenize_space, text.top_words, text.malformed_count_lines,
    evaluation.roc_auc_exact, evaluation.roc_auc_binned, evaluation.classification_metrics,
    evaluation.compare_runs_job, catalogue.cleaning_report, catalogue.feature_correlations,
    monitoring.alert_episodes, monitoring.backend_health_states, monitoring.traffic_stats_by_server,
])
def test_no_python_in_plan(spark, sf, fn):
    plan = _plan(fn(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_filter_and_columns_reach_the_scan(spark, sf):
    plan = _plan(monitoring.service_samples(spark, sf))
    assert "PushedFilters: [IsNotNull(job), EqualTo(job,services)]" in plan
    assert "ReadSchema: struct<job:string,instance:string,ts:timestamp,up:double>" in plan
    wc = _plan(text.word_count(spark, sf))
    assert "ReadSchema: struct<value:string>" in wc


def test_word_count_combines_before_the_shuffle(spark, sf):
    plan = _plan(text.word_count(spark, sf).select("word", "count"))
    assert plan.count("HashAggregate") >= 2 and "partial_count" in plan
