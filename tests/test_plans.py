"""Plan shape: native expressions up to the model, pruned scans, bounded broadcasts."""

from __future__ import annotations

from segwatch.plans import jobs
from segwatch.plans.build import PanelBuild


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_residual_plan_runs_without_python(spark, small_dir):
    plan = _plan(jobs.top_residual_segment_days(spark, small_dir))
    for op in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert op not in plan


def test_scoring_plan_leaves_the_jvm_only_for_the_model(spark, small_dir):
    plan = _plan(jobs.scored_frame(spark, small_dir))
    assert "BatchEvalPython" not in plan
    assert plan.count("MapInArrow") >= 1


def test_fact_scan_reads_only_needed_columns(spark, small_dir):
    b = PanelBuild.from_folder(spark, small_dir)
    plan = b.totals._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<recorded_date:timestamp_ntz,total_price_ttc:decimal(18,2)>" in plan


def test_date_filter_reaches_the_scan(spark, small_dir):
    df = jobs.date_range_filter(spark, small_dir)
    assert "PushedFilters: [IsNotNull(recorded_date)" in _plan(df)
