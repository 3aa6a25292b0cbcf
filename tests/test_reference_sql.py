"""Jobs agree with their reference SQL on the small tables and on the odd ones."""

from __future__ import annotations

import pytest

from tests.compare import compare, duck_connection
from segwatch.plans import jobs
from segwatch.plans.reference_sql import oracle_queries

JOBS = {
    "scan_facts": jobs.scan_facts,
    "derive_dimensions": jobs.derive_dimensions_job,
    "bank_code": jobs.bank_code,
    "postal_region": jobs.postal_region,
    "email_domain": jobs.email_domain,
    "to_day": jobs.to_day_job,
    "canonical_keys": jobs.canonical_keys,
    "signed_split": jobs.signed_split,
    "join_risk": jobs.join_risk,
    "date_range_filter": jobs.date_range_filter,
    "discover_pairs": jobs.discover_pairs,
    "retained_dimensions": jobs.retained_dimensions,
    "pair_stats": jobs.pair_stats,
    "pair_daily_stats": jobs.pair_daily_stats,
    "pair_active_days": jobs.pair_active_days,
    "series_days": jobs.series_days,
    "attach_active_days": jobs.attach_active_days,
    "series_coverage": jobs.series_coverage,
    "coverage_histogram": jobs.coverage_histogram,
    "top_series": jobs.top_series,
    "select_series": jobs.select_series,
    "densify_calendar": jobs.densify_calendar,
    "daily_totals": jobs.daily_totals,
    "widen_overall": jobs.widen_overall,
    "panel_shape": jobs.panel_shape,
    "preprocess_series": jobs.preprocess_series,
    "positive_shift": jobs.positive_shift,
    "order_series": jobs.order_series,
    "top_residual_segment_days": jobs.top_residual_segment_days,
    "sequence_windows": jobs.sequence_windows,
    "next_step_targets": jobs.next_step_targets,
    "unique_key_violations": jobs.unique_key_violations,
    "risk_key_duplicates": jobs.risk_key_duplicates,
}


@pytest.fixture(scope="module")
def connections(small_dir, odd_dir):
    return {"small": (small_dir, duck_connection(small_dir)), "odd": (odd_dir, duck_connection(odd_dir))}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, connections, which, name):
    folder, con = connections[which]
    problems = compare(JOBS[name](spark, folder), con, oracle_queries()[name])
    assert not problems, "\n".join(problems)
