"""The command-line entry lists every job and stores a job's result."""

from __future__ import annotations

from segwatch.__main__ import available_jobs, main


def test_every_job_is_listed(capsys):
    jobs = available_jobs()
    for name in ("scan_facts", "derive_dimensions", "to_day", "score_segment_days", "stream_daily_totals"):
        assert name in jobs
    assert "training_quality" not in jobs
    assert main(["--list"]) == 0
    assert "top_residual_segment_days" in capsys.readouterr().out


def test_a_job_result_is_stored(spark, small_dir, tmp_path):
    out = str(tmp_path / "totals")
    assert main(["daily_totals", small_dir, out]) == 0
    assert spark.read.parquet(out).count() > 0
