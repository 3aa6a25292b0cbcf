"""Stored files must have the declared columns, each on its own."""

from __future__ import annotations

import pytest

from segwatch.plans import jobs
from segwatch.sources.tables import FINANCIAL_RISK_SCHEMA, SCORING_ORDERS_SCHEMA, SchemaMismatch


@pytest.mark.parametrize("name, schema, lost", [
    ("financial_risk", FINANCIAL_RISK_SCHEMA, "mtt_rk_12"), ("scoring_orders", SCORING_ORDERS_SCHEMA, "zipcode"),
])
def test_one_file_without_a_column_fails_the_read(spark, tmp_path, name, schema, lost):
    for other, own in (("financial_risk", FINANCIAL_RISK_SCHEMA), ("scoring_orders", SCORING_ORDERS_SCHEMA)):
        spark.createDataFrame([], own).coalesce(1).write.parquet(str(tmp_path / f"{other}.parquet"))
    jobs.ingest_scoring_orders(spark, str(tmp_path))
    spark.createDataFrame([], schema).drop(lost).coalesce(1).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(SchemaMismatch, match=lost):
        jobs.ingest_scoring_orders(spark, str(tmp_path))


def test_another_type_fails_the_read(spark, tmp_path):
    path = str(tmp_path / "scoring_orders.parquet")
    spark.createDataFrame([], SCORING_ORDERS_SCHEMA).selectExpr("* EXCEPT (order_id)", "cast(order_id AS int) order_id").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="order_id"):
        jobs.scan_facts(spark, str(tmp_path))
