"""Jobs store their results, and a rerun leaves the same tables."""

import os

import pytest
from pyspark.sql import functions as F

from tests.fixtures import T0, log_frame, log_row
from triagewatch import jobs
from triagewatch.sources import sinks


@pytest.mark.parametrize("name,table", [
    ("clean_alert_log", "clean_log"), ("quarantine_rows", ""), ("scored_alerts", ""), ("degradation_anomalies", ""),
    ("rebalance_payload", "rebalance_payload"), ("baseline_profiles", "")])
def test_job_stores_what_it_returns(spark, data_dir, name, table):
    base = os.path.join(data_dir, "sf0.001")
    path = os.path.join(jobs.job_dir(spark, name, base), table)
    for _ in range(2):
        rows = getattr(jobs, name)(spark, base)
        stored = spark.read.parquet(path).select(*rows.columns)
        assert stored.count() == rows.count()
        assert stored.exceptAll(rows).isEmpty()


def test_busy_day_becomes_several_sorted_files(spark, tmp_path):
    rows = log_frame(spark, [log_row(analyst=f"A{i % 7}", alert=f"X{i}") for i in range(400)]).withColumn(
        "closure_ts", F.to_timestamp("closure_timestamp"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = sinks.write_by_date(rows, str(tmp_path / "log"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = list((tmp_path / "log").glob(f"closure_date={T0:%Y-%m-%d}/*.parquet"))
    assert len(files) > 1 and table.count() == 400
    for file in files:
        analysts = [r.analyst_id for r in spark.read.parquet(str(file)).collect()]
        assert analysts == sorted(analysts)
