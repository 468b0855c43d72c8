"""Whole jobs: ingestion reruns skip ingested files; the batch run is repeatable."""

import os
import tempfile

import pandas as pd

from triagewatch.plans import ingest
from triagewatch.schema import EXPORT_FILES_SCHEMA
from triagewatch.sources.tables import read_alert_log

HEADER = ("alert_id,analyst_id,triage_timestamp,closure_timestamp,closure_type,severity_assigned,"
          "severity_verified,enrichment_actions,escalation_flag,notes")
GOOD = HEADER + "\nALERT_1,ANALYST_1,2026-06-20T10:00:00Z,2026-06-20T10:03:00Z,dismissed,low,low,2,False,ok\n"
BAD = HEADER + "\nALERT_2,ANALYST_1,2026-06-20T10:00:00Z,2026-06-20T10:03:00Z,dismissed,low,low,-1,False,ok\n"


def test_ingestion_rerun_skips_ingested_files(spark):
    out = tempfile.mkdtemp(prefix="tw-ingest-test-")
    first = spark.createDataFrame(
        [("landing/a/analyst_logs_1.csv", "csv", None, GOOD), ("landing/a/analyst_logs_2.csv", "csv", None, BAD)],
        EXPORT_FILES_SCHEMA)
    st1 = {r.file_path: r.status for r in ingest.ingest_exports(spark, first, out).collect()}
    assert st1 == {"landing/a/analyst_logs_1.csv": "accepted", "landing/a/analyst_logs_2.csv": "rejected"}
    more = first.unionByName(spark.createDataFrame(
        [("landing/b/analyst_logs_3.xlsx", "xlsx", None, GOOD)], EXPORT_FILES_SCHEMA))
    st2 = {r.file_path: r.status for r in ingest.ingest_exports(spark, more, out).collect()}
    assert st2["landing/b/analyst_logs_3.xlsx"] == "unsupported" and len(st2) == 3
    log = spark.read.parquet(os.path.join(out, "log"))
    assert [r.alert_id for r in log.collect()] == ["ALERT_1"]
