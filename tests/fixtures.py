"""Small hand-built inputs for the tests (all made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from triagewatch.schema import ALERT_LOG_SCHEMA

T0 = datetime(2026, 6, 20, 10, 0, 0, tzinfo=timezone.utc)


def iso(dt: datetime) -> str:
    return dt.strftime("%Y-%m-%dT%H:%M:%SZ")


def log_row(analyst="A1", alert="X1", closure=T0, triage_seconds=180, closure_type="dismissed",
            severity="low", enrichment=5, escalated=False, ai=0, switches=2, tactic="Execution",
            notes="checked", ingested=None, triage_text=None, closure_text=None):
    """One raw alert-log row (made-up values)."""
    triage = closure - timedelta(seconds=triage_seconds)
    return (
        alert, analyst, "Test SIEM",
        triage_text if triage_text is not None else iso(triage),
        closure_text if closure_text is not None else iso(closure),
        closure_type, severity, severity, enrichment, escalated, ai, switches, tactic, notes,
        (ingested or closure + timedelta(seconds=30)).replace(tzinfo=None),
    )


def log_frame(spark, rows):
    return spark.createDataFrame(rows, ALERT_LOG_SCHEMA)
