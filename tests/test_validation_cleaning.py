"""Validation rules, quarantine reasons and the clean log's version choice (made-up rows)."""

from datetime import timedelta

from pyspark.sql import functions as F

from triagewatch.operators import cleaning as C
from triagewatch.operators import validation as V
from tests.fixtures import T0, log_frame, log_row


def bad_rows():
    return [
        log_row(alert="OK1"),
        log_row(alert="E1", enrichment=None),
        log_row(alert="E2", escalated=None),
        log_row(alert="E3", analyst=None),
        log_row(alert="E4", closure_type="Dismissed "),
        log_row(alert="E5", enrichment=-1),
        log_row(alert="E6", closure_text="2026-06-31T25:61:00Z"),
        log_row(alert="E7", triage_text=""),
        log_row(alert="N1", notes=None),
        log_row(alert="E8", closure_type="auto_closed", enrichment=-3),
    ]


def test_validation_report_counts_and_first_failing(spark):
    rep = {r.rule: r for r in V.validation_report(log_frame(spark, bad_rows())).collect()}
    assert rep["enrichment_not_integer"].violations == 1 and rep["enrichment_not_integer"].first_failing
    assert rep["flag_not_boolean"].violations == 1
    assert rep["required_null"].violations == 1
    assert rep["notes_filled"].violations == 1 and not rep["notes_filled"].is_error
    assert rep["bad_domain"].violations == 2
    assert rep["negative_enrichment"].violations == 2
    assert rep["bad_timestamp"].violations == 2
    assert sum(r.first_failing for r in rep.values()) == 1


def test_quarantine_reasons_are_sorted_rule_lists(spark):
    q = {r.alert_id: r.reasons for r in V.quarantine_rows(log_frame(spark, bad_rows())).collect()}
    assert "OK1" not in q and "N1" not in q
    assert q["E8"] == ["bad_domain", "negative_enrichment"]
    assert q["E3"] == ["required_null"]
    assert q["E7"] == ["bad_timestamp"]


def test_clean_log_keeps_latest_version_and_fills_notes(spark):
    rows = [
        log_row(alert="A", notes="first", ingested=T0 + timedelta(minutes=1)),
        log_row(alert="A", notes="corrected", closure_type="escalated", ingested=T0 + timedelta(minutes=5)),
        log_row(alert="A", notes="corrected", closure_type="escalated", ingested=T0 + timedelta(minutes=5)),
        log_row(alert="B", notes=None),
        log_row(alert="C", triage_text="2026-06-20T09:57:00+00:00"),
        log_row(alert="C", triage_text="2026-06-20T09:57:00.000Z", ingested=T0 + timedelta(hours=1)),
    ]
    clean = {r.alert_id: r for r in C.clean_log(log_frame(spark, rows)).collect()}
    assert len(clean) == 3
    assert clean["A"].notes == "corrected" and clean["A"].closure_type == "escalated"
    assert clean["B"].notes == ""


def test_offsets_are_read_as_utc(spark):
    rows = [log_row(alert="Z", closure_text="2026-06-20T12:30:00+02:30", triage_text="2026-06-20T09:59:00Z")]
    r = C.clean_log(log_frame(spark, rows)).collect()[0]
    assert r.closure_ts.strftime("%H:%M") == "10:00"


def test_valid_times_are_matched_once_and_read_whatever_their_form(spark):
    texts = ["2026-06-20T10:00:00Z", "2026-06-20T10:00:00.250Z", "2026-06-20T12:00:00+02:00", "2026-02-30T10:00:00Z",
             "2026-06-20", "2026-06-20 10:00:00"]
    rows = [log_row(alert=f"X{i}", closure_text=text) for i, text in enumerate(texts)]
    valid = C.valid_rows(log_frame(spark, rows))
    assert valid._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 2
    got = {r.alert_id: r.micros for r in valid.select("alert_id", F.unix_micros("closure_ts").alias("micros")).collect()}
    start = int(T0.timestamp()) * 1_000_000
    assert got == {"X0": start, "X1": start + 250_000, "X2": start}
