"""Report and advice tables on made-up scored rows."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from triagewatch.operators import degradation as D
from triagewatch.operators import reports as R
from triagewatch.operators.scoring import SCORED_COLUMNS

T0 = datetime(2026, 6, 30, 0, 0, 0)
SCHEMA = ("alert_id string, analyst_id string, triage_ts timestamp, closure_ts timestamp, siem_provider string, "
          "closure_type string, mitre_tactic string, triage_interval double, uninvestigated_closures bigint, "
          "enrichment_depth double, escalation_deviations double, hourly_closure_rate double, "
          "automation_bias_index double, context_switch_count double, contextual_entropy double, "
          "mitre_workload double, afi_score double, fatigue_velocity double, fatigue_acceleration double, "
          "hep_score double, burnout_risk_index double, financial_risk_exposure double")


def row(alert, analyst, minutes, afi, tactic="Impact", hep=None, dollars=None, switches=3.0):
    c = T0 + timedelta(minutes=minutes)
    return (alert, analyst, c - timedelta(seconds=120), c, "S", "dismissed", tactic, 120.0, 0, 4.0, 0.0, 1.0,
            0.0, switches, 2.0, 30.0, float(afi), 0.0, 0.0, hep, 10.0, dollars)


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        row("a1", "A", 0, 40), row("a2", "A", 600, 95, hep=12.5, dollars=100.0),  # A: latest row in the 8h window
        row("b1", "B", 10, 60, tactic="Execution"),  # B: only old rows, falls back to overall
        row("c1", "C", 560, 72, tactic="Execution"), row("c2", "C", 570, 50, tactic=None),
        row("c3", "C", 590, 10, tactic="Impact"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    assert df.columns == SCORED_COLUMNS
    return df


def test_report_window_modes(scored):
    assert R.report_window(scored, "8h").count() == 4
    assert R.report_window(scored, "all").count() == 6
    with pytest.raises(ValueError):
        R.report_window(scored, "1h")


def test_focus_record_falls_back_to_latest_overall(scored):
    f = {r.analyst_id: r for r in R.focus_record(scored, "8h").collect()}
    assert f["A"].focus_afi == 95 and f["B"].focus_afi == 60 and f["C"].focus_afi == 10
    m = {r.analyst_id: r.focus_afi for r in R.focus_record(scored, "all").collect()}
    assert m["C"] == pytest.approx(44.0)


def test_recommendations_and_payloads(spark, scored):
    focus = R.focus_record(scored, "8h")
    empty = spark.createDataFrame([], "Timestamp string, Analyst string, Signal string, Deviation double, "
                                      "p_value double, State string")
    recs = {r.analyst_id: r for r in R.recommendations(focus, R.recommendation_warnings(empty)).collect()}
    assert (recs["A"].state, recs["A"].autonomy_level, recs["A"].action_count) == ("CRITICAL", 3, 3)
    assert (recs["C"].state, recs["C"].action_count, recs["C"].hep) == ("NOMINAL", 2, 2.0)
    assert recs["A"].hep == pytest.approx(min(99.9, round(2 * 2.718281828459045 ** (45 / 25), 2)), abs=0.01)
    flags = spark.createDataFrame([("B", 1)], "analyst_id string, prediction_flag int")
    pay = {r.analyst_id: r for r in R.rebalance_payload(focus, flags).collect()}
    a = json.loads(pay["A"].payload)
    assert pay["A"].trigger and pay["A"].rest_minutes == 20 and a["action"] == "pause_high_severity_assignment"
    assert a["timestamp"] == "2026-06-30T10:00:00Z" and a["fatigue_index"] == 95.0
    assert pay["B"].trigger and pay["B"].rest_minutes == 0 and json.loads(pay["B"].payload)["predictive_flag"] == 1
    assert not pay["C"].trigger
    recs_df = R.recommendations(focus, R.recommendation_warnings(empty))
    panel = {r.analyst_id: r for r in R.panel_payload(recs_df, focus, scored, "8h").collect()}
    assert panel["A"].show_payload and panel["A"].hep_shown == 12.5 and panel["A"].dollars_shown == 100.0
    assert panel["B"].dollars_shown == pytest.approx(60 * 44.5)


def test_warnings_order_and_kinds(spark):
    an = spark.createDataFrame(
        [("2026-06-30T09:00:00Z", "A", "Enrichment Depth", -3.456, 0.00012, "CRITICAL"),
         ("2026-06-30T08:00:00Z", "A", "Triage Interval", 2.5, 0.01, "HIGH")],
        "Timestamp string, Analyst string, Signal string, Deviation double, p_value double, State string")
    flags = spark.createDataFrame([("A", 1)], "analyst_id string, prediction_flag int")
    w = [(r.warning_no, r.kind, r.detail) for r in R.recommendation_warnings(an, flags).orderBy("warning_no").collect()]
    assert w == [(1, "triage_elongation", "z=2.50, p=0.0100"), (2, "enrichment_drop", "z=-3.46, p=0.0001"),
                 (3, "predictive", "")]


@pytest.fixture(scope="module")
def anomalies(spark):
    return spark.createDataFrame(
        [("2026-06-30T00:10:00Z", "B", "Enrichment Depth", -2.5, 0.01, "HIGH"),
         ("2026-06-30T10:00:00Z", "A", "Enrichment Depth", -3.5, 0.001, "CRITICAL"),
         ("2026-06-30T09:00:00Z", "A", "Enrichment Depth", -1.5, 0.04, "ELEVATED")],
        "Timestamp string, Analyst string, Signal string, Deviation double, p_value double, State string")


@pytest.fixture(scope="module")
def risks(scored):
    return scored.withColumn("risk_prob", F.col("afi_score") / 100).withColumn("risk_pred", (F.col("afi_score") > 55).cast("int"))


def test_shift_kpis(scored, anomalies):
    inside = D.anomalies_in_window(anomalies, scored, "8h")
    assert {r.State for r in inside.collect()} == {"CRITICAL", "ELEVATED"}
    assert tuple(R.shift_kpis(R.report_window(scored, "8h"), inside).first()) == (4, 2, 52.5, "ELEVATED", 120.0, 100.0, 4.0, 30.0)
    assert tuple(R.shift_kpis(scored.limit(0), inside.limit(0)).first()) == (0, 0, 0.0, "NOMINAL", 0.0, 0.0, 0.0, 0.0)


def test_anomaly_log_and_markers(scored, anomalies):
    log = sorted((r.position, r.Analyst, r.State) for r in D.anomaly_log(anomalies.repartition(3)).collect())
    assert log == [(1, "A", "CRITICAL"), (2, "A", "ELEVATED"), (3, "B", "HIGH")]
    marks = {(r.alert_id, r.chart_signal, r.State, r.value) for r in R.anomaly_markers(anomalies, scored).collect()}
    assert marks == {("a2", "Enrichment Depth", "CRITICAL", 4.0), ("b1", "Enrichment Depth", "HIGH", 4.0)}


def test_chosen_analysts_fall_back_to_all_their_rows(scored):
    got = {(r.alert_id, r.from_window) for r in R.focus_analyst(scored, "8h", ["A", "B"]).collect()}
    assert got == {("a2", True), ("b1", False)}


def test_tactic_entropy(scored):
    t = {r.analyst_id: r for r in R.tactic_entropy(scored).collect()}
    assert t["C"].window_rows == 3 and t["C"].tactic_entropy == pytest.approx(1.0)
    assert t["A"].window_rows == 1 and t["A"].tactic_entropy == 0.0


def test_arrival_lateness_out_of_order(spark):
    rows = [("x1", "A", T0, T0 + timedelta(minutes=30), T0 + timedelta(minutes=31)),
            ("x2", "A", T0, T0 + timedelta(minutes=10), T0 + timedelta(hours=3))]
    clean = spark.createDataFrame(rows, "alert_id string, analyst_id string, triage_ts timestamp, "
                                        "closure_ts timestamp, ingested_at timestamp")
    r = R.arrival_lateness(clean).collect()[0]
    assert (r.rows, r.late_rows, r.out_of_order) == (2, 1, 1)
    assert r.max_delay_seconds == pytest.approx(170 * 60)
