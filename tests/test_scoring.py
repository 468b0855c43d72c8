"""Scoring expressions: z-scores, logistic, night factor, bands, missing profiles."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from triagewatch.functions import stats
from triagewatch.operators import baselines as BL
from triagewatch.operators import cleaning as C
from triagewatch.operators import scoring as SC
from triagewatch.operators import signals as SG
from triagewatch.schema import BASELINES_SCHEMA
from tests.fixtures import T0, log_frame, log_row


def test_zscore_and_sigmoid_values(spark):
    row = spark.range(1).select(
        stats.zscore(F.lit(10.0), F.lit(6.0), F.lit(2.0)).alias("a"),
        stats.zscore(F.lit(4.0), F.lit(6.0), F.lit(2.0), negate=True).alias("b"),
        stats.zscore(F.lit(4.0), F.lit(6.0), F.lit(0.0)).alias("c"),
        stats.sigmoid(F.lit(0.0)).alias("d"),
    ).collect()[0]
    assert (row.a, row.b, row.c, row.d) == (2.0, 1.0, 0.0, 0.5)


def test_bands_differ_between_report_and_engine(spark):
    scores = [49, 49.5, 50, 69, 69.5, 70, 89, 89.5, 90]
    df = spark.createDataFrame([(float(s),) for s in scores], "s double")
    got = df.select("s", stats.band_report(F.col("s")).alias("r"), stats.band_engine(F.col("s")).alias("e")).collect()
    rep = {r.s: (r.r, r.e) for r in got}
    assert rep[49.5] == ("NOMINAL", "ELEVATED")
    assert rep[69.5] == ("ELEVATED", "HIGH")
    assert rep[89.5] == ("HIGH", "CRITICAL")
    assert rep[90.0] == ("CRITICAL", "CRITICAL")


def test_erfc_accuracy(spark):
    import math

    zs = [0.1, 0.5, 1.0, 1.96, 3.0, 5.0, 8.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = df.select("z", stats.two_sided_normal_p(F.col("z")).alias("p")).collect()
    for r in got:
        assert r.p == pytest.approx(math.erfc(r.z / math.sqrt(2)), rel=2e-7)


def _profiles(spark, rows):
    return BL.current_baselines(spark.createDataFrame(rows, BASELINES_SCHEMA))


def test_night_factor_hours_and_missing_profile(spark):
    hours = [1, 2, 6, 7]
    rows = [log_row(analyst="A1", alert=f"N{h}", closure=datetime(2026, 6, 20, h, 59 if h in (1, 6) else 0, tzinfo=T0.tzinfo))
            for h in hours]
    rows.append(log_row(analyst="NOPROFILE", alert="U1"))
    clean = C.clean_log(log_frame(spark, rows))
    prof = _profiles(spark, [("A1", datetime(2026, 1, 1), 180.0, 60.0, 0.05, 0.02, 6.0, 1.0, 0.0, 1.0)])
    scores = SC.score_table(SC.signal_table(clean, prof), prof)
    got = {r.alert_id: r for r in scores.select("alert_id", "night", "afi_score", "has_profile").collect()}
    assert [got[f"N{h}"].night for h in hours] == [False, True, True, False]
    assert got["U1"].afi_score == 0.0 and not got["U1"].has_profile
    assert all(0 <= r.afi_score <= 100 for r in got.values())


def test_alerts_are_exchanged_once_for_all_signals(spark):
    clean = C.clean_log(log_frame(spark, [log_row(analyst="A1", alert="X1")])).localCheckpoint()
    plan = SC.signal_sums(clean)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_scores_of_a_whole_log_match_signals_and_scores_one_by_one(spark):
    rows = [log_row(analyst=f"A{i % 2}", alert=f"X{i:02d}", closure=T0 + timedelta(minutes=47 * i)) for i in range(40)]
    clean = C.clean_log(log_frame(spark, rows))
    prof = _profiles(spark, [("A1", datetime(2026, 1, 1), 180.0, 60.0, 0.05, 0.02, 6.0, 1.0, 0.0, 1.0)])
    want = SC.scored_alerts(SC.score_table(SC.signal_table(clean, prof), prof)).orderBy("alert_id").collect()
    stored = SC.score_log(SG.without_notes(clean), prof)
    assert "notes" not in stored.columns and len(want) == 40
    assert SC.scored_alerts(stored).orderBy("alert_id").collect() == want


def test_scores_leave_behind_what_only_signals_need(spark):
    rows = [log_row(analyst="A1", alert=f"X{i}", closure=T0 + timedelta(hours=5 * i)) for i in range(4)]
    clean = C.clean_log(log_frame(spark, rows))
    prof = _profiles(spark, [("A1", datetime(2026, 1, 1), 180.0, 60.0, 0.05, 0.02, 6.0, 1.0, 0.0, 1.0)])
    scores = SC.score_table(SC.signal_table(clean, prof), prof)
    assert not {"notes", "seq", "ingested_at"} & set(scores.columns)
    got = scores.orderBy("closure_ts").collect()
    assert [r.afi_lag1 for r in got] == [50.0, *(r.afi_score for r in got[:3])]
    assert [r.afi_lag2 for r in got] == [50.0, 50.0, *(r.afi_score for r in got[:2])]


def test_entropy_of_switches_is_computed_in_generated_code(spark):
    switches = [1, 4, None, 2, 9, 7]
    rows = [log_row(alert=f"X{i}", closure=T0 + timedelta(minutes=i), switches=s) for i, s in enumerate(switches)]
    rows.append(log_row(alert="X9", closure=T0 + timedelta(hours=5), switches=0))
    x = SC.signal_sums(C.clean_log(log_frame(spark, rows)))
    assert "lambdafunction" not in x._jdf.queryExecution().optimizedPlan().toString()
    got = [r.contextual_entropy for r in x.orderBy("closure_ts").collect()]
    # weights 1; 1 4; 1 4 1; 1 4 1 2; then the first five, 1 4 1 2 9; and no switches at all
    assert got == [0.0, 0.72, 1.25, 1.75, 1.82, 1.82, 0.5]
