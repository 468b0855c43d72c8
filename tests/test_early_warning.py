"""Labels that look ahead against a plain computation, the split by time, and the whole job."""

import os
import random
import tempfile
from datetime import datetime, timedelta

import pytest

from triagewatch import jobs
from triagewatch.operators import early_warning as EW

T0 = datetime(2026, 6, 1)
HOUR = timedelta(minutes=60)


def made_up_scores(spark, rows):
    return spark.createDataFrame(rows, "alert_id string, analyst_id string, triage_ts timestamp, closure_ts timestamp, afi_score double")


def test_outcome_equals_a_plain_search_ahead(spark):
    rng = random.Random(4)
    rows = []
    for i in range(500):
        # whole minutes, so that many alerts are exactly an hour apart or closed at once
        closure = T0 + timedelta(minutes=rng.randrange(3000))
        rows.append((f"X{i}", rng.choice("AB"), closure - timedelta(minutes=1), closure, rng.choice((20.0, 50.0, 70.0, 70.0, 70.5))) if rng.random() < 0.3
                    else (f"X{i}", rng.choice("ABC"), closure, closure, 40.0))
    got = {r.alert_id: r.outcome for r in EW.fatigue_ahead(made_up_scores(spark, rows)).collect()}
    want = {r[0]: int(any(q[1] == r[1] and q[4] > 70 and r[3] < q[3] <= r[3] + HOUR for q in rows)) for r in rows if r[4] <= 70}
    assert got == want and 0 < sum(want.values()) < len(want)


def test_rows_keep_their_scores_while_outcomes_are_found(spark):
    log = made_up_scores(spark, [(f"X{i}", "A", T0, T0 + timedelta(minutes=i), 60.0 + i) for i in range(20)])
    ahead = EW.fatigue_ahead(log)
    assert ahead.columns == [*log.columns, "outcome"]
    assert sorted(r[:5] for r in ahead.collect()) == sorted(tuple(r) for r in log.where("afi_score <= 70").collect())
    assert "Join" not in ahead._jdf.queryExecution().optimizedPlan().toString()


def test_split_leaves_no_outcome_that_the_shift_decides(spark):
    log = made_up_scores(spark, [(f"X{i}", "A", T0, T0 + timedelta(minutes=30 * i), 10.0) for i in range(60)])
    past, shift = EW.split_by_time(EW.fatigue_ahead(log), log)
    last = T0 + timedelta(minutes=30 * 59)
    assert max(r.closure_ts for r in past.collect()) < last - 9 * HOUR
    rows = shift.collect()
    assert min(r.closure_ts for r in rows) == last - 8 * HOUR
    assert {r.closure_ts for r in rows if r.outcome is None} == {last - timedelta(minutes=30), last}
    assert [x.count() for x in EW.split_by_time(EW.fatigue_ahead(log.limit(0)), log.limit(0))] == [0, 0]


def test_area_under_roc_counts_pairs(spark):
    rows = [(1, 0.9), (1, 0.4), (0, 0.4), (0, 0.1), (0, 0.1), (None, 0.5)]
    pairs = [1.0 if a > b else 0.5 if a == b else 0.0 for x, a in rows if x == 1 for y, b in rows if y == 0]
    assert EW.area_under_roc(spark.createDataFrame(rows, "label int, risk_prob double")) == pytest.approx(sum(pairs) / len(pairs))
    assert EW.area_under_roc(spark.createDataFrame(rows[:2], "label int, risk_prob double")) is None


def test_warnings_of_the_stored_log(spark, data_dir):
    rows = jobs.fatigue_early_warning(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert rows and all(0 <= r.risk_prob <= 1 and r.risk_pred == (r.risk_prob > 0.5) for r in rows)
    assert len({(r.alert_id, r.analyst_id, r.triage_ts) for r in rows}) == len(rows)
