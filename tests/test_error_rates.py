"""Error rates by fatigue score against plain computations, and what versions count as overturned."""

import random
import tempfile
from datetime import timedelta

import pytest

from tests.fixtures import T0, log_frame, log_row
from triagewatch.operators import cleaning as C
from triagewatch.operators import error_rates as ER
from triagewatch.plans.recalibration import recalibrate_errors


def nearest_rising(weights, values):
    """Highest of the lowest means of stretches around each place: the closest series that never falls."""
    def mean(a, b):
        return sum(w * v for w, v in zip(weights[a:b], values[a:b], strict=True)) / sum(weights[a:b])
    n = len(values)
    return [max(min(mean(a, b) for b in range(i + 1, n + 1)) for a in range(i + 1)) for i in range(n)]


@pytest.mark.parametrize("seed", range(3))
def test_curve_is_the_nearest_one_that_never_falls(spark, seed):
    rng = random.Random(seed)
    rows = [(p, float(rng.randrange(100)), rng.random() < (p / 150 if seed else 0.3))
            for p in rng.sample(range(101), 25) for _ in range(rng.randrange(1, 30))]
    got = ER.error_curve(spark.createDataFrame(rows, "point int, error_percent double, overturned boolean")).orderBy("point").collect()
    own = {p: [r for r in rows if r[0] == p] for p in sorted({r[0] for r in rows})}
    assert [(r.point, r.alerts, r.overturned) for r in got] == [(p, len(q), sum(x[2] for x in q)) for p, q in own.items()]
    assert [r.predicted_hep for r in got] == pytest.approx([sum(x[1] for x in q) / len(q) for q in own.values()])
    observed = [100 * r.overturned / r.alerts for r in got]
    assert [r.observed_hep for r in got] == pytest.approx(observed)
    assert [r.calibrated_hep for r in got] == pytest.approx(nearest_rising([r.alerts for r in got], observed), abs=1e-9)


def test_only_another_closure_type_overturns(spark):
    later = T0 + timedelta(days=1)
    raw = log_frame(spark, [
        log_row(alert="once"), log_row(alert="again"), log_row(alert="again", ingested=later, notes="new"),
        log_row(alert="turned"), log_row(alert="turned", closure_type="escalated", ingested=later),
        log_row(alert="typo"), log_row(alert="typo", closure_type="Escalated", ingested=later),  # not a valid version
        log_row("A2", "turned")])
    valid = C.valid_rows(raw)
    assert [(r.alert_id, r.analyst_id) for r in ER.overturned_alerts(valid).collect()] == [("turned", "A1")]

    # made-up scores; A2 has no profile
    scores = C.clean_log(raw).selectExpr(
        "*", "analyst_id = 'A1' as has_profile", "if(alert_id = 'turned', 80.5, 20.9D) as afi_score",
        "2.0D as context_switching", "0.0D as automation_bias_index")
    out = tempfile.mkdtemp(prefix="run-errors-")
    got = recalibrate_errors(scores, valid, out).orderBy("point").collect()
    assert [(r.point, r.alerts, r.overturned, r.observed_hep, r.calibrated_hep) for r in got] == [
        (20, 3, 0, 0, 0), (80, 1, 1, 100, 100)]
    corrected = spark.read.parquet(out + "/corrected").collect()
    assert {r.alert_id: r.calibrated_hep for r in corrected} == {"once": 0, "again": 0, "typo": 0, "turned": 100}
    assert recalibrate_errors(scores.limit(0), valid, out).collect() == []
