"""Degradation on a made-up fatigued shift: enrichment drops to zero in the active hours."""

import math
import random
from collections import Counter
from datetime import timedelta

import pandas as pd

from triagewatch.operators import baselines as BL
from triagewatch.operators import cleaning as C
from triagewatch.operators import degradation as D
from triagewatch.schema import BASELINES_SCHEMA
from tests.fixtures import T0, log_frame, log_row


def fatigued_shift(spark):
    rows = []
    for i in range(40):  # history around 6 actions per alert
        rows.append(log_row(alert=f"H{i:02d}", closure=T0 + timedelta(minutes=20 * i), enrichment=5 + i % 3))
    start = T0 + timedelta(days=1)
    for i in range(8):  # active hour: quick shortcut closures with no enrichment
        rows.append(log_row(alert=f"A{i}", closure=start + timedelta(minutes=6 * i), enrichment=0 if i % 4 else 1,
                            closure_type="dismissed", notes=" "))
    return C.clean_log(log_frame(spark, rows))


def test_fatigued_shift_raises_an_anomaly(spark):
    clean = fatigued_shift(spark)
    windows = D.degradation_windows(clean).toPandas()
    assert len(windows) == 4  # active rows whose frame holds at least five rows
    prof = BL.current_baselines(spark.createDataFrame([], BASELINES_SCHEMA))
    states = D.degradation_states(D.degradation_windows(clean), prof).toPandas()
    assert len(states) == 4 and set(states.state) == {"CRITICAL"}
    anomalies = D.degradation_anomalies(D.degradation_states(D.degradation_windows(clean), prof)).collect()
    assert len(anomalies) == 1 and anomalies[0].Signal == "Enrichment Depth"
    assert anomalies[0].Timestamp.endswith("Z")


def test_closure_rates_match_brute_force(spark):
    rng = random.Random(3)
    times = [("calm", T0 + timedelta(hours=8))]  # the latest closure ends the shift
    for analyst, first, least, most in (("calm", -40, 1, 3), ("busy", -40, 8, 12), ("new", -4, 1, 3)):
        for hour in range(first, 8):
            closures = rng.randint(least, most) if hour >= 0 else rng.randint(1, 3)
            times += [(analyst, T0 + timedelta(hours=hour, seconds=rng.randrange(3600))) for _ in range(closures)]
    clean = spark.createDataFrame(times, "analyst_id string, closure_ts timestamp").repartition(3)
    got = {r.analyst_id: r for r in D.alert_rate_anomalies(clean).collect()}
    assert set(got) == {"calm", "busy"} and got["busy"].anomaly
    for analyst, r in got.items():
        hours = Counter(min((t - T0) // timedelta(hours=1), 7) for a, t in times if a == analyst)
        w, h = [n for hour, n in hours.items() if hour >= 0], [n for hour, n in hours.items() if hour < 0]
        n1, n2, n = len(w), len(h), len(w) + len(h)
        u1 = sum((x > y) + 0.5 * (x == y) for x in w for y in h)
        ties = sum(t ** 3 - t for t in Counter(w + h).values())
        z = (max(u1, n1 * n2 - u1) - n1 * n2 / 2 - 0.5) / math.sqrt(n1 * n2 / 12 * (n + 1 - ties / (n * (n - 1))))
        p = min(1.0, math.erfc(z / math.sqrt(2)))
        assert (r.n1, r.n2, r.u1) == (n1, n2, u1) and abs(r.p_value - p) < 5.1e-5
        assert abs(r.window_mean - sum(w) / n1) < 1e-9 and abs(r.history_mean - sum(h) / n2) < 1e-9
        assert r.anomaly == (p < 0.05 and sum(w) / n1 > sum(h) / n2)
    assert D.alert_rate_anomalies(clean.limit(0)).collect() == []


def test_windows_match_brute_force(spark):
    clean = fatigued_shift(spark)
    got = D.degradation_windows(clean).toPandas()
    pdf = clean.toPandas()
    start = pdf.closure_ts.max() - pd.Timedelta(hours=8)
    hist = pdf[pdf.closure_ts < start].enrichment_actions.to_numpy()
    for r in got.itertuples():
        win = pdf[(pdf.closure_ts > r.closure_ts - pd.Timedelta(hours=1)) & (pdf.closure_ts <= r.closure_ts)]
        w = win.enrichment_actions.to_numpy()
        u1 = sum((x > hist).sum() + 0.5 * (x == hist).sum() for x in w)
        assert r.n1 == len(w) and r.n2 == len(hist) and r.u1 == u1
        pooled = pd.Series(list(w) + list(hist)).value_counts().to_numpy()
        n1, n2 = len(w), len(hist)
        n = n1 + n2
        sd = math.sqrt(n1 * n2 / 12 * ((n + 1) - (pooled ** 3 - pooled).sum() / (n * (n - 1))))
        z = (max(u1, n1 * n2 - u1) - n1 * n2 / 2 - 0.5) / sd
        assert abs(r.p_value - min(1.0, math.erfc(z / math.sqrt(2)))) < 1e-9
