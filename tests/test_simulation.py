"""Simulation parameters against plain statistics of the same rows."""

import random
import statistics
from datetime import timedelta

import pytest

from tests.fixtures import T0, log_frame, log_row
from triagewatch.operators import cleaning as C
from triagewatch.operators.simulation import simulator_parameters


def spread(values, of=statistics.stdev):
    return of(values) if len(values) > 1 else None


def test_parameters_equal_plain_statistics(spark):
    rng = random.Random(4)
    rows = [log_row(a, f"{a}{i}", T0 + timedelta(minutes=rng.choice((rng.randrange(4000), 60 * rng.randrange(60)))),
                    60 * rng.randrange(-2, 9), rng.choice(("dismissed", "escalated")), enrichment=rng.randrange(6), ai=rng.choice((0, 1, None)),
                    switches=rng.choice((None, 1, 4)), notes=rng.choice(("", None, "\U0001f642é", "seen before")))
            for a in ("A", "B") for i in range(150)]
    rows += [log_row("one", "x1"), log_row("none", "y1"), log_row("none", "y2"), log_row("gone", "z1")]
    scores = C.clean_log(log_frame(spark, rows)).selectExpr(
        "*", "analyst_id <> 'gone' as has_profile", "if(crc32(alert_id) % 3 = 0, 70.5D, 70D) as afi_score")
    got = {(r.analyst_id, r.state): r.asDict() for r in simulator_parameters(scores).collect()}

    groups, before = {}, {}
    for r in sorted(scores.where("has_profile").collect(), key=lambda r: (r.triage_ts, r.alert_id)):
        last = before.get(r.analyst_id)
        gap = None if last is None else (r.triage_ts - last).total_seconds() / 3600
        before[r.analyst_id] = r.triage_ts
        groups.setdefault((r.analyst_id, "fatigued" if r.afi_score > 70 else "nominal"), []).append((r, gap))
    assert got.keys() == groups.keys()
    for key, found in groups.items():
        of = [r for r, _ in found]
        gaps = [g for _, g in found if g is not None and g < 1]
        seconds = [(r.closure_ts - r.triage_ts).total_seconds() for r in of]
        lookups, notes = [r.enrichment_actions for r in of], [len(r.notes) for r in of]
        accepted = [r.ai_accepted for r in of if r.ai_accepted is not None]
        switches = [r.context_switch_count for r in of if r.context_switch_count is not None]
        m, v = statistics.fmean(lookups), spread(lookups, statistics.variance)
        want = {
            "analyst_id": key[0], "state": key[1], "alerts": len(of), "arrival_rate": len(gaps) / sum(gaps) if sum(gaps) else None,
            "dismissed_rate": statistics.fmean(r.closure_type == "dismissed" for r in of),
            "triage_mean": statistics.fmean(seconds), "triage_std": spread(seconds),
            "enrichment_k": m * m / v if m and v else None, "enrichment_theta": v / m if m and v else None,
            "notes_mean": statistics.fmean(notes), "notes_std": spread(notes),
            "ai_rate": statistics.fmean(accepted) if accepted else None,
            "switch_min": min(switches, default=None), "switch_max": max(switches, default=None)}
        assert got[key] == {k: x if x is None or isinstance(x, str) else pytest.approx(x) for k, x in want.items()}, key
    assert simulator_parameters(scores.limit(0)).collect() == []
