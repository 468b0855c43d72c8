"""Backfilled scores against a plain computation, and what later alerts may change."""

import math
import random
import statistics
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from tests.fixtures import log_frame, log_row
from triagewatch.operators import cleaning as C
from triagewatch.plans.backfill import backfill_scores

DAY = timedelta(days=1)
START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def made_up_log(seed, days=45):
    rng = random.Random(seed)
    rows = []
    for analyst in ("A", "a ", "B"):
        for i in range(220):
            closure = START + timedelta(days=rng.choice((rng.randrange(days), 40)), minutes=rng.randrange(1440))
            rows.append(log_row(analyst, f"{analyst}{i}", closure, rng.randrange(900), rng.choice(("dismissed", "escalated")), enrichment=rng.choice((0, 0, 3, 9)),
                                escalated=rng.random() < 0.2, notes=rng.choice(("", "seen"))))
    rows += [log_row("C", "C1", START), log_row("C", "C2", START + 30 * DAY, 60), log_row("C", "C3", START + 61 * DAY)]
    return rows


def plain_scores(clean):
    """Each row's score from lists of rows, by the definitions."""
    by_analyst, out = {}, {}
    for r in sorted(clean, key=lambda r: (r.closure_ts, r.triage_ts, r.alert_id)):
        by_analyst.setdefault(r.analyst_id, []).append(r)
    for rows in by_analyst.values():
        signals = []
        for i, r in enumerate(rows):
            frame = [q for q in rows[:i + 1] if q.closure_ts > r.closure_ts - timedelta(minutes=60)]
            n = len(frame)
            signals.append((sum((q.closure_ts - q.triage_ts).total_seconds() for q in frame) / n,
                            sum(q.closure_type == "dismissed" and q.enrichment_actions == 0 and not q.notes for q in frame),
                            sum(q.enrichment_actions for q in frame) / n, sum(q.escalation_flag for q in frame) / n, n))
        for r, own in zip(rows, signals, strict=True):
            day = datetime.combine(r.closure_ts.date(), datetime.min.time())
            past = [i for i, q in enumerate(rows) if day - 30 * DAY <= q.closure_ts < day]
            score = 0.0
            if past:
                z = []
                for k, sign in ((0, 1), (1, 1), (2, -1)):
                    values = [signals[i][k] for i in past]
                    spread = max(1e-4, statistics.stdev(values)) if len(past) > 1 else 1e-4
                    z.append(sign * (own[k] - statistics.fmean(values)) / spread)
                days = (rows[past[-1]].closure_ts - rows[past[0]].closure_ts).days
                rate = statistics.fmean(rows[i].escalation_flag for i in past)
                z += [abs(own[3] - rate) / 0.15, (own[4] / (len(past) / max(1, 24 * days)) - 1) / 0.5]
                raw = sum(w / (1 + math.exp(-max(-700, x))) for w, x in zip((0.25, 0.25, 0.2, 0.15, 0.15), z, strict=True))
                score = min(100.0, 100 * raw * (1.2 if 2 <= r.closure_ts.hour <= 6 else 1))
            out[r.analyst_id, r.alert_id] = (len(past), score)
    return out


def scores(spark, rows):
    clean = C.clean_log(log_frame(spark, rows))
    found = backfill_scores(clean, tempfile.mkdtemp(prefix="run-backfill-"))
    return clean, {(r.analyst_id, r.alert_id): (r.history_rows, r.afi_score) for r in found.collect()}


def test_scores_equal_a_plain_computation(spark):
    clean, got = scores(spark, made_up_log(1))
    want = plain_scores(clean.collect())
    assert got.keys() == want.keys()
    for key, (n, score) in want.items():
        assert got[key] == (n, pytest.approx(score, abs=1e-6)), key
    assert want["C", "C1"] == (0, 0) and want["C", "C2"][0] == 1 and want["C", "C3"] == (0, 0)


def test_later_alerts_and_other_analysts_change_nothing(spark):
    rows = made_up_log(2)
    before = scores(spark, rows)[1]
    more = [log_row("A", f"late{i}", START + 45 * DAY + timedelta(minutes=i), 5) for i in range(30)] + [log_row("D", "D1", START + DAY)]
    after = scores(spark, rows + more)[1]
    assert {k: after[k] for k in before} == before and len(after) == len(before) + 31


def test_empty_log_and_rerun(spark):
    out = tempfile.mkdtemp(prefix="run-backfill-")
    clean = C.clean_log(log_frame(spark, made_up_log(3)[:40]))
    first = sorted(backfill_scores(clean, out).collect())
    assert sorted(backfill_scores(clean, out).collect()) == first
    assert backfill_scores(clean.limit(0), out).collect() == []
