"""Counts and instants at the limits of their types and of the machine's clock."""

import time

import pytest
from pyspark.sql import functions as F

from triagewatch.functions.timefmt import is_bad_instant
from triagewatch.operators.baselines import shift_split
from triagewatch.operators.degradation import mann_whitney


def test_rank_sum_of_a_busy_analyst_with_equal_values(spark):
    rows = spark.range(2_300_000).select(
        F.lit("A").alias("analyst_id"), F.lit(3).cast("long").alias("enrichment_actions"),
        F.timestamp_seconds(F.when(F.col("id") < 100, 1_780_000_000).otherwise(1_770_000_000)).alias("closure_ts"))
    r = mann_whitney(rows).first()
    assert (r.n1, r.n2, r.p_value) == (100, 2_299_900, 1.0)


def test_final_line_break_is_not_part_of_an_instant(spark):
    texts = ["2026-06-01T10:00:00Z", "2026-06-01T10:00:00Z\n", "2026-06-01T10:00:00+02:00\n", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in df.orderBy("i").select(is_bad_instant(F.col("t"))).collect()] == [False, True, True, True]


@pytest.fixture
def zone_with_clock_changes(monkeypatch):
    monkeypatch.setenv("TZ", "Europe/Berlin")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_shift_spans_eight_hours_across_a_clock_change(spark, zone_with_clock_changes):
    # clocks went forward at 01:00 UTC on 29 March 2026
    log = spark.createDataFrame([("2026-03-29T05:00:00Z",), ("2026-03-28T21:00:00Z",), ("2026-03-28T20:59:59Z",)], "t string")
    rows = shift_split(log.select("t", F.to_timestamp("t").alias("closure_ts"))).collect()
    assert {r.t: r.part for r in rows} == {"2026-03-29T05:00:00Z": "active", "2026-03-28T21:00:00Z": "active", "2026-03-28T20:59:59Z": "history"}
