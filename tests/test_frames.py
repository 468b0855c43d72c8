"""Rolling frames, previous-row lookups and first-k lists against brute force on random rows with ties."""

import random
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from triagewatch.operators import frames

BASE = datetime(2026, 6, 1, 0, 0, 0)


def random_rows(seed=7, n=400, analysts=("A", "B", "C")):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a = rng.choice(analysts)
        # coarse times create many equal closure instants; some rows sit exactly 60 min apart
        c = BASE + timedelta(minutes=rng.randrange(0, 600, 3) if i % 5 else 60 * rng.randrange(0, 10))
        t = c - timedelta(seconds=rng.choice([0, 30, 90, 600, 4000, -20]))
        rows.append((f"X{i:04d}", a, t, c, rng.randrange(0, 8), rng.choice([None, 1, 2, 3, 4])))
    return rows


@pytest.fixture(scope="module")
def sample(spark):
    rows = random_rows()
    df = spark.createDataFrame(rows, "alert_id string, analyst_id string, triage_ts timestamp, closure_ts timestamp, v long, w int")
    pdf = pd.DataFrame(rows, columns=["alert_id", "analyst_id", "triage_ts", "closure_ts", "v", "w"])
    return df, pdf


def brute(pdf, window=timedelta(minutes=60)):
    out = []
    for r in pdf.itertuples():
        same = pdf[(pdf.analyst_id == r.analyst_id) & (pdf.closure_ts > r.closure_ts - window) & (pdf.closure_ts <= r.closure_ts)]
        order = (same.closure_ts < r.closure_ts) | ((same.closure_ts == r.closure_ts) & (
            (same.triage_ts < r.triage_ts) | ((same.triage_ts == r.triage_ts) & (same.alert_id <= r.alert_id))))
        arr = same[order]
        first = same.sort_values(["triage_ts", "alert_id"]).head(5)
        out.append((r.alert_id, len(arr), int(arr.v.sum()), len(same), int(same.v.sum()),
                    [float(max(1, x if x == x and x is not None else 1)) for x in first.w]))
    return pd.DataFrame(out, columns=["alert_id", "arr_n", "arr_v", "peer_n", "peer_v", "first_w"])


@pytest.mark.parametrize("block_minutes", [60, 120, 360])
def test_rolling_sums_match_brute_force(sample, block_minutes):
    df, pdf = sample
    got = frames.rolling_sums(
        df, arrival={"arr_n": F.lit(1), "arr_v": F.col("v")}, peer={"peer_n": F.lit(1), "peer_v": F.col("v")},
        block_minutes=block_minutes,
    ).select("alert_id", "arr_n", "arr_v", "peer_n", "peer_v").toPandas()
    want = brute(pdf).drop(columns=["first_w"])
    m = want.merge(got, on="alert_id", suffixes=("", "_got"))
    assert len(m) == len(pdf)
    for c in ["arr_n", "arr_v", "peer_n", "peer_v"]:
        assert (m[c] == m[c + "_got"]).all(), m[m[c] != m[c + "_got"]].head()


def test_first_k_in_peer_window_matches_brute_force(sample):
    df, pdf = sample
    weight = F.greatest(F.lit(1), F.coalesce(F.col("w"), F.lit(1)))
    got = frames.first_k_in_peer_window(df, weight, k=5).toPandas()
    want = brute(pdf)[["alert_id", "first_w"]]
    m = want.merge(got, on="alert_id", suffixes=("", "_got"))
    assert len(m) == len(pdf)
    assert all(list(a) == list(b) for a, b in zip(m.first_w, m.first_w_got))


def test_with_previous_crosses_blocks(sample):
    df, pdf = sample
    got = frames.with_previous(df.withColumn("x", F.col("v").cast("double")), ["x"], block_minutes=60).toPandas()
    pdf = pdf.sort_values(["analyst_id", "closure_ts", "triage_ts", "alert_id"]).copy()
    pdf["seq"] = pdf.groupby("analyst_id").cumcount() + 1
    pdf["p1"] = pdf.groupby("analyst_id").v.shift(1)
    pdf["p2"] = pdf.groupby("analyst_id").v.shift(2)
    m = pdf.merge(got, on="alert_id")
    assert (m.seq_x == m.seq_y).all()
    assert ((m.p1 == m.prev1_x) | (m.p1.isna() & m.prev1_x.isna())).all()
    assert ((m.p2 == m.prev2_x) | (m.p2.isna() & m.prev2_x.isna())).all()


def test_window_plan_partitions_by_analyst_and_block(sample):
    df, _ = sample
    plan = frames.rolling_sums(df, arrival={"n": F.lit(1)}, peer={"p": F.lit(1)})._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(analyst_id" in plan and "_blk" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_adaptive_blocks_narrow_for_busy_analysts(sample):
    df, pdf = sample
    table = frames.block_widths(df, 60, target_rows=10)
    widths = {r.analyst_id: r._block_us for r in table.collect()}
    assert set(widths.values()) == {3600 * 10**6}
    got = frames.rolling_sums(df, arrival={"arr_n": F.lit(1), "arr_v": F.col("v")},
                              peer={"peer_n": F.lit(1), "peer_v": F.col("v")}, block_minutes=table).toPandas()
    want = brute(pdf).drop(columns=["first_w"])
    m = want.merge(got, on="alert_id", suffixes=("", "_got"))
    for c in ["arr_n", "arr_v", "peer_n", "peer_v"]:
        assert (m[c] == m[c + "_got"]).all()


@pytest.mark.parametrize("m", [2, 3, 12])
def test_first_k_with_sub_blocks_matches_brute_force(sample, m):
    df, pdf = sample
    weight = F.greatest(F.lit(1), F.coalesce(F.col("w"), F.lit(1)))
    got = frames.first_k_in_peer_window(df, weight, k=5, blocks_per_window=m).toPandas()
    want = brute(pdf)[["alert_id", "first_w"]]
    m_ = want.merge(got, on="alert_id", suffixes=("", "_got"))
    assert len(m_) == len(pdf)
    assert all(list(a) == list(b) for a, b in zip(m_.first_w, m_.first_w_got))


def test_sub_blocks_grow_with_row_rate(sample):
    df, _ = sample
    ms = {r.analyst_id: r._m for r in frames.sub_blocks(df, 60, target_rows=2).collect()}
    assert all(x > 1 for x in ms.values())
    got = frames.first_k_in_peer_window(df, F.lit(1.0), blocks_per_window=frames.sub_blocks(df, 60, target_rows=2))
    assert got.count() == df.count()


@pytest.mark.parametrize("batch", [7, 10_000])
def test_first_weights_in_the_pass_of_the_sums_match_brute_force(spark, sample, monkeypatch, batch):
    df, pdf = sample
    monkeypatch.setattr(frames, "LEAST_PASS_ROWS", batch)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    blocks = frames.rolling_sums(df, peer={"n": F.lit(1)}, block_minutes=120, keep_blocks=True)
    weight = F.greatest(F.lit(1), F.coalesce(F.col("w"), F.lit(1)))
    got = frames.own_rows(frames.first_weights(blocks, weight)).select("alert_id", "first_w").toPandas()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    m = brute(pdf)[["alert_id", "first_w"]].merge(got, on="alert_id", suffixes=("", "_got"))
    assert len(m) == len(got) == len(pdf)
    assert all(list(a) == list(b) for a, b in zip(m.first_w, m.first_w_got))
