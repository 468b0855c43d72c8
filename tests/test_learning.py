"""Split and fold laws, class weights and the forest on a made-up separable feature set."""

import random
import threading
import time

import pytest
from pyspark.sql import functions as F

from triagewatch import schema as S
from triagewatch.operators import learning as L


@pytest.fixture(scope="module")
def feats(spark):
    rng = random.Random(3)
    rows = []
    for i in range(403):
        label = 1 if i % 4 == 0 else 0
        values = [rng.random() + (3.0 if label and j < 3 else 0.0) for j in range(len(S.FEATURE_COLUMNS))]
        rows.append((f"X{i}", f"A{i % 7}", f"2026-06-01 00:{i % 60:02d}:00", "2026-06-01 01:00:00", *values, label))
    cols = ", ".join(f"{c} double" for c in S.FEATURE_COLUMNS)
    df = spark.createDataFrame(rows, f"alert_id string, analyst_id string, triage_ts string, closure_ts string, {cols}, label int")
    return df.withColumn("triage_ts", F.to_timestamp("triage_ts")).withColumn("closure_ts", F.to_timestamp("closure_ts")).cache()


def test_split_law(feats):
    sp = L.stratified_split(feats).groupBy("label", "part").count().collect()
    counts = {(r.label, r.part): r["count"] for r in sp}
    n = feats.count()
    assert counts[(0, "test")] + counts[(1, "test")] == -(-3 * n // 10)
    for lab in (0, 1):
        total = counts[(lab, "test")] + counts[(lab, "train")]
        assert abs(counts[(lab, "test")] - 0.3 * total) < 1


def test_fold_law_and_repeatable(feats):
    f1 = L.stratified_folds(feats)
    sizes = f1.groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        s = [r["count"] for r in sizes if r.label == lab]
        assert len(s) == 5 and max(s) - min(s) <= 1
    a = sorted((r.alert_id, r.fold) for r in f1.collect())
    b = sorted((r.alert_id, r.fold) for r in L.stratified_folds(feats).collect())
    assert a == b


def test_class_weights(feats):
    w = {r.label: r for r in L.class_weights(feats).collect()}
    n = feats.count()
    assert w[1].weight == pytest.approx(n / (2 * w[1].rows))


def test_forest_fits_separable_data(feats):
    pred = L.predict(L.fit_forest(feats), feats)
    acc = pred.where(F.col("risk_pred") == F.col("label")).count() / pred.count()
    assert acc >= 0.9
    assert pred.where((F.col("risk_prob") < 0) | (F.col("risk_prob") > 1)).count() == 0


def test_single_class_gives_constant_probability(feats):
    only = feats.where(F.col("label") == 0)
    pred = L.predict(L.fit_forest(only), only)
    assert {r.risk_prob for r in pred.select("risk_prob").distinct().collect()} == {0.0}


def test_large_tables_are_evaluated_one_fit_at_a_time(feats, monkeypatch):
    lock, overlaps = threading.Lock(), []

    def fit(train):
        overlaps.append(not lock.acquire(blocking=False))
        time.sleep(0.2)
        if lock.locked():
            lock.release()
        return 1.0

    monkeypatch.setattr(L, "fit_forest", fit)
    monkeypatch.setattr(L, "ROWS_OF_PARALLEL_FITS", 100, raising=False)
    got = {(r.evaluation, r.metric): r.value for r in L.evaluate(feats).collect()}
    assert overlaps == [False] * 6
    assert got["split", "recall"] == got["cv", "recall"] == 1.0
