"""Fatigue classifier: features, class weights, stratified split and folds, random forest.

The label is a same-row function of the fatigue index (afi_score > 70) and
several features derive from that index too, so the model reproduces the score
rather than forecasting it; metrics are reported as such.

Split and folds need an exact per-label rank of every row in a seeded hash
order.  A window over each label would sort a whole class in one task, so rows
are ranked inside (label, hash bucket) groups - buckets are the top bits of the
hash, so bucket order is hash order - and a small per-bucket count table
supplies each bucket's offset.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagewatch import schema as S
from triagewatch.functions.timefmt import utc_hour
from triagewatch.session import materialize

KEY = S.ROW_KEY
HASH_BUCKET_BITS = 20
MISSING_FEATURE = -1.0


def feature_matrix(scores: DataFrame, *more: str) -> DataFrame:
    """Fourteen model features per scored alert and the fatigue label, and any ``more`` columns."""
    return scores.select(
        *S.ROW_COLUMNS,
        F.col("triage_interval").cast("double"),
        F.col("uninvestigated_closures").cast("long"),
        F.col("enrichment_depth").cast("double"),
        F.col("escalation_deviations").cast("double"),
        F.col("hourly_closure_rate").cast("double"),
        F.col("automation_bias_index").cast("double"),
        F.col("context_switch_count").cast("double"),
        F.col("fatigue_velocity").cast("double"),
        F.col("contextual_entropy").cast("double"),
        F.col("mitre_workload").cast("double"),
        F.col("hep_score").cast("double"),
        utc_hour(F.col("closure_ts")).alias("hour_of_day"),
        F.col("afi_lag1").alias("afi_lag_1"),
        F.col("afi_lag2").alias("afi_lag_2"),
        (F.col("afi_score") > S.FATIGUE_LABEL_CUT).cast("int").alias("label"),
        *more,
    )


def class_weights(features: DataFrame) -> DataFrame:
    """Row count and balancing weight n / (k * rows) per label present."""
    counts = features.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.agg(F.sum("rows").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return counts.crossJoin(F.broadcast(totals)).select(  # one-row side
        F.col("label").cast("int"),
        F.col("rows").cast("long"),
        (F.col("_n") / (F.col("_k") * F.col("rows"))).alias("weight"),
    )


def with_weights(features: DataFrame) -> DataFrame:
    w = class_weights(features).select("label", F.col("weight").alias("w"))
    return features.join(F.broadcast(w), "label")  # at most two rows


def hash_rank(features: DataFrame, seed: int = S.SPLIT_SEED, by_label: bool = True) -> DataFrame:
    """Add ``_rank``: 1-based position of each row in seeded hash order within its label."""
    group = ["label"] if by_label else []
    h = F.xxhash64(*[F.col(c).cast("string") for c in KEY], F.lit(seed))
    x = features.withColumn("_h", h).withColumn("_bucket", F.shiftright("_h", 64 - HASH_BUCKET_BITS))
    local = Window.partitionBy(*group, "_bucket").orderBy("_h", *KEY)
    x = x.withColumn("_rn", F.row_number().over(local))
    counts = x.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    x = x.join(offsets, [*group, "_bucket"])
    return x.withColumn("_rank", F.col("_offset") + F.col("_rn")).drop("_h", "_bucket", "_rn", "_offset")


def test_quota(features: DataFrame, test_share_tenths: int = 3) -> DataFrame:
    """Per label the number of test rows: floor shares plus the remainder to the largest fractions.

    Integer arithmetic (share in tenths) keeps ceil/floor exact.
    """
    counts = features.groupBy("label").agg(F.count(F.lit(1)).alias("_n_l"))
    totals = counts.agg(F.sum("_n_l").alias("_n"), F.count(F.lit(1)).alias("_k"))
    x = counts.crossJoin(F.broadcast(totals))  # one-row side
    scaled = F.col("_n_l") * test_share_tenths
    x = x.withColumns(
        {
            "_floor": F.floor(scaled / 10).cast("long"),
            "_frac": F.pmod(scaled, F.lit(10)),
            "_target": F.floor((F.col("_n") * test_share_tenths + 9) / 10).cast("long"),
        }
    )
    w = Window.orderBy(F.col("_frac").desc(), F.col("label"))  # one row per label
    x = x.withColumn("_sum_floor", F.sum("_floor").over(Window.partitionBy()))  # one row per label
    x = x.withColumn("_order", F.row_number().over(w))
    extra = F.when((F.col("_frac") > 0) & (F.col("_order") <= F.col("_target") - F.col("_sum_floor")), 1).otherwise(0)
    return x.select("label", (F.col("_floor") + extra).alias("_quota"))


def _with_part(ranked: DataFrame, features: DataFrame) -> DataFrame:
    quota = test_quota(features)
    x = ranked.join(F.broadcast(quota), "label")  # at most two rows
    return x.withColumn("part", F.when(F.col("_rank") <= F.col("_quota"), "test").otherwise("train")).drop("_quota")


def _with_fold(ranked: DataFrame, k: int) -> DataFrame:
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int"))


def stratified_split(features: DataFrame, seed: int = S.SPLIT_SEED) -> DataFrame:
    """part = test for each label's first quota rows in seeded hash order, else train."""
    return _with_part(hash_rank(features, seed), features).drop("_rank")


def stratified_folds(features: DataFrame, k: int = 5, seed: int = S.SPLIT_SEED) -> DataFrame:
    """fold = (rank - 1) mod k within each label: fold sizes per label differ by at most 1."""
    return _with_fold(hash_rank(features, seed), k).drop("_rank")


def _model_input(features: DataFrame, columns: list[str]) -> DataFrame:
    return features.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(MISSING_FEATURE)) for c in columns})


def forest_pipeline(columns: list[str]) -> Pipeline:
    assembler = VectorAssembler(inputCols=columns, outputCol="features")
    forest = RandomForestClassifier(
        featuresCol="features",
        labelCol="label_d",
        weightCol="w",
        numTrees=S.FOREST_TREES,
        maxDepth=S.FOREST_DEPTH,
        minInstancesPerNode=S.FOREST_MIN_LEAF,
        featureSubsetStrategy="sqrt",
        seed=S.FOREST_SEED,
        # memory for split statistics per pass: more tree nodes are split per scan of the data
        maxMemoryInMB=1024,
    )
    return Pipeline(stages=[assembler, forest])


def fit_forest(train: DataFrame, columns: list[str] = S.FEATURE_COLUMNS) -> PipelineModel | float:
    """Fit on weighted rows of the feature ``columns``; a single-class input yields that class's constant probability."""
    labels = [r["label"] for r in train.select("label").distinct().collect()]  # at most two values
    if len(labels) < 2:
        return float(labels[0]) if labels else 0.0
    data = with_weights(_model_input(train, columns)).withColumn("label_d", F.col("label").cast("double"))
    return forest_pipeline(columns).fit(data)


def predict(model: PipelineModel | float, rows: DataFrame, columns: list[str] = S.FEATURE_COLUMNS) -> DataFrame:
    """risk_prob = P(class 1); risk_pred = 1 when risk_prob > 0.5 (class 0 on ties)."""
    if isinstance(model, float):
        out = rows.withColumn("risk_prob", F.lit(model))
    else:
        scored = model.transform(_model_input(rows, columns))
        out = scored.select(*rows.columns, vector_to_array("probability")[1].alias("risk_prob"))
    return out.withColumn("risk_pred", (F.col("risk_prob") > 0.5).cast("int"))


def metrics(pred: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 for class 1 (0 when undefined), one row."""
    c = pred.agg(
        F.count_if((F.col("risk_pred") == 1) & (F.col("label") == 1)).alias("tp"),
        F.count_if((F.col("risk_pred") == 1) & (F.col("label") == 0)).alias("fp"),
        F.count_if((F.col("risk_pred") == 0) & (F.col("label") == 1)).alias("fn"),
        F.count_if((F.col("risk_pred") == 0) & (F.col("label") == 0)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    precision = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0))
    recall = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0))
    return c.select(
        F.coalesce(F.try_divide(tp + tn, tp + tn + fp + fn), F.lit(0.0)).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0)).alias("f1"),
    )


def _long_metrics(evaluation: str, m: DataFrame) -> DataFrame:
    names = ["accuracy", "precision", "recall", "f1"]
    entries = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in names])
    return m.select(F.lit(evaluation).alias("evaluation"), F.inline(entries))


#: With more rows than this, forests are fitted one after another: each keeps all cores busy, and
#: a fit holds its rows, with a weight for each tree, in memory or on disk.
ROWS_OF_PARALLEL_FITS = 1_000_000


def evaluate(features: DataFrame, k: int = 5, parallelism: int = 6) -> DataFrame:
    """Metrics on the 70/30 split and the mean over k stratified folds.

    The k + 1 fits are independent, so those of small tables are submitted from a small
    thread pool and Spark interleaves their jobs (the same idea as MLlib's
    cross-validator ``parallelism``). Split and folds follow the same order, so one table has both.
    """
    from concurrent.futures import ThreadPoolExecutor

    rows = materialize(_with_fold(_with_part(hash_rank(features), features), k).drop("_rank", *S.ROW_COLUMNS), "zstd")
    tasks = [(rows.where(F.col("part") == "train"), rows.where(F.col("part") == "test"))]
    tasks += [(rows.where(F.col("fold") != f), rows.where(F.col("fold") == f)) for f in range(k)]
    if rows.count() > ROWS_OF_PARALLEL_FITS:
        parallelism = 1

    def run(pair):
        train, test = pair
        return metrics(predict(fit_forest(train), test)).first().asDict()

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(run, tasks))
    names = ["accuracy", "precision", "recall", "f1"]
    rows = [("split", n, float(results[0][n])) for n in names]
    rows += [("cv", n, float(sum(r[n] for r in results[1:]) / k)) for n in names]
    return features.sparkSession.createDataFrame(rows, "evaluation string, metric string, value double")
