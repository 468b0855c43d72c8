"""How often closures are overturned at each fatigue score, to correct the predicted error probability.

A closure counts as overturned when a later version of the same alert gives it another type.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagewatch import schema as S
from triagewatch.operators import scoring as SC
from triagewatch.session import materialize


def overturned_alerts(valid: DataFrame) -> DataFrame:
    """Keys of the alerts whose versions in ``valid`` disagree about the closure type."""
    types = sum(F.max((F.col("closure_type") == t).cast("int")) for t in S.CLOSURE_TYPES)
    return valid.groupBy(*S.ROW_KEY).agg(types.alias("_types")).where("_types > 1").select(*S.ROW_KEY)


def outcomes(scores: DataFrame, valid: DataFrame) -> DataFrame:
    """Scored alerts of analysts with a profile: ``point`` (whole score), ``error_percent`` as predicted, ``overturned``."""
    overturned = overturned_alerts(valid).withColumn("overturned", F.lit(True))
    return scores.where("has_profile").join(overturned, S.ROW_KEY, "left").select(
        *S.ROW_COLUMNS, "afi_score", F.floor("afi_score").cast("int").alias("point"),
        SC.error_percent().alias("error_percent"), F.coalesce("overturned", F.lit(False)).alias("overturned"))


def error_curve(rows: DataFrame) -> DataFrame:
    """Per point of the score: alerts, overturned ones, and error rates in percent as predicted, observed and calibrated.

    The calibrated rate is the nearest one to what was observed that never falls as the score rises.
    There are at most 101 points, however many alerts.
    """
    counts = rows.groupBy("point").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if("overturned").alias("overturned"),
        F.avg("error_percent").alias("predicted_hep"))
    points = materialize(counts.withColumn("observed_hep", 100 * F.col("overturned") / F.col("alerts")))
    if points.isEmpty():
        return points.withColumn("calibrated_hep", F.lit(None).cast("double"))
    numeric = points.withColumns({"_score": F.col("point").cast("double"), "_weight": F.col("alerts").cast("double")})
    curve = IsotonicRegression(featuresCol="_score", labelCol="observed_hep", weightCol="_weight",
                               predictionCol="calibrated_hep").fit(numeric)
    return curve.transform(numeric).drop("_score", "_weight")
