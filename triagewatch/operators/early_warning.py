"""Which alerts precede fatigue: labels that look ahead, for a model that warns in time."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagewatch import schema as S
from triagewatch.functions.timefmt import MICROS_PER_MINUTE, instant, latest_micros
from triagewatch.operators import frames
from triagewatch.operators import learning as L

FEATURES = [*S.FEATURE_COLUMNS, "afi_score"]


def fatigue_ahead(scores: DataFrame, window_minutes: float = S.WINDOW_MINUTES, block_minutes=None) -> DataFrame:
    """Rows of ``scores`` that aren't fatigued, with ``outcome``: 1 if the same analyst closes an alert while
    fatigued later than the row and at most ``window_minutes`` after it, else 0.

    With time turned around, what lies ahead is the peer frame of a row. A frame holds rows of equal time but
    none a whole window away, and here it is the other way round, so fatigued rows count a microsecond earlier.
    Rows keep their scores on the way, so that they needn't be joined with their outcome.
    """
    fatigued = F.col("afi_score") > S.FATIGUE_LABEL_CUT
    turned = scores.withColumns({"_fatigued": fatigued, "_closed": F.col("closure_ts"), "closure_ts": F.timestamp_micros(
        fatigued.cast("long") - F.unix_micros("closure_ts"))})
    ahead = frames.rolling_sums(turned, peer={"_ahead": F.col("_fatigued").cast("long")},
                                window_minutes=window_minutes, block_minutes=block_minutes)
    rows = ahead.where("not _fatigued").withColumns({"closure_ts": F.col("_closed"), "outcome": (F.col("_ahead") > 0).cast("int")})
    return rows.select(*scores.columns, "outcome")


def split_by_time(rows: DataFrame, log: DataFrame, window_minutes: float = S.WINDOW_MINUTES) -> tuple[DataFrame, DataFrame]:
    """Rows to learn from, whose outcome is known before the active shift begins, and the active shift's rows.

    ``log`` has all closures. In the shift, the outcome of rows in the last window is still open, so it is null.
    """
    latest, window = latest_micros(log), int(window_minutes * MICROS_PER_MINUTE)
    if latest is None:
        return rows, rows
    start = latest - int(S.SHIFT_HOURS * 60 * MICROS_PER_MINUTE)
    known = F.when(F.col("closure_ts") <= instant(latest - window), F.col("outcome"))
    return (rows.where(F.col("closure_ts") < instant(start - window)),
            rows.where(F.col("closure_ts") >= instant(start)).withColumn("outcome", known))


def features(rows: DataFrame) -> DataFrame:
    """The classifier's features and the score itself, with the outcome as ``label``."""
    return L.feature_matrix(rows, "afi_score", "outcome").withColumn("label", F.col("outcome"))


def area_under_roc(predicted: DataFrame) -> float | None:
    """How often a row with outcome 1 gets a higher risk than one with 0; null unless there are both."""
    known = predicted.where("label is not null").select(F.col("label").cast("double"), "risk_prob")
    if known.agg(F.countDistinct("label")).first()[0] < 2:
        return None
    # 0 bins: every distinct risk is a threshold of its own
    return BinaryClassificationEvaluator(rawPredictionCol="risk_prob", labelCol="label", numBins=0).evaluate(known)
