"""What fatigue scores say about past work: their drift over days, when they rise, and what to check again.

Rows are combined by day or hour before any window looks at an analyst's history, so
that the windows see few rows however many alerts an analyst closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagewatch import schema as S
from triagewatch.functions.timefmt import MICROS_PER_MINUTE, utc_date
from triagewatch.operators.cleaning import CLEAN_ALERT_LOG_SQL
from triagewatch.operators.scoring import scored_sql
from triagewatch.operators.signals import SHORTCUT_FLAG_SQL, shortcut_of

#: A score above this one counts as fatigue.
FATIGUED = 70
#: A pause of this many minutes or more ends a stretch of work.
PAUSE_MINUTES = 60


def score_drift(scored: DataFrame) -> DataFrame:
    """Mean score per analyst and UTC day, and its change since the analyst's last day with alerts."""
    days = scored.groupBy("analyst_id", utc_date(F.col("closure_ts")).alias("closure_date")).agg(
        F.count(F.lit(1)).alias("alerts"), F.avg("afi_score").alias("mean_afi"))
    before = Window.partitionBy("analyst_id").orderBy("closure_date")
    return days.select(
        "analyst_id", "closure_date", "alerts", "mean_afi",
        F.lag("closure_date").over(before).alias("previous_date"),
        (F.col("mean_afi") - F.lag("mean_afi").over(before)).alias("change"),
    )


def fatigue_onset(scored: DataFrame, pause_minutes: float = PAUSE_MINUTES) -> DataFrame:
    """Stretches of work without a pause: length, scores, and minutes until the first score above ``FATIGUED``.

    Time is cut into slots as long as a pause. Two rows of one slot are less than a
    pause apart, so a stretch can only end between slots.
    """
    pause = int(pause_minutes * MICROS_PER_MINUTE)
    closed = F.unix_micros("closure_ts")
    slots = scored.groupBy("analyst_id", F.floor(closed / F.lit(pause)).alias("slot")).agg(
        F.min(closed).alias("first"), F.max(closed).alias("last"), F.count(F.lit(1)).alias("n"),
        F.sum("afi_score").alias("total"), F.max("afi_score").alias("peak"),
        F.min(F.when(F.col("afi_score") > FATIGUED, closed)).alias("onset"))
    order = Window.partitionBy("analyst_id").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) >= pause, F.lit(True))
    stretches = slots.withColumn("begins", begins.cast("int")).withColumn("stretch", F.sum("begins").over(order))
    return stretches.groupBy("analyst_id", "stretch").agg(
        F.timestamp_micros(F.min("first")).alias("stretch_start"),
        F.timestamp_micros(F.max("last")).alias("stretch_end"),
        F.sum("n").alias("alerts"),
        (F.sum("total") / F.sum("n")).alias("mean_afi"),
        F.max("peak").alias("peak_afi"),
        ((F.min("onset") - F.min("first")) / F.lit(float(MICROS_PER_MINUTE))).alias("onset_minutes"),
    ).drop("stretch")


def review_queue(scores: DataFrame) -> DataFrame:
    """Closures to look at again: serious alerts dismissed without investigation by a fatigued analyst.

    ``scores`` are rows of the clean log with their scores.
    """
    serious = F.col("severity_verified").isin("high", "critical")
    return scores.where(shortcut_of(scores) & serious & (F.col("afi_score") > FATIGUED)).select(
        *S.ROW_COLUMNS, "severity_verified", "mitre_tactic", "afi_score", "hep_score")


REVIEW_QUEUE_SQL = f"""
SELECT c.alert_id, c.analyst_id, c.triage_ts, c.closure_ts, c.severity_verified, c.mitre_tactic, s.afi_score, s.hep_score
FROM ({CLEAN_ALERT_LOG_SQL}) c JOIN ({scored_sql()}) s USING (alert_id, analyst_id, triage_ts)
JOIN ({SHORTCUT_FLAG_SQL}) f USING (alert_id, analyst_id, triage_ts)
WHERE f.is_shortcut = 1 AND c.severity_verified IN ('high', 'critical') AND s.afi_score > {FATIGUED}
"""

SCORE_DRIFT_SQL = f"""
WITH scored AS ({scored_sql()}),
days AS (SELECT analyst_id, CAST(closure_ts AS DATE) AS closure_date, count(*)::BIGINT AS alerts, avg(afi_score) AS mean_afi
         FROM scored GROUP BY ALL)
SELECT *, lag(closure_date) OVER w AS previous_date, mean_afi - lag(mean_afi) OVER w AS change
FROM days WINDOW w AS (PARTITION BY analyst_id ORDER BY closure_date)
"""

FATIGUE_ONSET_SQL = f"""
WITH scored AS ({scored_sql()}),
marked AS (
  SELECT *, coalesce(epoch_us(closure_ts) - epoch_us(lag(closure_ts) OVER w) >= {PAUSE_MINUTES * MICROS_PER_MINUTE}, true) AS begins
  FROM scored WINDOW w AS (PARTITION BY analyst_id ORDER BY closure_ts, triage_ts, alert_id)),
numbered AS (
  SELECT *, sum(begins::INTEGER) OVER (PARTITION BY analyst_id ORDER BY closure_ts, triage_ts, alert_id
                                       ROWS UNBOUNDED PRECEDING) AS stretch FROM marked)
SELECT analyst_id, min(closure_ts) AS stretch_start, max(closure_ts) AS stretch_end, count(*)::BIGINT AS alerts,
       avg(afi_score) AS mean_afi, max(afi_score) AS peak_afi,
       (epoch_us(min(closure_ts) FILTER (WHERE afi_score > {FATIGUED})) - epoch_us(min(closure_ts))) / 60000000.0 AS onset_minutes
FROM numbered GROUP BY analyst_id, stretch
"""
