"""Parameters for simulating analysts, rested and fatigued, estimated from how they really work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagewatch import schema as S
from triagewatch.functions.timefmt import MICROS_PER_HOUR, seconds_between
from triagewatch.operators import frames


def simulator_parameters(scores: DataFrame, block_minutes=None) -> DataFrame:
    """Per analyst with a profile and state (fatigued above ``FATIGUE_LABEL_CUT``, else nominal), from scored clean rows.

    Alerts arrive at ``arrival_rate`` an hour, breaks of an hour or more left out. Enrichment follows a gamma
    distribution of shape ``enrichment_k`` and scale ``enrichment_theta``, by its mean and variance.
    """
    x = frames.with_recent_gap(scores.where("has_profile"), block_minutes=block_minutes)
    seconds = seconds_between(F.col("closure_ts"), F.col("triage_ts"))
    length = F.char_length("notes")
    state = F.when(F.col("afi_score") > S.FATIGUE_LABEL_CUT, "fatigued").otherwise("nominal")
    per = x.groupBy("analyst_id", state.alias("state")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.try_divide(F.count("gap_us"), F.sum("gap_us") / F.lit(float(MICROS_PER_HOUR))).alias("arrival_rate"),
        F.avg((F.col("closure_type") == "dismissed").cast("int")).alias("dismissed_rate"),
        F.avg(seconds).alias("triage_mean"), F.stddev_samp(seconds).alias("triage_std"),
        F.avg("enrichment_actions").alias("_m"), F.var_samp("enrichment_actions").alias("_v"),
        F.avg(length).alias("notes_mean"), F.stddev_samp(length).alias("notes_std"),
        F.avg("ai_accepted").alias("ai_rate"),
        F.min("context_switch_count").alias("switch_min"), F.max("context_switch_count").alias("switch_max"))
    spread = (F.col("_m") != 0) & (F.col("_v") != 0)
    return per.select(
        "analyst_id", "state", "alerts", "arrival_rate", "dismissed_rate", "triage_mean", "triage_std",
        F.when(spread, F.try_divide(F.col("_m") * F.col("_m"), F.col("_v"))).alias("enrichment_k"),
        F.when(spread, F.try_divide(F.col("_v"), F.col("_m"))).alias("enrichment_theta"),
        "notes_mean", "notes_std", "ai_rate", "switch_min", "switch_max")
