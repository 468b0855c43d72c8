"""Scores of past alerts as they would have been at the time: by a profile of the days before each alert.

A profile needs counts, means and spreads of 30 days. Each analyst and day is reduced to
moments that can be put together (count, mean, sum of squared deviations), and a day's
profile combines those of the 30 days before it, so every alert is read once however
many profiles it is part of.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagewatch import schema as S
from triagewatch.functions.timefmt import utc_date
from triagewatch.operators import baselines as BL
from triagewatch.operators import scoring as SC
from triagewatch.operators import signals as SG

PROFILE_DAYS = 30
SIGNALS = ["triage_interval", "uninvestigated_closures", "enrichment_depth"]


def daily_moments(signals: DataFrame) -> DataFrame:
    """Per analyst and UTC day of closure: rows, escalations, first and last closure, mean and squares of each signal."""
    values = {s: F.col(s).cast("double") for s in SIGNALS}
    return signals.groupBy("analyst_id", utc_date(F.col("closure_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("escalation_flag").alias("escalated"),
        F.min("closure_ts").alias("first"), F.max("closure_ts").alias("last"),
        *(F.avg(v).alias(f"mean_{s}") for s, v in values.items()),
        *((F.var_pop(v) * F.count(v)).alias(f"squares_{s}") for s, v in values.items()))


def profiles_before(moments: DataFrame, days: int = PROFILE_DAYS) -> DataFrame:
    """A profile for each analyst and day of ``moments``, of the ``days`` days before that day.

    ``history_rows`` is their number of alerts; without any, all other fields are null.
    """
    # at most one row a day, so a list holds no more than ``days`` of them
    before = Window.partitionBy("analyst_id").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    fields = [c for c in moments.columns if c not in ("analyst_id", "day")]
    x = moments.select("analyst_id", "day", F.collect_list(F.struct(*fields)).over(before).alias("past"))

    def total(value) -> Column:
        return F.aggregate("past", F.lit(0.0), lambda sum_, day: sum_ + value(day))

    x = x.withColumns({
        "history_rows": F.aggregate("past", F.lit(0).cast("long"), lambda sum_, day: sum_ + day["n"]),
        "first": F.array_min("past.first"), "last": F.array_max("past.last")}).withColumn(
        "_n", F.when(F.col("history_rows") > 0, F.col("history_rows")))
    x = x.withColumns({f"mean_{s}": total(lambda day, s=s: day["n"] * day[f"mean_{s}"]) / F.col("_n") for s in SIGNALS})
    for s in SIGNALS:
        squares = total(lambda day, s=s: day[f"squares_{s}"] + day["n"] * (day[f"mean_{s}"] - F.col(f"mean_{s}")) ** 2)
        spread = F.greatest(F.lit(BL.LEAST_SPREAD), F.sqrt(F.try_divide(squares, F.col("_n") - 1)))
        x = x.withColumn(f"std_{s}", F.when(F.col("_n").isNotNull(), spread))
    return x.select(
        "analyst_id", "day", "history_rows", *(f"{kind}_{s}" for s in SIGNALS for kind in ("mean", "std")),
        (total(lambda day: day["escalated"]) / F.col("_n")).alias("baseline_escalation_rate"),
        BL.hourly_closures(F.col("_n"), "first", "last").alias("baseline_hourly_closures"))


def backfill_scores(signals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Score each row of ``signals`` by its analyst's profile of its day; 0 where that has no history."""
    fields = {f"p_{f}": F.col(f) for f in SC.PROFILE_SCORE_FIELDS}
    own = profiles.select("analyst_id", "day", "history_rows", *(c.alias(f) for f, c in fields.items()),
                          F.col("baseline_escalation_rate").alias("esc_rate"), F.col("baseline_hourly_closures").alias("closure_rate"))
    x = signals.withColumn("day", utc_date(F.col("closure_ts"))).join(own, ["analyst_id", "day"])
    x = x.withColumns(SG.rate_signals()).withColumns({"has_profile": F.col("history_rows") > 0, "night": SC.night_column()})
    x = x.withColumns(SC.zscore_columns()).withColumns(SC.sigmoid_columns())
    return x.select(*S.ROW_COLUMNS, "history_rows", SC.afi_column().alias("afi_score"))
