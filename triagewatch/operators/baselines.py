"""Baseline profiles: stored versions, calibration from history, rate fallbacks.

Profile tables hold one row per analyst, so every join of a profile onto the
log is a many-to-one equi-join on analyst_id.  No broadcast is forced: the
number of analysts grows with the data, and adaptive execution turns the join
into a broadcast at run time when the measured profile side is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagewatch import schema as S
from triagewatch.functions.timefmt import MICROS_PER_DAY, MICROS_PER_HOUR, instant, latest_micros
from triagewatch.operators import signals as SG


#: Spreads of a profile are at least this, also where there is a single row.
LEAST_SPREAD = 1e-4


def current_baselines(stored: DataFrame) -> DataFrame:
    """One current profile per analyst: the version with the latest calibrated_at."""
    latest = F.max(F.struct(F.col("calibrated_at"), *[F.col(f) for f in S.BASELINE_FIELDS])).alias("p")
    agg = stored.groupBy("analyst_id").agg(latest, F.countDistinct("calibrated_at").alias("versions"))
    return agg.select(
        "analyst_id",
        F.col("p.calibrated_at").alias("calibrated_at"),
        F.col("versions").cast("long"),
        *[F.col(f"p.{f}").alias(f) for f in S.BASELINE_FIELDS],
    )


def global_max_closure(clean: DataFrame) -> DataFrame:
    """One-row table with M, the latest closure in the whole log."""
    return clean.agg(F.max("closure_ts").alias("_max_closure"))


def with_global_max(clean: DataFrame, global_max: DataFrame | None = None) -> DataFrame:
    """Attach M (``_max_closure``); ``global_max`` supplies it when ``clean`` is only part of the log."""
    m = global_max if global_max is not None else global_max_closure(clean)
    # A one-row side: the broadcast is bounded by construction.
    return clean.crossJoin(F.broadcast(m))


def shift_split(clean: DataFrame, shift_hours: float = S.SHIFT_HOURS) -> DataFrame:
    """part = 'active' for the last ``shift_hours`` before the latest closure, else 'history'.

    The latest closure is fetched as one scalar and the boundary applied as a
    literal, so filters on ``part`` reach the Parquet scan of a written log.
    """
    latest = latest_micros(clean)
    if latest is None:
        return clean.withColumn("shift_start", F.lit(None).cast("timestamp")).withColumn("part", F.lit("history"))
    start = instant(latest - int(shift_hours * MICROS_PER_HOUR))
    return clean.withColumn("shift_start", start).withColumn(
        "part", F.when(F.col("closure_ts") >= start, "active").otherwise("history")
    )


def _fallback_aggregates(clean: DataFrame, global_max: DataFrame | None = None) -> DataFrame:
    """Per analyst: counts needed by the escalation and closure-rate fallbacks."""
    x = with_global_max(clean, global_max)
    cutoff = F.unix_micros("_max_closure") - F.lit(S.FALLBACK_CUTOFF_HOURS * MICROS_PER_HOUR)
    older = F.unix_micros("closure_ts") < cutoff
    esc = F.col("escalation_flag")
    return x.groupBy("analyst_id").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(esc).alias("esc_all"),
        F.count_if(older).alias("n_old"),
        F.count_if(older & esc).alias("esc_old"),
        F.min(F.when(older, F.col("closure_ts"))).alias("first_old"),
        F.max(F.when(older, F.col("closure_ts"))).alias("last_old"),
    )


def _whole_days(first, last):
    return F.floor((F.unix_micros(last) - F.unix_micros(first)) / F.lit(MICROS_PER_DAY))


def hourly_closures(n, first, last):
    """Closures per hour over the whole days between the first and the last one."""
    return n / F.greatest(F.lit(1.0), F.lit(24.0) * _whole_days(first, last))


def rate_fallbacks(clean: DataFrame, profiles: DataFrame, global_max: DataFrame | None = None) -> DataFrame:
    """Per analyst of the log: escalation and closure-rate baselines with their sources.

    ``profiles`` holds one row per analyst with baseline_escalation_rate and
    baseline_hourly_closures (null fields fall through to the log).
    """
    return resolve_rates(_fallback_aggregates(clean, global_max), profiles)


def resolve_rates(agg: DataFrame, profiles: DataFrame, *keys: str) -> DataFrame:
    """Rates and their sources from profiles, else from counts (``n_all``, ``n_old``, ...) per analyst and ``keys``."""
    prof = profiles.select(
        "analyst_id",
        F.col("baseline_escalation_rate").alias("_p_esc"),
        F.col("baseline_hourly_closures").alias("_p_hourly"),
    )
    x = agg.join(prof, "analyst_id", "left")
    esc_rate = (
        F.when(F.col("_p_esc").isNotNull(), F.col("_p_esc"))
        .when(F.col("n_old") > 0, F.col("esc_old") / F.col("n_old"))
        .when(F.col("n_all") > 0, F.col("esc_all") / F.col("n_all"))
        .otherwise(F.lit(S.DEFAULT_ESCALATION_RATE))
    )
    esc_source = (
        F.when(F.col("_p_esc").isNotNull(), "profile")
        .when(F.col("n_old") > 0, "history")
        .when(F.col("n_all") > 0, "all")
        .otherwise("default")
    )
    closure_rate = (
        F.when(F.col("_p_hourly").isNotNull(), F.col("_p_hourly"))
        .when(F.col("n_old") > 0, hourly_closures(F.col("n_old"), F.col("first_old"), F.col("last_old")))
        .otherwise(F.lit(S.DEFAULT_HOURLY_CLOSURES))
    )
    closure_source = (
        F.when(F.col("_p_hourly").isNotNull(), "profile")
        .when(F.col("n_old") > 0, "history")
        .otherwise("default")
    )
    return x.select(
        "analyst_id",
        *keys,
        esc_rate.cast("double").alias("esc_rate"),
        esc_source.alias("esc_source"),
        closure_rate.cast("double").alias("closure_rate"),
        closure_source.alias("closure_source"),
    )


def escalation_rate_fallback(clean: DataFrame, profiles: DataFrame) -> DataFrame:
    r = rate_fallbacks(clean, profiles)
    return r.select("analyst_id", F.col("esc_rate").alias("rate"), F.col("esc_source").alias("source"))


def closure_rate_fallback(clean: DataFrame, profiles: DataFrame) -> DataFrame:
    r = rate_fallbacks(clean, profiles)
    return r.select("analyst_id", F.col("closure_rate").alias("rate"), F.col("closure_source").alias("source"))


def calibrate_profiles(clean: DataFrame, shift_hours: float = S.SHIFT_HOURS,
                       window_minutes: float = S.WINDOW_MINUTES,
                       block_minutes: DataFrame | float | None = None) -> DataFrame:
    """Baseline profile per analyst from history: means and spreads of three signals and two rates.

    The three signals are arrival-frame signals recomputed on history rows alone.
    """
    hist = _history_or_all(shift_split(clean, shift_hours))
    sums = SG.window_sums(hist, window_minutes, block_minutes)
    return profiles_from_signals(sums.withColumns(SG.arrival_signals(sums)))


def calibrate_from_log_signals(signals: DataFrame, shift_hours: float = S.SHIFT_HOURS) -> DataFrame:
    """Profiles from signals already computed on the whole log.

    An arrival frame only looks back in time, and every active-shift row closes
    after every history row, so a history row's signals are the same whether the
    active rows are present or not: the whole-log signal table can be reused.
    """
    return profiles_from_signals(_history_or_all(shift_split(signals, shift_hours)))


def _history_or_all(split: DataFrame) -> DataFrame:
    """History rows; all rows when the log has no history at all."""
    has_history = split.agg(F.count_if(F.col("part") == "history").alias("_n_hist"))
    return (
        split.crossJoin(F.broadcast(has_history))  # one-row side
        .where((F.col("part") == "history") | (F.col("_n_hist") == 0))
        .drop("part", "shift_start", "_n_hist")
    )


def profiles_from_signals(sig: DataFrame) -> DataFrame:
    def spread(c):
        return F.greatest(F.lit(LEAST_SPREAD), F.stddev_samp(c))

    return sig.groupBy("analyst_id").agg(
        F.avg("triage_interval").alias("mean_triage_interval"),
        spread("triage_interval").alias("std_triage_interval"),
        F.avg(F.col("uninvestigated_closures").cast("double")).alias("mean_uninvestigated_closures"),
        spread(F.col("uninvestigated_closures").cast("double")).alias("std_uninvestigated_closures"),
        F.avg("enrichment_depth").alias("mean_enrichment_depth"),
        spread("enrichment_depth").alias("std_enrichment_depth"),
        F.avg(F.col("escalation_flag").cast("double")).alias("baseline_escalation_rate"),
        hourly_closures(F.count(F.lit(1)), F.min("closure_ts"), F.max("closure_ts")).alias("baseline_hourly_closures"),
    )


def upsert_profiles(stored: DataFrame, fresh: DataFrame, calibrated_at) -> DataFrame:
    """Profile store after a calibration: each recalibrated analyst's profile replaces its
    earlier one; analysts not recalibrated keep theirs."""
    new = fresh.withColumn("calibrated_at", F.lit(calibrated_at).cast("timestamp")).select(
        "analyst_id", "calibrated_at", *S.BASELINE_FIELDS)
    kept = stored.select("analyst_id", "calibrated_at", *S.BASELINE_FIELDS).join(
        new.select("analyst_id"), "analyst_id", "left_anti")
    return kept.unionByName(new)


def baseline_with_defaults(clean: DataFrame, current: DataFrame) -> DataFrame:
    """Current profile per analyst of the log, or the default profile when none is stored."""
    analysts = clean.select("analyst_id").distinct()
    fields = list(S.DEFAULT_PROFILE)
    prof = current.select("analyst_id", *fields).withColumn("_has", F.lit(True))
    x = analysts.join(prof, "analyst_id", "left")
    is_default = F.col("_has").isNull()
    return x.select(
        "analyst_id",
        is_default.alias("is_default"),
        *[
            F.when(is_default, F.lit(S.DEFAULT_PROFILE[f])).otherwise(F.col(f)).cast("double").alias(f)
            for f in ["mean_triage_interval", "std_triage_interval", "mean_enrichment_depth",
                      "std_enrichment_depth", "mean_uninvestigated_closures", "std_uninvestigated_closures"]
        ],
    )


def unmatched_analysts(clean: DataFrame, current: DataFrame) -> DataFrame:
    """Analysts of the log without any stored profile (their rows score 0)."""
    per = clean.groupBy("analyst_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("closure_ts").alias("first_closure"),
        F.max("closure_ts").alias("last_closure"),
    )
    return per.join(current.select("analyst_id"), "analyst_id", "left_anti").select(
        "analyst_id", F.col("rows").cast("long"), "first_closure", "last_closure"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

def _clean_cte() -> str:
    from triagewatch.operators.cleaning import CLEAN_ALERT_LOG_SQL

    return f"clean AS ({CLEAN_ALERT_LOG_SQL})"


CURRENT_PROFILE_CTE = """profile AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY analyst_id ORDER BY calibrated_at DESC) AS rn
    FROM analyst_baselines) b WHERE rn = 1)"""

CURRENT_BASELINES_SQL = f"""
WITH {CURRENT_PROFILE_CTE},
versions AS (SELECT analyst_id, count(DISTINCT calibrated_at) AS versions FROM analyst_baselines GROUP BY analyst_id)
SELECT p.analyst_id, make_timestamp(epoch_us(p.calibrated_at)) AS calibrated_at, v.versions::BIGINT AS versions,
       {", ".join("p." + f for f in S.BASELINE_FIELDS)}
FROM profile p JOIN versions v USING (analyst_id)
"""


def rates_cte() -> str:
    """CTEs clean, profile and rates (esc_rate, esc_source, closure_rate, closure_source per analyst)."""
    return f"""{_clean_cte()},
{CURRENT_PROFILE_CTE},
gmax AS (SELECT max(closure_ts) AS mx FROM clean),
fb AS (
  SELECT analyst_id, count(*) AS n_all, count(*) FILTER (WHERE escalation_flag) AS esc_all,
         count(*) FILTER (WHERE closure_ts < mx - INTERVAL 1 DAY) AS n_old,
         count(*) FILTER (WHERE escalation_flag AND closure_ts < mx - INTERVAL 1 DAY) AS esc_old,
         min(closure_ts) FILTER (WHERE closure_ts < mx - INTERVAL 1 DAY) AS first_old,
         max(closure_ts) FILTER (WHERE closure_ts < mx - INTERVAL 1 DAY) AS last_old
  FROM clean, gmax GROUP BY analyst_id),
rates AS (
  SELECT fb.analyst_id,
         CASE WHEN p.baseline_escalation_rate IS NOT NULL THEN p.baseline_escalation_rate
              WHEN n_old > 0 THEN esc_old / n_old ELSE esc_all / n_all END AS esc_rate,
         CASE WHEN p.baseline_escalation_rate IS NOT NULL THEN 'profile'
              WHEN n_old > 0 THEN 'history' ELSE 'all' END AS esc_source,
         CASE WHEN p.baseline_hourly_closures IS NOT NULL THEN p.baseline_hourly_closures
              WHEN n_old > 0 THEN n_old / greatest(1.0, 24.0 * floor((epoch_us(last_old) - epoch_us(first_old)) / 86400000000.0))
              ELSE 15.0 END AS closure_rate,
         CASE WHEN p.baseline_hourly_closures IS NOT NULL THEN 'profile'
              WHEN n_old > 0 THEN 'history' ELSE 'default' END AS closure_source
  FROM fb LEFT JOIN profile p USING (analyst_id))"""


ESCALATION_RATE_FALLBACK_SQL = f"WITH {rates_cte()} SELECT analyst_id, esc_rate AS rate, esc_source AS source FROM rates"
CLOSURE_RATE_FALLBACK_SQL = f"WITH {rates_cte()} SELECT analyst_id, closure_rate AS rate, closure_source AS source FROM rates"

SHIFT_SPLIT_SQL = f"""
WITH {_clean_cte()}, gmax AS (SELECT max(closure_ts) AS mx FROM clean)
SELECT alert_id, analyst_id, triage_ts, closure_ts,
       CASE WHEN closure_ts >= mx - INTERVAL 8 HOUR THEN 'active' ELSE 'history' END AS part,
       mx - INTERVAL 8 HOUR AS shift_start
FROM clean, gmax
"""

BASELINE_WITH_DEFAULTS_SQL = f"""
WITH {_clean_cte()}, {CURRENT_PROFILE_CTE}
SELECT a.analyst_id, p.analyst_id IS NULL AS is_default,
       CASE WHEN p.analyst_id IS NULL THEN 180.0 ELSE p.mean_triage_interval END AS mean_triage_interval,
       CASE WHEN p.analyst_id IS NULL THEN 60.0 ELSE p.std_triage_interval END AS std_triage_interval,
       CASE WHEN p.analyst_id IS NULL THEN 6.0 ELSE p.mean_enrichment_depth END AS mean_enrichment_depth,
       CASE WHEN p.analyst_id IS NULL THEN 1.0 ELSE p.std_enrichment_depth END AS std_enrichment_depth,
       CASE WHEN p.analyst_id IS NULL THEN 0.05 ELSE p.mean_uninvestigated_closures END AS mean_uninvestigated_closures,
       CASE WHEN p.analyst_id IS NULL THEN 0.02 ELSE p.std_uninvestigated_closures END AS std_uninvestigated_closures
FROM (SELECT DISTINCT analyst_id FROM clean) a LEFT JOIN profile p USING (analyst_id)
"""

AFI_UNMATCHED_SQL = f"""
WITH {_clean_cte()}
SELECT analyst_id, count(*)::BIGINT AS rows, min(closure_ts) AS first_closure, max(closure_ts) AS last_closure
FROM clean WHERE analyst_id NOT IN (SELECT analyst_id FROM analyst_baselines)
GROUP BY analyst_id
"""


def baseline_profiles_sql() -> str:
    """Profiles calibrated from history, with the signals recomputed on history rows only."""
    from triagewatch.operators.cleaning import CLEAN_ALERT_LOG_SQL

    return f"""
WITH full_clean AS ({CLEAN_ALERT_LOG_SQL}),
gmax AS (SELECT max(closure_ts) AS mx FROM full_clean),
hist AS (
  SELECT c.* FROM full_clean c, gmax
  WHERE c.closure_ts < mx - INTERVAL 8 HOUR
     OR NOT EXISTS (SELECT 1 FROM full_clean, gmax g2 WHERE closure_ts < g2.mx - INTERVAL 8 HOUR)),
sig AS (
  SELECT r.analyst_id, r.alert_id, r.triage_ts, any_value(r.closure_ts) AS closure_ts,
         any_value(r.escalation_flag) AS escalation_flag,
         avg((epoch_us(q.closure_ts) - epoch_us(q.triage_ts)) / 1e6) AS triage_interval,
         avg(q.enrichment_actions) AS enrichment_depth,
         count(*) FILTER (WHERE q.closure_type = 'dismissed' AND q.enrichment_actions = 0
                          AND regexp_full_match(q.notes, '[\\s\\p{{Z}}\\x{{85}}\\x{{0B}}]*')) AS uninvestigated_closures
  FROM hist r JOIN hist q ON q.analyst_id = r.analyst_id
   AND epoch_us(q.closure_ts) > epoch_us(r.closure_ts) - 3600000000
   AND (q.closure_ts < r.closure_ts OR (q.closure_ts = r.closure_ts AND (q.triage_ts < r.triage_ts
        OR (q.triage_ts = r.triage_ts AND q.alert_id <= r.alert_id))))
  GROUP BY r.analyst_id, r.alert_id, r.triage_ts)
SELECT analyst_id,
       avg(triage_interval) AS mean_triage_interval,
       greatest(0.0001, coalesce(stddev_samp(triage_interval), 0)) AS std_triage_interval,
       avg(uninvestigated_closures) AS mean_uninvestigated_closures,
       greatest(0.0001, coalesce(stddev_samp(uninvestigated_closures), 0)) AS std_uninvestigated_closures,
       avg(enrichment_depth) AS mean_enrichment_depth,
       greatest(0.0001, coalesce(stddev_samp(enrichment_depth), 0)) AS std_enrichment_depth,
       avg(CASE WHEN escalation_flag THEN 1.0 ELSE 0.0 END) AS baseline_escalation_rate,
       count(*) / greatest(1.0, 24.0 * floor((epoch_us(max(closure_ts)) - epoch_us(min(closure_ts))) / 86400000000.0))
         AS baseline_hourly_closures
FROM sig GROUP BY analyst_id
"""
