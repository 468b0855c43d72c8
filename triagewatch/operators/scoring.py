"""Fatigue scoring: standardised signals, the bounded fatigue index and derived risk scores.

``signal_table`` computes every rolling signal of the clean log in one window
pass (plus the first-five entropy pass); ``score_table`` adds the profile-based
scores and the per-analyst lags.  Everything after the window pass is a
row-local projection inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagewatch import schema as S
from triagewatch.functions.stats import clip, round_half_up, sigmoid, zscore
from triagewatch.functions.timefmt import utc_hour
from triagewatch.operators import baselines as BL
from triagewatch.operators import frames
from triagewatch.operators import signals as SG
from triagewatch.session import materialize

SCORED_COLUMNS = [
    "alert_id", "analyst_id", "triage_ts", "closure_ts", "siem_provider", "closure_type", "mitre_tactic",
    "triage_interval", "uninvestigated_closures", "enrichment_depth", "escalation_deviations",
    "hourly_closure_rate", "automation_bias_index", "context_switch_count", "contextual_entropy",
    "mitre_workload", "afi_score", "fatigue_velocity", "fatigue_acceleration", "hep_score",
    "burnout_risk_index", "financial_risk_exposure",
]

PROFILE_SCORE_FIELDS = [
    "mean_triage_interval", "std_triage_interval", "mean_uninvestigated_closures",
    "std_uninvestigated_closures", "mean_enrichment_depth", "std_enrichment_depth",
]


def frame_signals(clean: DataFrame, window_minutes: float = S.WINDOW_MINUTES,
                  block_minutes: float | None = None) -> DataFrame:
    """Clean log + the signals that follow from sums over each row's frame."""
    sums = SG.window_sums(clean, window_minutes, block_minutes)
    return sums.withColumns(SG.arrival_signals(sums)).withColumns(SG.peer_signals())


def signal_sums(clean: DataFrame, window_minutes: float = S.WINDOW_MINUTES,
                block_minutes: float | None = None) -> DataFrame:
    """Clean log + every rolling signal that needs no baseline (frame sums, entropy, workload)."""
    x = SG.window_sums(clean, window_minutes, block_minutes, keep_blocks=True)
    x = frames.own_rows(SG.contextual_entropy(clean, x, window_minutes, block_minutes))
    x = x.withColumns(SG.arrival_signals(x)).withColumns(SG.peer_signals())
    return x.withColumn("mitre_workload", SG.mitre_workload(F.col("mitre_tactic")))


def with_rates(sums: DataFrame, clean: DataFrame, rate_profiles: DataFrame,
               global_max: DataFrame | None = None) -> DataFrame:
    """Attach the baseline-rate signals (escalation deviation, hourly closure rate).

    Rates, like profiles, are one short row per analyst: they go to the alerts, which stay where they are.
    """
    rates = BL.rate_fallbacks(clean, rate_profiles, global_max).select("analyst_id", "esc_rate", "closure_rate")
    return sums.join(F.broadcast(rates), "analyst_id", "left").withColumns(SG.rate_signals())


def signal_table(clean: DataFrame, rate_profiles: DataFrame, window_minutes: float = S.WINDOW_MINUTES,
                 block_minutes: float | None = None, global_max: DataFrame | None = None) -> DataFrame:
    """Clean log + all rolling signals.  ``rate_profiles`` supplies the baseline rates.

    ``global_max`` (one row, ``_max_closure``) is needed when ``clean`` holds only
    some analysts of the log, as in incremental streaming updates.
    """
    sums = signal_sums(clean, window_minutes, block_minutes)
    return with_rates(sums, clean, rate_profiles, global_max)


def with_profile(x: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach the analyst's profile fields and ``has_profile`` (left join on analyst_id)."""
    prof = profiles.select("analyst_id", *[F.col(f).alias(f"p_{f}") for f in PROFILE_SCORE_FIELDS]).withColumn(
        "has_profile", F.lit(True)
    )
    return x.join(F.broadcast(prof), "analyst_id", "left").withColumn("has_profile", F.coalesce("has_profile", F.lit(False)))


def zscore_columns() -> dict:
    has = F.col("has_profile")

    def z(value, field, negate=False):
        mean = F.coalesce(F.col(f"p_mean_{field}"), F.lit(0.0))
        std = F.coalesce(F.col(f"p_std_{field}"), F.lit(1.0))
        return F.when(has, zscore(F.col(value).cast("double"), mean, std, negate))

    return {
        "z_triage": z("triage_interval", "triage_interval"),
        "z_uninvestigated": z("uninvestigated_closures", "uninvestigated_closures"),
        "z_enrichment": z("enrichment_depth", "enrichment_depth", negate=True),
        "z_escalation": F.col("escalation_deviations") / F.lit(S.ESCALATION_SCALE),
        "z_closure": (F.col("hourly_closure_rate") - F.lit(S.CLOSURE_CENTRE)) / F.lit(S.CLOSURE_SCALE),
    }


def sigmoid_columns() -> dict:
    return {f"s_{n}": sigmoid(F.col(f"z_{n}")) for n in ("triage", "uninvestigated", "enrichment", "escalation", "closure")}


def night_column():
    h = utc_hour(F.col("closure_ts"))
    return h.between(S.NIGHT_FIRST_HOUR, S.NIGHT_LAST_HOUR)


def afi_column():
    raw = (
        F.lit(S.W_TRIAGE) * F.col("s_triage")
        + F.lit(S.W_UNINVESTIGATED) * F.col("s_uninvestigated")
        + F.lit(S.W_ENRICHMENT) * F.col("s_enrichment")
        + F.lit(S.W_ESCALATION) * F.col("s_escalation")
        + F.lit(S.W_CLOSURE) * F.col("s_closure")
    )
    m = F.when(F.col("night"), F.lit(S.NIGHT_MULTIPLIER)).otherwise(F.lit(1.0))
    return F.when(~F.col("has_profile"), F.lit(0.0)).otherwise(clip(F.lit(100.0) * raw * m, 0.0, 100.0))


def error_percent(afi="afi_score", switching="context_switching", bias="automation_bias_index"):
    """Predicted probability of a wrong closure in percent, not rounded."""
    a, c, b = F.col(afi), F.col(switching), F.col(bias)
    f = F.when(a > 50, F.exp((a - 50) / 25.0)).otherwise(F.lit(1.0))
    g = F.when(c.isNull(), F.lit(1.0)).otherwise(F.lit(1.0) + F.lit(0.08) * F.greatest(F.lit(0.0), c - 3))
    hep = F.lit(100.0) * F.lit(0.02) * F.lit(1.0) * f * g * (F.lit(1.0) + F.lit(0.8) * b)
    return F.least(F.lit(99.9), hep)


def hep_column():
    return round_half_up(error_percent(), 2)


def burnout_columns(base_col="p_mean_triage_interval"):
    base = F.coalesce(F.col(base_col), F.lit(180.0))
    rush = F.when(base > 0, F.greatest(F.lit(0.0), F.lit(1.0) - F.col("triage_interval") / base)).otherwise(0.0)
    bri = clip(
        F.lit(0.40) * F.col("afi_score") + F.lit(35.0) * rush + F.lit(25.0) * F.col("uninvestigated_closures"),
        0.0,
        100.0,
    )
    return {
        "burnout_risk_index": round_half_up(bri, 1),
        "financial_risk_exposure": round_half_up(bri / 100.0 * S.BURNOUT_HOURS_AT_RISK * S.BURNOUT_HOURLY_COST, 2),
    }


def fatigue_scores(clean: DataFrame, profiles: DataFrame, block_minutes=None) -> DataFrame:
    """Clean log with ``has_profile`` and ``afi_score``, for jobs that need no entropy, lags or risks."""
    return with_index(with_rates(frame_signals(clean, block_minutes=block_minutes), clean, profiles), profiles)


def with_index(signals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Signals with ``has_profile`` and ``afi_score``."""
    x = with_profile(signals, profiles)
    x = x.withColumns(zscore_columns()).withColumns(sigmoid_columns()).withColumn("night", night_column())
    return x.withColumn("afi_score", afi_column())


def score_table(signals: DataFrame, profiles: DataFrame, block_minutes: float | None = None) -> DataFrame:
    """Signals + z-scores, fatigue index, velocity, lags, HEP, burnout and money at risk."""
    return finish_scores(indexed_signals(signals, profiles, block_minutes))


def indexed_signals(signals: DataFrame, profiles: DataFrame, block_minutes=None) -> DataFrame:
    """Like ``stored_scores``, from signals that were computed before the profiles were known."""
    x = with_index(signals, profiles).drop(*NOT_STORED)
    return frames.with_previous(x, ["afi_score"], block_minutes, numbered=False)


#: Columns that ``stored_scores`` leaves out: inputs of the signals, and what follows from the signals again.
NOT_STORED = ["ingested_at", "notes", "severity_assigned", "context_switch_count", "esc_rate", "closure_rate", "_n_arr",
              "_dur_us", "_enr", "_short", "_esc", "_n_peer", "_blind", "_sw_sum", "_sw_n", "_c_us", "_t_us", "_own",
              "night", *[f"{k}_{n}" for k in "zs" for n in ("triage", "uninvestigated", "enrichment", "escalation", "closure")]]


def score_log(clean: DataFrame, profiles: DataFrame, block_minutes=None) -> DataFrame:
    """``signal_table`` and ``score_table`` of a whole log in one: alerts are exchanged and stored once."""
    return finish_scores(stored_scores(clean, profiles, block_minutes))


def stored_scores(clean: DataFrame, profiles: DataFrame, block_minutes=None) -> DataFrame:
    """Signals, fatigue index and the two before: what ``finish_scores`` needs of each alert.

    Sums, the previous scores and the first five rows of a frame all need an analyst's rows of one
    time block together. What follows from a stored row alone is computed when it is read.
    """
    x = SG.window_sums(clean, block_minutes=block_minutes, keep_blocks=True)
    x = x.withColumns(SG.arrival_signals(x)).withColumns(SG.peer_signals())
    x = with_index(with_rates(x, clean, profiles), profiles)
    x = SG.contextual_entropy(clean, frames.previous_in_block(x, ["afi_score"]), block_minutes=block_minutes)
    return frames.across_blocks(materialize(x.where("_own").drop(*NOT_STORED), "zstd"), ["afi_score"])


def finish_scores(stored: DataFrame) -> DataFrame:
    """All columns of ``score_table`` from rows of ``stored_scores``."""
    x = stored.withColumn("mitre_workload", SG.mitre_workload(F.col("mitre_tactic")))
    return with_scores(x.withColumns(zscore_columns()).withColumns(sigmoid_columns()).withColumn("night", night_column()))


def with_scores(x: DataFrame) -> DataFrame:
    """Add velocity, lags, HEP, burnout and money at risk to rows with their fatigue index and the two before."""
    a, p1, p2 = F.col("afi_score"), F.col("prev1_afi_score"), F.col("prev2_afi_score")
    v = F.when(p1.isNull(), F.lit(0.0)).otherwise(F.lit(S.VELOCITY_SCALE) * (a - p1))
    v_prev = F.when(p2.isNull(), F.lit(0.0)).otherwise(F.lit(S.VELOCITY_SCALE) * (p1 - p2))
    x = x.withColumns(
        {
            "fatigue_velocity": v,
            "fatigue_acceleration": F.when(p1.isNull(), F.lit(0.0)).otherwise(v - v_prev),
            "afi_lag1": F.coalesce(p1, F.lit(S.LAG_DEFAULT)),
            "afi_lag2": F.coalesce(p2, F.lit(S.LAG_DEFAULT)),
            "hep_score": hep_column(),
        }
    )
    x = x.withColumns(burnout_columns())
    return x.withColumn("context_switch_count", F.col("context_switching"))


def scored_alerts(scores: DataFrame) -> DataFrame:
    return scores.select(*SCORED_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): the scored table as one statement over the
# self-join signal statement, the current profiles and the rate fallbacks.
# ---------------------------------------------------------------------------

def _round_sql(expr: str, digits: int) -> str:
    """Half-up rounding of the shortest decimal text of the value rounded to 9 decimals, as
    ``round_half_up`` does in Spark."""
    return f"round(CAST(CAST(round(({expr})::DOUBLE, 9) AS VARCHAR) AS DECIMAL(38, 18)), {digits})::DOUBLE"


def scored_sql(window_minutes: float = S.WINDOW_MINUTES) -> str:
    from triagewatch.operators.baselines import rates_cte
    from triagewatch.operators.signals import signals_sql

    def z(value, field, negate=False):
        diff = f"(coalesce(p.mean_{field}, 0) - {value})" if negate else f"({value} - coalesce(p.mean_{field}, 0))"
        return (f"CASE WHEN p.analyst_id IS NULL THEN NULL WHEN coalesce(p.std_{field}, 1) <= 0 THEN 0.0 "
                f"ELSE {diff} / coalesce(p.std_{field}, 1) END")

    hep = ("least(99.9, 2.0 * CASE WHEN afi_score > 50 THEN exp((afi_score - 50) / 25) ELSE 1.0 END"
           " * CASE WHEN context_switching IS NULL THEN 1.0 ELSE 1 + 0.08 * greatest(0.0, context_switching - 3) END"
           " * (1 + 0.8 * automation_bias_index))")
    return f"""
WITH {rates_cte()},
sig AS ({signals_sql(window_minutes)}),
zs AS (
  SELECT s.*, p.analyst_id IS NOT NULL AS has_profile, p.mean_triage_interval AS p_mean_triage,
         abs(s.escalation_share - r.esc_rate) AS escalation_deviations,
         CASE WHEN r.closure_rate IS NULL OR r.closure_rate = 0 THEN 1.0
              ELSE s.arrival_rows / r.closure_rate END AS hourly_closure_rate,
         {z('s.triage_interval', 'triage_interval')} AS z_triage,
         {z('s.uninvestigated_closures', 'uninvestigated_closures')} AS z_uninvestigated,
         {z('s.enrichment_depth', 'enrichment_depth', negate=True)} AS z_enrichment
  FROM sig s LEFT JOIN rates r USING (analyst_id) LEFT JOIN profile p USING (analyst_id)),
sq AS (
  SELECT *, escalation_deviations / 0.15 AS z_escalation, (hourly_closure_rate - 1.0) / 0.5 AS z_closure,
         hour(closure_ts) BETWEEN 2 AND 6 AS night
  FROM zs),
sg AS (
  SELECT *, 1 / (1 + exp(-z_triage)) AS s_triage, 1 / (1 + exp(-z_uninvestigated)) AS s_uninvestigated,
         1 / (1 + exp(-z_enrichment)) AS s_enrichment, 1 / (1 + exp(-z_escalation)) AS s_escalation,
         1 / (1 + exp(-z_closure)) AS s_closure
  FROM sq),
af AS (
  SELECT *, CASE WHEN NOT has_profile THEN 0.0 ELSE least(greatest(100 * (0.25 * s_triage + 0.25 * s_uninvestigated
            + 0.20 * s_enrichment + 0.15 * s_escalation + 0.15 * s_closure)
            * CASE WHEN night THEN 1.2 ELSE 1.0 END, 0.0), 100.0) END AS afi_score
  FROM sg),
lg AS (
  SELECT *, lag(afi_score, 1) OVER w AS p1, lag(afi_score, 2) OVER w AS p2
  FROM af WINDOW w AS (PARTITION BY analyst_id ORDER BY closure_ts, triage_ts, alert_id)),
br AS (
  SELECT *, least(greatest(0.40 * afi_score
            + 35.0 * CASE WHEN coalesce(p_mean_triage, 180.0) > 0
                          THEN greatest(0.0, 1 - triage_interval / coalesce(p_mean_triage, 180.0)) ELSE 0.0 END
            + 25.0 * uninvestigated_closures, 0.0), 100.0) AS bri
  FROM lg)
SELECT alert_id, analyst_id, triage_ts, closure_ts, siem_provider, closure_type, mitre_tactic,
       triage_interval, uninvestigated_closures::BIGINT AS uninvestigated_closures, enrichment_depth,
       escalation_deviations, hourly_closure_rate, automation_bias_index,
       context_switching AS context_switch_count, contextual_entropy,
       round(coalesce(CASE mitre_tactic {" ".join(f"WHEN '{k}' THEN {v}" for k, v in S.TACTIC_WEIGHTS.items())}
                      END, 2.0) * 10.0, 2) AS mitre_workload,
       afi_score,
       CASE WHEN p1 IS NULL THEN 0.0 ELSE 15 * (afi_score - p1) END AS fatigue_velocity,
       CASE WHEN p1 IS NULL THEN 0.0 WHEN p2 IS NULL THEN 15 * (afi_score - p1)
            ELSE 15 * (afi_score - p1) - 15 * (p1 - p2) END AS fatigue_acceleration,
       {_round_sql(hep, 2)} AS hep_score,
       {_round_sql("bri", 1)} AS burnout_risk_index,
       {_round_sql("bri / 100 * 15 * 445", 2)} AS financial_risk_exposure,
       has_profile, night, z_triage, z_uninvestigated, z_enrichment, z_escalation, z_closure,
       s_triage, s_uninvestigated, s_enrichment, s_escalation, s_closure,
       coalesce(p1, 50.0) AS afi_lag1, coalesce(p2, 50.0) AS afi_lag2
FROM br
"""


def _from_scored(columns: str) -> str:
    return f"SELECT alert_id, analyst_id, triage_ts, closure_ts, {columns} FROM ({scored_sql()}) s"


SCORED_ALERTS_SQL = f"SELECT {', '.join(SCORED_COLUMNS)} FROM ({scored_sql()}) s"
ZSCORE_SIGNALS_SQL = _from_scored("has_profile, z_triage, z_uninvestigated, z_enrichment, z_escalation, z_closure")
SIGMOID_SIGNALS_SQL = _from_scored("s_triage, s_uninvestigated, s_enrichment, s_escalation, s_closure")
AFI_SCORE_SQL = _from_scored("night, afi_score")
FATIGUE_VELOCITY_SQL = _from_scored("fatigue_velocity, fatigue_acceleration")
AFI_LAGS_SQL = _from_scored("afi_lag1, afi_lag2")
HEP_SCORE_SQL = _from_scored("hep_score")
BURNOUT_RISK_SQL = _from_scored("burnout_risk_index, financial_risk_exposure")
ESCALATION_DEVIATIONS_SQL = _from_scored("escalation_deviations")
HOURLY_CLOSURE_RATE_SQL = _from_scored("hourly_closure_rate")


def window_minutes_30_sql() -> str:
    from triagewatch.operators.baselines import rates_cte
    from triagewatch.operators.signals import signals_sql

    return f"""
WITH {rates_cte()}, sig AS ({signals_sql(30)})
SELECT s.alert_id, s.analyst_id, s.triage_ts, s.closure_ts, s.triage_interval, s.enrichment_depth,
       s.uninvestigated_closures::BIGINT AS uninvestigated_closures,
       CASE WHEN r.closure_rate IS NULL OR r.closure_rate = 0 THEN 1.0 ELSE s.arrival_rows / r.closure_rate END
         AS hourly_closure_rate
FROM sig s LEFT JOIN rates r USING (analyst_id)
"""
