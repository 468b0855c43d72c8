"""Degradation detection: enrichment drops in the active shift, tested against history.

For every active-shift row the 60-minute peer frame of enrichment counts is
compared with the analyst's whole history by a rank-sum test (see ``ranksum``).
All per-window quantities are frame sums except the tie correction, which needs
the per-window count w_v of every value v.  It is obtained from an event
stream: each row enters the count of its value at its closure time and leaves it
one window later; a running count per (analyst, value) gives w_v after each
event and a running sum of the resulting change of
sum_v (3 b_v^2 w_v + 3 b_v w_v^2 + w_v^3 - w_v) gives the term at any time.
Everything is partitioned by (analyst, time block) with halo rows, like the
signal frames, so a hot analyst is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagewatch import schema as S
from triagewatch.functions.stats import round_half_up
from triagewatch.functions.timefmt import MICROS_PER_HOUR, MICROS_PER_MINUTE, instant, iso_utc_text, latest_micros, parse_instant
from triagewatch.operators import baselines as BL
from triagewatch.operators import frames
from triagewatch.operators import ranksum as RS
from triagewatch.session import materialize

WINDOW_COLUMNS = ["alert_id", "analyst_id", "triage_ts", "closure_ts", "n1", "n2", "u1", "window_mean", "p_value"]
_WINDOWS_SCHEMA = ("alert_id string, analyst_id string, triage_ts timestamp, closure_ts timestamp, n1 bigint, "
                   "n2 bigint, u1 double, window_mean double, p_value double")
ANOMALY_COLUMNS = ["Timestamp", "Analyst", "Signal", "Deviation", "p_value", "State"]
#: Hours with closures that an analyst needs, in the shift and before it, for a test of closure rates.
RATE_MIN_HOURS = 5
RATE_MIN_HISTORY_HOURS = 10


def baseline_histogram(clean: DataFrame, shift_hours: float = S.SHIFT_HOURS) -> DataFrame:
    """Per (analyst, enrichment value) over history rows: count, rows below, share."""
    hist = BL.shift_split(clean, shift_hours).where(F.col("part") == "history")
    counts = hist.groupBy("analyst_id", F.col("enrichment_actions").alias("v")).agg(F.count(F.lit(1)).alias("b"))
    h = RS.history_histogram(counts)
    total = F.sum("b").over(Window.partitionBy("analyst_id"))
    return h.select(
        "analyst_id",
        F.col("v").alias("enrichment_actions"),
        F.col("b").cast("long").alias("rows"),
        F.col("cum_below").cast("long").alias("cum_below"),
        (F.col("b") / total).alias("share"),
    )


def _window_tie_term(rows: DataFrame, window_minutes: float, block_minutes: float | None) -> DataFrame:
    """sum_v g_v(w_v) over each owned row's peer frame, g_v(w) = 3b^2 w + 3b w^2 + w^3 - w.

    ``rows`` carries (analyst_id, alert_id, triage_ts, closure_ts, v, b, is_probe).
    Returns (analyst_id, alert_id, triage_ts, _tie_w) for probe rows.
    """
    w_us = int(window_minutes * MICROS_PER_MINUTE)
    x = frames.with_halo(rows, window_minutes, block_minutes)  # adds _c_us, _blk, _own
    entries = x.select("analyst_id", "_blk", "v", "b", F.col("_c_us").alias("_time"), F.lit(1).alias("_d"))
    exits = x.select("analyst_id", "_blk", "v", "b", (F.col("_c_us") + F.lit(w_us)).alias("_time"),
                     F.lit(-1).alias("_d"))
    ev = entries.unionByName(exits)
    wv = Window.partitionBy("analyst_id", "_blk", "v").orderBy("_time", "_d").rowsBetween(Window.unboundedPreceding, 0)
    ev = ev.withColumn("_w_after", F.sum("_d").over(wv))
    b = F.col("b").cast("double")

    def g(w):
        w = w.cast("double")
        return F.lit(3.0) * b * b * w + F.lit(3.0) * b * w * w + w * w * w - w

    ev = ev.withColumn("_inc", g(F.col("_w_after")) - g(F.col("_w_after") - F.col("_d")))
    probes = x.where(F.col("_own") & F.col("is_probe")).select(
        "analyst_id", "_blk", F.col("_c_us").alias("_time"), F.lit(0.0).alias("_inc"),
        "alert_id", "triage_ts",
    )
    stream = ev.select("analyst_id", "_blk", "_time", "_inc",
                       F.lit(None).cast("string").alias("alert_id"),
                       F.lit(None).cast("timestamp").alias("triage_ts")).unionByName(probes)
    run = Window.partitionBy("analyst_id", "_blk").orderBy("_time").rangeBetween(Window.unboundedPreceding, 0)
    stream = stream.withColumn("_tie_w", F.sum("_inc").over(run))
    return stream.where(F.col("alert_id").isNotNull()).select("analyst_id", "alert_id", "triage_ts", "_tie_w")


def degradation_windows(clean: DataFrame, shift_hours: float = S.SHIFT_HOURS,
                        window_minutes: float = S.WINDOW_MINUTES, block_minutes: float | None = None) -> DataFrame:
    """Rank-sum test of each active row's peer-frame enrichment sample against the analyst's history."""
    w_us = int(window_minutes * MICROS_PER_MINUTE)
    # The shift boundary as a literal (one scalar): the filters below then reach
    # the Parquet scan, and the active region reads only the row groups of its
    # last hours instead of the whole log.
    latest = latest_micros(clean)
    if latest is None:
        return clean.sparkSession.createDataFrame([], _WINDOWS_SCHEMA)
    start_us = latest - int(shift_hours * MICROS_PER_HOUR)
    start = instant(start_us)
    v = clean.withColumn("v", F.col("enrichment_actions"))
    history = v.where(F.col("closure_ts") < start)
    region = v.where(F.col("closure_ts") > instant(start_us - w_us)).withColumn(
        "part", F.when(F.col("closure_ts") >= start, "active").otherwise("history"))
    hist_counts = history.groupBy("analyst_id", "v").agg(F.count(F.lit(1)).alias("b"))
    seen = region.select("analyst_id", "v", F.lit(0).cast("long").alias("b"))
    values = hist_counts.unionByName(seen).groupBy("analyst_id", "v").agg(F.sum("b").alias("b"))
    hist = RS.history_histogram(values)
    per_analyst = hist.groupBy("analyst_id").agg(
        F.sum("b").alias("n2"),
        F.sum(RS.tie_term(F.col("b"))).alias("_tie_h"),
        F.min(F.when(F.col("b") > 0, F.col("v"))).alias("_h_min"),
        F.max(F.when(F.col("b") > 0, F.col("v"))).alias("_h_max"),
    ).where(F.col("n2") >= S.DEGRADATION_MIN_HISTORY)

    # The active region (one shift plus one window) is read by three branches below;
    # it is materialized once.
    rows = materialize(
        region.join(per_analyst.select("analyst_id"), "analyst_id", "left_semi")
        .join(hist.select("analyst_id", "v", "u", "b"), ["analyst_id", "v"])
        .withColumn("is_probe", F.col("part") == "active")
    )
    per_analyst = materialize(per_analyst)
    sums = frames.rolling_sums(
        rows,
        peer={
            "n1": F.lit(1),
            "_s1": F.col("v"),
            "_s2": F.col("v") * F.col("v"),
            "u1": F.col("u"),
        },
        window_minutes=window_minutes,
        block_minutes=block_minutes,
    ).where(F.col("is_probe") & (F.col("n1") >= S.DEGRADATION_MIN_WINDOW))
    ties_w = _window_tie_term(rows, window_minutes, block_minutes)
    x = (
        sums.join(ties_w, ["analyst_id", "alert_id", "triage_ts"])
        .join(per_analyst, "analyst_id")
        .withColumn("_ties", F.col("_tie_h") + F.col("_tie_w"))
        .withColumn("window_mean", F.col("_s1") / F.col("n1"))
        .withColumn("_const_w", F.col("n1").cast("double") * F.col("_s2") == F.col("_s1").cast("double") * F.col("_s1"))
        .withColumn("_const_h", F.col("_h_min") == F.col("_h_max"))
        .withColumn("_equal", F.col("window_mean") == F.col("_h_min"))
    )
    x = RS.finish_p_value(x, "n1", "n2", "u1", "_ties", "_const_w", "_const_h", "_equal")
    return x.select(
        "alert_id", "analyst_id", "triage_ts", "closure_ts",
        F.col("n1").cast("long"), F.col("n2").cast("long"), F.col("u1").cast("double"),
        "window_mean", "p_value",
    )


def compare_samples(counts: DataFrame) -> DataFrame:
    """Rank-sum test per analyst of two samples, given as counts of each value ``v``:
    ``a`` in the recent sample and ``b`` in the analyst's history."""
    h = RS.history_histogram(counts)
    t = F.col("a") + F.col("b")
    v = F.col("v").cast("double")
    per = h.groupBy("analyst_id").agg(
        F.sum("a").alias("n1"),
        F.sum("b").alias("n2"),
        F.try_divide(F.sum(F.col("a") * v), F.sum("a")).alias("window_mean"),
        F.try_divide(F.sum(F.col("b") * v), F.sum("b")).alias("history_mean"),
        F.sum(F.col("a") * F.col("u")).alias("_u1"),
        F.sum(RS.tie_term(t)).alias("_ties"),
        F.count_if(F.col("a") > 0).alias("_na"),
        F.count_if(F.col("b") > 0).alias("_nb"),
        F.max(F.when(F.col("a") > 0, F.col("v"))).alias("_va"),
        F.max(F.when(F.col("b") > 0, F.col("v"))).alias("_vb"),
    )
    per = per.withColumns(
        {
            "_const_w": F.col("_na") == 1,
            "_const_h": F.col("_nb") == 1,
            "_equal": F.col("_va") == F.col("_vb"),
            "u1": F.when((F.col("n1") > 0) & (F.col("n2") > 0), F.col("_u1").cast("double")),
        }
    )
    per = RS.finish_p_value(per, "n1", "n2", "_u1", "_ties", "_const_w", "_const_h", "_equal")
    return per.select("analyst_id", F.col("n1").cast("long"), F.col("n2").cast("long"), "window_mean", "history_mean", "u1", "p_value")


def mann_whitney(clean: DataFrame, shift_hours: float = S.SHIFT_HOURS) -> DataFrame:
    """Per analyst: the whole active shift's enrichment counts against the analyst's history."""
    split = BL.shift_split(clean, shift_hours)
    counts = split.groupBy("analyst_id", F.col("enrichment_actions").alias("v")).agg(
        F.count_if(F.col("part") == "active").alias("a"),
        F.count_if(F.col("part") == "history").alias("b"),
    )
    return compare_samples(counts).drop("window_mean", "history_mean")


def alert_rate_anomalies(clean: DataFrame, shift_hours: float = S.SHIFT_HOURS) -> DataFrame:
    """Analysts whose hourly closure counts in the active shift differ from their history; ``anomaly`` marks surges.

    Hours count from the start of the shift. Only hours with closures are compared, since
    the log doesn't tell time off from idle time.
    """
    latest = latest_micros(clean) or 0
    start = latest - int(shift_hours * MICROS_PER_HOUR)
    # the latest closure ends the shift and belongs to its last hour
    closed = F.least(F.unix_micros("closure_ts"), F.lit(latest - 1))
    hours = clean.groupBy("analyst_id", F.floor((closed - F.lit(start)) / F.lit(MICROS_PER_HOUR)).alias("hour")).agg(
        F.count(F.lit(1)).alias("v"))
    counts = hours.groupBy("analyst_id", "v").agg(
        F.count_if(F.col("hour") >= 0).alias("a"), F.count_if(F.col("hour") < 0).alias("b"))
    tested = compare_samples(counts).where((F.col("n1") >= RATE_MIN_HOURS) & (F.col("n2") >= RATE_MIN_HISTORY_HOURS))
    surge = (F.col("p_value") < S.DEGRADATION_ALPHA) & (F.col("window_mean") > F.col("history_mean"))
    return tested.withColumn("anomaly", surge).withColumn("p_value", round_half_up(F.col("p_value"), 4)).select(
        "analyst_id", "n1", "n2", "window_mean", "history_mean", "u1", "p_value", "anomaly")


def degradation_states(windows: DataFrame, current: DataFrame) -> DataFrame:
    """Significant drops graded by z-score against the stored enrichment profile."""
    prof = current.select("analyst_id", F.col("mean_enrichment_depth").alias("_bm"),
                          F.col("std_enrichment_depth").alias("_bs"))
    x = windows.join(prof, "analyst_id", "left")
    bm = F.coalesce(F.col("_bm"), F.lit(S.DEGRADATION_DEFAULT_MEAN))
    bs = F.coalesce(F.col("_bs"), F.lit(S.DEGRADATION_DEFAULT_STD))
    bs = F.when(bs <= 0, F.lit(1.0)).otherwise(bs)
    x = x.withColumn("_bm2", bm).withColumn("_bs2", bs)
    x = x.where((F.col("p_value") < S.DEGRADATION_ALPHA) & (F.col("window_mean") < F.col("_bm2")))
    z = (F.col("window_mean") - F.col("_bm2")) / F.col("_bs2")
    state = F.when(z < -3, "CRITICAL").when(z < -2, "HIGH").otherwise("ELEVATED")
    return x.select(
        "alert_id", "analyst_id", "triage_ts", "closure_ts",
        round_half_up(z, 2).alias("deviation"),
        round_half_up(F.col("p_value"), 4).alias("p_value"),
        state.alias("state"),
    )


def degradation_anomalies(states: DataFrame) -> DataFrame:
    """One anomaly per (analyst, state): its latest flagged row."""
    last = F.max(F.struct("closure_ts", "triage_ts", "alert_id", "deviation", "p_value")).alias("r")
    agg = states.groupBy("analyst_id", "state").agg(last)
    return agg.select(
        iso_utc_text(F.col("r.closure_ts")).alias("Timestamp"),
        F.col("analyst_id").alias("Analyst"),
        F.lit("Enrichment Depth").alias("Signal"),
        F.col("r.deviation").alias("Deviation"),
        F.col("r.p_value").alias("p_value"),
        F.col("state").alias("State"),
    )


def anomaly_log(anomalies: DataFrame) -> DataFrame:
    """Anomalies newest first with 1-based positions."""
    return frames.with_position(anomalies.select(*ANOMALY_COLUMNS),
                                F.col("Timestamp").desc(), F.col("Analyst").asc(), F.col("State").asc())


def anomalies_in_window(anomalies: DataFrame, clean: DataFrame, mode: str = "8h") -> DataFrame:
    """Anomalies whose Timestamp lies inside the report window (8h, 24h or all)."""
    hours = {"8h": 8, "24h": 24, "all": None}
    if mode not in hours:
        raise ValueError(f"unknown report window mode {mode!r}")
    latest, earliest = clean.agg(F.max(F.unix_micros("closure_ts")), F.min(F.unix_micros("closure_ts"))).first()
    if latest is None:
        return anomalies.limit(0).select(*ANOMALY_COLUMNS)
    start = earliest if mode == "all" else latest - hours[mode] * MICROS_PER_HOUR
    return anomalies.where(parse_instant(F.col("Timestamp")) >= instant(start)).select(*ANOMALY_COLUMNS)


def baseline_histogram_sql() -> str:
    """Reference SQL (DuckDB) of the history histogram."""
    from triagewatch.operators.cleaning import CLEAN_ALERT_LOG_SQL

    return f"""
WITH clean AS ({CLEAN_ALERT_LOG_SQL}),
h AS (SELECT c.* FROM clean c WHERE closure_ts < (SELECT max(closure_ts) FROM clean) - INTERVAL 8 HOUR),
counts AS (SELECT analyst_id, enrichment_actions, count(*) AS rows FROM h GROUP BY ALL)
SELECT analyst_id, enrichment_actions, rows::BIGINT AS rows,
       coalesce(sum(rows) OVER (PARTITION BY analyst_id ORDER BY enrichment_actions
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cum_below,
       rows / sum(rows) OVER (PARTITION BY analyst_id) AS share
FROM counts
"""
