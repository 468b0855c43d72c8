"""Reporting and advice tables built from the scored alerts.

Per-analyst "latest row" lookups are aggregates (``max`` of a struct led by the
closure order), so they combine map-side and never sort an analyst's rows in one
task.  Window filters relative to the latest closure use a one-row aggregate
joined back (a bounded broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagewatch import schema as S
from triagewatch.functions.stats import autonomy_level, band_engine, band_report, default_hep, round_half_up, sigmoid
from triagewatch.functions.timefmt import MICROS_PER_HOUR, MICROS_PER_MINUTE, instant, iso_utc_text, latest_micros
from triagewatch.operators.frames import in_blocks, with_position

ORDER = ["closure_ts", "triage_ts", "alert_id"]
CORE_SIGNALS = ["triage_interval", "uninvestigated_closures", "enrichment_depth", "escalation_deviations",
                "hourly_closure_rate"]
CHART_SIGNALS = {
    "Triage Interval": "triage_interval",
    "Enrichment Depth": "enrichment_depth",
    "Uninvestigated Closures": "uninvestigated_closures",
    "Escalation Deviations": "escalation_deviations",
    "Hourly Closure Rate": "hourly_closure_rate",
}

# Advisory wording per engine state: (headline, actions).  Text is this library's own.
ADVICE = {
    "NOMINAL": ("Nothing to change",
                ["Leave the queue as it is", "Look at the score again when the shift ends"]),
    "ELEVATED": ("Keep an eye on this analyst",
                 ["Give the next large batch of alerts to someone else", "Ask how the shift is going"]),
    "HIGH": ("Closures may need a second look",
             ["Have a colleague confirm dismissed critical alerts", "Share out half of the open alerts",
              "Agree on a time to rest"]),
    "CRITICAL": ("Closures are no longer reliable",
                 ["Assign no new alerts", "Check the closures of the last hour again",
                  "Find cover for the rest of the shift"]),
}
AUTONOMY_TITLES = ["Manual triage", "Assisted enrichment", "Semi-automated pre-filtering", "Automated failover"]
DISCLAIMER = "Advisory only: staffing and workload decisions rest with the shift manager."


def latest_struct(*values: str) -> Column:
    return F.max(F.struct(*[F.col(c) for c in ORDER], *[F.col(v) for v in values]))


def report_window(scored: DataFrame, mode: str = "8h") -> DataFrame:
    """Scored rows with closure_ts >= start of the report window (global latest closure).

    The start is fetched as one scalar and applied as a literal bound, so the
    filter reaches the Parquet scan of a written scored table.
    """
    if mode == "all":
        return scored
    hours = {"8h": 8, "24h": 24}.get(mode)
    if hours is None:
        raise ValueError(f"unknown report window mode {mode!r}")
    latest = latest_micros(scored)
    if latest is None:
        return scored
    return scored.where(F.col("closure_ts") >= instant(latest - hours * MICROS_PER_HOUR))


def latest_per_analyst(scored: DataFrame) -> DataFrame:
    """Last row per analyst, plus the last non-null context_switch_count."""
    last_nn = F.max(
        F.when(F.col("context_switch_count").isNotNull(),
               F.struct(*[F.col(c) for c in ORDER], F.col("context_switch_count").alias("v")))
    )
    agg = scored.groupBy("analyst_id").agg(
        latest_struct("afi_score", "triage_interval", "enrichment_depth").alias("r"), last_nn.alias("nn")
    )
    return agg.select(
        "analyst_id",
        F.col("r.closure_ts").alias("closure_ts"),
        F.col("r.afi_score").alias("afi_score"),
        F.col("r.triage_interval").alias("triage_interval"),
        F.col("r.enrichment_depth").alias("enrichment_depth"),
        F.col("nn.v").alias("last_nonnull_context_switch_count"),
    )


def shift_kpis(window_rows: DataFrame, window_anomalies: DataFrame) -> DataFrame:
    """Headline numbers of a report window (one row; means over an empty window are 0)."""
    latest = window_rows.groupBy("analyst_id").agg(latest_struct("afi_score").alias("r"))
    fleet = latest.agg(F.coalesce(F.avg("r.afi_score"), F.lit(0.0)).alias("mean_latest_afi"))
    main = window_rows.agg(
        F.count(F.lit(1)).alias("alerts"),
        F.coalesce(F.avg("triage_interval"), F.lit(0.0)).alias("mean_triage"),
        F.coalesce(
            F.try_divide(F.count_if(F.col("closure_type") == "dismissed") * 100.0, F.count(F.lit(1))), F.lit(0.0)
        ).alias("dismissed_pct"),
        F.coalesce(F.avg("enrichment_depth"), F.lit(0.0)).alias("mean_enrichment"),
        F.coalesce(F.avg("mitre_workload"), F.lit(0.0)).alias("mean_workload"),
    )
    anomalies = window_anomalies.agg(F.count(F.lit(1)).alias("anomalies"))
    x = main.crossJoin(anomalies).crossJoin(fleet)  # three one-row tables
    return x.select(
        F.col("alerts").cast("long"),
        F.col("anomalies").cast("long"),
        "mean_latest_afi",
        band_report(F.col("mean_latest_afi")).alias("state"),
        "mean_triage",
        "dismissed_pct",
        "mean_enrichment",
        "mean_workload",
    )


def distinct_analysts(scored: DataFrame) -> DataFrame:
    """Distinct analysts in code-point order with their row counts."""
    return with_position(scored.groupBy("analyst_id").agg(F.count(F.lit(1)).alias("rows")), F.col("analyst_id"))


def colour(score: Column) -> Column:
    return F.when(score > 70, "red").when(score > 50, "amber").otherwise("green")


def speed_quality(scored: DataFrame) -> DataFrame:
    per = scored.groupBy("analyst_id").agg(
        F.avg("triage_interval").alias("mean_triage"),
        F.avg("enrichment_depth").alias("mean_enrichment"),
        latest_struct("afi_score").alias("r"),
    )
    speed = F.when(F.col("mean_triage") < 180, "fast").otherwise("slow")
    depth = F.when(F.col("mean_enrichment") >= 3.0, "high").otherwise("low")
    ranked = with_position(per, F.col("mean_enrichment").desc(), F.col("mean_triage").asc(), F.col("analyst_id"))
    return ranked.select(
        "analyst_id",
        "position",
        "mean_triage",
        "mean_enrichment",
        F.col("r.afi_score").alias("last_afi"),
        colour(F.col("r.afi_score")).alias("colour"),
        F.concat(speed, F.lit("_"), depth).alias("quadrant"),
    )


def analyst_card_mean(window_rows: DataFrame) -> DataFrame:
    return window_rows.groupBy("analyst_id").agg(
        F.avg("afi_score").alias("mean_afi"),
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in CORE_SIGNALS],
    )


def _profile_defaults(current: DataFrame) -> DataFrame:
    return current.select(
        "analyst_id",
        F.coalesce("mean_triage_interval", F.lit(180.0)).alias("_base_triage"),
        F.coalesce("mean_enrichment_depth", F.lit(6.0)).alias("_base_enrich"),
    )


def analyst_card(scored: DataFrame, current: DataFrame) -> DataFrame:
    last = scored.groupBy("analyst_id").agg(
        latest_struct("triage_interval", "enrichment_depth", "uninvestigated_closures").alias("r")
    )
    x = last.join(_profile_defaults(current), "analyst_id", "left")
    bt = F.coalesce(F.col("_base_triage"), F.lit(180.0))
    be = F.coalesce(F.col("_base_enrich"), F.lit(6.0))
    td = F.when(bt <= 0, F.lit(0.0)).otherwise((F.col("r.triage_interval") - bt) / bt * 100)
    ed = F.when(be <= 0, F.lit(0.0)).otherwise((F.col("r.enrichment_depth") - be) / be * 100)
    up = F.col("r.uninvestigated_closures").cast("double") * 100
    return x.select(
        "analyst_id",
        td.alias("triage_delta_pct"),
        ed.alias("enrich_delta_pct"),
        F.when(td > 15, "worse").when(td < -5, "better").otherwise("normal").alias("triage_flag"),
        F.when(ed < -15, "worse").when(ed > 5, "better").otherwise("normal").alias("enrich_flag"),
        up.alias("uninvestigated_pct"),
        F.when(up > 20, "red").when(up > 10, "amber").otherwise("normal").alias("uninvestigated_flag"),
    )


def analyst_shift_slice(scored: DataFrame, hours: float = 8) -> DataFrame:
    """Each analyst's rows within ``hours`` of that analyst's own latest closure."""
    last = scored.groupBy("analyst_id").agg(F.max("closure_ts").alias("_m"))
    x = scored.join(last, "analyst_id")
    start_us = F.unix_micros("_m") - F.lit(int(hours * MICROS_PER_HOUR))
    h = (F.unix_micros("closure_ts") - start_us) / F.lit(float(MICROS_PER_HOUR))
    return x.where(F.unix_micros("closure_ts") >= start_us).withColumn(
        "hours_into_shift", F.least(F.greatest(h, F.lit(0.5)), F.lit(8.0))
    ).drop("_m")


def signal_strip(scored: DataFrame, current: DataFrame) -> DataFrame:
    """Latest row's five core signals per analyst in long form with baseline, z and significance."""
    last = scored.groupBy("analyst_id").agg(latest_struct(*CORE_SIGNALS).alias("r"))
    prof = current.select("analyst_id", *[F.col(c) for c in (
        "mean_triage_interval", "std_triage_interval", "mean_uninvestigated_closures",
        "std_uninvestigated_closures", "mean_enrichment_depth", "std_enrichment_depth")])
    x = last.join(prof, "analyst_id", "left")
    d = S.DEFAULT_PROFILE
    entries = []
    for sig in CORE_SIGNALS:
        if sig in ("triage_interval", "uninvestigated_closures", "enrichment_depth"):
            base = F.coalesce(F.col(f"mean_{sig}"), F.lit(d[f"mean_{sig}"]))
            std = F.coalesce(F.col(f"std_{sig}"), F.lit(d[f"std_{sig}"]))
        elif sig == "escalation_deviations":
            base, std = F.lit(0.0), F.lit(1.0)
        else:
            base, std = F.lit(1.0), F.lit(1.0)
        value = F.col(f"r.{sig}").cast("double")
        entries.append(F.struct(F.lit(sig).alias("signal"), value.alias("value"), base.alias("baseline"),
                                std.alias("_std")))
    long = x.select("analyst_id", F.inline(F.array(*entries)))
    z = F.when(F.col("_std").isNull() | (F.col("_std") <= 0), F.lit(0.0)).otherwise(
        (F.col("value") - F.col("baseline")) / F.col("_std"))
    return long.select("analyst_id", "signal", "value", "baseline", z.alias("z"),
                       (F.abs(z) > 1.96).alias("significant"))


def tactic_entropy(scored: DataFrame) -> DataFrame:
    """Entropy of tactic labels in the 60 minutes up to each analyst's latest closure."""
    last = scored.groupBy("analyst_id").agg(F.max("closure_ts").alias("_t"))
    x = scored.join(last, "analyst_id").where(
        F.unix_micros("closure_ts") > F.unix_micros("_t") - F.lit(60 * MICROS_PER_MINUTE)
    )
    sizes = x.groupBy("analyst_id").agg(F.count(F.lit(1)).alias("window_rows"))
    counts = x.where(F.col("mitre_tactic").isNotNull()).groupBy("analyst_id", "mitre_tactic").agg(
        F.count(F.lit(1)).alias("c"))
    tot = F.sum("c").over(Window.partitionBy("analyst_id"))
    ent = counts.withColumn("_p", F.col("c") / tot).groupBy("analyst_id").agg(
        (-F.sum(F.col("_p") * F.log2("_p")) + F.lit(0.0)).alias("tactic_entropy"))
    return sizes.join(ent, "analyst_id", "left").select(
        "analyst_id", F.col("window_rows").cast("long"), F.coalesce("tactic_entropy", F.lit(0.0)).alias("tactic_entropy"))


def afi_band_report(scored: DataFrame) -> DataFrame:
    return scored.select(*S.ROW_COLUMNS, "afi_score", band_report(F.col("afi_score")).alias("band"))


def afi_band_engine(scored: DataFrame) -> DataFrame:
    return scored.select(*S.ROW_COLUMNS, "afi_score", band_engine(F.col("afi_score")).alias("band"))


def autonomy_title(level: Column) -> Column:
    return F.element_at(F.array(*[F.lit(t) for t in AUTONOMY_TITLES]), level + 1)


def autonomy_levels(scored: DataFrame) -> DataFrame:
    lvl = autonomy_level(F.col("afi_score"))
    return scored.select(*S.ROW_COLUMNS, lvl.alias("level"), autonomy_title(lvl).alias("title"))


def ofi_score(scored: DataFrame, current: DataFrame, block_minutes=None) -> DataFrame:
    """Operational fatigue index over each analyst's own last 8 hours."""
    from triagewatch.operators import frames

    sl = analyst_shift_slice(scored)
    n = frames.rolling_sums(sl, peer={"_n": F.lit(1)}, block_minutes=block_minutes)
    base = current.select("analyst_id", F.col("mean_triage_interval").alias("_b"))
    x = n.join(base, "analyst_id", "left").withColumn("_b", F.coalesce("_b", F.lit(180.0)))
    shift = F.least(F.lit(100.0), F.col("hours_into_shift") / 8 * 100)
    volume = F.least(F.lit(100.0), F.col("_n") / 15 * 100)
    rushing = F.when(F.col("_b") <= 0, F.lit(0.0)).otherwise(
        100 * F.greatest(F.lit(0.0), 1 - F.col("triage_interval") / F.col("_b")))
    return x.select(
        *S.ROW_COLUMNS, "hours_into_shift",
        shift.alias("shift_score"), volume.alias("volume_score"), rushing.alias("rushing_score"),
        (0.3 * shift + 0.3 * volume + 0.4 * rushing).alias("ofi"),
    )


def cwi_score(ofi: DataFrame) -> DataFrame:
    h = F.col("hours_into_shift")
    cwi = F.least(F.lit(100.0), F.col("ofi") * (1 + 0.15 * sigmoid((h - 6) / 1.5)))
    return ofi.select(*S.ROW_COLUMNS, cwi.alias("cwi"))


def focus_record(scored: DataFrame, mode: str = "8h") -> DataFrame:
    """Per analyst the score that drives advice (latest in 8h mode, mean otherwise)."""
    win = report_window(scored, mode)
    if mode == "8h":
        in_win = win.groupBy("analyst_id").agg(latest_struct("afi_score").alias("r"))
        overall = scored.groupBy("analyst_id").agg(latest_struct("afi_score").alias("o"))
        x = overall.join(in_win, "analyst_id", "left")
        r = F.coalesce(F.col("r"), F.col("o"))
        return x.select("analyst_id", r["afi_score"].alias("focus_afi"), r["closure_ts"].alias("latest_closure"))
    per = win.groupBy("analyst_id").agg(F.avg("afi_score").alias("focus_afi"),
                                        latest_struct("afi_score").alias("r"))
    return per.select("analyst_id", "focus_afi", F.col("r.closure_ts").alias("latest_closure"))


def recommendation_warnings(anomalies: DataFrame, flags: DataFrame | None = None) -> DataFrame:
    """One row per warning: one per anomaly, plus a predictive warning for flagged analysts."""
    sig = F.col("Signal")
    kind = (F.when(sig.contains("Enrichment"), "enrichment_drop")
            .when(sig.contains("Triage"), "triage_elongation").otherwise("other_signal"))
    detail = F.format_string("z=%.2f, p=%.4f", F.col("Deviation"), F.col("p_value"))
    rows = anomalies.select(F.col("Analyst").alias("analyst_id"), F.lit(0).alias("_grp"),
                            F.col("Timestamp").alias("_ts"), F.col("State").alias("_st"),
                            kind.alias("kind"), detail.alias("detail"))
    if flags is not None:
        pred = flags.where(F.col("prediction_flag") == 1).select(
            "analyst_id", F.lit(1).alias("_grp"), F.lit(None).cast("string").alias("_ts"),
            F.lit(None).cast("string").alias("_st"), F.lit("predictive").alias("kind"), F.lit("").alias("detail"))
        rows = rows.unionByName(pred)
    w = Window.partitionBy("analyst_id").orderBy("_grp", "_ts", "_st", "kind")  # a few rows per analyst
    return rows.select("analyst_id", F.row_number().over(w).cast("int").alias("warning_no"), "kind", "detail")


def recommendations(focus: DataFrame, warnings: DataFrame) -> DataFrame:
    a = F.col("focus_afi")
    state = band_engine(a)
    counts = warnings.groupBy("analyst_id").agg(F.count(F.lit(1)).alias("_w"))
    x = focus.join(counts, "analyst_id", "left")
    headline = F.create_map(*[x for s, (h, _) in ADVICE.items() for x in (F.lit(s), F.lit(h))])
    actions = F.create_map(*[x for s, (_, acts) in ADVICE.items()
                             for x in (F.lit(s), F.array(*[F.lit(t) for t in acts]))])
    return x.select(
        "analyst_id",
        state.alias("state"),
        autonomy_level(a).alias("autonomy_level"),
        F.when(state.isin("NOMINAL", "ELEVATED"), 2).otherwise(3).cast("int").alias("action_count"),
        default_hep(a).alias("hep"),
        F.coalesce("_w", F.lit(0)).cast("int").alias("warnings"),
        F.element_at(headline, state).alias("headline"),
        F.element_at(actions, state).alias("actions"),
        F.lit(DISCLAIMER).alias("disclaimer"),
    )


def rebalance_payload(focus: DataFrame, flags: DataFrame | None = None) -> DataFrame:
    """JSON queue-rebalance message per analyst."""
    x = focus
    if flags is not None:
        x = x.join(flags.select("analyst_id", "prediction_flag"), "analyst_id", "left")
    else:
        x = x.withColumn("prediction_flag", F.lit(0))
    a = F.col("focus_afi")
    flag = F.coalesce(F.col("prediction_flag"), F.lit(0)).cast("int")
    trigger = (a > 70) | (flag == 1)
    body = F.struct(
        F.col("analyst_id").alias("analyst"),
        iso_utc_text(F.col("latest_closure")).alias("timestamp"),
        round_half_up(a, 2).alias("fatigue_index"),
        default_hep(a).alias("hep_pct"),
        autonomy_level(a).alias("autonomy_level"),
        flag.alias("predictive_flag"),
        trigger.alias("rebalance_required"),
        F.when(trigger, "pause_high_severity_assignment").otherwise("maintain_standard_queue").alias("action"),
        F.when(a > 70, 20).otherwise(0).alias("rest_break_minutes"),
    )
    return x.select(
        "analyst_id",
        trigger.alias("trigger"),
        F.when(a > 70, 20).otherwise(0).cast("int").alias("rest_minutes"),
        F.to_json(body).alias("payload"),
    )


def panel_payload(recs: DataFrame, focus: DataFrame, scored: DataFrame, mode: str = "8h") -> DataFrame:
    """Values shown in the advice panel.  The latest row is taken in the focus window, or over
    all rows for an analyst with no row in it (the same fallback as the focus record)."""
    win = report_window(scored, mode)
    in_win = win.groupBy("analyst_id").agg(latest_struct("hep_score", "financial_risk_exposure").alias("w"))
    overall = scored.groupBy("analyst_id").agg(latest_struct("hep_score", "financial_risk_exposure").alias("o"))
    x = recs.select("analyst_id", "state", "hep").join(focus.select("analyst_id", "focus_afi"), "analyst_id")
    x = x.join(in_win, "analyst_id", "left").join(overall, "analyst_id", "left")
    last = F.coalesce(F.col("w"), F.col("o"))
    return x.select(
        "analyst_id",
        F.col("state").isin("HIGH", "CRITICAL").alias("show_payload"),
        F.coalesce(last["hep_score"], F.col("hep")).alias("hep_shown"),
        F.coalesce(last["financial_risk_exposure"], F.col("focus_afi") * 44.5).alias("dollars_shown"),
    )


def focus_analyst(scored: DataFrame, mode: str = "8h", analysts: list[str] | None = None) -> DataFrame:
    rows = scored if analysts is None else scored.where(F.col("analyst_id").isin(analysts))
    win = report_window(rows, mode) if analysts is None else _window_of(scored, rows, mode)
    has = win.select("analyst_id").distinct().withColumn("_has", F.lit(True))
    inside = win.select(*S.ROW_COLUMNS, "afi_score", F.lit(True).alias("from_window"))
    outside = rows.join(has, "analyst_id", "left_anti").select(*S.ROW_COLUMNS, "afi_score",
                                                               F.lit(False).alias("from_window"))
    return inside.unionByName(outside)


def _window_of(scored: DataFrame, rows: DataFrame, mode: str) -> DataFrame:
    """``rows`` inside the report window of the whole scored table."""
    if mode == "all":
        return rows
    hours = {"8h": 8, "24h": 24}.get(mode)
    if hours is None:
        raise ValueError(f"unknown report window mode {mode!r}")
    latest = latest_micros(scored)
    if latest is None:
        return rows
    return rows.where(F.col("closure_ts") >= instant(latest - hours * MICROS_PER_HOUR))


def anomaly_markers(anomalies: DataFrame, scored: DataFrame) -> DataFrame:
    """(scored row, chart signal, State) where an anomaly names that signal at that instant."""
    charts = F.array(*[F.struct(F.lit(label).alias("chart_signal"), F.col(col).cast("double").alias("value"),
                                F.lit(label.split(" ")[0].lower()).alias("_word"))
                       for label, col in CHART_SIGNALS.items()])
    an = anomalies.select(F.col("Analyst").alias("analyst_id"), F.col("Timestamp").alias("_ts"),
                          F.lower("Signal").alias("_sig"), "State")
    found = scored.withColumn("_ts", iso_utc_text(F.col("closure_ts"))).join(an, ["analyst_id", "_ts"])
    x = found.select(*S.ROW_COLUMNS, "_sig", "State", F.inline(charts)).where(F.col("_sig").contains(F.col("_word")))
    return x.select(*S.ROW_COLUMNS, "chart_signal", "State", "value").dropDuplicates(
        ["alert_id", "analyst_id", "triage_ts", "chart_signal", "State"])


def forecast_summary(predicted: DataFrame) -> DataFrame:
    """Per analyst: latest risk probability and prediction, at-risk rows, total and ratio."""
    per = predicted.groupBy("analyst_id").agg(
        latest_struct("risk_prob", "risk_pred").alias("r"),
        F.count_if(F.col("risk_pred") == 1).alias("at_risk_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    prob, pred = F.col("r.risk_prob"), F.col("r.risk_pred")
    return per.select(
        "analyst_id",
        prob.alias("latest_risk_prob"),
        pred.alias("latest_risk_pred"),
        F.col("at_risk_rows").cast("long"),
        F.col("total_rows").cast("long"),
        (F.col("at_risk_rows") / F.col("total_rows") * 100).alias("at_risk_pct"),
        F.when(pred == 1, "red").when(prob >= 0.35, "amber").otherwise("green").alias("colour"),
    )


def arrival_lateness(clean: DataFrame, block_minutes: DataFrame | float | None = None) -> DataFrame:
    """Per analyst and UTC day: rows, late rows (> 1 h), largest delay, out-of-order arrivals.

    Out of order = a row closing before some row of the same analyst that was
    ingested earlier: a running maximum of closure time in ingestion order,
    computed per (analyst, ingestion block) and carried across blocks through a
    small per-block table, so a hot analyst is never one task. With a table of
    widths per analyst (``frames.block_widths``), busy ones get narrow blocks.
    """
    from triagewatch.functions.timefmt import utc_date

    x = clean.select("analyst_id", "closure_ts", F.unix_micros("ingested_at").alias("_i"), F.unix_micros("closure_ts").alias("_c"))
    x = in_blocks(x, "_i", 60, block_minutes)
    local = Window.partitionBy("analyst_id", "_blk").orderBy("_i").rangeBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("_local_max", F.max("_c").over(local))
    blocks = x.groupBy("analyst_id", "_blk").agg(F.max("_c").alias("_bmax"))
    prev = Window.partitionBy("analyst_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_carry", F.max("_bmax").over(prev)).drop("_bmax")
    x = x.join(blocks, ["analyst_id", "_blk"])
    seen = F.greatest(F.col("_local_max"), F.col("_carry"))
    delay = (F.col("_i") - F.col("_c")) / 1e6
    x = x.withColumn("_ooo", F.coalesce(F.col("_c") < seen, F.lit(False))).withColumn("_delay", delay)
    return x.groupBy("analyst_id", utc_date(F.col("closure_ts")).alias("closure_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > 3600).alias("late_rows"),
        F.max("_delay").alias("max_delay_seconds"),
        F.count_if("_ooo").alias("out_of_order"),
    ).select("analyst_id", "closure_date", F.col("rows").cast("long"), F.col("late_rows").cast("long"),
             "max_delay_seconds", F.col("out_of_order").cast("long"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the reference scored statement.
# ---------------------------------------------------------------------------

def _scored_cte() -> str:
    from triagewatch.operators.scoring import scored_sql

    return f"scored AS ({scored_sql()})"


def _profile_cte() -> str:
    from triagewatch.operators.baselines import CURRENT_PROFILE_CTE

    return CURRENT_PROFILE_CTE


_LAST = "row_number() OVER (PARTITION BY analyst_id ORDER BY closure_ts DESC, triage_ts DESC, alert_id DESC)"

REPORT_WINDOW_SQL = f"""
WITH {_scored_cte()}
SELECT alert_id, analyst_id, triage_ts, closure_ts, afi_score, triage_interval, enrichment_depth FROM scored
WHERE closure_ts >= (SELECT max(closure_ts) FROM scored) - INTERVAL 8 HOUR
"""

LATEST_PER_ANALYST_SQL = f"""
WITH {_scored_cte()},
last AS (SELECT * FROM (SELECT *, {_LAST} AS rn FROM scored) x WHERE rn = 1),
nn AS (SELECT analyst_id, context_switch_count FROM (
         SELECT *, {_LAST} AS rn FROM scored WHERE context_switch_count IS NOT NULL) y WHERE rn = 1)
SELECT l.analyst_id, l.closure_ts, l.afi_score, l.triage_interval, l.enrichment_depth,
       nn.context_switch_count AS last_nonnull_context_switch_count
FROM last l LEFT JOIN nn USING (analyst_id)
"""

DISTINCT_ANALYSTS_SQL = f"""
WITH {_scored_cte()}
SELECT row_number() OVER (ORDER BY analyst_id)::INTEGER AS position, analyst_id, count(*)::BIGINT AS rows
FROM scored GROUP BY analyst_id
"""

SPEED_QUALITY_SQL = f"""
WITH {_scored_cte()},
last AS (SELECT analyst_id, afi_score FROM (SELECT *, {_LAST} AS rn FROM scored) x WHERE rn = 1),
m AS (SELECT analyst_id, avg(triage_interval) AS mean_triage, avg(enrichment_depth) AS mean_enrichment
      FROM scored GROUP BY analyst_id)
SELECT m.analyst_id,
       row_number() OVER (ORDER BY mean_enrichment DESC, mean_triage ASC, m.analyst_id)::INTEGER AS position,
       mean_triage, mean_enrichment, l.afi_score AS last_afi,
       CASE WHEN l.afi_score > 70 THEN 'red' WHEN l.afi_score > 50 THEN 'amber' ELSE 'green' END AS colour,
       (CASE WHEN mean_triage < 180 THEN 'fast' ELSE 'slow' END) || '_' ||
       (CASE WHEN mean_enrichment >= 3.0 THEN 'high' ELSE 'low' END) AS quadrant
FROM m JOIN last l USING (analyst_id)
"""

ANALYST_CARD_MEAN_SQL = f"""
WITH {_scored_cte()}
SELECT analyst_id, avg(afi_score) AS mean_afi, avg(triage_interval) AS mean_triage_interval,
       avg(uninvestigated_closures) AS mean_uninvestigated_closures, avg(enrichment_depth) AS mean_enrichment_depth,
       avg(escalation_deviations) AS mean_escalation_deviations, avg(hourly_closure_rate) AS mean_hourly_closure_rate
FROM scored WHERE closure_ts >= (SELECT max(closure_ts) FROM scored) - INTERVAL 24 HOUR
GROUP BY analyst_id
"""

ANALYST_CARD_SQL = f"""
WITH {_scored_cte()}, {_profile_cte()},
last AS (SELECT * FROM (SELECT *, {_LAST} AS rn FROM scored) x WHERE rn = 1),
d AS (
  SELECT l.analyst_id,
         CASE WHEN coalesce(p.mean_triage_interval, 180.0) <= 0 THEN 0.0 ELSE
           (l.triage_interval - coalesce(p.mean_triage_interval, 180.0)) / coalesce(p.mean_triage_interval, 180.0) * 100
         END AS td,
         CASE WHEN coalesce(p.mean_enrichment_depth, 6.0) <= 0 THEN 0.0 ELSE
           (l.enrichment_depth - coalesce(p.mean_enrichment_depth, 6.0)) / coalesce(p.mean_enrichment_depth, 6.0) * 100
         END AS ed,
         l.uninvestigated_closures * 100.0 AS up
  FROM last l LEFT JOIN profile p USING (analyst_id))
SELECT analyst_id, td AS triage_delta_pct, ed AS enrich_delta_pct,
       CASE WHEN td > 15 THEN 'worse' WHEN td < -5 THEN 'better' ELSE 'normal' END AS triage_flag,
       CASE WHEN ed < -15 THEN 'worse' WHEN ed > 5 THEN 'better' ELSE 'normal' END AS enrich_flag,
       up AS uninvestigated_pct,
       CASE WHEN up > 20 THEN 'red' WHEN up > 10 THEN 'amber' ELSE 'normal' END AS uninvestigated_flag
FROM d
"""

_SLICE_CTE = """slice AS (
  SELECT s.*, least(greatest((epoch_us(s.closure_ts) - (epoch_us(m.mx) - 28800000000)) / 3600000000.0, 0.5), 8.0)
           AS hours_into_shift
  FROM scored s JOIN (SELECT analyst_id, max(closure_ts) AS mx FROM scored GROUP BY analyst_id) m USING (analyst_id)
  WHERE epoch_us(s.closure_ts) >= epoch_us(m.mx) - 28800000000)"""

ANALYST_SHIFT_SLICE_SQL = f"""
WITH {_scored_cte()}, {_SLICE_CTE}
SELECT alert_id, analyst_id, triage_ts, closure_ts, afi_score, hours_into_shift FROM slice
"""

_OFI_CTE = f"""{_SLICE_CTE},
{_profile_cte()},
vol AS (
  SELECT r.alert_id, r.analyst_id, r.triage_ts, count(*) AS n FROM slice r JOIN slice q
    ON q.analyst_id = r.analyst_id AND q.closure_ts <= r.closure_ts
   AND epoch_us(q.closure_ts) > epoch_us(r.closure_ts) - 3600000000
  GROUP BY r.alert_id, r.analyst_id, r.triage_ts),
ofi AS (
  SELECT s.alert_id, s.analyst_id, s.triage_ts, s.closure_ts, s.hours_into_shift,
         least(100.0, s.hours_into_shift / 8 * 100) AS shift_score,
         least(100.0, v.n / 15 * 100) AS volume_score,
         CASE WHEN coalesce(p.mean_triage_interval, 180.0) <= 0 THEN 0.0
              ELSE 100 * greatest(0.0, 1 - s.triage_interval / coalesce(p.mean_triage_interval, 180.0)) END
           AS rushing_score
  FROM slice s JOIN vol v USING (alert_id, analyst_id, triage_ts) LEFT JOIN profile p USING (analyst_id))"""

OFI_SCORE_SQL = f"""
WITH {_scored_cte()}, {_OFI_CTE}
SELECT alert_id, analyst_id, triage_ts, closure_ts, shift_score, volume_score, rushing_score,
       0.3 * shift_score + 0.3 * volume_score + 0.4 * rushing_score AS ofi
FROM ofi
"""

CWI_SCORE_SQL = f"""
WITH {_scored_cte()}, {_OFI_CTE}
SELECT alert_id, analyst_id, triage_ts, closure_ts,
       least(100.0, (0.3 * shift_score + 0.3 * volume_score + 0.4 * rushing_score)
             * (1 + 0.15 / (1 + exp(-(hours_into_shift - 6) / 1.5)))) AS cwi
FROM ofi
"""

SIGNAL_STRIP_SQL = f"""
WITH {_scored_cte()}, {_profile_cte()},
last AS (SELECT * FROM (SELECT *, {_LAST} AS rn FROM scored) x WHERE rn = 1),
long AS (
  SELECT l.analyst_id, 'triage_interval' AS signal, l.triage_interval AS value,
         coalesce(p.mean_triage_interval, 180.0) AS baseline, coalesce(p.std_triage_interval, 60.0) AS sd
  FROM last l LEFT JOIN profile p USING (analyst_id)
  UNION ALL
  SELECT l.analyst_id, 'uninvestigated_closures', l.uninvestigated_closures::DOUBLE,
         coalesce(p.mean_uninvestigated_closures, 0.05), coalesce(p.std_uninvestigated_closures, 0.02)
  FROM last l LEFT JOIN profile p USING (analyst_id)
  UNION ALL
  SELECT l.analyst_id, 'enrichment_depth', l.enrichment_depth,
         coalesce(p.mean_enrichment_depth, 6.0), coalesce(p.std_enrichment_depth, 1.0)
  FROM last l LEFT JOIN profile p USING (analyst_id)
  UNION ALL SELECT analyst_id, 'escalation_deviations', escalation_deviations, 0.0, 1.0 FROM last
  UNION ALL SELECT analyst_id, 'hourly_closure_rate', hourly_closure_rate, 1.0, 1.0 FROM last)
SELECT analyst_id, signal, value, baseline,
       CASE WHEN sd IS NULL OR sd <= 0 THEN 0.0 ELSE (value - baseline) / sd END AS z,
       abs(CASE WHEN sd IS NULL OR sd <= 0 THEN 0.0 ELSE (value - baseline) / sd END) > 1.96 AS significant
FROM long
"""

TACTIC_ENTROPY_SQL = f"""
WITH {_scored_cte()},
w AS (
  SELECT s.* FROM scored s JOIN (SELECT analyst_id, max(closure_ts) AS t FROM scored GROUP BY analyst_id) m
    USING (analyst_id)
  WHERE epoch_us(s.closure_ts) > epoch_us(m.t) - 3600000000),
c AS (SELECT analyst_id, mitre_tactic, count(*) AS c FROM w WHERE mitre_tactic IS NOT NULL GROUP BY ALL),
e AS (SELECT analyst_id, -sum(c / tot * log2(c / tot)) + 0.0 AS tactic_entropy
      FROM (SELECT *, sum(c) OVER (PARTITION BY analyst_id) AS tot FROM c) x GROUP BY analyst_id)
SELECT analyst_id, count(*)::BIGINT AS window_rows, coalesce(any_value(e.tactic_entropy), 0.0) AS tactic_entropy
FROM w LEFT JOIN e USING (analyst_id) GROUP BY analyst_id
"""

AFI_BAND_REPORT_SQL = f"""
WITH {_scored_cte()}
SELECT alert_id, analyst_id, triage_ts, closure_ts, afi_score,
       CASE WHEN afi_score < 50 THEN 'NOMINAL' WHEN afi_score < 70 THEN 'ELEVATED'
            WHEN afi_score < 90 THEN 'HIGH' ELSE 'CRITICAL' END AS band
FROM scored
"""

AFI_BAND_ENGINE_SQL = f"""
WITH {_scored_cte()}
SELECT alert_id, analyst_id, triage_ts, closure_ts, afi_score,
       CASE WHEN afi_score <= 49 THEN 'NOMINAL' WHEN afi_score <= 69 THEN 'ELEVATED'
            WHEN afi_score <= 89 THEN 'HIGH' ELSE 'CRITICAL' END AS band
FROM scored
"""

AUTONOMY_LEVEL_SQL = f"""
WITH {_scored_cte()},
l AS (SELECT *, CASE WHEN afi_score <= 49 THEN 0 WHEN afi_score <= 69 THEN 1 WHEN afi_score <= 89 THEN 2 ELSE 3 END
             AS level FROM scored)
SELECT alert_id, analyst_id, triage_ts, closure_ts, level::INTEGER AS level,
       [{", ".join(repr(t) for t in AUTONOMY_TITLES)}][level + 1] AS title
FROM l
"""

FOCUS_RECORD_SQL = f"""
WITH {_scored_cte()},
win AS (SELECT * FROM scored WHERE closure_ts >= (SELECT max(closure_ts) FROM scored) - INTERVAL 8 HOUR),
in_win AS (SELECT * FROM (SELECT *, {_LAST} AS rn FROM win) x WHERE rn = 1),
overall AS (SELECT * FROM (SELECT *, {_LAST} AS rn FROM scored) x WHERE rn = 1)
SELECT o.analyst_id, coalesce(w.afi_score, o.afi_score) AS focus_afi,
       CASE WHEN w.analyst_id IS NULL THEN o.closure_ts ELSE w.closure_ts END AS latest_closure
FROM overall o LEFT JOIN in_win w USING (analyst_id)
"""

ARRIVAL_LATENESS_SQL = """
WITH clean AS ({clean}),
x AS (
  SELECT *, (epoch_us(ingested_at) - epoch_us(closure_ts)) / 1e6 AS delay,
         max(closure_ts) OVER (PARTITION BY analyst_id ORDER BY ingested_at
                               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS seen
  FROM clean)
SELECT analyst_id, CAST(closure_ts AS DATE) AS closure_date, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE delay > 3600)::BIGINT AS late_rows, max(delay) AS max_delay_seconds,
       count(*) FILTER (WHERE closure_ts < seen)::BIGINT AS out_of_order
FROM x GROUP BY ALL
"""


def arrival_lateness_sql() -> str:
    from triagewatch.operators.cleaning import CLEAN_ALERT_LOG_SQL

    return ARRIVAL_LATENESS_SQL.replace("{clean}", CLEAN_ALERT_LOG_SQL)
