"""The reporting refresh: every dashboard table from the scored alerts, anomalies and profiles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagewatch.functions.stats import band_engine
from triagewatch.operators import degradation as D
from triagewatch.operators import reports as R
from triagewatch.session import materialize
from triagewatch.sources import sinks


def dashboard_tables(scored: DataFrame, anomalies: DataFrame, current: DataFrame, mode: str = "8h",
                     flags: DataFrame | None = None) -> dict[str, DataFrame]:
    """All report tables for one window mode (lazy)."""
    window_rows = R.report_window(scored, mode)
    window_anoms = D.anomalies_in_window(anomalies, scored, mode)
    focus = R.focus_record(scored, mode)
    warnings = R.recommendation_warnings(anomalies, flags)
    recs = R.recommendations(focus, warnings)
    card_mode = "24h" if mode == "8h" else mode
    tables = {
        "shift_kpis": R.shift_kpis(window_rows, window_anoms),
        "analyst_cards": R.analyst_card(scored, current),
        "analyst_card_means": R.analyst_card_mean(R.report_window(scored, card_mode)),
        "speed_quality": R.speed_quality(scored),
        "signal_strip": R.signal_strip(scored, current),
        "tactic_entropy": R.tactic_entropy(scored),
        "focus_record": focus,
        "recommendations": recs,
        "recommendation_warnings": warnings,
        "rebalance_payload": R.rebalance_payload(focus, flags),
        "panel_payload": R.panel_payload(recs, focus, scored, mode),
        "anomaly_log": D.anomaly_log(window_anoms),
        "anomaly_markers": R.anomaly_markers(anomalies, scored),
    }
    if "risk_prob" in scored.columns:
        tables["forecast_summary"] = R.forecast_summary(scored)
    return tables


def write_rebalance(payload: DataFrame, out_dir: str) -> DataFrame:
    """Write the rebalance table, and its messages as lines of JSON for a message shipper."""
    table = sinks.write_table(payload, os.path.join(out_dir, "rebalance_payload"))
    table.select("payload").write.mode("overwrite").text(os.path.join(out_dir, "rebalance_messages"))
    return table


def refresh_advice(risks: DataFrame, anomalies: DataFrame, flags: DataFrame, out_dir: str, mode: str = "8h") -> DataFrame:
    """Write each analyst's warnings, queue message and forecast, and sum them up in a row per analyst.

    ``risks`` are scored rows with the model's predictions, ``flags`` the latest one of each
    analyst. The summary is read from the stored tables, so it can't differ from them.
    """
    focus = materialize(R.focus_record(risks, mode))
    warnings = sinks.write_table(R.recommendation_warnings(anomalies, flags), os.path.join(out_dir, "recommendation_warnings"))
    messages = write_rebalance(R.rebalance_payload(focus, flags), out_dir)
    forecast = sinks.write_table(R.forecast_summary(risks), os.path.join(out_dir, "forecast_summary"))
    counts = warnings.groupBy("analyst_id").agg(
        F.count(F.lit(1)).alias("warnings"), F.count_if(F.col("kind") != "predictive").alias("anomalies"))
    rows = focus.join(messages, "analyst_id").join(forecast, "analyst_id").join(counts, "analyst_id", "left")
    return rows.select(
        "analyst_id", "focus_afi", band_engine(F.col("focus_afi")).alias("state"),
        F.coalesce("anomalies", F.lit(0)).cast("long").alias("anomalies"),
        F.coalesce("latest_risk_pred", F.lit(0)).cast("int").alias("prediction_flag"),
        F.coalesce("warnings", F.lit(0)).cast("long").alias("warnings"),
        F.col("trigger").alias("rebalance_required"), "rest_minutes")


def refresh(spark: SparkSession, scored: DataFrame, anomalies: DataFrame, current: DataFrame, out_dir: str,
            mode: str = "8h", flags: DataFrame | None = None) -> DataFrame:
    """Write every report table under ``out_dir``; returns (table, rows) for the refresh."""
    written = {}
    for name, table in dashboard_tables(scored, anomalies, current, mode, flags).items():
        if name == "rebalance_payload":
            written[name] = write_rebalance(table, out_dir)
        else:
            written[name] = sinks.write_table(table, os.path.join(out_dir, name))
    out = None
    for name, table in written.items():
        part = table.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out
