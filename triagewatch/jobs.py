"""Entry points: one function per report or job, each taking (spark, base_dir).

``base_dir`` is a folder holding the stored tables as Parquet
(``alert_log.parquet``, ``analyst_baselines.parquet``, ``export_files.parquet``).
Each function reads what it needs with explicit schemas and returns a lazy
DataFrame; the jobs that write outputs put them under the session's shared
checkpoint folder (``spark.checkpoint.dir``), in a folder named after the job
and the input, so reruns overwrite (or, for ingestion, skip) the same outputs.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagewatch import schema as S
from triagewatch.operators import baselines as BL
from triagewatch.operators import cleaning as C
from triagewatch.operators import degradation as D
from triagewatch.operators import frames
from triagewatch.operators import learning as L
from triagewatch.operators import reports as R
from triagewatch.operators import scoring as SC
from triagewatch.operators import signals as SG
from triagewatch.operators import simulation
from triagewatch.operators import trends as TR
from triagewatch.operators import validation as V
from triagewatch.plans import backfill, batch_run, ingest, learning, recalibration, repair, reporting, restatements
from triagewatch.session import checkpoint_dir, materialize, use_utc
from triagewatch.sources import exports as EX
from triagewatch.sources import sinks, tables


def job_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    digest = hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_dir(spark), "triagewatch-jobs", job, digest)


# ---- shared inputs -------------------------------------------------------

def raw_log(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_alert_log(spark, base_dir)


def clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean log without its notes, computed once per job (materialized) since most reports read it several times."""
    return materialize(SG.without_notes(clean_rows(spark, base_dir)), "zstd")


def current_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return BL.current_baselines(tables.read_baselines(spark, base_dir))


def export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_export_files(spark, base_dir)


def clean_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean log for reports that read it once and need few of its columns."""
    return C.clean_log(raw_log(spark, base_dir))


def blocks(log: DataFrame, window_minutes: float = S.WINDOW_MINUTES) -> DataFrame:
    """Per-analyst time-block widths for the frame passes of one job (one row per analyst)."""
    return materialize(frames.block_widths(log, window_minutes))


def frame_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    log = clean(spark, base_dir)
    return SC.frame_signals(log, block_minutes=blocks(log))


def rate_signals(spark: SparkSession, base_dir: str, window_minutes: float = S.WINDOW_MINUTES) -> DataFrame:
    """Frame signals, and those relative to the analyst's baseline rates."""
    log = clean(spark, base_dir)
    signals = SC.frame_signals(log, window_minutes, blocks(log, window_minutes))
    return SC.with_rates(signals, log, current_profiles(spark, base_dir))


def stored_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    log = clean(spark, base_dir)
    return SC.stored_scores(log, current_profiles(spark, base_dir), blocks(log))


def score_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return SC.finish_scores(stored_scores(spark, base_dir))


def scored(spark: SparkSession, base_dir: str) -> DataFrame:
    return SC.scored_alerts(score_rows(spark, base_dir))


def log_anomalies(log: DataFrame, profiles: DataFrame, widths: DataFrame) -> DataFrame:
    windows = D.degradation_windows(log, block_minutes=widths)
    return materialize(D.degradation_anomalies(D.degradation_states(windows, profiles)))


def anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    log = clean(spark, base_dir)
    return log_anomalies(log, current_profiles(spark, base_dir), blocks(log))


def scores_and_anomalies(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Score rows and anomalies of one clean log."""
    log, profiles = clean(spark, base_dir), current_profiles(spark, base_dir)
    widths = blocks(log)
    return SC.score_log(log, profiles, widths), log_anomalies(log, profiles, widths)


def index_rows(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The clean log, notes too, with its fatigue index only, and the time blocks it was computed by."""
    log = materialize(clean_rows(spark, base_dir))
    widths = blocks(log)
    return materialize(SC.fatigue_scores(log, current_profiles(spark, base_dir), widths)), widths


def features(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.feature_matrix(score_rows(spark, base_dir))


# ---- validation and data quality -----------------------------------------

def validation_report(spark, base_dir):
    return V.validation_report(raw_log(spark, base_dir))


def quarantine_rows(spark, base_dir):
    return sinks.write_table(V.quarantine_rows(raw_log(spark, base_dir)), job_dir(spark, "quarantine_rows", base_dir))


def domain_violations(spark, base_dir):
    return V.domain_violations(raw_log(spark, base_dir))


def bad_timestamps(spark, base_dir):
    return V.bad_timestamps(raw_log(spark, base_dir))


def null_counts(spark, base_dir):
    return V.null_counts(raw_log(spark, base_dir))


def repeated_deliveries(spark, base_dir):
    return V.repeated_deliveries(raw_log(spark, base_dir))


def clean_alert_log(spark, base_dir):
    return batch_run.write_clean_log(raw_log(spark, base_dir), job_dir(spark, "clean_alert_log", base_dir))


def fill_notes(spark, base_dir):
    return C.fill_notes(clean_rows(spark, base_dir))


def arrival_lateness(spark, base_dir):
    log = clean(spark, base_dir)
    return R.arrival_lateness(log, blocks(log))


# ---- exports --------------------------------------------------------------

def scan_csv_exports(spark, base_dir):
    return EX.scan_csv_exports(export_files(spark, base_dir))


def scan_json_exports(spark, base_dir):
    return EX.scan_json_exports(export_files(spark, base_dir))


def union_exports(spark, base_dir):
    return EX.union_exports(export_files(spark, base_dir))


def optional_defaults(spark, base_dir):
    return EX.optional_defaults(export_files(spark, base_dir))


def latest_export(spark, base_dir):
    return EX.latest_export(export_files(spark, base_dir))


def export_parse_failures(spark, base_dir):
    return EX.parse_failures(export_files(spark, base_dir))


def ingest_exports(spark, base_dir):
    return ingest.ingest_exports(spark, export_files(spark, base_dir), job_dir(spark, "ingest_exports", base_dir))


# ---- preparation and signals ----------------------------------------------

def prepare_log(spark, base_dir):
    log = clean(spark, base_dir)
    return SG.prepare_log(log, blocks(log))


def triage_duration(spark, base_dir):
    return SG.triage_duration(clean_rows(spark, base_dir))


def shortcut_flag(spark, base_dir):
    return SG.shortcut_flag(clean_rows(spark, base_dir))


def blind_acceptance_flag(spark, base_dir):
    return SG.blind_acceptance_flag(clean_rows(spark, base_dir))


def shift_split(spark, base_dir):
    return BL.shift_split(clean(spark, base_dir)).select(*S.ROW_COLUMNS, "part", "shift_start")


def window_peer_counts(spark, base_dir):
    log = clean(spark, base_dir)
    return SG.window_counts(log, block_minutes=blocks(log))


def triage_interval(spark, base_dir):
    return frame_signals(spark, base_dir).select(*S.ROW_COLUMNS, "triage_interval")


def enrichment_depth(spark, base_dir):
    return frame_signals(spark, base_dir).select(*S.ROW_COLUMNS, "enrichment_depth")


def uninvestigated_closures(spark, base_dir):
    return frame_signals(spark, base_dir).select(*S.ROW_COLUMNS, "uninvestigated_closures")


def automation_bias(spark, base_dir):
    return frame_signals(spark, base_dir).select(*S.ROW_COLUMNS, "automation_bias_index")


def context_switching(spark, base_dir):
    return frame_signals(spark, base_dir).select(*S.ROW_COLUMNS, "context_switching")


def escalation_deviations(spark, base_dir):
    return rate_signals(spark, base_dir).select(*S.ROW_COLUMNS, "escalation_deviations")


def hourly_closure_rate(spark, base_dir):
    return rate_signals(spark, base_dir).select(*S.ROW_COLUMNS, "hourly_closure_rate")


def contextual_entropy(spark, base_dir):
    log = clean(spark, base_dir)
    return SC.signal_sums(log, block_minutes=blocks(log)).select(*S.ROW_COLUMNS, "contextual_entropy")


def mitre_workload(spark, base_dir):
    workload = SG.mitre_workload(F.col("mitre_tactic")).alias("mitre_workload")
    return clean_rows(spark, base_dir).select(*S.ROW_COLUMNS, "mitre_tactic", workload)


def window_minutes_30(spark, base_dir):
    x = rate_signals(spark, base_dir, window_minutes=30)
    return x.select(*S.ROW_COLUMNS, "triage_interval", "enrichment_depth", "uninvestigated_closures",
                    "hourly_closure_rate")


def sliding_window_signals(spark, base_dir):
    from triagewatch.operators import sliding

    return sliding.sliding_window_signals(clean(spark, base_dir))


# ---- baselines ---------------------------------------------------------------

def current_baselines(spark, base_dir):
    return current_profiles(spark, base_dir)


def baseline_profiles(spark, base_dir):
    log = clean(spark, base_dir)
    profiles = materialize(BL.calibrate_profiles(log, block_minutes=blocks(log)))
    batch_run.store_profiles(spark, profiles, log, job_dir(spark, "baseline_profiles", base_dir))
    return profiles


def baseline_with_defaults(spark, base_dir):
    return BL.baseline_with_defaults(clean(spark, base_dir), current_profiles(spark, base_dir))


def escalation_rate_fallback(spark, base_dir):
    return BL.escalation_rate_fallback(clean(spark, base_dir), current_profiles(spark, base_dir))


def closure_rate_fallback(spark, base_dir):
    return BL.closure_rate_fallback(clean(spark, base_dir), current_profiles(spark, base_dir))


def afi_unmatched(spark, base_dir):
    return BL.unmatched_analysts(clean(spark, base_dir), current_profiles(spark, base_dir))


# ---- scores --------------------------------------------------------------------

def zscore_signals(spark, base_dir):
    x = score_rows(spark, base_dir)
    return x.select(*S.ROW_COLUMNS, "has_profile", "z_triage", "z_uninvestigated", "z_enrichment",
                    "z_escalation", "z_closure")


def sigmoid_signals(spark, base_dir):
    x = score_rows(spark, base_dir)
    return x.select(*S.ROW_COLUMNS, "s_triage", "s_uninvestigated", "s_enrichment", "s_escalation", "s_closure")


def afi_score(spark, base_dir):
    return score_rows(spark, base_dir).select(*S.ROW_COLUMNS, "night", "afi_score")


def fatigue_velocity(spark, base_dir):
    return score_rows(spark, base_dir).select(*S.ROW_COLUMNS, "fatigue_velocity", "fatigue_acceleration")


def afi_lags(spark, base_dir):
    return score_rows(spark, base_dir).select(*S.ROW_COLUMNS, "afi_lag1", "afi_lag2")


def hep_score(spark, base_dir):
    return score_rows(spark, base_dir).select(*S.ROW_COLUMNS, "hep_score")


def burnout_risk(spark, base_dir):
    return score_rows(spark, base_dir).select(*S.ROW_COLUMNS, "burnout_risk_index", "financial_risk_exposure")


def scored_alerts(spark, base_dir):
    return sinks.write_by_date(stored_scores(spark, base_dir), job_dir(spark, "scored_alerts", base_dir),
                               lambda x: SC.scored_alerts(SC.finish_scores(x)))


def score_alerts_run(spark, base_dir):
    out = batch_run.run_scoring(spark, raw_log(spark, base_dir), job_dir(spark, "score_alerts_run", base_dir))
    return out.select(*S.ROW_COLUMNS, "afi_score", "triage_interval", "uninvestigated_closures",
                      "enrichment_depth", "hep_score", "burnout_risk_index")


def backfill_scores(spark, base_dir):
    """Every past alert scored by the 30 days before its own, for history that later alerts don't change."""
    return backfill.backfill_scores(clean(spark, base_dir), job_dir(spark, "backfill_scores", base_dir))


def quarantine_replay(spark, base_dir):
    """The log scored anew after values that are only written differently were mended."""
    return repair.replay_quarantine(raw_log(spark, base_dir), tables.read_baselines(spark, base_dir),
                                    job_dir(spark, "quarantine_replay", base_dir))


def error_recalibration(spark, base_dir):
    """How often closures are overturned at each fatigue score, against the predicted error probability."""
    return recalibration.recalibrate_errors(index_rows(spark, base_dir)[0], C.valid_rows(raw_log(spark, base_dir)),
                                            job_dir(spark, "error_recalibration", base_dir))


def score_restatements(spark, base_dir):
    """Each day's scores as they stood at its end, beside today's: what late and corrected rows changed."""
    return restatements.audit_restatements(
        C.valid_rows(raw_log(spark, base_dir)), index_rows(spark, base_dir)[0], current_profiles(spark, base_dir),
        job_dir(spark, "score_restatements", base_dir))


def simulator_parameters(spark, base_dir):
    """How each analyst works, rested and fatigued, as parameters for a simulation."""
    return simulation.simulator_parameters(*index_rows(spark, base_dir))


# ---- degradation ------------------------------------------------------------------

def degradation_windows(spark, base_dir):
    log = clean(spark, base_dir)
    return D.degradation_windows(log, block_minutes=blocks(log))


def mann_whitney(spark, base_dir):
    return D.mann_whitney(clean(spark, base_dir))


def alert_rate_anomalies(spark, base_dir):
    return D.alert_rate_anomalies(clean(spark, base_dir))


def baseline_histogram(spark, base_dir):
    return D.baseline_histogram(clean(spark, base_dir))


def degradation_states(spark, base_dir):
    return D.degradation_states(degradation_windows(spark, base_dir), current_profiles(spark, base_dir))


def degradation_anomalies(spark, base_dir):
    return sinks.write_table(anomalies(spark, base_dir), job_dir(spark, "degradation_anomalies", base_dir))


def anomaly_log(spark, base_dir):
    return D.anomaly_log(anomalies(spark, base_dir))


def anomalies_in_window(spark, base_dir, mode="8h"):
    log = clean(spark, base_dir)
    return D.anomalies_in_window(log_anomalies(log, current_profiles(spark, base_dir), blocks(log)), log, mode)


def recommendation_warnings(spark, base_dir):
    return R.recommendation_warnings(anomalies(spark, base_dir))


def anomaly_markers(spark, base_dir):
    rows, found = scores_and_anomalies(spark, base_dir)
    return R.anomaly_markers(found, SC.scored_alerts(rows))


# ---- learning -------------------------------------------------------------------------

def feature_matrix(spark, base_dir):
    return features(spark, base_dir)


def class_weights(spark, base_dir):
    return L.class_weights(features(spark, base_dir))


def stratified_split(spark, base_dir):
    return L.stratified_split(features(spark, base_dir)).select(*S.ROW_COLUMNS, "label", "part")


def stratified_folds(spark, base_dir):
    return L.stratified_folds(features(spark, base_dir)).select(*S.ROW_COLUMNS, "label", "fold")


def fatigue_model_cv(spark, base_dir):
    return L.evaluate(features(spark, base_dir))


def train_fatigue_model(spark, base_dir):
    return learning.train_fatigue_model(spark, stored_scores(spark, base_dir),
                                        job_dir(spark, "train_fatigue_model", base_dir))


def fatigue_early_warning(spark, base_dir):
    """Alerts of the active shift that precede fatigue within the hour, by a model of earlier ones."""
    log = clean(spark, base_dir)
    widths = blocks(log)
    scores = SC.score_log(log, current_profiles(spark, base_dir), widths)
    return learning.warn_early(spark, scores, job_dir(spark, "fatigue_early_warning", base_dir), widths)


def forecast_summary(spark, base_dir):
    feats = features(spark, base_dir)
    pred = L.predict(L.fit_forest(feats), feats)
    return R.forecast_summary(pred)


# ---- reports ----------------------------------------------------------------------------

def report_window(spark, base_dir, mode="8h"):
    return R.report_window(scored(spark, base_dir), mode).select(*S.ROW_COLUMNS, "afi_score", "triage_interval",
                                                                   "enrichment_depth")


def latest_per_analyst(spark, base_dir):
    return R.latest_per_analyst(scored(spark, base_dir))


def shift_kpis(spark, base_dir, mode="8h"):
    rows, found = scores_and_anomalies(spark, base_dir)
    return R.shift_kpis(R.report_window(rows, mode), D.anomalies_in_window(found, rows, mode))


def distinct_analysts(spark, base_dir):
    return R.distinct_analysts(scored(spark, base_dir))


def speed_quality(spark, base_dir):
    return R.speed_quality(scored(spark, base_dir))


def analyst_card_mean(spark, base_dir, mode="24h"):
    return R.analyst_card_mean(R.report_window(scored(spark, base_dir), mode))


def analyst_card(spark, base_dir):
    return R.analyst_card(scored(spark, base_dir), current_profiles(spark, base_dir))


def analyst_shift_slice(spark, base_dir):
    return R.analyst_shift_slice(scored(spark, base_dir)).select(*S.ROW_COLUMNS, "afi_score", "hours_into_shift")


def signal_strip(spark, base_dir):
    return R.signal_strip(scored(spark, base_dir), current_profiles(spark, base_dir))


def tactic_entropy(spark, base_dir):
    return R.tactic_entropy(scored(spark, base_dir))


def afi_band_report(spark, base_dir):
    return R.afi_band_report(scored(spark, base_dir))


def afi_band_engine(spark, base_dir):
    return R.afi_band_engine(scored(spark, base_dir))


def autonomy_level(spark, base_dir):
    return R.autonomy_levels(scored(spark, base_dir))


def workload_indices(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = scored(spark, base_dir)
    return R.ofi_score(rows, current_profiles(spark, base_dir), blocks(rows))


def ofi_score(spark, base_dir):
    return workload_indices(spark, base_dir).select(*S.ROW_COLUMNS, "shift_score", "volume_score", "rushing_score", "ofi")


def cwi_score(spark, base_dir):
    return R.cwi_score(workload_indices(spark, base_dir))


def focus_record(spark, base_dir, mode="8h"):
    return R.focus_record(scored(spark, base_dir), mode)


def recommendations(spark, base_dir, mode="8h"):
    rows, found = scores_and_anomalies(spark, base_dir)
    return R.recommendations(R.focus_record(SC.scored_alerts(rows), mode), R.recommendation_warnings(found))


def rebalance_payload(spark, base_dir, mode="8h"):
    payload = R.rebalance_payload(R.focus_record(scored(spark, base_dir), mode))
    return reporting.write_rebalance(payload, job_dir(spark, "rebalance_payload", base_dir))


def panel_payload(spark, base_dir, mode="8h"):
    rows, found = scores_and_anomalies(spark, base_dir)
    s = SC.scored_alerts(rows)
    focus = R.focus_record(s, mode)
    recs = R.recommendations(focus, R.recommendation_warnings(found))
    return R.panel_payload(recs, focus, s, mode)


def focus_analyst(spark, base_dir, mode="8h", analysts=None):
    return R.focus_analyst(scored(spark, base_dir), mode, analysts)


def score_drift(spark, base_dir):
    return TR.score_drift(scored(spark, base_dir))


def fatigue_onset(spark, base_dir, pause_minutes=TR.PAUSE_MINUTES):
    return TR.fatigue_onset(scored(spark, base_dir), pause_minutes)


def review_queue(spark, base_dir):
    return TR.review_queue(score_rows(spark, base_dir))


def predicted_rows(rows: DataFrame) -> DataFrame:
    """Scored rows with the risks that a model trained on all of them predicts."""
    return materialize(learning.with_risk(rows, L.fit_forest(L.feature_matrix(rows))).select(
        *SC.SCORED_COLUMNS, "risk_prob", "risk_pred"), "zstd")


def advisory_refresh(spark, base_dir, mode="8h"):
    rows, found = scores_and_anomalies(spark, base_dir)
    risks = predicted_rows(rows)
    return reporting.refresh_advice(risks, found, learning.prediction_flags(risks),
                                    job_dir(spark, "advisory_refresh", base_dir), mode)


def dashboard_refresh(spark, base_dir, mode="8h"):
    rows, found = scores_and_anomalies(spark, base_dir)
    risks = predicted_rows(rows)
    return reporting.refresh(spark, risks, found, current_profiles(spark, base_dir),
                             job_dir(spark, "dashboard_refresh", base_dir), mode, learning.prediction_flags(risks))
