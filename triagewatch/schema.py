"""Table schemas and the fixed constants of the fatigue model."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw alert-closure log as stored by the log collector.
ALERT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("alert_id", T.StringType()),
        T.StructField("analyst_id", T.StringType()),
        T.StructField("siem_provider", T.StringType()),
        T.StructField("triage_timestamp", T.StringType()),
        T.StructField("closure_timestamp", T.StringType()),
        T.StructField("closure_type", T.StringType()),
        T.StructField("severity_assigned", T.StringType()),
        T.StructField("severity_verified", T.StringType()),
        T.StructField("enrichment_actions", T.LongType()),
        T.StructField("escalation_flag", T.BooleanType()),
        T.StructField("ai_accepted", T.IntegerType()),
        T.StructField("context_switch_count", T.IntegerType()),
        T.StructField("mitre_tactic", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
ALERT_LOG_COLUMNS = [f.name for f in ALERT_LOG_SCHEMA.fields]

# Stored per-analyst baseline profiles (history of calibration runs).
BASELINE_FIELDS = [
    "mean_triage_interval",
    "std_triage_interval",
    "mean_uninvestigated_closures",
    "std_uninvestigated_closures",
    "mean_enrichment_depth",
    "std_enrichment_depth",
    "baseline_escalation_rate",
    "baseline_hourly_closures",
]
BASELINES_SCHEMA = T.StructType(
    [T.StructField("analyst_id", T.StringType()), T.StructField("calibrated_at", T.TimestampType())]
    + [T.StructField(f, T.DoubleType()) for f in BASELINE_FIELDS]
)

# Export files dropped in the landing folder (whole file body per row).
EXPORT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("file_extension", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# The ten columns every log source must carry.
REQUIRED_COLUMNS = [
    "analyst_id",
    "alert_id",
    "triage_timestamp",
    "closure_timestamp",
    "closure_type",
    "severity_assigned",
    "severity_verified",
    "enrichment_actions",
    "escalation_flag",
    "notes",
]
OPTIONAL_COLUMNS = ["siem_provider", "ai_accepted", "context_switch_count", "mitre_tactic"]

# Parsed record layout shared by the CSV and JSON export scanners.
EXPORT_RECORD_COLUMNS = [
    ("analyst_id", T.StringType()),
    ("alert_id", T.StringType()),
    ("siem_provider", T.StringType()),
    ("triage_timestamp", T.StringType()),
    ("closure_timestamp", T.StringType()),
    ("closure_type", T.StringType()),
    ("severity_assigned", T.StringType()),
    ("severity_verified", T.StringType()),
    ("enrichment_actions", T.LongType()),
    ("escalation_flag", T.BooleanType()),
    ("ai_accepted", T.IntegerType()),
    ("context_switch_count", T.IntegerType()),
    ("mitre_tactic", T.StringType()),
    ("notes", T.StringType()),
]

# Allowed values of the coded columns (exact match).
CLOSURE_TYPES = ["dismissed", "investigated", "escalated"]
SEVERITIES = ["low", "medium", "high", "critical"]

# Validation rules in their fixed reporting order: (order, name, is_error).
VALIDATION_RULES = [
    (1, "missing_column", True),
    (2, "enrichment_not_integer", True),
    (3, "flag_not_boolean", True),
    (4, "required_null", True),
    (5, "notes_filled", False),
    (6, "bad_domain", True),
    (7, "negative_enrichment", True),
    (8, "bad_timestamp", True),
]

# Fatigue index weights of the five standardised signals.
W_TRIAGE = 0.25
W_UNINVESTIGATED = 0.25
W_ENRICHMENT = 0.20
W_ESCALATION = 0.15
W_CLOSURE = 0.15
ESCALATION_SCALE = 0.15
CLOSURE_CENTRE = 1.0
CLOSURE_SCALE = 0.5
NIGHT_MULTIPLIER = 1.20
NIGHT_FIRST_HOUR = 2
NIGHT_LAST_HOUR = 6

WINDOW_MINUTES = 60
SHIFT_HOURS = 8
FALLBACK_CUTOFF_HOURS = 24
DEFAULT_ESCALATION_RATE = 0.05
DEFAULT_HOURLY_CLOSURES = 15.0
VELOCITY_SCALE = 15.0
LAG_DEFAULT = 50.0
FATIGUE_LABEL_CUT = 70.0

# Default profile used by the dashboard when an analyst has none stored.
DEFAULT_PROFILE = {
    "mean_triage_interval": 180.0,
    "std_triage_interval": 60.0,
    "mean_enrichment_depth": 6.0,
    "std_enrichment_depth": 1.0,
    "mean_uninvestigated_closures": 0.05,
    "std_uninvestigated_closures": 0.02,
}

# Defaults for optional columns absent from a source file.
OPTIONAL_DEFAULTS = {
    "siem_provider": "All Log Sources (OCSF Stream)",
    "ai_accepted": 0,
    "mitre_tactic": "Credential Access",
    "context_switch_count": 2,
}

# Attack-tactic complexity weights (exact label match); any other label weighs 2.0.
TACTIC_WEIGHTS = {
    "Initial Access": 1.0,
    "Execution": 1.2,
    "Persistence": 2.2,
    "Privilege Escalation": 2.5,
    "Defense Evasion": 2.8,
    "Credential Access": 3.0,
    "Discovery": 1.5,
    "Lateral Movement": 3.2,
    "Collection": 2.0,
    "Command and Control": 2.7,
    "Exfiltration": 3.5,
    "Impact": 3.0,
}
TACTIC_DEFAULT_WEIGHT = 2.0

# Degradation test thresholds.
DEGRADATION_MIN_WINDOW = 5
DEGRADATION_MIN_HISTORY = 10
DEGRADATION_ALPHA = 0.05
DEGRADATION_DEFAULT_MEAN = 6.0
DEGRADATION_DEFAULT_STD = 1.0
EXACT_MAX_SMALL_SAMPLE = 8

# Cost figures of the burnout model.
BURNOUT_HOURLY_COST = 445.0
BURNOUT_HOURS_AT_RISK = 15.0

# Forest settings.
FOREST_TREES = 100
FOREST_DEPTH = 5
FOREST_MIN_LEAF = 2
FOREST_SEED = 42
SPLIT_SEED = 42

FEATURE_COLUMNS = [
    "triage_interval",
    "uninvestigated_closures",
    "enrichment_depth",
    "escalation_deviations",
    "hourly_closure_rate",
    "automation_bias_index",
    "context_switch_count",
    "fatigue_velocity",
    "contextual_entropy",
    "mitre_workload",
    "hep_score",
    "hour_of_day",
    "afi_lag_1",
    "afi_lag_2",
]

ROW_KEY = ["alert_id", "analyst_id", "triage_ts"]
ROW_COLUMNS = ["alert_id", "analyst_id", "triage_ts", "closure_ts"]
