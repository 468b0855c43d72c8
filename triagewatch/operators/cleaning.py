"""The clean log: valid rows, parsed instants, one row per (alert_id, analyst_id, triage_ts).

Corrections and re-deliveries share the key; the version with the latest
``ingested_at`` wins, remaining ties go to the greatest
(closure_timestamp, closure_type, notes) text with nulls lowest.  The choice is
an aggregate (``max`` of an ordered struct), so Spark combines map-side before
the shuffle on the key instead of sorting every version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagewatch.functions.timefmt import parse_instant_sql
from triagewatch.operators.validation import is_valid

CLEAN_COLUMNS = [
    "alert_id",
    "analyst_id",
    "triage_ts",
    "closure_ts",
    "siem_provider",
    "closure_type",
    "severity_assigned",
    "severity_verified",
    "enrichment_actions",
    "escalation_flag",
    "ai_accepted",
    "context_switch_count",
    "mitre_tactic",
    "notes",
    "ingested_at",
]

# Fields after the ranking keys only make the pick deterministic among exact copies.
_TAIL = ["siem_provider", "severity_assigned", "severity_verified", "enrichment_actions",
         "escalation_flag", "ai_accepted", "context_switch_count", "mitre_tactic"]


def valid_rows(raw: DataFrame) -> DataFrame:
    """Rows passing every validation rule, with both instants parsed."""
    return raw.where(is_valid(raw)).select(
        "*",
        # the rules have looked at the form of both texts, which costs more than reading them
        F.col("triage_timestamp").try_cast("timestamp").alias("triage_ts"),
        F.col("closure_timestamp").try_cast("timestamp").alias("closure_ts"),
    )


VERSION_COLUMNS = ["alert_id", "analyst_id", "triage_ts", "closure_ts", "siem_provider", "closure_type",
                   "severity_assigned", "severity_verified", "enrichment_actions", "escalation_flag",
                   "ai_accepted", "context_switch_count", "mitre_tactic", "notes", "ingested_at",
                   "closure_timestamp"]


def latest_versions(valid: DataFrame, *within: str, stored: str | None = None) -> DataFrame:
    """One row per (alert_id, analyst_id, triage_ts): the winning version, raw notes and time text kept.

    With columns ``within``, one such row for each of their values. With ``stored``, a boolean column that tells
    the versions picked earlier from new rows, ``changed`` says that a new row differs from and replaces the
    earlier pick, and ``old_closure_ts`` is the closure of that pick (null for new keys).

    The winner is the ``max`` of a struct led by the ranking fields (latest
    ingested_at, then the greatest texts with nulls lowest, then the remaining
    fields, so the order is total and the pick deterministic).  As an aggregate
    it combines map-side, so even a key repeated on a large share of all rows
    (a re-delivery storm) arrives at its reducer as one row per map task.
    Re-applying it to old and new versions gives the same winner, which makes
    streaming merges idempotent.
    """
    pick = F.max(
        F.struct(
            F.col("ingested_at").alias("k_ingested_at"),
            F.col("closure_timestamp").alias("k_closure_text"),
            F.col("closure_type").alias("k_closure_type"),
            F.col("notes").alias("k_notes"),
            *[F.col(c).alias(f"k_{c}") for c in _TAIL],
            F.col("closure_ts").alias("v_closure_ts"),
            # last, so that an exact copy of the earlier pick changes nothing
            *([F.col(stored).alias("v_stored")] if stored else []),
        )
    ).alias("w")
    old = [F.max(F.when(F.col(stored), F.col("closure_ts"))).alias("old_closure_ts")] if stored else []
    latest = valid.groupBy("alert_id", "analyst_id", "triage_ts", *within).agg(pick, *old)
    return latest.select(
        *within,
        "alert_id",
        "analyst_id",
        "triage_ts",
        F.col("w.v_closure_ts").alias("closure_ts"),
        *[F.col(f"w.k_{c}").alias(c) for c in ["siem_provider"]],
        F.col("w.k_closure_type").alias("closure_type"),
        *[F.col(f"w.k_{c}").alias(c) for c in ["severity_assigned", "severity_verified", "enrichment_actions",
                                               "escalation_flag", "ai_accepted", "context_switch_count",
                                               "mitre_tactic"]],
        F.col("w.k_notes").alias("notes"),
        F.col("w.k_ingested_at").alias("ingested_at"),
        F.col("w.k_closure_text").alias("closure_timestamp"),
        *([(~F.col("w.v_stored")).alias("changed"), "old_closure_ts"] if stored else []),
    )


def to_clean(versions: DataFrame, *more: str) -> DataFrame:
    """Clean-log columns, and ``more``, from winning versions (null notes become '')."""
    return versions.withColumn("notes", F.coalesce(F.col("notes"), F.lit(""))).select(*CLEAN_COLUMNS, *more)


def clean_log(raw: DataFrame) -> DataFrame:
    """Validated, de-duplicated and corrected log (the input of every signal)."""
    return to_clean(latest_versions(valid_rows(raw)))


def fill_notes(clean: DataFrame) -> DataFrame:
    """Notes as loaded (null -> '') with a blank flag (empty or only white space)."""
    return clean.select(
        "alert_id",
        "analyst_id",
        "triage_ts",
        "notes",
        F.col("notes").rlike(r"(?U)^\s*$").alias("notes_blank"),
    )


# Reference statement of the clean log in portable SQL (DuckDB dialect), used by
# the tests as an independent formulation: row_number over the key instead of the
# ordered-struct aggregate.
VALID_ROW_SQL = """
alert_id IS NOT NULL AND analyst_id IS NOT NULL AND triage_ts IS NOT NULL AND closure_ts IS NOT NULL
AND closure_type IN ('dismissed', 'investigated', 'escalated')
AND severity_assigned IN ('low', 'medium', 'high', 'critical')
AND severity_verified IN ('low', 'medium', 'high', 'critical')
AND enrichment_actions IS NOT NULL AND enrichment_actions >= 0 AND escalation_flag IS NOT NULL
"""

CLEAN_ALERT_LOG_SQL = f"""
SELECT alert_id, analyst_id, triage_ts, closure_ts, siem_provider, closure_type, severity_assigned,
       severity_verified, enrichment_actions, escalation_flag, ai_accepted, context_switch_count,
       mitre_tactic, coalesce(notes, '') AS notes, make_timestamp(epoch_us(ingested_at)) AS ingested_at
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY alert_id, analyst_id, triage_ts
           ORDER BY ingested_at DESC, closure_timestamp DESC NULLS LAST, closure_type DESC NULLS LAST,
                    notes DESC NULLS LAST, siem_provider DESC NULLS LAST, severity_assigned DESC NULLS LAST,
                    severity_verified DESC NULLS LAST, enrichment_actions DESC NULLS LAST,
                    escalation_flag DESC NULLS LAST, ai_accepted DESC NULLS LAST,
                    context_switch_count DESC NULLS LAST, mitre_tactic DESC NULLS LAST) AS rn
  FROM (SELECT *, {parse_instant_sql('triage_timestamp')} AS triage_ts,
                  {parse_instant_sql('closure_timestamp')} AS closure_ts
        FROM alert_log) parsed
  WHERE {VALID_ROW_SQL}
) ranked
WHERE rn = 1
"""

FILL_NOTES_SQL = f"""
SELECT alert_id, analyst_id, triage_ts, notes, regexp_full_match(notes, '[\\s\\p{{Z}}\\x{{85}}\\x{{0B}}]*') AS notes_blank
FROM ({CLEAN_ALERT_LOG_SQL}) clean
"""
