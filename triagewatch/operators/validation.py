"""Validation of raw alert logs: rule flags, rule report, quarantine and data-quality reports.

The rules are evaluated as plain boolean columns in one projection, so every
report below is a single scan plus (at most) one map-side-combined aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagewatch import schema as S
from triagewatch.functions.timefmt import is_bad_instant

# Names of the error rules, alphabetical (the order of the quarantine reason lists).
ERROR_RULES = [
    "bad_domain",
    "bad_timestamp",
    "enrichment_not_integer",
    "flag_not_boolean",
    "negative_enrichment",
    "required_null",
]

# Required columns other than the two coerced ones, checked for nulls.
NULL_CHECKED = [
    "analyst_id",
    "alert_id",
    "triage_timestamp",
    "closure_timestamp",
    "closure_type",
    "severity_assigned",
    "severity_verified",
]


def rule_columns(df: DataFrame) -> dict[str, Column]:
    """Boolean column per rule: True means the row breaks it."""
    closure_type = F.col("closure_type")
    sev_a, sev_v = F.col("severity_assigned"), F.col("severity_verified")
    bad_domain = (
        (closure_type.isNotNull() & ~closure_type.isin(*S.CLOSURE_TYPES))
        | (sev_a.isNotNull() & ~sev_a.isin(*S.SEVERITIES))
        | (sev_v.isNotNull() & ~sev_v.isin(*S.SEVERITIES))
    )
    required_null = F.lit(False)
    for c in NULL_CHECKED:
        required_null = required_null | F.col(c).isNull()
    return {
        "bad_domain": bad_domain,
        "bad_timestamp": is_bad_instant(F.col("triage_timestamp")) | is_bad_instant(F.col("closure_timestamp")),
        "enrichment_not_integer": F.col("enrichment_actions").isNull(),
        "flag_not_boolean": F.col("escalation_flag").isNull(),
        "negative_enrichment": F.coalesce(F.col("enrichment_actions") < 0, F.lit(False)),
        "required_null": required_null,
    }


def is_valid(df: DataFrame) -> Column:
    """True when no error rule fails."""
    broken = F.lit(False)
    for c in rule_columns(df).values():
        broken = broken | c
    return ~broken


def failed_rules(df: DataFrame) -> Column:
    """Sorted list of the error rules a row breaks (empty for valid rows)."""
    rules = rule_columns(df)
    return F.array_compact(F.array(*[F.when(rules[name], F.lit(name)) for name in ERROR_RULES]))


def validation_report(raw: DataFrame) -> DataFrame:
    """One row per rule in the fixed rule order with its violation count."""
    rules = rule_columns(raw)
    missing = len([c for c in S.REQUIRED_COLUMNS if c not in raw.columns])
    counts = raw.agg(
        F.count_if(rules["enrichment_not_integer"]).alias("enrichment_not_integer"),
        F.count_if(rules["flag_not_boolean"]).alias("flag_not_boolean"),
        F.count_if(rules["required_null"]).alias("required_null"),
        F.count_if(F.col("notes").isNull()).alias("notes_filled"),
        F.count_if(rules["bad_domain"]).alias("bad_domain"),
        F.count_if(rules["negative_enrichment"]).alias("negative_enrichment"),
        F.count_if(rules["bad_timestamp"]).alias("bad_timestamp"),
    ).withColumn("missing_column", F.lit(missing).cast("long"))
    entries = F.array(
        *[
            F.struct(
                F.lit(order).cast("int").alias("rule_order"),
                F.lit(name).alias("rule"),
                F.col(name).cast("long").alias("violations"),
                F.lit(is_error).alias("is_error"),
            )
            for order, name, is_error in S.VALIDATION_RULES
        ]
    )
    rows = counts.select(F.inline(entries))
    first = F.min(F.when(F.col("is_error") & (F.col("violations") > 0), F.col("rule_order"))).over(
        _whole_table_window()
    )
    return rows.withColumn("first_failing", F.coalesce(F.col("rule_order") == first, F.lit(False)))


def _whole_table_window():
    from pyspark.sql import Window

    # Eight rows from a one-row aggregate: a single-partition window is bounded by the rule count.
    return Window.partitionBy(F.lit(0))


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Every raw row that fails validation, unchanged, with its sorted failed-rule list."""
    return (
        raw.select(*S.ALERT_LOG_COLUMNS, failed_rules(raw).alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def domain_violations(raw: DataFrame) -> DataFrame:
    """Out-of-domain values of the three coded columns with their occurrence counts."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(allowed).alias("_ok"))
            for c, allowed in [
                ("closure_type", S.CLOSURE_TYPES),
                ("severity_assigned", S.SEVERITIES),
                ("severity_verified", S.SEVERITIES),
            ]
        ]
    )
    long_form = raw.select(F.inline(pairs))
    return (
        long_form.where(F.col("value").isNotNull() & ~F.array_contains("_ok", F.col("value")))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def bad_timestamps(raw: DataFrame) -> DataFrame:
    """One row per (raw row, time column) whose text is present but not a valid instant."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
            for c in ("triage_timestamp", "closure_timestamp")
        ]
    )
    return (
        raw.select("alert_id", "analyst_id", "ingested_at", F.inline(pairs))
        .where(is_bad_instant(F.col("value")))
        .select("alert_id", "analyst_id", "ingested_at", "column_name", "value")
    )


def null_counts(raw: DataFrame) -> DataFrame:
    """Null count per column of the raw log (blank strings are not null)."""
    cols = [c for c in S.ALERT_LOG_COLUMNS if c in raw.columns]
    agg = raw.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("nulls")) for c in cols])
    return agg.select(F.inline(entries), F.col("_rows").alias("rows"))


def repeated_deliveries(raw: DataFrame) -> DataFrame:
    """Classify alert ids that occur on more than one raw row.

    Three stacked aggregations, each smaller than the last: identical content
    (all columns but ingested_at), then version groups (analyst, both time
    texts), then the alert id.
    """
    content_cols = [c for c in S.ALERT_LOG_COLUMNS if c != "ingested_at"]
    by_content = raw.groupBy(*content_cols).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("ingested_at").alias("distinct_rows")
    )
    by_version = by_content.groupBy("alert_id", "analyst_id", "triage_timestamp", "closure_timestamp").agg(
        F.sum("n").alias("n"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_content"),
    )
    per_alert = by_version.groupBy("alert_id").agg(
        F.sum("n").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.sum("distinct_content").alias("distinct_content"),
        F.count(F.lit(1)).alias("versions"),
        F.max(F.col("distinct_content") > 1).alias("corrected"),
    )
    return per_alert.where(F.col("rows") > 1).select(
        "alert_id",
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("copies"),
        (F.col("distinct_rows") - F.col("distinct_content")).cast("long").alias("redeliveries"),
        F.col("versions").cast("long").alias("versions"),
        "corrected",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating each report directly over alert_log.
# ---------------------------------------------------------------------------

def _bad_instant_sql(col: str) -> str:
    from triagewatch.functions.timefmt import parse_instant_sql

    return f"({col} IS NOT NULL AND ({parse_instant_sql(col)}) IS NULL)"


_DOMAIN_SQL = """(
  (closure_type IS NOT NULL AND closure_type NOT IN ('dismissed', 'investigated', 'escalated'))
  OR (severity_assigned IS NOT NULL AND severity_assigned NOT IN ('low', 'medium', 'high', 'critical'))
  OR (severity_verified IS NOT NULL AND severity_verified NOT IN ('low', 'medium', 'high', 'critical')))"""
_REQUIRED_NULL_SQL = """(analyst_id IS NULL OR alert_id IS NULL OR triage_timestamp IS NULL
  OR closure_timestamp IS NULL OR closure_type IS NULL OR severity_assigned IS NULL OR severity_verified IS NULL)"""
_BAD_TS_SQL = f"({_bad_instant_sql('triage_timestamp')} OR {_bad_instant_sql('closure_timestamp')})"

VALIDATION_REPORT_SQL = f"""
WITH c AS (
  SELECT 0::BIGINT AS missing_column,
         count(*) FILTER (WHERE enrichment_actions IS NULL) AS enrichment_not_integer,
         count(*) FILTER (WHERE escalation_flag IS NULL) AS flag_not_boolean,
         count(*) FILTER (WHERE {_REQUIRED_NULL_SQL}) AS required_null,
         count(*) FILTER (WHERE notes IS NULL) AS notes_filled,
         count(*) FILTER (WHERE {_DOMAIN_SQL}) AS bad_domain,
         count(*) FILTER (WHERE enrichment_actions < 0) AS negative_enrichment,
         count(*) FILTER (WHERE {_BAD_TS_SQL}) AS bad_timestamp
  FROM alert_log),
r AS (
  SELECT 1 AS rule_order, 'missing_column' AS rule, missing_column AS violations, true AS is_error FROM c
  UNION ALL SELECT 2, 'enrichment_not_integer', enrichment_not_integer, true FROM c
  UNION ALL SELECT 3, 'flag_not_boolean', flag_not_boolean, true FROM c
  UNION ALL SELECT 4, 'required_null', required_null, true FROM c
  UNION ALL SELECT 5, 'notes_filled', notes_filled, false FROM c
  UNION ALL SELECT 6, 'bad_domain', bad_domain, true FROM c
  UNION ALL SELECT 7, 'negative_enrichment', negative_enrichment, true FROM c
  UNION ALL SELECT 8, 'bad_timestamp', bad_timestamp, true FROM c)
SELECT rule_order::INTEGER AS rule_order, rule, violations::BIGINT AS violations, is_error,
       coalesce(rule_order = (SELECT min(rule_order) FROM r WHERE is_error AND violations > 0), false) AS first_failing
FROM r
"""

QUARANTINE_ROWS_SQL = f"""
SELECT * EXCLUDE (ingested_at, reasons), make_timestamp(epoch_us(ingested_at)) AS ingested_at, reasons FROM (
  SELECT *, list_filter([
      CASE WHEN {_DOMAIN_SQL} THEN 'bad_domain' END,
      CASE WHEN {_BAD_TS_SQL} THEN 'bad_timestamp' END,
      CASE WHEN enrichment_actions IS NULL THEN 'enrichment_not_integer' END,
      CASE WHEN escalation_flag IS NULL THEN 'flag_not_boolean' END,
      CASE WHEN enrichment_actions < 0 THEN 'negative_enrichment' END,
      CASE WHEN {_REQUIRED_NULL_SQL} THEN 'required_null' END], lambda x: x IS NOT NULL) AS reasons
  FROM alert_log) q
WHERE len(reasons) > 0
"""

DOMAIN_VIOLATIONS_SQL = """
SELECT column_name, value, count(*)::BIGINT AS rows FROM (
  SELECT 'closure_type' AS column_name, closure_type AS value FROM alert_log
   WHERE closure_type NOT IN ('dismissed', 'investigated', 'escalated')
  UNION ALL SELECT 'severity_assigned', severity_assigned FROM alert_log
   WHERE severity_assigned NOT IN ('low', 'medium', 'high', 'critical')
  UNION ALL SELECT 'severity_verified', severity_verified FROM alert_log
   WHERE severity_verified NOT IN ('low', 'medium', 'high', 'critical')) v
GROUP BY column_name, value
"""

BAD_TIMESTAMPS_SQL = f"""
SELECT alert_id, analyst_id, make_timestamp(epoch_us(ingested_at)) AS ingested_at, 'triage_timestamp' AS column_name,
       triage_timestamp AS value FROM alert_log WHERE {_bad_instant_sql('triage_timestamp')}
UNION ALL
SELECT alert_id, analyst_id, make_timestamp(epoch_us(ingested_at)), 'closure_timestamp', closure_timestamp
FROM alert_log WHERE {_bad_instant_sql('closure_timestamp')}
"""

NULL_COUNTS_SQL = """
SELECT column_name, nulls::BIGINT AS nulls, (SELECT count(*) FROM alert_log)::BIGINT AS rows FROM (
  UNPIVOT (SELECT """ + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in S.ALERT_LOG_COLUMNS
) + """ FROM alert_log) ON COLUMNS(*) INTO NAME column_name VALUE nulls) u
"""

REPEATED_DELIVERIES_SQL = """
WITH per_alert AS (
  SELECT alert_id, count(*) AS rows,
         count(DISTINCT (alert_id, analyst_id, siem_provider, triage_timestamp, closure_timestamp, closure_type,
                         severity_assigned, severity_verified, enrichment_actions, escalation_flag, ai_accepted,
                         context_switch_count, mitre_tactic, notes, ingested_at)) AS d_all,
         count(DISTINCT (alert_id, analyst_id, siem_provider, triage_timestamp, closure_timestamp, closure_type,
                         severity_assigned, severity_verified, enrichment_actions, escalation_flag, ai_accepted,
                         context_switch_count, mitre_tactic, notes)) AS d_content,
         count(DISTINCT (analyst_id, triage_timestamp, closure_timestamp)) AS versions
  FROM alert_log GROUP BY alert_id HAVING count(*) > 1),
groups AS (
  SELECT alert_id, bool_or(n > 1) AS corrected FROM (
    SELECT alert_id, analyst_id, triage_timestamp, closure_timestamp,
           count(DISTINCT (siem_provider, closure_type, severity_assigned, severity_verified, enrichment_actions,
                           escalation_flag, ai_accepted, context_switch_count, mitre_tactic, notes)) AS n
    FROM alert_log GROUP BY ALL) g GROUP BY alert_id)
SELECT p.alert_id, p.rows::BIGINT AS rows, (p.rows - p.d_all)::BIGINT AS copies,
       (p.d_all - p.d_content)::BIGINT AS redeliveries, p.versions::BIGINT AS versions, g.corrected
FROM per_alert p JOIN groups g USING (alert_id)
"""
