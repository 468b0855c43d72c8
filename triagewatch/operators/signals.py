"""Per-alert rolling behaviour signals over 60-minute frames (see ``frames``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagewatch import schema as S
from triagewatch.functions.timefmt import MICROS_PER_SECOND, seconds_between
from triagewatch.functions.stats import round_half_up
from triagewatch.operators import frames

BLANK_REGEX = r"(?U)^\s*$"
#: Rows of a peer frame whose switch weights make its entropy.
FIRST_ROWS = 5


def duration_micros() -> Column:
    return F.unix_micros("closure_ts") - F.unix_micros("triage_ts")


def is_shortcut() -> Column:
    """Dismissed with no enrichment and no real notes (empty or only white space)."""
    return (
        (F.col("closure_type") == "dismissed")
        & (F.col("enrichment_actions") == 0)
        & F.coalesce(F.col("notes"), F.lit("")).rlike(BLANK_REGEX)
    )


def without_notes(clean: DataFrame) -> DataFrame:
    """The clean log with its shortcut flag in place of the notes, which are wider than all the rest."""
    return clean.withColumn("shortcut", is_shortcut()).drop("notes")


def shortcut_of(log: DataFrame) -> Column:
    """The shortcut flag in a clean log with or without its notes."""
    return F.col("shortcut") if "shortcut" in log.columns else is_shortcut()


def is_blind() -> Column:
    """Assistant verdict accepted without any enrichment lookup (null = not accepted)."""
    return F.coalesce((F.col("ai_accepted") == 1) & (F.col("enrichment_actions") == 0), F.lit(False))


def switch_weight() -> Column:
    """Weight of a row in the entropy of tool switching: max(1, switches), null as 1."""
    return F.greatest(F.lit(1), F.coalesce(F.col("context_switch_count"), F.lit(1)))


def triage_duration(clean: DataFrame) -> DataFrame:
    return clean.select(*S.ROW_COLUMNS, seconds_between(F.col("closure_ts"), F.col("triage_ts")).alias("duration_seconds"))


def shortcut_flag(clean: DataFrame) -> DataFrame:
    return clean.select(*S.ROW_COLUMNS, is_shortcut().cast("int").alias("is_shortcut"))


def blind_acceptance_flag(clean: DataFrame) -> DataFrame:
    return clean.select(*S.ROW_COLUMNS, is_blind().cast("int").alias("is_blind"))


def window_counts(clean: DataFrame, window_minutes: float = S.WINDOW_MINUTES,
                  block_minutes: float | None = None) -> DataFrame:
    """Arrival-frame and peer-frame sizes per row."""
    out = frames.rolling_sums(
        clean.select(*S.ROW_COLUMNS),
        arrival={"arrival_rows": F.lit(1)},
        peer={"peer_rows": F.lit(1)},
        window_minutes=window_minutes,
        block_minutes=block_minutes,
    )
    return out.select(*S.ROW_COLUMNS, F.col("arrival_rows").cast("long"), F.col("peer_rows").cast("long"))


def window_sums(clean: DataFrame, window_minutes: float = S.WINDOW_MINUTES,
                block_minutes: float | None = None, keep_blocks: bool = False) -> DataFrame:
    """All frame sums the signals need, from one exchange and one window pass."""
    return frames.rolling_sums(
        clean,
        arrival={
            "_n_arr": F.lit(1),
            "_dur_us": duration_micros(),
            "_enr": F.col("enrichment_actions"),
            "_short": shortcut_of(clean).cast("long"),
            "_esc": F.col("escalation_flag").cast("long"),
        },
        peer={
            "_n_peer": F.lit(1),
            "_blind": is_blind().cast("long"),
            "_sw_sum": F.col("context_switch_count").cast("long"),
            "_sw_n": F.when(F.col("context_switch_count").isNotNull(), F.lit(1)),
        },
        window_minutes=window_minutes,
        block_minutes=block_minutes,
        keep_blocks=keep_blocks,
    )


def arrival_signals(sums: DataFrame) -> dict[str, Column]:
    """Signals defined on the arrival frame (they need only the frame sums)."""
    n = F.col("_n_arr")
    return {
        "triage_interval": F.col("_dur_us") / n / F.lit(float(MICROS_PER_SECOND)),
        "enrichment_depth": F.col("_enr") / n,
        "uninvestigated_closures": F.col("_short").cast("long"),
    }


def peer_signals() -> dict[str, Column]:
    return {
        "automation_bias_index": F.col("_blind") / F.col("_n_peer"),
        "context_switching": F.when(F.col("_sw_n") > 0, F.col("_sw_sum") / F.col("_sw_n")),
    }


def rate_signals(esc_rate_col: str = "esc_rate", closure_rate_col: str = "closure_rate") -> dict[str, Column]:
    """Signals relative to the analyst's baseline rates (columns joined beforehand)."""
    n = F.col("_n_arr")
    r = F.col(closure_rate_col)
    return {
        "escalation_deviations": F.abs(F.col("_esc") / n - F.col(esc_rate_col)),
        "hourly_closure_rate": F.when(r.isNull() | (r == 0), F.lit(1.0)).otherwise(n / r),
    }


def contextual_entropy(clean: DataFrame, blocks: DataFrame, window_minutes: float = S.WINDOW_MINUTES,
                       block_minutes=None) -> DataFrame:
    """Add the Shannon entropy (bits) of switch weights among the first five rows of each peer frame.

    ``blocks`` are ``window_sums`` of the log ``clean`` with ``keep_blocks``. Where the switches of a
    peer frame (``_sw_sum``) are 0, the entropy is 0.5. If ``block_minutes`` (``frames.block_widths``)
    splits the windows of a busy analyst, a pass with several blocks for a window finds the first five rows.
    """
    if isinstance(block_minutes, DataFrame) and frames.splits_windows(block_minutes):
        first = frames.first_k_in_peer_window(clean, switch_weight(), k=FIRST_ROWS, window_minutes=window_minutes,
                                              blocks_per_window=block_minutes)
        x = blocks.join(first, on=["analyst_id", "alert_id", "triage_ts"], how="left")
    else:
        x = frames.first_weights(blocks, switch_weight(), k=FIRST_ROWS, window_minutes=window_minutes)
    x = x.withColumn("_total", sum((F.coalesce(F.get("first_w", F.lit(i)), F.lit(0.0)) for i in range(1, FIRST_ROWS)),
                                   F.get("first_w", F.lit(0))))
    # place by place: a function over the list would run outside generated code, and sum up the list again for each item
    shares = [F.get("first_w", F.lit(i)) / F.col("_total") for i in range(FIRST_ROWS)]
    ent = sum((-F.coalesce(p * F.log2(p), F.lit(0.0)) for p in shares[1:]), -(shares[0] * F.log2(shares[0])))
    entropy = F.when(F.coalesce(F.col("_sw_sum"), F.lit(0)) <= 0, F.lit(0.5)).otherwise(round_half_up(ent, 2) + F.lit(0.0))
    return x.withColumn("contextual_entropy", entropy).drop("first_w", "_total")


def mitre_workload(tactic: Column) -> Column:
    """Tactic complexity x throughput (1.0) x 10, rounded to 2 decimals."""
    from triagewatch.functions.stats import tactic_weight

    return round_half_up(tactic_weight(tactic) * F.lit(1.0) * F.lit(10.0), 2)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): the frames written as a plain self-join of each
# row with the rows of its peer frame, the most literal statement of the
# definitions.  Used by the tests to check the prefix-sum formulation.
# ---------------------------------------------------------------------------

def signals_sql(window_minutes: float = S.WINDOW_MINUTES) -> str:
    from triagewatch.operators.cleaning import CLEAN_ALERT_LOG_SQL

    w = int(window_minutes * 60 * 1_000_000)
    return f"""
WITH clean AS ({CLEAN_ALERT_LOG_SQL}),
pairs AS (
  SELECT r.alert_id, r.analyst_id, r.triage_ts, r.closure_ts, r.siem_provider AS r_siem,
         r.closure_type AS r_type, r.mitre_tactic AS r_tactic,
         q.alert_id AS q_alert, q.triage_ts AS q_tri, q.closure_ts AS q_clo,
         q.enrichment_actions AS q_enr, q.escalation_flag AS q_esc, q.ai_accepted AS q_ai,
         q.context_switch_count AS q_sw, q.closure_type AS q_type, q.notes AS q_notes,
         (q.closure_ts < r.closure_ts OR (q.closure_ts = r.closure_ts AND (q.triage_ts < r.triage_ts
           OR (q.triage_ts = r.triage_ts AND q.alert_id <= r.alert_id)))) AS in_arrival
  FROM clean r JOIN clean q
    ON q.analyst_id = r.analyst_id
   AND epoch_us(q.closure_ts) > epoch_us(r.closure_ts) - {w}
   AND q.closure_ts <= r.closure_ts
),
firsts AS (
  SELECT alert_id, analyst_id, triage_ts, greatest(1, coalesce(q_sw, 1))::DOUBLE AS wt,
         row_number() OVER (PARTITION BY alert_id, analyst_id, triage_ts ORDER BY q_tri, q_alert) AS k
  FROM pairs
),
entropy AS (
  SELECT alert_id, analyst_id, triage_ts,
         round(round(-sum((wt / tot) * log2(wt / tot)), 9), 2) + 0.0 AS ent
  FROM (SELECT *, sum(wt) OVER (PARTITION BY alert_id, analyst_id, triage_ts) AS tot FROM firsts WHERE k <= 5) f
  GROUP BY alert_id, analyst_id, triage_ts
),
agg AS (
  SELECT alert_id, analyst_id, triage_ts, any_value(closure_ts) AS closure_ts,
         any_value(r_siem) AS siem_provider, any_value(r_type) AS closure_type, any_value(r_tactic) AS mitre_tactic,
         count(*) FILTER (WHERE in_arrival) AS arrival_rows,
         count(*) AS peer_rows,
         avg((epoch_us(q_clo) - epoch_us(q_tri)) / 1e6) FILTER (WHERE in_arrival) AS triage_interval,
         avg(q_enr) FILTER (WHERE in_arrival) AS enrichment_depth,
         count(*) FILTER (WHERE in_arrival AND q_type = 'dismissed' AND q_enr = 0
                          AND regexp_full_match(q_notes, '[\\s\\p{{Z}}\\x{{85}}\\x{{0B}}]*')) AS uninvestigated_closures,
         avg(CASE WHEN q_esc THEN 1.0 ELSE 0.0 END) FILTER (WHERE in_arrival) AS escalation_share,
         avg(CASE WHEN q_ai = 1 AND q_enr = 0 THEN 1.0 ELSE 0.0 END) AS automation_bias_index,
         avg(q_sw) AS context_switching,
         coalesce(sum(q_sw), 0) AS switch_total
  FROM pairs GROUP BY alert_id, analyst_id, triage_ts
)
SELECT a.*, CASE WHEN a.switch_total <= 0 THEN 0.5 ELSE e.ent END AS contextual_entropy
FROM agg a JOIN entropy e USING (alert_id, analyst_id, triage_ts)
"""


def _per_row(columns: str, window_minutes: float = S.WINDOW_MINUTES) -> str:
    return f"SELECT alert_id, analyst_id, triage_ts, closure_ts, {columns} FROM ({signals_sql(window_minutes)}) s"


TRIAGE_INTERVAL_SQL = _per_row("triage_interval")
ENRICHMENT_DEPTH_SQL = _per_row("enrichment_depth")
UNINVESTIGATED_CLOSURES_SQL = _per_row("uninvestigated_closures::BIGINT AS uninvestigated_closures")
AUTOMATION_BIAS_SQL = _per_row("automation_bias_index")
CONTEXT_SWITCHING_SQL = _per_row("context_switching")
CONTEXTUAL_ENTROPY_SQL = _per_row("contextual_entropy")
WINDOW_PEER_COUNTS_SQL = _per_row("arrival_rows::BIGINT AS arrival_rows, peer_rows::BIGINT AS peer_rows")


def _clean_rows(columns: str) -> str:
    from triagewatch.operators.cleaning import CLEAN_ALERT_LOG_SQL

    return f"SELECT alert_id, analyst_id, triage_ts, closure_ts, {columns} FROM ({CLEAN_ALERT_LOG_SQL}) c"


TRIAGE_DURATION_SQL = _clean_rows("(epoch_us(closure_ts) - epoch_us(triage_ts)) / 1e6 AS duration_seconds")
SHORTCUT_FLAG_SQL = _clean_rows(
    "CASE WHEN closure_type = 'dismissed' AND enrichment_actions = 0 "
    "AND regexp_full_match(notes, '[\\s\\p{Z}\\x{85}\\x{0B}]*') THEN 1 ELSE 0 END AS is_shortcut")
BLIND_ACCEPTANCE_FLAG_SQL = _clean_rows(
    "CASE WHEN ai_accepted = 1 AND enrichment_actions = 0 THEN 1 ELSE 0 END AS is_blind")
MITRE_WORKLOAD_SQL = _clean_rows(
    "mitre_tactic, round(coalesce(CASE mitre_tactic " + " ".join(
        f"WHEN '{k}' THEN {v}" for k, v in S.TACTIC_WEIGHTS.items()
    ) + " END, 2.0) * 1.0 * 10.0, 2) AS mitre_workload")


def prepare_log(clean: DataFrame, block_minutes: DataFrame | float | None = None) -> DataFrame:
    """Per-analyst closure order: 1-based position and gap to the previous closure (seconds)."""
    x = frames.with_previous(clean.select(*S.ROW_COLUMNS), ["closure_ts"], block_minutes)
    gap = (F.unix_micros("closure_ts") - F.unix_micros("prev1_closure_ts")) / F.lit(float(MICROS_PER_SECOND))
    return x.select(*S.ROW_COLUMNS, "seq", gap.alias("prev_gap_seconds"))


def prepare_log_sql() -> str:
    from triagewatch.operators.cleaning import CLEAN_ALERT_LOG_SQL

    return f"""
SELECT alert_id, analyst_id, triage_ts, closure_ts, (row_number() OVER w)::BIGINT AS seq,
       (epoch_us(closure_ts) - epoch_us(lag(closure_ts) OVER w)) / 1e6 AS prev_gap_seconds
FROM ({CLEAN_ALERT_LOG_SQL}) c
WINDOW w AS (PARTITION BY analyst_id ORDER BY closure_ts, triage_ts, alert_id)
"""
