"""Instant parsing and UTC calendar helpers.

All helpers are independent of the session time zone except ``iso_utc_text``,
which formats in the session zone; jobs pin the session to UTC (see
``triagewatch.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO-8601 instant: date, 'T', hh:mm:ss, optional fraction, then Z or a +-hh:mm offset.
ISO_INSTANT_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_instant(text: Column) -> Column:
    """ISO-8601 instant text -> timestamp (UTC); null when malformed or not a real date/time."""
    return F.when(text.rlike(ISO_INSTANT_REGEX), text.try_cast("timestamp"))


def is_bad_instant(text: Column) -> Column:
    """True when the text is present but is not a valid instant (empty text is invalid)."""
    return text.isNotNull() & parse_instant(text).isNull()


def latest_micros(df: DataFrame, column: str = "closure_ts") -> int | None:
    """The latest instant of a column in microseconds since 1970; null for an empty table.

    Instants are fetched as integers: as date-times they would pass through the
    time zone of the machine that asks, and lose or gain an hour when its clocks change.
    """
    return df.agg(F.max(F.unix_micros(column))).first()[0]


def instant(micros: int) -> Column:
    """A literal instant; filters by it reach the Parquet scan."""
    return F.timestamp_micros(F.lit(micros))


def utc_hour(ts: Column) -> Column:
    """Hour of day in UTC, 0..23, without depending on the session time zone."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in seconds as a double, fractions included."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def iso_utc_text(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SSZ' text of an instant (session zone must be UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


# The same parse in SQL (DuckDB dialect), for reference statements of the reports.
ISO_INSTANT_SQL_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})"


def parse_instant_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{ISO_INSTANT_SQL_PATTERN}') "
        f"THEN make_timestamp(epoch_us(TRY_CAST({col} AS TIMESTAMPTZ))) END"
    )
