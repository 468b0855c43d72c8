"""File-level validation of export files for the ingestion job.

A file is accepted only when every record passes validation and, for CSV, its
header names all ten required columns; otherwise the whole file is rejected.  A
body that can't be read as its format names no columns, so its file is rejected too.
Files with other extensions are reported as unsupported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagewatch import schema as S
from triagewatch.operators.validation import rule_columns

RULE_ORDER = {name: order for order, name, _ in S.VALIDATION_RULES}
ERROR_ORDER = [(order, name) for order, name, is_error in S.VALIDATION_RULES if is_error]

STATUS_COLUMNS = ["file_path", "status", "records", "bad_records", "first_rule"]


def record_failures(records: DataFrame) -> DataFrame:
    """The lowest failing rule order (null when valid): of each record, and of each file's header (record 0)."""
    rules = rule_columns(records)
    missing = F.lit(False)
    for c in S.REQUIRED_COLUMNS:
        missing = missing | ~F.array_contains("file_columns", c)
    missing = F.col("file_columns").isNull() | ((F.col("file_format") == "csv") & missing)
    first = F.lit(None).cast("int")
    for order, name in reversed(ERROR_ORDER):
        if name != "missing_column":
            first = F.when(rules[name], F.lit(order)).otherwise(first)
    header = F.when(missing, F.lit(RULE_ORDER["missing_column"]))
    return records.withColumn("_first_order", F.when(F.col("record_no") == 0, header).otherwise(first))


def file_status(files: DataFrame, records: DataFrame) -> DataFrame:
    """One row per export file: accepted, rejected or unsupported, with record counts.

    ``records`` are those of ``exports.scan_files``.
    """
    per_file = record_failures(records).groupBy("file_path").agg(
        F.count_if(F.col("record_no") > 0).alias("records"),
        F.count_if((F.col("record_no") > 0) & F.col("_first_order").isNotNull()).alias("bad_records"),
        F.min("_first_order").alias("_first"),
    )
    names = F.create_map(*[x for order, name in ERROR_ORDER for x in (F.lit(order), F.lit(name))])
    supported = F.lower("file_extension").isin("csv", "json")
    x = files.select("file_path", supported.alias("_ok")).join(per_file, "file_path", "left")
    status = F.when(~F.col("_ok"), "unsupported").when(F.col("_first").isNotNull(), "rejected").otherwise("accepted")
    return x.select(
        "file_path",
        status.alias("status"),
        F.when(F.col("_ok"), F.coalesce(F.col("records"), F.lit(0))).otherwise(0).cast("int").alias("records"),
        F.when(F.col("_ok"), F.coalesce(F.col("bad_records"), F.lit(0))).otherwise(0).cast("int").alias("bad_records"),
        F.when(F.col("_ok"), F.try_element_at(names, F.col("_first"))).alias("first_rule"),
    )


def accepted_records(status: DataFrame, records: DataFrame) -> DataFrame:
    """Records of accepted files, as raw-log rows ready to append to the log table."""
    ok = status.where(F.col("status") == "accepted").select("file_path")
    return records.where(F.col("record_no") > 0).join(ok, "file_path", "left_semi")
