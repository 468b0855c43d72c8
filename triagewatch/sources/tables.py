"""Readers for the stored tables.

Every reader applies an explicit schema: column pruning and filter pushdown reach
the Parquet scan, and a table that lacks a required column fails the read early
instead of surfacing as nulls deep inside a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from triagewatch import schema as S


class MissingColumnError(ValueError):
    """A source lacks one of the required columns."""


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    found = spark.read.parquet(path)
    missing = [f.name for f in schema.fields if f.name not in found.columns]
    if missing:
        raise MissingColumnError(f"{path} lacks columns {missing}")
    return spark.read.schema(schema).parquet(path)


def require_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail fast when a required column is absent (schema-level check, no job)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"missing required columns: {missing}")
    return df


def read_alert_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw alert-closure log with the explicit log schema."""
    df = _read(spark, table_path(base_dir, "alert_log"), S.ALERT_LOG_SCHEMA)
    return require_columns(df, S.REQUIRED_COLUMNS)


def read_baselines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored baseline profiles (all calibration versions)."""
    return _read(spark, table_path(base_dir, "analyst_baselines"), S.BASELINES_SCHEMA)


def read_export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw export files of the landing folder, one row per file with its whole body."""
    return _read(spark, table_path(base_dir, "export_files"), S.EXPORT_FILES_SCHEMA)
