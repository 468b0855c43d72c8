"""Writers for the job outputs.

Tables are Parquet folders.  Large tables are partitioned by date and written in
ranges of the sort order, so a busy day becomes several sorted files instead of
one task's work, and per-analyst reads prune files and row groups.  Writers
return the written table, so that later steps read it instead of computing it again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagewatch.functions.timefmt import utc_date

LOG_ORDER = ["analyst_id", "closure_ts"]


def write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_by_date(df: DataFrame, path: str, finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Write log rows by the UTC date of their closure, sorted by analyst and closure time.

    ``finish`` adds what follows from a row alone after rows have been moved to their range.
    """
    order = ["closure_date", *LOG_ORDER]
    table = finish(df)
    ranges = finish(df.repartitionByRange(utc_date(F.col("closure_ts")), *LOG_ORDER))
    (ranges.withColumn("closure_date", utc_date(F.col("closure_ts"))).sortWithinPartitions(*order)
     .write.mode("overwrite").option("compression", "zstd").partitionBy("closure_date").parquet(path))
    return df.sparkSession.read.schema(table.schema).parquet(path).select(*table.columns)


def replace_partitions(df: DataFrame, path: str, partition: str, sort: list[str] | None = None,
                       touched: DataFrame | None = None) -> None:
    """Write ``df`` in place of the partitions that it has rows of; others stay.

    An overwrite can't empty a partition, so those of ``touched`` (column ``partition``) that ``df`` has no
    rows of get one in which all other columns are null. Readers of such a table leave these out.
    """
    if touched is not None:
        df = df.unionByName(touched.select(partition).distinct().join(df.select(partition).distinct(), partition, "left_anti"), allowMissingColumns=True)
    if sort:
        df = df.repartitionByRange(partition, *sort).sortWithinPartitions(partition, *sort)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _file_system(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been written at ``path`` (works for any Hadoop file system)."""
    fs, found = _file_system(spark, path)
    return fs.exists(found) and len(fs.listStatus(found)) > 0


def complete(spark: SparkSession, path: str) -> bool:
    """True when the last write of an unpartitioned table at ``path`` has ended."""
    fs, found = _file_system(spark, os.path.join(path, "_SUCCESS"))
    return fs.exists(found)


def remove(spark: SparkSession, path: str) -> None:
    """Remove a table that the caller has written itself."""
    fs, found = _file_system(spark, path)
    fs.delete(found, True)
