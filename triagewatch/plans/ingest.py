"""The export ingestion job.

Reads every export file, validates it file by file, adds the records of
accepted files to the log table and records every file's outcome in a
manifest.  Files already in the manifest are skipped on a rerun, so the job can
be scheduled repeatedly over a growing landing folder without duplicating
records.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagewatch.operators import ingestion as IG
from triagewatch.session import materialize
from triagewatch.sources import exports as EX
from triagewatch.sources import sinks


def ingest_exports(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Ingest files not seen before; returns the recorded status of every file in ``files``.

    The log is partitioned by ``load``, the number of files in the manifest when a
    run began. A run that stopped before its files were in the manifest left the
    number as it was, so the next one replaces its records instead of adding them again.
    """
    manifest_path = os.path.join(out_dir, "manifest")
    all_files, load = files, 0
    if sinks.exists(spark, manifest_path):
        done = sinks.read_table(spark, manifest_path).select("file_path")
        files, load = files.join(done, "file_path", "left_anti"), done.count()
    records = materialize(EX.scan_files(files))
    status = materialize(IG.file_status(files, records))
    accepted = IG.accepted_records(status, records).select(*EX.OUTPUT_COLUMNS)
    sinks.replace_partitions(
        accepted.withColumn("ingested_at", F.current_timestamp()).withColumn("load", F.lit(load)),
        os.path.join(out_dir, "log"), "load")
    status.write.mode("append").parquet(manifest_path)
    out = sinks.read_table(spark, manifest_path).join(all_files.select("file_path"), "file_path", "left_semi")
    return out.select(*IG.STATUS_COLUMNS)
