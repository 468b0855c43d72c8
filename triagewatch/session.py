"""Session helpers: UTC semantics, checkpoint folder and a local session for tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC_CONF = "spark.sql.session.timeZone"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """All time arithmetic in this library is UTC; pin the session time zone."""
    if spark.conf.get(UTC_CONF, None) != "UTC":
        spark.conf.set(UTC_CONF, "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only when the setting is absent (local runs and tests) a fresh scratch folder
    is registered with the context, so lineage cuts never land on a machine-local
    path on a real cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = sc.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        if not sc._jsc.isLocal():
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="triagewatch-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "triagewatch") -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config(UTC_CONF, "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("TRIAGEWATCH_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return use_utc(spark)


def materialize(df, compression: str = "snappy"):
    """Compute ``df`` once as a Parquet table in the checkpoint folder and read it back.

    Stage outputs that several later branches read (the clean log, the signal
    table, the scores) are written once, which cuts their lineage: later stages
    and retried tasks re-read the table instead of recomputing upstream.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "triagewatch-stages", uuid.uuid4().hex)
    df.write.option("compression", compression).parquet(path)
    table = spark.read.parquet(path)
    table._materialized_at = path
    return table


def discard(*tables) -> None:
    """Remove tables that ``materialize`` wrote, once nothing that is still to be computed reads them."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(table._materialized_at)
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
