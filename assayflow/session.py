"""Spark session settings that the jobs rely on."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects.  AQE re-plans joins and shuffle sizes at run
# time (broadcast when a side turns out small, split skewed partitions,
# coalesce tiny ones); UTC keeps timestamp parameters unambiguous.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "assayflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied.

    On a cluster pass the cluster's master and a shuffle partition count
    sized for the data (roughly input bytes / 128 MB); locally the core count
    is a good value.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a scratch one only when unset.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting
    always wins.  Without it a session that runs inside one process (a local
    master) gets a fresh temporary folder, and any other session fails, since
    its executors could not see such a folder.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="assayflow-ckpt-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A sub-folder of the shared checkpoint folder for intermediate tables."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the session's checkpoint folder (set up when missing).

    Used where a job reads the same intermediate table in several passes: the
    table is computed once, and the lineage is cut so a lost executor does not
    replay the upstream scans.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
