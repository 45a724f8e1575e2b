"""Session settings and the shared work folder.

On a cluster the session comes configured; `local_session` is for running the
library on one machine. `work_dir` returns the shared folder for checkpoints,
stream state and intermediate tables: the session's `spark.checkpoint.dir`
when set, else a folder under the session's warehouse directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

TUNING = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "touchline") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in TUNING.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job state, set as the checkpoint dir if none is."""
    try:
        sc = spark.sparkContext
    except (AttributeError, NotImplementedError):
        sc = None
    current = (sc.getCheckpointDir() if sc is not None else None) or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        current = f"{warehouse}/_touchline_work"
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under the work folder, for one run's state."""
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
