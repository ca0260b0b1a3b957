"""Session settings the jobs rely on, and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs to give the same answer on any cluster: times are
# UTC, and AQE re-plans joins and partition counts from runtime statistics.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators assume (UTC time zone, AQE)."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "wardwatch", driver_memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """Create a session for local runs and tests (the UI stays off)."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return prepare_session(spark)


# Folders made for local sessions that were started without spark.checkpoint.dir.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, from ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach. Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="wardwatch-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "dataset-checkpoints"))
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


class Materializer:
    """Writes intermediate results of one job run as Parquet under the checkpoint root.

    Reading a written table back starts a fresh lineage: iterative jobs stay
    cheap to plan, and a lost executor recomputes from the last saved step
    instead of from the beginning. Every run gets a folder of its own.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = scratch_path(spark, name)

    def save_path(self, df: DataFrame, name: str) -> str:
        path = os.path.join(self.folder, name)
        df.write.mode("overwrite").parquet(path)
        return path

    def save(self, df: DataFrame, name: str) -> DataFrame:
        return self.spark.read.parquet(self.save_path(df, name))
