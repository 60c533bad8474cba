"""Spark session settings the platform relies on, and its shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings every job assumes: instants are read and bucketed in UTC, and
# adaptive execution re-plans joins from measured sizes (broadcasting a side
# only when its shuffle output is under the threshold) and splits skewed
# partitions (one customer or sensor can hold a large share of the rows).
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",  # as in most JSON readers, the last of repeated keys counts
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "lakeshore",
    shuffle_partitions: int = 8,
    driver_memory: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the platform's settings.

    On a cluster pass the cluster's master and a shuffle partition count sized
    so one shuffle partition holds roughly 128-256 MB.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(RUNTIME_SETTINGS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    # let Spark delete the checkpoint files it wrote once nothing refers to them
    settings["spark.cleaner.referenceTracking.cleanCheckpoints"] = "true"
    if driver_memory:
        settings["spark.driver.memory"] = driver_memory
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * 1024 * 1024, cores: int = 1) -> int:
    """A shuffle partition count that keeps each partition near ``target_bytes`` and at least one wave of cores.

    Adaptive execution coalesces small partitions afterwards, so erring high is cheap.
    """
    return max(cores, -(-int(input_bytes) // int(target_bytes)))


def use_platform_settings(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings to an existing session and return it."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Checkpoints and the tables the jobs publish live below it, so every
    executor can read them after a task or executor is lost. Only a local
    session without the setting gets a private folder of its own.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            configured = tempfile.mkdtemp(prefix="lakeshore-")
            sc.setCheckpointDir(configured)
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if configured:
        return configured.rstrip("/")
    # checkpoint folder set on the context only: its parent is the shared root
    return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/lakeshore/{job}/{uuid.uuid4().hex}"
