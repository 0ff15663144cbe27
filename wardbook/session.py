"""Session helpers: a SparkSession for jobs and tests, and a shared work folder.

Jobs that write intermediate or persistent tables place them under the
folder the cluster names in ``spark.checkpoint.dir``, read from the session.
Only a local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "wardbook") -> SparkSession:
    """A local SparkSession with the settings the jobs expect (UTC, adaptive execution)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.wardbook.scanTasks", str(spark.sparkContext.defaultParallelism))
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardbook-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/wardbook/{job}/{uuid.uuid4().hex}"
