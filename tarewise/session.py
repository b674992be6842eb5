"""Session helpers: the shared folder for checkpoints and written intermediates.

Long jobs cut their lineage by writing to the folder the cluster names in
``spark.checkpoint.dir`` (shared storage every executor can reach), so a lost
executor costs one stage, not the whole query. That setting is read from the
session. Only a local session without it gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up for ``checkpoint()``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder (HDFS, S3, ...) "
                "that every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="tarewise-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run's output."""
    return f"{shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def local_session(app: str = "tarewise", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the library is tested and timed."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
