"""Session helpers: a configured local session for command-line use and the shared work folder.

Jobs that write (staged tables, published reports, current tables, stream checkpoints) put
their files under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.  Only a
local-mode session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import logging
import os
import tempfile

from pyspark import SparkConf
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "outbreak_lens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and the web UI off.

    It is local unless the application was submitted to a cluster.
    """
    builder = SparkSession.builder
    if not SparkConf().contains("spark.master"):
        builder = builder.master(f"local[{cores}]")
    builder = (builder.appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "16g"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new temporary folder, which also becomes
    its checkpoint folder.  A cluster session without the setting is an error: a machine-local
    folder would not be visible to the executors.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="outbreak-lens-")
    spark.sparkContext.setCheckpointDir(root)
    log.info("no spark.checkpoint.dir set; using %s for this local session", root)
    return root


def run_root(spark: SparkSession, raw_root: str) -> str:
    """Output folder for runs over one raw folder; a rerun over the same input replaces its outputs."""
    named = raw_root.rstrip("/") if "://" in raw_root else os.path.abspath(raw_root)
    tag = hashlib.sha1(named.encode()).hexdigest()[:12]
    return f"{work_root(spark)}/outbreak_lens/{tag}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/checkpoints")


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's configured shuffle parallelism."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
