"""Where jobs keep checkpoints and intermediate tables.

Jobs write their state (stream checkpoints, upsert slices, reject tables) under
the shared folder the cluster names in ``spark.checkpoint.dir``.  Each run gets
its own sub-folder, so nothing is ever cleared or overwritten by a later run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    On a local master with no folder configured (tests, notebooks) a private
    folder is created and registered; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wattline-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/wattline/{job}/{uuid.uuid4().hex}"


# Settings the jobs are designed for on a cluster.  Adaptive execution
# coalesces small shuffle partitions, splits skewed join partitions (a hot topic
# in a shuffled routing join) and re-plans joins from runtime sizes; UTC makes
# receive times and window edges independent of the cluster's locale.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended(builder):
    """Add :data:`RECOMMENDED_CONF` to a ``SparkSession.Builder``."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder
