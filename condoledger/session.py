"""Session settings and the shared working folder.

Jobs that cut lineage or keep state (snapshots, streaming checkpoints,
written tables) put their files under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster;
only a local-mode session without it gets a private one.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the reports expect: adaptive execution re-plans joins from
# runtime sizes, coalesces small partitions and splits skewed join
# partitions. Compressed Parquet understates a table's in-memory size
# several times over; the compression factor corrects the planner's
# estimate so that only tables that are small in memory get broadcast.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.fileCompressionFactor": "8.0",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only in local mode.

    The folder named by ``spark.checkpoint.dir`` also becomes the context's
    checkpoint folder, so ``DataFrame.checkpoint`` writes there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ABFS, ...) before running jobs that keep state"
        )
    root = tempfile.mkdtemp(prefix="condoledger-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), "condoledger", *parts)


def fresh_work_dir(spark: SparkSession, *parts: str) -> str:
    """A new, never used path below the shared checkpoint folder."""
    return work_dir(spark, *parts, uuid.uuid4().hex)
