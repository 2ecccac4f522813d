"""Session settings the warehouse relies on, and its shared work location."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that keep results independent of the cluster's defaults: zoneless
# timestamps are never shifted, and adaptive execution re-plans joins and
# shuffle sizes from runtime statistics (including skewed join keys).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Work tables, stream checkpoints and warehouses created by the jobs live
    under it, so every executor can reach them and they survive the loss of
    any one machine. A session that names none raises an error: any default
    could be the disk of a single machine.
    """
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")
