"""Spark session settings and the shared working folder.

Jobs that store tables, landing files or stream checkpoints write them under
the folder the cluster names in ``spark.checkpoint.dir``: it is shared by all
executors and survives the loss of any one of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every session running these jobs should carry: UTC so that
# instants print and parse the same everywhere, adaptive execution for
# partition coalescing and skewed joins, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


# Starting points for runs over many terabytes: split skewed partitions of
# joins, coalesce small ones to about 128 MB, and read files in 256 MB splits.
LARGE_RUN_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def large_run_conf(input_bytes: int) -> dict[str, str]:
    """``LARGE_RUN_CONF`` with shuffle partitions of about 128 MB for an input of this size.

    Adaptive execution merges small partitions but never splits those of an
    aggregation, so their number must follow the input.
    """
    partitions = max(200, -(-input_bytes // (128 << 20)))
    return {**LARGE_RUN_CONF, "spark.sql.shuffle.partitions": str(partitions)}


def build_session(master: str | None = None, app_name: str = "emporia",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: jobs never fall back to a
    machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "the cluster before running jobs that store tables")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/emporia/{purpose}/{uuid.uuid4().hex}"
