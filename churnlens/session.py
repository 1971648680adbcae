"""Session defaults and the shared scratch area of a run."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job is written for: AQE re-plans joins and partition counts
# at run time and splits skewed shuffle partitions; the session clock is UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "churnlens",
                  shuffle_partitions: int | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster pass the master of the cluster and size
    ``spark.sql.shuffle.partitions`` to the data (roughly input bytes / 128 MB);
    locally it defaults to the number of cores.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = os.cpu_count() or 8
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_checkpoint_roots: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Only a local-mode session without that setting gets a fresh
    temporary folder of its own; a cluster session without it is an error,
    since a machine-local folder is not visible to the executors. The folder is
    settled on the first call of an application: Spark makes a new subfolder
    each time the checkpoint directory is set.
    """
    context = spark.sparkContext
    if context.applicationId not in _checkpoint_roots:
        root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        if not root:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
            root = tempfile.mkdtemp(prefix="churnlens-")
        if not context.getCheckpointDir():
            context.setCheckpointDir(root)
        _checkpoint_roots[context.applicationId] = root.rstrip("/")
    return _checkpoint_roots[context.applicationId]


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/churnlens/{purpose}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_table(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the shared scratch area; for wide rows, a fraction of a checkpoint's size."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
