"""Session construction and shared-storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package expects. Timestamps in the tables carry no
# zone, so the session zone is pinned to UTC; adaptive execution coalesces small
# shuffle partitions, turns joins with a small runtime side into broadcasts and
# splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "ordertrail",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    On a cluster leave ``master`` unset so the launcher decides, and let the
    cluster configuration name ``spark.checkpoint.dir``.  ``checkpoint_dir`` is
    only applied when the session has none, which is the case in local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Jobs that write intermediate tables, stream checkpoints or state keep them
    under this folder, which on a cluster is on shared storage that survives the
    loss of any executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and required:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared folder"
        )
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint root, creating a private one only for a local session.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; a local
    session without one (a test or a notebook) gets a new folder of its own.
    """
    root = checkpoint_root(spark, required=False)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared folder")
    root = tempfile.mkdtemp(prefix="ordertrail-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/ordertrail/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh folder under the checkpoint root and read back.

    Later steps read the rows from storage that outlives any executor instead of
    computing them again, and see the same rows each time.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
