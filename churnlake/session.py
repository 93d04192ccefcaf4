"""Session settings and the shared workspace folder.

Jobs that write tables, checkpoints or models put them under the workspace,
which lives in the folder the cluster names in ``spark.checkpoint.dir``.
Only when that setting is absent (a laptop or a test run) does the library
pick a private local folder and register it as the checkpoint directory.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.churnlake.workspace"


def builder(app_name: str = "churnlake", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs assume (UTC, AQE, no UI)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )


def ensure_utc(spark: SparkSession) -> None:
    """Dates, marks and timestamp texts are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder.

    The cluster's ``spark.checkpoint.dir`` is used when set.  Only a local
    session may fall back to a private temporary folder; on a cluster a
    machine-local folder would not survive the loss of an executor, so the
    setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) for this cluster")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="churnlake-ckpt-"))
    return sc.getCheckpointDir()


def workspace(spark: SparkSession) -> str:
    """Root folder for tables, stream checkpoints and models of this session."""
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured
    root = checkpoint_dir(spark).rstrip("/") + "/churnlake"
    spark.conf.set(WORKSPACE_CONF, root)
    return root


def workspace_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([workspace(spark)] + [p.strip("/") for p in parts])


def default_buckets(spark: SparkSession) -> int:
    """Number of ranges used by ordered operators: one per shuffle partition."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
