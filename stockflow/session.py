"""Spark session helpers and the shared working folder.

Jobs that write (reports, ledgers, streaming checkpoints) place their output
under the folder the cluster names in ``spark.checkpoint.dir``; that folder is
shared by all executors, unlike a machine-local temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "stockflow.output.dir"


def build_session(app_name: str = "stockflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    AQE stays on so that shuffle partitions are coalesced and skewed joins
    split at run time; the session time zone is UTC so that date casts never
    shift a day.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    ``stockflow.output.dir`` wins when set; otherwise ``spark.checkpoint.dir``.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        # One machine runs everything, so its own disk is shared by all.
        spark.conf.set(OUTPUT_DIR_CONF, tempfile.mkdtemp(prefix="stockflow-"))
        return spark.conf.get(OUTPUT_DIR_CONF)
    raise RuntimeError(
        "No shared folder configured: set spark.checkpoint.dir (or "
        f"{OUTPUT_DIR_CONF}) to a folder every executor can reach.")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, pointing it at the shared folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_dir(spark)}/rdd-checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/stockflow/{job}/{uuid.uuid4().hex}"
