"""Session settings shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Business dates and arrival windows are defined in UTC.
SESSION_TIME_ZONE = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Evaluate every date and timestamp expression of this session in UTC."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``. Only when the session has none
    (a local run or a test) does it create a private folder and register it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="staffline-")
    sc.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root, unique to this run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df):
    """Compute ``df`` once into the checkpoint folder and cut its lineage.

    For an intermediate read by several branches of one plan; a reliable
    checkpoint survives the loss of the executors that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
