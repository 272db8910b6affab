"""Session helpers: time zone pinning and the shared work folder.

Jobs that write snapshots, reports or checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``.  The folder is read from the running
session.  Only when a session names none is one set, under the session's own
warehouse location (shared storage on a cluster), never a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "commitscope"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so timestamps render as UTC instants.

    Day and month boundaries in this library are computed from epoch seconds and
    do not depend on the session zone; this only fixes how times are displayed
    and how driver-side values convert.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_{WORK_SUBDIR}_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{WORK_SUBDIR}/{job}/{uuid.uuid4().hex}"
