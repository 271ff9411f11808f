"""The shared folder in which jobs keep their tables and staged results."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir`` or, where that is unset, in ``spark.sql.warehouse.dir``.

    Every executor must be able to reach it. The session's settings are only read.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return configured.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh path under the work folder for one run of one job."""
    return f"{work_dir(spark)}/courtline/{label}-{uuid.uuid4().hex[:12]}"
