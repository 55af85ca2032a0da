"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session.

    Adaptive execution re-plans joins from measured sizes (broadcast only
    when the built side is measured small) and splits skewed partitions;
    repeated JSON member names resolve to the last one.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage outputs write below it, so every executor
    sees the same files. On a cluster it must be set. Only a local-mode
    session (one machine, where a local folder is shared by definition) gets
    a fresh temporary folder when it is unset.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, job: str, inputs: str) -> str:
    """Output folder of ``job`` for the input folder ``inputs``, below the work folder."""
    tag = hashlib.sha1(inputs.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/rollcall/{job}/{tag}"
