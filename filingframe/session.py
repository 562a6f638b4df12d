"""Session and storage helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "filingframe", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and skew-join handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``. Jobs write models, scored rows and staged
    tables below it so that a lost executor never loses work that lineage cannot rebuild
    cheaply. The deployment must set it.
    """
    path = None
    try:
        path = spark.sparkContext.getCheckpointDir()
    except Exception:
        path = None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs "
            "that write intermediate tables or models")
    return path.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, below the shared checkpoint directory."""
    return f"{shared_dir(spark)}/filingframe/{job}/{uuid.uuid4().hex}"


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write rows to shared storage and read them back: a lineage cut that survives executor loss."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
