"""Session settings and the shared work folder.

Jobs that write intermediate tables (sinks of a load, checkpoints of
iterative algorithms, streaming progress) put them under the checkpoint
folder the cluster names in ``spark.checkpoint.dir``: a shared file system
every executor can reach, so a lost executor's work is recomputed, never lost.
Only when no folder is configured and Spark runs in local mode is a private
temporary folder used.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast only sides that AQE has measured below this size at runtime.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def create_session(master: str | None = None, app_name: str = "reviewlake",
                   conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder of this application, set up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reviewlake-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/reviewlake/{purpose}-{uuid.uuid4().hex[:12]}"


def spread(df):
    """Spread rows over the cluster's cores before CPU-heavy per-row work.

    Large inputs already arrive in many splits and are returned unchanged;
    an input of a few splits (one small file) would otherwise run its
    per-row work (tokenising, model calls) in a few tasks.  Use it on scans
    and their narrow transforms only: after a shuffle, adaptive execution
    would have to run the upstream stages to report a partition count, and
    shuffled rows are spread already.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def checkpointed(df):
    """``df`` materialised in the shared checkpoint folder, lineage cut.

    The folder is read from the session (``spark.checkpoint.dir``) and set up
    only when unset (see ``checkpoint_root``).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df):
    """``df`` written to the shared work folder and read back, lineage cut.

    For loops that join their own results again and again.  A checkpoint keeps
    the planner's size estimate, and a join multiplies estimates, so after some
    rounds the planner would spend its time on numbers with millions of digits.
    A written table has a size of its own.
    """
    path = work_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
