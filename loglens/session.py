"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "loglens",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time; skew-join splitting protects the range joins from hot addresses.
    Times are read as wall-clock values, so the session zone is pinned to UTC.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, materialised intermediate tables and sink folders of
    the packaged jobs live below it, so they survive the loss of any executor.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is set."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return checkpoint_root(spark)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/loglens/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df, spark: SparkSession, label: str):
    """Write ``df`` once to a new Parquet table below the checkpoint folder and read it back.

    Cuts the lineage: later jobs (every micro-batch of a stream, for one) read
    the small written table instead of recomputing ``df`` from its sources.
    """
    path = fresh_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
