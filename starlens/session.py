"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "starlens") -> SparkSession:
    """A local session with adaptive execution and skew handling, for tests and development.

    On a cluster, use the cluster's session: the analyses never depend on these settings.
    """
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.driver.memory", "8g")
            .getOrCreate())


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables, stream checkpoints and snapshots live under it, so every
    executor sees them and they survive lost executors. Only a local session
    without the setting gets a private folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="starlens-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/starlens/{job}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """Compute ``df`` once into a table in the shared folder, and read it from there.

    What follows doesn't repeat the work, and a lost executor doesn't lose it.
    """
    folder = new_run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
