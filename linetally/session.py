"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 << 20,
                           minimum: int = 8) -> int:
    """A shuffle partition count that keeps each partition near ``target_bytes``.

    Shuffles here carry at most the scanned bytes (most carry far less after
    partial aggregation), so sizing by the input keeps every partition small
    enough to sort and aggregate in memory; adaptive execution merges the
    partitions that come out smaller.
    """
    return max(minimum, -(-input_bytes // target_bytes))


def build_session(master: str = "local[*]", app_name: str = "linetally",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE re-plans joins and coalesces partitions at run time; ANSI mode makes
    integer overflow an error instead of a wrapped value; timestamps are UTC.
    For large inputs pass ``shuffle_partitions=shuffle_partitions_for(bytes)``.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode (tests,
    laptops) a private folder is created and registered.  On a cluster the
    setting must name shared storage, so its absence is an error.
    """
    conf = spark.sparkContext.getConf()
    root = spark.conf.get(CHECKPOINT_KEY, None) or conf.get(CHECKPOINT_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; it must name a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="linetally-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared root for one run."""
    root = checkpoint_root(spark)
    path = f"{root}/linetally/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(os.path.dirname(path), exist_ok=True)
    return path
