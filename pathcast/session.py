"""Session settings and the shared output folder.

Jobs cut lineage and store results under the folder the cluster names in
``spark.checkpoint.dir``; it must be on storage every executor can reach.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings a job relies on; on a shared cluster session they are usually set already.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Rows that are dealt by workbook and salt stay where they are in joins on more keys.
# The salts keep a large workbook from being one task.
JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Bytes of landed files that a task reads. A cell takes some six bytes there, but about a hundred in the memory of
# the task that deals it out, which would spill with Spark's default of 128 MB.
SCAN_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}


# Cells that a task puts together at a time. In memory they take over ten times their size in a shuffle,
# which is what Spark's own default partition size goes by.
CELLS_PER_PARTITION = 500_000
PARTITION_SIZE = "8m"

# Rows that a task collects from cells in memory, before it sorts the cells instead, which may spill.
ROWS_PER_PARTITION = 200_000


def fit_partitions(spark: SparkSession, n_cells: int) -> None:
    """Let shuffles start with so many partitions that a task's part of ``n_cells`` fits in its memory.

    Adaptive execution merges those that turn out small.
    """
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_cells // CELLS_PER_PARTITION))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", PARTITION_SIZE)
    spark.conf.set("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", str(ROWS_PER_PARTITION))


def set_join_conf(spark: SparkSession) -> None:
    """Set what the planning joins need to spare their large side a shuffle each, and how much a task reads."""
    for key, value in (JOIN_CONF | SCAN_CONF).items():
        spark.conf.set(key, value)


def local_session(app_name: str = "pathcast", cores: str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, or the context's checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session may use a fresh local folder; a cluster must name a shared one.
        folder = tempfile.mkdtemp(prefix="pathcast-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
