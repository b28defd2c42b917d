"""Ingest landed cells as they arrive, dropping repeated deliveries.

Each micro-batch collapses its own repeats, then keeps only cell positions not
already stored (an anti join against the stored table, restricted to the
workbooks present in the batch) and appends them partitioned by workbook. The
number of partitions is fixed, so a batch adds few files, however many workbooks
it has. Stream progress lives in the
checkpoint folder. A batch replayed after a stop finds its rows already
stored and adds nothing, so the stored table never loses or doubles a cell.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pathcast.sources.tables import CELL_SCHEMA, WORKBOOK_PARTITION, dedupe_cells, workbook_partition

CELL_KEY = ["workbook_id", "sheet", "row_num", "col_num"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_cell_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CELL_SCHEMA).parquet(path).select(*CELL_SCHEMA.fieldNames())


def append_new_cells(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Append the cell positions of ``batch`` that the table at ``path`` does not hold yet."""
    fresh = dedupe_cells(batch)
    if _exists(spark, path):
        workbooks = batch.select("workbook_id").distinct()
        stored = read_cell_table(spark, path).select(*CELL_KEY).join(workbooks, "workbook_id", "left_semi")
        fresh = fresh.join(stored, CELL_KEY, "left_anti")
    fresh.select(*CELL_SCHEMA.fieldNames(), workbook_partition().alias(WORKBOOK_PARTITION)).hint(
        "rebalance", WORKBOOK_PARTITION).write.mode("append").partitionBy(WORKBOOK_PARTITION).parquet(path)


def stream_cells(spark: SparkSession, source: str, table_path: str, checkpoint_path: str,
                 files_per_batch: int = 1) -> DataFrame:
    """Run the cell stream from ``source`` until all available files are in, then return the table."""
    stream = spark.readStream.schema(CELL_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        append_new_cells(batch.sparkSession, batch, table_path)

    query = (stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_cell_table(spark, table_path)


def stream_paths(root: str) -> tuple[str, str]:
    """Table and checkpoint folders of a cell stream under ``root``."""
    return os.path.join(root, "cells"), os.path.join(root, "checkpoint")
