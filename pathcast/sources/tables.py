"""Explicit schemas and readers for the landed planning tables.

Every read passes its schema, so a malformed file fails at the scan instead of
silently changing a column's type, and Parquet scans can prune columns and push
filters down without a schema-inference pass.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL_SCHEMA = T.StructType([
    T.StructField("workbook_id", T.LongType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_num", T.IntegerType()),
    T.StructField("col_num", T.IntegerType()),
    T.StructField("cell_text", T.StringType()),
    T.StructField("cell_number", T.DoubleType()),
])

UPLOAD_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("workbook_id", T.LongType()),
    T.StructField("utility_code", T.StringType()),
    T.StructField("plan_name", T.StringType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("file_bytes", T.LongType()),
    T.StructField("uploader_note", T.StringType()),
])

SCENARIO_SCHEMA = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("workbook_id", T.LongType()),
    T.StructField("scenario_name", T.StringType()),
    T.StructField("technology", T.StringType()),
    T.StructField("annual_increase", T.DoubleType()),
])

EMISSION_FACTOR_SCHEMA = T.StructType([
    T.StructField("fuel_type", T.StringType()),
    T.StructField("emissions_factor", T.DoubleType()),
    T.StructField("factor_unit", T.StringType()),
    T.StructField("note", T.StringType()),
])

SCHEMAS = {
    "sheet_cells": CELL_SCHEMA,
    "workbook_uploads": UPLOAD_SCHEMA,
    "adoption_scenarios": SCENARIO_SCHEMA,
    "emission_factors": EMISSION_FACTOR_SCHEMA,
}


# Stored tables are partitioned by workbook: all rows of a workbook are in one of these partitions.
WORKBOOK_PARTITION = "workbook_partition"
WORKBOOK_PARTITIONS = 32


def workbook_partition() -> Column:
    """The partition of a row's workbook."""
    return F.pmod(F.xxhash64("workbook_id"), F.lit(WORKBOOK_PARTITIONS)).cast("int")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table from ``folder/<name>.parquet`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_cells")


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "workbook_uploads")


def read_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "adoption_scenarios")


def read_emission_factors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "emission_factors").select("fuel_type", "emissions_factor")


def dedupe_cells(cells: DataFrame) -> DataFrame:
    """One row per cell position; repeated deliveries carry the same content, so any copy will do.

    Planned as a hash aggregate with a partial (map-side) step, so repeats are
    collapsed before the shuffle. Explicit blank cells stay as rows.
    """
    return (
        cells.groupBy("workbook_id", "sheet", "row_num", "col_num")
        .agg(F.first("cell_text").alias("cell_text"), F.first("cell_number").alias("cell_number"))
    )
