"""Streams over many small files, with a restart, must end where the batch queries end.

Upload and cell rows are made up for the tests.
"""

import os

import pandas as pd
from pyspark.sql import functions as F

from pathcast.plans.uploads import current_revisions, distinct_uploads
from pathcast.sources.tables import WORKBOOK_PARTITIONS, dedupe_cells
from pathcast.streaming.cells import append_new_cells, read_cell_table, stream_cells
from pathcast.streaming.plans import stream_current_plans, upsert_current_plans
from test_uploads import made_up_uploads
from workbook_fixtures import UPLOAD_TYPES, golden_sheets, sheet_cells, write_tables

UPLOAD_COLUMNS = ["upload_id", "workbook_id", "utility_code", "plan_name", "revision", "file_path",
                  "submitted_at", "received_at", "file_bytes", "uploader_note"]


def rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def land_in_files(frame: pd.DataFrame, folder: str, chunks: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i in range(chunks):
        frame.iloc[i::chunks].to_parquet(os.path.join(folder, f"part-{i:03d}.parquet"))


def upload_frame(seed):
    return pd.DataFrame(made_up_uploads(seed), columns=UPLOAD_COLUMNS).astype(UPLOAD_TYPES)


def test_upsert_in_chunks_equals_one_merge(spark, scratch):
    uploads = spark.createDataFrame(upload_frame(3))
    path = os.path.join(scratch, "current")
    for k in range(4):
        upsert_current_plans(spark, uploads.filter(F.pmod("upload_id", F.lit(4)) == k), path, buckets=4)
    final = upsert_current_plans(spark, uploads.limit(3), path, buckets=4)  # repeated uploads change nothing
    assert rows(final) == rows(current_revisions(distinct_uploads(uploads)))


def test_upload_stream_with_restart(spark, scratch):
    frame = upload_frame(4)
    landing = os.path.join(scratch, "landing")
    land_in_files(frame.iloc[:20], landing, 3)
    table, checkpoint = os.path.join(scratch, "current"), os.path.join(scratch, "checkpoint")
    stream_current_plans(spark, landing, table, checkpoint)
    land_in_files(frame.iloc[20:].reset_index(drop=True), os.path.join(landing, "later"), 2)
    for i, name in enumerate(sorted(os.listdir(os.path.join(landing, "later")))):
        os.replace(os.path.join(landing, "later", name), os.path.join(landing, f"late-{i}.parquet"))
    os.rmdir(os.path.join(landing, "later"))
    final = stream_current_plans(spark, landing, table, checkpoint)
    assert rows(final) == rows(current_revisions(distinct_uploads(spark.createDataFrame(frame))))


def test_batch_of_many_workbooks_adds_few_files(spark, scratch):
    path = os.path.join(scratch, "cells")
    cells = spark.range(300).selectExpr("id as workbook_id", "'Stock' as sheet", "1 as row_num", "1 as col_num",
                                        "'made up' as cell_text", "cast(null as double) as cell_number")
    for _ in range(2):
        append_new_cells(spark, cells, path)
    assert read_cell_table(spark, path).count() == 300
    assert sum(name.endswith(".parquet") for _, _, names in os.walk(path) for name in names) <= WORKBOOK_PARTITIONS


def test_cell_stream_with_restart(spark, scratch):
    cells = pd.DataFrame(sheet_cells(5001, golden_sheets()) * 2,
                         columns=["workbook_id", "sheet", "row_num", "col_num", "cell_text", "cell_number"]).astype(
        {"workbook_id": "int64", "sheet": "string", "row_num": "int32", "col_num": "int32", "cell_text": "string",
         "cell_number": "float64"})
    landing = os.path.join(scratch, "landing")
    land_in_files(cells.iloc[: len(cells) // 2], landing, 3)
    table, checkpoint = os.path.join(scratch, "cells"), os.path.join(scratch, "checkpoint")
    stream_cells(spark, landing, table, checkpoint)
    rest = cells.iloc[len(cells) // 2:]
    for i in range(2):
        rest.iloc[i::2].to_parquet(os.path.join(landing, f"late-{i}.parquet"))
    final = stream_cells(spark, landing, table, checkpoint)
    folder = write_tables(os.path.join(scratch, "batch"), sheet_cells(5001, golden_sheets()))
    expected = dedupe_cells(spark.read.parquet(os.path.join(folder, "sheet_cells.parquet")))
    assert rows(final) == rows(expected.select(*final.columns))
