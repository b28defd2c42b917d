"""A workbook that is landed again is only where its latest status puts it. All workbook content is made up for the tests."""

import os

from pathcast import queries as Q
from pathcast.plans.jobs import write_by_workbook
from pathcast.sources.tables import WORKBOOK_PARTITIONS
from workbook_fixtures import golden_sheets, sheet_cells, write_tables

STEADY, CHANGED = 9401, 9402


def test_corrected_and_broken_again(spark, scratch):
    good, broken = golden_sheets(), golden_sheets()
    broken["Stock"][0][4] = "made-up header"
    for sheets in (broken, good, broken):
        folder = write_tables(f"{scratch}/landed", sheet_cells(STEADY, good) + sheet_cells(CHANGED, sheets))
        loaded = {STEADY, CHANGED} if sheets is good else {STEADY}
        assert {r.workbook_id for r in Q.workbook_ingest(spark, folder).select("workbook_id").distinct().collect()} == loaded
        run = Q.Planning(spark, folder).layout("workbook_ingest").latest_run(spark)
        held = lambda *table: {r.workbook_id for r in spark.read.schema("workbook_id long").parquet(run.path(*table)).distinct().collect()}
        assert held("quarantine") == {STEADY, CHANGED} - loaded
        assert held("long_values") == held("series", "stock_series") == held("static", "Stock_Turnover") == loaded


def test_stored_table_of_many_workbooks_has_few_files(spark, scratch):
    path = f"{scratch}/stored"
    write_by_workbook(spark.range(300).withColumnRenamed("id", "workbook_id"), path)
    assert sorted(r.workbook_id for r in spark.read.parquet(path).collect()) == list(range(300))
    assert sum(name.endswith(".parquet") for _, _, names in os.walk(path) for name in names) <= WORKBOOK_PARTITIONS
