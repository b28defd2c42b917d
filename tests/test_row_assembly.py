"""Putting sheets together from landed cells. All workbook content is made up for the tests."""

from pyspark.sql import functions as F

from pathcast import queries as Q
from pathcast.plans import baseline as B
from pathcast.plans import jobs as J
from pathcast.plans.series import SERIES
from workbook_fixtures import golden_sheets, sheet_cells, write_tables

WORKBOOK = 9501


def test_landed_cells_are_read_in_small_parts(spark, scratch):
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    Q.Planning(spark, scratch)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"


def test_copies_of_cells_change_nothing(spark, scratch):
    cells = sheet_cells(WORKBOOK, golden_sheets())
    once = Q.demand_scaling_series(spark, write_tables(f"{scratch}/once", cells))
    copied = Q.demand_scaling_series(spark, write_tables(f"{scratch}/copied", cells + cells[::3] + cells[::7]))
    assert once.count() > 0
    assert sorted(map(str, copied.collect())) == sorted(map(str, once.collect()))


def test_series_are_put_together_once(spark, scratch):
    inputs = Q.Planning(spark, write_tables(scratch, sheet_cells(WORKBOOK, golden_sheets()))).inputs
    for name in SERIES:
        first, again = inputs[name], inputs[name]
        assert first.count() > 0
        assert not [path for path in first.inputFiles() if "sheet_cells" in path], name
        assert sorted(first.inputFiles()) == sorted(again.inputFiles())


def test_repeated_keys_are_exact(spark):
    # 1960 and 2024 share a bit; made-up rows of one workbook
    row = "workbook_id long, service_demand string, fuel_type string, year int"
    series = spark.createDataFrame([
        (1, "Heat", None, 1960), (1, "Heat", None, 2024), (1, None, "Heat", 2024),
        (1, "Cook", None, 2024), (1, "Cook", None, 2024), (1, "Cook", None, 2025)], row)
    none = spark.createDataFrame([], row + ", stock_name string, climate_zone string, demand string")
    found = B.check_unique_keys({"fuel_mix_series": series, "baseline_efficiency_series": series.limit(3),
                                 "stock_series": none, "demand_scaling_series": none})
    assert [tuple(r) for r in found.collect()] == [(1, "Baseline_Demand_Fuel_Mix", ["Cook", None], 2024, 2)]


def test_rows_that_are_together_are_written_in_place(spark, scratch):
    rows = spark.range(100).select((F.col("id") % 9).alias("workbook_id"), "id")
    J.write_by_workbook(rows, f"{scratch}/first")
    stored = J.read_stored(spark, f"{scratch}/first", rows)
    J.write_by_workbook(stored, f"{scratch}/second", in_place=True)
    assert sorted(J.read_stored(spark, f"{scratch}/second", rows).collect()) == sorted(rows.collect())


def test_baseline_checks_run_once(spark, scratch):
    failures = Q.Planning(spark, write_tables(scratch, sheet_cells(WORKBOOK, golden_sheets()))).baseline_failures
    assert not failures.inputFiles()
