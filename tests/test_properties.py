"""Model laws on generated workbooks (values are made up by hypothesis)."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pathcast import queries as Q
from workbook_fixtures import copy_sheets, golden_sheets, sheet_cells, write_tables

WB = 6001

stock_values = st.lists(st.floats(min_value=0, max_value=1e6, allow_nan=False), min_size=7, max_size=7)
zero_to_one = st.floats(min_value=0.0, max_value=1.0, allow_nan=False)


def consumption_key(r):
    return (r.climate_zone, r.year, r.service_demand, r.fuel_type)


def with_stock(values, factor=1.0):
    sheets = copy_sheets(golden_sheets())
    sheets["Stock"][1][2:] = values
    for row in sheets["Stock"][1:]:
        row[2:] = [v * factor for v in row[2:]]
    return sheets


@settings(max_examples=2, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=stock_values)
def test_doubling_stock_doubles_consumption(spark, tmp_path_factory, values):
    one = write_tables(str(tmp_path_factory.mktemp("x1")), sheet_cells(WB, with_stock(values)))
    two = write_tables(str(tmp_path_factory.mktemp("x2")), sheet_cells(WB, with_stock(values, 2.0)))
    a = {consumption_key(r): r.consumption_mmbtu for r in Q.fuel_consumption(spark, one).collect()}
    b = {consumption_key(r): r.consumption_mmbtu for r in Q.fuel_consumption(spark, two).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert math.isclose(b[k], 2 * a[k], rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=2, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(share=zero_to_one)
def test_allocation_conserves_need(spark, tmp_path_factory, share):
    sheets = copy_sheets(golden_sheets())
    sheets["Baseline_Demand_Fuel_Mix"][1][2:] = [share] * 7
    sheets["Baseline_Demand_Fuel_Mix"][2][2:] = [1.0 - share] * 7
    folder = write_tables(str(tmp_path_factory.mktemp("alloc")), sheet_cells(WB, sheets))
    need = {(r.climate_zone, r.year, r.demand): r.total_service_need for r in Q.service_need(spark, folder).collect()}
    split = {}
    for r in Q.fuel_allocation(spark, folder).collect():
        split[(r.climate_zone, r.year, r.demand)] = split.get((r.climate_zone, r.year, r.demand), 0.0) + \
            r.service_need_by_fuel
    for k, v in split.items():
        assert math.isclose(v, need[k], rel_tol=1e-9)


@settings(max_examples=1, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(partitions=st.integers(min_value=1, max_value=7))
def test_repartitioned_cells_give_same_emissions(spark, tmp_path_factory, partitions):
    folder = write_tables(str(tmp_path_factory.mktemp("parts")), sheet_cells(WB, golden_sheets()))
    base = sorted((r.year, r.emissions) for r in Q.annual_emissions(spark, folder).collect())
    cells = spark.read.parquet(f"{folder}/sheet_cells.parquet").repartition(partitions)
    moved = str(tmp_path_factory.mktemp("moved"))
    cells.write.parquet(f"{moved}/sheet_cells.parquet")
    for name in ("adoption_scenarios", "workbook_uploads", "emission_factors"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{moved}/{name}.parquet")
    again = sorted((r.year, r.emissions) for r in Q.annual_emissions(spark, moved).collect())
    assert [y for y, _ in base] == [y for y, _ in again]
    for (_, a), (_, b) in zip(base, again):
        assert math.isclose(a, b, rel_tol=1e-12)
