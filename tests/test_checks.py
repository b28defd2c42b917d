"""Edge cases of the load and baseline checks; each changes one thing in the golden workbook.

All workbook content is made up for the tests.
"""

import math

import pytest

from pathcast import queries as Q
from workbook_fixtures import HPWH, RESISTANCE, copy_sheets, golden_sheets, sheet_cells, write_tables

WB = 8001


def run(scratch, sheets, extra_cells=(), scenarios=None):
    return write_tables(scratch, sheet_cells(WB, sheets) + list(extra_cells),
                        scenarios=scenarios if scenarios is not None else [(1, WB, "Made-up", HPWH, 0.01)])


def status(spark, folder):
    return [(r.status, r.sheet) for r in Q.load_validation_report(spark, folder).collect()]


def test_year_start_past_last_column(spark, scratch):
    sheets = copy_sheets(golden_sheets())
    sheets["Input_Params"][1][1] = 10  # Stock has 9 columns
    folder = run(scratch, sheets)
    assert status(spark, folder) == [("check_year_start", "Stock")]
    rows = Q.check_year_start(spark, folder).collect()
    assert [(r.sheet, r.n_cols, r.yr_start_col) for r in rows] == [("Stock", 9, 10)]
    msg = Q.validation_messages(spark, folder).collect()
    assert msg[0].message == "Sheet 'Stock' has 9 columns, but yr_start_col = 10."


def test_year_start_equal_to_last_column_passes(spark, scratch):
    sheets = copy_sheets(golden_sheets())
    sheets["Input_Params"][1][1] = 9
    folder = run(scratch, sheets)
    assert Q.check_year_start(spark, folder).count() == 0


def test_trailing_notes_column(spark, scratch):
    sheets = copy_sheets(golden_sheets())
    sheets["Stock"][0].append("Notes")
    sheets["Stock"][1].append("made-up note")
    folder = run(scratch, sheets)
    rows = Q.check_year_headers(spark, folder).collect()
    assert [(r.sheet, r.col_num, r.header) for r in rows] == [("Stock", 10, "Notes")]
    assert status(spark, folder) == [("check_year_headers", "Stock")]
    msg = Q.validation_messages(spark, folder).collect()[0].message
    assert msg == "Sheet 'Stock': year columns must be numeric (e.g., 2025). Non-numeric: Notes"


@pytest.mark.parametrize("header,fails", [("1899", True), ("2101", True), ("1900", False), ("2100", False)])
def test_year_bounds(spark, scratch, header, fails):
    sheets = copy_sheets(golden_sheets())
    sheets["Demand_Tech_Efficiency"][0].append(header)
    for row in sheets["Demand_Tech_Efficiency"][1:]:
        row.append(1.0)
    folder = run(scratch, sheets)
    rows = Q.check_year_bounds(spark, folder).collect()
    assert len(rows) == (1 if fails else 0)
    if fails:
        assert rows[0].year == int(header)
        assert status(spark, folder) == [("check_year_bounds", "Demand_Tech_Efficiency")]


def test_decimal_year_header_truncates(spark, scratch):
    sheets = copy_sheets(golden_sheets())
    sheets["Stock"][0][-1] = "2031.7"
    folder = run(scratch, sheets)
    years = {r.year for r in Q.unpivot_years(spark, folder).collect() if r.table_name == "Stock"}
    assert 2031 in years
    assert status(spark, folder) == [("ok", None)]


def test_numeric_and_exponent_headers(spark, scratch):
    sheets = copy_sheets(golden_sheets())
    sheets["Stock"][0][2] = 2025  # a number cell, not text
    sheets["Stock"][0][3] = " 2.026e3 "
    folder = run(scratch, sheets)
    years = sorted({r.year for r in Q.unpivot_years(spark, folder).collect() if r.table_name == "Stock"})
    assert years[:2] == [2025, 2026]


def test_sheet_name_spaces_normalised(spark, scratch):
    sheets = copy_sheets(golden_sheets())
    sheets["Demand  Scaling"] = sheets.pop("Demand_Scaling")
    sheets["Input_Params"][2][0] = "Demand  Scaling"
    folder = run(scratch, sheets)
    tables = {r.table_name: r.sheet for r in Q.manifest_load(spark, folder).collect()}
    assert tables["Demand_Scaling"] == "Demand  Scaling"
    assert status(spark, folder) == [("ok", None)]


def test_no_break_space_normalised(spark, scratch):
    sheets = copy_sheets(golden_sheets())
    sheets["Demand Scaling"] = sheets.pop("Demand_Scaling")
    sheets["Input_Params"][2][0] = "Demand Scaling"
    folder = run(scratch, sheets)
    assert status(spark, folder) == [("ok", None)]


def test_missing_required_table(spark, scratch):
    sheets = copy_sheets(golden_sheets())
    del sheets["Input_Params"][1]
    folder = run(scratch, sheets)
    rows = Q.check_required_tables(spark, folder).collect()
    assert [r.table_name for r in rows] == ["Stock"]
    assert status(spark, folder) == [("check_required_tables", None)]
    msg = Q.validation_messages(spark, folder).collect()[0].message
    assert msg == "Missing required input sheets: Stock"


def test_missing_year_column(spark, scratch):
    sheets = copy_sheets(golden_sheets())
    for row in sheets["Stock"]:
        del row[4]  # the 2027 column
    folder = run(scratch, sheets)
    rows = Q.check_year_coverage(spark, folder).collect()
    assert [(r.table_name, r.year) for r in rows] == [("Stock", 2027)]
    msg = Q.validation_messages(spark, folder).collect()[0].message
    assert msg == "Missing years detected in -> Stock: [2027]"


def test_blank_year_column_passes_and_gives_zero(spark, scratch):
    sheets = copy_sheets(golden_sheets())
    for row in sheets["Stock"][1:]:
        row[4] = None
    folder = run(scratch, sheets)
    assert status(spark, folder) == [("ok", None)]
    emissions = {r.year: r.emissions for r in Q.annual_emissions(spark, folder).collect()}
    assert emissions[2027] == 0.0


def test_text_in_year_column(spark, scratch):
    sheets = copy_sheets(golden_sheets())
    sheets["Baseline_Efficiency"][2][3] = "n/a"
    folder = run(scratch, sheets)
    cells = Q.mixed_year_cells(spark, folder).collect()
    assert [(r.sheet, r.row_num, r.col_num, r.cell_text) for r in cells] == [("Baseline_Efficiency", 3, 4, "n/a")]
    assert status(spark, folder) == [("mixed_year_values", "Baseline_Efficiency")]
    assert Q.validation_messages(spark, folder).count() == 0


def test_shares_not_summing_in_horizon_fail(spark, scratch):
    sheets = copy_sheets(golden_sheets())
    sheets["Baseline_Demand_Fuel_Mix"][1][3] = 0.39  # Water Heating, Electricity, 2026
    folder = run(scratch, sheets)
    rows = Q.check_shares_sum(spark, folder).collect()
    assert [(r.service_demand, r.year) for r in rows] == [("Water Heating", 2026)]
    assert [(r.status, r.n_scenarios) for r in Q.planning_run(spark, folder).collect()] == [("check_shares_sum", 0)]
    assert Q.baseline_forecast(spark, folder).count() == 0


def test_shares_not_summing_outside_horizon_pass(spark, scratch):
    sheets = copy_sheets(golden_sheets())
    sheets["Baseline_Demand_Fuel_Mix"][1][8] = 0.39  # 2031
    folder = run(scratch, sheets)
    assert Q.check_shares_sum(spark, folder).count() == 0


def test_repeated_stock_row(spark, scratch):
    sheets = copy_sheets(golden_sheets())
    sheets["Stock"].append(list(sheets["Stock"][1]))
    folder = run(scratch, sheets)
    rows = Q.check_unique_keys(spark, folder).collect()
    assert {(r.table_name, tuple(r.key_values), r.n_rows) for r in rows} == {
        ("Stock", ("Residential Households", "CZ1"), 2)}
    assert len(rows) == 6


def test_repeated_efficiency_row_of_scenario_technology(spark, scratch):
    sheets = copy_sheets(golden_sheets())
    sheets["Demand_Tech_Efficiency"].append(list(sheets["Demand_Tech_Efficiency"][1]))
    folder = run(scratch, sheets)
    assert Q.check_join_cardinality(spark, folder).count() == 6
    assert Q.adoption_scenario_forecast(spark, folder).count() == 0


def test_repeated_efficiency_row_of_other_technology_passes(spark, scratch):
    sheets = copy_sheets(golden_sheets())
    sheets["Demand_Tech_Efficiency"].append(list(sheets["Demand_Tech_Efficiency"][2]))
    folder = run(scratch, sheets)
    assert Q.check_join_cardinality(spark, folder).count() == 0


def test_null_zone_matches_null_zone(spark, scratch):
    sheets = copy_sheets(golden_sheets())
    sheets["Stock"][2][1] = None
    sheets["Demand_Scaling"][2][2] = None
    sheets["Demand_Scaling"][4][2] = None
    folder = run(scratch, sheets)
    emissions = {r.year: r.emissions for r in Q.annual_emissions(spark, folder).collect()}
    assert math.isclose(emissions[2025], 291400.0, rel_tol=1e-9)
    zones = {r.climate_zone for r in Q.fuel_consumption(spark, folder).collect()}
    assert zones == {"CZ1", None}


def test_zero_efficiency_is_infinite(spark, scratch):
    sheets = copy_sheets(golden_sheets())
    for c in range(2, 9):
        sheets["Baseline_Efficiency"][2][c] = 0
    folder = run(scratch, sheets)
    emissions = {r.year: r.emissions for r in Q.annual_emissions(spark, folder).collect()}
    assert emissions[2025] == float("inf")


def test_missing_propane_efficiency_drops_rows(spark, scratch):
    sheets = copy_sheets(golden_sheets())
    del sheets["Baseline_Efficiency"][5]
    folder = run(scratch, sheets)
    assert Q.fuel_consumption(spark, folder).count() == 48
    emissions = {r.year: r.emissions for r in Q.annual_emissions(spark, folder).collect()}
    assert math.isclose(emissions[2025], 291400.0, rel_tol=1e-9)
    dropped = {r.step: r.dropped_rows for r in Q.unmatched_join_rows(spark, folder).collect()}
    assert dropped == {"allocation_without_efficiency": 12, "scaling_without_stock": 0} or \
        dropped == {"allocation_without_efficiency": 12}


def test_fast_ramp_is_not_capped(spark, scratch):
    folder = run(scratch, golden_sheets(), scenarios=[(1, WB, "Made-up", HPWH, 0.5)])
    sat = {r.year: r.saturation for r in Q.saturation_forecast(spark, folder).collect()}
    assert math.isclose(sat[2030], 2.54, rel_tol=1e-9)


def test_unknown_technology(spark, scratch):
    folder = run(scratch, golden_sheets(), scenarios=[(1, WB, "Made-up", "heat pump water heater (50 gal) ", 0.01)])
    rows = Q.scenario_consumption(spark, folder).collect()
    assert len(rows) == 6
    assert all(r.climate_zone is None and r.fuel_type is None and r.consumption_mmbtu == 0.0 for r in rows)
    unknown = Q.unknown_scenario_technologies(spark, folder).collect()
    assert [r.near_match for r in unknown] == [HPWH]


def test_repeated_characteristics_row_doubles(spark, scratch):
    sheets = copy_sheets(golden_sheets())
    sheets["Demand_Tech_Characteristics"].append(list(sheets["Demand_Tech_Characteristics"][1]))
    folder = run(scratch, sheets)
    rows = {(r.climate_zone, r.year): r.consumption_mmbtu for r in Q.scenario_consumption(spark, folder).collect()}
    assert math.isclose(rows[("CZ1", 2025)], 250.0, rel_tol=1e-9)


def test_missing_tech_efficiency_counts_zero(spark, scratch):
    sheets = copy_sheets(golden_sheets())
    del sheets["Demand_Tech_Efficiency"][1]
    sheets["Demand_Tech_Efficiency"].append([HPWH + " ", *[3.2] * 7])
    folder = run(scratch, sheets)
    missing = Q.missing_tech_efficiency(spark, folder).collect()
    assert len(missing) == 6
    rows = Q.scenario_consumption(spark, folder).collect()
    assert all(r.consumption_mmbtu == 0.0 for r in rows)
    assert RESISTANCE not in {r.technology for r in missing}
