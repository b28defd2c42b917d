"""A hand-checkable model run, from wide sheets as cells to emissions and scenario fuel use.

Stock grows by 10 (CZ1) and 20 (CZ2) households a year; lighting is left out
of the baseline; Propane has no emission factor. The heat pump starts at
0.4 x 0.1 = 0.04 of water heating and gains 0.01 a year, so its 2025 use in
CZ1 is 0.04 x 10000 / 3.2 = 125.
"""

import math

import pytest

from pathcast import queries as Q
from workbook_fixtures import HPWH, golden_sheets, sheet_cells, write_tables

WB = 7001

EMISSIONS = {2025: 291400.0, 2026: 298301.0, 2027: 305202.0, 2028: 312103.0, 2029: 319004.0, 2030: 325905.0}
SCENARIO_CZ1 = {2025: 125.0, 2026: 157.8125, 2027: 191.25, 2028: 225.3125, 2029: 260.0, 2030: 295.3125}
SCENARIO_CZ2 = {2025: 75.0, 2026: 97.5, 2027: 121.5, 2028: 147.0, 2029: 174.0, 2030: 202.5}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    return write_tables(folder, sheet_cells(WB, golden_sheets()),
                        scenarios=[(1, WB, "Made-up ramp", HPWH, 0.01)])


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-9)


def test_loads_ok(spark, golden):
    rows = Q.load_validation_report(spark, golden).collect()
    assert [(r.workbook_id, r.status, r.sheet) for r in rows] == [(WB, "ok", None)]


def test_service_need_rows(spark, golden):
    assert Q.service_need(spark, golden).count() == 30


def test_fuel_consumption_2025(spark, golden):
    rows = Q.fuel_consumption(spark, golden).collect()
    assert len(rows) == 60
    got = {(r.climate_zone, r.service_demand, r.fuel_type): r.consumption_mmbtu for r in rows if r.year == 2025}
    expected = {
        ("CZ1", "Space Heating", "Electricity"): 2000, ("CZ1", "Space Heating", "Natural Gas"): 17500,
        ("CZ1", "Space Heating", "Propane"): 1250, ("CZ1", "Water Heating", "Electricity"): 4000,
        ("CZ1", "Water Heating", "Natural Gas"): 10000,
        ("CZ2", "Space Heating", "Electricity"): 2000, ("CZ2", "Space Heating", "Natural Gas"): 17500,
        ("CZ2", "Space Heating", "Propane"): 1250, ("CZ2", "Water Heating", "Electricity"): 2400,
        ("CZ2", "Water Heating", "Natural Gas"): 6000,
    }
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert close(got[key], value), key


def test_annual_emissions(spark, golden):
    rows = Q.annual_emissions(spark, golden).collect()
    assert {r.year for r in rows} == set(EMISSIONS)
    for r in rows:
        assert r.workbook_id == WB
        assert close(r.emissions, EMISSIONS[r.year])


def test_baseline_forecast_job_stores_and_reruns(spark, golden):
    first = sorted((r.year, r.emissions) for r in Q.baseline_forecast(spark, golden).collect())
    second = sorted((r.year, r.emissions) for r in Q.baseline_forecast(spark, golden).collect())
    assert first == second
    assert [y for y, _ in first] == sorted(EMISSIONS)


def test_scenario_consumption(spark, golden):
    rows = Q.scenario_consumption(spark, golden).collect()
    assert len(rows) == 12
    for r in rows:
        assert (r.service_demand, r.fuel_type) == ("Water Heating", "Electricity")
        expected = SCENARIO_CZ1 if r.climate_zone == "CZ1" else SCENARIO_CZ2
        assert close(r.consumption_mmbtu, expected[r.year])


def test_adoption_scenario_forecast_runs_scenario(spark, golden):
    rows = Q.adoption_scenario_forecast(spark, golden).collect()
    assert len(rows) == 12


def test_starting_share_and_saturation(spark, golden):
    start = {r.technology: r.starting_share for r in Q.starting_market_share(spark, golden).collect()}
    assert close(start[HPWH], 0.04)
    sat = {r.year: r.saturation for r in Q.saturation_forecast(spark, golden).collect()}
    assert close(sat[2030], 0.09)


def test_scenario_emissions_use_baseline_factors(spark, golden):
    rows = {r.year: r.emissions for r in Q.scenario_emissions(spark, golden).collect()}
    assert close(rows[2025], (125.0 + 75.0) * 3.5)


def test_planning_run_status(spark, golden):
    rows = Q.planning_run(spark, golden).collect()
    assert [(r.workbook_id, r.status, r.n_scenarios) for r in rows] == [(WB, "ok", 1)]


def test_profile_tables_sorted(spark, golden):
    rows = Q.profile_tables(spark, golden).collect()
    names = [r.table_name for r in rows]
    assert names == sorted(names)
    stock = [r for r in rows if r.table_name == "Stock"][0]
    assert (stock.n_rows, stock.n_cols) == (3 * 7, 4)
    chars = [r for r in rows if r.table_name == "Demand_Tech_Characteristics"][0]
    assert (chars.n_rows, chars.n_cols) == (2, 5)
