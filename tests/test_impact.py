"""Costs and system-wide effects of technologies, against values worked out in plain Python.

All workbook content is made up for the tests.
"""

import math

import pytest

from pathcast import queries as Q
from workbook_fixtures import HPWH, RESISTANCE, golden_sheets, sheet_cells, write_tables

WORKBOOK = 9101
FACTORS = {"Electricity": 3.5, "Natural Gas": 5.0}
SHEETS = golden_sheets()
SHARE = {(row[0], row[1]): row[2] for row in SHEETS["Baseline_Demand_Fuel_Mix"][1:]}
EFFICIENCY = {(row[0], row[1]): row[2] for row in SHEETS["Baseline_Efficiency"][1:]}
TECHNOLOGY = {row[0]: row[1] for row in SHEETS["Demand_Tech_Efficiency"][1:]}


def households(year):
    return 1500 + 30 * (year - 2025)


def need(service, year):
    first, second = {"Water Heating": (10, 12), "Space Heating": (20, 40)}[service]
    return (1000 + 10 * (year - 2025)) * first + (500 + 20 * (year - 2025)) * second


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("impact")), sheet_cells(WORKBOOK, SHEETS), scenarios=[
        *[(1, WORKBOOK, "Made-up ramp, listed twice", HPWH, 0.01)] * 2,
        (2, WORKBOOK, "Made-up ramp beyond everything", HPWH, 0.9), (2, WORKBOOK, "Made-up ramp beyond everything", RESISTANCE, 0.3),
        (3, WORKBOOK, "Made-up ramp", "no such technology", 0.01), (4, WORKBOOK, "Made-up ramp", HPWH, None)])


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def test_added_technologies_displace_fuels(spark, folder):
    ramps = {1: {HPWH: 0.02}, 2: {HPWH: 0.9, RESISTANCE: 0.3}, 3: {}, 4: {}}
    rows = {(r.scenario_id, r.year, r.fuel_type): r for r in Q.scenario_system_impact(spark, folder).collect()}
    assert len(rows) == 4 * 6 * 3
    for (scenario, year, fuel), r in rows.items():
        parts = {name: rate * (year - 2025) for name, rate in ramps[scenario].items()}
        taken = {"Water Heating": sum(parts.values()), "Space Heating": 0}
        before = {service: need(service, year) * SHARE.get((service, fuel), 0) / EFFICIENCY.get((service, fuel), 1) for service in taken}
        after = sum(before[service] * max(0, 1 - taken[service]) for service in taken)
        if fuel == "Electricity":
            after += sum(part / max(1, taken["Water Heating"]) * need("Water Heating", year) / TECHNOLOGY[name]
                         for name, part in parts.items())
        assert close(r.baseline_mmbtu, sum(before.values())) and close(r.scenario_mmbtu, after)
        if fuel in FACTORS:
            assert close(r.scenario_emissions, after * FACTORS[fuel])
        else:
            assert r.baseline_emissions is None and r.scenario_emissions is None
        if year == 2025:
            assert r.baseline_mmbtu == r.scenario_mmbtu
    path = Q.Planning(spark, folder).layout("scenario_system_impact").path("not_counted")
    reasons = {(r.scenario_id, r.reason) for r in spark.read.parquet(path).collect()}
    assert reasons == {(3, "technology"), (4, "annual_increase")}


def test_cost_of_added_equipment(spark, folder):
    rows = Q.scenario_cost_impact(spark, folder).collect()
    of = lambda scenario, name: sorted((r for r in rows if (r.scenario_id, r.technology) == (scenario, name)), key=lambda r: r.year)
    ramp = of(1, HPWH)
    assert [r.year for r in ramp] == list(range(2026, 2031))
    for r in ramp:
        units = 0.02 * ((r.year - 2025) * households(r.year) - (r.year - 2026) * households(r.year - 1))
        assert close(r.added_units, units) and close(r.cost, 2000 * units) and r.unit == "unit"
    assert close(sum(r.added_units for r in ramp), 0.02 * 5 * households(2030))
    assert all(r.cost is None and r.added_units > 0 for r in of(3, "no such technology"))
    assert all(r.cost is None and r.added_units is None for r in of(4, HPWH))


def test_cost_per_avoided_emissions(spark, folder):
    rows = Q.abatement_unit_cost(spark, folder).collect()
    assert len(rows) == 2 * 6
    today = sum(SHARE["Water Heating", fuel] / EFFICIENCY["Water Heating", fuel] * factor for fuel, factor in FACTORS.items())
    for r in rows:
        reduction = today - 3.5 / TECHNOLOGY[r.technology]
        assert close(r.reduction, reduction) and reduction > 0
        assert close(r.cost_per_reduction, {HPWH: 2000, RESISTANCE: 700}[r.technology] / reduction)
