"""Comparisons over horizons, years and technologies, and the release of plan results.

All workbook content is made up for the tests.
"""

import math
from datetime import datetime

import pytest

from pathcast import queries as Q
from pathcast.plans.publish import FailedCheck, latest_release
from pathcast.plans.workbooks import ModelSettings
from workbook_fixtures import HPWH, copy_sheets, golden_sheets, sheet_cells, write_tables

GOOD, BAD = 9001, 9002


def changed_sheets():
    """The golden workbook with a fuel mix and efficiencies that change over the years."""
    sheets = copy_sheets(golden_sheets())
    mix = sheets["Baseline_Demand_Fuel_Mix"]
    mix[1][2:], mix[2][2:] = [0.4 + 0.05 * i for i in range(7)], [0.6 - 0.05 * i for i in range(7)]
    efficiency = sheets["Baseline_Efficiency"]
    efficiency[1][2:] = [value * 1.1 ** i for i, value in enumerate(efficiency[1][2:])]
    return sheets


def upload(upload_id, workbook_id, plan, revision):
    at = datetime(2026, 3, revision)
    return (upload_id, workbook_id, "made-up utility", plan, revision, f"/landing/{upload_id}.xlsx", at, at, None, None)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    bad = copy_sheets(golden_sheets())
    bad["Stock"][0].append(None)
    bad["Stock"][1].append("made-up note")
    cells = sheet_cells(GOOD, changed_sheets()) + sheet_cells(BAD, bad)
    return write_tables(str(tmp_path_factory.mktemp("compare")), cells, scenarios=[(1, GOOD, "Made-up ramp", HPWH, 0.01)] * 2 + [
        (2, GOOD, "Made-up ramp", "no such technology", 0.01), (3, BAD, "Made-up ramp", HPWH, 0.01)],
        uploads=[upload(1, GOOD, "A", 1), upload(1, GOOD, "A", 1), upload(2, BAD, "A", 2), upload(3, GOOD, "B", 1), upload(4, BAD, "C", 1)])


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def test_runs_equal_the_single_run(spark, folder):
    runs = ((2025, 2030, 2025), (2026, 2031, 2026), (2025, 2035, 2025))
    rows = {tuple(r)[:6]: r.emissions for r in Q.horizon_comparison(spark, folder, runs=runs).collect()}
    single = {(2025, 2030, 2025, r.workbook_id, None, r.year): r.emissions for r in Q.baseline_forecast(spark, folder).collect()}
    single |= {(2025, 2030, 2025, r.workbook_id, r.scenario_id, r.year): r.emissions for r in Q.scenario_emissions(spark, folder).collect()}
    first = {key: value for key, value in rows.items() if key[1] == 2030}
    assert first.keys() == single.keys() and all(close(first[key], single[key]) for key in single)
    assert {key[:3] for key in rows} == {runs[0], runs[1]}  # the workbook has no years up to 2035
    assert {key[5] for key in rows if key[0] == 2026} == set(range(2026, 2032))
    moved = ModelSettings(2026, 2031, 2026)
    for r in Q.scenario_emissions(spark, folder, moved).collect():
        assert close(rows[2026, 2031, 2026, r.workbook_id, r.scenario_id, r.year], r.emissions)


def test_base_year_outside_the_horizon_is_refused(spark, folder):
    with pytest.raises(ValueError, match="base_year"):
        Q.horizon_comparison(spark, folder, runs=[(2025, 2030, 2031)])


def test_drivers_sum_to_the_change(spark, folder):
    emissions = {r.year: r.emissions for r in Q.baseline_forecast(spark, folder).collect()}
    rows = Q.emissions_change_drivers(spark, folder).collect()
    assert sorted(r.year for r in rows) == list(range(2026, 2031))
    for r in rows:
        assert close(r.base_emissions, emissions[2025]) and close(r.emissions, emissions[r.year])
        assert close(r.stock_effect + r.need_effect + r.mix_effect + r.efficiency_effect, r.emissions - r.base_emissions)
        assert r.need_effect == 0 and r.stock_effect > 0 and r.efficiency_effect < 0


def test_headroom(spark, folder):
    rows = Q.adoption_headroom(spark, folder).collect()
    assert len(rows) == 15 and {r.workbook_id for r in rows} == {GOOD}
    lifetime = {row[0]: row[1] for row in golden_sheets()["Stock_Turnover"][1:]}[HPWH]
    for r in rows:
        households = lambda year: 1500 + 30 * (year - 2025)
        assert close(r.growth_share, 30 / households(r.year))
        if r.technology == HPWH:
            assert close(r.headroom, 1 / lifetime + r.growth_share - 0.01)
        else:
            assert r.turnover_share is None and r.headroom is None


def test_mix_efficiency_lies_between_its_technologies(spark, folder):
    sheets = golden_sheets()
    efficiency = {row[0]: row[1:] for row in sheets["Demand_Tech_Efficiency"][1:]}
    rows = Q.technology_mix_efficiency(spark, folder).collect()
    assert rows
    for r in rows:
        group = [(row[4], efficiency[row[0]][r.year - 2025]) for row in sheets["Demand_Tech_Characteristics"][1:]
                 if (row[2], row[3]) == (r.service_demand, r.fuel_type)]
        assert close(r.mix_efficiency, sum(s for s, _ in group) / sum(s / e for s, e in group))
        assert min(e for _, e in group) <= r.mix_efficiency * (1 + 1e-12) and r.mix_efficiency <= max(e for _, e in group) * (1 + 1e-12)
        assert r.base_efficiency is not None


def test_release_takes_the_best_passing_revision(spark, folder):
    for _ in range(2):  # running again changes nothing
        rows = Q.publish_plan_results(spark, folder).collect()
        assert sorted({(r.plan_name, r.upload_id, r.is_current) for r in rows}) == [("A", 1, False), ("B", 3, True)]
        assert len(rows) == 12
    path = Q.Planning(spark, folder).layout("publish_plan_results").path("plans")
    held = {(r.plan_name, r.upload_id): r for r in latest_release(spark, path, "held_back").collect()}
    assert held.keys() == {("A", 2), ("C", 4)}
    assert held["A", 2].status == "check_year_headers"
    assert held["A", 2].message == "Sheet 'Stock': year columns must be numeric (e.g., 2025). Non-numeric: ...10"


def test_strict_release_stops_with_the_message(spark, folder):
    before = Q.publish_plan_results(spark, folder).collect()
    with pytest.raises(FailedCheck, match="Non-numeric: ...10"):
        Q.publish_plan_results(spark, folder, strict=True)
    path = Q.Planning(spark, folder).layout("publish_plan_results").path("plans")
    assert sorted(map(tuple, latest_release(spark, path).collect())) == sorted(map(tuple, before))
