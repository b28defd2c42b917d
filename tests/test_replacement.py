"""Replacement by the cleanest technology, against a plain simulation. All workbook content is made up for the tests."""

import math

from pathcast import queries as Q
from workbook_fixtures import HPWH, RESISTANCE, golden_sheets, sheet_cells, write_tables

GAS, OLD = "Gas Water Heater", "Made-up old heater"
FACTORS = {"Electricity": 3.5, "Natural Gas": 5.0}


def test_cleanest_technology_takes_over(spark, scratch):
    sheets = golden_sheets()
    # (service, technology, fuel): saturation; None stands for a blank technology, which matches blank ones
    listed = {("Water Heating", HPWH, "Electricity"): 0.1, ("Water Heating", RESISTANCE, "Electricity"): 0.9,
              ("Water Heating", GAS, "Natural Gas"): 0.8, ("Water Heating", None, "Natural Gas"): 0.2,
              ("Space Heating", OLD, "Propane"): 1.0}
    sheets["Demand_Tech_Characteristics"][1:] = [[t, "Residential", s, f, x] for (s, t, f), x in listed.items()]
    sheets["Demand_Tech_Efficiency"][1:] = [[HPWH, *[1, 1, 1, 4, 4, 4, 4]], [RESISTANCE, *[0.9] * 7], [GAS, *[0.5, 0.5, 2, 2, 2, 2, 2]],
                                            [GAS, *[3] * 7], [None, *[0.0001] * 7]]
    sheets["Stock_Turnover"][1:] = [[HPWH, 13], [HPWH, 8], [RESISTANCE, 0.5], [None, 4], [OLD, 2]]
    lifetime = {HPWH: 8, RESISTANCE: 1, None: 4, OLD: 2}
    folder = write_tables(f"{scratch}/landed", sheet_cells(9301, sheets))

    mix = {(row[0], row[1]): row[2] for row in sheets["Baseline_Demand_Fuel_Mix"][1:]}
    efficiency = {row[0]: row[1:] for row in reversed(sheets["Demand_Tech_Efficiency"][1:])}  # the first row of GAS is the lower one
    shares = {key: x * mix[key[0], key[2]] for key, x in listed.items()}
    expected = {}
    for year in range(2025, 2031):
        households = 1500 + 30 * (year - 2025)
        intensity = {key: FACTORS[key[2]] / efficiency[key[1]][year - 2025] for key in listed if key[2] in FACTORS}
        if year > 2025:
            kept = {key: x * (1 - 1 / lifetime.get(key[1], math.inf)) * (1 - 30 / households) for key, x in shares.items()
                    if key in intensity}
            cleanest = min(kept, key=lambda key: intensity[key])
            kept[cleanest] += sum(shares[key] for key in kept) - sum(kept.values())
            shares = shares | kept
        need = (1000 + 10 * (year - 2025)) * 10 + (500 + 20 * (year - 2025)) * 12
        for key, x in shares.items():
            expected[(*key, year)] = (x, x * need * intensity[key] if key in intensity else None)

    rows = Q.replacement_potential(spark, folder).collect()
    got = {(r.service_demand, r.technology, r.fuel_type, r.year): (r.share, r.emissions) for r in rows}
    assert len(rows) == len(expected) and got.keys() == expected.keys()
    for key, (share, emissions) in expected.items():
        assert math.isclose(got[key][0], share, rel_tol=1e-9), key
        assert got[key][1] is None if emissions is None else math.isclose(got[key][1], emissions, rel_tol=1e-9), key
    assert {round(sum(s for (service, _, _, y), (s, _) in got.items() if (service, y) == ("Water Heating", year)), 9)
            for year in range(2025, 2031)} == {1.0}
