"""The monthly history of the statewide forecast. All workbooks and uploads are made up for the tests."""

import math
from datetime import date, datetime

from pathcast import queries as Q
from workbook_fixtures import copy_sheets, golden_sheets, sheet_cells, write_tables

FIRST, SECOND, FAILING = 9201, 9202, 9203

# (upload, workbook, plan, revision, received); the third revision of A never passes, and its first one arrives last.
UPLOADS = [(1, FIRST, "A", 2, (1, 31, 23)), (2, SECOND, "A", 4, (3, 1, 0)), (3, FAILING, "A", 3, (2, 5, 0)), (4, SECOND, "A", 1, (5, 9, 0)),
           (5, FIRST, "B", 1, (3, 20, 0)), (6, FAILING, "C", 1, (1, 2, 0)), (6, FAILING, "C", 1, (1, 2, 0))]


def test_months_know_only_what_had_arrived(spark, tmp_path):
    larger, failing = copy_sheets(golden_sheets()), copy_sheets(golden_sheets())
    larger["Stock"][1][2:] = [2 * value for value in larger["Stock"][1][2:]]
    failing["Stock"][0][-1] = "made-up note"
    cells = [*sheet_cells(FIRST, golden_sheets()), *sheet_cells(SECOND, larger), *sheet_cells(FAILING, failing)]
    uploads = [(upload, workbook, "made-up utility", plan, revision, f"/landing/{upload}.xlsx", datetime(2026, 1, 1),
                datetime(2026, *received), None, None) for upload, workbook, plan, revision, received in UPLOADS]
    folder = write_tables(str(tmp_path), cells, uploads=uploads)

    emissions = {(r.workbook_id, r.year): r.emissions for r in Q.baseline_forecast(spark, folder).collect()}
    released = {1: {"A": FIRST}, 2: {"A": FIRST}, 3: {"A": SECOND, "B": FIRST}, 5: {"A": SECOND, "B": FIRST}}
    rows = {(r.month, r.year): r for r in Q.statewide_forecast_history(spark, folder).collect()}
    assert rows.keys() == {(date(2026, month, 1), year) for month in released for year in range(2025, 2031)}
    for (month, year), r in rows.items():
        plans = released[month.month]
        assert r.n_plans == len(plans)
        assert math.isclose(r.emissions, sum(emissions[workbook, year] for workbook in plans.values()))
        moved = emissions[SECOND, year] - emissions[FIRST, year] if month.month == 3 else 0
        assert math.isclose(r.revision_change, moved, abs_tol=1e-6)
