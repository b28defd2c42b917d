"""Small planning workbooks built as cell rows, for tests.

All names and values are made up for the tests. ``golden_workbook`` is a
hand-checkable model run: its expected results are worked out in the tests.
"""

from __future__ import annotations

import copy
import os

import pandas as pd

YEARS = list(range(2025, 2032))

HPWH = "Heat Pump Water Heater (50 gal)"
RESISTANCE = "Resistance Water Heater"


def k(year: int) -> int:
    return year - 2025


def golden_sheets() -> dict[str, list[list]]:
    """Sheets as lists of rows; row 0 is the header. ``None`` leaves a cell missing."""
    years = [str(y) for y in YEARS]
    return {
        "Input_Params": [
            ["SheetName", "YrStartCol", "ValueName"],
            ["Stock", 3, "stock_count_or_floor_area"],
            ["Demand_Scaling", 5, "service_demand_scaler"],
            ["Baseline_Demand_Fuel_Mix", 3, "share_of_service_demand"],
            ["Baseline_Efficiency", 3, "baseline_efficiency_value"],
            ["Demand_Tech_Efficiency", 2, "efficiency_metric_value"],
            ["Demand_Tech_Unit_Cost", 4, "unit_cost_real_2024USD"],
            ["Demand_Tech_Characteristics", None, None],
            ["Stock_Turnover", None, None],
        ],
        "Stock": [
            ["Stock", "Climate Zone", *years],
            ["Residential Households", "CZ1", *[1000 + 10 * k(y) for y in YEARS]],
            ["Residential Households", "CZ2", *[500 + 20 * k(y) for y in YEARS]],
            ["Commercial Floor Area", "CZ1", *[90000 for _ in YEARS]],
        ],
        "Demand_Scaling": [
            ["Demand", "Service Demand", "Climate Zone", "Stock", *years],
            ["Residential Water Heating", "Water Heating", "CZ1", "Residential Households", *[10] * 7],
            ["Residential Water Heating", "Water Heating", "CZ2", "Residential Households", *[12] * 7],
            ["Residential Space Heating", "Space Heating", "CZ1", "Residential Households", *[20] * 7],
            ["Residential Space Heating", "Space Heating", "CZ2", "Residential Households", *[40] * 7],
            ["Residential Lighting", "Lighting", "CZ1", "Residential Households", *[900] * 7],
            ["Commercial Water Heating", "Water Heating", "CZ1", "Commercial Floor Area", *[0.01] * 7],
        ],
        "Baseline_Demand_Fuel_Mix": [
            ["Service Demand", "Fuel Type", *years],
            ["Water Heating", "Electricity", *[0.4] * 7],
            ["Water Heating", "Natural Gas", *[0.6] * 7],
            ["Space Heating", "Electricity", *[0.25] * 7],
            ["Space Heating", "Natural Gas", *[0.7] * 7],
            ["Space Heating", "Propane", *[0.05] * 7],
            ["Lighting", "Electricity", *[1.0] * 7],
        ],
        "Baseline_Efficiency": [
            ["Service Demand", "Fuel Type", *years],
            ["Water Heating", "Electricity", *[1.0] * 7],
            ["Water Heating", "Natural Gas", *[0.6] * 7],
            ["Space Heating", "Electricity", *[2.5] * 7],
            ["Space Heating", "Natural Gas", *[0.8] * 7],
            ["Space Heating", "Propane", *[0.8] * 7],
            ["Lighting", "Electricity", *[1.0] * 7],
        ],
        "Demand_Tech_Efficiency": [
            ["Demand Technology", *years],
            [HPWH, *[3.2] * 7],
            [RESISTANCE, *[0.9] * 7],
        ],
        "Demand_Tech_Unit_Cost": [
            ["Demand Technology", "Sector", "Unit", *years],
            [HPWH, "Residential", "unit", *[2000] * 7],
            [RESISTANCE, "Residential", "unit", *[700] * 7],
        ],
        "Demand_Tech_Characteristics": [
            ["Demand Technology", "Sector", "Service Demand", "Fuel Type", "Starting Saturation_percent"],
            [HPWH, "Residential", "Water Heating", "Electricity", 0.1],
            [RESISTANCE, "Residential", "Water Heating", "Electricity", 0.9],
        ],
        "Stock_Turnover": [
            ["Demand Technology", "Lifetime"],
            [HPWH, 13],
            [RESISTANCE, 12],
        ],
    }


def copy_sheets(sheets):
    return copy.deepcopy(sheets)


def sheet_cells(workbook_id: int, sheets: dict[str, list[list]]) -> list[tuple]:
    """Cell rows ``(workbook_id, sheet, row_num, col_num, cell_text, cell_number)``."""
    out = []
    for name, rows in sheets.items():
        for r, row in enumerate(rows, start=1):
            for c, value in enumerate(row, start=1):
                if value is None:
                    continue
                if isinstance(value, str):
                    out.append((workbook_id, name, r, c, value, None))
                else:
                    out.append((workbook_id, name, r, c, None, float(value)))
    return out


UPLOAD_TYPES = {"upload_id": "int64", "workbook_id": "int64", "utility_code": "string", "plan_name": "string",
                "revision": "int32", "file_path": "string", "submitted_at": "datetime64[us]",
                "received_at": "datetime64[us]", "file_bytes": "Int64", "uploader_note": "string"}


def write_tables(folder: str, cells: list[tuple], scenarios: list[tuple] | None = None,
                 uploads: list[tuple] | None = None, factors: list[tuple] | None = None) -> str:
    """Write the four landed tables as Parquet into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    pd.DataFrame(cells, columns=["workbook_id", "sheet", "row_num", "col_num", "cell_text", "cell_number"]).astype(
        {"workbook_id": "int64", "sheet": "string", "row_num": "int32", "col_num": "int32", "cell_text": "string",
         "cell_number": "float64"}
    ).to_parquet(os.path.join(folder, "sheet_cells.parquet"))
    scenarios = scenarios or []
    pd.DataFrame(scenarios, columns=["scenario_id", "workbook_id", "scenario_name", "technology",
                                     "annual_increase"]).astype(
        {"scenario_id": "int64", "workbook_id": "int64", "scenario_name": "string", "technology": "string",
         "annual_increase": "float64"}
    ).to_parquet(os.path.join(folder, "adoption_scenarios.parquet"))
    uploads = uploads or []
    pd.DataFrame(uploads, columns=["upload_id", "workbook_id", "utility_code", "plan_name", "revision",
                                   "file_path", "submitted_at", "received_at", "file_bytes",
                                   "uploader_note"]).astype(
        UPLOAD_TYPES).to_parquet(os.path.join(folder, "workbook_uploads.parquet"))
    factors = factors if factors is not None else [("Electricity", 3.5, "pts", None), ("Natural Gas", 5.0, "pts", None)]
    pd.DataFrame(factors, columns=["fuel_type", "emissions_factor", "factor_unit", "note"]).astype(
        {"fuel_type": "string", "emissions_factor": "float64", "factor_unit": "string", "note": "string"}
    ).to_parquet(os.path.join(folder, "emission_factors.parquet"))
    return folder
