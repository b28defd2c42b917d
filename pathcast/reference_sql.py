"""DuckDB SQL stating what some queries return, over the landed tables registered as views.

The tests run each statement and the matching query on the same tables and
compare the rows. The SQL is written independently of the Spark plans (plain
joins, correlated subqueries, no shared helpers), so agreement is evidence.
"""

# Shared pieces: distinct cell positions, cell text as read (numbers in
# shortest decimal form) and the white-space class that sheet names collapse.
_CELLS = """
WITH d AS (
  SELECT workbook_id, sheet, row_num, col_num,
         any_value(cell_text) AS cell_text, any_value(cell_number) AS cell_number
  FROM sheet_cells GROUP BY ALL
),
t AS (
  SELECT *, coalesce(cell_text,
           CASE WHEN cell_number = trunc(cell_number) AND abs(cell_number) < 1e15
                THEN CAST(CAST(cell_number AS BIGINT) AS VARCHAR)
                ELSE CAST(cell_number AS VARCHAR) END) AS txt
  FROM d
)"""

_SPACE_RUN = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]+"
_TRIM = r"^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

DEDUPE_CELLS_SQL = """
SELECT workbook_id, sheet, row_num, col_num,
       any_value(cell_text) AS cell_text, any_value(cell_number) AS cell_number
FROM sheet_cells GROUP BY ALL
"""

SHEET_CELL_PROFILE_SQL = _CELLS + """
SELECT workbook_id, sheet,
       count(cell_text) AS n_text, count(cell_number) AS n_number,
       count(*) FILTER (WHERE cell_text IS NULL AND cell_number IS NULL) AS n_blank,
       count(DISTINCT row_num) AS n_rows, CAST(max(row_num) AS INTEGER) AS max_row,
       CAST(max(col_num) AS INTEGER) AS max_col
FROM d GROUP BY ALL
"""

HEADER_INVENTORY_SQL = _CELLS + f"""
SELECT regexp_replace(sheet, '{_SPACE_RUN}', '_', 'g') AS table_name, col_num, txt AS header,
       count(DISTINCT workbook_id) AS n_workbooks
FROM t WHERE row_num = 1 AND txt IS NOT NULL
GROUP BY ALL
"""

MANIFEST_SCAN_SQL = _CELLS + f""",
ip AS (SELECT * FROM t WHERE sheet = 'Input_Params'),
pos AS (
  SELECT workbook_id,
         min(col_num) FILTER (WHERE txt = 'SheetName') AS c_name,
         min(col_num) FILTER (WHERE txt = 'YrStartCol') AS c_start,
         min(col_num) FILTER (WHERE txt = 'ValueName') AS c_value
  FROM ip WHERE row_num = 1 GROUP BY 1
),
body AS (SELECT DISTINCT workbook_id, row_num FROM ip WHERE row_num > 1),
parsed AS (
  SELECT b.workbook_id, b.row_num, n.txt AS sheet_name, v.txt AS value_name,
         coalesce(s.cell_number,
           CASE WHEN regexp_full_match(regexp_replace(s.cell_text, '{_TRIM}', '', 'g'), '{_DECIMAL}')
                THEN TRY_CAST(regexp_replace(s.cell_text, '{_TRIM}', '', 'g') AS DOUBLE) END) AS start_value
  FROM body b LEFT JOIN pos p USING (workbook_id)
  LEFT JOIN ip n ON n.workbook_id = b.workbook_id AND n.row_num = b.row_num AND n.col_num = p.c_name
  LEFT JOIN ip s ON s.workbook_id = b.workbook_id AND s.row_num = b.row_num AND s.col_num = p.c_start
  LEFT JOIN ip v ON v.workbook_id = b.workbook_id AND v.row_num = b.row_num AND v.col_num = p.c_value
)
SELECT workbook_id, row_num, sheet_name,
       CASE WHEN start_value > -2147483649 AND start_value < 2147483648
            THEN CAST(trunc(start_value) AS INTEGER) END AS yr_start_col,
       value_name
FROM parsed
"""

ADOPTION_RAMP_SQL = """
SELECT scenario_id, workbook_id, technology, CAST(y AS INTEGER) AS year, annual_increase,
       annual_increase * (y - 2025) AS saturation_increase
FROM adoption_scenarios, range(2025, 2031) AS r(y)
"""

_UPLOADS = """
WITH u AS (SELECT DISTINCT ON (upload_id) * FROM workbook_uploads ORDER BY upload_id),
arrivals AS (
  SELECT u.*,
    NOT EXISTS (
      SELECT 1 FROM u e
      WHERE e.utility_code = u.utility_code AND e.plan_name = u.plan_name
        AND (e.received_at < u.received_at OR (e.received_at = u.received_at AND e.upload_id < u.upload_id))
        AND (e.revision > u.revision OR (e.revision = u.revision AND (e.received_at > u.received_at
             OR (e.received_at = u.received_at AND e.upload_id > u.upload_id))))
    ) AS became_current
  FROM u
)"""

CURRENT_REVISION_UPSERT_SQL = """
WITH u AS (SELECT DISTINCT ON (upload_id) * FROM workbook_uploads ORDER BY upload_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY utility_code, plan_name
                               ORDER BY revision DESC, received_at DESC, upload_id DESC) AS pos
  FROM u
)
SELECT utility_code, plan_name, upload_id, workbook_id, revision, received_at FROM ranked WHERE pos = 1
"""

PLAN_REVISION_HISTORY_SQL = _UPLOADS + """
SELECT utility_code, plan_name, upload_id, workbook_id, revision, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY utility_code, plan_name ORDER BY received_at, upload_id) AS valid_to
FROM arrivals WHERE became_current
"""

OUT_OF_ORDER_UPLOADS_SQL = _UPLOADS + """
SELECT a.upload_id, a.utility_code, a.plan_name, a.revision, a.received_at,
  (SELECT e.upload_id FROM u e
   WHERE e.utility_code = a.utility_code AND e.plan_name = a.plan_name
     AND (e.received_at < a.received_at OR (e.received_at = a.received_at AND e.upload_id < a.upload_id))
   ORDER BY e.revision DESC, e.received_at DESC, e.upload_id DESC LIMIT 1) AS current_upload_id,
  (SELECT e.revision FROM u e
   WHERE e.utility_code = a.utility_code AND e.plan_name = a.plan_name
     AND (e.received_at < a.received_at OR (e.received_at = a.received_at AND e.upload_id < a.upload_id))
   ORDER BY e.revision DESC, e.received_at DESC, e.upload_id DESC LIMIT 1) AS current_revision
FROM arrivals a WHERE NOT became_current
"""

UNDECODED_UPLOADS_SQL = CURRENT_REVISION_UPSERT_SQL.replace(
    "SELECT utility_code, plan_name, upload_id, workbook_id, revision, received_at FROM ranked WHERE pos = 1",
    """SELECT upload_id, workbook_id, utility_code, plan_name, revision, received_at, pos = 1 AS is_current
FROM ranked WHERE workbook_id NOT IN (SELECT DISTINCT workbook_id FROM sheet_cells)""")

QUERIES = {
    "dedupe_cells": DEDUPE_CELLS_SQL,
    "sheet_cell_profile": SHEET_CELL_PROFILE_SQL,
    "header_inventory": HEADER_INVENTORY_SQL,
    "manifest_scan": MANIFEST_SCAN_SQL,
    "adoption_ramp": ADOPTION_RAMP_SQL,
    "current_revision_upsert": CURRENT_REVISION_UPSERT_SQL,
    "plan_revision_history": PLAN_REVISION_HISTORY_SQL,
    "out_of_order_uploads": OUT_OF_ORDER_UPLOADS_SQL,
    "undecoded_uploads": UNDECODED_UPLOADS_SQL,
}


def _number_or_decimal(text: str, number: str) -> str:
    trimmed = f"regexp_replace({text}, '{_TRIM}', '', 'g')"
    return (f"coalesce({number}, CASE WHEN regexp_full_match({trimmed}, '{_DECIMAL}') "
            f"THEN TRY_CAST({trimmed} AS DOUBLE) END)")


def _truncated(value: str) -> str:
    return f"CASE WHEN {value} > -2147483649 AND {value} < 2147483648 THEN CAST(trunc({value}) AS INTEGER) END"


# The load pipeline: manifest entries, their sheet checks, required tables,
# horizon coverage and one status per workbook.
_MANIFEST_CTES = MANIFEST_SCAN_SQL.rsplit("SELECT workbook_id, row_num, sheet_name,", 1)[0].rstrip() + ","
_LOAD = (
    _MANIFEST_CTES
    + f"""
manifest AS (
  SELECT workbook_id, row_num, sheet_name, {_truncated('start_value')} AS yr_start_col, value_name FROM parsed
),
ext AS (
  SELECT workbook_id, sheet, max(col_num) AS n_cols,
         count(DISTINCT row_num) FILTER (WHERE row_num > 1) AS n_data_rows
  FROM d GROUP BY ALL
),
ipw AS (SELECT DISTINCT workbook_id FROM d WHERE sheet = 'Input_Params'),
annual AS (
  SELECT workbook_id, row_num AS mrow, sheet_name AS sheet,
         regexp_replace(sheet_name, '{_SPACE_RUN}', '_', 'g') AS table_name, yr_start_col, value_name
  FROM manifest
  WHERE NOT coalesce(sheet_name IN ('Demand_Tech_Characteristics', 'Stock_Turnover'), false)
),
entries AS (
  SELECT a.*, coalesce(e.n_cols, 0) AS n_cols, coalesce(e.n_data_rows, 0) AS n_data_rows
  FROM annual a LEFT JOIN ext e ON e.workbook_id = a.workbook_id AND e.sheet = a.sheet
),
spans AS (
  SELECT workbook_id, mrow, sheet, unnest(generate_series(greatest(yr_start_col, 1), n_cols)) AS col_num
  FROM entries WHERE yr_start_col IS NOT NULL AND n_cols >= yr_start_col AND n_cols >= greatest(yr_start_col, 1)
),
ycols AS (
  SELECT s.workbook_id, s.mrow, s.sheet, s.col_num, h.txt AS header,
         {_truncated(_number_or_decimal('h.cell_text', 'h.cell_number'))} AS year
  FROM spans s LEFT JOIN t h
    ON h.workbook_id = s.workbook_id AND h.sheet = s.sheet AND h.row_num = 1 AND h.col_num = s.col_num
),
checked AS (
  SELECT en.*,
    (en.yr_start_col IS NULL OR en.n_cols < en.yr_start_col) AS start_fail,
    (SELECT count(*) FROM ycols y WHERE y.workbook_id = en.workbook_id AND y.mrow = en.mrow
       AND y.year IS NULL) AS n_bad,
    (SELECT count(*) FROM ycols y WHERE y.workbook_id = en.workbook_id AND y.mrow = en.mrow
       AND (y.year < 1900 OR y.year > 2100)) AS n_oob,
    (SELECT count(*) FROM d c WHERE c.workbook_id = en.workbook_id AND c.sheet = en.sheet AND c.row_num > 1
       AND c.col_num >= en.yr_start_col AND c.cell_text IS NOT NULL) AS n_mixed
  FROM entries en
),
st AS (
  SELECT *, CASE WHEN start_fail THEN 'check_year_start' WHEN n_bad > 0 THEN 'check_year_headers'
                 WHEN n_oob > 0 THEN 'check_year_bounds' WHEN n_mixed > 0 THEN 'mixed_year_values' END AS status
  FROM checked
),
first_fail AS (
  SELECT workbook_id, arg_min(status, mrow) AS status, arg_min(sheet, mrow) AS sheet
  FROM st WHERE status IS NOT NULL GROUP BY 1
),
present AS (
  SELECT workbook_id, table_name FROM annual
  UNION ALL SELECT workbook_id, 'Demand_Tech_Characteristics' FROM ipw
  UNION ALL SELECT workbook_id, 'Stock_Turnover' FROM ipw
),
req_missing AS (
  SELECT w.workbook_id, r.table_name
  FROM ipw w, (VALUES ('Demand_Tech_Characteristics'), ('Baseline_Demand_Fuel_Mix'), ('Demand_Tech_Unit_Cost'),
                      ('Demand_Tech_Efficiency'), ('Baseline_Efficiency'), ('Stock'), ('Demand_Scaling'),
                      ('Stock_Turnover')) r(table_name)
  WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.workbook_id = w.workbook_id AND p.table_name = r.table_name)
),
eligible AS (
  SELECT workbook_id FROM ipw
  WHERE workbook_id NOT IN (SELECT workbook_id FROM first_fail)
    AND workbook_id NOT IN (SELECT workbook_id FROM req_missing)
),
present_years AS (
  SELECT DISTINCT s.workbook_id, s.table_name, y.year
  FROM st s JOIN ycols y ON y.workbook_id = s.workbook_id AND y.mrow = s.mrow
  WHERE s.status IS NULL AND s.n_data_rows > 0
),
cov_missing AS (
  SELECT e.workbook_id, k.table_name, CAST(r.year AS INTEGER) AS year
  FROM eligible e, (VALUES ('Baseline_Demand_Fuel_Mix'), ('Demand_Tech_Unit_Cost'), ('Demand_Tech_Efficiency'),
                           ('Baseline_Efficiency'), ('Stock'), ('Demand_Scaling')) k(table_name),
       range(2025, 2031) r(year)
  WHERE NOT EXISTS (SELECT 1 FROM present_years p WHERE p.workbook_id = e.workbook_id
                    AND p.table_name = k.table_name AND p.year = r.year)
),
status AS (
  SELECT w.workbook_id,
    CASE WHEN w.workbook_id NOT IN (SELECT workbook_id FROM ipw) THEN 'no_manifest'
         WHEN f.status IS NOT NULL THEN f.status
         WHEN w.workbook_id IN (SELECT workbook_id FROM req_missing) THEN 'check_required_tables'
         WHEN w.workbook_id IN (SELECT workbook_id FROM cov_missing) THEN 'check_year_coverage'
         ELSE 'ok' END AS status,
    f.sheet AS sheet
  FROM (SELECT DISTINCT workbook_id FROM d) w LEFT JOIN first_fail f USING (workbook_id)
),
long AS (
  SELECT s.workbook_id, s.table_name, s.sheet, s.mrow, s.yr_start_col, r.row_num, y.year,
         v.cell_number AS value, s.value_name
  FROM st s
  JOIN (SELECT DISTINCT workbook_id, sheet, row_num FROM d WHERE row_num > 1) r
    ON r.workbook_id = s.workbook_id AND r.sheet = s.sheet
  JOIN ycols y ON y.workbook_id = s.workbook_id AND y.mrow = s.mrow
  LEFT JOIN d v ON v.workbook_id = s.workbook_id AND v.sheet = s.sheet AND v.row_num = r.row_num
                AND v.col_num = y.col_num
  WHERE s.status IS NULL
),
loaded AS (SELECT workbook_id FROM status WHERE status = 'ok')""")


def _identifier(alias: str, header: str) -> str:
    """Text of the leftmost column headed ``header`` left of the year columns, in the same row."""
    return f"""(SELECT c.txt FROM t c WHERE c.workbook_id = {alias}.workbook_id AND c.sheet = {alias}.sheet
      AND c.row_num = {alias}.row_num AND c.col_num = (
        SELECT min(h.col_num) FROM t h WHERE h.workbook_id = {alias}.workbook_id AND h.sheet = {alias}.sheet
          AND h.row_num = 1 AND h.txt = '{header}' AND h.col_num < {alias}.yr_start_col))"""


def _series(table: str, identifiers: dict, value: str, horizon: bool = True) -> str:
    ids = ", ".join(f"{_identifier('l', h)} AS {out}" for out, h in identifiers.items())
    where = " AND l.year BETWEEN 2025 AND 2030" if horizon else ""
    return (f"SELECT l.workbook_id, l.row_num, {ids}, l.year, l.value AS {value} FROM long l "
            f"WHERE l.table_name = '{table}' AND l.workbook_id IN (SELECT workbook_id FROM loaded){where}")


LOAD_VALIDATION_REPORT_SQL = _LOAD + """
SELECT workbook_id, status,
       CASE WHEN status IN ('check_year_start', 'check_year_headers', 'check_year_bounds', 'mixed_year_values')
            THEN sheet END AS sheet
FROM status
"""

UNPIVOT_YEARS_SQL = _LOAD + """
SELECT workbook_id, table_name, sheet, row_num, year, value, value_name FROM long
"""

STOCK_SERIES_SQL = _LOAD + "\n" + _series(
    "Stock", {"stock_name": "Stock", "climate_zone": "Climate Zone"}, "stock_value")

ANNUAL_EMISSIONS_SQL = _LOAD + f""",
stock AS ({_series("Stock", {"stock_name": "Stock", "climate_zone": "Climate Zone"}, "stock_value")}),
scaling AS ({_series("Demand_Scaling", {"demand": "Demand", "service_demand": "Service Demand",
                                       "climate_zone": "Climate Zone", "stock_name": "Stock"}, "scale")}),
mix AS ({_series("Baseline_Demand_Fuel_Mix", {"service_demand": "Service Demand", "fuel_type": "Fuel Type"},
                 "share")}),
eff AS ({_series("Baseline_Efficiency", {"service_demand": "Service Demand", "fuel_type": "Fuel Type"},
                 "base_efficiency")}),
need AS (
  SELECT s.workbook_id, s.climate_zone, s.year, c.demand, c.service_demand, s.stock_value * c.scale AS need
  FROM stock s JOIN scaling c
    ON c.workbook_id = s.workbook_id AND c.year = s.year AND c.climate_zone IS NOT DISTINCT FROM s.climate_zone
  WHERE s.stock_name = 'Residential Households' AND c.stock_name = 'Residential Households'
),
alloc AS (
  SELECT n.*, m.fuel_type, n.need * m.share AS by_fuel
  FROM need n JOIN mix m ON m.workbook_id = n.workbook_id AND m.year = n.year
    AND m.service_demand IS NOT DISTINCT FROM n.service_demand
  WHERE n.demand IS NOT NULL AND n.demand <> 'Residential Lighting'
),
fuel AS (
  SELECT a.workbook_id, a.climate_zone, a.year, a.service_demand, a.fuel_type,
         CASE WHEN a.by_fuel IS NULL OR e.base_efficiency IS NULL THEN NULL
              WHEN e.base_efficiency = 0 THEN a.by_fuel * CAST('inf' AS DOUBLE)
              ELSE a.by_fuel / e.base_efficiency END AS fuel_input
  FROM alloc a JOIN eff e ON e.workbook_id = a.workbook_id AND e.year = a.year
    AND e.service_demand IS NOT DISTINCT FROM a.service_demand AND e.fuel_type IS NOT DISTINCT FROM a.fuel_type
),
consumption AS (
  SELECT workbook_id, climate_zone, year, service_demand, fuel_type,
         coalesce(sum(fuel_input) FILTER (WHERE NOT isnan(fuel_input)), 0.0) AS consumption_mmbtu
  FROM fuel GROUP BY ALL
)
SELECT c.workbook_id, c.year,
       coalesce(sum(c.consumption_mmbtu * f.emissions_factor)
                FILTER (WHERE NOT isnan(c.consumption_mmbtu * f.emissions_factor)), 0.0) AS emissions
FROM consumption c LEFT JOIN emission_factors f ON f.fuel_type = c.fuel_type
GROUP BY ALL
"""

QUERIES.update({
    "load_validation_report": LOAD_VALIDATION_REPORT_SQL,
    "unpivot_years": UNPIVOT_YEARS_SQL,
    "stock_series": STOCK_SERIES_SQL,
    "annual_emissions": ANNUAL_EMISSIONS_SQL,
})

CHECK_YEAR_START_SQL = _LOAD + """
SELECT workbook_id, sheet, CAST(n_cols AS INTEGER) AS n_cols, yr_start_col FROM st WHERE start_fail
"""

CHECK_YEAR_HEADERS_SQL = _LOAD + """
SELECT DISTINCT workbook_id, sheet, CAST(col_num AS INTEGER) AS col_num, header FROM ycols WHERE year IS NULL
"""

CHECK_YEAR_BOUNDS_SQL = _LOAD + """
SELECT DISTINCT y.workbook_id, y.sheet, CAST(y.col_num AS INTEGER) AS col_num, y.header, y.year
FROM ycols y JOIN st s ON s.workbook_id = y.workbook_id AND s.mrow = y.mrow
WHERE NOT s.start_fail AND s.n_bad = 0 AND (y.year < 1900 OR y.year > 2100)
"""

MIXED_YEAR_CELLS_SQL = _LOAD + """
SELECT DISTINCT c.workbook_id, c.sheet, c.row_num, c.col_num, c.cell_text
FROM st s JOIN d c ON c.workbook_id = s.workbook_id AND c.sheet = s.sheet
WHERE NOT s.start_fail AND c.row_num > 1 AND c.col_num >= s.yr_start_col AND c.cell_text IS NOT NULL
"""

CHECK_REQUIRED_TABLES_SQL = _LOAD + """
SELECT workbook_id, table_name FROM req_missing
"""

CHECK_YEAR_COVERAGE_SQL = _LOAD + """
SELECT workbook_id, table_name, year FROM cov_missing
"""

PROFILE_YEAR_SPAN_SQL = _LOAD + """
SELECT workbook_id, table_name, min(year) AS min_year, max(year) AS max_year
FROM long
WHERE workbook_id IN (SELECT workbook_id FROM status WHERE status IN ('ok', 'check_year_coverage'))
GROUP BY ALL
"""

QUERIES.update({
    "check_year_start": CHECK_YEAR_START_SQL,
    "check_year_headers": CHECK_YEAR_HEADERS_SQL,
    "check_year_bounds": CHECK_YEAR_BOUNDS_SQL,
    "mixed_year_cells": MIXED_YEAR_CELLS_SQL,
    "check_required_tables": CHECK_REQUIRED_TABLES_SQL,
    "check_year_coverage": CHECK_YEAR_COVERAGE_SQL,
    "profile_year_span": PROFILE_YEAR_SPAN_SQL,
})


def _static_cell(alias: str, header: str, field: str = "txt") -> str:
    """A static sheet's cell in the leftmost column headed ``header``, in the same row."""
    return f"""(SELECT c.{field} FROM t c WHERE c.workbook_id = {alias}.workbook_id AND c.sheet = {alias}.sheet
      AND c.row_num = {alias}.row_num AND c.col_num = (
        SELECT min(h.col_num) FROM t h WHERE h.workbook_id = {alias}.workbook_id AND h.sheet = {alias}.sheet
          AND h.row_num = 1 AND h.txt = '{header}'))"""


_SCENARIO = ANNUAL_EMISSIONS_SQL.split("\nSELECT c.workbook_id, c.year,")[0] + f""",
chars AS (
  SELECT r.workbook_id, r.row_num,
         {_static_cell('r', 'Demand Technology')} AS technology,
         {_static_cell('r', 'Sector')} AS sector,
         {_static_cell('r', 'Service Demand')} AS service_demand,
         {_static_cell('r', 'Fuel Type')} AS fuel_type,
         {_static_cell('r', 'Starting Saturation_percent', 'cell_number')} AS starting_saturation
  FROM (SELECT DISTINCT workbook_id, sheet, row_num FROM d
        WHERE sheet = 'Demand_Tech_Characteristics' AND row_num > 1) r
  WHERE r.workbook_id IN (SELECT workbook_id FROM loaded)
),
tech_eff AS ({_series("Demand_Tech_Efficiency", {"technology": "Demand Technology"}, "tech_efficiency",
                      horizon=False)}),
start AS (
  SELECT c.workbook_id, c.technology, c.sector, c.service_demand, c.fuel_type, c.starting_saturation, m.share,
         m.share * c.starting_saturation AS starting_share
  FROM chars c JOIN mix m ON m.workbook_id = c.workbook_id AND m.year = 2025
    AND m.service_demand IS NOT DISTINCT FROM c.service_demand AND m.fuel_type IS NOT DISTINCT FROM c.fuel_type
),
ramp AS (
  SELECT scenario_id, workbook_id, technology, CAST(y AS INTEGER) AS year, annual_increase * (y - 2025) AS inc
  FROM adoption_scenarios, range(2025, 2031) r(y)
),
forecast AS (
  SELECT r.scenario_id, r.workbook_id, r.technology, r.year, s.sector, s.service_demand, s.fuel_type,
         r.inc + s.starting_share AS saturation
  FROM ramp r LEFT JOIN start s ON s.workbook_id = r.workbook_id AND s.technology = r.technology
  WHERE r.workbook_id IN (SELECT workbook_id FROM loaded)
),
energy AS (
  SELECT f.*, n.climate_zone, f.saturation * n.need AS tech_need, e.tech_efficiency
  FROM forecast f
  LEFT JOIN need n ON n.workbook_id = f.workbook_id AND n.year = f.year
    AND n.service_demand IS NOT DISTINCT FROM f.service_demand
  LEFT JOIN tech_eff e ON e.workbook_id = f.workbook_id AND e.technology = f.technology AND e.year = f.year
),
inputs AS (
  SELECT *, CASE WHEN tech_need IS NULL OR tech_efficiency IS NULL THEN NULL
                 WHEN tech_efficiency = 0 THEN tech_need * CAST('inf' AS DOUBLE)
                 ELSE tech_need / tech_efficiency END AS tech_input
  FROM energy
)"""

STARTING_MARKET_SHARE_SQL = _SCENARIO + """
SELECT workbook_id, technology, sector, service_demand, fuel_type, starting_saturation, share, starting_share
FROM start
"""

SATURATION_FORECAST_SQL = _SCENARIO + """
SELECT scenario_id, workbook_id, technology, year, sector, service_demand, fuel_type, saturation FROM forecast
"""

SCENARIO_CONSUMPTION_SQL = _SCENARIO + """
SELECT scenario_id, workbook_id, climate_zone, year, service_demand, fuel_type,
       coalesce(sum(tech_input) FILTER (WHERE NOT isnan(tech_input)), 0.0) AS consumption_mmbtu
FROM inputs GROUP BY ALL
"""

QUERIES.update({
    "starting_market_share": STARTING_MARKET_SHARE_SQL,
    "saturation_forecast": SATURATION_FORECAST_SQL,
    "scenario_consumption": SCENARIO_CONSUMPTION_SQL,
})
