"""Profiles of landed cells and loaded values, for screening layouts and plausibility."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcast.functions.values import normalize_name, ratio_or_null
from pathcast.operators.relational import null_safe_join
from pathcast.plans.workbooks import WorkbookLoad
from pathcast.sources.tables import dedupe_cells


def sheet_cell_profile(load: WorkbookLoad) -> DataFrame:
    """Per workbook and sheet: text, number and blank cell counts, distinct rows and extent.

    Repeated cells are collapsed per row, so each sheet is summed from its rows.
    """
    cells = dedupe_cells(load.source)
    text, number = F.col("cell_text").isNotNull(), F.col("cell_number").isNotNull()
    rows = cells.groupBy("workbook_id", "sheet", "row_num").agg(
        F.count_if(text).alias("n_text"), F.count_if(number).alias("n_number"), F.count_if(~text & ~number).alias("n_blank"),
        F.max("col_num").alias("max_col"))
    return rows.groupBy("workbook_id", "sheet").agg(
        *(F.sum(name).alias(name) for name in ("n_text", "n_number", "n_blank")), F.count("*").alias("n_rows"),
        F.max("row_num").alias("max_row"), F.max("max_col").alias("max_col"))


def sheet_totals(load: WorkbookLoad) -> DataFrame:
    """Distinct cell positions per ``(workbook_id, sheet)``."""
    return load.source.select("workbook_id", "sheet", "row_num", "col_num").distinct().groupBy("workbook_id", "sheet").agg(
        F.count("*").alias("n_cells"))


def header_inventory(load: WorkbookLoad) -> DataFrame:
    """Which header texts appear at which column of which table, across workbooks."""
    headers = load.header_cells.filter(F.col("header").isNotNull())
    return headers.groupBy(normalize_name(F.col("sheet")).alias("table_name"), "col_num", "header").agg(
        F.countDistinct("workbook_id").alias("n_workbooks"))


def approx_value_quantiles(long_values: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of annual values per table and year (mergeable sketches, exact counts)."""
    valid = long_values.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    return valid.groupBy("table_name", "year").agg(F.count("*").alias("n"), q.alias("__q")).select(
        "table_name", "year", "n", F.col("__q")[0].alias("p10"), F.col("__q")[1].alias("p50"),
        F.col("__q")[2].alias("p90"))


def series_year_over_year_change(stock_all_years: DataFrame) -> DataFrame:
    """Change of every stock series against its previous year; series with repeated years are left out."""
    series_key = ["workbook_id", "stock_name", "climate_zone"]
    repeated = (stock_all_years.groupBy(*series_key, "year").count().filter("count > 1")
                .select(*series_key).distinct())
    clean = null_safe_join(stock_all_years, repeated, ["stock_name", "climate_zone"], "left_anti",
                           exact=["workbook_id"])
    order = Window.partitionBy(*series_key).orderBy("year")
    with_prev = clean.select(
        *series_key, "year", F.col("stock_value").alias("value"),
        F.lag("year").over(order).alias("prev_year"), F.lag("stock_value").over(order).alias("prev_value"))
    return with_prev.filter(F.col("prev_year").isNotNull()).select(
        *series_key, "year", "prev_year", "value", "prev_value",
        (F.col("value") - F.col("prev_value")).alias("change"),
        ratio_or_null(F.col("value"), F.col("prev_value")).alias("ratio"))
