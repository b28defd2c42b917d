"""Workbook status and the error messages planners see when a workbook fails a check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.plans.workbooks import KEY_YEAR_TABLES, REQUIRED_TABLES, WorkbookLoad

SHARES_MESSAGE = "Fuel mix shares do not sum to 1 for some service_demand-year combinations."


def run_status(load_status: DataFrame, baseline_failures: DataFrame, scenarios_run: DataFrame) -> DataFrame:
    """One status per workbook (load status, else baseline check, else ``ok``) and its scenarios run."""
    runs = scenarios_run.groupBy("workbook_id").agg(F.countDistinct("scenario_id").alias("n_scenarios"))
    joined = (load_status.join(baseline_failures.withColumnRenamed("status", "baseline_status"),
                               "workbook_id", "left")
              .join(runs, "workbook_id", "left"))
    status = F.when(F.col("status") != "ok", F.col("status")) \
        .otherwise(F.coalesce(F.col("baseline_status"), F.lit("ok")))
    return joined.select("workbook_id", status.alias("status"),
                         F.coalesce("n_scenarios", F.lit(0)).cast("long").alias("n_scenarios"))


def _joined_in_order(items: F.Column, order_values) -> F.Column:
    """Join an array of names with ', ', ordered by their position in ``order_values``."""
    order = F.array(*[F.lit(v) for v in order_values])
    keyed = F.transform(items, lambda x: F.struct(F.array_position(order, x).alias("pos"), x.alias("v")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: s["v"]), ", ")


def _headers(items: F.Column) -> F.Column:
    return F.array_join(F.transform(items, lambda x: x["h"]), ", ")


def _na(c: F.Column) -> F.Column:
    return F.coalesce(c.cast("string"), F.lit("NA"))


def validation_messages(load: WorkbookLoad, status: DataFrame) -> DataFrame:
    """The error message for each workbook whose status names a load or shares check."""
    s = load.settings
    failure = load.first_sheet_failure
    year_cols = load.year_columns.join(
        failure.select("workbook_id", "manifest_row"), ["workbook_id", "manifest_row"], "left_semi")
    # a blank header has no text; it is shown by its column, as in '...4'
    header = F.struct("col_num", F.coalesce("header", F.concat(F.lit("..."), "col_num")).alias("h"))
    listed = lambda condition: F.sort_array(F.collect_list(F.when(condition, header)))
    per_sheet = year_cols.groupBy("workbook_id").agg(
        listed(F.col("year").isNull()).alias("bad_headers"),
        listed(~F.col("year").between(s.year_min, s.year_max)).alias("oob_headers"))
    required = load.check_required_tables().groupBy("workbook_id").agg(
        _joined_in_order(F.collect_list("table_name"), REQUIRED_TABLES).alias("missing_tables"))
    coverage = load.check_year_coverage().groupBy("workbook_id", "table_name").agg(
        F.array_join(F.sort_array(F.collect_list("year")), ", ").alias("years"))
    coverage = coverage.groupBy("workbook_id").agg(
        F.array_sort(F.collect_list(F.struct(
            F.array_position(F.array(*[F.lit(t) for t in KEY_YEAR_TABLES]), F.col("table_name")).alias("pos"),
            F.format_string("%s: [%s]", F.col("table_name"), F.col("years")).alias("entry")))).alias("entries"))
    coverage = coverage.select("workbook_id", F.array_join(
        F.transform("entries", lambda e: e["entry"]), "; ").alias("missing_years"))
    joined = (status.join(failure.select("workbook_id", F.col("sheet").alias("f_sheet"), "n_cols", "yr_start_col"),
                          "workbook_id", "left")
              .join(per_sheet, "workbook_id", "left")
              .join(required, "workbook_id", "left")
              .join(coverage, "workbook_id", "left"))
    st = F.col("status")
    message = (
        F.when(st == "check_year_start", F.format_string(
            "Sheet '%s' has %s columns, but yr_start_col = %s.", F.col("f_sheet"), F.col("n_cols"),
            _na(F.col("yr_start_col"))))
        .when(st == "check_year_headers", F.concat(
            F.lit("Sheet '"), F.col("f_sheet"),
            F.lit("': year columns must be numeric (e.g., 2025). Non-numeric: "), _headers(F.col("bad_headers"))))
        .when(st == "check_year_bounds", F.concat(
            F.lit("Sheet '"), F.col("f_sheet"),
            F.lit(f"': year columns outside [{s.year_min}, {s.year_max}]: "), _headers(F.col("oob_headers"))))
        .when(st == "check_required_tables",
              F.concat(F.lit("Missing required input sheets: "), F.col("missing_tables")))
        .when(st == "check_year_coverage",
              F.concat(F.lit("Missing years detected in -> "), F.col("missing_years")))
        .when(st == "check_shares_sum", F.lit(SHARES_MESSAGE))
    )
    return joined.select("workbook_id", "status", message.alias("message")).filter(F.col("message").isNotNull())
