"""Loading planning workbooks from their cell table.

A landed workbook is stored cell by cell (``workbook_id, sheet, row_num, col_num,
cell_text, cell_number``). This module turns that table into the model's inputs:

* the manifest (``Input_Params``) that says which sheets are annual, where their
  year columns start and what their value is called;
* the load checks on every annual sheet (year-start position, numeric year
  headers, year bounds, no text in year columns), the required-table check and
  the horizon-coverage check, giving each workbook one load status;
* annual sheets reshaped from one column per year to long ``(year, value)`` rows;
* typed series and static tables with the model's column names.

Plan shape. Facts about sheets need few cells: headers are the cells of row 1, the
manifest is one sheet, extents are a plain aggregate, and text in year columns
comes from text cells. Each is a scan with its filter pushed down, and its small
result is stored. Only sheets whose values are asked for are put together row by
row, as maps ``col_num -> (text, number)``, in one shuffle.

A sheet with very many rows would be one hot key when its rows meet these facts.
Sheets are therefore cut into pieces by row number, and cells are dealt by piece.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcast.functions.values import cell_int, cell_value_text, normalize_name
from pathcast.session import fit_partitions, shared_dir

MANIFEST_SHEET = "Input_Params"
MANIFEST_HEADERS = ("SheetName", "YrStartCol", "ValueName")

# Sheets that are read as they stand, with no year axis.
STATIC_SHEETS = ("Demand_Tech_Characteristics", "Stock_Turnover")

# Tables every workbook must provide, in the order errors list them.
REQUIRED_TABLES = (
    "Demand_Tech_Characteristics",
    "Baseline_Demand_Fuel_Mix",
    "Demand_Tech_Unit_Cost",
    "Demand_Tech_Efficiency",
    "Baseline_Efficiency",
    "Stock",
    "Demand_Scaling",
    "Stock_Turnover",
)

# Annual tables that must cover every horizon year, in the order errors list them.
KEY_YEAR_TABLES = (
    "Baseline_Demand_Fuel_Mix",
    "Demand_Tech_Unit_Cost",
    "Demand_Tech_Efficiency",
    "Baseline_Efficiency",
    "Stock",
    "Demand_Scaling",
)


@dataclass(frozen=True)
class ModelSettings:
    """Years, bounds and names of a model run; defaults are those of the planning model."""

    horizon_start: int = 2025
    horizon_end: int = 2030
    base_year: int = 2025
    year_min: int = 1900
    year_max: int = 2100
    stock_name: str = "Residential Households"
    excluded_demand: str = "Residential Lighting"
    share_tolerance: float = 1e-6

    def __post_init__(self):
        if not self.horizon_start <= self.base_year <= self.horizon_end:
            raise ValueError("base_year must lie inside the horizon")

    @property
    def horizon(self) -> list[int]:
        return list(range(self.horizon_start, self.horizon_end + 1))

    def in_horizon(self, year: Column) -> Column:
        return year.between(self.horizon_start, self.horizon_end)


def _lookup(cells: Column, col_num: Column) -> Column:
    """The cell struct at ``col_num`` of a row map; null when absent or when the column is unknown."""
    return F.when(col_num.isNotNull(), cells[col_num])


def cell_text_at(cells: Column, col_num: Column) -> Column:
    cell = _lookup(cells, col_num)
    return cell_value_text(cell["text"], cell["number"])


def cell_number_at(cells: Column, col_num: Column) -> Column:
    return _lookup(cells, col_num)["number"]


# Rows of a sheet, by row number, that form one piece. A task gets whole pieces.
PIECE_ROWS = 1 << 14

# Cells of a workbook for each task that its largest joins are dealt to.
CELLS_PER_SALT = 1_000_000

SHEET_KEY = ["workbook_id", "sheet"]
PIECE_KEY = [*SHEET_KEY, "piece"]


def _piece(row_num: Column) -> Column:
    return F.floor(row_num / PIECE_ROWS).cast("int").alias("piece")


class WorkbookLoad:
    """Load plans for every workbook of a cell table.

    Facts about sheets (extent, headers, text columns, manifest, check results)
    come from scans that read only the rows and columns they need. They are small
    and stored once per load, which runs a job; all else is planned lazily.
    """

    def __init__(self, cells: DataFrame, settings: ModelSettings = ModelSettings()):
        self.source = cells
        self.settings = settings

    def with_settings(self, settings: ModelSettings) -> "WorkbookLoad":
        """The same load under another horizon; facts about sheets are shared."""
        other = WorkbookLoad(self.source, settings)
        for fact in ("pieces", "header_cells", "manifest_tables", "annual_entries"):
            setattr(other, fact, getattr(self, fact))
        return other

    def stored(self, df: DataFrame) -> DataFrame:
        """Store a small table of facts (reliable checkpoint in the shared folder)."""
        return df.checkpoint(eager=True)

    def kept(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Store a large table in a new shared folder, compressed, and read it from there."""
        spark = rows.sparkSession
        path = os.path.join(shared_dir(spark), "pathcast", "inputs", uuid.uuid4().hex)
        rows.write.partitionBy(*partition_by).parquet(path)
        return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    # ------------------------------------------------------------------ cells
    @cached_property
    def data_cells(self) -> DataFrame:
        return self.source.filter(F.col("row_num") > 1)

    @cached_property
    def pieces(self) -> DataFrame:
        """Per piece of a sheet: its largest column and row number and its number of cells.

        Later shuffles get as many partitions as this number of cells needs.
        """
        pieces = self.stored(self.source.groupBy(*SHEET_KEY, _piece(F.col("row_num"))).agg(
            F.max("col_num").alias("n_cols"), F.max("row_num").alias("last_row"), F.count("*").alias("n_cells")))
        fit_partitions(pieces.sparkSession, pieces.agg(F.sum("n_cells")).first()[0] or 0)
        return pieces

    @cached_property
    def extent(self) -> DataFrame:
        """Per sheet: ``n_cols`` (largest column) and ``has_data`` (any row below the header)."""
        return self.pieces.groupBy(*SHEET_KEY).agg(
            F.max("n_cols").alias("n_cols"), (F.max("last_row") > 1).alias("has_data"))

    @cached_property
    def data_row_counts(self) -> DataFrame:
        """Per sheet: ``n_data_rows``, the distinct rows below the header."""
        return self.data_cells.select(*SHEET_KEY, "row_num").distinct().groupBy(*SHEET_KEY).agg(
            F.count("*").alias("n_data_rows"))

    @cached_property
    def salts(self) -> DataFrame:
        """Per workbook: ``salts``, over how many tasks the rows of one key are dealt in large joins."""
        return self.pieces.groupBy("workbook_id").agg(
            F.ceil(F.sum("n_cells") / CELLS_PER_SALT).cast("int").alias("salts"))

    @cached_property
    def workbooks(self) -> DataFrame:
        return self.extent.select("workbook_id").distinct()

    @cached_property
    def header_cells(self) -> DataFrame:
        """Row-1 cells: ``workbook_id, sheet, col_num, header, header_text, header_number``."""
        cells = self.source.filter(F.col("row_num") == 1).groupBy(*SHEET_KEY, "col_num").agg(
            F.first("cell_text").alias("header_text"), F.first("cell_number").alias("header_number"))
        return self.stored(cells.select(
            *SHEET_KEY, "col_num", cell_value_text(F.col("header_text"), F.col("header_number")).alias("header"),
            "header_text", "header_number"))

    @cached_property
    def text_columns(self) -> DataFrame:
        """The columns of each piece that have text below the header."""
        return self.data_cells.filter(F.col("cell_text").isNotNull()).select(
            *SHEET_KEY, _piece(F.col("row_num")), "col_num").distinct()

    def _row_maps(self, cells: DataFrame) -> DataFrame:
        """One row per sheet row, with a map ``col_num -> (text, number)`` of its cells.

        Cells are dealt by pieces, so that the rows can meet facts about their
        sheet without being sent again. Copies of a cell are only looked for in rows
        that have a column twice.
        """
        cell = F.struct(F.col("cell_text").alias("text"), F.col("cell_number").alias("number"))
        rows = cells.withColumn("piece", _piece(F.col("row_num"))).repartition(*PIECE_KEY).groupBy(
            *PIECE_KEY, "row_num").agg(F.collect_list(F.struct("col_num", cell.alias("cell"))).alias("found"))
        found = F.col("found")
        once = F.size(F.array_distinct(found["col_num"])) == F.size(found)
        return rows.select(*PIECE_KEY, "row_num", F.map_from_entries(F.when(once, found).otherwise(F.array_distinct(found))).alias("cells"))

    def _with_spec(self, rows: DataFrame, spec: DataFrame) -> DataFrame:
        """Join row maps to the spec of their sheet, which each piece gets a copy of.

        Specs are looked up by hash, so the rows are not sorted for it.
        """
        with_data = self.pieces.filter(F.col("last_row") > 1).select(*PIECE_KEY)
        return rows.join(spec.join(with_data, SHEET_KEY).hint("shuffle_hash"), PIECE_KEY)

    def annual_rows(self, table_names: Sequence[str] = ()) -> DataFrame:
        """Row maps of annual sheets, of these tables if named.

        A sheet's table name is its own name with white space as underscores, so both
        start alike up to the first underscore. This part of the filter reaches the scan.
        """
        if not table_names:
            return self._row_maps(self.data_cells.filter(~F.col("sheet").isin(MANIFEST_SHEET, *STATIC_SHEETS)))
        sheet = F.col("sheet")
        starts = reduce(Column.__or__, (sheet.startswith(start) for start in sorted({name.split("_")[0] for name in table_names})))
        # most names need no change, and comparing is much cheaper than changing the name of every cell's sheet
        named = F.when(sheet.isin(*REQUIRED_TABLES), sheet.isin(*table_names)).otherwise(normalize_name(sheet).isin(*table_names))
        return self._row_maps(self.data_cells.filter(starts & named))

    # --------------------------------------------------------------- manifest
    @cached_property
    def manifest_workbooks(self) -> DataFrame:
        """Workbooks that have an ``Input_Params`` sheet."""
        return self.source.filter(F.col("sheet") == MANIFEST_SHEET).select("workbook_id").distinct()

    @cached_property
    def manifest(self) -> DataFrame:
        """Typed manifest rows: ``workbook_id, row_num, sheet_name, yr_start_col, value_name``."""
        cells = self.source.filter(F.col("sheet") == MANIFEST_SHEET)
        text = cell_value_text(F.col("cell_text"), F.col("cell_number"))
        positions = cells.filter(F.col("row_num") == 1).groupBy("workbook_id").agg(
            *(F.min(F.when(text == name, F.col("col_num"))).alias(f"c{i}") for i, name in enumerate(MANIFEST_HEADERS)))
        rows = self._row_maps(cells.filter(F.col("row_num") > 1)).select("workbook_id", "row_num", "cells")
        start = _lookup(F.col("cells"), F.col("c1"))
        return rows.join(positions, "workbook_id", "left").select(
            "workbook_id", "row_num", cell_text_at(F.col("cells"), F.col("c0")).alias("sheet_name"),
            cell_int(start["text"], start["number"]).alias("yr_start_col"),
            cell_text_at(F.col("cells"), F.col("c2")).alias("value_name"))

    @cached_property
    def manifest_tables(self) -> DataFrame:
        """Annual manifest rows plus the two static sheets, with their table names.

        Static names are matched before white space is normalised, so a row for
        ``Stock Turnover`` (with a space) is an annual sheet. ``manifest_row`` keeps
        the manifest order for reporting.
        """
        static_name = F.coalesce(F.col("sheet_name").isin(*STATIC_SHEETS), F.lit(False))
        annual = self.manifest.filter(~static_name).select(
            "workbook_id", normalize_name(F.col("sheet_name")).alias("table_name"), F.col("sheet_name").alias("sheet"),
            F.lit("annual").alias("kind"), "yr_start_col", "value_name", F.col("row_num").alias("manifest_row"))
        static = self.manifest_workbooks.select(
            "workbook_id", F.explode(F.array(*[F.lit(s) for s in STATIC_SHEETS])).alias("sheet")).select(
            "workbook_id", F.col("sheet").alias("table_name"), "sheet", F.lit("static").alias("kind"),
            F.lit(None).cast("int").alias("yr_start_col"), F.lit(None).cast("string").alias("value_name"),
            F.lit(None).cast("int").alias("manifest_row"))
        return self.stored(annual.unionByName(static))

    # ------------------------------------------------------------ sheet checks
    @cached_property
    def sized_entries(self) -> DataFrame:
        """One row per annual manifest entry with the extent of its sheet and the year-start check."""
        return (
            self.manifest_tables.filter(F.col("kind") == "annual").join(self.extent, SHEET_KEY, "left")
            .withColumn("n_cols", F.coalesce("n_cols", F.lit(0)))
            .withColumn("has_data", F.coalesce("has_data", F.lit(False)))
            .withColumn("start_ok", F.col("yr_start_col").isNotNull() & (F.col("n_cols") >= F.col("yr_start_col")))
        )

    @cached_property
    def year_columns(self) -> DataFrame:
        """Year columns of entries that pass the year-start check, with headers and parsed years."""
        first = F.greatest(F.col("yr_start_col"), F.lit(1))
        span = F.when(F.col("n_cols") >= first, F.sequence(first, F.col("n_cols"))) \
            .otherwise(F.array().cast("array<int>"))
        cols = self.sized_entries.filter("start_ok").select(
            "workbook_id", "manifest_row", "sheet", "table_name", "yr_start_col", F.explode(span).alias("col_num"))
        return cols.join(self.header_cells, [*SHEET_KEY, "col_num"], "left").withColumn(
            "year", cell_int(F.col("header_text"), F.col("header_number")))

    @cached_property
    def mixed_columns(self) -> DataFrame:
        """Year columns with text below the header, per piece and manifest entry."""
        entries = self.sized_entries.filter("start_ok").select(*SHEET_KEY, "manifest_row", "yr_start_col")
        return self.text_columns.join(entries, SHEET_KEY).filter(F.col("col_num") >= F.col("yr_start_col"))

    @cached_property
    def annual_entries(self) -> DataFrame:
        """One row per annual manifest entry with its sheet extent and check results.

        ``status`` is the first failed per-sheet check (null when the sheet loads),
        ``year_cols`` the ``(col_num, year)`` pairs of its year columns.
        """
        s = self.settings
        entry = ["workbook_id", "manifest_row"]
        cols = self.year_columns.groupBy(*entry).agg(
            F.count_if(F.col("year").isNull()).alias("n_bad_headers"),
            F.count_if(~F.col("year").between(s.year_min, s.year_max)).alias("n_out_of_bounds"),
            F.sort_array(F.collect_list(F.struct("col_num", "year"))).alias("year_cols"))
        mixed = self.mixed_columns.select(*entry).distinct().withColumn("mixed", F.lit(True))
        status = (
            F.when(~F.col("start_ok"), "check_year_start")
            .when(F.col("n_bad_headers") > 0, "check_year_headers")
            .when(F.col("n_out_of_bounds") > 0, "check_year_bounds")
            .when(F.col("mixed"), "mixed_year_values")
        )
        return self.stored(self.sized_entries.join(cols, entry, "left").join(mixed, entry, "left").withColumn("status", status))

    def check_year_start(self) -> DataFrame:
        return self.sized_entries.filter(~F.col("start_ok")).select(*SHEET_KEY, "n_cols", "yr_start_col")

    def check_year_headers(self) -> DataFrame:
        return (
            self.year_columns.filter(F.col("year").isNull())
            .select(*SHEET_KEY, "col_num", "header")
            .dropDuplicates([*SHEET_KEY, "col_num"])
        )

    def check_year_bounds(self) -> DataFrame:
        s = self.settings
        bad_headers = self.year_columns.filter(F.col("year").isNull()).select("workbook_id", "manifest_row")
        return (
            self.year_columns.join(bad_headers, ["workbook_id", "manifest_row"], "left_anti")
            .filter(~F.col("year").between(s.year_min, s.year_max))
            .select(*SHEET_KEY, "col_num", "header", "year")
            .dropDuplicates([*SHEET_KEY, "col_num"])
        )

    def mixed_year_cells(self) -> DataFrame:
        """Text cells in year columns; only columns known to have some are read from the cells."""
        columns = self.mixed_columns.select(*PIECE_KEY, "col_num").distinct()
        cells = self.data_cells.filter(F.col("cell_text").isNotNull()).withColumn("piece", _piece(F.col("row_num")))
        return cells.join(columns, [*PIECE_KEY, "col_num"], "left_semi").select(
            *SHEET_KEY, "row_num", "col_num", "cell_text").dropDuplicates([*SHEET_KEY, "row_num", "col_num"])

    # --------------------------------------------------- workbook-level checks
    @cached_property
    def first_sheet_failure(self) -> DataFrame:
        """Per workbook, the first annual manifest entry (manifest order) that fails a sheet check."""
        failing = self.annual_entries.filter(F.col("status").isNotNull())
        first = F.min_by(F.struct("status", "sheet", "manifest_row", "n_cols", "yr_start_col"),
                         F.col("manifest_row"))
        return failing.groupBy("workbook_id").agg(first.alias("f")).select(
            "workbook_id", "f.status", "f.sheet", "f.manifest_row", "f.n_cols", "f.yr_start_col")

    def check_required_tables(self) -> DataFrame:
        required = self.manifest_workbooks.select(
            "workbook_id", F.explode(F.array(*[F.lit(t) for t in REQUIRED_TABLES])).alias("table_name"))
        present = self.manifest_tables.select("workbook_id", "table_name")
        return required.join(present, ["workbook_id", "table_name"], "left_anti")

    @cached_property
    def _coverage_eligible(self) -> DataFrame:
        failed = self.first_sheet_failure.select("workbook_id")
        missing = self.check_required_tables().select("workbook_id")
        return self.manifest_workbooks.join(failed.unionByName(missing), "workbook_id", "left_anti")

    @cached_property
    def valid_entries(self) -> DataFrame:
        """Annual entries whose sheet passes every per-sheet check."""
        return self.annual_entries.filter(F.col("status").isNull())

    @cached_property
    def table_years(self) -> DataFrame:
        """``(workbook_id, table_name, year)`` for every year column of a valid sheet with data rows.

        These are exactly the ``(table, year)`` pairs of the reshaped tables, found
        from sheet-level facts without touching the data rows.
        """
        return self.valid_entries.filter("has_data").select(
            "workbook_id", "table_name", F.inline("year_cols")).select(
            "workbook_id", "table_name", "col_num", "year")

    def check_year_coverage(self) -> DataFrame:
        s = self.settings
        expected = self._coverage_eligible.select(
            "workbook_id",
            F.explode(F.array(*[F.lit(t) for t in KEY_YEAR_TABLES])).alias("table_name"),
        ).select("workbook_id", "table_name",
                 F.explode(F.sequence(F.lit(s.horizon_start), F.lit(s.horizon_end))).alias("year"))
        present = self.table_years.select("workbook_id", "table_name", "year")
        return expected.join(present, ["workbook_id", "table_name", "year"], "left_anti")

    @cached_property
    def load_status(self) -> DataFrame:
        """One row per workbook: ``workbook_id, status, sheet`` (``ok`` means loaded)."""
        has_manifest = self.manifest_workbooks.withColumn("has_manifest", F.lit(True))
        required = self.check_required_tables().select("workbook_id").distinct() \
            .withColumn("required_missing", F.lit(True))
        coverage = self.check_year_coverage().select("workbook_id").distinct() \
            .withColumn("years_missing", F.lit(True))
        failure = self.first_sheet_failure.select(
            "workbook_id", F.col("status").alias("sheet_status"), "sheet")
        joined = (
            self.workbooks.join(has_manifest, "workbook_id", "left")
            .join(failure, "workbook_id", "left")
            .join(required, "workbook_id", "left")
            .join(coverage, "workbook_id", "left")
        )
        status = (
            F.when(F.col("has_manifest").isNull(), "no_manifest")
            .when(F.col("sheet_status").isNotNull(), F.col("sheet_status"))
            .when(F.col("required_missing"), "check_required_tables")
            .when(F.col("years_missing"), "check_year_coverage")
            .otherwise("ok")
        )
        sheet = F.when(F.col("has_manifest").isNotNull() & F.col("sheet_status").isNotNull(), F.col("sheet"))
        return self.stored(joined.select("workbook_id", status.alias("status"), sheet.cast("string").alias("sheet")))

    @cached_property
    def loaded_workbooks(self) -> DataFrame:
        return self.load_status.filter(F.col("status") == "ok").select("workbook_id")

    # ------------------------------------------------------------- reshaping
    def unpivot_years(self, entries: DataFrame | None = None) -> DataFrame:
        """Long rows ``workbook_id, table_name, sheet, row_num, year, value, value_name``.

        One row per data row and year column of every sheet that loads, blank
        cells included as null values.
        """
        entries = self.valid_entries if entries is None else entries
        spec = entries.select(*SHEET_KEY, "table_name", "value_name", "year_cols")
        return self._with_spec(self.annual_rows(), spec).select(
            "workbook_id", "table_name", "sheet", "row_num", "value_name", "cells", F.inline("year_cols")).select(
            "workbook_id", "table_name", "sheet", "row_num", "year",
            cell_number_at(F.col("cells"), F.col("col_num")).alias("value"), "value_name")

    def identifier_spec(self, headers: list[str], entries: DataFrame | None = None) -> DataFrame:
        """Per annual entry: its year columns, the column of each identifier header, and its workbook's salts.

        Identifier columns lie left of the year columns; a repeated header takes
        its leftmost column. One row per entry, so this is a small table.
        """
        entries = self.valid_entries if entries is None else entries
        index = (
            self.header_cells.join(entries.select(*SHEET_KEY, "manifest_row", "yr_start_col"), SHEET_KEY)
            .filter((F.col("col_num") < F.col("yr_start_col")) & F.col("header").isin(*headers))
            .groupBy("workbook_id", "manifest_row")
            .agg(*[F.min(F.when(F.col("header") == h, F.col("col_num"))).alias(f"__id{i}")
                   for i, h in enumerate(headers)])
        )
        return entries.join(index, ["workbook_id", "manifest_row"], "left").join(self.salts, "workbook_id").select(
            *SHEET_KEY, "table_name", "value_name", "year_cols", "salts", *[f"__id{i}" for i in range(len(headers))])

    def long_from_spec(self, spec: DataFrame, headers: list[str], table_names: Sequence[str] = ()) -> DataFrame:
        """Long rows for the entries of ``spec``, each with its identifier cells as a struct of texts by header.

        ``table_names`` says that all entries are of these tables, so that no other sheet is read.
        """
        pairs = []
        for i, h in enumerate(headers):
            pairs += [F.lit(h), cell_text_at(F.col("cells"), F.col(f"__id{i}"))]
        # identifiers are read once per row, before it is repeated for its years
        rows = self._with_spec(self.annual_rows(table_names), spec).select(
            "workbook_id", "table_name", "sheet", "row_num", "value_name", "salts", "cells", "year_cols", F.named_struct(*pairs).alias("ids"))
        return rows.select(
            "workbook_id", "table_name", "sheet", "row_num", "value_name", "salts", "cells", "ids", F.inline("year_cols")).select(
            "workbook_id", "table_name", "sheet", "row_num", "year",
            cell_number_at(F.col("cells"), F.col("col_num")).alias("value"), "value_name", "salts", "ids")

    def annual_series(self, table_name: str, identifiers: dict[str, str], value_column: str,
                      horizon_only: bool = True, loaded_only: bool = True) -> DataFrame:
        """Typed long series of one annual table, with identifier columns read from the same row.

        ``identifiers`` maps output column to the header of the identifier column
        (the leftmost such column left of the year columns). Values read as text
        as typed, or a number in shortest decimal form; blanks are null.
        """
        entries = self.valid_entries.filter(F.col("table_name") == table_name)
        if loaded_only:
            entries = entries.join(self.loaded_workbooks, "workbook_id", "left_semi")
        if horizon_only:
            s = self.settings
            entries = entries.withColumn(
                "year_cols", F.filter("year_cols", lambda c: s.in_horizon(c["year"])))
        headers = list(identifiers.values())
        return self.long_from_spec(self.identifier_spec(headers, entries), headers, [table_name]).select(
            "workbook_id", "row_num", *[F.col("ids")[h].alias(out) for out, h in identifiers.items()],
            "year", F.col("value").alias(value_column))

    def static_table(self, sheet: str, text_columns: dict[str, str],
                     number_columns: dict[str, str], loaded_only: bool = True) -> DataFrame:
        """Typed rows of a static sheet: text columns as read, number columns null unless numeric."""
        headers = {**text_columns, **number_columns}
        positions = (
            self.extent.filter(F.col("sheet") == sheet).select(*SHEET_KEY)
            .join(self.header_cells.filter(F.col("header").isin(*headers.values())), SHEET_KEY, "left")
            .groupBy(*SHEET_KEY)
            .agg(*[F.min(F.when(F.col("header") == h, F.col("col_num"))).alias(f"__c_{out}")
                   for out, h in headers.items()])
        )
        if loaded_only:
            positions = positions.join(self.loaded_workbooks, "workbook_id", "left_semi")
        joined = self._with_spec(self._row_maps(self.data_cells.filter(F.col("sheet") == sheet)), positions)
        cols = [cell_text_at(F.col("cells"), F.col(f"__c_{out}")).alias(out) for out in text_columns]
        cols += [cell_number_at(F.col("cells"), F.col(f"__c_{out}")).alias(out) for out in number_columns]
        return joined.select("workbook_id", "row_num", *cols)

    # ------------------------------------------------------------- profiles
    @cached_property
    def _profiled_workbooks(self) -> DataFrame:
        return self.load_status.filter(F.col("status").isin("ok", "check_year_coverage")).select("workbook_id")

    def profile_tables(self) -> DataFrame:
        """Row and column counts of every loaded table, ordered by workbook then table name."""
        entries = self.manifest_tables.join(self._profiled_workbooks, "workbook_id", "left_semi") \
            .join(self.extent, SHEET_KEY, "left").join(self.data_row_counts, SHEET_KEY, "left")
        n_data = F.coalesce(F.col("n_data_rows"), F.lit(0))
        n_year_cols = F.coalesce(F.col("n_cols"), F.lit(0)) - F.greatest(F.col("yr_start_col"), F.lit(1)) + 1
        annual = F.col("kind") == "annual"
        return entries.select(
            "workbook_id", "table_name",
            F.when(annual, n_data * n_year_cols).otherwise(n_data).cast("long").alias("n_rows"),
            F.when(annual, F.col("yr_start_col") + 1)
            .otherwise(F.coalesce(F.col("n_cols"), F.lit(0))).cast("int").alias("n_cols"),
        ).orderBy("workbook_id", "table_name")

    def profile_year_span(self) -> DataFrame:
        years = self.table_years.join(self._profiled_workbooks, "workbook_id", "left_semi")
        return years.groupBy("workbook_id", "table_name").agg(
            F.min("year").alias("min_year"), F.max("year").alias("max_year"))
