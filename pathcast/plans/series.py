"""Typed model inputs: the annual series and static tables under the model's column names."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathcast.plans.workbooks import WorkbookLoad


@dataclass(frozen=True)
class SeriesSpec:
    """How one annual table maps to a typed series."""

    table_name: str
    identifiers: dict[str, str]  # output column -> sheet header
    value_column: str
    horizon_only: bool


# Annual tables, their identifier headers and value names in the model.
SERIES = {
    "stock_series": SeriesSpec(
        "Stock", {"stock_name": "Stock", "climate_zone": "Climate Zone"}, "stock_value", True),
    "demand_scaling_series": SeriesSpec(
        "Demand_Scaling",
        {"demand": "Demand", "service_demand": "Service Demand", "climate_zone": "Climate Zone",
         "stock_name": "Stock"},
        "scale", True),
    "fuel_mix_series": SeriesSpec(
        "Baseline_Demand_Fuel_Mix", {"service_demand": "Service Demand", "fuel_type": "Fuel Type"},
        "share", True),
    "baseline_efficiency_series": SeriesSpec(
        "Baseline_Efficiency", {"service_demand": "Service Demand", "fuel_type": "Fuel Type"},
        "base_efficiency", True),
    "tech_efficiency_series": SeriesSpec(
        "Demand_Tech_Efficiency", {"technology": "Demand Technology"}, "tech_efficiency", False),
    "unit_cost_series": SeriesSpec(
        "Demand_Tech_Unit_Cost", {"technology": "Demand Technology", "sector": "Sector", "unit": "Unit"},
        "unit_cost", False),
}

# Static sheets: text columns and number columns, output name -> sheet header.
TECH_CHARACTERISTICS = (
    "Demand_Tech_Characteristics",
    {"technology": "Demand Technology", "sector": "Sector", "service_demand": "Service Demand",
     "fuel_type": "Fuel Type"},
    {"starting_saturation": "Starting Saturation_percent"},
)
STOCK_TURNOVER = ("Stock_Turnover", {"technology": "Demand Technology"}, {"lifetime": "Lifetime"})
STATIC = {"tech_characteristics": TECH_CHARACTERISTICS, "stock_turnover": STOCK_TURNOVER}


def series_schema(name: str) -> T.StructType:
    spec = SERIES[name]
    return T.StructType(
        [T.StructField("workbook_id", T.LongType()), T.StructField("row_num", T.IntegerType())]
        + [T.StructField(out, T.StringType()) for out in spec.identifiers]
        + [T.StructField("year", T.IntegerType()), T.StructField(spec.value_column, T.DoubleType()),
           T.StructField("salts", T.IntegerType())])


def static_schema(text_columns: dict, number_columns: dict) -> T.StructType:
    return T.StructType(
        [T.StructField("workbook_id", T.LongType()), T.StructField("row_num", T.IntegerType())]
        + [T.StructField(out, T.StringType()) for out in text_columns]
        + [T.StructField(out, T.DoubleType()) for out in number_columns])


def identifier_headers() -> list[str]:
    """Every identifier header any typed series reads, in a fixed order."""
    seen: list[str] = []
    for spec in SERIES.values():
        seen += [h for h in spec.identifiers.values() if h not in seen]
    return seen


def typed_series(long_rows: DataFrame, name: str) -> DataFrame:
    """A typed series projected from long rows that carry an ``ids`` struct (all years)."""
    spec = SERIES[name]
    rows = long_rows.filter(F.col("table_name") == spec.table_name)
    return rows.select(
        "workbook_id", "row_num",
        *[F.col("ids")[header].alias(out) for out, header in spec.identifiers.items()],
        "year", F.col("value").alias(spec.value_column), "salts")


class ModelInputs:
    """The typed tables one model run reads, for every loaded workbook.

    Built from a cell table through ``WorkbookLoad``; the jobs build the same
    object from the tables they have written, so the model code is shared.
    Series have a column ``salts``: over how many tasks the model's joins deal the
    rows of one key. It is the same in all rows of a workbook.
    """

    def __init__(self, tables: Mapping[str, DataFrame], loaded_workbooks: DataFrame, settings):
        self.tables = tables
        self.loaded_workbooks = loaded_workbooks
        self.settings = settings

    @classmethod
    def from_load(cls, load: WorkbookLoad, loaded: DataFrame | None = None) -> "ModelInputs":
        """Every typed table of ``loaded`` workbooks, which are the load's own unless named."""
        loaded = load.loaded_workbooks if loaded is None else load.stored(loaded)
        return cls(LoadedTables(load, loaded), loaded, load.settings)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


class LoadedTables(Mapping):
    """Typed tables of a load, put together from cells when first asked for.

    A model uses most series several times, for its checks and in several joins. So
    series are stored as they are put together, and every use reads the stored rows.
    The largest series is stored by itself, and all others in one pass over their sheets.
    """

    LARGEST = "demand_scaling_series"

    def __init__(self, load: WorkbookLoad, loaded: DataFrame):
        self.load = load
        self.loaded = loaded

    def __iter__(self):
        return iter((*SERIES, *STATIC))

    def __len__(self) -> int:
        return len(SERIES) + len(STATIC)

    def __getitem__(self, name: str) -> DataFrame:
        if name in STATIC:
            return self.load.static_table(*STATIC[name], loaded_only=False).join(self.loaded, "workbook_id", "left_semi")
        return self.largest if name == self.LARGEST else typed_series(self.others, name)

    @cached_property
    def largest(self) -> DataFrame:
        return self.load.kept(typed_series(self._long_rows([self.LARGEST]), self.LARGEST))

    @cached_property
    def others(self) -> DataFrame:
        rows = self._long_rows([name for name in SERIES if name != self.LARGEST])
        return self.load.kept(rows.select("workbook_id", "table_name", "row_num", "year", "value", "salts", "ids"), "table_name")

    def _long_rows(self, names: list[str]) -> DataFrame:
        """Long rows of these series, with the years that each is read for."""
        settings = self.load.settings
        specs = [SERIES[name] for name in names]
        headers = list(dict.fromkeys(header for spec in specs for header in spec.identifiers.values()))
        all_years = [spec.table_name for spec in specs if not spec.horizon_only]
        entries = self.load.valid_entries.filter(F.col("table_name").isin([spec.table_name for spec in specs])).join(
            self.loaded, "workbook_id", "left_semi")
        in_horizon = F.filter("year_cols", lambda c: settings.in_horizon(c["year"]))
        entries = entries.withColumn("year_cols", F.when(F.col("table_name").isin(all_years), F.col("year_cols")).otherwise(in_horizon))
        return self.load.long_from_spec(
            self.load.identifier_spec(headers, entries), headers, [spec.table_name for spec in specs])
