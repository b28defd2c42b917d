"""Baseline forecast: building stock -> service need -> fuel use -> emissions.

Every function takes and returns DataFrames keyed by ``workbook_id`` so that
many workbooks run in one plan. Text keys compare exactly and a null key matches
a null key. Joins carry ``workbook_id`` and ``year`` as plain equi-keys, which
Spark uses to hash-partition both sides; the small lookup tables (fuel mix,
efficiency) are not broadcast because they grow with the number of workbooks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcast.functions.values import clean_sum, null_sum, ratio_or_null, safe_divide
from pathcast.operators.relational import bounded_broadcast, deal, null_safe_join, salted_join, tagged_union
from pathcast.plans.workbooks import ModelSettings

RESIDENTIAL_STOCK = ModelSettings.stock_name
EXCLUDED_DEMAND = ModelSettings.excluded_demand
SHARE_TOLERANCE = ModelSettings.share_tolerance

# Keys of the four baseline input tables, as checked for repeats.
BASELINE_KEYS = {
    "Stock": ("stock_series", ["stock_name", "climate_zone"]),
    "Demand_Scaling": ("demand_scaling_series", ["demand", "service_demand", "climate_zone", "stock_name"]),
    "Baseline_Efficiency": ("baseline_efficiency_series", ["service_demand", "fuel_type"]),
    "Baseline_Demand_Fuel_Mix": ("fuel_mix_series", ["service_demand", "fuel_type"]),
}

CONSUMPTION_KEY = ["workbook_id", "climate_zone", "year", "service_demand", "fuel_type"]


def _residential_stock(stock: DataFrame, stock_name: str) -> DataFrame:
    return deal(stock.filter(F.col("stock_name") == stock_name), "climate_zone").select(
        "workbook_id", "salt", "climate_zone", "year", "stock_name", F.col("stock_value").alias("stock_count"), "salts")


def _residential_scaling(scaling: DataFrame, stock_name: str) -> DataFrame:
    return deal(scaling.filter(F.col("stock_name") == stock_name), "climate_zone").select(
        "workbook_id", "salt", "climate_zone", "year", "demand", "service_demand", "scale")


def service_need(stock: DataFrame, scaling: DataFrame, stock_name: str = RESIDENTIAL_STOCK) -> DataFrame:
    """``total_service_need = stock_count x scale`` per zone, year and demand.

    Rows are dealt by workbook and zone, and stay so for the steps that follow.
    """
    joined = null_safe_join(_residential_stock(stock, stock_name).hint("shuffle_hash"), _residential_scaling(scaling, stock_name),
                            ["climate_zone"], exact=["workbook_id", "salt", "year"])
    return joined.select(
        "workbook_id", "climate_zone", "year", "demand", "service_demand", "stock_name", "stock_count",
        "scale", (F.col("stock_count") * F.col("scale")).alias("total_service_need"), "salts", "salt")


def _allocatable_need(need: DataFrame, excluded_demand: str) -> DataFrame:
    return need.filter(F.col("demand").isNotNull() & (F.col("demand") != excluded_demand))


def fuel_allocation(need: DataFrame, fuel_mix: DataFrame, excluded_demand: str = EXCLUDED_DEMAND) -> DataFrame:
    """Split service need across fuels by the fuel mix, leaving out one demand (lighting).

    Need rows are dealt by zone, so that the service-year of a workbook with very
    many zones is not one task.
    """
    mix = fuel_mix.select("workbook_id", "service_demand", "year", "fuel_type", "share", "salts")
    joined = salted_join(_allocatable_need(need, excluded_demand), mix, ["service_demand"],
                         ["workbook_id", "year"], "climate_zone")
    return joined.select(
        "workbook_id", "climate_zone", "year", "demand", "service_demand", "stock_name", "stock_count",
        "scale", "total_service_need", "fuel_type", "share",
        (F.col("total_service_need") * F.col("share")).alias("service_need_by_fuel"), "salts", "salt")


def fuel_consumption(allocation: DataFrame, efficiency: DataFrame) -> DataFrame:
    """Fuel input in MMBtu per zone, year, service and fuel: allocated need / efficiency, summed."""
    eff = efficiency.select("workbook_id", "service_demand", "fuel_type", "year", "base_efficiency", "salts")
    joined = salted_join(allocation, eff, ["service_demand", "fuel_type"], ["workbook_id", "year"], "climate_zone")
    fuel_input = safe_divide(F.col("service_need_by_fuel"), F.col("base_efficiency"))
    # a zone has one salt, which spares the groups a shuffle
    return joined.groupBy(*CONSUMPTION_KEY, "salt").agg(clean_sum(fuel_input).alias("consumption_mmbtu")).drop("salt")


def _with_factor(consumption: DataFrame, factors: DataFrame) -> DataFrame:
    lookup = bounded_broadcast(factors.select("fuel_type", "emissions_factor"))
    return consumption.join(lookup, "fuel_type", "left")


def annual_emissions(consumption: DataFrame, factors: DataFrame) -> DataFrame:
    """Emissions per workbook and year; fuels without a factor add nothing."""
    product = F.col("consumption_mmbtu") * F.col("emissions_factor")
    return _with_factor(consumption, factors).groupBy("workbook_id", "year").agg(
        clean_sum(product).alias("emissions"))


def emissions_by_zone_fuel(consumption: DataFrame, factors: DataFrame) -> DataFrame:
    return _with_factor(consumption, factors).select(
        *CONSUMPTION_KEY, "consumption_mmbtu", "emissions_factor",
        (F.col("consumption_mmbtu") * F.col("emissions_factor")).alias("emissions"))


def missing_emission_factor_fuels(consumption: DataFrame, factors: DataFrame) -> DataFrame:
    """Fuels consumed with no exactly matching emission factor (a null fuel counts as missing)."""
    lookup = bounded_broadcast(factors.select("fuel_type").distinct())
    missing = consumption.join(lookup, "fuel_type", "left_anti")
    return missing.groupBy("workbook_id", "fuel_type").agg(
        F.count("*").alias("n_rows"), clean_sum(F.col("consumption_mmbtu")).alias("consumption_mmbtu"))


def emissions_change_vs_base_year(emissions: DataFrame, base_year: int) -> DataFrame:
    base = emissions.filter(F.col("year") == base_year).select(
        "workbook_id", F.col("emissions").alias("base_emissions"))
    return emissions.join(base, "workbook_id").select(
        "workbook_id", "year", "emissions", "base_emissions",
        (F.col("emissions") - F.col("base_emissions")).alias("change"),
        ratio_or_null(F.col("emissions"), F.col("base_emissions")).alias("ratio"))


# ------------------------------------------------------------------ checks
def check_shares_sum(fuel_mix: DataFrame, tolerance: float = SHARE_TOLERANCE) -> DataFrame:
    """Service-years whose fuel shares (nulls skipped, empty = 0) differ from 1 by more than ``tolerance``."""
    sums = fuel_mix.groupBy("workbook_id", "service_demand", "year").agg(
        clean_sum(F.col("share")).alias("share_sum"))
    return sums.filter(F.abs(F.col("share_sum") - 1) > tolerance)


def _key_hash(keys: list[str]) -> Column:
    return F.xxhash64(*keys).alias("key_hash")


def _may_repeat(series: DataFrame, keys: list[str]) -> DataFrame:
    """``(workbook_id, key_hash)`` of every key with a repeated year, and of a few others.

    Each year of a key sets one of 64 bits, so a key with more rows than bits may
    have a year twice. Numbers are much cheaper to group by than texts.
    """
    year_bit = F.expr("shiftleft(1L, pmod(year, 64))")
    return series.groupBy("workbook_id", _key_hash(keys)).agg(
        F.count("*").alias("n_rows"), F.bit_or(year_bit).alias("years")).filter(
        F.col("n_rows") > F.bit_count("years")).select("workbook_id", "key_hash")


def check_unique_keys(inputs) -> DataFrame:
    """Repeated keys in the four baseline tables; nulls equal nulls.

    Only rows whose key may have a year twice are grouped by the key itself. Finding
    these keys runs a job.
    """
    suspects = tagged_union({table_name: _may_repeat(inputs[series_name], keys)
                             for table_name, (series_name, keys) in BASELINE_KEYS.items()}, "table_name").checkpoint()
    repeated = {}
    for table_name, (series_name, keys) in BASELINE_KEYS.items():
        found = bounded_broadcast(suspects.filter(F.col("table_name") == table_name).drop("table_name"))
        rows = inputs[series_name].withColumn("key_hash", _key_hash(keys)).join(found, ["workbook_id", "key_hash"], "left_semi")
        counted = rows.groupBy("workbook_id", *keys, "year").agg(F.count("*").alias("n_rows"))
        repeated[table_name] = counted.filter(F.col("n_rows") > 1).select(
            "workbook_id", F.array(*[F.col(k) for k in keys]).alias("key_values"), "year", "n_rows")
    return tagged_union(repeated, "table_name").select(
        "workbook_id", "table_name", "key_values", "year", "n_rows")


def unmatched_join_rows(stock: DataFrame, scaling: DataFrame, fuel_mix: DataFrame, efficiency: DataFrame,
                        stock_name: str = RESIDENTIAL_STOCK,
                        excluded_demand: str = EXCLUDED_DEMAND) -> DataFrame:
    """Rows each baseline inner join drops, counted per workbook and join step."""
    res_stock = _residential_stock(stock, stock_name)
    res_scaling = _residential_scaling(scaling, stock_name)
    zone_keys = ["climate_zone"]
    stock_keys = res_stock.select("workbook_id", "salt", "year", "climate_zone").distinct()
    scaling_keys = res_scaling.select("workbook_id", "salt", "year", "climate_zone").distinct()
    need = service_need(stock, scaling, stock_name)
    mix_keys = fuel_mix.select("workbook_id", "year", "service_demand", "salts").distinct()
    eff_keys = efficiency.select("workbook_id", "year", "service_demand", "fuel_type", "salts").distinct()
    steps = {
        "stock_without_scaling": null_safe_join(res_stock, scaling_keys.hint("shuffle_hash"), zone_keys, "left_anti",
                                                exact=["workbook_id", "salt", "year"]),
        "scaling_without_stock": null_safe_join(res_scaling, stock_keys.hint("shuffle_hash"), zone_keys, "left_anti",
                                                exact=["workbook_id", "salt", "year"]),
        "need_without_fuel_mix": salted_join(_allocatable_need(need, excluded_demand), mix_keys, ["service_demand"],
                                             ["workbook_id", "year"], "climate_zone", "left_anti"),
        "allocation_without_efficiency": salted_join(
            fuel_allocation(need, fuel_mix, excluded_demand), eff_keys, ["service_demand", "fuel_type"],
            ["workbook_id", "year"], "climate_zone", "left_anti"),
    }
    counts = {step: df.groupBy("workbook_id").agg(F.count("*").alias("dropped_rows")) for step, df in steps.items()}
    return tagged_union(counts, "step").select("workbook_id", "step", "dropped_rows")


def zone_service_need_share(need: DataFrame) -> DataFrame:
    """Each zone's share of a workbook's service need per year and service.

    Totals come from a second aggregate joined back on the group key instead of
    a window, so a workbook with very many zones is never one window partition.
    """
    group = ["workbook_id", "year", "service_demand"]
    zones = need.groupBy(*group, "climate_zone", "salt").agg(
        null_sum(F.col("total_service_need")).alias("zone_need"), F.max("salts").alias("salts"))
    totals = zones.groupBy(*group).agg(F.sum("zone_need").alias("__total"), F.max("salts").alias("salts"))
    joined = salted_join(zones, totals, ["service_demand"], ["workbook_id", "year"], "climate_zone")
    return joined.select(*group, "climate_zone", "zone_need",
                         ratio_or_null(F.col("zone_need"), F.col("__total")).alias("share"))


def failures_by_year(inputs, tolerance: float = SHARE_TOLERANCE) -> DataFrame:
    """``(workbook_id, year, rank)`` of every failed baseline check (shares before unique keys)."""
    shares = check_shares_sum(inputs["fuel_mix_series"], tolerance).select("workbook_id", "year", F.lit(1).alias("rank"))
    keys = check_unique_keys(inputs).select("workbook_id", "year", F.lit(2).alias("rank"))
    return shares.unionByName(keys).distinct()


def first_failures(failures: DataFrame) -> DataFrame:
    """``(workbook_id, status)``: the first check that failed in any year."""
    return failures.groupBy("workbook_id").agg(F.min("rank").alias("rank")).select(
        "workbook_id",
        F.when(F.col("rank") == 1, "check_shares_sum").otherwise("check_unique_keys").alias("status"))


def baseline_failures(inputs) -> DataFrame:
    """Per loaded workbook, the first failed baseline check."""
    return first_failures(failures_by_year(inputs, inputs.settings.share_tolerance))


def baseline_consumption(inputs) -> DataFrame:
    settings = inputs.settings
    need = service_need(inputs["stock_series"], inputs["demand_scaling_series"], settings.stock_name)
    allocation = fuel_allocation(need, inputs["fuel_mix_series"], settings.excluded_demand)
    return fuel_consumption(allocation, inputs["baseline_efficiency_series"])
