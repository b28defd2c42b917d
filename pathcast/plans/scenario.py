"""Technology adoption scenarios: starting share, linear ramp, saturation and fuel use.

A scenario names technologies of one workbook and an additive yearly saturation
increase for each. The forecast fans each technology out to the zones that
need its service, divides by the technology's efficiency and sums per zone,
year, service and fuel. All of it is keyed by ``scenario_id`` and
``workbook_id``, so every scenario of every workbook runs in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.functions.values import clean_sum, safe_divide, trim_space
from pathcast.operators.relational import bounded_broadcast, null_safe_join, salted_join


def starting_market_share(characteristics: DataFrame, fuel_mix: DataFrame, base_year: int) -> DataFrame:
    """``starting_share = share[service, fuel, base_year] x starting_saturation`` per technology row."""
    mix = fuel_mix.filter(F.col("year") == base_year).select(
        "workbook_id", "service_demand", "fuel_type", "share")
    chars = characteristics.select("workbook_id", "technology", "sector", "service_demand", "fuel_type",
                                   "starting_saturation")
    joined = null_safe_join(chars, mix, ["service_demand", "fuel_type"], exact=["workbook_id"])
    return joined.select(
        "workbook_id", "technology", "sector", "service_demand", "fuel_type", "starting_saturation", "share",
        (F.col("share") * F.col("starting_saturation")).alias("starting_share"))


def adoption_ramp(scenarios: DataFrame, settings) -> DataFrame:
    """One row per scenario row and horizon year: ``saturation_increase = rate x (year - base_year)``.

    The horizon is generated per row with ``sequence``, so no join is needed.
    """
    years = F.explode(F.sequence(F.lit(settings.horizon_start), F.lit(settings.horizon_end)))
    ramp = scenarios.select("scenario_id", "workbook_id", "technology", years.alias("year"), "annual_increase")
    return ramp.withColumn(
        "saturation_increase", F.col("annual_increase") * (F.col("year") - F.lit(settings.base_year)))


def saturation_forecast(ramp: DataFrame, start_share: DataFrame, loaded_workbooks: DataFrame) -> DataFrame:
    """Ramp plus starting share per technology and year; unknown technologies keep one null row."""
    ramp = ramp.join(loaded_workbooks, "workbook_id", "left_semi")
    share = start_share.select("workbook_id", "technology", "sector", "service_demand", "fuel_type",
                               "starting_share")
    joined = ramp.join(share, ["workbook_id", "technology"], "left")
    return joined.select(
        "scenario_id", "workbook_id", "technology", "year", "sector", "service_demand", "fuel_type",
        (F.col("saturation_increase") + F.col("starting_share")).alias("saturation"))


def technology_energy(forecast: DataFrame, need: DataFrame, tech_efficiency: DataFrame) -> DataFrame:
    """Service need and fuel input served by each scenario technology per zone and year.

    Need rows are dealt by zone over the tasks that their workbook has, as it may
    have very many zones. Efficiencies are looked up before, once for all zones.
    Forecast rows without any need stay, with null zones.
    """
    key = ["workbook_id", "year", "service_demand"]
    need_cols = need.select(*key, "climate_zone", "total_service_need", "salts", "salt")
    eff = tech_efficiency.select("workbook_id", "technology", "year", "tech_efficiency")
    keyed = null_safe_join(forecast.join(eff, ["workbook_id", "technology", "year"], "left"), need.select(*key, "salts").distinct(),
                           ["service_demand"], "left", exact=["workbook_id", "year"])
    matched = salted_join(need_cols, keyed.filter("salts is not null"), ["service_demand"], ["workbook_id", "year"], "climate_zone")
    joined = matched.unionByName(keyed.filter("salts is null"), allowMissingColumns=True)
    tech_need = F.col("saturation") * F.col("total_service_need")
    return joined.select(
        "scenario_id", "workbook_id", "technology", "year", "sector", "service_demand", "fuel_type",
        "saturation", "climate_zone", "total_service_need", tech_need.alias("tech_need"), "tech_efficiency",
        safe_divide(tech_need, F.col("tech_efficiency")).alias("tech_input"))


SCENARIO_KEY = ["scenario_id", "workbook_id", "climate_zone", "year", "service_demand", "fuel_type"]


def scenario_consumption(energy: DataFrame) -> DataFrame:
    return energy.groupBy(*SCENARIO_KEY).agg(clean_sum(F.col("tech_input")).alias("consumption_mmbtu"))


def scenario_emissions(consumption: DataFrame, factors: DataFrame) -> DataFrame:
    lookup = bounded_broadcast(factors.select("fuel_type", "emissions_factor"))
    product = F.col("consumption_mmbtu") * F.col("emissions_factor")
    return consumption.join(lookup, "fuel_type", "left").groupBy("scenario_id", "workbook_id", "year").agg(
        clean_sum(product).alias("emissions")).select("scenario_id", "workbook_id", "year", "emissions")


# ------------------------------------------------------------------ checks
def check_join_cardinality(scenarios: DataFrame, loaded_workbooks: DataFrame, tech_efficiency: DataFrame,
                           settings) -> DataFrame:
    """Scenario technology-years that would match more than one technology efficiency row.

    Efficiency rows are counted per key first (partial aggregation), so only
    repeated keys reach the join with the scenarios.
    """
    repeated = tech_efficiency.groupBy("workbook_id", "technology", "year").agg(
        F.count("*").alias("n_rows")).filter(F.col("n_rows") > 1)
    techs = scenarios.join(loaded_workbooks, "workbook_id", "left_semi").select(
        "scenario_id", "workbook_id", "technology").distinct()
    years = F.explode(F.sequence(F.lit(settings.horizon_start), F.lit(settings.horizon_end)))
    grid = techs.select("scenario_id", "workbook_id", "technology", years.alias("year"))
    return grid.join(repeated, ["workbook_id", "technology", "year"]).select(
        "scenario_id", "workbook_id", "technology", "year", "n_rows")


def missing_tech_efficiency(ramp: DataFrame, start_share: DataFrame, tech_efficiency: DataFrame,
                            loaded_workbooks: DataFrame) -> DataFrame:
    known = start_share.select("workbook_id", "technology").distinct()
    eff_keys = tech_efficiency.select("workbook_id", "technology", "year").distinct()
    found = (
        ramp.join(loaded_workbooks, "workbook_id", "left_semi")
        .join(known, ["workbook_id", "technology"], "left_semi")
        .select("scenario_id", "workbook_id", "technology", "year").distinct()
    )
    return found.join(eff_keys, ["workbook_id", "technology", "year"], "left_anti").select(
        "scenario_id", "workbook_id", "technology", "year")


def emissions_change(scenario: DataFrame, baseline: DataFrame) -> DataFrame:
    """Scenario emissions per year beside the same workbook's baseline, with their difference and ratio.

    Both are null where the baseline has no such year, and the ratio also where it is 0.
    """
    base = baseline.select("workbook_id", "year", F.col("emissions").alias("baseline_emissions"))
    emissions, base_emissions = F.col("emissions"), F.col("baseline_emissions")
    return scenario.join(base, ["workbook_id", "year"], "left").select(
        "scenario_id", "workbook_id", "year", "emissions", "baseline_emissions",
        (emissions - base_emissions).alias("change"),
        F.when(base_emissions != 0, emissions / base_emissions).alias("ratio"))


def _near_key(name):
    return F.lower(trim_space(name))


def unknown_scenario_technologies(scenarios: DataFrame, loaded_workbooks: DataFrame,
                                  characteristics: DataFrame) -> DataFrame:
    """Scenario technologies with no exact match, with a match up to case and surrounding spaces."""
    techs = characteristics.select("workbook_id", "technology").filter(F.col("technology").isNotNull()).distinct()
    unknown = (
        scenarios.join(loaded_workbooks, "workbook_id", "left_semi")
        .select("scenario_id", "technology", "workbook_id").distinct()
        .join(techs, ["workbook_id", "technology"], "left_anti")
    )
    near = techs.select("workbook_id", _near_key(F.col("technology")).alias("__key"),
                        F.col("technology").alias("near_match"))
    keyed = unknown.withColumn("__key", _near_key(F.col("technology")))
    return keyed.join(near, ["workbook_id", "__key"], "left").groupBy(
        "scenario_id", "technology", "workbook_id").agg(F.min("near_match").alias("near_match"))


def scenario_failures(scenarios: DataFrame, computed_workbooks: DataFrame, cardinality: DataFrame) -> DataFrame:
    """Per ``(scenario_id, workbook_id)``, why it does not run: ``workbook`` or ``check_join_cardinality``."""
    pairs = scenarios.select("scenario_id", "workbook_id").distinct()
    ok_wb = computed_workbooks.withColumn("__wb_ok", F.lit(True))
    bad_card = cardinality.select("scenario_id", "workbook_id").distinct().withColumn("__card_bad", F.lit(True))
    joined = pairs.join(ok_wb, "workbook_id", "left").join(bad_card, ["scenario_id", "workbook_id"], "left")
    reason = (F.when(F.col("__wb_ok").isNull(), "workbook")
              .when(F.col("__card_bad").isNotNull(), "check_join_cardinality"))
    return joined.select("scenario_id", "workbook_id", reason.alias("reason"))
