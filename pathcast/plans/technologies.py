"""Technologies behind a forecast: how fast they can be adopted, and the efficiency of their mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.functions.values import clean_sum
from pathcast.operators.relational import null_safe_join
from pathcast.plans.series import ModelInputs


def households_by_year(inputs: ModelInputs) -> DataFrame:
    """``(workbook_id, year, households)`` over all zones."""
    return inputs["stock_series"].filter(F.col("stock_name") == inputs.settings.stock_name).groupBy("workbook_id", "year").agg(
        clean_sum(F.col("stock_value")).alias("households"))


def growth_by_year(inputs: ModelInputs) -> DataFrame:
    """``(workbook_id, year, growth_share)``: new households as a share of all; null if either year has none."""
    households = households_by_year(inputs)
    before = households.select("workbook_id", (F.col("year") + 1).alias("year"), F.col("households").alias("before"))
    return households.join(before, ["workbook_id", "year"]).select("workbook_id", "year", F.when(
        (F.col("households") != 0) & (F.col("before") != 0),
        (F.col("households") - F.col("before")) / F.col("households")).alias("growth_share"))


def adoption_headroom(scenarios: DataFrame, inputs: ModelInputs) -> DataFrame:
    """Each scenario row's yearly increase against what turnover and new households allow.

    Worn-out equipment frees ``1 / lifetime`` of a technology's stock a year, by the
    shortest lifetime listed for it. New households are a share of all households.
    ``headroom`` is what both leave after the increase; below 0 the ramp is too fast.
    A part that cannot be computed is null, and so is the headroom.
    """
    settings = inputs.settings
    turnover = inputs["stock_turnover"].filter("lifetime > 0").groupBy("workbook_id", "technology").agg(
        (1 / F.min("lifetime")).alias("turnover_share"))
    years = F.explode(F.sequence(F.lit(settings.base_year + 1), F.lit(settings.horizon_end))) \
        if settings.base_year < settings.horizon_end else F.explode(F.array().cast("array<int>"))
    return (
        scenarios.join(inputs.loaded_workbooks, "workbook_id", "left_semi")
        .select("scenario_id", "workbook_id", "technology", "annual_increase", years.alias("year"))
        .join(turnover, ["workbook_id", "technology"], "left").join(
            growth_by_year(inputs), ["workbook_id", "year"], "left")
        .select("scenario_id", "workbook_id", "technology", "year", "annual_increase", "turnover_share", "growth_share",
                (F.col("turnover_share") + F.col("growth_share") - F.col("annual_increase")).alias("headroom"))
    )


def technology_mix_efficiency(inputs: ModelInputs, computed: DataFrame) -> DataFrame:
    """Service delivered per fuel input of all technologies of a service and fuel, beside the typed-in efficiency.

    This is the mean of the technologies' efficiencies, weighted by the fuel each
    takes. Technologies without a positive saturation and efficiency do not count.
    """
    usable = lambda name: (F.col(name) > 0) & (F.col(name) < float("inf"))
    efficiency = inputs["tech_efficiency_series"].filter(inputs.settings.in_horizon(F.col("year")) & usable("tech_efficiency"))
    mix = inputs["tech_characteristics"].filter(usable("starting_saturation")).join(computed, "workbook_id", "left_semi").join(
        efficiency.select("workbook_id", "technology", "year", "tech_efficiency"), ["workbook_id", "technology"])
    key = ["workbook_id", "service_demand", "fuel_type", "year"]
    saturation = F.col("starting_saturation")
    derived = mix.groupBy(*key).agg(
        (F.sum(saturation) / F.sum(saturation / F.col("tech_efficiency"))).alias("mix_efficiency"))
    typed = inputs["baseline_efficiency_series"].select(*key, "base_efficiency")
    return null_safe_join(derived, typed, ["service_demand", "fuel_type"], "left", exact=["workbook_id", "year"]).select(
        *key, "mix_efficiency", "base_efficiency")
