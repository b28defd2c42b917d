"""What technologies cost and save: system-wide effect of a scenario, its cost, and cost per avoided emissions.

Zones are summed before anything meets a scenario or a technology, so these joins
work on a few rows per workbook, year and service.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathcast.functions.values import clean_sum, safe_divide
from pathcast.operators.relational import bounded_broadcast, null_safe_join
from pathcast.plans.series import ModelInputs
from pathcast.plans.technologies import growth_by_year, households_by_year

SERVICE_YEAR = ["workbook_id", "year", "service_demand"]

# Reductions closer to 0 than this, per MMBtu of service, are rounding.
LEAST_REDUCTION = 1e-9


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))


def _need_by_service(allocation: DataFrame) -> DataFrame:
    return allocation.groupBy(*SERVICE_YEAR).agg(clean_sum(F.col("service_need_by_fuel")).alias("need"))


def scenario_matches(ramp: DataFrame, start_share: DataFrame, tech_efficiency: DataFrame) -> DataFrame:
    """Ramp rows with the services and fuels of their technology, and why a row does not count.

    ``reason`` is ``technology`` (none of this name has a starting share),
    ``annual_increase`` (not a finite number), ``tech_efficiency`` (not a finite
    number above 0), or null for rows that count. Repeated rows count each.
    """
    share = start_share.select("workbook_id", "technology", "service_demand", "fuel_type", F.lit(True).alias("known"))
    efficiency = tech_efficiency.select("workbook_id", "technology", "year", "tech_efficiency")
    reason = (F.when(F.col("known").isNull(), "technology")
              .when(~_finite(F.col("saturation_increase")), "annual_increase")
              .when(~(_finite(F.col("tech_efficiency")) & (F.col("tech_efficiency") > 0)), "tech_efficiency"))
    return ramp.join(share, ["workbook_id", "technology"], "left").join(
        efficiency, ["workbook_id", "technology", "year"], "left").withColumn("reason", reason).drop("known")


def scenario_system_impact(running: DataFrame, matches: DataFrame, consumption: DataFrame, allocation: DataFrame,
                           factors: DataFrame) -> DataFrame:
    """Fuel use and emissions of all households per year and fuel, without and with each scenario.

    An added technology takes over its share of the service's need. The fuels used
    before shrink by what all added technologies of the service take over together,
    at most everything. ``running`` names the ``(scenario_id, workbook_id)`` to compute.
    """
    scenario = ["scenario_id", *SERVICE_YEAR]
    added = matches.filter("reason is null").groupBy(*scenario, "fuel_type").agg(
        F.sum("saturation_increase").alias("share"),
        F.sum(safe_divide(F.col("saturation_increase"), F.col("tech_efficiency"))).alias("input_per_need"),
    ).withColumn("taken", F.sum("share").over(Window.partitionBy(*scenario)))
    taken = added.select(*scenario, "taken").distinct()

    used = consumption.groupBy(*SERVICE_YEAR, "fuel_type").agg(clean_sum(F.col("consumption_mmbtu")).alias("baseline_mmbtu"))
    left = F.when(F.col("taken") >= 1, 0.0).otherwise(F.col("baseline_mmbtu") * (1 - F.coalesce("taken", F.lit(0.0))))
    before = null_safe_join(running.join(used, "workbook_id"), taken, ["service_demand"], "left",
                            exact=["scenario_id", "workbook_id", "year"]).withColumn("scenario_mmbtu", left)
    new = null_safe_join(added, _need_by_service(allocation), ["service_demand"], "left", exact=["workbook_id", "year"]).withColumn(
        "scenario_mmbtu", F.col("input_per_need") * F.col("need") / F.greatest("taken", F.lit(1.0)))

    key = ["scenario_id", "workbook_id", "year", "fuel_type"]
    total = before.select(*key, "baseline_mmbtu", "scenario_mmbtu").unionByName(
        new.select(*key, F.lit(0.0).alias("baseline_mmbtu"), "scenario_mmbtu")).groupBy(*key).agg(
        *(clean_sum(F.col(name)).alias(name) for name in ("baseline_mmbtu", "scenario_mmbtu")))
    return total.join(bounded_broadcast(factors.select("fuel_type", "emissions_factor")), "fuel_type", "left").select(
        *key, "baseline_mmbtu", "scenario_mmbtu",
        (F.col("baseline_mmbtu") * F.col("emissions_factor")).alias("baseline_emissions"),
        (F.col("scenario_mmbtu") * F.col("emissions_factor")).alias("scenario_emissions"))


def scenario_cost_impact(scenarios: DataFrame, running: DataFrame, inputs: ModelInputs) -> DataFrame:
    """What the equipment that a scenario adds costs in each year after the base year.

    A ramp's equipment in a year is its saturation increase times all households;
    ``added_units`` is how much more that is than the year before, and 0 if it is
    less. Repeated scenario rows add up. Each sector and unit that the workbook lists
    a cost for has a row of its own, by the lowest cost listed, as costs in different
    units cannot be added. Technologies without a cost stay, with null costs.
    """
    settings = inputs.settings
    households = households_by_year(inputs)
    before = households.select("workbook_id", (F.col("year") + 1).alias("year"), F.col("households").alias("before"))
    since = F.col("year") - settings.base_year
    more = F.col("annual_increase") * (since * F.col("households") - (since - 1) * F.col("before"))
    # in the first year after the base year nothing was added before
    more = F.when(since == 1, F.col("annual_increase") * F.col("households")).otherwise(more)
    ramps = scenarios.join(running, ["scenario_id", "workbook_id"], "left_semi").groupBy(
        "scenario_id", "workbook_id", "technology").agg(F.sum("annual_increase").alias("annual_increase"))
    years = households.filter((F.col("year") > settings.base_year) & (F.col("year") <= settings.horizon_end)).join(
        before, ["workbook_id", "year"], "left")
    added = ramps.join(years, "workbook_id").withColumn("added_units", F.when(more < 0, 0.0).otherwise(more))
    costs = inputs["unit_cost_series"].filter(_finite(F.col("unit_cost"))).groupBy(
        "workbook_id", "technology", "year", "sector", "unit").agg(F.min("unit_cost").alias("unit_cost"))
    return added.join(costs, ["workbook_id", "technology", "year"], "left").select(
        "scenario_id", "workbook_id", "technology", "year", "sector", "unit", "added_units", "unit_cost",
        (F.col("added_units") * F.col("unit_cost")).alias("cost"))


def abatement_unit_cost(inputs: ModelInputs, computed: DataFrame, allocation: DataFrame, emissions: DataFrame,
                        factors: DataFrame) -> DataFrame:
    """Unit cost of each technology per emissions that it avoids for an MMBtu of its service.

    ``reduction`` compares the service's emissions today with those of the technology
    at its lowest listed efficiency. It is null where either is unknown. Only a
    technology that lowers emissions has a ``cost_per_reduction``; compare it within
    one service and unit. ``emissions`` has a row per zone, service and fuel.
    """
    today = null_safe_join(
        _need_by_service(allocation), emissions.groupBy(*SERVICE_YEAR).agg(clean_sum(F.col("emissions")).alias("emitted")),
        ["service_demand"], "left", exact=["workbook_id", "year"])
    need, emitted = F.col("need"), F.coalesce("emitted", F.lit(0.0))
    today = today.select(*SERVICE_YEAR, F.when(
        _finite(need) & _finite(emitted) & (need > 0), safe_divide(emitted, need)).alias("baseline_intensity"))

    value = F.col("tech_efficiency")
    efficiency = inputs["tech_efficiency_series"].filter(_finite(value) & (value > 0)).groupBy(
        "workbook_id", "technology", "year").agg(F.min(value).alias("tech_efficiency"))
    served = inputs["tech_characteristics"].select("workbook_id", "technology", "service_demand", "fuel_type").distinct()
    pairs = (
        inputs["unit_cost_series"].filter(inputs.settings.in_horizon(F.col("year")))
        .join(computed, "workbook_id", "left_semi").join(served, ["workbook_id", "technology"])
        .join(efficiency, ["workbook_id", "technology", "year"], "left")
        .join(bounded_broadcast(factors.select("fuel_type", "emissions_factor")), "fuel_type", "left"))
    difference = F.col("baseline_intensity") - safe_divide(F.col("emissions_factor"), value)
    reduction = F.col("reduction")
    return null_safe_join(pairs, today, ["service_demand"], "left", exact=["workbook_id", "year"]).withColumn(
        "reduction", F.when(F.abs(difference) <= LEAST_REDUCTION, 0.0).otherwise(difference)).select(
        "workbook_id", "row_num", "technology", "service_demand", "fuel_type", "unit", "year", "unit_cost", "reduction",
        F.when(reduction > 0, safe_divide(F.col("unit_cost"), reduction)).alias("cost_per_reduction"))


def replacement_potential(start_share: DataFrame, allocation: DataFrame, inputs: ModelInputs, factors: DataFrame) -> DataFrame:
    """Shares and emissions of a service's technologies if all that is replaced or new gets the cleanest of them.

    From year to year a technology keeps what does not wear out, by its shortest
    lifetime, and makes room for new households. What all technologies of a service
    lose goes to the one with the lowest emissions per MMBtu of service that year, so
    their shares keep their sum. If none has known emissions, nothing changes.
    Years are columns until the end; all steps work on one shuffle by service.
    """
    settings = inputs.settings
    years = range(settings.base_year, settings.horizon_end + 1)

    def by_year(rows: DataFrame, keys: list[str], value: Column, how, name: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*(how(F.when((F.col("year") == y) & _finite(value), value)).alias(f"{name}_{y}") for y in years))

    item = ["service_demand", "technology", "fuel_type"]
    share = F.col("starting_share")
    items = start_share.groupBy("workbook_id", *item).agg(
        F.coalesce(F.sum(F.when(_finite(share), share)), F.lit(0.0)).alias(f"share_{years[0]}"))
    efficiency, lifetime = F.col("tech_efficiency"), F.col("lifetime")
    efficiencies = by_year(inputs["tech_efficiency_series"].filter(efficiency > 0), ["workbook_id", "technology"], efficiency, F.min, "efficiency")
    lifetimes = inputs["stock_turnover"].filter((lifetime > 0) & ~F.isnan(lifetime)).groupBy("workbook_id", "technology").agg(
        F.greatest(F.min(lifetime), F.lit(1.0)).alias("lifetime"))
    growth = by_year(growth_by_year(inputs).filter("growth_share between 0 and 1"), ["workbook_id"], F.col("growth_share"), F.max, "growth")
    needs = by_year(allocation, ["workbook_id", "service_demand"], F.col("service_need_by_fuel"), F.sum, "need")

    state = items.join(growth, "workbook_id", "left").join(
        bounded_broadcast(factors.select("fuel_type", "emissions_factor")), "fuel_type", "left")
    for facts, key in ((efficiencies, "technology"), (lifetimes, "technology"), (needs, "service_demand")):
        state = null_safe_join(state, facts, [key], "left", exact=["workbook_id"])
    service = Window.partitionBy("workbook_id", "service_demand")
    state = state.withColumns({f"intensity_{y}": F.col("emissions_factor") / F.col(f"efficiency_{y}") for y in years})
    place = {y: F.when(F.col(f"intensity_{y}").isNotNull(), F.struct(f"intensity_{y}", "technology", "fuel_type")) for y in years}
    state = state.withColumns({f"cleanest_{y}": F.min(place[y]).over(service) for y in years[1:]})
    for y in years[1:]:
        before, cleanest = F.col(f"share_{y - 1}"), F.col(f"cleanest_{y}")
        kept = before * (1 - F.coalesce(1 / lifetime, F.lit(0.0))) * (1 - F.coalesce(f"growth_{y}", F.lit(0.0)))
        # nulls inside the structs compare as equal
        gained = F.when(place[y] == cleanest, F.sum(before - kept).over(service)).otherwise(0.0)
        state = state.withColumn(f"share_{y}", F.when(cleanest.isNull(), before).otherwise(kept + gained))
    rows = F.explode(F.array(*(F.struct(
        F.lit(y).alias("year"), F.col(f"share_{y}").alias("share"),
        (F.col(f"share_{y}") * F.coalesce(f"need_{y}", F.lit(0.0)) * F.col(f"intensity_{y}")).alias("emissions")) for y in years)))
    return state.select("workbook_id", *item, rows.alias("of")).select("workbook_id", *item, "of.*")
