"""What-if comparisons: the model under several horizons, and emissions with inputs from another year."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcast.operators.relational import deal
from pathcast.plans import baseline as B
from pathcast.plans import scenario as S
from pathcast.plans.series import ModelInputs
from pathcast.plans.workbooks import ModelSettings, WorkbookLoad

RUN_KEY = ["first_year", "last_year", "base_year"]

# (first year, last year, base year) of each run.
DEFAULT_RUNS = ((2025, 2030, 2025), (2026, 2031, 2026), (2025, 2035, 2025))


def _run(settings: ModelSettings) -> list[Column]:
    return [F.lit(value).alias(name) for name, value in zip(
        RUN_KEY, (settings.horizon_start, settings.horizon_end, settings.base_year))]


class HorizonComparison:
    """The whole model under several horizons and base years.

    Sheets are read once, over all years that any run needs. Runs differ in which
    workbooks pass their checks and in how scenarios start and grow; these are
    small tables. Emissions of a workbook and year are computed once for all runs,
    and those of all scenarios and runs in one pass.
    """

    def __init__(self, load: WorkbookLoad, scenarios: DataFrame, factors: DataFrame,
                 runs: Sequence[tuple[int, int, int]] = DEFAULT_RUNS):
        self.settings = [replace(load.settings, horizon_start=first, horizon_end=last, base_year=base)
                         for first, last, base in dict.fromkeys(runs)]
        self.loads = [load.with_settings(settings) for settings in self.settings]
        self.scenarios = scenarios
        self.factors = factors
        first, last = min(s.horizon_start for s in self.settings), max(s.horizon_end for s in self.settings)
        span = load.with_settings(replace(load.settings, horizon_start=first, horizon_end=last, base_year=first))
        loaded = reduce(DataFrame.unionByName, (each.loaded_workbooks for each in self.loads)).distinct()
        self.inputs = ModelInputs.from_load(span, loaded)
        self.failures = load.stored(B.failures_by_year(self.inputs, load.settings.share_tolerance))

    def _status(self, settings: ModelSettings, load: WorkbookLoad) -> DataFrame:
        """``(workbook_id, status)`` of one run: the first failed load check, else baseline check, else ``ok``."""
        failed = B.first_failures(self.failures.filter(settings.in_horizon(F.col("year")))).withColumnRenamed("status", "failed")
        return load.load_status.join(failed, "workbook_id", "left").select(
            "workbook_id", F.when(F.col("status") != "ok", F.col("status")).otherwise(F.coalesce("failed", "status")).alias("status"))

    def status(self) -> DataFrame:
        """``(first_year, last_year, base_year, workbook_id, status)`` of every run and workbook."""
        return reduce(DataFrame.unionByName, (
            self._status(settings, load).select(*_run(settings), "workbook_id", "status")
            for settings, load in zip(self.settings, self.loads)))

    def emissions(self) -> DataFrame:
        """Baseline rows (null ``scenario_id``) and scenario rows of every run, by workbook and year."""
        inputs, common = self.inputs, self.settings[0]
        need = B.service_need(inputs["stock_series"], inputs["demand_scaling_series"], common.stock_name)
        baseline = B.annual_emissions(B.baseline_consumption(inputs), self.factors)
        rows, forecasts = [], []
        for settings, load in zip(self.settings, self.loads):
            computed = load.stored(self._status(settings, load).filter("status = 'ok'").select("workbook_id"))
            rows.append(baseline.filter(settings.in_horizon(F.col("year"))).join(computed, "workbook_id", "left_semi").select(
                *_run(settings), "workbook_id", F.lit(None).cast("long").alias("scenario_id"), "year", "emissions"))
            repeated = S.check_join_cardinality(self.scenarios, load.loaded_workbooks, inputs["tech_efficiency_series"], settings)
            running = S.scenario_failures(self.scenarios, computed, repeated).filter("reason is null")
            ramp = S.adoption_ramp(self.scenarios.join(running, ["scenario_id", "workbook_id"], "left_semi"), settings)
            start = S.starting_market_share(inputs["tech_characteristics"], inputs["fuel_mix_series"], settings.base_year)
            forecasts.append(S.saturation_forecast(ramp, start, computed).withColumn(
                "scenario_id", F.struct(*_run(settings), "scenario_id")))
        # a scenario of one run is a scenario of its own
        energy = S.technology_energy(reduce(DataFrame.unionByName, forecasts), need, inputs["tech_efficiency_series"])
        scenarios = S.scenario_emissions(S.scenario_consumption(energy), self.factors)
        rows.append(scenarios.select(*(F.col("scenario_id")[name].alias(name) for name in RUN_KEY), "workbook_id",
                                     F.col("scenario_id.scenario_id").alias("scenario_id"), "year", "emissions"))
        return reduce(DataFrame.unionByName, rows)


# Inputs in the order in which they move from the base year to the year looked at.
DRIVERS = ("stock_series", "demand_scaling_series", "fuel_mix_series", "baseline_efficiency_series")


def _by_step(series: DataFrame, moved_at: int, settings: ModelSettings) -> DataFrame:
    """Label rows with the years and steps that use them.

    In step i the first i inputs are from the year itself and the others from the
    base year. An input that moves at step ``moved_at`` serves the steps before
    with its base year, for every later year, and the steps from then on with its own.
    """
    label = lambda year, step: F.struct(year.cast("int").alias("year"), F.lit(step).alias("step"))
    later = [F.lit(year) for year in range(settings.base_year + 1, settings.horizon_end + 1)]
    own = F.array(*(label(F.col("year"), step) for step in range(moved_at, len(DRIVERS) + 1)))
    base = F.array(*(label(year, step) for year in later for step in range(moved_at)))
    return series.withColumn("year", F.explode(
        F.when(F.col("year") > settings.base_year, own).when(F.col("year") == settings.base_year, base)))


def emissions_change_drivers(inputs: ModelInputs, factors: DataFrame, computed: DataFrame) -> DataFrame:
    """Each later year's change in emissions since the base year, by the input that caused it.

    Households, need per household, fuel mix and efficiency move to the year one
    after another; an effect is what emissions change by in that step. All steps of
    all years are computed in one pass. A step in which nothing matches has
    emissions of 0; equal infinities differ by NaN.
    """
    settings = inputs.settings
    if settings.base_year == settings.horizon_end:
        raise ValueError("the horizon has no year after the base year")
    # rows with zones are dealt before they are repeated for the steps
    dealt = {name: deal(inputs[name], "climate_zone") if "climate_zone" in inputs[name].columns else inputs[name] for name in DRIVERS}
    moved = {name: _by_step(dealt[name], step, settings) for step, name in enumerate(DRIVERS, 1)}
    consumption = B.baseline_consumption(ModelInputs(moved, inputs.loaded_workbooks, settings))
    by_step = B.annual_emissions(consumption, factors).join(computed, "workbook_id", "left_semi")
    at = [F.coalesce(F.max(F.when(F.col("year.step") == step, F.col("emissions"))), F.lit(0.0)).alias(f"e{step}")
          for step in range(len(DRIVERS) + 1)]
    steps = by_step.groupBy("workbook_id", F.col("year.year").alias("year")).agg(
        *at, F.max("year.step").alias("last")).filter(F.col("last") == len(DRIVERS))
    effects = [(F.col(f"e{i + 1}") - F.col(f"e{i}")).alias(name)
               for i, name in enumerate(("stock_effect", "need_effect", "mix_effect", "efficiency_effect"))]
    return steps.select("workbook_id", "year", F.col("e0").alias("base_emissions"), *effects, F.col("e4").alias("emissions"))
