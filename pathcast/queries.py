"""Ready-made queries over a folder of landed tables.

Each public function takes ``(spark, folder)``, where ``folder`` holds
``sheet_cells``, ``workbook_uploads``, ``adoption_scenarios`` and
``emission_factors`` as Parquet, and returns a DataFrame. Queries that store
results (the jobs) write under the session's shared folder
(``spark.checkpoint.dir``) and return what they stored. Queries that depend on the model's years or names
take ``settings`` as well.
"""

from __future__ import annotations

import hashlib
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcast.functions.values import clean_sum
from pathcast.plans import baseline as B
from pathcast.plans import comparisons as C
from pathcast.plans import impact
from pathcast.plans import jobs as J
from pathcast.plans import profile as P
from pathcast.plans import publish
from pathcast.plans import reports as R
from pathcast.plans import scenario as S
from pathcast.plans import technologies
from pathcast.plans import uploads as U
from pathcast.plans.series import ModelInputs
from pathcast.plans.workbooks import ModelSettings, WorkbookLoad
from pathcast.session import set_join_conf, shared_dir
from pathcast.sources import tables as T


class Planning:
    """Memoised plans for one folder of landed tables; one instance per query keeps sub-plans shared."""

    def __init__(self, spark: SparkSession, folder: str, settings: ModelSettings = ModelSettings()):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.output_root = shared_dir(spark)
        set_join_conf(spark)

    # inputs
    @cached_property
    def cells(self) -> DataFrame:
        return T.read_cells(self.spark, self.folder)

    @cached_property
    def uploads(self) -> DataFrame:
        return T.read_uploads(self.spark, self.folder)

    @cached_property
    def scenarios(self) -> DataFrame:
        return T.read_scenarios(self.spark, self.folder)

    @cached_property
    def factors(self) -> DataFrame:
        return T.read_emission_factors(self.spark, self.folder)

    @cached_property
    def load(self) -> WorkbookLoad:
        return WorkbookLoad(self.cells, self.settings)

    @cached_property
    def inputs(self) -> ModelInputs:
        return ModelInputs.from_load(self.load)

    # baseline
    @cached_property
    def need(self) -> DataFrame:
        return B.service_need(self.inputs["stock_series"], self.inputs["demand_scaling_series"], self.settings.stock_name)

    @cached_property
    def allocation(self) -> DataFrame:
        return B.fuel_allocation(self.need, self.inputs["fuel_mix_series"], self.settings.excluded_demand)

    @cached_property
    def consumption(self) -> DataFrame:
        return B.fuel_consumption(self.allocation, self.inputs["baseline_efficiency_series"])

    @cached_property
    def baseline_failures(self) -> DataFrame:
        # few rows, which most plans need more than once
        return B.baseline_failures(self.inputs).checkpoint()

    @cached_property
    def computed(self) -> DataFrame:
        return self.inputs.loaded_workbooks.join(self.baseline_failures, "workbook_id", "left_anti")

    @cached_property
    def computed_consumption(self) -> DataFrame:
        return self.consumption.join(self.computed, "workbook_id", "left_semi")

    @cached_property
    def computed_emissions(self) -> DataFrame:
        return B.annual_emissions(self.computed_consumption, self.factors)

    # scenarios
    @cached_property
    def start_share(self) -> DataFrame:
        return S.starting_market_share(self.inputs["tech_characteristics"], self.inputs["fuel_mix_series"],
                                       self.settings.base_year)

    @cached_property
    def ramp(self) -> DataFrame:
        return S.adoption_ramp(self.scenarios, self.settings)

    @cached_property
    def cardinality(self) -> DataFrame:
        return S.check_join_cardinality(self.scenarios, self.inputs.loaded_workbooks,
                                        self.inputs["tech_efficiency_series"], self.settings)

    @cached_property
    def scenario_reasons(self) -> DataFrame:
        return S.scenario_failures(self.scenarios, self.computed, self.cardinality)

    def scenario_energy(self, ramp: DataFrame) -> DataFrame:
        forecast = S.saturation_forecast(ramp, self.start_share, self.inputs.loaded_workbooks)
        return S.technology_energy(forecast, self.need, self.inputs["tech_efficiency_series"])

    @cached_property
    def running_scenarios(self) -> DataFrame:
        return self.scenario_reasons.filter(F.col("reason").isNull()).select("scenario_id", "workbook_id")

    @cached_property
    def forecast_consumption(self) -> DataFrame:
        ramp = self.ramp.join(self.running_scenarios, ["scenario_id", "workbook_id"], "left_semi")
        return S.scenario_consumption(self.scenario_energy(ramp))

    # uploads
    @cached_property
    def current(self) -> DataFrame:
        return U.current_revisions(U.distinct_uploads(self.uploads))

    @cached_property
    def run_status(self) -> DataFrame:
        return R.run_status(self.load.load_status, self.baseline_failures, self.running_scenarios)

    # stored outputs
    def layout(self, job: str) -> J.JobLayout:
        digest = hashlib.sha1(os.path.abspath(self.folder).encode()).hexdigest()[:12]
        return J.JobLayout(os.path.join(self.output_root, "pathcast", job, digest))


# ----------------------------------------------------------------- cells and load
def dedupe_cells(spark, folder):
    """One row per cell position; repeated deliveries of a cell collapse to one."""
    return T.dedupe_cells(T.read_cells(spark, folder))


def sheet_cell_profile(spark, folder, settings=ModelSettings()):
    """Per workbook and sheet: text, number and blank cell counts, distinct rows, extent."""
    return P.sheet_cell_profile(Planning(spark, folder, settings).load)


def header_inventory(spark, folder, settings=ModelSettings()):
    """Which header texts appear at which column of which table, counted over workbooks."""
    return P.header_inventory(Planning(spark, folder, settings).load)


def manifest_scan(spark, folder, settings=ModelSettings()):
    """Typed rows of every workbook's Input_Params manifest."""
    return Planning(spark, folder, settings).load.manifest


def manifest_load(spark, folder, settings=ModelSettings()):
    """Per workbook, the sheets that load as annual or static tables and their table names."""
    return Planning(spark, folder, settings).load.manifest_tables.drop("manifest_row")


def manifest_sheet_mismatch(spark, folder, settings=ModelSettings()):
    """Manifest rows naming missing sheets, and sheets no manifest row names."""
    load = Planning(spark, folder, settings).load
    sheets = load.extent.join(load.manifest_workbooks, "workbook_id", "left_semi").select("workbook_id", "sheet")
    annual = load.manifest_tables.filter(F.col("kind") == "annual").select("workbook_id", "sheet")
    listed_not_found = annual.filter(F.col("sheet").isNotNull()).join(sheets, ["workbook_id", "sheet"], "left_anti") \
        .unionByName(annual.filter(F.col("sheet").isNull()))
    named = load.manifest.select("workbook_id", F.col("sheet_name").alias("sheet"))
    ignored = ["Input_Params", "Demand_Tech_Characteristics", "Stock_Turnover"]
    found_not_listed = sheets.filter(~F.col("sheet").isin(*ignored)).join(named, ["workbook_id", "sheet"], "left_anti")
    return (listed_not_found.withColumn("issue", F.lit("listed_not_found"))
            .unionByName(found_not_listed.withColumn("issue", F.lit("found_not_listed")))
            .dropDuplicates(["workbook_id", "sheet", "issue"]))


def check_year_start(spark, folder, settings=ModelSettings()):
    """Annual sheets whose year-start column lies past their last column."""
    return Planning(spark, folder, settings).load.check_year_start()


def check_year_headers(spark, folder, settings=ModelSettings()):
    """Year-column headers that are not numbers."""
    return Planning(spark, folder, settings).load.check_year_headers()


def check_year_bounds(spark, folder, settings=ModelSettings()):
    """Year headers outside the allowed year bounds."""
    return Planning(spark, folder, settings).load.check_year_bounds()


def mixed_year_cells(spark, folder, settings=ModelSettings()):
    """Text cells inside year columns, which stop a sheet from reshaping."""
    return Planning(spark, folder, settings).load.mixed_year_cells()


def check_required_tables(spark, folder, settings=ModelSettings()):
    """Required tables a workbook's manifest does not provide."""
    return Planning(spark, folder, settings).load.check_required_tables()


def check_year_coverage(spark, folder, settings=ModelSettings()):
    """Horizon years missing from the key annual tables of a workbook."""
    return Planning(spark, folder, settings).load.check_year_coverage()


def unpivot_years(spark, folder, settings=ModelSettings()):
    """Every valid annual sheet as long rows of (row, year, value), blanks included."""
    return Planning(spark, folder, settings).load.unpivot_years()


def load_validation_report(spark, folder, settings=ModelSettings()):
    """Load status per workbook; the cells of failing workbooks are stored in quarantine with their status."""
    p = Planning(spark, folder, settings)
    status = p.load.load_status
    with p.layout("load_validation_report").new_run(spark) as run:
        J.write_table(status, run.path("load_status"))
        stored = J.read_stored(spark, run.path("load_status"), status)
        failing = stored.filter(F.col("status") != "ok")
        J.write_by_workbook(p.cells.join(failing.select("workbook_id", "status"), "workbook_id"), run.path("quarantine"))
    return stored


def profile_tables(spark, folder, settings=ModelSettings()):
    """Row and column counts of every loaded table, ordered by workbook and table name."""
    return Planning(spark, folder, settings).load.profile_tables()


def profile_year_span(spark, folder, settings=ModelSettings()):
    """Earliest and latest year of each annual table, before the horizon filter."""
    return Planning(spark, folder, settings).load.profile_year_span()


# ------------------------------------------------------------------ typed inputs
def _series(name):
    def query(spark, folder, settings=ModelSettings()):
        return Planning(spark, folder, settings).inputs[name].drop("salts")
    query.__name__ = name
    query.__doc__ = f"Typed ``{name}`` rows of loaded workbooks."
    return query


stock_series = _series("stock_series")
demand_scaling_series = _series("demand_scaling_series")
fuel_mix_series = _series("fuel_mix_series")
baseline_efficiency_series = _series("baseline_efficiency_series")
tech_efficiency_series = _series("tech_efficiency_series")
unit_cost_series = _series("unit_cost_series")
tech_characteristics = _series("tech_characteristics")
stock_turnover = _series("stock_turnover")


def approx_value_quantiles(spark, folder, settings=ModelSettings()):
    """Approximate deciles of annual input values per table and year, with exact counts."""
    load = Planning(spark, folder, settings).load
    return P.approx_value_quantiles(load.unpivot_years(load.valid_entries.join(
        load.loaded_workbooks, "workbook_id", "left_semi")))


def series_year_over_year_change(spark, folder, settings=ModelSettings()):
    """Year-over-year change of every stock series; series with repeated years are left out."""
    load = Planning(spark, folder, settings).load
    stock = load.annual_series("Stock", {"stock_name": "Stock", "climate_zone": "Climate Zone"}, "stock_value",
                               horizon_only=False)
    return P.series_year_over_year_change(stock)


# ---------------------------------------------------------------------- baseline
def service_need(spark, folder, settings=ModelSettings()):
    """Residential service need per zone, year and demand: stock times demand scaler."""
    return Planning(spark, folder, settings).need.drop("salts", "salt")


def fuel_allocation(spark, folder, settings=ModelSettings()):
    """Service need split across fuels by the fuel mix, lighting demand left out."""
    return Planning(spark, folder, settings).allocation.drop("salts", "salt")


def fuel_consumption(spark, folder, settings=ModelSettings()):
    """Baseline fuel input per zone, year, service and fuel, summed over demands."""
    return Planning(spark, folder, settings).consumption


def annual_emissions(spark, folder, settings=ModelSettings()):
    """Baseline emissions per workbook and year; fuels without a factor add nothing."""
    p = Planning(spark, folder, settings)
    return B.annual_emissions(p.consumption, p.factors)


def emissions_by_zone_fuel(spark, folder, settings=ModelSettings()):
    """Emissions per consumption row, keeping fuels without a factor visible."""
    p = Planning(spark, folder, settings)
    return B.emissions_by_zone_fuel(p.consumption, p.factors)


def missing_emission_factor_fuels(spark, folder, settings=ModelSettings()):
    """Fuels consumed in the baseline that have no emission factor."""
    p = Planning(spark, folder, settings)
    return B.missing_emission_factor_fuels(p.consumption, p.factors)


def unmatched_join_rows(spark, folder, settings=ModelSettings()):
    """Rows each baseline inner join drops, per workbook and join step."""
    i = Planning(spark, folder, settings).inputs
    return B.unmatched_join_rows(i["stock_series"], i["demand_scaling_series"], i["fuel_mix_series"],
                                 i["baseline_efficiency_series"])


def zone_service_need_share(spark, folder, settings=ModelSettings()):
    """Each zone's share of a workbook's service need per year and service."""
    return B.zone_service_need_share(Planning(spark, folder, settings).need)


def check_shares_sum(spark, folder, settings=ModelSettings()):
    """Service-years whose fuel shares do not sum to one."""
    return B.check_shares_sum(Planning(spark, folder, settings).inputs["fuel_mix_series"])


def check_unique_keys(spark, folder, settings=ModelSettings()):
    """Repeated keys in the four baseline input tables."""
    return B.check_unique_keys(Planning(spark, folder, settings).inputs)


def baseline_forecast(spark, folder, settings=ModelSettings()):
    """Check, compute and store the baseline of every loaded workbook; returns stored annual emissions."""
    p = Planning(spark, folder, settings)
    with p.layout("baseline_forecast").new_run(spark) as run:
        return J.forecast_baseline(spark, p.inputs, p.factors, run)


def emissions_change_vs_base_year(spark, folder, settings=ModelSettings()):
    """Each computed workbook's emissions against its base-year emissions."""
    p = Planning(spark, folder, settings)
    return B.emissions_change_vs_base_year(p.computed_emissions.checkpoint(), p.settings.base_year)


def statewide_consumption_by_fuel(spark, folder, settings=ModelSettings()):
    """Fuel consumption by year and fuel over the current revision of every plan."""
    p = Planning(spark, folder, settings)
    wbs = p.current.select("workbook_id").distinct().join(p.computed, "workbook_id", "left_semi")
    rows = p.computed_consumption.join(wbs, "workbook_id", "left_semi")
    return rows.groupBy("year", "fuel_type").agg(
        clean_sum(F.col("consumption_mmbtu")).alias("consumption_mmbtu"),
        F.countDistinct("workbook_id").alias("n_workbooks"))


def consumption_wide_export(spark, folder, settings=ModelSettings()):
    """Consumption with one column per horizon year, stored as one export folder per workbook."""
    p = Planning(spark, folder, settings)
    key = ["workbook_id", "climate_zone", "service_demand", "fuel_type"]
    wide = p.computed_consumption.groupBy(*key).agg(*[
        F.first(F.when(F.col("year") == y, F.col("consumption_mmbtu")), ignorenulls=True).alias(str(y))
        for y in p.settings.horizon])
    with p.layout("consumption_wide_export").new_run(spark) as run:
        J.write_workbook_folders(wide, run.path("export"))
    return J.read_stored(spark, run.path("export"), wide)


def utility_emissions_ranking(spark, folder, settings=ModelSettings()):
    """Top plans by final-horizon-year emissions among current revisions."""
    p = Planning(spark, folder, settings)
    return U.utility_emissions_ranking(p.current, p.computed_emissions, p.settings.horizon_end)


# ---------------------------------------------------------------------- scenarios
def starting_market_share(spark, folder, settings=ModelSettings()):
    """Each technology's base-year fuel share times its starting saturation."""
    return Planning(spark, folder, settings).start_share


def adoption_ramp(spark, folder, settings=ModelSettings()):
    """Saturation increase of every scenario row per horizon year, linear from the base year."""
    p = Planning(spark, folder, settings)
    return p.ramp


def saturation_forecast(spark, folder, settings=ModelSettings()):
    """Starting share plus ramp per scenario technology and year."""
    p = Planning(spark, folder, settings)
    return S.saturation_forecast(p.ramp, p.start_share, p.inputs.loaded_workbooks)


def technology_energy(spark, folder, settings=ModelSettings()):
    """Service need and fuel input served by each scenario technology per zone and year."""
    p = Planning(spark, folder, settings)
    return p.scenario_energy(p.ramp)


def scenario_consumption(spark, folder, settings=ModelSettings()):
    """Scenario technology fuel input per scenario, zone, year, service and fuel."""
    p = Planning(spark, folder, settings)
    return S.scenario_consumption(p.scenario_energy(p.ramp))


def check_join_cardinality(spark, folder, settings=ModelSettings()):
    """Scenario technology-years that would match more than one efficiency row."""
    return Planning(spark, folder, settings).cardinality


def missing_tech_efficiency(spark, folder, settings=ModelSettings()):
    """Scenario technology-years without a technology efficiency (their fuel use counts as zero)."""
    p = Planning(spark, folder, settings)
    return S.missing_tech_efficiency(p.ramp, p.start_share, p.inputs["tech_efficiency_series"],
                                     p.inputs.loaded_workbooks)


def unknown_scenario_technologies(spark, folder, settings=ModelSettings()):
    """Scenario technologies unknown to their workbook, with a near match by case and spaces."""
    p = Planning(spark, folder, settings)
    return S.unknown_scenario_technologies(p.scenarios, p.inputs.loaded_workbooks,
                                           p.inputs["tech_characteristics"])


def adoption_scenario_forecast(spark, folder, settings=ModelSettings()):
    """Check and run every scenario against its workbook's stored baseline; returns stored consumption."""
    p = Planning(spark, folder, settings)
    with p.layout("adoption_scenario_forecast").new_run(spark) as run:
        J.forecast_baseline(spark, p.inputs, p.factors, run)
        return J.forecast_scenarios(spark, p.inputs, p.scenarios, run, p.settings)


def scenario_emissions(spark, folder, settings=ModelSettings()):
    """Emissions of each running scenario's technology fuel use per year."""
    p = Planning(spark, folder, settings)
    return S.scenario_emissions(p.forecast_consumption, p.factors)


def scenario_emissions_change(spark, folder, settings=ModelSettings()):
    """Each running scenario's yearly emissions against the baseline emissions of its workbook."""
    p = Planning(spark, folder, settings)
    return S.emissions_change(S.scenario_emissions(p.forecast_consumption, p.factors), p.computed_emissions)


def adoption_headroom(spark, folder, settings=ModelSettings()):
    """Each scenario's yearly increase against what equipment turnover and new households allow."""
    p = Planning(spark, folder, settings)
    return technologies.adoption_headroom(p.scenarios, p.inputs)


def technology_mix_efficiency(spark, folder, settings=ModelSettings()):
    """Baseline efficiency derived from the technology mix, beside the typed-in one."""
    p = Planning(spark, folder, settings)
    return technologies.technology_mix_efficiency(p.inputs, p.computed)


def scenario_system_impact(spark, folder, settings=ModelSettings()):
    """Fuel use and emissions of all households per year and fuel, without and with each running scenario.

    Scenario technologies that do not count are stored beside it with the reason, under ``not_counted``.
    """
    p = Planning(spark, folder, settings)
    running = p.running_scenarios.checkpoint()
    matches = impact.scenario_matches(p.ramp.join(running, ["scenario_id", "workbook_id"], "left_semi"), p.start_share,
                                      p.inputs["tech_efficiency_series"]).checkpoint()
    not_counted = matches.filter("reason is not null").select("scenario_id", "workbook_id", "technology", "year", "reason")
    J.write_table(not_counted.distinct(), p.layout("scenario_system_impact").path("not_counted"))
    return impact.scenario_system_impact(running, matches, p.consumption, p.allocation, p.factors)


def scenario_cost_impact(spark, folder, settings=ModelSettings()):
    """What the equipment that each running scenario adds costs per year, by technology and unit."""
    p = Planning(spark, folder, settings)
    return impact.scenario_cost_impact(p.scenarios, p.running_scenarios, p.inputs)


def abatement_unit_cost(spark, folder, settings=ModelSettings()):
    """Unit cost of each technology per emissions that it could avoid."""
    p = Planning(spark, folder, settings)
    return impact.abatement_unit_cost(p.inputs, p.computed, p.allocation, B.emissions_by_zone_fuel(p.consumption, p.factors), p.factors)


def replacement_potential(spark, folder, settings=ModelSettings()):
    """How far emissions could fall if worn-out equipment and new households always got the cleanest technology."""
    p = Planning(spark, folder, settings)
    return impact.replacement_potential(p.start_share.join(p.computed, "workbook_id", "left_semi"), p.allocation, p.inputs, p.factors)


# -------------------------------------------------------------------- comparisons
def horizon_comparison(spark, folder, settings=ModelSettings(), runs=C.DEFAULT_RUNS):
    """Emissions of the whole model under several (first year, last year, base year) runs.

    The status of every run and workbook is stored beside it, under ``status``.
    """
    p = Planning(spark, folder, settings)
    compared = C.HorizonComparison(p.load, p.scenarios, p.factors, runs)
    J.write_table(compared.status(), p.layout("horizon_comparison").path("status"))
    return compared.emissions()


def emissions_change_drivers(spark, folder, settings=ModelSettings()):
    """What households, need, fuel mix and efficiency add to each workbook's change in emissions."""
    p = Planning(spark, folder, settings)
    return C.emissions_change_drivers(p.inputs, p.factors, p.computed)


# ------------------------------------------------------------------------ uploads
def current_revision_upsert(spark, folder, settings=ModelSettings()):
    """Merge upload notifications into the stored current-plans table and return it."""
    from pathcast.streaming.plans import upsert_current_plans
    p = Planning(spark, folder, settings)
    return upsert_current_plans(spark, p.uploads, p.layout("current_revision_upsert").path("current_plans"))


def plan_revision_history(spark, folder, settings=ModelSettings()):
    p = Planning(spark, folder, settings)
    history = U.plan_revision_history(p.uploads)
    layout = p.layout("plan_revision_history")
    J.write_table(history, layout.path("history"))
    return J.read_stored(spark, layout.path("history"), history)


def out_of_order_uploads(spark, folder):
    """Uploads outranked on arrival by their plan's current upload."""
    return U.out_of_order_uploads(T.read_uploads(spark, folder))


def undecoded_uploads(spark, folder, settings=ModelSettings()):
    """Uploads whose workbook has no cells, flagged when current."""
    p = Planning(spark, folder, settings)
    return U.undecoded_uploads(p.uploads, p.cells)


def revision_diff(spark, folder, settings=ModelSettings()):
    """Stock values that changed between a plan's current and previous loaded revision."""
    p = Planning(spark, folder, settings)
    return U.revision_diff(U.plan_revision_history(p.uploads), p.inputs.loaded_workbooks, p.inputs["stock_series"])


def workbook_catalog(spark, folder, settings=ModelSettings()):
    """One row per workbook: plan, revision, size, load status and whether it is current."""
    p = Planning(spark, folder, settings)
    return U.workbook_catalog(p.uploads, P.sheet_totals(p.load), p.load.load_status)


def publish_plan_results(spark, folder, settings=ModelSettings(), strict=False):
    """Release each plan's baseline emissions from its best revision that passes every check."""
    p = Planning(spark, folder, settings)
    with p.layout("publish_plan_results").new_run(spark) as run:
        emissions = J.forecast_baseline(spark, p.inputs, p.factors, run, p.baseline_failures)
    released = publish.released_results(p.uploads, emissions).checkpoint()
    held = publish.held_back(p.uploads, released, p.run_status, R.validation_messages(p.load, p.run_status)).checkpoint()
    return publish.release(released, held, p.layout("publish_plan_results").path("plans"), strict)


def statewide_forecast_history(spark, folder, settings=ModelSettings()):
    """How the emissions forecast of all plans together moved from month to month."""
    p = Planning(spark, folder, settings)
    return publish.forecast_history(p.uploads, p.computed_emissions.checkpoint())


# ------------------------------------------------------------------- whole runs
def validation_messages(spark, folder, settings=ModelSettings()):
    """The error message for each workbook that fails a load check or the shares check."""
    p = Planning(spark, folder, settings)
    return R.validation_messages(p.load, p.run_status)


def workbook_ingest(spark, folder, settings=ModelSettings()):
    """Load, check and store every landed workbook; returns the stored long rows of loaded workbooks."""
    p = Planning(spark, folder, settings)
    with p.layout("workbook_ingest").new_run(spark) as run:
        return J.ingest_workbooks(spark, p.cells, run, p.settings)


def planning_run(spark, folder, settings=ModelSettings()):
    """Ingest, baseline and scenarios for every landed workbook, each stage from the previous one's tables."""
    p = Planning(spark, folder, settings)
    with p.layout("planning_run").new_run(spark) as run:
        J.ingest_workbooks(spark, p.cells, run, p.settings)
        inputs = J.stored_inputs(spark, run, p.settings)
        J.forecast_baseline(spark, inputs, p.factors, run)
        J.forecast_scenarios(spark, inputs, p.scenarios, run, p.settings)
        load_status = spark.read.parquet(run.path("load_status"))
        failures = spark.read.parquet(run.path("baseline_skipped"))
        ran = spark.read.parquet(run.path("scenario_reasons")).filter(F.col("reason").isNull())
        status = R.run_status(load_status.select("workbook_id", "status"), failures,
                              ran.select("scenario_id", "workbook_id"))
        J.write_table(status, run.path("run_status"))
    return J.read_stored(spark, run.path("run_status"), status)
