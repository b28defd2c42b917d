"""Whole jobs that store their results: ingest, baseline forecast, scenario forecast and the planning run.

Every run writes its tables to a folder of its own, partitioned by workbook,
and is listed as complete by one last small write. So a workbook that changed its
status, or lost a table, is only where the latest run put it, and a run that stops
leaves the one before as it was. Each stage reads the previous stage's stored
tables, which also cuts the lineage of the long check plans. Old runs stay; remove
them when nobody reads them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcast.plans import baseline as B
from pathcast.plans import scenario as S
from pathcast.plans.series import (SERIES, STOCK_TURNOVER, TECH_CHARACTERISTICS, ModelInputs, series_schema,
                                   identifier_headers, static_schema, typed_series)
from pathcast.plans.workbooks import ModelSettings, WorkbookLoad
from pathcast.sources.tables import WORKBOOK_PARTITION, workbook_partition


def write_by_workbook(df: DataFrame, path: str, extra_partitions: tuple[str, ...] = (), in_place: bool = False) -> None:
    """Write a new table, partitioned by workbook.

    Workbooks share a fixed number of partitions, so that the number of files grows
    with the rows and not with the workbooks. The ``rebalance`` hint lets adaptive
    execution split a large partition over several tasks before the write. Rows read
    from such a table are together already; ``in_place`` writes them without a shuffle.
    """
    keys = [*extra_partitions, WORKBOOK_PARTITION]
    rows = df.withColumn(WORKBOOK_PARTITION, workbook_partition())
    (rows if in_place else rows.hint("rebalance", *keys)).write.partitionBy(*keys).parquet(path)


def write_workbook_folders(df: DataFrame, path: str) -> None:
    """Write a new table as one folder per workbook, for readers that take workbooks one by one."""
    df.hint("rebalance", "workbook_id").write.partitionBy("workbook_id").parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Replace a small whole table (statuses, reports)."""
    df.write.mode("overwrite").parquet(path)


def read_stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a stored table back with the schema and column order of the frame that wrote it."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


class JobLayout:
    """Folder layout of a job, or of one of its runs, under a shared output folder."""

    def __init__(self, root: str):
        self.root = root

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    @contextmanager
    def new_run(self, spark: SparkSession) -> Iterator[JobLayout]:
        """A fresh folder for one run, listed as complete if nothing fails inside the block."""
        name = uuid.uuid4().hex
        yield JobLayout(self.path(name))
        spark.range(1).select(F.lit(name).alias("name"), F.current_timestamp().alias("completed_at")).coalesce(
            1).write.mode("append").parquet(self.path("runs"))

    def latest_run(self, spark: SparkSession) -> JobLayout:
        """The last complete run."""
        runs = spark.read.parquet(self.path("runs"))
        return JobLayout(self.path(runs.orderBy(F.desc("completed_at"), "name").first()["name"]))


# ---------------------------------------------------------------------- ingest
def ingest_workbooks(spark: SparkSession, cells: DataFrame, layout: JobLayout,
                     settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Load every landed workbook, store its tables and quarantine the ones that fail.

    Stored: ``load_status``; ``long_values`` (one long table per table name,
    partitioned by workbook, with each row's identifier cells); one typed table
    per series, projected from its table's partition, and per static sheet (all
    years); ``quarantine`` (cells of failing workbooks with their status).
    Returns the long rows of loaded workbooks.
    """
    load = WorkbookLoad(cells, settings)
    status = load.load_status
    write_table(status, layout.path("load_status"))
    stored_status = read_stored(spark, layout.path("load_status"), status)
    loaded = stored_status.filter(F.col("status") == "ok").select("workbook_id")

    failing = stored_status.filter(F.col("status") != "ok").select("workbook_id", "status")
    write_by_workbook(cells.join(failing, "workbook_id"),
                      layout.path("quarantine"))

    headers = identifier_headers()
    spec = load.identifier_spec(headers, load.valid_entries.join(loaded, "workbook_id", "left_semi"))
    long_rows = load.long_from_spec(spec, headers).select(
        "workbook_id", "table_name", "row_num", "year", "value", "salts", "ids")
    write_by_workbook(long_rows, layout.path("long_values"), extra_partitions=("table_name",))
    stored_long = read_stored(spark, layout.path("long_values"), long_rows)

    for name in SERIES:
        # Each typed table reads only its own table_name partition of the stored long rows.
        write_by_workbook(typed_series(stored_long, name), layout.path("series", name), in_place=True)
    for sheet, text, numbers in (TECH_CHARACTERISTICS, STOCK_TURNOVER):
        typed = load.static_table(sheet, text, numbers, loaded_only=False).join(loaded, "workbook_id", "left_semi")
        write_by_workbook(typed, layout.path("static", sheet))
    return stored_long.join(loaded, "workbook_id", "left_semi").drop("ids", "salts")


def _read_schema(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stored_inputs(spark: SparkSession, layout: JobLayout,
                  settings: ModelSettings = ModelSettings()) -> ModelInputs:
    """Model inputs read from an ingest's stored tables (horizon applied where the model needs it)."""
    status = spark.read.parquet(layout.path("load_status"))
    loaded = status.filter(F.col("status") == "ok").select("workbook_id")
    tables = {}
    for name, spec in SERIES.items():
        df = _read_schema(spark, layout.path("series", name), series_schema(name))
        if spec.horizon_only:
            df = df.filter(settings.in_horizon(F.col("year")))
        tables[name] = df.join(loaded, "workbook_id", "left_semi")
    for key, (sheet, text, numbers) in (("tech_characteristics", TECH_CHARACTERISTICS),
                                        ("stock_turnover", STOCK_TURNOVER)):
        tables[key] = _read_schema(spark, layout.path("static", sheet), static_schema(text, numbers))
    return ModelInputs(tables, loaded, settings)


# -------------------------------------------------------------------- baseline
def forecast_baseline(spark: SparkSession, inputs: ModelInputs, factors: DataFrame,
                      layout: JobLayout, failures: DataFrame | None = None) -> DataFrame:
    """Check each loaded workbook's baseline inputs, then store fuel consumption and annual emissions.

    ``failures`` are those of the checks, if they are known already.

    Stored: ``baseline_skipped`` (workbook, failed check); ``fuel_consumption``
    and ``annual_emissions`` partitioned by workbook. Returns the stored
    emissions of the workbooks computed in this run.
    """
    failures = B.baseline_failures(inputs) if failures is None else failures
    write_table(failures, layout.path("baseline_skipped"))
    skipped = read_stored(spark, layout.path("baseline_skipped"), failures).select("workbook_id")
    computed = inputs.loaded_workbooks.join(skipped, "workbook_id", "left_anti")
    write_table(computed, layout.path("baseline_computed"))
    computed = read_stored(spark, layout.path("baseline_computed"), computed)

    consumption = B.baseline_consumption(inputs).join(computed, "workbook_id", "left_semi")
    write_by_workbook(consumption, layout.path("fuel_consumption"))
    stored = read_stored(spark, layout.path("fuel_consumption"), consumption).join(computed, "workbook_id", "left_semi")
    emissions = B.annual_emissions(stored, factors)
    write_by_workbook(emissions, layout.path("annual_emissions"))
    return read_stored(spark, layout.path("annual_emissions"), emissions).join(computed, "workbook_id", "left_semi")


# ------------------------------------------------------------------- scenarios
def forecast_scenarios(spark: SparkSession, inputs: ModelInputs, scenarios: DataFrame, layout: JobLayout,
                       settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Check and run every adoption scenario whose workbook has a stored baseline.

    Stored: ``scenario_skipped`` (scenario, workbook, reason) and
    ``scenario_consumption`` partitioned by workbook. Returns the stored rows of
    the scenarios that ran.
    """
    computed = spark.read.parquet(layout.path("baseline_computed"))
    cardinality = S.check_join_cardinality(scenarios, inputs.loaded_workbooks,
                                           inputs["tech_efficiency_series"], settings)
    reasons = S.scenario_failures(scenarios, computed, cardinality)
    write_table(reasons, layout.path("scenario_reasons"))
    reasons = read_stored(spark, layout.path("scenario_reasons"), reasons)
    running = reasons.filter(F.col("reason").isNull()).select("scenario_id", "workbook_id")

    need = B.service_need(inputs["stock_series"], inputs["demand_scaling_series"])
    start = S.starting_market_share(inputs["tech_characteristics"], inputs["fuel_mix_series"], settings.base_year)
    ramp = S.adoption_ramp(scenarios.join(running, ["scenario_id", "workbook_id"], "left_semi"), settings)
    forecast = S.saturation_forecast(ramp, start, computed)
    energy = S.technology_energy(forecast, need, inputs["tech_efficiency_series"])
    consumption = S.scenario_consumption(energy)
    write_by_workbook(consumption, layout.path("scenario_consumption"))
    return read_stored(spark, layout.path("scenario_consumption"), consumption).join(
        running, ["scenario_id", "workbook_id"], "left_semi")


def scenario_skipped(spark: SparkSession, layout: JobLayout) -> DataFrame:
    return spark.read.parquet(layout.path("scenario_reasons")).filter(F.col("reason").isNotNull())
