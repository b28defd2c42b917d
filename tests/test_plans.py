"""Physical plans stay JVM-side and avoid pair-producing joins."""

import os

import pytest

from pathcast import queries as Q
from pathcast import session
from pathcast.plans import baseline as B
from pathcast.plans.workbooks import WorkbookLoad
from pathcast.session import set_join_conf
from pathcast.sources.tables import read_cells

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["annual_emissions", "scenario_consumption", "stock_series", "unpivot_years",
                                  "zone_service_need_share", "revision_diff", "check_join_cardinality"])
def test_plan_has_no_pairs_or_python(spark, data_dir, name):
    plan = physical(getattr(Q, name)(spark, os.path.join(data_dir, "sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan, (name, word)


def test_cell_scan_prunes_columns_and_pushes_sheet_filter(spark, data_dir):
    from pathcast.sources.tables import read_cells
    from pyspark.sql import functions as F
    cells = read_cells(spark, os.path.join(data_dir, "sf0.001"))
    plan = physical(cells.filter(F.col("sheet") == "Input_Params").select("workbook_id", "row_num"))
    assert "PushedFilters: [IsNotNull(sheet), EqualTo(sheet,Input_Params)]" in plan
    assert "ReadSchema: struct<workbook_id:bigint,sheet:string,row_num:int>" in plan


def test_baseline_joins_keep_dealt_rows_in_place(spark):
    set_join_conf(spark)
    stock = spark.sql("select 1L workbook_id, 'Homes' stock_name, 'Z1' climate_zone, 2025 year, 2D stock_value, 3 salts")
    scaling = spark.sql("select 1L workbook_id, 'Heat' demand, 'Heating' service_demand, 'Z1' climate_zone, 'Homes' stock_name, "
                        "2025 year, 3D scale, 3 salts")
    mix = spark.sql("select 1L workbook_id, 'Heating' service_demand, 'Gas' fuel_type, 2025 year, 0.5D share, 3 salts")
    allocation = B.fuel_allocation(B.service_need(stock, scaling, "Homes"), mix)
    consumption = B.fuel_consumption(allocation, mix.withColumnRenamed("share", "base_efficiency"))
    assert "ENSURE_REQUIREMENTS" not in physical(consumption)
    assert [r.consumption_mmbtu for r in consumption.collect()] == [6.0]


def test_shuffles_get_partitions_for_their_cells(spark, data_dir, monkeypatch):
    cells = read_cells(spark, os.path.join(data_dir, "sf0.001"))
    monkeypatch.setattr(session, "CELLS_PER_PARTITION", 1000)
    WorkbookLoad(cells).pieces
    partitions = int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum"))
    session.fit_partitions(spark, 0)
    assert partitions * 1000 >= cells.count() > 4000


def test_emissions_change_reads_the_cells_once(spark, data_dir):
    change = Q.emissions_change_vs_base_year(spark, os.path.join(data_dir, "sf0.001"))
    assert "sheet_cells" not in physical(change)  # emissions are stored, not computed again for the base year
