"""Dealing large sheets and workbooks over several tasks must not change any result."""

import math
import os

from pathcast.plans import baseline as B
from pathcast.plans import scenario as S
from pathcast.plans import workbooks as W
from pathcast.plans.series import ModelInputs
from pathcast.plans.workbooks import ModelSettings, WorkbookLoad
from pathcast.sources.tables import read_cells, read_scenarios


def results(spark, folder):
    """Every kind of row that a load and the model's joins give, by result."""
    load, settings = WorkbookLoad(read_cells(spark, folder)), ModelSettings()
    inputs = ModelInputs.from_load(load)
    need = B.service_need(inputs["stock_series"], inputs["demand_scaling_series"])
    start = S.starting_market_share(inputs["tech_characteristics"], inputs["fuel_mix_series"], settings.base_year)
    forecast = S.saturation_forecast(S.adoption_ramp(read_scenarios(spark, folder), settings), start, inputs.loaded_workbooks)
    frames = {
        "status": load.load_status, "mixed": load.mixed_year_cells(), "long": load.unpivot_years(),
        "fuel": B.baseline_consumption(inputs), "share": B.zone_service_need_share(need),
        "energy": S.scenario_consumption(S.technology_energy(forecast, need, inputs["tech_efficiency_series"])),
        "unmatched": B.unmatched_join_rows(*(inputs[name] for name in (
            "stock_series", "demand_scaling_series", "fuel_mix_series", "baseline_efficiency_series")))}
    salts = inputs["stock_series"].agg({"salts": "max"}).first()[0]
    return salts, {name: sorted((tuple(row) for row in frame.collect()), key=repr) for name, frame in frames.items()}


def same(a, b):
    return a == b or isinstance(a, float) and isinstance(b, float) and (
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or math.isnan(a) and math.isnan(b))


def test_pieces_and_salts_give_same_results(spark, data_dir, monkeypatch):
    folder = os.path.join(data_dir, "sf0.001")
    salts, whole = results(spark, folder)
    assert salts == 1
    monkeypatch.setattr(W, "PIECE_ROWS", 7)
    monkeypatch.setattr(W, "CELLS_PER_SALT", 500)
    salts, dealt = results(spark, folder)
    assert salts > 3
    for name, rows in whole.items():
        key = lambda row: repr([v for v in row if not isinstance(v, float)])
        assert len(rows) == len(dealt[name]), name
        for a, b in zip(sorted(rows, key=key), sorted(dealt[name], key=key)):
            assert all(map(same, a, b)), (name, a, b)
