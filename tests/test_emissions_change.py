from pathcast.plans.scenario import emissions_change


def test_change_and_ratio(spark):
    scenario = spark.createDataFrame([(1, 7, 2025, 3.0), (1, 7, 2026, 3.0), (2, 8, 2025, 1.0)],
                                     "scenario_id long, workbook_id long, year int, emissions double")
    baseline = spark.createDataFrame([(7, 2025, 6.0), (8, 2025, 0.0), (7, 2030, 5.0)],
                                     "workbook_id long, year int, emissions double")
    assert {tuple(r) for r in emissions_change(scenario, baseline).collect()} == {
        (1, 7, 2025, 3.0, 6.0, -3.0, 0.5), (1, 7, 2026, 3.0, None, None, None), (2, 8, 2025, 1.0, 0.0, 1.0, None)}
