"""Cell-reading and arithmetic expressions."""

import math

from pyspark.sql import functions as F

from pathcast.functions.values import (cell_int, clean_sum, normalize_name, number_text, parse_decimal,
                                       safe_divide)


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


def test_number_text(spark):
    for value, text in [(2025.0, "2025"), (2031.7, "2031.7"), (-3.0, "-3"), (0.5, "0.5"), (0.0, "0"), (100.0, "100"),
                        (12345678.5, "12345678.5"), (0.00025, "0.00025"), (-1e15, "-1000000000000000"), (1e22, "1" + "0" * 22)]:
        assert one(spark, number_text, value, "v double") == text
    assert one(spark, number_text, None, "v double") is None


def test_parse_decimal(spark):
    cases = {"2025": 2025.0, " 2031.7 ": 2031.7, "2e3": 2000.0, "+5": 5.0, ".5": 0.5, "FY2031": None,
             "": None, "2025d": None, "NaN": None, "Infinity": None, "1 000": None}
    for text, value in cases.items():
        assert one(spark, parse_decimal, text, "v string") == value, text


def test_cell_int_truncates_toward_zero(spark):
    df = spark.createDataFrame([("-7.9", None), (None, 2031.7), ("3", None), ("9e20", None), (None, None)],
                               "t string, n double")
    got = [r.i for r in df.select(cell_int(F.col("t"), F.col("n")).alias("i")).collect()]
    assert got == [-7, 2031, 3, None, None]


def test_normalize_name_unicode_spaces(spark):
    assert one(spark, normalize_name, "Demand  Scaling", "v string") == "Demand_Scaling"
    assert one(spark, normalize_name, "Demand Scaling", "v string") == "Demand_Scaling"
    assert one(spark, normalize_name, " Stock\tTurnover", "v string") == "_Stock_Turnover"


def test_safe_divide(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-2.0, 0.0), (0.0, 0.0), (None, 1.0), (6.0, 3.0)], "n double, d double")
    got = [r.q for r in df.select(safe_divide(F.col("n"), F.col("d")).alias("q")).collect()]
    assert got[0] == math.inf and got[1] == -math.inf and math.isnan(got[2])
    assert got[3] is None and got[4] == 2.0


def test_clean_sum(spark):
    df = spark.createDataFrame([(1, 1.0), (1, float("nan")), (1, None), (2, None), (3, math.inf), (3, -math.inf)],
                               "g int, x double")
    got = {r.g: r.s for r in df.groupBy("g").agg(clean_sum(F.col("x")).alias("s")).collect()}
    assert got[1] == 1.0 and got[2] == 0.0 and math.isnan(got[3])
