import math
from collections import Counter

from pyspark.sql import functions as F

from pathcast.llm.mixing import SEED, mix_sources

SCHEMA = "doc_id long, text string, source string, copy_number string"


def made_up_rows():
    """Invented rows: a large, a small and a missing source, and a clashing column."""
    sources = ["big"] * 900 + ["small"] * 12 + [None] * 88
    return [(i, None if i % 7 == 0 else f"t{i}", source, "clash") for i, source in enumerate(sources)]


def inverse_poisson(rate, draw):
    copies, chance = 0, math.exp(-rate)
    total = chance
    while total <= draw:
        copies += 1
        chance *= rate / copies
        total += chance
    return copies


def test_copies_invert_the_distribution(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    weights = {"big": 1, "small": 2, None: 1}
    got = mix_sources(docs, weights)
    assert got.columns == ["doc_id", "text", "source", "copy_number"]
    draws = {r.doc_id: r.u for r in docs.select("doc_id", (F.shiftrightunsigned(F.xxhash64(
        F.lit(SEED), "doc_id"), 11) / F.lit(2.0 ** 53)).alias("u")).collect()}
    rates = {"big": 250 / 900, "small": 500 / 12, None: 250 / 88}
    wanted = {i: inverse_poisson(rates[source], draws[i]) for i, _, source, _ in made_up_rows()}
    rows = got.collect()
    assert Counter(r.doc_id for r in rows) == Counter(wanted)
    assert len({(r.doc_id, r.copy_number) for r in rows}) == len(rows)
    shares = Counter(r.source for r in rows)
    assert 400 < shares["small"] < 600 and 190 < shares["big"] < 310


def test_source_without_weight_and_empty_table(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    assert {r.source for r in mix_sources(docs, {"small": 1}).collect()} == {"small"}
    assert mix_sources(docs, {"absent": 1}).count() == 0
    assert mix_sources(docs.limit(0)).count() == 0
