"""Mix sources to target weights by repeating documents a Poisson number of times."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.operators.relational import bounded_broadcast

SEED = 20_240_229


def repetition_rates(docs: DataFrame, weights: Mapping[str | None, float] | None, size: float) -> DataFrame:
    """``(source, rate)``: how often each document of a source is to appear on average.

    Rates come from the counts of all documents: ``size`` times as many come out
    as go in, shared among the sources by weight.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        counts = counts.withColumn("weight", F.lit(1.0))
    else:
        given = docs.sparkSession.createDataFrame(
            [(source, float(weight)) for source, weight in weights.items()], "of_source string, weight double")
        counts = counts.join(F.broadcast(given), F.col("source").eqNullSafe(F.col("of_source")), "left").fillna(
            0.0, "weight")
    totals = counts.agg(F.sum("n").alias("all_n"), F.sum("weight").alias("all_weight"))
    return counts.join(F.broadcast(totals)).filter("all_weight > 0").select(
        "source", (F.lit(float(size)) * F.col("all_n") * F.col("weight") / F.col("all_weight") / F.col("n")).alias("rate"))


def _with_distribution(rates: DataFrame) -> DataFrame:
    """Add ``cdf``: the chance of at most 0, 1, 2, ... copies, up to where it no longer grows."""
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 20).cast("int")
    steps = rates.filter("rate > 0").select("source", "rate", F.posexplode(F.sequence(F.lit(0), last)).alias("i", "k"))
    # log k! by Stirling's series, exact to twelve digits from 8 on; smaller ones from the factorial itself
    k = F.col("k").cast("double")
    large = k * F.log(k) - k + F.log(2 * F.pi() * k) / 2 + 1 / (12 * k) - 1 / (360 * k ** 3) + 1 / (1260 * k ** 5)
    log_factorial = F.when(F.col("k") < 16, F.log(F.factorial(F.least("k", F.lit(16))).cast("double"))).otherwise(large)
    chance = F.exp(k * F.log("rate") - F.col("rate") - log_factorial)
    chances = steps.groupBy("source", "rate").agg(F.array_sort(F.collect_list(F.struct("k", chance.alias("p")))).alias("p"))
    start = F.struct(F.lit(0.0).alias("total"), F.array().cast("array<double>").alias("cdf"))
    return chances.select(F.col("source").alias("of_source"), F.aggregate(
        "p", start, lambda acc, step: F.struct(
            (acc.total + step.p).alias("total"), F.array_append(acc.cdf, acc.total + step.p).alias("cdf")),
        lambda acc: acc.cdf).alias("cdf"))


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, size: float = 1.0,
                seed: int = SEED) -> DataFrame:
    """The documents repeated so that sources reach their target weights, in one global random order.

    ``weights`` gives each source its share of the output rows (they need not
    sum to one; a source left out gets none); without it all sources weigh the
    same. Each document draws its number of copies from a Poisson distribution
    with its source's rate, by inverting the distribution at a number hashed from
    ``doc_id`` and ``seed``: reruns and retried tasks draw the same. Result: the
    columns of ``docs`` and ``copy_number`` (from 1; it replaces a column of that
    name). A null source is a source of its own. Repeated rows draw alike. An
    empty table gives no rows.
    """
    columns = [c for c in docs.columns if c != "copy_number"]
    rates = bounded_broadcast(_with_distribution(repetition_rates(docs, weights, size)).checkpoint())
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "document.doc_id"), 11) / F.lit(2.0 ** 53))
    # copies = how many entries of the distribution lie at or below the draw
    drawn = (docs.select(F.struct(*columns).alias("document"))
             .join(rates, F.col("document.source").eqNullSafe(F.col("of_source")))
             .withColumn("draw", draw)
             .withColumn("copies", F.size("cdf") + 1 - F.array_position(
                 F.reverse(F.array_sort(F.array_append("cdf", F.col("draw")))), F.col("draw"))))
    copies = drawn.filter("copies > 0").select("document", F.explode(
        F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy_number"))
    place = F.xxhash64(F.lit(seed + 1), "document.doc_id", "copy_number")
    return (copies.withColumn("place", place).repartition("place").sortWithinPartitions("place")
            .select("document.*", "copy_number"))
