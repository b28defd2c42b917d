"""Releasing plan results: each plan's emissions from its best revision that passes every check."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathcast.plans.uploads import PLAN, current_revisions, distinct_uploads, rank_struct


class FailedCheck(ValueError):
    """A check found something, and the run was told to stop at that."""


def require_empty(violations: DataFrame, message: str, *order: str) -> None:
    """Stop with the ``message`` column of the first row by ``order``, if there is any row."""
    first = violations.orderBy(*order).select(message).first()
    if first is not None:
        raise FailedCheck(first[0])


def released_results(uploads: DataFrame, emissions: DataFrame) -> DataFrame:
    """One row per released upload and year of its workbook's baseline emissions.

    A plan releases its highest-ranked upload whose workbook has emissions.
    ``is_current`` is false where a higher-ranked upload was held back.
    """
    uploads = distinct_uploads(uploads)
    passed = uploads.join(emissions.select("workbook_id").distinct(), "workbook_id", "left_semi")
    current = current_revisions(uploads).select(*PLAN, F.col("upload_id").alias("current_id"))
    released = current_revisions(passed).join(current, PLAN)
    return released.join(emissions, "workbook_id").select(
        *PLAN, "upload_id", "workbook_id", "revision", "year", "emissions", (F.col("upload_id") == F.col("current_id")).alias("is_current"))


def held_back(uploads: DataFrame, released: DataFrame, status: DataFrame, messages: DataFrame) -> DataFrame:
    """Uploads that outrank their plan's released one, with the check that failed and its message.

    All uploads of a plan without a release are held back. A workbook without
    cells has the status ``undecoded``.
    """
    uploads = distinct_uploads(uploads)
    chosen = released.select("upload_id").distinct()
    best = uploads.join(chosen, "upload_id", "left_semi").select(*PLAN, rank_struct().alias("released"))
    above = uploads.withColumn("rank", rank_struct()).join(best, PLAN, "left").filter("released is null or rank > released")
    found = above.join(status.select("workbook_id", "status"), "workbook_id", "left").join(
        messages.select("workbook_id", "message"), "workbook_id", "left").withColumn("status", F.coalesce("status", F.lit("undecoded")))
    return found.select(*PLAN, "upload_id", "workbook_id", "revision", "status", F.coalesce("message", F.concat(
        F.lit("Workbook "), "workbook_id", F.lit(" failed: "), "status")).alias("message"))


def release(released: DataFrame, held: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Store a release and return it as stored.

    Results and the report of held-back uploads go to a folder of their own; adding
    its name to the list of releases is the last step. A run that stops before leaves
    the earlier release as it was for every plan, and a rerun replaces it as a whole.
    In strict mode any held-back upload stops the run with its message, and nothing
    is released.
    """
    spark = released.sparkSession
    if strict:
        require_empty(held, "message", *PLAN, "upload_id")
    name = uuid.uuid4().hex
    released.write.parquet(f"{path}/{name}/results")
    held.write.parquet(f"{path}/{name}/held_back")
    spark.range(1).select(F.lit(name).alias("name"), F.current_timestamp().alias("released_at")).coalesce(1).write.mode(
        "append").parquet(f"{path}/releases")
    return latest_release(spark, path)


def latest_release(spark: SparkSession, path: str, table: str = "results") -> DataFrame:
    """``results`` or ``held_back`` of the last complete release."""
    name = spark.read.parquet(f"{path}/releases").orderBy(F.desc("released_at"), "name").first()["name"]
    return spark.read.parquet(f"{path}/{name}/{table}")


def forecast_history(uploads: DataFrame, emissions: DataFrame) -> DataFrame:
    """Released emissions of all plans together, as they stood at the end of each month (UTC) with uploads.

    A month knows the uploads received before its end, so a late upload counts from
    its receipt, and later ones never change an earlier month. ``revision_change`` is
    what plans changed by that had a finite value for the year in the month before too.
    Only the months themselves are read by the driver; a plan has one row per month.
    """
    received = F.to_utc_timestamp("received_at", F.current_timezone())
    uploads = distinct_uploads(uploads).withColumn("month", F.trunc(received, "month"))
    found = [row["month"] for row in uploads.select("month").distinct().orderBy("month").collect()]
    months = F.array(*(F.lit(month) for month in found)).cast("array<date>")

    passed = uploads.join(emissions.select("workbook_id").distinct(), "workbook_id", "left_semi")
    in_order = Window.partitionBy(*PLAN).orderBy("n")
    best = passed.groupBy(*PLAN, F.array_position(months, F.col("month")).alias("n")).agg(F.max(rank_struct()).alias("rank"))
    standing = best.select(
        *PLAN, "n", F.max("rank").over(in_order)["workbook_id"].alias("workbook_id"),
        F.coalesce(F.lead("n").over(in_order) - 1, F.lit(len(found)).cast("long")).alias("last"))

    value = F.col("emissions")
    finite = emissions.filter(value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf")))
    rows = standing.select(*PLAN, "workbook_id", F.explode(F.sequence("n", "last")).alias("n")).join(finite, "workbook_id")
    of_year = Window.partitionBy(*PLAN, "year").orderBy("n")
    change = F.when(F.lag("n").over(of_year) == F.col("n") - 1, value - F.lag("emissions").over(of_year))
    return rows.withColumn("change", change).groupBy("n", "year").agg(
        F.sum("emissions").alias("emissions"), F.count("*").alias("n_plans"),
        F.coalesce(F.sum("change"), F.lit(0.0)).alias("revision_change")).select(
        F.get(months, (F.col("n") - 1).cast("int")).alias("month"), "year", "emissions", "n_plans", "revision_change")
