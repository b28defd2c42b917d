"""Relational helpers shared by the model: null-safe joins, tagged unions, bounded broadcasts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup table may have and still be broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                   exact: Sequence[str] = ()) -> DataFrame:
    """Join on ``exact`` keys with ``=`` and on ``keys`` with ``<=>``, keeping one copy of each key.

    ``exact`` keys are never null (such as ``workbook_id``); they are passed with
    ``=`` so that Spark can use them to partition the join. The result carries the
    left side's key columns, then the other columns of both sides.
    """
    keys = list(keys)
    exact = list(exact)
    renamed = right
    for k in keys + exact:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    conds = [left[k] == renamed[f"__r_{k}"] for k in exact]
    conds += [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    cond = reduce(lambda a, b: a & b, conds)
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"__r_{k}" for k in keys + exact])


def tagged_union(frames: dict[str, DataFrame], tag: str) -> DataFrame:
    """Stack frames by column name, tagging each row with the name of its frame."""
    tagged = [df.withColumn(tag, F.lit(name)) for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The count is one cheap action over a lookup table. A larger table is left to
    the optimizer, which plans a shuffle join instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def deal(rows: DataFrame, salt_column: str) -> DataFrame:
    """Deal the rows of each workbook over ``salts`` tasks by ``salt_column`` (such as the climate zone).

    Adds ``salt``, the task. Joins and groupings whose keys include the workbook and
    the salt work on the rows where they are. Rows that have a salt stay as they are.
    """
    if "salt" in rows.columns:
        return rows
    return rows.withColumn("salt", F.pmod(F.xxhash64(salt_column), "salts")).repartition("workbook_id", "salt")


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str], exact: Sequence[str], salt_column: str,
                how: str = "inner") -> DataFrame:
    """``null_safe_join`` that deals the rows of one workbook over several tasks.

    Both sides have ``salts``, the number of tasks, alike in all rows that can
    match. Rows of ``big`` are dealt by ``salt_column``, once for any number of such
    joins, and rows of ``small`` are repeated for each task, where they are looked up
    without sorting ``big``. The result keeps ``big``'s ``salts`` and ``salt``.
    Valid for joins that keep ``big``'s rows: inner, left, semi and anti.
    """
    repeated = small.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1))).drop(
        "salts").repartition("workbook_id", "salt")
    return null_safe_join(deal(big, salt_column), repeated.hint("shuffle_hash"), keys, how, exact=[*exact, "salt"])
