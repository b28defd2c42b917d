"""Links between similar shingle sets, confirmed on whole texts in tasks of bounded size.

Candidates come as inverted lists. The smallest document of a list is its pivot,
and a pivot with all documents that share a list with it is a neighbourhood. Any
two documents of one list meet in a neighbourhood, so comparing within
neighbourhoods finds every link, and no table of pairs arises: a task returns
only as many links as join its documents.

Small neighbourhoods share tasks. A large one is dealt to blocks, each compared
within itself and with some guides that all blocks get. What the links join by
then needs no more work; only documents outside of the neighbourhood's largest
component are compared with all of it, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathcast.llm.components import connected_components
from pathcast.llm.text import WordHashes, shingle_set
from pathcast.operators.relational import bounded_broadcast

# Shingles that one task compares.
TASK_SHINGLES = 1_000_000

# Documents of a large neighbourhood that each of its blocks is compared with.
GUIDES = 16

# Rows of (document, task) that are broadcast to fetch texts, some 20 MB; more are shuffled.
NEEDED_ROWS = 1_000_000

# Sides of a comparison that a document is on.
ROW, COLUMN, BOTH = 1, 2, 3


def neighbourhoods(lists: DataFrame) -> DataFrame:
    """``(pivot, doc_id)`` from inverted lists ``(value, doc_id)`` of any length."""
    pivots = lists.groupBy("value").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("length")).filter("length > 1")
    return lists.join(pivots, "value").select("pivot", "doc_id")


def short_neighbourhoods(lists: DataFrame) -> DataFrame:
    """The same from lists known to be short, which are sent over the network once."""
    members = Window.partitionBy("value")
    return lists.select("doc_id", F.min("doc_id").over(members).alias("pivot"), F.count("*").over(members).alias("length")).filter(
        "length > 1").select("pivot", "doc_id")


def similar_sets(sets: list[np.ndarray], others: list[np.ndarray], percent: int) -> Iterator[tuple[np.ndarray, int]]:
    """For each of ``others``, the places in ``sets`` of the sets that are similar to it."""
    sizes = np.array([len(s) for s in sets])
    held, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(held, kind="stable")
    held, owner = held[order], owner[order]
    for j, other in enumerate(others):
        low, high = np.searchsorted(held, other, "left"), np.searchsorted(held, other, "right")
        count = high - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        shared = np.bincount(owner[at], minlength=len(sets))
        yield np.flatnonzero(100 * shared >= percent * (sizes + len(other) - shared)), j


class Roots(dict):
    """Documents joined so far, each pointing at another one of its component."""

    def join(self, a: int, b: int) -> bool:
        """Join two components; False if they are one already."""
        a, b = self.of(a), self.of(b)
        self[a] = b
        return a != b

    def of(self, doc_id: int) -> int:
        while (above := self.setdefault(doc_id, doc_id)) != doc_id:
            self[doc_id] = doc_id = self.setdefault(above, above)
        return doc_id


def _compared(docs: DataFrame, placed: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` of documents ``placed`` in a ``task`` and ``pivot``, between rows and columns."""

    def compare(table: pa.Table) -> pa.Table:
        hashes, roots, known = WordHashes(), Roots(), {}
        pivots, ids, sides = (table.column(name).to_numpy() for name in ("pivot", "doc_id", "side"))
        texts, found = table.column("text"), []
        order = np.lexsort((ids, pivots))
        for group in np.split(order, np.flatnonzero(np.diff(pivots[order])) + 1) if len(order) else []:
            for k in group:
                if ids[k] not in known:
                    known[ids[k]] = shingle_set(hashes, texts[int(k)].as_py(), shingle_words)
            both = bool(np.all(sides[group] == BOTH))
            rows = group[1:] if both else group[sides[group] & ROW > 0]
            columns = group[:-1] if both else group[sides[group] & COLUMN > 0]
            if len(rows) and len(columns):
                for near, j in similar_sets([known[ids[k]] for k in columns], [known[ids[k]] for k in rows], percent):
                    a = int(ids[rows[j]])
                    found += [(a, int(b)) for b in ids[columns[near]] if b != a and roots.join(a, int(b))]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    needed = bounded_broadcast(placed.select("task", "pivot", "doc_id", "side").checkpoint(), NEEDED_ROWS)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(needed, "doc_id")
    return texts.groupBy("task").applyInArrow(compare, "a long, b long")


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), blocks).cast("int")


def _every(blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), blocks - 1))


def _open_blocks(large: DataFrame, components: DataFrame) -> DataFrame:
    """Documents outside of a neighbourhood's largest component, and all of it, dealt to pairs of blocks."""
    member = large.join(components, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    hubs = member.groupBy("pivot", "component").agg(F.count("*").alias("members")).groupBy("pivot").agg(
        F.max(F.struct("members", "component")).alias("hub"))
    outside = F.col("component") != F.col("hub.component")
    member = member.join(hubs, "pivot").withColumn("outside", outside)
    blocks = lambda load: F.ceil(2 * load / TASK_SHINGLES).cast("int")
    sizes = member.groupBy("pivot").agg(
        blocks(F.sum(F.when(F.col("outside"), F.col("n_shingles")))).alias("rows"), blocks(F.sum("n_shingles")).alias("columns"))
    dealt = member.join(sizes.filter("rows is not null"), "pivot")
    rows = dealt.filter("outside").withColumn("i", _block(F.col("rows"))).withColumn("j", _every(F.col("columns")))
    columns = dealt.withColumn("i", _every(F.col("rows"))).withColumn("j", _block(F.col("columns")))
    return rows.withColumn("side", F.lit(ROW)).unionByName(columns.withColumn("side", F.lit(COLUMN))).withColumn(
        "task", F.struct("pivot", "i", "j"))


def linked_components(near: DataFrame, sizes: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``(doc_id, component)`` of all linked documents but the smallest of each component.

    ``near`` has neighbourhoods and ``sizes`` the ``n_shingles`` of documents; two
    documents of a neighbourhood are linked if their sets of ``shingle_words``-word
    shingles have ``percent`` percent of their union in common.
    """
    near = near.join(sizes, "doc_id").checkpoint()
    loads = near.groupBy("pivot").agg(F.sum("n_shingles").alias("load"), F.count("*").alias("members")).checkpoint()
    tasks = 1 + (loads.agg(F.sum("load")).first()[0] or 0) // TASK_SHINGLES
    dealt = near.join(loads.withColumn("blocks", F.ceil(F.col("load") / TASK_SHINGLES).cast("int")), "pivot")
    is_large, none = F.col("blocks") > 1, F.lit(None).cast("int")
    small = dealt.filter(~is_large).withColumn("task", F.struct(
        F.pmod(F.xxhash64("pivot"), F.lit(tasks)).alias("pivot"), none.alias("i"), none.alias("j")))
    large = dealt.filter(is_large)
    guide = F.pmod(F.xxhash64("pivot", "doc_id"), F.ceil(F.col("members") / GUIDES)) == 0
    blocks = large.withColumn("i", F.explode(F.when(guide, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(_block(F.col("blocks")))))).withColumn("task", F.struct("pivot", "i", none.alias("j")))
    placed = small.unionByName(blocks.drop("i")).withColumn("side", F.lit(BOTH))
    components = connected_components(_compared(docs, placed, shingle_words, percent))
    open_blocks = _open_blocks(large, components).checkpoint()
    if open_blocks.isEmpty():
        return components
    more = _compared(docs, open_blocks, shingle_words, percent)
    return connected_components(components.select(F.col("doc_id").alias("a"), F.col("component").alias("b")).unionByName(more))
