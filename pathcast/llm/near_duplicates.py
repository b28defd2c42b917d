"""Near-duplicate documents by bottom-k sketches of their word shingles.

1. One hash function turns a document's distinct shingles into numbers; the
   ``SKETCH`` smallest are its sketch, halved so that they keep their order as
   signed numbers. Documents with equal sets form a class
   and go on as one.
2. Sketch values have inverted lists of the classes that retain them. Two sets with
   a Jaccard similarity of 0.8 share at least ``SURELY_SHARED`` of 64 values but for
   a chance below one in ten million, so each class can leave its longest lists and
   still meets every partner under some pair of values. Common phrases thus give
   no candidates, and neither do single values that unlike texts share by chance.
3. Classes that share a list form neighbourhoods. Where one has two members only,
   the union sketch of the pair estimates its similarity and drops clear misses.
4. All others are confirmed on the full shingle sets of the whole texts, within
   each neighbourhood. Links join components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcast.llm.set_links import linked_components, neighbourhoods
from pathcast.llm.text import WordHashes, mix, shingle_set, sliced_rows

SKETCH = 64
SURELY_SHARED = 32

# Groups of sketch values; lists are kept for pairs of values of one group.
VALUE_GROUPS = 16

# A union-sketch estimate this far under the threshold is over five standard deviations away.
ESTIMATE_MARGIN = 0.3


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, n_shingles, set_id, sketch)`` of every document; no words give an empty sketch."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in sliced_rows(batches):
            out = []
            for doc_id, text in batch:
                shingles = shingle_set(hashes, text, shingle_words)
                out.append((doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                            (shingles[:SKETCH] >> np.uint64(1)).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(zip(*out), (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())))],
                ["doc_id", "n_shingles", "set_id", "sketch"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        sketch, "doc_id long, n_shingles long, set_id binary, sketch array<long>")


def inverted_lists(classes: DataFrame, similarity: float) -> DataFrame:
    """``(value, doc_id)``: the lists in which each class looks for partners.

    Similar classes share ``SURELY_SHARED`` retained values or, if small, the part
    of them that ``similarity`` demands. Each leaves its longest lists until
    ``VALUE_GROUPS + 1`` shared values are certain to remain. Two of these are in one
    group of values, so classes are listed under pairs of values of a group. Classes
    too small for this are listed under single values, and so are all that can be
    similar to them.
    """
    values = classes.select("doc_id", "n_shingles", F.explode("sketch").alias("value"))
    lengths = values.groupBy("value").agg(F.count("*").alias("length")).filter("length > 1")
    by_length = Window.partitionBy("doc_id").orderBy(F.desc("length"), "value")
    shared = F.least(F.lit(SURELY_SHARED), F.ceil(F.col("n_shingles") * similarity))
    ranked = values.join(lengths, "value").withColumn("rank", F.row_number().over(by_length)).withColumn("shared", shared)
    small = math.ceil((VALUE_GROUPS + 1) / similarity ** 2)
    single = ranked.filter((F.col("n_shingles") <= small) & (F.col("rank") >= F.col("shared"))).select("value", "doc_id")
    kept = ranked.filter(F.col("rank") >= F.col("shared") - VALUE_GROUPS).filter(F.col("shared") > VALUE_GROUPS).groupBy("doc_id").agg(
        F.collect_list("value").alias("kept"))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("kept")
            owner = np.repeat(batch.column("doc_id").to_numpy(), lists.value_lengths().to_numpy())
            value = lists.flatten().to_numpy().view(np.uint64)
            group = value % np.uint64(VALUE_GROUPS)
            order = np.lexsort((value, group, owner))
            owner, value, group = owner[order], value[order], group[order]
            for step in range(1, len(value)):
                same = (owner[step:] == owner[:-step]) & (group[step:] == group[:-step])
                if not same.any():
                    break
                pairs = mix(mix(value[:-step][same]) + value[step:][same])
                yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(owner[step:][same])], ["value", "doc_id"])

    return single.unionByName(kept.mapInArrow(pair, "value long, doc_id long"))


def estimated(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Drop pairs whose union sketch shows them to be clearly less similar."""
    a = classes.select(F.col("doc_id").alias("a"), F.col("sketch").alias("sketch_a"))
    b = classes.select(F.col("doc_id").alias("b"), F.col("sketch").alias("sketch_b"))
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), "union"))
    return (pairs.join(a, "a").join(b, "b").withColumn("union", union)
            .filter(shared >= F.size("union") * F.lit(similarity - ESTIMATE_MARGIN)).select("a", "b"))


def likely_neighbourhoods(near: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Leave out neighbourhoods of two classes that their union sketch shows to differ."""
    sizes = near.groupBy("pivot").agg(F.count("*").alias("members"), F.max("doc_id").alias("b"))
    pairs = estimated(sizes.filter("members = 2").select(F.col("pivot").alias("a"), "b"), classes, similarity)
    likely = pairs.select(F.col("a").alias("pivot")).unionByName(sizes.filter("members > 2").select("pivot"))
    return near.join(likely, "pivot", "left_semi")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    Words are split at ASCII white space after lower-casing A-Z. Documents are
    linked when their sets of distinct ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``similarity``; a text of fewer words is one
    shingle. ``component_id`` is the smallest document reachable over links and
    ``kept`` marks that document. Null, empty and blank texts have no shingles
    and stand alone. Rows repeating a ``doc_id`` each get a row; they must agree
    in their text. Other columns are ignored; an empty table gives no rows.
    """
    sketched = sketches(docs, shingle_words).checkpoint()
    filled = sketched.filter("n_shingles > 0")
    classes = filled.groupBy("set_id").agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("first"))
    members = classes.select("set_id", "first.*").checkpoint()
    near = neighbourhoods(inverted_lists(members, similarity).checkpoint()).distinct().checkpoint()
    components = linked_components(likely_neighbourhoods(near, members, similarity), members.select("doc_id", "n_shingles"), docs,
                                   shingle_words, round(100 * similarity))

    of_class = members.join(components, "doc_id", "left").select(
        "set_id", F.coalesce("component", "doc_id").alias("component"))
    return (sketched.join(of_class, "set_id", "left")
            .withColumn("component_id", F.coalesce("component", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))
