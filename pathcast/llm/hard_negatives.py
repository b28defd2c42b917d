"""Hard negatives for contrastive training: close rows of another label, by exact search.

Vectors are rounded to whole numbers, so scores are exact inner products. Rows are
ordered along a Hilbert curve and stored as Parquet blocks of near rows, each with
a zone map: the smallest and largest value of every dimension. Interval arithmetic
turns an anchor and a zone map into the lowest and highest score that any row of
the block can have. Positives are searched in blocks that can beat what the
anchor's own block already gives, negatives in blocks that can fall into a window.

Anchors are sent to the blocks in batches of bounded size, and every task keeps
only the best rows per anchor and window.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathcast.operators.relational import bounded_broadcast
from pathcast.session import shared_dir

# Rows of one block, and anchors that are searched for in one pass over the blocks.
BLOCK_ROWS = 2048
ANCHORS_AT_ONCE = 20_000

# Dimensions with the widest spread that the curve runs through, and bits of each.
CURVE_DIMENSIONS = 16
CURVE_BITS = 4

# Scores computed side by side in one task.
SCORES_AT_ONCE = 1 << 20

# Stands for no score; real ones are larger. Its negative is a whole number of 64 bits, too.
NO_SCORE = -(2 ** 63) + 1
NO_ID = 2 ** 63 - 1


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of points with whole coordinates of ``bits`` bits.

    A coordinate's bit, from the highest on, says which half of the current cube a
    point is in. Where it is the upper half, the lower bits of the first coordinate
    are flipped, else exchanged with this one's, so that neighbouring cubes join.
    """
    x = cells.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        top, low = one << np.uint64(bit), (one << np.uint64(bit)) - one
        for axis in x:
            upper = (axis & top) > 0
            swap = np.where(upper, np.uint64(0), (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint64(bit)) & one > 0, (one << np.uint64(bit)) - one, np.uint64(0))
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << one | (axis >> np.uint64(bit)) & one
    return key


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact scores of each row of ``a`` with each row of ``b``, both whole numbers."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2 ** 53:  # floating point sums are exact up to here, and much faster
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest score of each anchor with any point between ``low`` and ``high``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    ends = lambda a, b: inner_products(up, a[None])[:, 0] + inner_products(down, b[None])[:, 0]
    return ends(low, high), ends(high, low)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, label, vector)`` of rows with a label and only finite components, as whole numbers."""
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.filter("label is not null and vec_id is not null").filter(F.coalesce(finite, F.lit(False)) & (F.size(x) > 0)).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.transform(x, lambda c: F.floor(256 * c.cast("double"))).alias("vector"))


def _curve_key(vectors: DataFrame) -> DataFrame:
    """Adds ``place``, the position along the curve through the dimensions with the widest spread."""
    spread = vectors.select(F.posexplode("vector").alias("axis", "x")).groupBy("axis").agg(
        F.stddev_pop("x").alias("spread"), F.avg("x").alias("middle")).orderBy(F.desc("spread"), "axis").limit(CURVE_DIMENSIONS).collect()
    axes = [row["axis"] for row in spread]
    middle, width = (np.array([row[name] for row in spread]) for name in ("middle", "spread"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([pa.compute.list_element(batch.column("vector"), axis).to_numpy() for axis in axes], axis=1)
            steps = (x - middle) / np.maximum(width, 1e-9) * (1 << CURVE_BITS) / 4 + (1 << CURVE_BITS) / 2
            keys = hilbert_keys(np.clip(steps, 0, (1 << CURVE_BITS) - 1), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array((keys >> np.uint64(1)).astype(np.int64))], [*batch.schema.names, "place"])

    return vectors.mapInArrow(place, "vec_id long, label long, vector array<long>, place long")


def write_blocks(vectors: DataFrame, path: str) -> None:
    """Store ``(vec_id, label, vector)`` as blocks along the curve, a row for each, with their zone maps.

    Blocks hold one label each, so that a search reads only labels it needs.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def packed(table: pa.Table) -> pa.RecordBatch:
            table = table.sort_by("vec_id").combine_chunks()
            x = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
            fields = {"block": uuid.uuid4().hex, "label": table.column("label")[0].as_py(), "low": x.min(axis=0), "high": x.max(axis=0),
                      "ids": table.column("vec_id").to_numpy(), "vectors": x.tobytes()}
            return pa.RecordBatch.from_arrays([pa.array([value]) for value in fields.values()], list(fields))

        def full(last: bool) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(waiting)
            labels = table.column("label").to_numpy()
            ends = [*(np.flatnonzero(np.diff(labels)) + 1), len(labels)]
            start = 0
            for end in ends:
                while end - start >= BLOCK_ROWS or (start < end and (last or end < len(labels))):
                    size = min(BLOCK_ROWS, end - start)
                    yield packed(table.slice(start, size))
                    start += size
            waiting[:] = table.slice(start).to_batches()

        for batch in batches:
            waiting.append(batch)
            if sum(part.num_rows for part in waiting) >= BLOCK_ROWS:
                yield from full(last=False)
        if waiting:
            yield from full(last=True)

    _curve_key(vectors).repartitionByRange("label", "place").sortWithinPartitions("label", "place").mapInArrow(
        pack, "block string, label long, low array<long>, high array<long>, ids array<long>, vectors binary").write.parquet(path)


def _search(blocks: DataFrame, anchors: dict[str, np.ndarray], wanted: Callable, lows: np.ndarray, highs: np.ndarray, count: int) -> DataFrame:
    """``(anchor, slot, vec_id, score)``: per anchor and window, candidates for the best ``count`` rows.

    ``wanted(labels, label)`` says which anchors look at rows of ``label``. Row i of
    ``lows`` and ``highs`` has the windows of anchor i; an empty one has low > high.
    """
    shared = blocks.sparkSession.sparkContext.broadcast((anchors, lows, highs))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, lows, highs = shared.value
        for batch in batches:
            found = []
            for block, label, low, high in zip(*(column.to_pylist() for column in batch.columns)):
                least, most = score_bounds(anchors["vector"], np.array(low), np.array(high))
                meets = np.any((lows <= most[:, None]) & (highs >= least[:, None]) & (lows <= highs), axis=1)
                chosen = np.flatnonzero(meets & wanted(anchors["label"], label))
                if len(chosen):
                    found.append((block, chosen.astype(np.int32).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in found], pa.string()), pa.array([c for _, c in found], pa.binary())],
                                             ["block", "chosen"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, lows, highs = shared.value
        slots = lows.shape[1]
        best_ids = np.full((len(lows), slots, count), NO_ID)
        best = np.full((len(lows), slots, count), NO_SCORE)
        for batch in batches:
            for row in range(batch.num_rows):
                ids = np.array(batch.column("ids")[row].as_py(), np.int64)
                vectors = np.frombuffer(batch.column("vectors")[row].as_py(), np.int64).reshape(len(ids), -1)
                chosen = np.frombuffer(batch.column("chosen")[row].as_py(), np.int32)
                for part in np.array_split(chosen, 1 + len(chosen) * len(ids) // SCORES_AT_ONCE):
                    scores = inner_products(anchors["vector"][part], vectors)
                    scores[anchors["vec_id"][part][:, None] == ids] = NO_SCORE
                    # rows of a block are in order of their ids, and a stable sort leaves ties so
                    order = np.argsort(-scores, axis=1, kind="stable")
                    scores = np.take_along_axis(scores, order, axis=1)
                    for slot in range(slots):
                        inside = (scores >= lows[part, slot, None]) & (scores <= highs[part, slot, None])
                        place = np.cumsum(inside, axis=1)
                        at, column = np.nonzero(inside & (place <= count))
                        new = np.full((len(part), count), NO_SCORE)
                        new_ids = np.full((len(part), count), NO_ID)
                        new[at, place[at, column] - 1] = scores[at, column]
                        new_ids[at, place[at, column] - 1] = ids[order[at, column]]
                        both = np.concatenate([best[part, slot], new], axis=1)
                        both_ids = np.concatenate([best_ids[part, slot], new_ids], axis=1)
                        first = np.lexsort((both_ids, -both), axis=1)[:, :count]
                        best[part, slot] = np.take_along_axis(both, first, axis=1)
                        best_ids[part, slot] = np.take_along_axis(both_ids, first, axis=1)
        for part in np.array_split(np.arange(len(lows)), 1 + best.size // 200_000):
            anchor, slot, place = np.nonzero(best_ids[part] != NO_ID)
            at = (part[anchor], slot, place)
            yield pa.RecordBatch.from_arrays([pa.array(anchors["vec_id"][at[0]]), pa.array(slot.astype(np.int32)), pa.array(best_ids[at]),
                                              pa.array(best[at])], ["anchor", "slot", "vec_id", "score"])

    chosen = blocks.select("block", "label", "low", "high").mapInArrow(choose, "block string, chosen binary").checkpoint()
    return blocks.select("block", "ids", "vectors").join(bounded_broadcast(chosen), "block").select("ids", "vectors", "chosen").mapInArrow(
        score, "anchor long, slot int, vec_id long, score long")


def _best(found: DataFrame, count: int) -> DataFrame:
    """The best rows per anchor and window, with their ``rank`` from 1."""
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def _own_blocks(blocks: DataFrame, is_anchor: Callable[[Column], Column], count: int) -> DataFrame:
    """Each anchor with its vector and ``least``, the score of its ``count``-th row within its own block."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, mine = (np.array(batch.column(name)[row].as_py(), np.int64) for name in ("ids", "mine"))
                vectors = np.frombuffer(batch.column("vectors")[row].as_py(), np.int64).reshape(len(ids), -1)
                at = np.searchsorted(ids, np.unique(mine))
                for part in np.array_split(at, 1 + len(at) * len(ids) // SCORES_AT_ONCE):
                    scores = inner_products(vectors[part], vectors)
                    scores[ids[part][:, None] == ids] = NO_SCORE
                    least = np.sort(scores, axis=1)[:, -count] if len(ids) > count else np.full(len(part), NO_SCORE + 1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[part]), pa.array(np.full(len(part), batch.column("label")[row].as_py())),
                         pa.array(list(vectors[part]), pa.list_(pa.int64())), pa.array(least)], ["vec_id", "label", "vector", "least"])

    mine = F.filter("ids", is_anchor)
    return blocks.select("label", "ids", "vectors", mine.alias("mine")).filter(F.size("mine") > 0).mapInArrow(
        look, "vec_id long, label long, vector array<long>, least long")


def hard_negatives(vectors: DataFrame, is_anchor: Callable[[Column], Column], positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; components x count as
    ``floor(256 * x)`` and scores must fit in 64 bits. ``is_anchor(vec_id)`` marks the
    anchors. An anchor's positives are its best ``positives`` other rows of the same
    label. Each gets the best ``negatives`` rows of other labels that score between
    ``least_percent`` and ``most_percent`` percent of the positive. Ties go to the
    smaller ``vec_id``.

    Rows take no part if their label or vector is null, if the vector is empty, or if
    any component is null or not finite. All others must have equally many
    components and different ids. An anchor without positives or without rows in the
    window gives no rows, nor does an empty table; other columns are ignored.
    """
    path = f"{shared_dir(vectors.sparkSession)}/vector-blocks-{uuid.uuid4().hex}"
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    usable = usable_vectors(vectors).checkpoint()
    result = vectors.sparkSession.createDataFrame([], schema)
    if usable.isEmpty():
        return result
    write_blocks(usable, path)
    blocks = vectors.sparkSession.read.parquet(path)
    queries = _own_blocks(blocks, is_anchor, positives).checkpoint()
    batches = -(-queries.count() // ANCHORS_AT_ONCE)
    for batch in range(batches):
        table = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(batches)) == batch).toArrow()
        if not len(table):
            continue
        anchors = {name: table.column(name).to_numpy() for name in ("vec_id", "label")}
        anchors["vector"] = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        low = table.column("least").to_numpy()[:, None]
        same = _best(_search(blocks, anchors, lambda labels, label: labels == label, low, np.full_like(low, 2 ** 63 - 1), positives),
                     positives).select("anchor", "vec_id", "score", "rank").checkpoint()
        found = same.toArrow()
        row_of = {vec_id: i for i, vec_id in enumerate(anchors["vec_id"].tolist())}
        rows = np.array([row_of[a] for a in found.column("anchor").to_pylist()], np.int64)
        slots, scores = found.column("rank").to_numpy() - 1, found.column("score").to_numpy()
        lows, highs = np.ones((len(table), positives), np.int64), np.zeros((len(table), positives), np.int64)
        lows[rows, slots], highs[rows, slots] = -(-least_percent * scores // 100), most_percent * scores // 100
        other = _best(_search(blocks, anchors, lambda labels, label: labels != label, lows, highs, negatives), negatives)
        of_slot = same.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        result = result.unionByName(other.join(of_slot, ["anchor", "slot"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")))
    return result
