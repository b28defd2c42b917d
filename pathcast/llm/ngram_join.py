"""Exact Jaccard join of documents on word shingles, by prefixes of token combinations.

A token is a shingle. All documents order their tokens alike, rare ones first.
Of a set of n tokens a similar set lacks at most ``n - ceil(n * similarity)``, so
the two share a token within a short prefix. Tokens that many documents have
would give long lists, so the prefix is extended until two sets must share a rare
token or two tokens of one class of frequent tokens. Rare tokens are indexed
alone, frequent ones in pairs of their class. Long documents meet by chance more
often, so all of their tokens go in pairs.

How frequent tokens are only decides how they are indexed. Every similar pair
meets in a list whatever the counts say, and full sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.llm.set_links import linked_components, neighbourhoods, short_neighbourhoods
from pathcast.llm.text import WordHashes, mix, shingle_set, sliced_rows

# Documents that a frequent token is in, at least.
FREQUENT = 16

# Frequent tokens that are told apart; if there are more, the least frequent of them count as rare.
FREQUENT_TOKENS = 2_000_000

# Cells of the table of frequent tokens, one byte each. Tokens of one cell count as one, so a rare token may pass as a frequent one.
CELLS = 1 << 24

# Characters of text whose tokens are counted in one task.
COUNTED_CHARACTERS = 1 << 24

# Tokens that a task counts before it passes them on.
TOKENS_AT_ONCE = 1 << 19

# Sets of at least this many tokens are indexed by pairs only.
LONG_SET = 512


def _cells(tokens: np.ndarray) -> np.ndarray:
    return (tokens % np.uint64(CELLS)).astype(np.int64)


def frequent_tokens(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(cell, level)``: the cell of each frequent token and the binary logarithm of its documents."""
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = np.uint64(1 + characters // COUNTED_CHARACTERS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, waiting, size = WordHashes(), [], 0

        def counted() -> pa.RecordBatch:
            tokens = np.concatenate(waiting)
            # sorted within their part, the high bytes of the cells shrink to almost nothing
            place = ((tokens >> np.uint64(32)) % parts).astype(np.int64) * CELLS + _cells(tokens)
            place, found = np.unique(place, return_counts=True)
            starts = np.flatnonzero(np.diff(place // CELLS, prepend=-1))
            pieces = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(place)])]
            packed = lambda values: pa.array([values[piece].tobytes() for piece in pieces], pa.binary())
            return pa.RecordBatch.from_arrays(
                [pa.array(place[starts] // CELLS), packed((place % CELLS >> 16).astype(np.uint8)), packed((place & 0xFFFF).astype(np.uint16)),
                 packed(found.astype(np.uint32))], ["part", "high", "low", "counts"])

        for batch in sliced_rows(batches):
            for (text,) in batch:
                waiting.append(shingle_set(hashes, text, shingle_words))
                size += len(waiting[-1])
                if size >= TOKENS_AT_ONCE:
                    yield counted()
                    waiting, size = [], 0
        if size:
            yield counted()

    def total(table: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind).astype(np.int64)
        cells, counts = joined("high", np.uint8) << 16 | joined("low", np.uint16), joined("counts", np.uint32)
        order = np.argsort(cells)
        cells, counts = cells[order], counts[order]
        starts = np.flatnonzero(np.diff(cells, prepend=-1))
        sums = np.add.reduceat(counts, starts)
        often = sums >= FREQUENT
        return pa.table({"cell": cells[starts[often]], "level": np.log2(sums[often]).astype(np.int32)})

    return docs.select(F.col("text").cast("binary")).mapInArrow(count, "part long, high binary, low binary, counts binary").groupBy(
        "part").applyInArrow(total, "cell long, level int")


def frequency_levels(frequent: DataFrame) -> np.ndarray:
    """A table of bounded size with the level of each frequent token in its cell, else 0."""
    frequent = frequent.checkpoint()
    least, seen = 64, 0
    for level, tokens in sorted(frequent.groupBy("level").count().collect(), reverse=True):
        seen += tokens
        if seen <= FREQUENT_TOKENS:
            least = level
    levels = np.zeros(CELLS, np.uint8)
    kept = frequent.filter(F.col("level") >= least).toArrow()
    np.maximum.at(levels, kept.column("cell").to_numpy(), kept.column("level").to_numpy().astype(np.uint8))
    return levels


def _value(tokens: np.ndarray, size: int, common: np.ndarray | bool) -> np.ndarray:
    return mix(tokens + np.uint64(size)) >> np.uint64(1) | np.uint64(1 << 63) * np.asarray(common, np.uint64)


def signatures(tokens: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """The values under which a set is listed; sets that are ``percent`` percent alike share one.

    Sets are listed by size, in powers of two, and also with the next larger
    ones if they can be similar to one of those. This needs 60 percent or more.
    Sets of one token are listed nowhere, as they are similar to equal sets only.
    Values of frequent tokens are negative: only they can have long lists.
    """
    count = len(tokens)
    lacking = count + (-percent * count // 100)
    level = levels[_cells(tokens)]
    order = np.argsort(level, kind="stable")
    tokens, often = tokens[order], level[order] > 0
    found = [tokens[:0]]
    for size in {count.bit_length(), (100 * count // percent).bit_length()} if count > 1 else ():
        if size < LONG_SET.bit_length() and not often[:lacking + 1].any():
            found.append(_value(tokens[:lacking + 1], size, False))
            continue
        frequent = often | (size >= LONG_SET.bit_length())
        classes = max(1, (1 << size) // 8)
        group = ((tokens >> np.uint64(8)) % np.uint64(classes)).astype(np.int64)
        at = np.flatnonzero(frequent)
        first_of_class = np.zeros(count, np.int64)
        first_of_class[at[np.unique(group[at], return_index=True)[1]]] = 1
        # tokens of a prefix, less one for each class that may hold a single shared token
        certain = np.arange(1, count + 1) - np.cumsum(first_of_class)
        end = int(np.searchsorted(certain, lacking + 1)) + 1
        found.append(_value(tokens[:end][~frequent[:end]], size, False))
        at = at[at < end]
        at = at[np.argsort(group[at], kind="stable")]
        token, group, common = tokens[at], group[at], often[at]
        for step in range(1, len(at)):
            pair = group[step:] == group[:-step]
            if not pair.any():
                break
            found.append(_value(mix(token[:-step][pair]) + token[step:][pair], size, (common[:-step] & common[step:])[pair]))
    return np.concatenate(found).view(np.int64)


def similar_documents(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    Words are split at ASCII white space after lower-casing A-Z; a text of fewer
    than ``shingle_words`` words is one shingle. Documents link if their sets of
    distinct shingles have a Jaccard similarity of ``similarity`` (0.6 or more, in
    full percent), and ``component_id`` is the smallest document reachable over
    links. Null, empty and blank texts have no shingles and stand alone, however
    many there are. Rows repeating a ``doc_id`` each get a row; they must agree in
    their text. Other columns are ignored, and an empty table gives no rows.
    """
    percent = round(100 * similarity)
    if not 60 <= percent <= 100:
        raise ValueError("similarity must be between 0.6 and 1")
    levels = docs.sparkSession.sparkContext.broadcast(frequency_levels(frequent_tokens(docs, shingle_words)))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in sliced_rows(batches):
            sets = [shingle_set(hashes, text, shingle_words) for _, text in batch]
            listed = [signatures(s, levels.value, percent) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc_id for doc_id, _ in batch], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array(listed, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "signatures"])

    indexed = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        index, "doc_id long, n_shingles long, set_id binary, signatures array<long>").checkpoint()
    classes = indexed.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("class_id")).checkpoint()
    firsts = indexed.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    lists = firsts.select("doc_id", F.explode("signatures").alias("value"))
    near = neighbourhoods(lists.filter("value < 0")).unionByName(short_neighbourhoods(lists.filter("value >= 0"))).distinct()
    components = linked_components(near, firsts.select("doc_id", "n_shingles"), docs, shingle_words, percent)
    of_set = classes.join(components.withColumnRenamed("doc_id", "class_id"), "class_id", "left").select(
        "set_id", F.coalesce("component", "class_id").alias("component"))
    return indexed.join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
