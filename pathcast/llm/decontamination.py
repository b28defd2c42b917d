"""Find benchmark passages in documents by winnowing.

A window of ``SPAN`` words is fingerprinted by the smallest hash among its
``GRAM``-word runs. The choice depends on the window's words alone, so a window
that a document shares with a benchmark item has the same fingerprint in both,
and none is missed. Documents keep a window only if a table of fixed size says
that its fingerprint may belong to the benchmark. The rest meet the benchmark's
windows in a join on fingerprint and words, and hits grow into covered spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.llm.text import WordHashes, shingle_hashes, sliced_rows
from pathcast.operators.relational import bounded_broadcast

SPAN = 10
GRAM = 5

# Slots of the table that tells documents' tasks which fingerprints the benchmark may hold.
SLOTS = 1 << 22

# Lower-cases A-Z and blanks every ASCII byte that is neither letter nor digit.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def _fingerprints(hashes: np.ndarray, span: int) -> np.ndarray:
    """One fingerprint per window of ``span`` words; windows shorter than ``SPAN`` are their own."""
    if span < SPAN:
        return shingle_hashes(hashes, span)
    grams = shingle_hashes(hashes, GRAM)
    count = len(hashes) - span + 1
    smallest = grams[:count]
    for i in range(1, span - GRAM + 1):
        smallest = np.minimum(smallest, grams[i:i + count])
    return smallest


def _windows(table: DataFrame, key: str, spans: list[int] | None, wanted: np.ndarray | None) -> DataFrame:
    """``(key, n_words, start, span, fingerprint, words)`` of windows, after one row of nulls per text.

    ``spans`` are the window lengths looked for, by default the text's own:
    ``SPAN`` words, or all of a shorter text. ``wanted`` marks the slots to keep.
    """
    kinds = pa.schema([(key, pa.int64()), ("n_words", pa.int64()), ("start", pa.int64()), ("span", pa.int64()),
                       ("fingerprint", pa.int64()), ("words", pa.binary())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_hashes = WordHashes()
        for batch in sliced_rows(batches):
            out = []
            for row_key, text in batch:
                words = (text or b"").translate(WORD_BYTES).split()
                out.append((row_key, len(words), None, None, None, None))
                hashes = word_hashes.of(words)
                for span in spans or [min(SPAN, len(words))]:
                    if not 0 < span <= len(words):
                        continue
                    prints = _fingerprints(hashes, span)
                    starts = np.arange(len(prints)) if wanted is None else np.flatnonzero(wanted[prints % np.uint64(SLOTS)])
                    out += [(row_key, None, i, span, value, b" ".join(words[i:i + span]))
                            for i, value in zip(starts.tolist(), prints[starts].view(np.int64).tolist())]
            columns = list(zip(*out)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kinds)], schema=kinds)

    return table.select(F.col(key).cast("long"), F.col("text").cast("binary")).mapInArrow(
        find, f"{key} long, n_words long, start long, span long, fingerprint long, words binary")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_hit, items, contaminated)`` for every document.

    A window is ``SPAN`` consecutive words of a benchmark item, or all words of a
    shorter item. ``n_hit`` counts the document's words inside any occurrence of a
    window, ``items`` lists the items with occurring windows. Null and wordless
    texts have no words and hit nothing, on either side. Rows that repeat a
    ``doc_id`` count as one document; other columns are ignored.
    """
    held = _windows(benchmark, "item_id", None, None).filter("start is not null").groupBy(
        "fingerprint", "span", "words").agg(F.collect_set("item_id").alias("items")).checkpoint()
    # the slot of the unsigned fingerprint: its low bits
    slots = held.select("span", F.col("fingerprint").bitwiseAND(F.lit(SLOTS - 1)).alias("slot")).distinct()
    wanted = np.zeros(SLOTS, bool)
    wanted[slots.select("slot").distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    spans = [row.span for row in slots.select("span").distinct().collect()]

    found = _windows(docs, "doc_id", spans or [SPAN], wanted).join(
        bounded_broadcast(held), ["fingerprint", "span", "words"], "left")
    place = F.when(F.col("items").isNotNull(), F.struct("start", (F.col("start") + F.col("span")).alias("end")))
    by_document = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.collect_set(place)).alias("places"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    zero = F.lit(0).cast("long")
    covered = F.aggregate(
        "places", F.struct(zero.alias("words"), zero.alias("reach")), lambda acc, place: F.struct(
            (acc.words + F.greatest(zero, place.end - F.greatest(place.start, acc.reach))).alias("words"),
            F.greatest(acc.reach, place.end).alias("reach")), lambda acc: acc.words)
    return by_document.select("doc_id", "n_words", covered.alias("n_hit"), "items",
                              (F.size("places") > 0).alias("contaminated"))
