"""Find and cut byte strings that occur more than once in a corpus, by sorting suffixes.

Sorting every suffix of a corpus is needless: most match nothing. So

1. every ``length``-byte window is represented by its *anchor*, the run of
   ``length // 2`` bytes in it with the smallest hash. Equal windows have equal
   anchors at equal places. Neighbouring windows share an anchor and travel as
   one *stretch* of text; only its hashes are shuffled;
2. a stretch whose anchor occurs nowhere else has no repeats, and where all
   stretches of an anchor are equal, all of their windows repeat;
3. the rest, at the edges of repeated passages, are sorted: each task takes the
   stretches of some anchors, sorts their suffixes by prefix hashes, and
   compares neighbours byte by byte where hashes call them equal;
4. an anchor with very many stretches is dealt to several tasks. Each of them
   then reports its distinct windows by digest, and equal digests from
   different tasks are repeats too.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.llm.prefix_hashes import PrefixHashes, sort_suffixes
from pathcast.llm.text import WordHashes, mix, sliced_rows, slices

# Bytes of a long text that are searched for anchors at a time, and the bits that hold a place in them.
PIECE = 1 << 20
PLACE_BITS = np.uint64(21)

# Stretches of one anchor that one task sorts together.
TASK_STRETCHES = 1024

# Bytes of text whose suffixes are sorted at once.
SORTED_BYTES = 1 << 19

# A character of a script without blanks (Thai, Lao, Burmese, Khmer, Chinese, Japanese) is a word of its own.
_UNSPACED = rb"(?:\xe0[\xb8-\xbb]|\xe1[\x80-\x82\x9e\x9f]|[\xe3-\xe9][\x80-\xbf])[\x80-\xbf]"
WORD = re.compile(_UNSPACED + rb"|(?:[^\s\xe0\xe1\xe3-\xe9]+|(?!" + _UNSPACED + rb")\S)+")
MARKS = string.punctuation.encode()

# Bytes that stand for a word when passages are compared by words.
WORD_BYTES = 8


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
    forward = np.minimum.accumulate(padded, axis=1).ravel()
    backward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(backward[:count], forward[width - 1:width - 1 + count])


def stretches(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(anchor, digest, start, windows, lead)`` arrays: runs of windows with one anchor, ``lead`` bytes in."""
    gram = length // 2
    for offset in range(0, len(text) - length + 1, PIECE):
        hashes = PrefixHashes(text[offset:offset + PIECE + length - 1])
        grams = mix(hashes.of_all(gram))
        places = np.arange(len(grams), dtype=np.uint64)
        smallest = _sliding_minimum((grams >> PLACE_BITS << PLACE_BITS) | places, length - gram + 1)
        place = (smallest & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
        start = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        windows = np.diff(np.r_[start, len(place)])
        digest = mix(hashes.of(start, windows + length - 1) + windows.astype(np.uint64))
        yield (grams[place[start]].view(np.int64), digest.view(np.int64), start + offset, windows,
               place[start] - start)


def _stretch_table(docs: DataFrame, length: int) -> DataFrame:
    names = ["doc_id", "anchor", "digest", "start", "windows", "lead"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced_rows(batches):
            found = [(np.full(len(part[0]), doc_id), *part)
                     for doc_id, text in batch for part in stretches(text or b"", length)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        find, ", ".join(f"{name} long" for name in names))


def _repeats(texts: list[bytes], group: np.ndarray, lead: np.ndarray, windows: np.ndarray,
             length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort all windows of some stretches: ``(stretch, window, repeated)``, equal windows side by side."""
    hashes = PrefixHashes(b"".join(texts))
    begin = np.cumsum([0, *map(len, texts)])[:-1]
    owner = np.repeat(np.arange(len(texts)), windows)
    window = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = begin[owner] + window
    # Equal windows have their anchor at the same place, so only those are compared.
    order = sort_suffixes(hashes, starts, group[owner] * (length + 1) + lead[owner] - window + length // 2, length)
    owner, window, starts = owner[order], window[order], starts[order]
    place = group[owner] * (length + 1) + lead[owner] - window + length // 2
    equal = (place[1:] == place[:-1]) & (hashes.of(starts[1:], length) == hashes.of(starts[:-1], length))
    for at in np.array_split(np.flatnonzero(equal), 1 + np.count_nonzero(equal) // 4096):
        span = np.arange(length)
        equal[at] = np.all(hashes.codes[starts[at, None] + span] == hashes.codes[starts[at + 1, None] + span], axis=1)
    return owner, window, np.r_[False, equal] | np.r_[equal, False]


def _sorted_spans(stretch_texts: DataFrame, length: int, step: int) -> DataFrame:
    """``(doc_id, start, end, digest)`` of windows found to repeat; open ones carry a digest instead of an end."""

    def spans(slab: list[tuple]) -> Iterator[tuple]:
        held: dict[tuple, list[tuple]] = {}
        for anchor, part, parts, doc_id, start, windows, lead, text in slab:
            held.setdefault((anchor, part, lead, text), []).append((doc_id, start, windows, parts))
        for owners in held.values():
            if len(owners) > 1:
                yield from ((doc_id, start, start + windows + length - 1, None) for doc_id, start, windows, _ in owners)
        keys = {key: i for i, key in enumerate(dict.fromkeys(key[:2] for key in held))}
        group = np.array([keys[key[:2]] for key in held])
        copied = np.array([len(owners) > 1 for owners in held.values()])
        texts, owners = [key[3] for key in held], [owners[0] for owners in held.values()]
        owner, window, repeated = _repeats(texts, group, np.array([key[2] for key in held]),
                                           np.array([o[2] for o in owners]), length)
        found = np.zeros((len(texts), length + 1), bool)
        found[owner[repeated], window[repeated]] = True
        for i in np.flatnonzero(found.any(axis=1) & ~copied):
            edges = np.flatnonzero(np.diff(np.r_[False, found[i], False]))
            for a, b in edges.reshape(-1, 2).tolist():
                yield owners[i][0], owners[i][1] + a, owners[i][1] + b - 1 + length, None
        split = np.array([o[3] > 1 for o in owners])[owner]
        split &= (np.array([o[1] for o in owners])[owner] + window) % step == 0
        for i, w in zip(owner[split].tolist(), window[split].tolist()):
            yield owners[i][0], owners[i][1] + w, None, xxhash.xxh3_128_digest(texts[i][w:w + length])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("digest", pa.binary())])

        def out(slab: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*spans(slab))) or [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kinds)], schema=kinds)

        slab, size = [], 0
        for batch in sliced_rows(batches):
            for row in batch:
                if size > SORTED_BYTES and row[:2] != slab[-1][:2]:
                    yield out(slab)
                    slab, size = [], 0
                slab.append(row)
                size += len(row[-1])
        if slab:
            yield out(slab)

    return stretch_texts.mapInArrow(search, "doc_id long, start long, end long, digest binary")


def repeated_spans(docs: DataFrame, length: int = 400, step: int = 1) -> DataFrame:
    """``(doc_id, start, end)``: byte spans covered by strings of ``length`` bytes that start anywhere else too.

    Spans of a document can overlap. Null texts are empty. Rows repeating a
    ``doc_id`` must agree in their text and count as one text. Strings that matter
    start at multiples of ``step``.
    """
    table = _stretch_table(docs, length)
    anchors = table.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high")).filter("n > 1").checkpoint()
    shared = table.join(anchors, "anchor").withColumn("settled", F.col("low") == F.col("high"))
    by_document = shared.groupBy("doc_id").agg(F.collect_list(
        F.struct("anchor", "n", "start", "windows", "lead", "settled")).alias("found")).checkpoint()
    settled = by_document.select("doc_id", F.explode(F.filter("found", lambda f: f.settled)).alias("f")).select(
        "doc_id", F.col("f.start").alias("start"), (F.col("f.start") + F.col("f.windows") + (length - 1)).alias("end"))

    open_ones = by_document.select("doc_id", F.filter("found", lambda f: ~f.settled).alias("found")).filter(
        F.size("found") > 0)
    parts = F.ceil(F.col("f.n") / TASK_STRETCHES)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(open_ones, "doc_id").select(
        "doc_id", "text", F.explode("found").alias("f")).select(
        F.col("f.anchor").alias("anchor"), F.pmod(F.xxhash64("doc_id", "f.start"), parts).alias("part"),
        parts.alias("parts"), "doc_id", "f.start", "f.windows", "f.lead",
        F.substring("text", F.col("f.start").cast("int") + 1, F.col("f.windows").cast("int") + (length - 1)).alias("piece"))
    found = _sorted_spans(texts.repartition("anchor", "part").sortWithinPartitions("anchor", "part"), length, step).checkpoint()
    digests = found.filter("digest is not null")
    twice = digests.groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1").select("digest")
    across = digests.join(twice, "digest", "left_semi").select("doc_id", "start", (F.col("start") + length).alias("end"))
    return settled.unionByName(found.filter("digest is null").drop("digest")).unionByName(across)


def word_codes(docs: DataFrame) -> DataFrame:
    """``(doc_id, text)`` with ``WORD_BYTES`` bytes for each word, whatever white space and marks surround it."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            codes = [hashes.of([word.strip(MARKS) or word for word in WORD.findall(text or b"")]).tobytes()
                     for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.binary())], ["doc_id", "text"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(encode, "doc_id long, text binary")


def cut_repeats(docs: DataFrame, length: int = 400, whole_characters: bool = False, by_words: bool = False) -> DataFrame:
    """``(document, kept, removed)``: each row as a struct, its remaining bytes, and the maximal spans cut.

    Every byte covered by a ``length``-byte string that occurs elsewhere in the
    corpus, the same text included, is cut, the first occurrence too. Matches
    never cross documents. Null and short texts lose nothing; null gives empty
    bytes. An empty table gives no rows; other columns are kept inside ``document``.
    With ``whole_characters`` a cut never splits a character, so ``kept`` stays UTF-8.
    With ``by_words`` passages of ``length`` words are cut instead, however many
    bytes they have; white space and marks around words can differ.
    """
    found = repeated_spans(word_codes(docs), length * WORD_BYTES, WORD_BYTES) if by_words else repeated_spans(docs, length)
    spans = found.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")).withColumnRenamed("doc_id", "of_doc")
    rows_with_spans = docs.select(F.struct("*").alias("document"), "doc_id").join(
        spans, F.col("doc_id") == F.col("of_doc"), "left").select("document", "spans")
    kinds = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(text: bytes, spans: list[dict]) -> tuple[bytes, list[dict]]:
        runs: list[dict] = []
        for span in spans:
            if runs and span["start"] <= runs[-1]["end"]:
                runs[-1]["end"] = max(runs[-1]["end"], span["end"])
            else:
                runs.append(span)
        if by_words and runs:
            words = [word.span() for word in WORD.finditer(text)]
            runs = [{"start": words[-(-run["start"] // WORD_BYTES)][0], "end": words[run["end"] // WORD_BYTES - 1][1]}
                    for run in runs]
        if whole_characters:
            within = lambda at: at < len(text) and text[at] & 0xC0 == 0x80
            for run in runs:
                while within(run["start"]):
                    run["start"] += 1
                while within(run["end"]):
                    run["end"] -= 1
        edges = [0, *(edge for run in runs for edge in (run["start"], run["end"])), len(text)]
        return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), runs

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(0).field("text").cast(pa.binary()).to_pylist()
            cuts = [cut(text or b"", spans or []) for text, spans in zip(texts, batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([c[0] for c in cuts], pa.binary()), pa.array([c[1] for c in cuts], kinds)],
                ["document", "kept", "removed"])

    schema = rows_with_spans.select("document", F.lit(b"").alias("kept"), F.col("spans").alias("removed")).schema
    return rows_with_spans.mapInArrow(apply, schema)
