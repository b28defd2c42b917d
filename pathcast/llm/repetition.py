"""Quality rules on repetition, from a suffix array over each document's words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.llm.text import WordHashes, rows

# Shortest repeat that counts, in words.
LEAST_REPEAT = 8

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))


def longest_matches(words: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run from it that also starts elsewhere.

    Prefix doubling sorts the suffixes; the ranks of each round then give the
    longest common prefixes of neighbours in the suffix array.
    """
    size = len(words)
    if size < 2:
        return np.zeros(size, np.int64)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    ranks, step = [rank], 1
    order = np.argsort(rank, kind="stable")
    while rank.max() < size - 1:
        follower = np.zeros(size, np.int64)
        follower[:max(0, size - step)] = rank[step:] + 1
        pair = rank * (size + 1) + follower
        order = np.argsort(pair, kind="stable")
        ranked = pair[order]
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.r_[0, ranked[1:] != ranked[:-1]])
        ranks.append(rank)
        step *= 2
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(size - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero((a < size) & (b < size))
        # equal ranks mean equal runs only if neither suffix ends within the run
        inside = inside[np.maximum(a[inside], b[inside]) + (1 << level) <= size]
        same = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
        common[same] += 1 << level
        a[same] += 1 << level
        b[same] += 1 << level
    longest = np.zeros(size, np.int64)
    longest[order[:-1]] = common
    longest[order[1:]] = np.maximum(longest[order[1:]], common)
    return longest


def repetition_rules(docs: DataFrame, most_covered: float = 0.25, longest_repeat: int = 100) -> DataFrame:
    """Counts and verdict of every document, by words split at ASCII white space.

    Result: ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one, blank ones
    aside), ``n_repeat_words`` (words within repeats of ``LEAST_REPEAT`` words or
    more), ``longest_repeat`` (words), ``base_failed`` and ``kept``. A document
    fails the base rules with under 20 words or over 30 % repeated ones. It is
    kept if it passes them, repeats cover at most ``most_covered`` of its words and
    none is longer than ``longest_repeat``. Null and empty texts have no words and
    fail. Every row is judged by itself, so repeated rows stay.
    """
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in rows(batches):
            out = []
            for doc_id, text in batch:
                text = text or b""
                words = hashes.of(text.split())
                lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
                matches = longest_matches(words)
                starts = np.flatnonzero(matches >= LEAST_REPEAT)
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + matches[starts], -1)
                out.append((doc_id, len(words), len(text.translate(None, SPACES + CONTINUATION)),
                            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
                            np.count_nonzero(np.cumsum(edges)), matches.max(initial=0)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)

    counts = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        measure, ", ".join(f"{name} long" for name in names))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    kept = ~base_failed & (F.col("n_repeat_words") <= most_covered * F.col("n_words")) & (
        F.col("longest_repeat") <= longest_repeat)
    return counts.withColumn("base_failed", base_failed).withColumn("kept", kept)
