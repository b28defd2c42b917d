"""Byte-level text helpers shared by the corpus operators; they run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# Odd multipliers that spread 64-bit values (the constants of the splitmix64 generator).
MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)

# Distinct words remembered by one task before its memory is given back.
REMEMBERED_WORDS = 200_000


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order looks random."""
    values = (values ^ (values >> np.uint64(30))) * MIX_A
    values = (values ^ (values >> np.uint64(27))) * MIX_B
    return values ^ (values >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, each computed once and then looked up."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words; a shorter text is one run."""
    size = min(size, len(word_hashes))
    if not size:
        return word_hashes
    count = len(word_hashes) - size + 1
    total = word_hashes[:count].copy()
    for i in range(1, size):
        total = mix(total) + word_hashes[i:i + count]
    return mix(total)


def shingle_set(hashes: WordHashes, text: bytes | None, size: int) -> np.ndarray:
    """The distinct shingles of a text in rising order; ASCII capitals and white space do not count."""
    return np.unique(shingle_hashes(hashes.of((text or b"").lower().split()), size))


def slices(batches: Iterator[pa.RecordBatch], size: int = 500) -> Iterator[pa.RecordBatch]:
    """Arrow batches in parts of at most ``size`` rows, so that little is held as Python objects at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


def sliced_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The rows of Arrow batches as tuples, slice by slice."""
    return rows(slices(batches))


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The rows of each Arrow batch as tuples."""
    for batch in batches:
        yield list(zip(*(column.to_pylist() for column in batch.columns)))
