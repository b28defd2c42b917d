"""How the wording of each source differs from the other sources of its language.

1. Terms are counted by documents, and each language keeps those in enough of
   them. Sorted and cut into runs, they become minimal acyclic transducers that
   give every kept term its ordinal in byte order.
2. The texts are streamed through the transducers, which recount the kept terms
   per language and source. A vocabulary beyond ``PASS_BYTES`` takes several passes.
3. Smoothed shares turn into whole numbers per billion, so all results are exact.
   Sources are compared in tiles: some sources against some others, over a stretch
   of ordinals. Terms that neither source has need no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcast.llm.text import sliced_rows
from pathcast.llm.transducer import Transducer

# Terms of one transducer, and bytes of transducers that are sent to every task at once.
RUN_TERMS = 200_000
PASS_BYTES = 1 << 26

# Sources on one side of a tile, and ordinals that it covers.
TILE_SOURCES = 128
TILE_TERMS = 4096

# Different terms that one task counts before it passes them on.
COUNTED_TERMS = 500_000

BILLION = 1_000_000_000

# Every byte that belongs to no term becomes a space, and A-Z become small.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(_TERM_BYTES).split(b" ") if text else []


def _named(docs: DataFrame) -> DataFrame:
    """Language, source and text, with nulls as empty texts."""
    return docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))


def kept_terms(docs: DataFrame, least_documents: int) -> DataFrame:
    """``(lang, term)`` of the terms in at least ``least_documents`` documents of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def counted() -> pa.RecordBatch:
            keys, counts = list(found), list(found.values())
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array([lang for lang, _ in keys], pa.string()), pa.array(
                [term for _, term in keys], pa.binary()), pa.array(counts, pa.int64())], ["lang", "term", "documents"])

        for batch in sliced_rows(batches):
            for lang, text in batch:
                found.update((lang, term) for term in set(terms_of(text)) if term)
            if len(found) >= COUNTED_TERMS:
                yield counted()
        yield counted()

    return docs.select("lang", "text").mapInArrow(count, "lang string, term binary, documents long").groupBy(
        "lang", "term").agg(F.sum("documents").alias("documents")).filter(F.col("documents") >= least_documents).select("lang", "term")


def transducers(kept: DataFrame) -> DataFrame:
    """``(lang, first, terms, data)``: a transducer for each run of a language's sorted terms."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, run = None, []

        def built() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"lang": lang, "first": run[0], "terms": len(run), "data": Transducer.build(run).to_bytes()}],
                                              pa.schema([("lang", pa.string()), ("first", pa.binary()), ("terms", pa.int64()), ("data", pa.binary())]))

        for batch in sliced_rows(batches):
            for of, term in batch:
                if run and (of != lang or len(run) == RUN_TERMS):
                    yield built()
                    run = []
                lang = of
                run.append(term)
        if run:
            yield built()

    return kept.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(
        build, "lang string, first binary, terms long, data binary")


def _recount(docs: DataFrame, runs: list[tuple[str, bytes, int, bytes]]) -> DataFrame:
    """``(lang, source, ordinal, term, count)`` of the terms that ``runs`` (language, first term, first ordinal, data) keep."""
    shared = docs.sparkSession.sparkContext.broadcast(runs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machines = defaultdict(list)
        for lang, first, base, data in shared.value:
            machines[lang].append((base, Transducer.from_bytes(data)))
        found: dict[tuple, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in found.items():
                names, counts = list(terms), np.fromiter(terms.values(), np.int64, len(terms))
                for base, machine in machines[lang]:
                    ordinals = machine.ordinals(names)
                    listed = np.flatnonzero(ordinals >= 0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(listed), pa.string()), pa.array([source] * len(listed), pa.string()),
                         pa.array(ordinals[listed] + base), pa.array([names[i].decode() for i in listed], pa.string()),
                         pa.array(counts[listed])], ["lang", "source", "ordinal", "term", "count"])
            found.clear()

        for batch in sliced_rows(batches):
            for lang, source, text in batch:
                if lang in machines:
                    found[lang, source].update(terms_of(text))
            if sum(map(len, found.values())) >= COUNTED_TERMS:
                yield from counted()
        yield from counted()

    return docs.mapInArrow(count, "lang string, source string, ordinal long, term string, count long")


def term_counts(docs: DataFrame, least_documents: int) -> tuple[DataFrame, DataFrame]:
    """Counts ``(lang, source, ordinal, term, count)`` of kept terms, and ``(lang, vocabulary)``, their number."""
    runs = transducers(kept_terms(docs, least_documents)).checkpoint()
    sizes = runs.select("lang", "first", "terms", F.length("data").alias("bytes")).orderBy("lang", "first").collect()
    bases, passes, filled = {}, [[]], 0
    total: Counter = Counter()
    for run in sizes:
        if passes[-1] and filled + run["bytes"] > PASS_BYTES:
            passes.append([])
            filled = 0
        bases[run["lang"], bytes(run["first"])] = total[run["lang"]]
        total[run["lang"]] += run["terms"]
        filled += run["bytes"]
        passes[-1].append(run)
    counts = []
    for chosen in passes:
        low, high = ((chosen[i]["lang"], bytes(chosen[i]["first"])) for i in (0, -1)) if chosen else (("", b""), ("", b""))
        place = F.struct("lang", "first")
        within = runs.filter(place.between(*(F.struct(F.lit(lang).alias("lang"), F.lit(first).alias("first")) for lang, first in (low, high))))
        counts.append(_recount(docs, [(r["lang"], bytes(r["first"]), bases[r["lang"], bytes(r["first"])], bytes(r["data"]))
                                      for r in within.collect()]))
    key = ["lang", "source", "ordinal"]
    summed = reduce(DataFrame.unionByName, counts).groupBy(*key).agg(F.min("term").alias("term"), F.sum("count").alias("count"))
    return summed, runs.groupBy("lang").agg(F.sum("terms").alias("vocabulary"))


def _per_billion(count, total):
    """The smoothed share of a term, a whole number from 1 on."""
    wide = lambda value: value.cast("decimal(28,0)")
    smoothed = F.try_divide(wide(F.lit(BILLION)) * wide(count + 2), wide(total + 2 * F.col("vocabulary")))
    return F.expr("1") + F.floor(smoothed).cast("long")


def _tiles(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: the summed divergence of each two sources of a language.

    ``groups`` has ``absent``, the share of a term that the source lacks.
    """
    blocks = groups.groupBy("lang").agg(F.ceil(F.count("*") / TILE_SOURCES).cast("int").alias("blocks"))
    placed = groups.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("source"), "blocks").cast("int")).checkpoint()
    stretch = F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.greatest(F.col("vocabulary") - 1, F.lit(0)) / TILE_TERMS)))
    every = placed.select("lang", "source", "block", "blocks", "vocabulary", stretch.alias("stretch"), F.lit(-1).alias("at"), F.col("absent").alias("share"))
    present = shares.join(placed.select("lang", "source", "block", "blocks", "vocabulary"), ["lang", "source"]).select(
        "lang", "source", "block", "blocks", "vocabulary", F.floor(F.col("ordinal") / TILE_TERMS).alias("stretch"),
        (F.col("ordinal") % TILE_TERMS).cast("int").alias("at"), "share")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = every.unionByName(present).withColumn("other", other).withColumn(
        "tile", F.struct("lang", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "stretch"))

    def compare(table: pa.Table) -> pa.Table:
        tile = table.column("tile")[0].as_py()
        width = int(min(TILE_TERMS, table.column("vocabulary")[0].as_py() - tile["stretch"] * TILE_TERMS))
        names = table.column("source").dictionary_encode().combine_chunks()
        source, names = names.indices.to_numpy(), names.dictionary.to_pylist()
        at, share, block = (table.column(name).to_numpy() for name in ("at", "share", "block"))
        shares, of_block = np.empty((len(names), max(width, 0)), np.int64), np.empty(len(names), np.int64)
        absent = at < 0
        shares[source[absent]] = share[absent, None]
        of_block[source[absent]] = block[absent]
        shares[source[~absent], at[~absent]] = share[~absent]
        rows, columns = np.flatnonzero(of_block == tile["i"]), np.flatnonzero(of_block == tile["j"])
        found = []
        for a in rows:
            others = columns[columns > a] if tile["i"] == tile["j"] else columns
            gap, both = shares[a] - shares[others], shares[a] + shares[others]
            for b, value in zip(others, (gap * gap // both).sum(axis=1).tolist()):
                found += [(names[a], names[b], value), (names[b], names[a], value)]
        return pa.table([pa.array([tile["lang"]] * len(found), pa.string()), *(
            pa.array([row[i] for row in found], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int64())))],
            ["lang", "source", "item", "value"])

    return dealt.select("tile", "source", "block", "vocabulary", "at", "share").groupBy("tile").applyInArrow(
        compare, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets each source apart from others of its language.

    Part ``pair`` has the divergence from every other source of the language,
    part ``term`` the ``top_terms`` terms that the source has more of than the
    language, by their divergence. Ranks start at 1 with the largest value;
    ties are in byte order. Null languages, sources and texts count as empty
    ones. A source without terms takes part, and with no kept term at all every
    pair has value 0. Each row counts as a document, repeated ones too; other
    columns are ignored, and an empty table gives no rows.
    """
    docs = _named(docs)
    counts, vocabulary = term_counts(docs, least_documents)
    counts = counts.checkpoint()
    groups = docs.select("lang", "source").distinct()
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    filled = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    groups = groups.join(totals, ["lang", "source"], "left").join(vocabulary, "lang", "left").select(
        "lang", "source", filled("total"), filled("vocabulary")).withColumn(
        "absent", F.coalesce(_per_billion(F.lit(0), F.col("total")), F.lit(1)).cast("long")).checkpoint()
    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "ordinal", "term", _per_billion(F.col("count"), F.col("total")).alias("share"))
    pairs = _tiles(groups, shares).select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank"))

    of_lang = counts.groupBy("lang", "ordinal").agg(F.sum("count").alias("count"))
    lang_totals = of_lang.groupBy("lang").agg(F.sum("count").alias("total"))
    usual = of_lang.join(lang_totals, "lang").join(vocabulary, "lang").select(
        "lang", "ordinal", _per_billion(F.col("count"), F.col("total")).alias("usual"))
    gap, both = F.col("share") - F.col("usual"), F.col("share") + F.col("usual")
    more = shares.join(usual, ["lang", "ordinal"]).filter("share > usual").withColumn("gap", gap).withColumn("both", both)
    terms = more.select("lang", "source", "ordinal", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("gap * gap div both").alias("value")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal"))).filter(F.col("rank") <= top_terms)
    return pairs.unionByName(terms.drop("ordinal"))
