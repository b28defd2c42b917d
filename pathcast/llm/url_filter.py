"""Judge URLs by rules and, where none fits, by the words in their host and path.

Host names run words together (``cheappills``). A unigram model of the corpus
splits them: the Viterbi segmentation is the most likely sequence of words. A
multinomial naive Bayes model then scores the words. It learns from the URLs
themselves: hosts that contain a seed term are taken as unwanted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcast.llm.text import rows
from pathcast.operators.relational import bounded_broadcast

# Terms of unwanted hosts, from which the model learns the rest.
SEED_TERMS = ("adult", "bet", "bets", "casino", "escort", "gambling", "pharmacy", "pill", "pills", "poker", "porn",
              "sex", "slots", "spam", "viagra", "warez", "xxx")

# Letters of the longest word that a name is split into.
LONGEST_WORD = 24

# Tokens of average text that are added to either class of the classifier.
SMOOTHING = 10

# Steps per unit in which log odds are added up.
ODDS_UNIT = 1 << 40


@dataclass
class Segmenter:
    """Splits run-together names into their most likely words; ``total`` is that of all counts, if some are left out."""

    counts: dict[str, int]
    total: int = 0

    def __post_init__(self) -> None:
        self.total = max(1, self.total or sum(self.counts.values()))

    def cost(self, word: str) -> float:
        """Negative log chance of a word; an unknown one gets less likely with every letter."""
        known = self.counts.get(word)
        return math.log(self.total / known) if known else math.log(self.total) + 2.5 * len(word)

    def split(self, name: str) -> list[str]:
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            best.append(min((best[start][0] + self.cost(name[start:end]), start)
                            for start in range(max(0, end - LONGEST_WORD), end)))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1]:end])
            end = best[end][1]
        return words[::-1]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, lower-cased in A-Z, and the path; both empty without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), capitals, capitals.lower()), part(2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the ``(verdict, host/path)`` rules that fits, as a struct, or null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    fitting = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        fitting = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(fitting)
    return fitting


def word_counts(pages: DataFrame, seed_terms: Sequence[str]) -> DataFrame:
    """``(word, n)`` of all words in the texts of the pages; seed terms count once more, so that each is known.

    Hosts do not count: a run-together name with many pages would pass for a word.
    """
    markup = r"(?is)<script.*?</script>|<style.*?</style>|<[^>]*>"
    texts = F.regexp_replace(F.coalesce("html", F.lit("")), markup, " ")
    words = pages.select(F.explode(F.split(F.lower(texts), "[^a-z]+")).alias("word")).filter("word != ''")
    seeds = pages.sparkSession.createDataFrame([(term,) for term in seed_terms], "word string")
    return words.unionByName(seeds).groupBy("word").agg(F.count("*").alias("n"))


def host_words(pages: DataFrame, counts: DataFrame) -> DataFrame:
    """``(of_host, words)``: the words of every host with letters.

    Each distinct name meets the counts of those words that it contains.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows(batches):
            found = [(host, place, name) for host, in batch for place, name in enumerate(re.findall(r"[^\W\d_]+", host))]
            hosts, places, parts = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(places, pa.int32()), pa.array(parts, pa.string())],
                                             ["of_host", "place", "name"])

    def substrings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows(batches):
            for name, in batch:
                parts = sorted({name[a:b] for a in range(len(name)) for b in range(a + 1, min(len(name), a + LONGEST_WORD) + 1)})
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(parts), pa.string()), pa.array(parts, pa.string())],
                                                 ["name", "word"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows(batches):
            words = [Segmenter({k["word"]: k["n"] for k in known}, total).split(name) for name, known in batch]
            yield pa.RecordBatch.from_arrays([pa.array([row[0] for row in batch], pa.string()), pa.array(words, pa.list_(pa.string()))],
                                             ["name", "words"])

    named = pages.select("host").distinct().mapInArrow(names, "of_host string, place int, name string").checkpoint()
    known = named.select("name").distinct().mapInArrow(substrings, "name string, word string").join(
        bounded_broadcast(counts), "word", "left").groupBy("name").agg(
        F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n"))).alias("known"))
    words = known.mapInArrow(split, "name string, words array<string>")
    return named.join(words, "name").groupBy("of_host").agg(
        F.flatten(F.array_sort(F.collect_list(F.struct("place", "words"))).getField("words")).alias("words"))


def token_odds(urls: DataFrame) -> tuple[DataFrame, float]:
    """``(token, odds)``, the log odds of unwanted against wanted for every token, and those of a URL without tokens."""
    side = lambda unwanted: F.count_if(F.col("seeded") == F.lit(unwanted))
    bad_urls, good_urls = urls.agg(side(True), side(False)).first()
    counts = urls.select("seeded", F.explode("tokens").alias("token")).groupBy("token").agg(
        side(True).alias("bad"), side(False).alias("good")).checkpoint()
    bad, good = (n or 0 for n in counts.agg(F.sum("bad"), F.sum("good")).first())

    def share(count: str, size: int) -> Column:
        """A token's share of a class, drawn towards its share of all tokens."""
        return (F.col(count) + SMOOTHING * (F.col("bad") + F.col("good")) / max(1, bad + good)) / (size + SMOOTHING)

    return (counts.select("token", (F.log(share("bad", bad)) - F.log(share("good", good))).alias("odds")),
            math.log(bad_urls + 1) - math.log(good_urls + 1))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = (), seed_terms: Sequence[str] = SEED_TERMS) -> DataFrame:
    """``(page_id, host, path, rule, verdict, unwanted)`` for every page.

    ``verdict`` is that of the longest fitting rule, else ``block`` if the model
    gives the URL a chance over one half of being ``unwanted``. A null URL or one
    without ``://`` has no host and no path. Repeated rows stay; an empty table
    gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path"))
    hosts = host_words(placed, word_counts(pages, seed_terms).checkpoint()).checkpoint()
    seeds = set(seed_terms)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words of the host, and those of the path with numbers masked."""
        for batch in batches:
            words = [found or [] for found in batch.column(2).to_pylist()]
            parts = [[f"/{part}" for part in re.findall(r"\w+", re.sub(r"\d+", "0", path.lower()))]
                     for path in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([not seeds.isdisjoint(found) for found in words], pa.bool_()),
                 pa.array([a + b for a, b in zip(words, parts)], pa.list_(pa.string()))], ["host", "path", "seeded", "tokens"])

    urls = placed.join(bounded_broadcast(hosts), F.col("host") == F.col("of_host"), "left").select(
        "host", "path", "words").mapInArrow(tokens, "host string, path string, seeded boolean, tokens array<string>")
    odds, prior = token_odds(urls)
    # whole numbers, whose sum does not depend on their order
    score = F.sum((F.col("odds") * ODDS_UNIT).cast("long")) / ODDS_UNIT
    scores = urls.dropDuplicates(["host", "path"]).select("host", "path", F.explode("tokens").alias("token")).join(
        bounded_broadcast(odds), "token").groupBy("host", "path").agg(score.alias("score"))
    scored = placed.join(scores, ["host", "path"], "left").withColumn(
        "unwanted", 1 / (1 + F.exp(-(F.coalesce("score", F.lit(0.0)) + prior))))
    fitting = fitting_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce("fitting.verdict", F.when(F.col("unwanted") > 0.5, "block").otherwise("allow"))
    return scored.withColumn("fitting", fitting).select(
        "page_id", "host", "path", F.col("fitting.rule").alias("rule"), verdict.alias("verdict"), "unwanted")
