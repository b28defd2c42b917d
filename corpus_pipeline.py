"""Clean a corpus in five stages: language, near copies, repeated passages, benchmarks, source mix.

Each stage takes ``(spark, docs, sf_dir)`` and returns the rows that go on, with
the columns of ``documents``; the last one adds ``copy_number``. Stages read all
that their predecessor kept.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcast.llm.decontamination import benchmark_hits
from pathcast.llm.language import UNKNOWN, identify_languages, train_language_model
from pathcast.llm.mixing import mix_sources
from pathcast.llm.near_duplicates import near_duplicates
from pathcast.llm.repeated_substrings import cut_repeats
from pathcast.session import shared_dir

# A document goes if its most likely language is less likely than this.
LEAST_LANGUAGE_SCORE = 0.3

# Words of the shortest passage that is cut where it repeats.
PASSAGE_WORDS = 51


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts, texts without letters, and unclear ones.

    Without any labelled text there is nothing to tell languages by, and unclear ones stay.
    """
    model = train_language_model(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    labelled = identify_languages(docs, model)
    return labelled.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("document.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` of each group of near copies, once."""
    kept = near_duplicates(docs).filter("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words that occur elsewhere; every document stays, with what is left of its text."""
    text = F.when(F.col("document.text").isNotNull(), F.col("kept").cast("string"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut_repeats(docs, PASSAGE_WORDS, by_words=True).select(
        *(changed.get(name, F.col("document")[name]).alias(name) for name in docs.columns))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    hits = benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(hits.filter("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that all sources weigh the same, in random order."""
    return mix_sources(docs)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("suffix_dedup", suffix_dedup),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the session's shared folder and read again."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"

    def stored(docs: DataFrame, stage: tuple) -> DataFrame:
        name, apply = stage
        apply(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    return reduce(stored, STAGES, spark.read.parquet(f"{sf_dir}/documents.parquet"))
