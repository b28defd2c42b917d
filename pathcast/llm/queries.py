"""Corpus queries; each takes ``(spark, folder)``, the folder holding the tables as Parquet."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcast.llm.decontamination import benchmark_hits
from pathcast.llm.divergence import source_divergence
from pathcast.llm.language import identify_languages, train_language_model
from pathcast.llm.mixing import mix_sources
from pathcast.llm.near_duplicates import near_duplicates
from pathcast.llm.ngram_join import similar_documents
from pathcast.llm.page_text import main_text
from pathcast.llm.repeated_substrings import cut_repeats
from pathcast.llm.repetition import repetition_rules
from pathcast.llm.url_filter import judge_urls
from pathcast.llm.warc import read_archives, write_archives
from pathcast.session import shared_dir

# Hosts and paths that are judged without looking at their words.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
             ("block", "com/de/")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose two-word shingle sets overlap by 80 % or more."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=2, similarity=0.8)


def joined_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingle sets overlap by 85 % or more."""
    return similar_documents(table(spark, folder, "documents"), shingle_words=4, similarity=0.85)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's bytes left after cutting every 400-byte string that occurs elsewhere."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return cut_repeats(table(spark, folder, "documents"), length=400).select(
        "document.doc_id", F.coalesce(F.octet_length("document.text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated so that every source has the same share, in random order."""
    return mix_sources(table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item."""
    listed = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a quarter of the documents is held out from training."""
    docs = table(spark, folder, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    model = train_language_model(docs.filter(fold != 2))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "document.doc_id", (F.crc32(F.col("document.doc_id").cast("string")) % 4 == 2).alias("held_out"),
        "lang_pred", "score")


def repetitive_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of repeated words and lines in each document, and whether it is kept."""
    return repetition_rules(table(spark, folder, "documents"))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the wording of each source differs from the other sources of its language."""
    return source_divergence(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives in the shared folder, as read back from there."""
    archives = f"{shared_dir(spark)}/warc-{uuid.uuid4().hex}"
    write_archives(table(spark, folder, "pages"), archives)
    return read_archives(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is wanted."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)
