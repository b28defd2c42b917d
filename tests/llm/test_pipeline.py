import os

import pytest

import corpus_pipeline
from pathcast.llm import repeated_substrings


def test_stages_keep_clean_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    copy = docs.filter("length(text) > 500").orderBy("doc_id").limit(1).selectExpr(
        "9000001L as doc_id", "text", "lang", "source", "n_chars")
    odd = spark.createDataFrame([(9000002, None, None, None, None), (9000003, "", "en", "src1", 0)], docs.schema)
    kept = docs.unionByName(copy).unionByName(odd)
    counts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder).checkpoint()
        assert kept.schema.simpleString() == docs.schema.simpleString()
        counts[name] = kept.count()
    assert counts["language_id"] >= docs.filter("text rlike '[A-Za-z]'").count()
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert ids and not ids & {9000001, 9000002, 9000003}
    assert counts["suffix_dedup"] == counts["near_dedup"]


@pytest.mark.parametrize("task_stretches", [1024, 1])
def test_short_words_do_not_save_a_repeated_passage(spark, monkeypatch, task_stretches):
    """Made-up texts: a passage of 51 words, one of 50, and one in a script without blanks, each in two documents."""
    monkeypatch.setattr(repeated_substrings, "TASK_STRETCHES", task_stretches)
    words = lambda start, n: " ".join(f"{chr(97 + i % 26)}{i // 26}" for i in range(start, start + n))
    passage, shorter, unspaced = words(0, 51), words(100, 50), "".join(chr(0x4E00 + i) for i in range(51))
    texts = [f"One begins {passage} and ends.", f'Two quotes "{passage.replace(" ", "  ")}", then goes on.', f"Three {shorter} three",
             f"Four {shorter} four", f"五{unspaced}。", f"六{unspaced}！", None]
    docs = spark.createDataFrame([(i, text, "en", "made up", 0) for i, text in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r.doc_id: r.text for r in corpus_pipeline.suffix_dedup(spark, docs, "").collect()}
    assert kept == {0: "One begins  and ends.", 1: "Two quotes  then goes on.", 2: texts[2], 3: texts[3], 4: "五。", 5: "六！",
                    6: None}


def test_texts_stay_without_any_language_label(spark):
    docs = spark.createDataFrame([(1, "Clean text", None), (2, "Чистый", None), (3, "12 -- 7", None), (4, "", None), (5, None, "en")],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.language_id(spark, docs, "").collect()} == {1, 2}
