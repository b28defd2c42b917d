import os

import numpy as np
from pyspark.sql import functions as F

from pathcast.llm import language
from pathcast.llm.language import ByteLanguageModel, _softmax, identify_languages, train_language_model


def test_held_out_accuracy_and_odd_rows(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    fold = F.col("doc_id") % 4
    model = train_language_model(docs.filter(fold != 0))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 -- 7"), (-4, "\n")], "doc_id long, text string")
    held_out = docs.filter(fold == 0).select("doc_id", "text", "lang")
    got = identify_languages(held_out.unionByName(odd, allowMissingColumns=True), model).collect()
    right = [r.lang_pred == r.document.lang for r in got if r.document.doc_id >= 0]
    assert len(right) == held_out.count() and np.mean(right) > 0.98
    assert {(r.lang_pred, r.score) for r in got if r.document.doc_id < 0} == {("und", 0.0)}
    assert all(0 <= r.score <= 1 for r in got)


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([(None, "en"), ("text", None)], "text string, lang string")
    assert train_language_model(empty) is None
    assert [r.lang_pred for r in identify_languages(empty, None).collect()] == ["und", "und"]


def test_copies_do_not_crowd_out_other_texts(spark, monkeypatch):
    """Made-up texts, one of them repeated very often; the sample has different texts only."""
    seen = []
    monkeypatch.setattr(ByteLanguageModel, "fit", lambda model, segments, labels: seen.append((segments, labels)) or model)
    monkeypatch.setattr(language, "SAMPLE_DOCUMENTS", 50)
    copies = spark.range(20_000).selectExpr("'the same' as text", "'en' as lang")
    others = spark.range(2000).selectExpr("concat('text ', id) as text", "if(id % 2 = 0, 'en', 'de') as lang")
    assert train_language_model(copies.unionByName(others)).languages == ["de", "en"]
    [(segments, labels)] = seen
    assert np.bincount(labels).tolist() == [50, 50] and len(np.unique(segments, axis=0)) == 100


def test_gradients_match_differences():
    draw = np.random.default_rng(1)
    model = ByteLanguageModel(["a", "b"], units=3)
    codes = draw.integers(1, 5, (6, 4)).astype(np.uint8)
    labels = np.array([0, 1, 1, 0])
    out = draw.normal(size=(3, 2))

    def loss():
        states = np.stack(list(model.ahead.states(codes)))
        return -np.log(_softmax(states @ out)[:, np.arange(4), labels]).sum()

    trace = []
    states = np.stack(list(model.ahead.states(codes, trace)))
    error = _softmax(states @ out)
    error[:, np.arange(4), labels] -= 1
    slopes = model.ahead.gradients(trace, error @ out.T)
    for name, at in (("state", (1, 2)), ("state", (0, 7)), ("state", (2, 4)), ("byte", (codes[2, 1], 3)), ("byte", (codes[0, 0], 8))):
        weight = model.ahead.weights[name]
        held = weight[at]
        weight[at] = held + 0.01
        above = loss()
        weight[at] = held - 0.01
        slope = (above - loss()) / 0.02
        weight[at] = held
        assert abs(slope - slopes[name][at]) < 0.02 * max(1, abs(slope))
