import random

import numpy as np
import pytest

from pathcast.llm import ngram_join, set_links
from pathcast.llm.ngram_join import signatures, similar_documents

SCHEMA = "doc_id long, text string, n_shingles string, component string"


def brute_force(rows, size, percent):
    """Components by comparing every pair of shingle sets."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        k = min(size, len(words))
        sets[doc_id] = {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if k else set()
    component = {d: d for d in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return sorted((d, len(sets[d]), component[d]) for d in sets)


def made_up_rows():
    """Invented texts: edited copies of a few bases that share one passage, and odd rows."""
    draw = random.Random(8)
    passage = [f"common{i}" for i in range(60)]
    texts = []
    for length in (4, 12, 40, 150, 700):
        words = passage[:length] + [f"w{draw.randrange(3000)}" for _ in range(length)]
        for _ in range(20):
            copy = list(words)
            for _ in range(draw.randrange(0, 2 + length // 20)):
                copy[draw.randrange(len(copy))] = f"edit{draw.randrange(10 ** 6)}"
            texts.append(" ".join(copy))
    texts += [None, "", " \n ", "one", "ONE", "two words", "Two Words", "É b c d e", "é b c d e", "a b c d e f",
              "a b c d e", "x " * 50, "x " * 900, texts[0] + " tail", "word " + " ".join(f"l{i}" for i in range(30000))]
    return [(i * 3 + 1, t, "clash", "clash") for i, t in enumerate(texts)]


@pytest.mark.parametrize("frequent, task_shingles", [(16, 1_000_000), (2, 2000)])
def test_equals_brute_force(spark, monkeypatch, frequent, task_shingles):
    monkeypatch.setattr(ngram_join, "FREQUENT", frequent)
    monkeypatch.setattr(set_links, "TASK_SHINGLES", task_shingles)
    rows = made_up_rows()
    got = similar_documents(spark.createDataFrame(rows, SCHEMA), shingle_words=4, similarity=0.85)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, 4, 85)


@pytest.mark.parametrize("percent", [60, 85, 100])
@pytest.mark.parametrize("often", [0.0, 0.3, 1.0])
def test_similar_sets_share_a_signature(percent, often):
    draw = np.random.default_rng(3)
    levels = np.where(draw.random(ngram_join.CELLS) < often, draw.integers(1, 9, ngram_join.CELLS), 0).astype(np.uint8)
    for size in [2, 3, 4, 5, 6, 7, 8, 9, 15, 16, 17, 40, 130, 511, 512, 900] * 4:
        tokens = draw.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
        shared = int(draw.integers(-(-percent * size // 100), size + 1))
        most = 100 * shared // percent - size  # tokens that only the second set may have
        a, b = np.sort(tokens[:size]), np.sort(np.r_[tokens[:shared], tokens[size:size + most]])
        assert len(np.intersect1d(signatures(a, levels, percent), signatures(b, levels, percent))), (size, shared, most)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(5, "a b c d e"), (5, "a b c d e"), (9, "A B C D E")], "doc_id long, text string")
    assert sorted(tuple(r) for r in similar_documents(docs).collect()) == [(5, 1, 5), (5, 1, 5), (9, 1, 5)]
    assert similar_documents(docs.limit(0)).collect() == []
