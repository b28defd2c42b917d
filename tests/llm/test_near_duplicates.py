import random

import pytest

from pathcast.llm import set_links
from pathcast.llm.near_duplicates import estimated, near_duplicates, sketches

SCHEMA = "doc_id long, text string, component string"


def brute_force(rows, size):
    """Components by comparing every pair of shingle sets."""
    sets = {}
    for doc_id, text, _ in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        k = min(size, len(words))
        sets[doc_id] = {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if k else set()
    component = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    low = min(component[a], component[b])
                    changed |= component[a] != low or component[b] != low
                    component[a] = component[b] = low
    return {(d, len(sets[d]), component[d], component[d] == d) for d in sets}


def made_up_texts():
    """Invented texts: edited copies of a few bases that share one passage, and odd rows."""
    draw = random.Random(5)
    passage = [f"common{i}" for i in range(60)]
    texts = []
    for base in range(4):
        words = passage + [f"w{draw.randrange(3000)}" for _ in range(150)]
        for _ in range(25):
            copy = list(words)
            for _ in range(draw.randrange(0, 22)):
                copy[draw.randrange(len(copy))] = f"edit{draw.randrange(10 ** 6)}"
            texts.append(" ".join(copy))
    texts += [None, "", " \n ", "one", "ONE", "two words", "Two Words", "É b c d e", "é b c d e", "a b c d e f",
              "a b c d e", "x " * 50, "x " * 900, texts[0] + " tail", "word " + " ".join(f"l{i}" for i in range(30000))]
    return [(i * 3 + 1, t, "clash") for i, t in enumerate(texts)]


@pytest.mark.parametrize("task_shingles", [1_000_000, 1000])
def test_equals_brute_force(spark, monkeypatch, task_shingles):
    monkeypatch.setattr(set_links, "TASK_SHINGLES", task_shingles)
    rows = made_up_texts()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=2)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, 2)


@pytest.mark.parametrize("size", [70, 96, 130, 150])
def test_estimate_keeps_shortened_copies(spark, size):
    """Made-up texts of distinct words, each with a copy that ends after four fifths."""
    texts = [[f"t{i}w{j}" for j in range(size)] for i in range(2000)]
    rows = [(2 * i + k, " ".join(words[:end])) for i, words in enumerate(texts) for k, end in ((0, size), (1, -(-size * 4 // 5)))]
    classes = sketches(spark.createDataFrame(rows, "doc_id long, text string"), 1).checkpoint()
    pairs = spark.range(2000).selectExpr("2 * id as a", "2 * id + 1 as b")
    assert estimated(pairs, classes, 0.8).count() == 2000


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
