import random
from collections import Counter

import pytest

from pathcast.llm import repeated_substrings
from pathcast.llm.repeated_substrings import cut_repeats

SCHEMA = "doc_id long, text string, kept string, start long"


def brute_force(rows, length):
    """Remaining bytes by counting every window of the corpus."""
    texts = {row[0]: (row[1] or "").encode() for row in rows}
    seen = Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for doc_id, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = "".join(map(str, gone)).replace("0", " ").split()
        out[doc_id] = (bytes(b for b, g in zip(text, gone) if not g), sum(gone), len(spans))
    return out


def made_up_texts():
    """Invented texts that share passages of many lengths, with periodic and odd ones."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdeé ") for _ in range(6))
    prose = lambda n: "".join(word() for _ in range(n))
    passages = [prose(n) for n in (6, 7, 8, 12, 30, 60)]
    texts = ["".join(draw.choice([prose(draw.randrange(1, 20)), draw.choice(passages)]) for _ in range(6))
             for _ in range(60)]
    texts += [None, "", "short", "a" * 39, "a" * 41, "a" * 300, "ab" * 100, texts[0], texts[1][:90], passages[5] * 2]
    return [(i, t, "clash", i) for i, t in enumerate(texts)]


@pytest.mark.parametrize("task_stretches", [1024, 3])
def test_equals_brute_force(spark, monkeypatch, task_stretches):
    monkeypatch.setattr(repeated_substrings, "TASK_STRETCHES", task_stretches)
    rows = made_up_texts()
    got = {r.document.doc_id: (bytes(r.kept), sum(s.end - s.start for s in r.removed), len(r.removed))
           for r in cut_repeats(spark.createDataFrame(rows, SCHEMA), length=40).collect()}
    assert got == brute_force(rows, 40)


def test_long_text_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(repeated_substrings, "PIECE", 100)
    rows = made_up_texts()[:12]
    table = [tuple(map(int, row)) for text in (r[1] for r in rows)
             for part in repeated_substrings.stretches(text.encode(), 40) for row in zip(*part)]
    windows = sum(len(r[1].encode()) - 39 for r in rows if len(r[1].encode()) >= 40)
    assert sum(row[3] for row in table) == windows


def test_empty_table(spark):
    assert cut_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
