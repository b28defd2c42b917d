import random
import re
from collections import Counter, defaultdict

import pytest

from pathcast.llm import divergence
from pathcast.llm.divergence import source_divergence
from pathcast.llm.transducer import Transducer

SCHEMA = "doc_id long, text string, lang string, source string, term string, total string"


def brute_force(rows, least, top):
    documents, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
        groups.add((lang, source))
    kept = {lang: sorted((t for t, n in found.items() if n >= least), key=str.encode) for lang, found in documents.items()}

    def share(group, term):
        total = sum(counts[group][t] for t in kept[group[0]])
        return 1 + 1000000000 * (counts[group][term] + 2) // (total + 2 * len(kept[group[0]]))

    differ = lambda p, q: (p - q) ** 2 // (p + q)
    expected = set()
    for group in groups:
        lang, source = group
        pairs = [(sum(differ(share(group, t), share(other, t)) for t in kept[lang]), other[1])
                 for other in groups if other[0] == lang and other != group]
        terms = [(differ(share(group, t), share((lang, None), t)), t) for t in kept[lang]
                 if counts[group][t] and share(group, t) > share((lang, None), t)]
        for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
            ranked = sorted(found, key=lambda row: (-row[0], row[1].encode()))[:limit]
            expected |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return expected


def made_up_rows():
    draw = random.Random(4)
    words = ["Apple", "apple", "ÄPFEL", "äpfel", "über", "x", "can't", "a1b", "日本語", "end.", "ź", "\U0001F600", "￮"] + [f"w{c}" for c in "abcdefgh"]
    rows = [(i, " ".join(draw.choices(words[draw.randrange(9):], k=draw.randrange(30))), draw.choice(["en", "de", None]),
             draw.choice(["a", "b", "c", "B", None]), "clash", "clash") for i in range(150)]
    rows += [(200, None, "en", "silent", None, None), (201, "", "fr", "a", None, None), (202, "1 2 3", "fr", "b", None, None),
             (203, "lone words", "fr", None, None, None), (204, "apple " * 50000, "en", "long", None, None)]
    return rows + rows[:20]


@pytest.mark.parametrize("small", [False, True])
def test_equals_brute_force(spark, monkeypatch, small):
    if small:  # several transducers, passes and tiles
        for name, value in {"RUN_TERMS": 3, "PASS_BYTES": 400, "TILE_SOURCES": 2, "TILE_TERMS": 4, "COUNTED_TERMS": 10}.items():
            monkeypatch.setattr(divergence, name, value)
    rows = made_up_rows()
    got = source_divergence(spark.createDataFrame(rows, SCHEMA), least_documents=5, top_terms=4)
    assert sorted(tuple(r) for r in got.collect()) == sorted(brute_force(rows, 5, 4))


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_transducer_numbers_terms_and_shares_states():
    draw = random.Random(2)
    terms = sorted({"".join(draw.choices("abcdé", k=draw.randrange(7))).encode() for _ in range(800)})
    machine = Transducer.from_bytes(Transducer.build(terms).to_bytes())
    assert machine.ordinals(terms).tolist() == list(range(len(terms)))
    assert machine.ordinals([b"abcdabcdabcd", b"zz", b"\xff"]).tolist() == [-1, -1, -1]
    endings = sorted(a + b for a in (b"walk", b"talk", b"jump") for b in (b"", b"ed", b"ing", b"s"))
    assert len(Transducer.build(endings)) == 12  # the four endings are stored once
    assert Transducer.build([]).ordinals([b"a", b""]).tolist() == [-1, -1]
