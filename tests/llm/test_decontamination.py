import random
import re

from pathcast.llm.decontamination import benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, items):
    out = set()
    for doc_id, text, _ in docs:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            item = words_of(item)
            span = min(10, len(item))
            for i in range(len(item) - span + 1 if span else 0):
                for j in range(len(words) - span + 1):
                    if words[j:j + span] == item[i:i + span]:
                        hit.update(range(j, j + span))
                        found.add(item_id)
        out.add((doc_id, len(words), len(hit), tuple(sorted(found)), bool(hit)))
    return out


def made_up_tables():
    """Invented texts: passages of items, long and short ones, quoted with other case and punctuation."""
    draw = random.Random(9)
    prose = lambda n: [draw.choice("abcdefg") + draw.choice("éxyz12") for _ in range(n)]
    items = [prose(n) for n in (30, 25, 10, 9, 4, 60)]
    items.append(items[0][5:20])
    docs = []
    for n in range(60):
        item = draw.choice(items)
        start = draw.randrange(len(item))
        part = item[start:start + draw.randrange(5, 30)]
        docs.append(", ".join(prose(draw.randrange(30)) + [w.upper() if w.isascii() else w for w in part] + prose(5)))
    docs += [None, "", "...", " ".join(items[3]), " ".join(items[0] * 40), docs[0]]
    return ([(i, t, "clash") for i, t in enumerate(docs)],
            [(i + 7, " ".join(t)) for i, t in enumerate(items)] + [(90, None), (91, ""), (92, "--")])


def result(df):
    return {(r.doc_id, r.n_words, r.n_hit, tuple(sorted(r["items"])), r.contaminated) for r in df.collect()}


def test_equals_brute_force(spark):
    docs, items = made_up_tables()
    got = benchmark_hits(spark.createDataFrame(docs, "doc_id long, text string, items string"),
                         spark.createDataFrame(items, "item_id long, text string"))
    assert result(got) == brute_force(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert result(benchmark_hits(docs, items.limit(0))) == {(1, 2, 0, (), False)}
    assert result(benchmark_hits(docs.limit(0), items)) == set()
