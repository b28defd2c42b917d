import random
import re

from pathcast.llm.repetition import repetition_rules


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows, again = {}, set()
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    for places in windows.values():
        if len(places) > 1:
            again |= {i + j for i in places for j in range(8)}
    longest = max((n for i in range(len(words)) for j in range(i) for n in [next(
        (k for k in range(len(words) - i) if words[i + k] != words[j + k]), len(words) - i)]), default=0)
    failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(again), longest, failed, not failed and 4 * len(again) <= len(words) and longest <= 100)


def test_equals_brute_force(spark):
    draw = random.Random(2)
    prose = lambda n, kinds: " ".join(f"é{draw.randrange(kinds)}" + draw.choice(["", "", "#", "\n"]) for _ in range(n))
    texts = [prose(draw.randrange(1, 200), kinds) for kinds in (2, 5, 40, 5000) for _ in range(12)]
    part = prose(30, 5000)
    # made-up odd texts: nothing, blanks, one word over and over, a repeated paragraph
    texts += [None, "", " \n\t", "w", "w " * 150, f"{part} {prose(200, 5000)} {part}", "a b c " * 25, "x\n\nx\nx \n"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = repetition_rules(spark.createDataFrame(rows, "doc_id long, text string, kept string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == {i: brute_force(t) for i, t, _ in rows}


def test_empty_table(spark):
    assert repetition_rules(spark.createDataFrame([], "doc_id long, text string")).collect() == []
