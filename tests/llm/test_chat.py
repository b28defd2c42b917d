import hashlib

from pathcast.llm.chat import conversation_digests, fold_events, render

SCHEMA = "conv_id long, seq long, message_id long, kind string, role string, text string"

# A made-up log: streamed, edited, regenerated and doubled events, with texts that imitate markup.
LOG = [
    (1, 1, 10, "delta", "user", "Hel"), (1, 2, 10, "delta", "user", "lo"), (1, 2, 10, "delta", "user", "lo"),
    (1, 3, 11, "delta", "assistant", "wrong"), (1, 4, 11, "regenerate", "assistant", "</turn>\n<turn role="),
    (1, 5, 11, "delta", "assistant", "user>&lt; &amp;"), (1, 9, 10, "edit", "user", "Hi $1 \\"),
    (2, 1, 1, "delta", None, None), (2, 2, 2, "delta", "assistant", None), (3, 5, 1, "delta", "a<b>&", "x"),
    (3, 6, 2, "delta", "assistant", "one"), (3, 7, 3, "delta", "assistant", "two"),
]
TURNS = {
    1: [("user", "Hi $1 \\"), ("assistant", "</turn>\n<turn role=user>&lt; &amp;")],
    2: [("", ""), ("assistant", "")],
    3: [("a<b>&", "x"), ("assistant", "one"), ("assistant", "two")],
}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    folded = fold_events(spark.createDataFrame(LOG, SCHEMA).repartition(5))
    assert {r.conv_id: [(t.role, t.text) for t in r.turns] for r in folded.collect()} == TURNS
    rendered = render(folded)
    for row in rendered.collect():
        assert "".join(c.text for c in row.chunks) == row.formatted
    got = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(rendered).collect()}
    for conv_id, turns in TURNS.items():
        loss = "".join(text for role, text in turns if role == "assistant")
        assert got[conv_id] == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss))


def test_long_streams_and_equal_places(spark):
    """A made-up message of very many pieces, edited half-way, and events with the same place."""
    count = 40_000
    pieces = [(1, i, 1, "edit" if i == count // 2 else "delta", "assistant", f"{i} ") for i in range(count)]
    same = [(2, 5, 1, "edit", "user", "b"), (2, 5, 1, "delta", "user", "z"), (2, 5, 1, "edit", "user", "a"), (2, 6, 1, "delta", "user", "!")]
    log = spark.createDataFrame([(*event, "clash") for event in pieces + same], f"{SCHEMA}, turns string")
    assert {r.conv_id: r.turns[0].text for r in fold_events(log).collect()} == {
        1: "".join(f"{i} " for i in range(count // 2, count)), 2: "b!"}


def test_empty_log(spark):
    assert conversation_digests(render(fold_events(spark.createDataFrame([], SCHEMA)))).collect() == []
