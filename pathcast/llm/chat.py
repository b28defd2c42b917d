"""Rebuild conversations from event logs and format them for training, with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What a text must not contain, and how it is written instead; the ampersand comes first.
ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")]
OPEN, CLOSE = "<turn role=", "</turn>\n"


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def fold_events(events: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: the final messages of every conversation, in order of their first event.

    ``events`` has ``conv_id``, ``seq`` (order within the conversation),
    ``message_id``, ``kind``, ``role`` and ``text``. A ``delta`` adds its text to the
    message; any other kind, such as ``edit`` or ``regenerate``, replaces all of it.
    An event delivered twice counts once, and events with the same ``seq`` follow by
    kind, then text. Null texts are empty, and a message has the role of its first
    event. Other columns are ignored. Messages are folded apart from each other, so a
    long conversation is spread over many tasks until its turns are listed.
    """
    messages = events.groupBy("conv_id", "message_id").agg(
        F.array_sort(F.collect_set(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text")))).alias("log"),
        F.min(F.struct("seq", "role")).alias("first"))
    # the text starts with the last event that replaces it, so it is put together only once
    start = F.array_max(F.transform("log", lambda event, i: F.when(event.kind == "delta", 0).otherwise(i))) + 1
    text = F.array_join(F.transform(F.slice("log", start, F.size("log")), lambda event: event.text), "")
    return messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("first.seq").alias("seq"), "message_id", F.coalesce("first.role", F.lit("")).alias("role"),
        text.alias("text")))).alias("turns"))


def render(conversations: DataFrame) -> DataFrame:
    """``(conv_id, chunks, formatted)``: the training text, whole and in chunks with their loss flag.

    Each turn is ``<turn role=ROLE>TEXT</turn>`` and a line feed. Markup characters
    in roles and texts are escaped, so no text can end its turn. The chunks add up
    to ``formatted``; ``trained`` marks those under the loss: the texts of assistants.
    """
    def chunk(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    chunks = F.flatten(F.transform("turns", lambda turn: F.array(
        chunk(F.concat(F.lit(OPEN), escape(turn.role), F.lit(">")), F.lit(False)),
        chunk(escape(turn.text), turn.role == "assistant"),
        chunk(F.lit(CLOSE), F.lit(False)))))
    return conversations.select("conv_id", chunks.alias("chunks")).withColumn(
        "formatted", F.array_join(F.transform("chunks", lambda c: c.text), ""))


def parse(formatted: Column) -> Column:
    """The turns, as structs of role and text, read back from a formatted conversation."""
    turns = F.filter(F.split(formatted, CLOSE), lambda turn: turn != "")
    return F.transform(turns, lambda turn: F.struct(
        unescape(F.regexp_extract(turn, f"^{OPEN}([^>]*)>", 1)).alias("role"),
        unescape(F.regexp_replace(turn, f"^{OPEN}[^>]*>", "")).alias("text")))


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """Turn counts and digests of what can be read back from rendered conversations."""
    turns = F.array_join(F.transform("read", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("chunks", lambda c: c.trained), lambda c: unescape(c.text)), "")
    return rendered.withColumn("read", parse(F.col("formatted"))).withColumn("loss", loss).select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
