"""Chat training text from an event log of conversations.

A conversation log holds one row per event: a message opens, streamed deltas add to
it, an edit replaces what it said, a regeneration throws it away to be streamed anew.
``final_messages`` folds the events into the messages as they stood at the end,
``format_conversations`` renders each conversation as one string with its loss mask,
and ``read_conversations`` reads turns and masked text back from that output.

Inside texts and roles, control strings get a backslash after their first character
(one more if some are there already), so none can be mistaken for a real mark and
the step can be undone exactly.

Null texts and roles count as empty, unknown kinds as deltas. An event that the log holds
twice counts once. Different events with equal sequence numbers are taken in the order of
kind (message, regenerate, edit, delta) and text. Messages are ordered by their first event, then role, text and message key.
An empty log gives no conversations. Other input columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
#: What may follow "<" or "[" to make a control string: our own marks and those of common chat templates.
AFTER_ANGLE, AFTER_BRACKET = r"\\*(?:\||/?s>)", r"\\*/?INST\]"


def escaped(text: Column) -> Column:
    """Text in which no control string is left."""
    return F.regexp_replace(text, rf"(?<=<)(?={AFTER_ANGLE})|(?<=\[)(?={AFTER_BRACKET})", r"\\")


def unescaped(text: Column) -> Column:
    """Exact inverse of ``escaped``."""
    return F.regexp_replace(text, rf"(?<=<)\\(?={AFTER_ANGLE})|(?<=\[)\\(?={AFTER_BRACKET})", "")


def final_messages(events: DataFrame) -> DataFrame:
    """Messages as they stand after all events.

    ``events`` has conv_id, message (key of a message in its conversation), seq, kind
    (message, delta, edit or regenerate), role and text. Returns conv_id, message,
    first_seq, role and text. Only the events since the last edit, regeneration or
    opening count towards the text.
    """
    kind = F.coalesce(F.col("kind"), F.lit("delta"))
    step = F.when(kind == "message", 0).when(kind == "regenerate", 1).when(kind == "edit", 2).otherwise(3)
    text = F.when(kind == "regenerate", "").otherwise(F.coalesce(F.col("text"), F.lit("")))
    event = F.struct(F.col("seq"), step.alias("step"), text.alias("text"))
    folded = events.groupBy("conv_id", "message").agg(
        F.min("seq").alias("first_seq"),
        F.max_by(F.col("role"), F.when(F.col("role").isNotNull(), F.struct(event, "role"))).alias("role"),
        F.max(F.when(step < 3, event)).alias("reset"),
        F.array_sort(F.collect_set(event)).alias("events"),
    )
    lasting = F.filter("events", lambda e: F.col("reset").isNull() | (e >= F.col("reset")))
    return folded.select(
        "conv_id", "message", "first_seq", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(lasting, lambda e: e["text"]), "").alias("text"),
    )


def format_conversations(messages: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One formatted string per conversation, with the spans that carry loss.

    Takes the columns of ``final_messages``. Returns conv_id, formatted and loss_spans, an
    array of (start, length) in code points from 0: the texts of ``learn_role``, in order.
    """
    order = Window.partitionBy("conv_id").orderBy("first_seq", "role", "text", "message")
    head = F.concat(F.lit(START), escaped(F.col("role")), F.lit(TEXT))
    turns = (
        messages.withColumn("head", head)
        .withColumn("body", escaped(F.col("text")))
        .withColumn("turn", F.concat("head", "body", F.lit(END)))
        .withColumn("ends", F.sum(F.length("turn")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    body_start = F.col("ends") - len(END) - F.length("body")
    span = F.when(F.col("role") == learn_role, F.struct(body_start.alias("start"), F.length("body").cast("long").alias("length")))
    return (
        turns.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("ends", "turn"))).alias("turns"), F.array_sort(F.collect_list(span)).alias("loss_spans"))
        .select("conv_id", F.array_join(F.col("turns.turn"), "").alias("formatted"), "loss_spans")
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back.

    Returns conv_id, turns (array of role and text), loss_text (the masked texts joined)
    and formatted.
    """
    turns = F.filter(F.split("formatted", r"<\|start\|>"), lambda t: t != "")
    parts = F.transform(turns, lambda t: F.split(F.substring_index(t, END, 1), r"<\|text\|>"))
    masked = F.transform("loss_spans", lambda s: unescaped(F.col("formatted").substr((s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return formatted.select(
        "conv_id", F.transform(parts, lambda p: F.struct(unescaped(p[0]).alias("role"), unescaped(p[1]).alias("text"))).alias("turns"),
        F.array_join(masked, "").alias("loss_text"), "formatted",
    )


def turn_events(conversations: DataFrame) -> DataFrame:
    """The event log of a table that has one finished turn per row: every row opens its own message."""
    return conversations.select(
        "conv_id", F.monotonically_increasing_id().alias("message"), F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text"
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations of a table of turns and digest what reads back from the output."""
    back = read_conversations(format_conversations(final_messages(turn_events(conversations))))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
