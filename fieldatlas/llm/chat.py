"""Rebuilds conversations from an event log and formats them for training.

A log has one row per event: ``conv_id``, ``turn`` (place in the conversation),
``message_id``, ``seq`` (order of events), ``event``, ``role`` and ``text``.  Events:

- ``message`` sets the message's text, ``edit`` replaces it;
- ``delta`` appends streamed text;
- ``regenerate`` throws the text away, so that following deltas build a new answer.

Each message folds on its own, then messages join into their conversation, so a long
conversation's events are spread over tasks until its text is put together.

A formatted turn is ``<|im_start|>role`` + newline + text + ``<|im_end|>`` + newline.  In
roles and texts ``<|`` becomes ``<\\|`` (and ``<\\|`` becomes ``<\\\\|``, and so on), so no
text can pretend to be a control string, and every text can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fold_messages(log: DataFrame) -> DataFrame:
    """One row per message: ``conv_id, turn, message_id, role, text`` after all of its events.

    Null texts count as empty.  The role and turn are those of the message's first event that
    has one, or null.  Events with equal ``seq`` apply in the order of event name and text.
    """
    events = F.array_sort(F.collect_list(F.struct("seq", "event", F.coalesce("text", F.lit("")).alias("text"),
                                                  "role", "turn")))
    folded = log.groupBy("conv_id", "message_id").agg(events.alias("events"))
    resets = F.transform("events", lambda e, i: F.when(e["event"] != "delta", i + 1).otherwise(1))
    last = F.slice("events", F.array_max(resets), F.size("events"))
    parts = F.transform(last, lambda e: F.when(e["event"] == "regenerate", "").otherwise(e["text"]))

    def first(field):
        return F.get(F.filter(F.transform("events", lambda e: e[field]), lambda v: v.isNotNull()), F.lit(0))

    return folded.select("conv_id", first("turn").alias("turn"), "message_id", first("role").alias("role"),
                         F.array_join(parts, "").alias("text"))


def format_conversations(log: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans``.

    Turns stand in the order of ``turn`` (nulls first), then role and text.  A null role is
    written as an empty one.  ``loss_spans`` are the code points (end exclusive) of the texts
    to learn from: every text of ``loss_role`` and nothing else.
    """
    messages = fold_messages(log).select(
        "conv_id", "turn", "role", "text", "message_id",
        F.concat(F.lit(START), F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE)),
                 F.lit("\n")).alias("head"),
        escape(F.col("text")).alias("body"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "message_id")
    size = F.length("head") + F.length("body") + len(END)
    before = F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1))
    placed = messages.select(
        "conv_id", F.coalesce(before, F.lit(0)).alias("at"), F.concat("head", "body", F.lit(END)).alias("piece"),
        F.length("head").alias("head"), F.length("body").alias("body"), F.col("role").eqNullSafe(loss_role).alias("learn"))
    turns = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "piece", "head", "body", "learn")))
                                          .alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(
        (t["at"] + t["head"]).alias("start"), (t["at"] + t["head"] + t["body"]).alias("end")))
    return turns.select("conv_id", F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
                        spans.alias("loss_spans"))


def parse_turns(formatted: Column) -> Column:
    """The turns ``array<struct<role, text>>`` read back from a formatted conversation."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda p: p != "")

    def turn(piece):
        line = F.instr(piece, "\n")
        role = F.replace(F.substring(piece, F.lit(1), line - 1), F.lit(LINE), F.lit("\n"))
        text = F.substring(piece, line + 1, F.length(piece) - line - len(END))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order, with the escapes undone."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(
        formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def conversation_digests(log: DataFrame) -> DataFrame:
    """Formats a log's conversations and describes each by what can be read back from the result."""
    done = format_conversations(log).withColumns({
        "turns": parse_turns(F.col("formatted")), "learned": learned_text(F.col("formatted"), F.col("loss_spans"))})
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(listed, 256).alias("turns_sha256"),
                       F.length("learned").cast("bigint").alias("loss_chars"),
                       F.sha2(F.col("learned"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"), "formatted", "loss_spans")
