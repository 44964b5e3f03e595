"""Training text from event logs of chats.

A chat service does not store messages but what happened to them: a message starts,
text arrives in pieces, a reply is regenerated, a message is edited.  The log is
partitioned by conversation and sorted by sequence, and the events of each message
are folded into its final text.  A template then renders the turns into one string.

The template's control strings, and those of other common templates, are escaped
where they occur inside a text, and ``read_turns`` restores them.  So no message can
fake a turn, and nothing is lost.  Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<|start|>", "<|message|>", "<|end|>"

#: What follows the first character of a control string: ours, or <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"

#: Events after which the text so far no longer counts.
RESTARTS = ("start", "regenerate", "edit")


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string, however many it has there already."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """One row per message from columns conv_id, seq, message, event, role, text.

    ``start`` opens a message and names its role, ``delta`` adds text, ``regenerate``
    drops the text so far and ``edit`` replaces it; null text is empty.  Returns
    conv_id, position (the message's first seq), role, text.  ``seq`` and ``message``
    may have any type that can be ordered.  Events repeated with the same seq count once.
    """
    log = events.select("conv_id", "message", F.struct("seq", "event", "role", F.coalesce("text", F.lit("")).alias("text")).alias("e"))
    folded = log.groupBy("conv_id", "message").agg(F.array_sort(F.collect_set("e")).alias("log"))
    restart = F.coalesce(F.array_max(F.transform("log", lambda e, i: F.when(e["event"].isin(*RESTARTS), i))), F.lit(0))
    kept = F.slice("log", restart + 1, F.size("log"))
    return folded.select(
        "conv_id",
        F.element_at("log", 1)["seq"].alias("position"),
        F.coalesce(F.try_element_at(F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull()), F.lit(1)), F.lit("")).alias("role"),
        F.array_join(F.transform(kept, lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss.

    ``loss`` lists the stretches to train on as (turn, first, chars): the text of
    each message by ``trained_role``, counted in code points from the start of its
    rendered turn.
    """
    role, text = escape(F.col("role")), escape(F.col("text"))
    turns = messages.select("conv_id", F.struct("position", "role", role.alias("shown_role"), text.alias("shown")).alias("t"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    rendered = F.transform("turns", lambda t: F.concat(F.lit(START), t["shown_role"], F.lit(BODY), t["shown"], F.lit(END)))
    spans = F.transform("turns", lambda t, i: F.struct(i.alias("turn"), (F.length(t["shown_role"]) + len(START + BODY)).alias("first"), F.length(t["shown"]).alias("chars"), (t["role"] == trained_role).alias("trained")))
    spans = F.transform(F.filter(spans, lambda s: s["trained"]), lambda s: s.dropFields("trained"))
    return grouped.select("conv_id", F.array_join(rendered, "").alias("formatted"), spans.alias("loss"))


def _turns(formatted: Column) -> Column:
    """The rendered turns of a formatted conversation, without their end marks."""
    parts = F.split(formatted, r"<\|end\|>")
    return F.slice(parts, F.lit(1), F.size(parts) - 1)


def read_turns(formatted: Column) -> Column:
    """array<struct<role, text>>: the turns read back from a formatted conversation."""
    def turn(t: Column) -> Column:
        at = F.instr(t, BODY)
        return F.struct(unescape(F.substring(t, F.lit(len(START) + 1), at - len(START) - 1)).alias("role"), unescape(F.substring(t, at + len(BODY), F.length(t))).alias("text"))

    return F.transform(_turns(formatted), turn)


def trained_text(formatted: Column, loss: Column) -> Column:
    """The original text under the loss mask, stretch after stretch."""
    turns = _turns(formatted)
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(F.get(turns, s["turn"]), s["first"] + 1, s["chars"]))), "")
