"""Chat formatting from an event log.

A conversation is logged as events.  Its messages are rebuilt from them and
rendered into one training text with a mask of the spans to learn from.

Event kinds, in order of ``seq`` within their message:

- ``message``: the message's whole text
- ``delta``: a streamed piece, appended to the text so far
- ``edit``: a new text in place of the one so far
- ``regenerate``: drops the text so far; the pieces after it make the new one

A message stands where its first event stands.  In the rendered text a turn is
an opening mark for its role, its text and ``</s>``.  Control strings inside
texts get a backslash behind their bracket, and those that have backslashes
there already get one more, so that ``read_turns`` gives back every text
exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARKS = {"user": "[INST]", "assistant": "[ANSWER]", "system": "[SYS]"}
CLOSE = "</s>"
_CONTROL = r"((?:INST|ANSWER|SYS|ROLE)\]|s>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<]/?)(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<]/?)\\(\\*)" + _CONTROL, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of an event log with columns ``conv_id, message_id, seq, kind, role, text``.

    Returns ``conv_id, position, message_id, role, text``.  Null texts are
    empty; a null kind counts as ``message``; the role is the first one that
    the message's events name.  Events repeated in the log each count.
    """
    kind = F.coalesce("kind", F.lit("message"))
    event = F.struct("seq", kind.alias("kind"), F.coalesce("text", F.lit("")).alias("text"), "role")
    log = F.sort_array(F.collect_list(event))
    starts = F.filter(F.transform("log", lambda e, i: F.when(e["kind"] != "delta", i)), lambda i: i.isNotNull())
    start = F.greatest(F.coalesce(F.array_max(starts), F.lit(0)), F.lit(0))
    texts = F.transform(F.slice("log", start + 1, F.size("log")),
                        lambda e: F.when(e["kind"] == "regenerate", "").otherwise(e["text"]))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return events.groupBy("conv_id", "message_id").agg(log.alias("log")).select(
        "conv_id", F.col("log")[0]["seq"].alias("position"), "message_id", F.get(roles, 0).alias("role"),
        F.array_join(texts, "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` are the assistant's texts as ``start`` (from 0) and
    ``length`` in code points of ``formatted``.
    """
    role = F.coalesce("role", F.lit(""))
    mark = F.concat(F.lit("[ROLE]"), escape(role), F.lit("[/ROLE]"))
    for name, own in MARKS.items():
        mark = F.when(role == name, own).otherwise(mark)
    turns = messages.select("conv_id", "position", "message_id", (role == "assistant").alias("learn"),
                            mark.alias("mark"), escape(F.coalesce("text", F.lit(""))).alias("body"))
    size = F.length("mark") + F.length("body") + len(CLOSE)
    end = F.sum(size).over(Window.partitionBy("conv_id").orderBy("position", "message_id", "mark", "body").rowsBetween(
        Window.unboundedPreceding, 0))
    turn = F.struct(end.alias("end"), F.concat("mark", "body", F.lit(CLOSE)).alias("piece"), "learn",
                    F.length("body").cast("long").alias("length"))
    spans = F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(
        (t["end"] - len(CLOSE) - t["length"]).alias("start"), t["length"].alias("length")))
    return turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"), spans.alias("loss_spans"))


def format_chats(events: DataFrame) -> DataFrame:
    """Rebuild each conversation of an event log and render it; see ``fold_events`` and ``render``."""
    return render(fold_events(events))


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation as an array of ``role`` and ``text``."""
    pieces = F.split(formatted, CLOSE)
    mark = r"^(?:\[ROLE\](.*?)\[/ROLE\]|\[(INST|ANSWER|SYS)\])"

    def turn(piece: Column) -> Column:
        role = unescape(F.regexp_extract(piece, "(?s)" + mark, 1))
        for name, own in MARKS.items():
            role = F.when(piece.startswith(own), name).otherwise(role)
        return F.struct(role.alias("role"), unescape(F.regexp_replace(piece, "(?s)" + mark, "")).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def digest(chats: DataFrame) -> DataFrame:
    """What a reader gets back from rendered conversations, as counts and digests."""
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
