"""Reversible chat formatting.

A turn is rendered as ``[INST]role[/INST]text</s>``. The grammar has one reading: a turn
ends at the first ``</s>``, and its role at the first ``[/INST]``. Each rendered turn is
parsed again; if that does not give back its role and text, the control strings in them
are escaped by a backslash after their first character, which the parser takes away
again. Only conflicting turns are changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, HEAD_END, TURN_END = "[INST]", "[/INST]", "</s>"
#: A control string with any number of backslashes after its first character.
CONTROL = r"([<\[])(\\*)(/s>|/?INST\])"
ESCAPED = r"([<\[])(\\*)\\(/s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(HEAD_END), text, F.lit(TURN_END))


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    def turn(part: Column) -> Column:
        head = F.substring_index(part, HEAD_END, 1)
        role = head.substr(F.lit(len(START) + 1), F.length(head))
        text = part.substr(F.length(head) + len(HEAD_END) + 1, F.length(part))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, TURN_END)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One formatted string for each conversation, with its loss mask.

    ``turns``: conv_id, turn, role, text; other columns are ignored. Returns conv_id,
    formatted and loss: an array of (start, turn, offset, length) that covers the text of each
    turn of ``trained_role``, in order. ``start`` counts code points from the beginning of
    the conversation, ``offset`` from that of the rendered turn, numbered from 0. Turns are ordered by turn, nulls first, then
    role and text, so repeated turns stay. Null roles and texts count as empty, rows without a
    conv_id form one conversation, and an empty table gives an empty result. A conversation is
    one value, so it must fit into a task.
    """
    plain = turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                         F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    tried = plain.withColumn("raw", render_turn(F.col("role"), F.col("text")))
    same = parse_chat(F.col("raw")) == F.array(F.struct("role", "text"))
    fits = tried.withColumn("fits", same)
    keep = lambda c: F.when(F.col("fits"), F.col(c)).otherwise(escape(F.col(c)))
    ready = fits.select("conv_id", "turn", "role", "text", keep("role").alias("head"),
                        keep("text").alias("body"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rendered = ready.withColumn("out", render_turn(F.col("head"), F.col("body")))
    length = F.length("out")
    placed = rendered.withColumn("start", F.sum(length).over(order.rowsBetween(
        Window.unboundedPreceding, 0)) - length).withColumn("number", F.row_number().over(order) - 1)
    offset = F.length("head") + len(START + HEAD_END)
    mask = F.when(F.col("role") == trained_role, F.struct(
        (F.col("start") + offset).alias("start"), F.col("number").alias("turn"),
        offset.alias("offset"), F.length("body").alias("length")))
    chats = placed.select("conv_id", "start", "out", mask.alias("loss")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "out"))).alias("turns"),
        F.array_sort(F.collect_list("loss")).alias("loss"))
    return chats.select("conv_id", F.array_join("turns.out", "").alias("formatted"), "loss")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Counts and hashes read back from formatted conversations, to compare with their source."""
    parts = chats.withColumn("parts", F.split("formatted", TURN_END))
    read = parts.select("conv_id", "formatted", parse_chat(F.col("formatted")).alias("turns"), F.array_join(
        F.transform("loss", lambda m: unescape(F.get("parts", m["turn"]).substr(
            m["offset"] + 1, m["length"]))), "").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
