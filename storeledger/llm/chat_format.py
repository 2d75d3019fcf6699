"""Chat training windows with a token budget and a loss mask.

Turns of a conversation are laid out by their running token total: a window
takes the turns whose total ends within its share of the budget, so it never
cuts a turn.  The system turn opens every window, and the last turns before a
window are repeated as context up to ``history`` tokens.  Only assistant turns
that are new in a window are under the loss mask, so each is learned once.

Each turn reads ``### role: text</turn>`` plus a line feed.  Control strings
inside texts are escaped with a backslash and can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEAD, TAIL = "### ", "</turn>\n"
#: What is escaped and how; a backslash comes first, so escapes stay distinct.
ESCAPES = (("\\", "\\b"), ("### ", "\\h"), ("</turn>", "\\t"))
ROLE_END = (": ", "\\c")


def escape(text: Column, *more: tuple[str, str]) -> Column:
    for plain, code in (*ESCAPES, *more):
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column, *more: tuple[str, str]) -> Column:
    for plain, code in reversed((*ESCAPES, *more)):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def token_count(text: Column) -> Column:
    """A close upper estimate of tokens: one for every three bytes, and one for the turn."""
    return F.floor(F.octet_length(text) / 3) + 1


def format_chats(turns: DataFrame, budget: int = 1024, history: int = 128) -> DataFrame:
    """(conv_id, window, text, n_repeated, loss_spans) from rows of conv_id, turn, role, text.

    ``loss_spans`` are (start, length) pairs in code points of ``text``; the
    first ``n_repeated`` turns of a window are repeated ones.  Null roles and
    texts count as empty, null turns come first, equal turns are ordered by
    role and text, and repeated rows are turns of their own.  A window passes
    the budget only if one of its turns is longer than half of it.  A null
    conv_id is a conversation like any other.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    span = Window.partitionBy("conv_id", "span").orderBy("pos")
    rest_of_span = span.rowsBetween(0, Window.unboundedFollowing)
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    laid_out = (
        rows.withColumn("tokens", token_count(F.col("text")))
        .withColumn("pos", F.row_number().over(in_order))
        .withColumn("total", F.sum("tokens").over(so_far))
        .withColumn("span", F.floor((F.col("total") - 1) / (budget // 2)))
        .withColumn("first_turn", F.first(F.struct("role", "text")).over(so_far))
        .withColumn("to_span_end", F.sum("tokens").over(rest_of_span))
        .withColumn("next_span", F.lead("span").over(in_order))
        .withColumn("next_span", F.last("next_span").over(rest_of_span))
    )
    system = F.when(F.col("first_turn.role") == "system", F.col("first_turn"))
    repeats = (
        (F.col("to_span_end") <= history)
        & F.col("next_span").isNotNull()
        & ~((F.col("pos") == 1) & (F.col("role") == "system"))
    )
    placed = laid_out.withColumn("system", system).withColumn(
        "window", F.explode(F.when(repeats, F.array("span", "next_span")).otherwise(F.array("span")))
    )
    turn = F.struct("pos", (F.col("window") > F.col("span")).alias("repeated"), "role", "text")
    windows = placed.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), F.first("system").alias("system"), F.min("pos").alias("first_pos")
    )
    opening = F.when(
        F.col("system").isNotNull() & (F.col("first_pos") > 1),
        F.array(F.struct(F.lit(0).alias("pos"), F.lit(True).alias("repeated"), "system.role", "system.text")),
    ).otherwise(F.slice("turns", 1, 0))
    shown = F.transform(
        F.concat(opening, "turns"),
        lambda t: F.struct(
            F.concat(F.lit(HEAD), escape(t["role"], ROLE_END), F.lit(ROLE_END[0])).alias("head"),
            escape(t["text"]).alias("body"),
            t["repeated"].alias("repeated"),
            (~t["repeated"] & (t["role"] == "assistant")).alias("learned"),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate(
        "shown",
        start,
        lambda so, t: F.struct(
            (so["at"] + F.length(t["head"]) + F.length(t["body"]) + len(TAIL)).alias("at"),
            F.when(
                t["learned"],
                F.concat(
                    so["spans"],
                    F.array(F.struct((so["at"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length"))),
                ),
            )
            .otherwise(so["spans"])
            .alias("spans"),
        ),
        lambda so: so["spans"],
    )
    return windows.withColumn("shown", shown).select(
        "conv_id",
        "window",
        F.array_join(F.transform("shown", lambda t: F.concat(t["head"], t["body"], F.lit(TAIL))), "").alias("text"),
        F.size(F.filter("shown", lambda t: t["repeated"])).alias("n_repeated"),
        spans.alias("loss_spans"),
    )


def read_chats(windows: DataFrame) -> DataFrame:
    """(conv_id, n_turns, turns, learned, formatted_chars) read back from formatted windows.

    ``turns`` are the new turns of all windows in order, as role and text;
    ``learned`` is the unescaped text under each loss span.
    """
    parts = F.split("text", TAIL)
    fresh = F.slice(parts, F.col("n_repeated") + 1, F.size(parts) - 1 - F.col("n_repeated"))

    def parse(turn: Column) -> Column:
        head = F.substring_index(turn, ROLE_END[0], 1)
        role = F.substr(head, F.lit(len(HEAD) + 1))
        body = F.substr(turn, F.length(head) + len(ROLE_END[0]) + 1)
        return F.struct(unescape(role, ROLE_END).alias("role"), unescape(body).alias("text"))

    learned = F.transform("loss_spans", lambda s: unescape(F.substr("text", s["start"] + 1, s["length"])))
    each = windows.select(
        "conv_id",
        F.struct(
            "window",
            F.transform(fresh, parse).alias("turns"),
            learned.alias("learned"),
            F.length("text").cast("long").alias("chars"),
        ).alias("part"),
    )
    in_order = each.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return in_order.select(
        "conv_id",
        F.flatten("parts.turns").alias("turns"),
        F.flatten("parts.learned").alias("learned"),
        F.aggregate("parts.chars", F.lit(0).cast("long"), lambda a, b: a + b).alias("formatted_chars"),
    ).select("conv_id", F.size("turns").cast("long").alias("n_turns"), "turns", "learned", "formatted_chars")
