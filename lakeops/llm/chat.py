"""Conversations written as training text that can be read back without loss.

A template marks where each turn begins and ends. A text that holds such a mark itself would be read as another
turn, so every turn is written, parsed again and compared with its source. Where they differ its marks are escaped,
and the finished conversation is parsed and compared once more. All of it is column expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: User turns stand in [INST] ... [/INST], all others end with </s>, and roles other than user and assistant are
#: named between [ROLE] and [SAYS].
MARKS = ("[INST]", "[/INST]", "[ROLE]", "[SAYS]", "</s>")
# Marks with any number of backslashes after their first character, and with one at least.
ESCAPABLE = r"([\[<])(\\*(?:/?INST\]|ROLE\]|SAYS\]|/s>))"
ESCAPED = r"([\[<])\\(\\*(?:/?INST\]|ROLE\]|SAYS\]|/s>))"
# After a closing mark; the single character comes first because it is quick to rule out.
TURN_END = r"(?<=[\]>])(?<=\[/INST\]|</s>)"


def escape(text: Column) -> Column:
    """``text`` with one more backslash inside every mark, so that none is left bare."""
    return F.regexp_replace(text, ESCAPABLE, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.when(F.contains(text, F.lit("\\")), F.regexp_replace(text, ESCAPED, "$1$2")).otherwise(text)


def bare(text: Column) -> Column:
    """True where ``text`` holds a mark that is not escaped."""
    return reduce(or_, (F.contains(text, F.lit(mark)) for mark in MARKS))


def written(role: Column, text: Column) -> Column:
    """A turn as segments (text, loss), of which those with loss are what a model should learn to say."""
    part = lambda text, loss=False: F.struct(text.alias("text"), F.lit(loss).alias("loss"))
    return F.when(role == "user", F.array(part(F.concat(F.lit("[INST] "), text, F.lit(" [/INST]"))))) \
        .when(role == "assistant", F.array(part(text, True), part(F.lit("</s>")))) \
        .otherwise(F.array(part(F.concat(F.lit("[ROLE]"), role, F.lit("[SAYS]"), text, F.lit("</s>")))))


def formatted(segments: Column) -> Column:
    """The text of a conversation's segments."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def turns(text: Column) -> Column:
    """Roles and texts of a formatted conversation; null in place of a turn that breaks the grammar."""
    def opened(turn: Column) -> Column:
        user = turn.startswith("[INST] ") & turn.endswith(" [/INST]")
        length = F.length(turn)
        return F.when(user, F.struct(F.lit("user").alias("role"), F.substring(turn, F.lit(8), length - 15).alias("text"))) \
            .when(turn.endswith("</s>"), F.struct(F.lit("assistant").alias("role"), F.substring(turn, F.lit(1), length - 4).alias("text")))

    def named(turn: Column) -> Column:
        said = F.locate("[SAYS]", turn["text"])
        return F.when(turn["text"].startswith("[ROLE]") & (said > 0), F.struct(
            F.substring(turn["text"], F.lit(7), said - 7).alias("role"),
            F.substring(turn["text"], said + 6, F.length(turn["text"])).alias("text"))).otherwise(turn)

    def read(turn: Column) -> Column:
        return F.when(~bare(turn["role"]) & ~bare(turn["text"]),
                      F.struct(unescape(turn["role"]).alias("role"), unescape(turn["text"]).alias("text")))

    # One pass for each step, since a lambda computes anew whatever it names twice.
    found = F.filter(F.split(text, TURN_END), lambda turn: turn != "")
    for step in (opened, named, read):
        found = F.transform(found, step)
    return found


def format_conversations(messages: DataFrame) -> DataFrame:
    """conv_id and ``segments`` of every conversation of ``messages`` (conv_id, turn, role, text).

    The segments' texts joined (see :func:`formatted`) are the conversation; :func:`turns` reads it back. Segments
    with ``loss`` hold each assistant text once, escaped, and nothing else. Turns are in the order of ``turn``,
    those with equal numbers in the order of their text; repeated rows are repeated turns. Null roles and texts are
    empty, and rows without a conv_id are one conversation. Each turn is written before its conversation is gathered, which has
    to fit in one row.
    """
    clean = messages.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    plain, safe = (written(f(F.col("role")), f(F.col("text"))) for f in (lambda c: c, escape))
    # A role that needs escaping is no longer the plain "user" or "assistant", and those never need it.
    source = F.struct("role", "text")
    rows = clean.withColumn("segments", plain)
    same = turns(formatted(F.col("segments"))) == F.array(source)
    rows = rows.select("conv_id", F.struct("turn", F.when(same, F.col("segments")).otherwise(safe).alias("segments"),
                                           F.xxhash64("role", "text").alias("print")).alias("message"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("messages")).select(
        "conv_id", F.flatten("messages.segments").alias("segments"), F.col("messages.print").alias("prints"))
    read = F.transform(turns(formatted(F.col("segments"))), lambda t: F.xxhash64(t["role"], t["text"]))
    lost = F.raise_error(F.concat(F.lit("conversation can't be read back: "), F.coalesce(F.col("conv_id").cast("string"), F.lit("null"))))
    return whole.select("conv_id", F.when(read == F.col("prints"), F.col("segments")).otherwise(lost).alias("segments"))
