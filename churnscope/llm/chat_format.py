"""Chat conversations as one training text each, which can be read back.

Grammar: a conversation is a row of turns, and a turn is
`<s>` role `[INST]` text `</s>`. The parser takes one backslash out of every
control string that has any. Each turn is first written as it is and parsed; where
the parser does not give back its role and text, they are escaped by one more
backslash in each control string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SPLIT, CLOSE = "<s>", "[INST]", "</s>"
#: Control strings, `[/INST]` of related templates included, with any backslashes after the bracket.
CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
ESCAPED = r"([<\[])\\(\\*/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(SPLIT), text, F.lit(CLOSE))


def segments(formatted: Column) -> Column:
    """The turns of a formatted text, each without its closing string."""
    return F.filter(F.split(formatted, CLOSE, -1), lambda x, i: (i == 0) | (x != ""))


def parse(formatted: Column) -> Column:
    """Turns (role, text) of a formatted text, by the grammar."""
    def turn(segment: Column) -> Column:
        role = F.substring_index(segment, SPLIT, 1)
        text = F.substring(segment, F.length(role) + len(SPLIT) + 1, F.length(segment))
        return F.struct(unescape(F.substring(role, F.lit(len(OPEN) + 1), F.length(role))).alias("role"),
                        unescape(text).alias("text"))

    return F.transform(segments(formatted), turn)


def format_chats(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation of turns (conv_id, turn, role, text).

    formatted: its text; mask: for each turn, the characters `skip`ped from its
    beginning and the `take`n ones, which are the escaped text where the role is
    `learn_role`. Null roles and texts are empty. Rows with the same turn number
    follow one another by role and text; repeated rows are turns of their own;
    turns without a number come first. Rows without a conv_id form one conversation.
    The job fails if a conversation does not read back as it was.
    """
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    plain = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    same = parse(_render(F.col("role"), F.col("text"))) == F.array(F.struct("role", "text"))
    written = plain.withColumn("same", same).select(
        "conv_id", "turn", "role", "text",
        F.when(F.col("same"), F.col("role")).otherwise(escape(F.col("role"))).alias("w_role"),
        F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text"))).alias("w_text"))
    take = F.when(F.col("role") == learn_role, F.length("w_text")).otherwise(0)
    rows = written.select("conv_id", F.struct(
        "turn", "role", "text", _render(F.col("w_role"), F.col("w_text")).alias("line"),
        (F.length("w_role") + len(OPEN) + len(SPLIT)).alias("skip"), take.alias("take")).alias("t"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.array_join("t.line", "").alias("formatted"),
        F.transform("t", lambda t: F.struct(t["skip"], t["take"])).alias("mask"),
        F.transform("t", lambda t: F.struct(t["role"], t["text"])).alias("source"))
    checked = F.when(parse(F.col("formatted")) == F.col("source"), F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("conversation does not read back: "), F.col("conv_id").cast("string"))))
    return chats.select("conv_id", checked.alias("formatted"), "mask")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns, and text under the mask, as digests."""
    learnt = F.array_join(F.zip_with(segments(F.col("formatted")), F.col("mask"), lambda line, m: unescape(
        F.substring(line, m["skip"] + 1, m["take"]))), "")
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chats.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"), learnt.alias("learnt"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                    F.length("learnt").cast("long").alias("loss_chars"), F.sha2(F.col("learnt"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
