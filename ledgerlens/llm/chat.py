"""Chat formatting with one training example per assistant reply.

A conversation becomes as many examples as it has assistant turns. Each holds
every turn up to that reply, and only the reply is trainable.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

TURN, END = "<|turn|>", "<|end|>"

# Strings that steer a model in this template or in other common ones. In a
# text they get a backslash after their first character.
CONTROL_STRINGS = (TURN, END, "<s>", "</s>", "[INST]", "[/INST]")

_FIRST = "[" + "".join(sorted({re.escape(c[0]) for c in CONTROL_STRINGS})) + "]"
_REST = "|".join(re.escape(c[1:]) for c in CONTROL_STRINGS)


def escape(text: Column) -> Column:
    """Add one backslash inside every control string, also where there are some already."""
    return F.regexp_replace(text, rf"({_FIRST})(\\*)({_REST})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"({_FIRST})\\(\\*)({_REST})", "$1$2$3")


def _role_line(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _role_of(line: Column) -> Column:
    return unescape(F.replace(F.replace(line, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def prefix_examples(conversations: DataFrame, target_role: str = "assistant") -> DataFrame:
    """Format conversations (conv_id, turn, role, text) as training examples.

    Returns ``conv_id``, ``example`` (number of turns it holds), ``is_last``,
    ``text``, and ``loss_start`` and ``loss_length``: the trainable characters,
    counted from 0. Turns after the last reply, or a conversation without one,
    come in a final example with nothing trainable (both NULL), so that the last
    example always holds the whole conversation.

    Turns are ordered by ``turn`` (NULL first), then role and text; repeated
    rows are turns of their own. A NULL role or text counts as empty. Other
    columns are ignored. The examples of a conversation grow with the square of
    its length, since each repeats what came before.
    """
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    blocks = turns.select("conv_id", F.transform("turns", lambda turn: F.struct(
        (turn["role"] == target_role).alias("target"),
        F.concat(F.lit(TURN), _role_line(turn["role"]), F.lit("\n")).alias("header"),
        escape(turn["text"]).alias("text"))).alias("blocks"), F.size("turns").alias("n"))
    cut = blocks.select(
        "conv_id", "n", "blocks",
        F.transform("blocks", lambda b: F.concat(b["header"], b["text"], F.lit(END + "\n"))).alias("parts"),
        F.explode(F.filter(F.sequence(F.lit(1), "n"), lambda i: (i == F.col("n"))
                           | F.element_at("blocks", i)["target"])).alias("example"))
    reply = F.element_at("blocks", F.col("example"))
    before = F.array_join(F.slice("parts", F.lit(1), F.col("example") - 1), "")
    return cut.select(
        "conv_id", "example", (F.col("example") == F.col("n")).alias("is_last"),
        F.array_join(F.slice("parts", F.lit(1), F.col("example")), "").alias("text"),
        F.when(reply["target"], F.length(before) + F.length(reply["header"])).alias("loss_start"),
        F.when(reply["target"], F.length(reply["text"])).alias("loss_length"))


def read_turns(text: Column) -> Column:
    """Turn an example's text back into an array of (role, text)."""
    parts = F.split(text, re.escape(END + "\n"))
    blocks = F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda b: F.substr(b, F.lit(len(TURN) + 1)))
    return F.transform(blocks, lambda b: F.struct(
        _role_of(F.substring_index(b, "\n", 1)).alias("role"),
        unescape(F.substr(b, F.instr(b, "\n") + 1)).alias("text")))


def read_loss(examples: DataFrame) -> Column:
    """The trainable text of an example, as the assistant wrote it; NULL if none."""
    return unescape(F.substr(F.col("text"), F.col("loss_start") + 1, F.col("loss_length")))


def example_digests(examples: DataFrame) -> DataFrame:
    """Check values of formatted conversations, read back from the examples alone.

    Per conversation: ``n_turns`` and ``turns_sha256`` over each turn's role and
    text, a line break after both; ``loss_chars`` and ``loss_sha256`` over the
    trainable texts in order; ``formatted_chars`` over all its examples.
    """
    turns = read_turns(F.col("text"))
    each = examples.select(
        "conv_id", "example", F.length("text").alias("chars"),
        F.coalesce(read_loss(examples), F.lit("")).alias("loss"),
        F.when(F.col("is_last"), F.size(F.split("text", re.escape(END + "\n"))) - 1).alias("n"),
        F.when(F.col("is_last"), F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)).alias("digest"))
    whole = each.groupBy("conv_id").agg(
        F.max("n").cast("long").alias("n_turns"), F.max("digest").alias("turns_sha256"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda x: x["loss"]), "")
        .alias("loss"), F.sum("chars").alias("formatted_chars"))
    return whole.select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
