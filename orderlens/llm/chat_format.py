"""Chat conversations as training examples: one example per assistant reply, with all earlier turns as context.

A turn is written ``<|turn|>role<|text|>text<|end|>``. The same strings inside a role or a text are
escaped by one more backslash after their ``<``, which ``unescape`` takes away again, so no text can
forge a turn and every text can be restored exactly. Strings of other templates pass as plain text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """conv_id, example (from 1), text, loss_start and loss_chars (code points) of every example.

    Only the reply that ends an example is trainable. Turns after the last reply, or a conversation
    without one, make a last example with nothing trainable (loss_chars 0), so no turn is lost. Turns are
    ordered by turn, equal ones by role and text; repeated rows stay. Null roles and texts are empty,
    and a null conv_id is a conversation of its own. Other columns are not read. The examples of a
    conversation are as long together as its turns squared, which the format asks for.
    """
    part = F.struct(
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("turns"))
    size = F.size("turns")
    replies = F.filter(F.sequence(F.lit(1), size), lambda i: (F.get("turns", i - 1)["role"] == "assistant") | (i == size))
    written = F.transform(
        "turns", lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END))
    )
    examples = turns.select(
        "conv_id", written.alias("written"), F.get("turns", size - 1)["role"].alias("last_role"), F.posexplode(replies).alias("example", "turns")
    )
    text = F.array_join(F.slice("written", F.lit(1), F.col("turns")), "")
    reply = F.get("written", F.col("turns") - 1)
    trained = (F.col("turns") < F.size("written")) | (F.col("last_role") == "assistant")
    reply_chars = F.length(reply) - F.length(F.lit(TURN + "assistant" + TEXT + END))
    chars = F.when(trained, reply_chars).otherwise(0)
    return examples.select(
        "conv_id",
        (F.col("example") + 1).alias("example"),
        text.alias("text"),
        (F.length(text) - len(END) - chars).alias("loss_start"),
        chars.alias("loss_chars"),
        (F.col("turns") == F.size("written")).alias("whole"),
    )


def read_examples(examples: DataFrame) -> DataFrame:
    """One row per conversation, restored from its examples: turns (role, text), the trained text, all characters."""
    restored = F.transform(
        F.filter(F.split("text", r"<\|turn\|>"), lambda x: x != ""),
        lambda t: F.struct(
            unescape(F.substring_index(t, TEXT, 1)).alias("role"),
            unescape(F.regexp_extract(t, r"(?s)<\|text\|>(.*)<\|end\|>$", 1)).alias("text"),
        ),
    )
    loss = unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_chars")))
    rows = examples.select(
        "conv_id", "example", F.length("text").alias("chars"), F.when(F.col("whole"), restored).alias("turns"), loss.alias("loss")
    )
    return rows.groupBy("conv_id").agg(
        F.first("turns", ignorenulls=True).alias("turns"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda x: x["loss"]), "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
