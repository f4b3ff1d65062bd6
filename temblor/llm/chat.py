"""Chat training texts from turn rows, and back, in Spark expressions only.

A conversation's turns are sorted, neighbours with the same role become one message, and messages
are written as ``<|im_start|>role``, a line break, the texts with ``<|im_next|>`` between them,
``<|im_end|>`` and a line break. A text that holds ``<|`` is escaped with a backslash between the
two signs, so control strings stand only where the template puts them, and ``turns_of`` gives
every turn back as it was.

Rows are ordered by turn, null turns last; equal turns by role and text. Null roles and texts
count as empty. Only texts of the trained role are marked for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END, BREAK = "<|im_start|>", "<|im_next|>", "<|im_end|>\n", "<|br|>"


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text",
                         trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted``, and ``segments``, the same text in pieces,
    each with ``loss`` saying whether the model is trained on it. Other columns are left out."""
    filled = turns.select(
        F.col(conv_col).alias("conv"),
        F.struct(F.col(turn_col).isNull().alias("undated"), F.col(turn_col).alias("turn"),
                 F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                 F.coalesce(F.col(text_col), F.lit("")).alias("text")).alias("row"))
    rows = filled.groupBy("conv").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    # Where a message starts: at the first turn and wherever the role changes.
    starts = F.filter(
        F.transform("rows", lambda r, i: F.when(
            (i == 0) | (F.get("rows", i - 1)["role"] != r["role"]), i)),
        lambda i: i.isNotNull())
    runs = rows.withColumn("starts", starts)
    messages = runs.withColumn("messages", F.transform("starts", lambda s, k: F.slice(
        "rows", s + 1, F.coalesce(F.get("starts", k + 1), F.size("rows")) - s)))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def write(message: Column) -> Column:
        role, no = message[0]["role"], F.lit(False)
        header = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(BREAK)),
                          F.lit("\n"))
        texts = F.transform(message, lambda r, i: F.array(
            segment(F.when(i == 0, header).otherwise(F.lit(NEXT)), no),
            segment(escape(r["text"]), role == trained_role)))
        return F.concat(F.flatten(texts), F.array(segment(F.lit(END), no)))

    return (messages.select("conv", F.flatten(F.transform("messages", write)).alias("segments"))
            .select(F.col("conv").alias(conv_col),
                    F.array_join("segments.text", "").alias("formatted"), "segments"))


def turns_of(formatted: Column) -> Column:
    """Read a formatted conversation back: an array of ``role`` and ``text``, one per turn."""
    messages = F.split(formatted, r"<\|im_end\|>\n")
    messages = F.slice(messages, 1, F.size(messages) - 1)

    def read(message: Column) -> Column:
        header = F.substring_index(message, "\n", 1)
        role = F.replace(F.substr(header, F.lit(len(START) + 1)), F.lit(BREAK), F.lit("\n"))
        texts = F.split(F.substr(message, F.length(header) + 2), r"<\|im_next\|>")
        return F.transform(texts, lambda t: F.struct(unescape(role).alias("role"),
                                                     unescape(t).alias("text")))

    return F.flatten(F.transform(messages, read))


def loss_text(segments: Column) -> Column:
    """All text that the model is trained on, in order, unescaped."""
    trained = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(trained, lambda s: unescape(s["text"])), "")
