"""Write conversations as training text with a loss mask, and read them back.

Everything here is Spark expressions. A conversation's turns are collected,
sorted and merged: adjacent turns of one role share a header. The output keeps
the text in consecutive pieces, each with a flag that tells whether the loss
counts it; only assistants' texts are counted.

The template::

    <|im_start|>role<|im_sep|>text<|im_next|>text<|im_end|>

Inside roles and texts a backslash breaks up anything that could be taken for
a control string of this or other common templates, and backslashes are
doubled, so that the exact texts come back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
#: First characters of control strings, followed by what makes them one: <|...|>, <s>, </s>, <<SYS>>, [INST], [/INST].
_CONTROL = r"([<\[])(?=\||/?s>|</?SYS>|/?INST\])"


def escape(text: Column) -> Column:
    """Double backslashes and put one behind the first character of each control string."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """The exact text that ``escape`` was given."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def _joined(parts: Column) -> Column:
    return F.array_join(parts, "")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``pieces``, an array of (text, trained).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are ordered by number, nulls first, then by role and
    text, so repeated and tied rows keep a fixed place. A null text or role is
    the empty one. Rows with a null ``conv_id`` form one conversation.
    """
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    # Places where the role changes; each run of turns between two of them is merged.
    starts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1),
                      lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", F.greatest(i - 1, F.lit(0)))["role"]))
    merged = F.transform("starts", lambda at, k: F.struct(
        F.get("turns", at)["role"].alias("role"),
        F.transform(F.slice("turns", at + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - at),
                    lambda turn: escape(turn["text"])).alias("texts")))
    piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    pieces = F.flatten(F.transform("merged", lambda run: F.flatten(F.transform(
        run["texts"], lambda text, i: F.array(
            piece(F.when(i == 0, F.concat(F.lit(START), escape(run["role"]), F.lit(SEP))).otherwise(F.lit(NEXT)), F.lit(False)),
            piece(text, run["role"] == TRAINED_ROLE),
            piece(F.when(i == F.size(run["texts"]) - 1, F.lit(END)).otherwise(F.lit("")), F.lit(False)))))))
    return (rows.withColumn("starts", starts).withColumn("merged", merged)
            .select("conv_id", pieces.alias("pieces")))


def formatted_text(pieces: Column | str = "pieces") -> Column:
    """The whole training text."""
    return _joined(F.transform(pieces, lambda piece: piece["text"]))


def trained_texts(pieces: Column | str = "pieces") -> Column:
    """The exact texts under the loss mask, in order."""
    return F.transform(F.filter(pieces, lambda piece: piece["trained"]), lambda piece: unescape(piece["text"]))


def parse_turns(text: Column | str) -> Column:
    """Read the original turns, an array of (role, text), back from the training text alone."""
    column = F.col(text) if isinstance(text, str) else text
    runs = F.filter(F.split(column, r"<\|im_start\|>"), lambda _, i: i > 0)
    return F.flatten(F.transform(runs, lambda run: F.transform(
        F.split(F.replace(F.get(F.split(run, r"<\|im_sep\|>", 2), F.lit(1)), F.lit(END), F.lit("")), r"<\|im_next\|>", -1),
        lambda body: F.struct(unescape(F.substring_index(run, SEP, 1)).alias("role"), unescape(body).alias("text")))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe each by what its output gives back: turns, loss text and length."""
    out = format_conversations(turns).select("conv_id", "pieces", formatted_text().alias("formatted"))
    back = out.select("conv_id", parse_turns("formatted").alias("turns"), _joined(trained_texts()).alias("loss"),
                      F.length("formatted").cast("long").alias("formatted_chars"))
    told = _joined(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")
