r"""Conversations as training text with a loss mask, in Spark expressions only.

Turns are collected per conversation, sorted, and adjacent turns of one role merge into one block::

    <|turn|>user<|text|>first<|next|>second<|end|><|turn|>assistant<|text|>answer<|end|>

Wherever a role or text holds ``<|``, also with backslashes between, one backslash is put before the
bar, so no text can look like a mark and every text can be read back exactly. The loss mask lists the
spans of the trained role's texts, without marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"


def escaped(text: Column) -> Column:
    """``text`` with no mark in it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _merged(turns: Column) -> Column:
    """Blocks of (role, texts) from sorted turns."""
    def add(blocks: Column, turn: Column) -> Column:
        last = F.try_element_at(blocks, F.lit(-1))
        longer = F.struct(last["role"].alias("role"), F.array_append(last["texts"], turn["text"]).alias("texts"))
        return F.when(last["role"] == turn["role"],
                      F.array_append(F.slice(blocks, 1, F.size(blocks) - 1), longer)).otherwise(
            F.array_append(blocks, F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))))
    none = F.array().cast("array<struct<role:string,texts:array<string>>>")
    return F.aggregate(turns, none, add)


def _segments(blocks: Column, trained_role: str) -> Column:
    """The output's pieces in order: (piece, trained)."""
    def piece(text: Column | str, trained: Column | bool) -> Column:
        text = F.lit(text) if isinstance(text, str) else text
        return F.struct(text.alias("piece"), (F.lit(trained) if isinstance(trained, bool) else trained)
                        .alias("trained"))

    def block_pieces(block: Column) -> Column:
        trained = block["role"] == escaped(F.lit(trained_role))
        texts = F.flatten(F.transform(block["texts"], lambda text, i: F.array(
            piece(F.when(i > 0, NEXT).otherwise(""), False), piece(text, trained))))
        return F.concat(F.array(piece(F.concat(F.lit(TURN), block["role"], F.lit(TEXT)), False)), texts,
                        F.array(piece(END, False)))
    return F.flatten(F.transform(blocks, block_pieces))


def _spans(segments: Column) -> Column:
    """Start and length, in code points, of the trained pieces."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(state: Column, segment: Column) -> Column:
        size = F.length(segment["piece"])
        span = F.struct(state["at"].alias("start"), size.alias("length"))
        return F.struct((state["at"] + size).alias("at"), F.when(
            segment["trained"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))
    return F.aggregate(segments, start, step, lambda state: state["spans"])


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text",
                         trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_spans`` (start, length).

    Turns are ordered by ``turn_col`` (nulls first), ties by role and text; repeated rows are repeated
    turns. Null roles and texts count as empty. Rows without a conversation id form one conversation.
    Other columns are ignored. An empty table gives an empty result. A conversation is one string and so
    is put together in one task.
    """
    role = escaped(F.coalesce(F.col(role_col).cast("string"), F.lit("")))
    text = escaped(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    rows = turns.select(F.col(conv_col).alias("conv"), F.struct(
        F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")).alias("row"))
    blocks = rows.groupBy("conv").agg(_merged(F.array_sort(F.collect_list("row"))).alias("blocks"))
    segments = blocks.select("conv", _segments(F.col("blocks"), trained_role).alias("segments"))
    return segments.select(F.col("conv").alias(conv_col),
                           F.array_join("segments.piece", "").alias("formatted"),
                           _spans(F.col("segments")).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before."""
    blocks = F.filter(F.split(formatted, r"<\|turn\|>"), lambda b: b != "")

    def block_turns(block: Column) -> Column:
        role = F.substring_index(block, TEXT, 1)
        body = F.substring(block, F.length(role) + len(TEXT) + 1,
                           F.length(block) - F.length(role) - len(TEXT) - len(END))
        return F.transform(F.split(body, r"<\|next\|>"), lambda text: F.struct(
            unescaped(role).alias("role"), unescaped(text).alias("text")))
    return F.flatten(F.transform(blocks, block_turns))


def trained_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(spans, lambda s: unescaped(
        F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(conversations: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Counts and hashes of what is read back from formatted conversations."""
    back = conversations.select(conv_col, "formatted", read_turns(F.col("formatted")).alias("turns"),
                                trained_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(conv_col, F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(listed, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
