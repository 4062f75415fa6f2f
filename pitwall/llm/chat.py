"""Chat formatting: one training string per conversation, with a loss mask, in Spark expressions only.

Template::

    <|role|>user<|text|>first message<|next|>second message<|end|><|role|>assistant<|text|>answer<|end|>

Adjacent turns of one role share a block and are parted by ``<|next|>``. Every
marker starts with ``<|``. Inside roles and texts ``&`` is written ``&amp;`` and
``<|`` is written ``&lt;|``, so no text can forge a marker and
``read_turns`` gets every original turn back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    """Make ``text`` free of markers; ``unescape`` undoes it."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;|"), F.lit("<|")), F.lit("&amp;"), F.lit("&"))


def _split(text: Column, marker: str) -> Column:
    return F.split(text, marker.replace("|", "\\|"), -1)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conversation``, ``segments``, ``formatted``.

    ``segments`` is the formatted string cut into ``(text, loss)`` pieces;
    ``loss`` marks the texts of ``trained_role``, the only part a model is
    trained to produce. ``formatted`` is the pieces joined.

    Turns are ordered by turn number (null first), then role, then text, so a
    repeated turn number has a fixed order; repeated rows are kept as turns of
    their own. A null role or text counts as empty. Rows with a null
    conversation id form one conversation. Other columns are ignored. An empty
    table gives an empty result.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.struct(F.col(turn).alias("turn"), escape(F.coalesce(F.col(role), F.lit(""))).alias("role"),
                 escape(F.coalesce(F.col(text), F.lit(""))).alias("text")).alias("row"))
    sorted_turns = rows.groupBy("conversation").agg(F.array_sort(F.collect_list("row")).alias("turns"))

    # Positions at which a new block starts: the role differs from that of the turn before.
    t = F.col("turns")
    changed = F.transform(t, lambda x, i: F.when(F.coalesce(F.get(t, i - 1)["role"] != x["role"], F.lit(True)), i))
    starts = sorted_turns.withColumn("starts", F.filter(changed, lambda i: i.isNotNull()))

    s = F.col("starts")
    blocks = starts.select("conversation", F.transform(s, lambda at, j: F.struct(
        F.get(t, at)["role"].alias("role"),
        F.slice(t, at + 1, F.coalesce(F.get(s, j + 1), F.size(t)) - at)["text"].alias("texts"))).alias("blocks"))

    def piece(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    def render(block: Column) -> Column:
        opening = F.concat(F.lit(ROLE), block["role"], F.lit(TEXT))
        texts = F.transform(block["texts"], lambda x, k: F.array(
            piece(F.when(k == 0, opening).otherwise(F.lit(NEXT)), F.lit(False)),
            piece(x, block["role"] == trained_role)))
        return F.concat(F.flatten(texts), F.array(piece(F.lit(END), F.lit(False))))

    segments = blocks.select("conversation", F.flatten(F.transform("blocks", render)).alias("segments"))
    return segments.select(F.col("conversation").alias(conversation), "segments",
                           F.array_join(F.col("segments")["text"], "").alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` turns that a formatted string was made of, unescaped and in order."""
    blocks = F.filter(_split(formatted, END), lambda b: b != "")
    halves = F.transform(blocks, lambda b: _split(b, TEXT))
    return F.flatten(F.transform(halves, lambda h: F.transform(_split(F.get(h, F.lit(1)), NEXT), lambda x: F.struct(
        unescape(F.substring(F.get(h, F.lit(0)), len(ROLE) + 1, 2**31 - 1)).alias("role"), unescape(x).alias("text")))))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and describe what reads back from the output.

    ``n_turns`` and ``turns_sha256`` come from the parsed string (role, line
    feed, text, line feed per turn), ``loss_chars`` and ``loss_sha256`` from the
    text under the loss mask.
    """
    done = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("loss"))
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "formatted")


def format_chat_table(spark: SparkSession, root: str) -> DataFrame:
    """``conversation_digests`` of the ``conversations`` table under ``root``."""
    return conversation_digests(spark.read.parquet(f"{root}/conversations.parquet"))
