"""Conversations as training text, rebuilt from their event logs.

A log holds one event per row: a new message, a streamed piece, an edit or a
regeneration.  Events of a conversation are put in sequence and folded into its
final messages, which are then written with a template.  Control strings inside
texts are escaped, so a text can neither end its turn nor fake another one, and
the exact texts can be read back.  A loss mask marks the assistant's words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstat.llm.common import read_table

MESSAGE, DELTA, EDIT, REGENERATE = "message", "delta", "edit", "regenerate"
LEARNED_ROLE = "assistant"

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Beginnings of control strings, of this template and of others in use: <|...|>, <s>, </s>, [INST], [/INST].
# Escaping adds a backslash after their first character, also where there are some already.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, r"$1$2$3")


def turns_as_events(turns: DataFrame) -> DataFrame:
    """Events for a table of finished turns (``conv_id``, ``turn``, ``role``,
    ``text``).  Rows of one turn follow each other by role and text, and a
    repeated row is a turn of its own."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.select("conv_id", "turn", "role", "text").withColumn("seq", place).select(
        "conv_id", "seq", F.col("seq").alias("message_id"), F.lit(MESSAGE).alias("kind"), "role", "text"
    )


def final_messages(events: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: the final messages of each conversation, an array of
    role and text.

    ``events`` has ``conv_id``, ``seq``, ``message_id``, ``kind``, ``role`` and
    ``text``.  A message keeps the place of its first event.  ``message`` and
    ``edit`` set its text, ``delta`` adds to it, and ``regenerate`` starts it
    anew and drops the messages that had followed it.  Null texts and roles are
    empty; the first role that a message names is its role.
    """
    message, conversation = Window.partitionBy("conv_id", "message_id"), Window.partitionBy("conv_id").orderBy("seq")
    regenerated = F.min(F.when(F.col("kind") == REGENERATE, F.col("place"))).over(conversation.rangeBetween(1, Window.unboundedFollowing))
    # One shuffle by conversation serves every step.
    logged = events.repartition("conv_id").withColumns({
        "place": F.min("seq").over(message), "since": F.max(F.when(F.col("kind") != DELTA, F.col("seq"))).over(message),
    }).withColumn("dropped", F.coalesce((F.col("seq") == F.col("place")) & (regenerated < F.col("place")), F.lit(False)))
    piece = F.when(F.col("seq") >= F.coalesce("since", "place"), F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))
    messages = logged.groupBy("conv_id", "message_id", "place").agg(
        F.array_sort(F.collect_list(piece)).alias("pieces"), F.max("dropped").alias("dropped"),
        F.min(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))["role"].alias("role"),
    ).where("not dropped").select(
        "conv_id", F.struct("place", F.coalesce("role", F.lit("")).alias("role"), F.array_join("pieces.text", "").alias("text")).alias("turn")
    )
    return messages.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    )


def render(conversations: DataFrame) -> DataFrame:
    """``(conv_id, formatted, segments)``: the training text of each conversation,
    and the same text cut into segments that say whether they count for the loss."""
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(START), escape(t["role"]), F.lit(SEPARATOR)), F.lit(False)),
        segment(escape(t["text"]), t["role"] == LEARNED_ROLE),
        segment(F.lit(END), F.lit(False)),
    )))
    return conversations.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"
    )


def read_back(rendered: DataFrame) -> DataFrame:
    """``(conv_id, turns, loss_text, formatted)``: messages parsed from the
    training text, and the text under the loss mask, both unescaped."""
    pieces = F.filter(F.split("formatted", r"<\|im_end\|>"), lambda p: p != "")
    parts = F.transform(pieces, lambda p: F.split(F.substr(p, F.lit(len(START) + 1)), r"<\|im_sep\|>"))
    turns = F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return rendered.select("conv_id", turns.alias("turns"), F.array_join(learned, "").alias("loss_text"), "formatted")


def format_turns(turns: DataFrame) -> DataFrame:
    """Training text of every conversation in a table of finished turns.

    A table without rows gives none.  Rows without a conversation id form one
    conversation.  Other columns are not read.
    """
    return render(final_messages(turns_as_events(turns)))


def digests(rendered: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of what the training texts say, read back from
    them, to compare with the source of the conversations."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(rendered).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def formatted_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training text of every conversation."""
    return format_turns(read_table(spark, source_dir, "conversations"))
