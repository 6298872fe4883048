"""Chat conversations as training text, with a mask of what a model is trained to say.

A conversation becomes ``<|im_start|>role``, a line feed, the text, ``<|im_end|>``
and a line feed for each turn. Adjacent turns of one role share a frame, with
``<|im_next|>`` between their texts. Control strings start with ``<|``, which no
text keeps: ``escaped`` puts a backslash between, and ``unescaped`` takes it out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import run_dir

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"
LINE_FEED_IN_ROLE = "<|im_line|>"


def escaped(text: Column) -> Column:
    r"""One backslash more in every ``<``, backslashes, ``|``, so that no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", trained_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """(conversation, pieces) for every conversation: its text in pieces (text, trained).

    The pieces in order, joined without anything between, are the formatted
    conversation. ``trained`` marks the texts of ``trained_roles``; frames never
    are. Turns are taken by ``turn_col``, NULL first; turns with equal numbers
    by role and text, repeated rows included. NULL texts and roles count as
    empty, turns without a conversation belong to one of their own. An empty
    table gives no rows. Other columns are not looked at. A conversation is one
    training example, so its turns meet in one row.
    """
    role = F.regexp_replace(escaped(F.coalesce(F.col(role_col), F.lit(""))), "\n", LINE_FEED_IN_ROLE)
    said = F.struct(F.col(turn_col).alias("turn"), role.alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sorted_turns = (turns.select(F.col(conv_col), said.alias("_said")).groupBy(conv_col)
                    .agg(F.sort_array(F.collect_list("_said")).alias("_turns")))
    # A run of turns of one role starts where the role changes, and ends before the next start.
    starts = F.filter(F.sequence(F.lit(0), F.size("_turns") - 1), lambda i: (i == 0) | (
        F.get(F.col("_turns"), i)["role"] != F.get(F.col("_turns"), i - 1)["role"]))
    runs = sorted_turns.withColumn("_starts", F.concat(starts, F.array(F.size("_turns"))))
    runs = runs.withColumn("_runs", F.transform(
        F.slice("_starts", 1, F.size("_starts") - 1),
        lambda start, k: F.slice("_turns", start + 1, F.get(F.col("_starts"), k + 1) - start)))

    def piece(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def framed(run: Column) -> Column:
        name, no = run[0]["role"], F.lit(False)
        texts = F.transform(run, lambda turn, i: F.array(
            piece(F.when(i == 0, F.concat(F.lit(START), name, F.lit("\n"))).otherwise(F.lit(NEXT)), no),
            piece(escaped(turn["text"]), name.isin(*trained_roles))))
        return F.concat(F.flatten(texts), F.array(piece(F.lit(END), no)))

    return runs.select(conv_col, F.flatten(F.transform("_runs", framed)).alias("pieces"))


def formatted_text(pieces: str = "pieces") -> Column:
    """The formatted conversation as one string."""
    return F.array_join(F.col(pieces)["text"], "")


def trained_text(pieces: str = "pieces") -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["trained"]), lambda p: unescaped(p["text"])), "")


def parsed_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made of."""

    def of_frame(frame: Column) -> Column:
        head = F.substring_index(frame, "\n", 1)
        role = unescaped(F.regexp_replace(F.substr(head, F.lit(len(START) + 1)), r"<\|im_line\|>", "\n"))
        texts = F.split(F.substr(frame, F.length(head) + 2), r"<\|im_next\|>")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))

    frames = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda frame: frame != "")
    return F.flatten(F.transform(frames, of_frame))


def write_chats(turns: DataFrame, path: str | None = None) -> str:
    """Write the formatted conversations as Parquet to a new folder, by default below the shared one; return it."""
    path = path or run_dir(turns.sparkSession, "chats")
    format_chats(turns).write.option("compression", "zstd").parquet(path)
    return path


def chat_digests(spark: SparkSession, path: str) -> DataFrame:
    """Sizes and SHA-256 of the turns and of the trained text of every conversation written to ``path``."""
    read = spark.read.parquet(path).select("conv_id", formatted_text().alias("formatted"), trained_text().alias("loss"))
    read = read.withColumn("turns", parsed_turns(F.col("formatted")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
