"""Chat formatting: messages made of typed content parts become one training string per conversation.

A message holds ordered parts of type text, image, audio or document. A visitor
(one Spark expression per type) turns each part into escaped text or into a
placeholder, and records what the placeholder refers to and how many tokens it
expands to. Turns are then wrapped in markers and joined.

Markers and placeholders are the only places where ``<`` and ``>`` occur: inside
texts and roles they are escaped, as is the escape character itself, so no text
can imitate a marker and the original is read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Escapes in the order in which they are applied; they are undone in reverse.
ESCAPES = [("\\", "\\s"), ("<", "\\l"), (">", "\\g")]
TURN_OPEN, TURN_CLOSE = "<turn ", "</turn>\n"
PART_TYPE = ("struct<type:string,text:string,uri:string,width:int,height:int,"
             "seconds:double,pages:int>")


@dataclass(frozen=True)
class TokenRates:
    """How many tokens an attachment takes once a model expands its placeholder."""

    image_patch: int = 28        # pixels along one side of a patch; one token each
    audio_per_second: float = 25.0
    document_per_page: int = 256


def escape(text: Column) -> Column:
    """Text in which no marker or placeholder can occur; null counts as empty."""
    return reduce(lambda c, e: F.replace(c, F.lit(e[0]), F.lit(e[1])), ESCAPES, F.coalesce(text, F.lit("")))


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return reduce(lambda c, e: F.replace(c, F.lit(e[1]), F.lit(e[0])), reversed(ESCAPES), text)


def visit_part(part: Column, rates: TokenRates = TokenRates()) -> Column:
    """One content part as struct(kind, content, uri, tokens).

    ``content`` is escaped text or a placeholder. Parts without a type count as
    text. A part of an unknown type becomes a placeholder that expands to no
    tokens; missing sizes count as zero.
    """
    kind = F.lower(F.trim(F.coalesce(part["type"], F.lit("text"))))
    def side(pixels: Column) -> Column:
        return F.ceil(F.coalesce(pixels, F.lit(0)) / rates.image_patch)

    tokens = (F.when(kind == "image", side(part["width"]) * side(part["height"]))
              .when(kind == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * rates.audio_per_second))
              .when(kind == "document", F.coalesce(part["pages"], F.lit(0)) * rates.document_per_page)
              .otherwise(F.lit(0)).cast("long"))
    content = F.when(kind == "text", escape(part["text"])).otherwise(F.concat(F.lit("<"), escape(kind), F.lit(">")))
    return F.struct(kind.alias("kind"), content.alias("content"), part["uri"].alias("uri"), tokens.alias("tokens"))


def text_part(text: Column) -> Column:
    """A plain text as the list of parts that ``format_conversations`` takes."""
    empty = [F.lit(None).cast(t).alias(n) for n, t in
             (("uri", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *empty))


def format_conversations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         parts: str = "parts", learn_from: str = "assistant",
                         rates: TokenRates = TokenRates()) -> DataFrame:
    """One row per conversation, its turns in order of ``turn`` (ties by role, then content).

    Returns the conversation's id and

    * ``segments``: array of (text, in_loss). Joined, the texts are the training
      string; ``in_loss`` marks the contents of the role that is learned from.
    * ``formatted``: that string.
    * ``attachments``: array of (turn_index, part_index, kind, uri, tokens) in the
      order of their placeholders; ``attachment_tokens`` is their sum.

    Null or empty part lists give an empty turn, a null role an empty role, and
    an empty table gives no rows. Other columns of ``messages`` are ignored.
    """
    visited = messages.select(
        F.col(conversation).alias("_conv"), F.col(turn).alias("_turn"), F.coalesce(F.col(role), F.lit("")).alias("_role"),
        F.transform(F.coalesce(F.col(parts), F.array().cast(f"array<{PART_TYPE}>")), lambda p: visit_part(p, rates)).alias("_parts"))
    turns = visited.select("_conv", F.struct(
        F.col("_turn").alias("turn"), F.col("_role").alias("role"),
        F.array_join(F.col("_parts.content"), "").alias("content"), F.col("_parts").alias("parts")).alias("t"))
    grouped = turns.groupBy("_conv").agg(F.array_sort(F.collect_list("t")).alias("turns"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(TURN_OPEN), escape(t["role"]), F.lit(">")).alias("text"), F.lit(False).alias("in_loss")),
        F.struct(t["content"].alias("text"), (t["role"] == learn_from).alias("in_loss")),
        F.struct(F.lit(TURN_CLOSE).alias("text"), F.lit(False).alias("in_loss")))))
    attachments = F.flatten(F.transform("turns", lambda t, i: F.filter(
        F.transform(t["parts"], lambda p, j: F.struct(
            i.alias("turn_index"), j.alias("part_index"), p["kind"].alias("kind"), p["uri"].alias("uri"), p["tokens"].alias("tokens"))),
        lambda a: a["kind"] != "text")))
    out = grouped.select(F.col("_conv").alias(conversation), segments.alias("segments"), attachments.alias("attachments"))
    return out.select(
        conversation, "segments", F.array_join("segments.text", "").alias("formatted"), "attachments",
        F.aggregate("attachments.tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string as array of (role, text), placeholders kept as they stand."""
    bodies = F.filter(F.split(formatted, TURN_CLOSE), lambda b: b != "")
    return F.transform(bodies, lambda b: F.struct(
        unescape(F.substring_index(F.substr(b, F.lit(len(TURN_OPEN) + 1)), ">", 1)).alias("role"),
        unescape(F.get(F.split(b, ">", 2), F.lit(1))).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations and describe what is read back from the formatted strings.

    Per conversation: number of turns, SHA-256 of its roles and texts, length and
    SHA-256 of what is learned from, and the length of the formatted string.
    """
    messages = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    formatted = format_conversations(messages)
    learned = F.array_join(F.filter("segments", lambda s: s["in_loss"])["text"], "")
    read = formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                            unescape(learned).alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
