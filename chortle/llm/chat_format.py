"""Chat conversations with typed content parts, rendered as training text with a loss mask.

A message holds parts of kind text, image, audio or document.  One rule per kind
turns each part into a segment: text is escaped, an attachment becomes a numbered
placeholder and leaves a reference with the number of tokens it will expand to.
A conversation is the list of its segments; joined, they are the formatted text,
and each says whether the model learns from it.

Control strings inside texts are told apart from the template's own by a
backslash after their first character, which ``unescape`` takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chortle.llm.line_rules import bind

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
# Openings of control strings, of this template and of common others.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"
_PLACEHOLDER = r"<\|(image|audio|document):[0-9]+\|>"

PARTS = "array<struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"
PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
PAGE_TOKENS = 600


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def expanded_tokens(part: Column) -> Column:
    """Tokens that an attachment stands for: image patches, audio frames or page tokens; 1 at least."""
    size = lambda name: F.coalesce(part[name], F.lit(0))
    patches = F.ceil(size("width") / PATCH_PIXELS) * F.ceil(size("height") / PATCH_PIXELS)
    return F.greatest(F.lit(1).cast("long"), F.when(part["kind"] == "image", patches)
                      .when(part["kind"] == "audio", F.ceil(size("seconds") * AUDIO_TOKENS_PER_SECOND))
                      .otherwise(size("pages") * PAGE_TOKENS).cast("long"))


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["kind"].isin("image", "audio", "document"), F.lit(False))


def joined_texts(parts: Column) -> Column:
    """``parts`` with neighbouring texts made one, so that no control string forms across their border."""
    words = lambda p: F.when(F.coalesce(p["kind"] == "text", F.lit(False)), F.coalesce(p["text"], F.lit(""))).otherwise("")

    def add(done: Column, part: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        both = part.withField("kind", F.lit("text")).withField("text", F.concat(words(last), words(part)))
        meet = (F.size(done) > 0) & ~_is_attachment(part) & ~_is_attachment(last)
        return F.when(meet, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(both).cast(PARTS))).otherwise(F.concat(done, F.array(part)))

    return F.when(F.size(parts) < 2, parts).otherwise(F.aggregate(parts, F.array().cast(PARTS), add))


def format_conversations(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """(conv_id, segments, attachments) for every conversation of ``messages``.

    ``messages`` has conv_id, turn, role and parts (``PARTS``).  Turns follow each
    other by turn, ties by role and then content; repeated rows are repeated turns.
    Null roles, null texts and parts of unknown kind are empty texts; null parts
    are a turn without content; messages with a null conv_id form one
    conversation.  ``attachments`` numbers placeholders from 1 in reading order.
    """
    rows = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("parts", F.array().cast(PARTS)).alias("parts"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns"))
    segment = lambda text, loss, part: F.struct(text.alias("text"), loss.alias("loss"), part.alias("part"))
    nothing = F.lit(None).cast(PARTS.removeprefix("array<")[:-1])

    def visit(part: Column, role: Column) -> Column:
        text = F.when(F.coalesce(part["kind"] == "text", F.lit(False)), escape(F.coalesce(part["text"], F.lit("")))).otherwise("")
        return F.when(_is_attachment(part), segment(F.lit(""), F.lit(False), part)).otherwise(segment(text, role == learn_from, nothing))

    flat = F.flatten(F.transform("turns", lambda t: F.concat(
        F.array(segment(F.concat(F.lit(TURN), escape(t["role"]), F.lit(SAYS)), F.lit(False), nothing)),
        F.transform(joined_texts(t["parts"]), lambda p: visit(p, t["role"])),
        F.array(segment(F.lit(END), F.lit(False), nothing)))))
    # Each step is bound once: its lambdas would otherwise compute it anew for every element.
    attached = lambda segments: F.transform(
        F.filter(F.transform(segments, lambda s, i: F.struct(i.alias("segment"), s["part"].alias("part"))), lambda s: s["part"].isNotNull()),
        lambda s, i: F.struct((i + 1).alias("number"), s["segment"].alias("segment"), s["part"]["kind"].alias("kind"),
                              s["part"]["uri"].alias("uri"), expanded_tokens(s["part"]).alias("n_tokens")))

    def named(segments: Column, places: Column) -> Column:
        placeholder = lambda s, i: F.concat(F.lit("<|"), s["part"]["kind"], F.lit(":"), F.array_position(places, i).cast("string"), F.lit("|>"))
        return F.transform(segments, lambda s, i: F.struct(
            F.when(s["part"].isNull(), s["text"]).otherwise(placeholder(s, i)).alias("text"), s["loss"].alias("loss")))

    both = bind(flat, lambda segments: bind(attached(segments), lambda attachments: F.struct(
        named(segments, attachments["segment"]).alias("segments"), attachments.alias("attachments"))))
    return turns.select("conv_id", both.alias("both")).select("conv_id", "both.segments", "both.attachments")


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """(role, text) of each turn, read back from a formatted conversation; placeholders are left out."""
    turns = F.split(formatted, r"<\|end\|>")
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len(TURN) + 1, 2**31 - 1), SAYS, 1)).alias("role"),
        F.array_join(F.transform(F.split(F.substring_index(t, SAYS, -1), _PLACEHOLDER), unescape), "").alias("text")))


def formatting_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from ``format_conversations``: turns, learned text and sizes, as digests."""
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    joined = formatted.select("conv_id", formatted_text(F.col("segments")).alias("formatted"), learned.alias("learned"), "attachments")
    turns = joined.withColumn("turns", read_turns(F.col("formatted")))
    script = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(script, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"),
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["n_tokens"]).alias("attachment_tokens"))
