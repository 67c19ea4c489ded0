"""Chat formatting: typed content parts become one training text per conversation.

A message holds ordered parts of the kinds text, image, audio and document. Text is escaped, so
that no text can forge the template's marks; every attachment leaves a placeholder, and its
reference and the tokens it expands to are listed beside the text. Everything is built from
DataFrame functions.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Type of a message's ``parts`` column. ``size`` is what a part's token count depends on:
#: pixels of an image, milliseconds of audio, pages of a document; texts leave it null.
PARTS = "array<struct<kind:string,text:string,ref:string,size:bigint>>"


@dataclasses.dataclass(frozen=True)
class Template:
    """Marks around turns. Each must start with ``<|``, which escaped texts never hold."""

    turn: str = "<|turn|>"
    content: str = "<|content|>"
    end: str = "<|end|>"
    #: Units of size that expand to one token, by kind of attachment.
    units_per_token: tuple[tuple[str, int], ...] = (
        ("image", 784), ("audio", 40), ("document", 1))


#: Where control strings begin: this template's marks, and <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST] of others.
CONTROL = r"<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"


def escaped(text: Column) -> Column:
    """The text with every backslash doubled and one put into every control string; ``unescaped`` restores it."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$0\\")


def _continued(text: Column) -> Column:
    """Escaped text that follows another text part: it begins with a backslash, so that no control string can
    be spread over parts."""
    return F.when((text == "") | text.startswith("\\"), text).otherwise(F.concat(F.lit("\\"), text))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_parts(text: Column) -> Column:
    """A plain text column as a message of one text part."""
    null = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            null.cast("string").alias("ref"), null.cast("long").alias("size")))


def _visited(parts: Column, template: Template) -> Column:
    """Each part's text or placeholder, its reference and its expanded token count."""
    def visit(part: Column, place: Column) -> Column:
        tokens = F.lit(None).cast("long")
        for kind, units in template.units_per_token:
            tokens = F.when(part["kind"] == kind,
                            F.greatest(F.lit(1), F.ceil(F.coalesce(part["size"], F.lit(0)) / units))
                            ).otherwise(tokens)
        known = tokens.isNotNull()
        mark = F.concat(F.lit("<|"), part["kind"], F.lit("|>"))
        text = escaped(F.coalesce(part["text"], F.lit("")))
        after_text = (place > 0) & ~F.coalesce(
            F.get(parts, place - 1)["kind"].isin([kind for kind, _ in template.units_per_token]), F.lit(False))
        return F.struct(
            F.when(known, mark).when(after_text, _continued(text)).otherwise(text).alias("text"),
            F.when(known, part["kind"]).alias("kind"), F.when(known, part["ref"]).alias("ref"),
            tokens.cast("long").alias("tokens"))
    return F.transform(F.coalesce(parts, F.array().cast(PARTS)), visit)


def format_chats(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                 role: str = "role", parts: str = "parts", trained_role: str = "assistant",
                 template: Template = Template()) -> DataFrame:
    """One formatted text per conversation, its loss mask and its attachments.

    Returns ``conversation``, ``formatted``, ``loss_spans`` (start, counted from 0, and length in
    characters of every content by the trained role) and ``attachments`` (kind, ref and tokens, in
    the order of their placeholders). Messages are ordered by turn, null turns first; messages of
    equal turn are all kept, ordered by role and text. A null role, text or part list is empty,
    parts of unknown kind count as text, and rows with a null conversation form one of their own.
    """
    visited = _visited(F.col(parts), template)
    rows = messages.select(F.col(conversation), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        visited.alias("parts")).alias("message"))
    ordered = rows.groupBy(conversation).agg(F.sort_array(F.collect_list("message")).alias("_all"))
    pieces = F.transform("_all", lambda m: F.struct(
        F.concat(F.lit(template.turn), escaped(m["role"]), F.lit(template.content)).alias("head"),
        F.array_join(F.transform(m["parts"], lambda p: p["text"]), "").alias("body"),
        (m["role"] == trained_role).alias("trained")))
    end = len(template.end)
    spans = F.aggregate(
        "_pieces", F.struct(F.lit(0).cast("long").alias("at"),
                            F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans")),
        lambda acc, p: F.struct(
            (acc["at"] + F.length(p["head"]) + F.length(p["body"]) + end).cast("long").alias("at"),
            F.when(p["trained"], F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + F.length(p["head"])).cast("long").alias("start"),
                F.length(p["body"]).cast("long").alias("length")))))
            .otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return ordered.select(
        conversation, pieces.alias("_pieces"),
        F.filter(F.flatten(F.transform("_all", lambda m: F.transform(
            m["parts"], lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"),
                                           p["tokens"].alias("tokens"))))),
            lambda p: p["kind"].isNotNull()).alias("attachments"),
    ).select(
        conversation,
        F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["body"],
                                                              F.lit(template.end))), "")
        .alias("formatted"), spans.alias("loss_spans"), "attachments")


def parse_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted text as structs of role and text, placeholders left in place."""
    turns = F.filter(F.split(formatted, _literal(template.end)), lambda t: t != "")

    def read(one: Column) -> Column:
        halves = F.split(F.substring(one, len(template.turn) + 1, 2**31 - 1),
                         _literal(template.content), 2)
        return F.struct(unescaped(halves[0]).alias("role"), unescaped(halves[1]).alias("text"))
    return F.transform(turns, read)


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def _literal(mark: str) -> str:
    return "\\Q" + mark + "\\E"


def chat_digests(chats: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Per formatted conversation, what reading its text back gives: digests to compare copies by."""
    read = chats.select(conversation, "formatted", parse_turns(F.col("formatted")).alias("_turns"),
                        masked_text(F.col("formatted"), F.col("loss_spans")).alias("_loss"))
    turns = F.array_join(F.transform("_turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        conversation, F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"), F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
