"""Conversations formatted as training text, with typed content parts.

A turn's content is a list of parts: text, image, audio or document. Flattening
visits the parts in order, keeps text and puts a numbered placeholder for every
attachment, whose reference and number of expanded tokens go to a list beside
the text. The template marks turns with control strings; any control string of
this or other common templates inside a text is escaped by a ``%`` after its
first character, and one more ``%`` is added where some stood there already, so
escaping can be undone exactly.

Defined results for odd input: a null role, text or part is empty; turns go by
number, a null one first, ties by role and text; repeated rows are repeated turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Tokens that a model reads for one tile, second or page of an attachment.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}
PARTS_TYPE = "array<struct<kind: string, text: string, ref: string, units: int>>"

#: Control strings that texts may hold: <|…|>, <s>, </s>, [INST], [/INST].
ESCAPES = ((r"<(?=%*(?:\||/?s>))", "<%"), (r"\[(?=%*/?INST\])", "[%"))
UNESCAPES = ((r"<%(?=%*(?:\||/?s>))", "<"), (r"\[%(?=%*/?INST\])", "["))


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` gives it back."""
    for pattern, replacement in ESCAPES:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    for pattern, replacement in UNESCAPES:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def text_part(text: Column) -> Column:
    """Content of one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(0).alias("units"))).cast(PARTS_TYPE)


def flatten_parts(parts: Column) -> Column:
    """The parts as one escaped text, with a placeholder for each attachment.

    Placeholders are numbered by the place of their part: ``<|image:2|>``.
    Neighbouring texts are joined before they are escaped, so that no control
    string can be put together from them.
    """
    numbered = F.transform(parts, lambda part, i: F.struct(
        F.when(part["kind"].isin(*TOKENS_PER_UNIT), F.concat(F.lit("<|"), part["kind"], F.lit(":"), i.cast("string"), F.lit("|>")))
        .alias("placeholder"), F.coalesce(part["text"], F.lit("")).alias("text")))
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    visit = lambda seen, part: F.when(
        part["placeholder"].isNull(), F.struct(seen["done"].alias("done"), F.concat(seen["open"], part["text"]).alias("open"))
    ).otherwise(F.struct(F.concat(seen["done"], escape(seen["open"]), part["placeholder"]).alias("done"), F.lit("").alias("open")))
    flat = F.aggregate(numbered, start, visit, lambda seen: F.concat(seen["done"], escape(seen["open"])))
    return F.coalesce(flat, F.lit(""))


def attachments(parts: Column) -> Column:
    """The attachments of ``parts`` in order: place, kind, ref and expanded tokens."""
    tokens = lambda part: F.coalesce(part["units"], F.lit(0)) * sum(
        (F.when(part["kind"] == kind, n).otherwise(0) for kind, n in TOKENS_PER_UNIT.items()), F.lit(0))
    listed = F.transform(parts, lambda part, i: F.struct(i.alias("place"), part["kind"].alias("kind"),
                                                         part["ref"].alias("ref"), tokens(part).alias("tokens")))
    return F.coalesce(F.filter(listed, lambda a: a["kind"].isin(*TOKENS_PER_UNIT)),
                      F.array().cast("array<struct<place: int, kind: string, ref: string, tokens: int>>"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, parts).

    Returns conv_id, formatted, loss_spans (start, length of each assistant
    text in code points, to learn from) and attachments in turn order.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    lead = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(TEXT))
    segment = F.concat("lead", "content", F.lit(END))
    placed = (turns.withColumns({"content": flatten_parts(F.col("parts")), "lead": lead,
                                 "attached": attachments(F.col("parts"))})
              .withColumn("size", F.char_length(segment))
              .withColumns({"number": F.row_number().over(order),
                            "start": F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1))})
              .withColumn("start", F.coalesce("start", F.lit(0)) + F.char_length("lead")))
    rows = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "number", segment.alias("segment"), "role", "start", F.char_length("content").alias("length"), "attached"))).alias("rows"))
    learned = F.filter("rows", lambda r: r["role"] == "assistant")
    return rows.select(
        "conv_id", F.array_join("rows.segment", "").alias("formatted"),
        F.transform(learned, lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"))).alias("loss_spans"),
        F.flatten("rows.attached").alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, unescaped."""
    turns = F.slice(F.split(formatted, r"<\|turn\|>"), 2, 2_000_000_000)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(t, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, s["start"].cast("int") + 1, s["length"]))), "")


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` (conv_id, turn, role, text) and digest what reads back.

    The digests cover every turn's role and text and the text under the loss
    mask, so that equal digests prove a lossless format.
    """
    made = format_conversations(conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = made.withColumns({"turns": read_turns(F.col("formatted")),
                             "learned": loss_text(F.col("formatted"), F.col("loss_spans"))})
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"))
