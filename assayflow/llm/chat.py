"""Format conversations of typed content parts as training text.

A turn holds a list of parts: text, image, audio or document.  Text is escaped
so that it cannot imitate the template; every other part becomes a placeholder
of its kind, and its reference and the number of tokens it will expand to are
recorded in order.  The template is

    <|turn|>ROLE<|text|>BODY<|end|>

and inside roles and texts a backslash goes before each backslash and before
each bar that could complete ``<|``.  ``turns_of`` reads the turns back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PARTS = "array<struct<kind:string,text:string,uri:string,amount:double>>"

# Tokens that one unit of an attachment expands to: an image tile, a second of
# audio, a document page.
TOKENS_PER_UNIT = {"image": 256.0, "audio": 25.0, "document": 600.0}

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def text_part(text: Column) -> Column:
    """A part list with one text part."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), none.cast("string").alias("uri"),
                            none.cast("double").alias("amount"))).cast(PARTS)


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"(\\|(?<=<)\||^\|)", r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def _visit(part: Column) -> Column:
    """What a part leaves in the text: its escaped text, or a placeholder of its kind."""
    placeholder = F.lit(None).cast("string")
    for kind in TOKENS_PER_UNIT:
        placeholder = F.when(part["kind"] == kind, F.lit(f"<|{kind}|>")).otherwise(placeholder)
    return F.coalesce(placeholder, escaped(part["text"]))


def _attachment(part: Column) -> Column:
    rate = F.lit(None).cast("double")
    for kind, tokens in TOKENS_PER_UNIT.items():
        rate = F.when(part["kind"] == kind, F.lit(tokens)).otherwise(rate)
    return F.struct(part["kind"].alias("kind"), part["uri"].alias("uri"),
                    F.ceil(F.greatest(F.coalesce(part["amount"], F.lit(1.0)), F.lit(0.0)) * rate).alias("tokens"))


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows of ``conv_id, turn, role, parts``.

    Returns ``conv_id``, ``formatted``, ``loss_spans`` (start from 0 and length
    in code points of each body of ``learn_role``) and ``attachments`` in
    reading order.  Turns go by ``turn``, null first; equal turns go by role
    and then body, and repeated rows are repeated turns.  Null roles and texts
    are empty, a part of an unknown kind counts as text, and null conversation
    ids form one conversation.  Other columns are ignored.

    A conversation is one output row, so its turns meet in one task; offsets
    come from a running sum, which spills, and not from work on the list.
    """
    kinds = list(TOKENS_PER_UNIT)
    parts = F.filter(F.coalesce(F.col("parts"), F.array().cast(PARTS)), lambda p: p.isNotNull())
    body = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.array_join(F.transform(parts, _visit), "").alias("body"),
        F.transform(F.filter(parts, lambda p: p["kind"].isin(kinds)), _attachment).alias("attachments"))
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))
    body = body.withColumn("head", head).withColumn("piece", F.concat("head", "body", F.lit(END)))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "body").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = body.withColumn("ends", F.sum(F.length("piece").cast("long")).over(in_order))
    start = F.col("ends") - F.length("piece") + F.length("head")
    whole = (placed.groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "ends", "piece", F.when(F.col("role") == learn_role, F.struct(start.alias("start"), F.length("body").cast("long").alias("length"))).alias("span"),
                 "attachments"))).alias("turns")))
    return whole.select(
        "conv_id", F.array_join(F.col("turns.piece"), "").alias("formatted"),
        F.filter(F.col("turns.span"), lambda s: s.isNotNull()).alias("loss_spans"),
        F.flatten(F.col("turns.attachments")).alias("attachments"))


def turns_of(formatted: Column) -> Column:
    """Read the (role, text) turns back from a formatted conversation."""
    pieces = F.split(formatted, r"<\|turn\|>")
    pieces = F.slice(pieces, F.lit(2), F.size(pieces))
    return F.transform(pieces, lambda p: F.struct(
        unescaped(F.substring_index(p, TEXT, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """The unescaped text that the spans cover, joined."""
    return F.array_join(F.transform(spans, lambda s: unescaped(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored conversations with each text as one text part."""
    rows = spark.read.parquet(f"{tables_dir}/conversations.parquet")
    return rows.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))


def format_digests(turns: DataFrame) -> DataFrame:
    """Sizes and digests of turns and loss text, read back from the formatted conversations."""
    back = format_conversations(turns).select(
        "conv_id", "formatted", turns_of(F.col("formatted")).alias("turns"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
