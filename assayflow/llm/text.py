"""Word splitting and small-table helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.session import checkpointed

# Characters between words: ASCII other than letters and digits.  Every
# character outside ASCII belongs to a word.
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Runs of anything but ASCII white space.
TOKEN = r"[^\x20\x09-\x0D]+"

# What a side may have to be broadcast: so many rows, and so many bytes when spelled out.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 << 20


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """Lower-cased alphanumeric words of a text, in order; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), WORD_GAP), "")


def counted_small(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialise ``df`` and mark it for broadcast if its measured size allows.

    Beyond ``max_rows`` or ``max_bytes`` the table is returned unmarked, so joins
    with it shuffle and adaptive execution splits hot keys.
    """
    kept = checkpointed(df)
    small = kept.count() <= max_rows and (kept.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0) <= max_bytes
    return F.broadcast(kept) if small else kept
