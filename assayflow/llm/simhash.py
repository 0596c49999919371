"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, each set when over half of the text's word shingles
have it set in their hash.  Fingerprints are cut into segments, and each
segment has a table.  If two fingerprints differ in few bits, some segment
differs in very few, so a search looks up, per segment, the small Hamming ball
around its own value and then checks the complete distance.

Only different fingerprints are compared, so copies cost nothing, whatever
their number.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from assayflow.llm.components import components
from assayflow.llm.text import counted_small, documents
from assayflow.session import checkpointed

SHINGLE_WORDS = 4
MAX_BITS = 4
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as an unsigned integer; 0 for texts without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(found) - shingle_words + 1, 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle_words, len(found)) - 1:].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in spans), "<u8", last)
    ones = np.zeros(64, np.int64)
    for at in range(0, last, _HASHES_AT_ONCE):
        part = hashes[at:at + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    return simhash(text)


def segment_searches(max_bits: int, segments: int) -> list[tuple[int, int, int]]:
    """(first bit, width, radius) of each table to search so that no pair within ``max_bits`` is missed.

    With max_bits = segments * a + b, a pair that differs by more than a in the
    first b + 1 segments and by more than a - 1 in the others is too far apart.
    """
    edges = [64 * i // segments for i in range(segments + 1)]
    a, b = divmod(max_bits, segments)
    radii = [a if i <= b else a - 1 for i in range(segments)]
    return [(lo, hi - lo, r) for lo, hi, r in zip(edges, edges[1:], radii) if r >= 0]


def cheapest_segments(n_prints: int, max_bits: int) -> int:
    """The number of segments with the fewest lookups and candidates for each fingerprint.

    Fewer segments have larger balls, more have fuller tables; so large corpora take fewer.
    """
    def cost(segments: int) -> float:
        return sum(sum(comb(width, r) for r in range(radius + 1)) * (1 + n_prints / 2 ** width)
                   for _, width, radius in segment_searches(max_bits, segments))
    return min((3, 2), key=cost)


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, segments: int | None = None) -> DataFrame:
    """Pairs ``a, b`` of different fingerprints within ``max_bits``, from a table of distinct ``fingerprint``.

    Takes 2 to 8 ``segments``, by default as many as suit the size of the table; the pairs are the same.
    """
    segments = segments or cheapest_segments(prints.count(), max_bits)
    tables, probes = [], []
    for number, (first, width, radius) in enumerate(segment_searches(max_bits, segments)):
        value = F.shiftrightunsigned("fingerprint", first).bitwiseAND((1 << width) - 1)
        ball = [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
        slot = lambda v, n=number: v.bitwiseOR(F.lit(n << 60))
        tables.append(prints.select(slot(value).alias("slot"), F.col("fingerprint").alias("b")))
        flips = F.explode(F.array(*[F.lit(mask).cast("long") for mask in ball]))
        probes.append(prints.select(F.col("fingerprint").alias("a"), value.alias("value"), flips.alias("flip"))
                      .select(slot(F.col("value").bitwiseXOR(F.col("flip"))).alias("slot"), "a"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return (reduce(DataFrame.union, probes).join(reduce(DataFrame.union, tables), "slot")
            .where(near).select("a", "b").distinct())


def _groups(docs: DataFrame, shingle_words: int, max_bits: int, segments: int | None) -> tuple[DataFrame, DataFrame]:
    """``doc_id, fingerprint`` of every row, and ``fingerprint, component, component_id`` of every fingerprint, both materialised."""
    prints = checkpointed(docs.select("doc_id", fingerprints(docs["text"], shingle_words).alias("fingerprint")))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = components(linked_fingerprints(distinct.select("fingerprint"), max_bits, segments))
    named = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints, checkpointed(named.join(smallest, "component").select("fingerprint", "component", "component_id"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          segments: int | None = None) -> DataFrame:
    """Every document's ``doc_id, fingerprint, component_id`` (the smallest id it is linked to, directly or not).

    Null, empty and blank texts have fingerprint 0 and link like any other.
    Texts shorter than a shingle are one shingle.  Repeated rows come out
    repeated; null ids get their group's smallest id.  Other columns are ignored.
    """
    prints, groups = _groups(docs, shingle_words, max_bits, segments)
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    groups = near_duplicate_groups(documents(spark, tables_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, segments: int | None = None) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group, all columns kept.

    The row with the smallest id stays.  Where ids are null or repeated, their
    rows are told apart by fingerprint, and one of those that tie stays.  Null
    and empty texts are one group.
    """
    prints, groups = _groups(docs, shingle_words, max_bits, segments)
    members = prints.join(groups, "fingerprint")
    shared = counted_small(prints.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select("doc_id"))
    extra = counted_small(members.where("doc_id <> component_id").select("doc_id").distinct())
    columns = [docs[c] for c in docs.columns]
    single = docs.join(extra, "doc_id", "left_anti").join(shared, docs["doc_id"].eqNullSafe(shared["doc_id"]), "left_anti").select(*columns)
    # Few rows share an id; only theirs are fingerprinted again and compared.
    again = (docs.join(shared, docs["doc_id"].eqNullSafe(shared["doc_id"]), "left_semi")
             .select(F.struct(*columns).alias("row"), docs["doc_id"].alias("id"), fingerprints(docs["text"], shingle_words).alias("print")))
    first = (again.join(groups, (F.col("print") == F.col("fingerprint")) & F.col("id").eqNullSafe(F.col("component_id")))
             .dropDuplicates(["component"]).select("row.*"))
    return single.union(first)
