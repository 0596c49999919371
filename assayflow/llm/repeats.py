"""Remove passages that an earlier document already has.

A repeat is a window of consecutive words that also stands in a document with a
smaller id.  Every document is a reference: its text is cut into blocks of half
a window that do not overlap, and the index holds their hashes.  Wherever a
window lies, it contains a whole block of its reference.  So every rolling block
of every document is looked up, and around each hit the match is extended to
whole windows, whose hashes name the smallest document that has them.  Windows
that follow each other cover a repeat at its full length.

Documents are dealt into parts of some megabytes.  A part sends each hash once,
however often its documents hold it, and gets one bit back for each; so a
passage that a third of all documents share costs no task more than one hash
from each part.
"""

from __future__ import annotations

from itertools import compress
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.llm.text import documents

WINDOW = 50
PART_BYTES = 8 << 20
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
_LAST_ID = (1 << 63) - 1  # stands for a null id inside
_SENT = "part long, bucket long, kind int, n long, data binary"


_SPACES = list(b" \t\n\v\f\r")
_IS_SPACE = np.isin(np.arange(256), _SPACES)
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 64, 256, np.uint64)
_BYTES[_SPACES] = 0
_TEXTS_AT_ONCE = 256


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts, and how many words each text has.

    All bytes are hashed at once: each counts its value times a power for its
    place, and a word's sum is then divided by the power at the word's start.
    """
    hashes, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for at in range(0, len(texts), _TEXTS_AT_ONCE):
        some = [(t or "").encode() for t in texts[at:at + _TEXTS_AT_ONCE]]
        data = np.frombuffer(b"\n".join(some) + b"\n", np.uint8)
        word = ~_IS_SPACE[data]
        starts = np.flatnonzero(word & np.append(True, ~word[:-1]))
        ends = np.cumsum([len(t) + 1 for t in some])
        sizes.append(np.diff(np.searchsorted(starts, ends), prepend=0))
        if len(starts):
            up, down = (np.cumprod(np.full(len(data), f, np.uint64)) for f in (_FACTORS[0], pow(_FACTORS[0], -1, 1 << 64)))
            hashes.append(np.add.reduceat(_BYTES[data] * up, starts) * down[starts])
    return np.concatenate(hashes), np.concatenate(sizes)


def run_hashes(words: np.ndarray, length: int, factor: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` word hashes, by the run's first word."""
    if len(words) < length:
        return words[:0]
    joined, covered, piece, width = None, 0, words, 1
    while True:
        power = np.uint64(pow(factor, width, 1 << 64))
        if length & width:
            joined = piece if joined is None else joined[:len(piece) - covered] * power + piece[covered:]
            covered += width
        if covered == length:
            break
        piece, width = piece[:-width] * power + piece[width:], 2 * width
    mixed = (joined ^ joined >> np.uint64(32)) * np.uint64(_FACTORS[0])
    return mixed ^ mixed >> np.uint64(29)


def _pack(values: np.ndarray) -> bytes:
    """Sorted numbers byte by byte, all first bytes first: so they compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpack(data: bytes, n: int, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(-1, n).T.copy().view(kind).ravel()


class _Hashes:
    """The different (bucket, key) pairs of a part, in order, and which of them each place has."""

    def __init__(self, spread: np.ndarray, keys: np.ndarray, buckets: int):
        bucket = (spread >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        order = np.lexsort((keys, bucket))
        bucket, keys = bucket[order], keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = (bucket[1:] != bucket[:-1]) | (keys[1:] != keys[:-1])
        self.of_place = np.empty(len(keys), np.int64)
        self.of_place[order] = np.cumsum(new) - 1
        self.bucket, self.keys = bucket[new], keys[new]

    def rows(self, part: int, kind: int, pack) -> list[tuple]:
        """One row for each bucket; ``pack`` turns a slice of the pairs into bytes."""
        names, starts = np.unique(self.bucket, return_index=True)
        ends = np.append(starts[1:], len(self.bucket))
        return [(part, int(b), kind, int(e - s), pack(slice(s, e))) for b, s, e in zip(names, starts, ends)]

    def answers(self, replies: pd.DataFrame) -> np.ndarray:
        """The bits that came back, one for each pair."""
        found = replies.sort_values("bucket")
        bits = [np.unpackbits(np.frombuffer(d, np.uint8), count=n) for d, n in zip(found["data"], found["n"])]
        return np.concatenate(bits + [np.empty(0, np.uint8)]).astype(bool)


class _Part:
    """The texts of a part as one row of word hashes, and what the two searches ask about them."""

    def __init__(self, group: pd.DataFrame, window: int, buckets: int):
        self.window, self.block, self.buckets = window, (window + 1) // 2, buckets
        self.words, self.sizes = word_hashes(group["text"].tolist())
        ends = np.cumsum(self.sizes)
        at = np.arange(len(self.words))
        self.place = at - np.repeat(ends - self.sizes, self.sizes)
        self.left = np.repeat(ends, self.sizes) - at
        self.doc_ids = group["doc_id"].to_numpy(np.int64)

    def blocks(self) -> _Hashes:
        """Every rolling block; ``indexed`` are those that are also blocks of the index."""
        self.block_at = np.flatnonzero(self.left >= self.block)
        keys = run_hashes(self.words, self.block, _FACTORS[1])[self.block_at]
        # The bucket takes the upper half of a hash; 30 of the lower bits tell blocks of a
        # bucket apart well enough, as a false hit only costs a needless second search.
        found = _Hashes(keys, (keys & np.uint64((1 << 30) - 1)).astype(np.uint32), self.buckets)
        self.indexed = np.zeros(len(found.keys), bool)
        self.indexed[found.of_place[self.place[self.block_at] % self.block == 0]] = True
        self.several = np.bincount(found.of_place, minlength=len(found.keys)) > 1
        return found

    def windows(self, blocks: _Hashes, replies: pd.DataFrame) -> _Hashes:
        """Every window around a hit; ``first_id`` is the smallest id in this part that has it."""
        hit = np.zeros(len(self.words) + 1, np.int64)
        hit[self.block_at + 1] = blocks.answers(replies)[blocks.of_place]
        hits = np.cumsum(hit)
        at = np.flatnonzero(self.left >= self.window)
        self.window_at = at[hits[at + self.window - self.block + 1] > hits[at]]
        # The bucket comes from a second hash, so that more data, which means more buckets, also has longer hashes.
        keys, spread = (run_hashes(self.words, self.window, f)[self.window_at] for f in _FACTORS[1:])
        found = _Hashes(spread, keys, self.buckets)
        self.ids = np.repeat(self.doc_ids, self.sizes)[self.window_at]
        self.first_id = np.full(len(found.keys), _LAST_ID)
        np.minimum.at(self.first_id, found.of_place, self.ids)
        return found


def without_repeats(docs: DataFrame, window: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` of every document, without the words that repeats cover.

    A repeat is judged on the texts as they came in.  The words that are left
    are joined by single spaces.  Null texts have no words.  A null id counts as
    larger than all others, and documents with equal ids do not remove each
    other's words, so repeated rows come out repeated and equal; they share a
    part.  Other columns of ``docs`` are ignored.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Parts also grow with the corpus, if slowly: each sends some hashes to every bucket.
    n = max(1, ceil(total / max(part_bytes, 10 * sqrt(total))))
    parts = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).alias("part"),
                        F.coalesce("doc_id", F.lit(_LAST_ID)).alias("doc_id"), "text")

    def ask_blocks(group: pd.DataFrame) -> pd.DataFrame:
        part = _Part(group, window, n)
        found = part.blocks()
        marked = found.keys << np.uint32(2) | part.indexed.astype(np.uint32) << np.uint32(1) | part.several.astype(np.uint32)
        return _frame(found.rows(int(group["part"].iloc[0]), 0, lambda s: _pack(marked[s])))

    def find_blocks(group: pd.DataFrame) -> pd.DataFrame:
        """Bits for blocks that are in the index and stand in more than one place."""
        sent = np.concatenate([_unpack(d, k, np.uint32) for d, k in zip(group["data"], group["n"])])
        _, of, times = np.unique(sent >> np.uint32(2), return_inverse=True, return_counts=True)
        indexed, several = np.zeros(len(times), bool), times > 1
        indexed[of[(sent & np.uint32(2)) > 0]] = True
        several[of[(sent & np.uint32(1)) > 0]] = True
        return _reply(group, (indexed & several)[of])

    def ask_windows(group: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        if not len(group) or not len(replies):
            return _frame([])
        part = _Part(group, window, n)
        found = part.windows(part.blocks(), replies)
        return _frame(found.rows(int(group["part"].iloc[0]), 1, lambda s: _pack(found.keys[s]) + _pack(part.first_id[s])))

    def find_windows(group: pd.DataFrame) -> pd.DataFrame:
        """Bits for windows that a smaller document outside the part has."""
        keys = np.concatenate([_unpack(d[:8 * k], k, np.uint64) for d, k in zip(group["data"], group["n"])])
        ids = np.concatenate([_unpack(d[8 * k:], k, np.int64) for d, k in zip(group["data"], group["n"])])
        distinct, of = np.unique(keys, return_inverse=True)
        first = np.full(len(distinct), _LAST_ID)
        np.minimum.at(first, of, ids)
        return _reply(group, first[of] < ids)

    def remove(group: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        part = _Part(group, window, n)
        change = np.zeros(len(part.words) + 1, np.int64)
        if len(replies):
            found = part.windows(part.blocks(), replies[replies["kind"] == 0])
            elsewhere = found.answers(replies[replies["kind"] == 1])
            gone = part.window_at[elsewhere[found.of_place] | (part.first_id[found.of_place] < part.ids)]
            change[gone] += 1
            change[gone + window] -= 1
        keep = np.cumsum(change)[:-1] == 0
        ends = np.cumsum(part.sizes)
        each = [keep[e - k:e] for e, k in zip(ends, part.sizes)]
        texts = [b" ".join(compress((t or "").encode().split(), k.tolist())).decode() for t, k in zip(group["text"], each)]
        return pd.DataFrame({"doc_id": group["doc_id"], "n_words": part.sizes, "n_removed": [int((~k).sum()) for k in each], "text": texts})

    by_part = parts.groupBy("part")
    blocks = by_part.applyInPandas(ask_blocks, _SENT).groupBy("bucket").applyInPandas(find_blocks, _SENT)
    windows = by_part.cogroup(blocks.groupBy("part")).applyInPandas(ask_windows, _SENT).groupBy("bucket").applyInPandas(find_windows, _SENT)
    kept = by_part.cogroup(blocks.union(windows).groupBy("part")).applyInPandas(
        remove, "doc_id long, n_words long, n_removed long, text string")
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(_LAST_ID)))


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["part", "bucket", "kind", "n", "data"])


def _reply(asked: pd.DataFrame, bits: np.ndarray) -> pd.DataFrame:
    """The bits of each part that asked, in the order in which it sent its hashes."""
    ends = np.cumsum(asked["n"].to_numpy())
    return asked.assign(data=[np.packbits(bits[e - k:e]).tobytes() for e, k in zip(ends, asked["n"])])


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document of the corpus repeats an earlier one, and a digest of the rest."""
    kept = without_repeats(documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
