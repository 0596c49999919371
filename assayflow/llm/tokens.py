"""Write a corpus as compressed token ids, and read it back in parallel.

A token file is a folder with two Parquet tables that any Spark storage can
hold.  ``frequencies`` has the shared frequency table.  ``blocks`` has one row
per block: whole documents in ascending id order, their ids and lengths, the
coded stream, the checkpoints from which decoding may start, and a checksum of
the token ids.  Each block decodes on its own.
"""

from __future__ import annotations

import os
import string
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from assayflow.llm import rans
from assayflow.llm.text import counted_small, documents
from assayflow.session import checkpointed, scratch_dir

END_ID = 2
BLOCK_TOKENS = 1 << 18

# Pieces of text whose token ids a worker remembers before it starts afresh, and
# the longest of them in bytes.  Longer ones, as in texts without spaces, seldom recur.
REMEMBERED_PIECES = 1_250_000
LONGEST_REMEMBERED = 48

BLOCKS = ("part int, block int, part_start long, doc_ids array<long>, lengths array<long>, n_tokens long, "
          "words binary, states binary, offsets array<long>, crc32 long")

_PUNCTUATION = string.punctuation.replace("'", "").encode()


def packing(vocabulary: int) -> str:
    """The narrowest little-endian type for ids of a vocabulary."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


class PieceTokenizer(dict):
    """Packed token ids of pieces of text between white space, worked out when first asked for.

    For tokenizers that drop white space and never join what it separates, that
    ignore case, and that always cut between a letter or digit and following
    punctuation other than an apostrophe.  Texts that may hold a special token
    go to the tokenizer whole.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.packing = packing(self.tokenizer.get_vocab_size())

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.packing).tobytes()

    def __missing__(self, piece: bytes) -> bytes:
        word = piece.rstrip(_PUNCTUATION)
        if piece.isalpha():  # lower-case ASCII, which the model takes as it is
            ids = np.array([t.id for t in self.model.tokenize(piece.decode())], self.packing).tobytes()
        elif word != piece and word[-1:].isalnum():
            ids = self[word] + self[piece[len(word):]]
        else:
            ids = self.whole(piece.decode())
        if len(piece) <= LONGEST_REMEMBERED:
            self[piece] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if "<|" in text:
            return self.whole(text)
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, text.encode().lower().split()))


@lru_cache(maxsize=1)
def piece_tokenizer(path: str) -> PieceTokenizer:
    """The tokenizer of this worker process, kept from task to task."""
    return PieceTokenizer(path)


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id, ids`` in ascending id order, null ids first, materialised; ids have the tokenizer's ``packing``."""

    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = piece_tokenizer(tokenizer_path)
        end = np.array(end_id, pieces.packing).tobytes()
        for texts in batches:
            yield pd.Series([pieces.ids(t or "") + end for t in texts], dtype=object)

    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return checkpointed(in_order.select("doc_id", packed("text").alias("ids")))


def token_counts(ids: DataFrame, packed_as: str) -> pd.DataFrame:
    """Corpus frequency of each token, which the vocabulary bounds."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            seen = np.bincount(np.frombuffer(b"".join(batch["ids"]), packed_as))
            if len(seen) > len(total):
                total = np.pad(total, (0, len(seen) - len(total)))
            total[:len(seen)] += seen
        used = np.flatnonzero(total)
        yield pd.DataFrame({"token": used, "n": total[used]})

    return ids.select("ids").mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()


def write_token_file(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID, block_tokens: int = BLOCK_TOKENS) -> None:
    """Tokenise ``docs`` (``doc_id, text``) and write them to the new folder ``path``.

    Null and empty texts are just the end id.  Repeated rows are written as
    often as they occur; other columns are left out.  An empty table gives a
    file without blocks.
    """
    ids = tokenized(docs, tokenizer_path, end_id)
    packed_as = piece_tokenizer(tokenizer_path).packing
    width = np.dtype(packed_as).itemsize
    counts = token_counts(ids, packed_as)
    dense = np.zeros(int(counts["token"].max()) + 1 if len(counts) else 1, np.int64)
    dense[counts["token"].to_numpy(np.int64)] = counts["n"]
    frequency = rans.scaled(dense)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(frequency)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, part = rans.Table.of(shared.value), TaskContext.get().partitionId()
        held, size, number, start = [], 0, 0, 0

        def coded() -> pd.DataFrame:
            symbols = np.frombuffer(b"".join(p for _, p in held), packed_as).astype("<u4")
            words, states, offsets = rans.encode(symbols, table)
            return pd.DataFrame([(part, number, start, [i for i, _ in held], [len(p) // width for _, p in held], size,
                                  words, states, offsets, zlib.crc32(symbols.tobytes()))], columns=[c.split()[0] for c in BLOCKS.split(", ")])

        for batch in batches:
            for doc_id, packed in zip(batch["doc_id"].astype("Int64").astype(object).where(batch["doc_id"].notna(), None), batch["ids"]):
                held.append((doc_id, packed))
                size += len(packed) // width
                if size >= block_tokens:
                    yield coded()
                    held, size, number, start = [], 0, number + 1, start + size
        if held:
            yield coded()

    ids.mapInPandas(blocks, BLOCKS).write.parquet(f"{path}/blocks")
    used = [(int(t), int(frequency[t])) for t in np.flatnonzero(frequency)]
    spark.createDataFrame(used, "token long, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document: ``start`` counts the tokens before it, ``ids`` are packed little-endian 32-bit numbers.

    A block whose tokens do not match its checksum raises an error.
    """
    stored = spark.read.parquet(f"{path}/frequencies").toPandas()
    frequency = np.zeros(int(stored["token"].max()) + 1 if len(stored) else 1, np.int64)
    frequency[stored["token"].to_numpy(np.int64)] = stored["frequency"]
    shared = spark.sparkContext.broadcast(frequency)

    def documents_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = rans.Table.of(shared.value)
        for batch in batches:
            for b in batch.itertuples(index=False):
                ids = rans.decode(b.words, b.states, b.offsets, b.n_tokens, table).astype("<u4")
                if zlib.crc32(ids.tobytes()) != b.crc32:
                    raise ValueError(f"block {b.block} of part {b.part} is damaged")
                ends = np.cumsum(b.lengths)
                starts = ends - b.lengths
                yield pd.DataFrame({"doc_id": pd.array(b.doc_ids, "Int64") if None in b.doc_ids else b.doc_ids,
                                    "start": starts + b.part_start + b.before,
                                    "ids": [ids[i:j].tobytes() for i, j in zip(starts, ends)]})

    blocks = spark.read.parquet(f"{path}/blocks")
    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    return blocks.join(counted_small(before), "part").mapInPandas(documents_of, "doc_id long, start long, ids binary")


def token_file_report(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write ``docs`` to a new token file in the shared scratch folder and list its documents as read back."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = scratch_dir(docs.sparkSession, f"tokens-{uuid.uuid4().hex}")
    write_token_file(docs, path, tokenizer_path)
    return read_token_file(docs.sparkSession, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the corpus's token file."""
    return token_file_report(documents(spark, tables_dir))
