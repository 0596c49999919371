"""Similar molecules: the most similar known one, and all pairs above a threshold.

The pieces of a molecule are the different runs of three tokens of its text.  Two
molecules are as similar as the share of their pieces that both have.

Both searches are exact.  Molecules are dealt into parts of bounded size, and every two
parts meet in one task.  To find the most similar one, one side is put there into groups
of molecules with much in common.  No molecule shares more with a member of a group than
with all pieces of the group together, so most groups are passed over, and only the
others' members are compared one by one.  To find all similar pairs, a few counts and
marks of each molecule tell which pairs differ too much; only the pieces of the others are
compared.  Pieces are told apart by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayflow.functions.tokens import tokens
from assayflow.session import checkpointed

PART_ROWS = 32_768  # at most so many molecules of either side meet in one task
LEAST_ROWS = 4_096  # smaller tables are dealt out too, down to this
GROUP_ROWS = 64
SLOTS = 1024  # pieces share these where only a bound is needed
SECTIONS = 2
WORDS = 2  # of 64 marks each; fewer than 256 marks can be counted in a byte
CELLS = 100_000  # about so many pairs are compared at once
PIECES = 2_000_000  # about so many pieces are looked up at once, however long the molecules are


def pieces(smiles: Column | str) -> Column:
    """The distinct runs of three tokens; a shorter text is one piece."""
    def runs(found: Column) -> Column:
        each = F.transform(found, lambda t, at: F.concat_ws(" ", t, F.get(found, at + 1), F.get(found, at + 2)))
        return F.array_distinct(F.slice(each, 1, F.greatest(F.size(found) - 2, F.lit(1))))

    # Inside an outer array the tokens are a variable, found once and not again for each of them.
    return F.get(F.transform(F.array(tokens(smiles)), runs), F.lit(0))


def hashed(parts: Column | str) -> Column:
    """Pieces as sorted numbers, equal for molecules with the same pieces."""
    return F.array_sort(F.transform(parts, lambda p: F.xxhash64(p)))


class PieceSets:
    """The pieces of many molecules, end to end, as numbers from 0 that the ``names`` of all pieces give."""

    def __init__(self, found: pd.Series, names: np.ndarray):
        self.sizes = found.map(len).to_numpy(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.searchsorted(names, np.concatenate(found.to_list()))
        self.n_names = len(names)

    @cached_property
    def keys(self) -> np.ndarray:
        """Molecule and piece as one number, ascending."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes) * self.n_names + self.flat

    def of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of some molecules, and for each the place of its molecule in ``rows``."""
        sizes = self.sizes[rows]
        at = np.repeat(np.arange(len(rows)), sizes)
        return self.flat[np.arange(len(at)) + np.repeat(self.starts[rows] - np.cumsum(sizes) + sizes, sizes)], at

    def slots(self, rows: np.ndarray) -> np.ndarray:
        """How many pieces of each molecule fall into each slot."""
        found, at = self.of(rows)
        return np.bincount(at * SLOTS + found % SLOTS, minlength=len(rows) * SLOTS).reshape(-1, SLOTS).astype(np.float32)

    def table(self, rows: np.ndarray, columns: np.ndarray, width: int) -> np.ndarray:
        """1 where a molecule has the piece of a column; ``columns`` has the column of every piece, ``width`` for the rest."""
        found, at = self.of(rows)
        out = np.zeros((len(rows), width + 1), np.float32)
        out.ravel()[at * (width + 1) + columns[found]] = 1
        return out[:, :width]

    def sections(self) -> np.ndarray:
        """How many pieces of each molecule fall into each section of all pieces."""
        found, at = self.of(np.arange(len(self.sizes)))
        return np.bincount(at * SECTIONS + found % SECTIONS, minlength=len(self.sizes) * SECTIONS).reshape(-1, SECTIONS)

    def marks(self) -> np.ndarray:
        """A bit for each slot that a molecule has pieces in: words x molecules."""
        found, at = self.of(np.arange(len(self.sizes)))
        taken = np.zeros((len(self.sizes), WORDS * 64), bool)
        taken[at, found % (WORDS * 64)] = True
        return np.ascontiguousarray(np.packbits(taken, axis=1).view(np.uint64).T)

    def shared(self, rows: np.ndarray, other: PieceSets, others: np.ndarray) -> np.ndarray:
        """How many pieces each of these molecules shares with the one in the same place of ``others``."""
        counts = []
        for block in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(np.cumsum(self.sizes[rows]) // PIECES)) + 1):
            found, at = self.of(rows[block])
            wanted = others[block][at] * self.n_names + found
            place = np.minimum(np.searchsorted(other.keys, wanted), len(other.keys) - 1)
            counts.append(np.bincount(at[other.keys[place] == wanted], minlength=len(block)))
        return np.concatenate(counts)

    def blocks(self) -> Iterator[np.ndarray]:
        for start in range(0, len(self.sizes), 4096):
            yield np.arange(start, min(start + 4096, len(self.sizes)))


class Groups:
    """Molecules of ``b`` grouped by likeness to some of them, and the most that each one of ``a`` can share with any member."""

    def __init__(self, a: PieceSets, b: PieceSets, n_pieces: int):
        self.a, self.b, self.n_pieces = a, b, n_pieces
        heads = np.unique(np.linspace(0, len(b.sizes) - 1, -(-len(b.sizes) // GROUP_ROWS)).astype(np.int64))
        wanted = b.slots(heads).T
        group = np.concatenate([(shared / (b.sizes[rows, None] + b.sizes[heads] - shared)).argmax(axis=1)
                                for rows in b.blocks() for shared in [b.slots(rows) @ wanted]])
        order = np.argsort(group, kind="stable")
        self.members = [m for m in np.split(order, np.searchsorted(group[order], np.arange(1, len(heads)))) if len(m)]
        self.least = np.array([b.sizes[m].min() for m in self.members])
        self.most = np.array([b.sizes[m].max() for m in self.members])
        union = np.stack([b.slots(m).max(axis=0) > 0 for m in self.members]).T.astype(np.float32)
        self.bound = np.concatenate([a.slots(rows) @ union for rows in a.blocks()]).T  # groups x molecules of a

    def shared(self, group: int, rows: np.ndarray) -> np.ndarray:
        """How many pieces each of these molecules of ``a`` shares with each member."""
        found = np.unique(self.b.of(self.members[group])[0])
        columns = np.full(self.n_pieces, len(found))
        columns[found] = np.arange(len(found))
        return self.a.table(rows, columns, len(found)) @ self.b.table(self.members[group], columns, len(found)).T


def grouped(a: pd.Series, b: pd.Series) -> Groups:
    names = np.unique(np.concatenate([*a, *b]))
    return Groups(PieceSets(a, names), PieceSets(b, names), len(names))


def meet(a: DataFrame, b: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str, once: bool = False) -> DataFrame:
    """``compare`` on every part of ``a`` with every part of ``b``; with ``once``, both are the same table and two parts meet once."""
    rows = [a.count(), a.count() if once else b.count()]
    n, m = (max(1, -(-count // PART_ROWS), min(4, count // LEAST_ROWS)) for count in rows)
    part = lambda parts: F.pmod(F.xxhash64("Smiles"), F.lit(parts)).cast("int")
    left = a.withColumn("i", part(n)).withColumn("j", F.explode(F.sequence(F.col("i") if once else F.lit(0), F.lit(m - 1))))
    right = b.withColumn("j", part(m)).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("j") if once else F.lit(n - 1))))
    both = left.withColumn("first", F.lit(True)).unionByName(right.withColumn("first", F.lit(False)))

    def apart(rows: pd.DataFrame) -> pd.DataFrame:
        return compare(rows[rows["first"]].reset_index(drop=True), rows[~rows["first"]].reset_index(drop=True))

    # Few rows, much work: the parts are spread by number, not by bytes.
    return both.repartition(2 * n * m, "i", "j").groupBy("i", "j").applyInPandas(apart, schema)


def best_matches(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """The most similar row of ``b`` for each of ``a``, the last by text among equals."""
    if a.empty or b.empty:
        return pd.DataFrame({"Smiles": [], "nearest_Smiles": [], "similarity": []}, dtype=object)
    b = b.sort_values("Smiles", ascending=False, ignore_index=True)
    groups = grouped(a["pieces"], b["pieces"])
    sizes, others = groups.a.sizes, groups.b.sizes
    best, at = np.full(len(a), -1.0), np.full(len(a), len(b))

    def search(group: int, rows: np.ndarray) -> None:
        members = groups.members[group]
        shared = groups.shared(group, rows).astype(float)
        found = shared / (sizes[rows, None] + others[members] - shared)
        first = found.argmax(axis=1)
        value, place = found[np.arange(len(rows)), first], members[first]
        better = (value > best[rows]) | ((value == best[rows]) & (place < at[rows]))
        best[rows[better]], at[rows[better]] = value[better], place[better]

    limit = groups.bound / (sizes + np.maximum(groups.least[:, None] - groups.bound, 0))
    likely = limit.argmax(axis=0)
    for only_likely in (True, False):
        for group in range(len(groups.members)):
            rows = np.flatnonzero(likely == group if only_likely else (limit[group] >= best - 1e-6) & (likely != group))
            if len(rows):
                search(group, rows)
    return pd.DataFrame({"Smiles": a["Smiles"], "nearest_Smiles": b["Smiles"].to_numpy()[at], "similarity": best})


def most_similar(queries: DataFrame, known: DataFrame) -> DataFrame:
    """``Smiles, nearest_Smiles, similarity`` for every different text of ``queries``.

    ``known`` has distinct ``Smiles``.  Among equally similar molecules the last by text
    is named.  A text that shares nothing with any known molecule gets the first
    of those; NULL only if there are none.
    """
    everyone = checkpointed(queries.select("Smiles").distinct().withColumn("pieces", hashed(pieces("Smiles"))))
    asked = checkpointed(everyone.where(F.size("pieces") > 0).groupBy("pieces").agg(F.min("Smiles").alias("Smiles")))
    base = checkpointed(known.select("Smiles", hashed(pieces("Smiles")).alias("pieces")).groupBy("pieces").agg(F.max("Smiles").alias("Smiles")))
    found = meet(asked, base.where(F.size("pieces") > 0), best_matches, "Smiles string, nearest_Smiles string, similarity double")
    best = (found.where("similarity > 0").groupBy("Smiles").agg(F.max(F.struct("similarity", "nearest_Smiles")).alias("match"))
            .join(asked, "Smiles").select("pieces", "match"))
    first = known.agg(F.min("Smiles")).first()[0]
    match = F.coalesce("match", F.struct(F.lit(0.0).alias("similarity"), F.lit(first).cast("string").alias("nearest_Smiles")))
    return (everyone.join(best, "pieces", "left").withColumn("match", match)
            .select("Smiles", "match.nearest_Smiles", F.when(F.col("match.nearest_Smiles").isNotNull(), F.col("match.similarity")).alias("similarity")))


def close_rows(a: PieceSets, b: PieceSets, tenths: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``a`` and ``b`` that may be ``tenths`` / 10 similar, few of them wrongly and none missing.

    Such molecules differ in few pieces.  They differ in at least as many as their
    counts per section do, and as their marks do.
    """
    most = lambda total: total * (10 - tenths) // (10 + tenths)
    sections, section_of = np.unique(a.sections(), axis=0, return_inverse=True)
    others, other_of = np.unique(b.sections(), axis=0, return_inverse=True)
    marks, other_marks = a.marks(), b.marks()
    order = np.argsort(section_of, kind="stable")
    for counts, rows in zip(sections, np.split(order, np.searchsorted(section_of[order], np.arange(1, len(sections))))):
        near = np.abs(others - counts).sum(axis=1) <= most(others.sum(axis=1) + counts.sum())
        columns = np.flatnonzero(near[other_of])
        if not len(columns):
            continue
        limit = np.minimum(most(b.sizes[columns] + counts.sum()), 255).astype(np.uint8)
        found = other_marks[:, columns]
        step = max(1, CELLS // len(columns))
        for block in (rows[start:start + step] for start in range(0, len(rows), step)):
            differ = sum(np.bitwise_count(marks[word, block, None] ^ found[word]) for word in range(WORDS))
            at = np.flatnonzero(differ <= limit)
            if len(at):
                yield block[at // len(columns)], columns[at % len(columns)]


def joined(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same pairs in fewer, larger blocks."""
    held, n = [], 0
    for x, y in found:
        held.append((x, y))
        n += len(x)
        if n >= CELLS:
            yield tuple(map(np.concatenate, zip(*held)))
            held, n = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def similar_sets(sets: DataFrame, counts: Callable[[pd.DataFrame, pd.DataFrame], pd.Series], tenths: int = 8) -> DataFrame:
    """``a, b, similarity`` of the pairs that are at least ``tenths`` / 10 similar, each once.

    ``sets`` has different ``Smiles`` with different ``pieces`` (no nulls, none
    empty).  Its other columns decide which pairs count: ``counts`` gets two tables of
    equal length and tells for each line whether that pair is wanted.
    """

    def pairs(a: pd.DataFrame, b: pd.DataFrame) -> Iterator[pd.DataFrame]:
        same_part = a["i"].iat[0] == a["j"].iat[0]
        a, b = (side.sort_values("Smiles", ignore_index=True) for side in (a, b))
        names = np.unique(np.concatenate([*a["pieces"], *b["pieces"]]))
        one, other = PieceSets(a.pop("pieces"), names), PieceSets(b.pop("pieces"), names)
        for x, y in joined(close_rows(one, other, tenths)):
            if same_part:
                x, y = x[x < y], y[x < y]
            kept = counts(a.iloc[x].reset_index(drop=True), b.iloc[y].reset_index(drop=True)).to_numpy(bool)
            x, y = x[kept], y[kept]
            shared, total = one.shared(x, other, y), one.sizes[x] + other.sizes[y]
            kept = shared * (10 + tenths) >= total * tenths
            yield pd.DataFrame({"a": a["Smiles"].to_numpy()[x], "b": b["Smiles"].to_numpy()[y], "similarity": shared / (total - shared)})[kept]

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        found = [] if a.empty or b.empty else [p for p in pairs(a, b) if len(p)]
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": [], "similarity": []}, dtype=object)

    sized = checkpointed(sets.withColumn("pieces", hashed("pieces")))
    return meet(sized, sized, compare, "a string, b string, similarity double", once=True)
