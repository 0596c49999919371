"""Repeated passages against a plain search over all windows; texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from assayflow.llm import repeats
from rows import docs, prose


def plain(rows: list[tuple], window: int) -> list[tuple]:
    """What should be left, by comparing every window with every document."""
    split = [(i, (t or "").encode().split()) for i, t in rows]
    rank = lambda i: float("inf") if i is None else i
    starts: dict[tuple, float] = {}
    for i, words in split:
        for at in range(len(words) - window + 1):
            run = tuple(words[at:at + window])
            starts[run] = min(starts.get(run, float("inf")), rank(i))
    out = []
    for i, words in split:
        gone = set()
        for at in range(len(words) - window + 1):
            if starts[tuple(words[at:at + window])] < rank(i):
                gone.update(range(at, at + window))
        out.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out, key=repr)


def found(rows, **settings) -> list[tuple]:
    return sorted((tuple(r) for r in repeats.without_repeats(rows, **settings).collect()), key=repr)


@pytest.mark.parametrize("window", [1, 6, 7])
def test_repeats_equal_a_plain_search(spark, window):
    pick = random.Random(window)
    shared = [prose(i, 30).split() for i in range(3)]
    rows = []
    for i in range(160):
        words = prose(1000 + i, pick.randint(0, 25)).split()
        for _ in range(pick.randint(0, 3)):
            passage = pick.choice(shared)
            a = pick.randrange(30)
            at = pick.randint(0, len(words))
            words[at:at] = passage[a:a + pick.randint(1, 30)]
        rows.append((pick.randrange(10**12), pick.choice([" ", "\n", "  "]).join(words)))
    assert found(docs(spark, rows), window=window, part_bytes=2000) == plain(rows, window)


def test_odd_documents(spark):
    long = prose(1, 20_000)
    rows = [(9, long), (4, "Start " + long), (4, long), (3, None), (3, ""), (2, " \n"), (None, prose(2, 60)), (None, prose(2, 60)), (7, prose(2, 60) + " end"),
            (8, prose(3, 49)), (10, prose(3, 49)), (11, " ".join(["same"] * 200)), (12, " ".join(["same"] * 60)), (13, "é" * 3000), (14, prose(5, 50)), (14, prose(5, 50))]
    assert found(docs(spark, rows)) == plain(rows, 50)
    assert found(docs(spark, rows).limit(0)) == []


def test_run_hashes_tell_runs_apart():
    words = np.random.default_rng(1).integers(0, 4, 5000).astype(np.uint64)
    for length in (1, 2, 5, 25):
        runs = repeats.run_hashes(words, length, 0xC2B2AE3D27D4EB4F)
        spelled = [tuple(words[i:i + length].tolist()) for i in range(len(words) - length + 1)]
        assert len(runs) == len(spelled) and len(set(runs.tolist())) == len(set(spelled)) == len(set(zip(runs.tolist(), spelled)))
    assert len(repeats.run_hashes(words[:3], 4, 3)) == 0


def test_word_hashes_tell_words_apart():
    words = sorted({prose(i, 1) for i in range(3000)} | {"a" * n for n in range(1, 300)} | {"ab", "ba", "x" * 5000 + "yz", "x" * 5000 + "zy", "é", " "})
    hashes, sizes = repeats.word_hashes(["\t" + " \n".join(words), None, "", " \n", *words])
    assert len(set(hashes.tolist())) == len(words) and (hashes[:len(words)] == hashes[len(words):]).all()
    assert sizes.tolist() == [len(words), 0, 0, 0] + [1] * len(words)
