"""Importance resampling against a plain version; texts are made up."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from assayflow.llm import resampling
from rows import docs, prose


def plain(rows, target, percent, longest, slots, least) -> list[tuple]:
    def features(text):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]
        return len(found), [zlib.crc32(r.encode()) % slots for r in runs]

    def noise(doc_id):
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))

    split = [(i, *features(t)) for i, t in rows]
    s, t = Counter(b for *_, f in split for b in f), Counter(b for x in target for b in features(x)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1.0) * (s.total() + slots) / ((s[b] + 1.0) * (t.total() + slots))))
    scored = [(i, n, len(f), sum(map(gain, f))) for i, n, f in split]
    able = sorted((-(w + noise(i)), math.inf if i is None else i) for i, n, _, w in scored if n >= least)
    rank = {key: k for k, key in reversed(list(enumerate(able[:len(able) * percent // 100], 1)))}
    key = lambda i, w: (-(w + noise(i)), math.inf if i is None else i)
    return sorted(((i, f, w, w + noise(i), rank.get(key(i, w)) if n >= least else None) for i, n, f, w in scored), key=repr)


@pytest.mark.parametrize("longest,slots,percent", [(1, 50, 10), (3, 1000, 37), (1, 1000, 100)])
def test_drawn_documents_equal_a_plain_version(spark, longest, slots, percent):
    rows = [(i * 7 % 1009, prose(i, i % 60)) for i in range(300)] + [(2000, None), (2001, ""), (None, prose(3, 30)), (2002, "É é ÉÉ-a1" * 20), (2003, prose(4, 20_000))]
    target = [prose(i, 50) for i in range(0, 40, 3)] + [None, ""]
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resampled(docs(spark, rows), benchmark, percent=percent, longest=longest, slots=slots)
    assert sorted(map(tuple, found.collect()), key=repr) == plain(rows, target, percent, longest, slots, 20)


def test_repeated_rows_and_empty_tables(spark):
    rows = docs(spark, [(5, prose(1, 30))] * 40 + [(6, "short")] * 3)
    benchmark = spark.createDataFrame([(prose(2, 30),)], "text string")
    found = resampling.resampled(rows, benchmark, percent=25).collect()
    assert len(found) == 43 and sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 11))
    assert resampling.resampled(rows.limit(0), benchmark).count() == 0
    assert {r["rank"] for r in resampling.resampled(rows.where("doc_id = 6"), benchmark.limit(0)).collect()} == {None}


def test_lowest_cut(spark):
    values = [-40, -40, -3, 0, 0, 0, 7, 10**12, (1 << 63) - 1]
    table = spark.createDataFrame([(v,) for v in values], "v long")
    for wanted in (1, 3, 5, 8, 9):
        assert resampling.lowest_cut(table, "v", wanted) == sorted(values)[wanted - 1]
