"""Operators on whole corpora: near-duplicates, search, quality, mixing and token files."""

from __future__ import annotations

import os
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from assayflow.llm import mixing, quality, rans, simhash, tokens, topk
from assayflow.llm.components import components
from assayflow.llm.text import counted_small
from rows import docs, prose

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(5, 6), (6, 7), (7, 5), (3, 3), (None, 2)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 160)}, 5: 5, 6: 5, 7: 5}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("segments", [2, 3, 5])
def test_segment_searches_find_every_close_pair(spark, segments):
    rng = np.random.default_rng(segments)
    start = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    prints = np.unique(np.concatenate([start] + [start ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (k, 30), dtype=np.uint64)) for k in (1, 2, 3, 4, 5)]))
    max_bits = 4
    signed = prints.view(np.int64)
    want = {(int(a), int(b)) for a in signed for b in signed if a < b and (int(a ^ b) & (1 << 64) - 1).bit_count() <= max_bits}
    table = spark.createDataFrame([(int(p),) for p in signed], "fingerprint long")
    found = simhash.linked_fingerprints(table, max_bits, segments)
    assert {(r.a, r.b) for r in found.collect()} == want


def test_near_duplicates_of_odd_texts(spark):
    long = prose(1, 3000)
    rows = docs(spark, [(9, long), (4, long + " end"), (7, long.upper()), (1, prose(2, 60)), (2, None), (3, ""), (5, " \n"), (6, "one"), (6, "one"), (8, "One")])
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(rows).collect()}
    assert found == {9: 4, 4: 4, 7: 4, 1: 1, 2: 2, 3: 2, 5: 2, 6: 6, 8: 6}
    kept = simhash.one_per_group(rows)
    assert kept.columns == rows.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 4, 6]
    assert simhash.near_duplicate_groups(rows.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = (prose(i, 80) for i in range(20, 24))
    rows = docs(spark, [(1, a), (5, a), (5, b), (7, c), (7, c), (7, b), (None, d), (None, d), (None, a), (9, None), (8, "")])
    kept = simhash.one_per_group(rows)
    assert kept.columns == rows.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == sorted([("1", a), ("5", b), ("7", c), ("None", d), ("8", "")])
    assert simhash.one_per_group(rows.limit(0)).count() == 0


def test_large_tables_take_fewer_segments():
    assert simhash.cheapest_segments(10**5, 4) == 3 and simhash.cheapest_segments(10**9, 4) == 2


def test_top_k_matches_sql(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=6).round(1).tolist()) for i in range(700)] + [(900, [0.0] * 6), (901, None), (902, [1.0, None] + [0.0] * 4), (1000, [float("nan")] * 6), (1100, [float("inf")] + [0.0] * 5)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    ready = table.select("vec_id", topk.quantised(F.col("embedding")).alias("vector"))
    found = topk.top_k(ready, F.col("vec_id") % 100 == 0, block_rows=100, query_rows=3)
    embeddings = table.toPandas()
    connection = duckdb.connect()
    connection.register("embeddings", embeddings)
    assert sorted(map(tuple, found.collect())) == sorted(connection.sql(topk.TOP_SQL).fetchall())
    assert topk.top_k(ready.limit(0), F.lit(True)).count() == 0
    assert topk.top_k(ready.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2


def test_quality_on_held_out_texts(spark):
    good = {i: (prose(i, 40 + i % 50) + ".").capitalize() for i in range(0, 300, 2)}
    bad = {i: " | ".join(prose(i, 40 + i % 50).split()) + " !!" for i in range(1, 300, 2)}
    rows = docs(spark, good | bad)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(200, None), (201, 7)], "doc_id long, quality int")
    model = quality.fit_quality(rows, labels, ("n_chars",))
    odd = docs(spark, [(500, None), (501, ""), (501, ""), (502, prose(1, 20_000))])
    scored = [(r.row.doc_id, r.score) for r in quality.score_quality(rows.where("doc_id >= 200").union(odd), model, ("n_chars",)).collect()]
    assert len(scored) == 104 and all(0 <= s <= 1 for _, s in scored)
    assert np.mean([(s >= 0.5) == (i % 2 == 0) for i, s in scored if i < 300]) >= 0.95
    assert quality.fit_quality(rows, labels.where("quality = 1")) is None
    assert {r.score for r in quality.score_quality(rows, None).collect()} == {0.5}


def _plain_targets(sizes: dict, weights=(5, 2, 1), share=1.5, most=2):
    """Share out by weight again and again, each time without the sources that are full."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, left, target = {s: weights[i % 3] for i, s in enumerate(order)}, share * sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in target]
        level = left / (sum(weight[s] for s in open_) or 1)
        full = [s for s in open_ if level * weight[s] > most * sizes[s]]
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]


@pytest.mark.parametrize("sizes", [{"a": 500, "b": 200}, dict.fromkeys("abcdef", 100)])
def test_targets_of_sources_that_fill_up_together(spark, sizes):
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert {r.source: pytest.approx(r.target) for r in found} == _plain_targets(sizes)


def test_mix_prefers_longer_texts(spark, workdir):
    docs(spark, {i: prose(i, 800 if i % 2 else 20) for i in range(600)}, sources="a").write.parquet(f"{workdir}/documents.parquet")
    rows = mixing.mix_report(spark, workdir).collect()
    copies = lambda size: np.mean([r.taken / r["size"] for r in rows if r["size"] == size])
    assert copies(800) > copies(20) + 0.15
    assert abs(sum(r.taken for r in rows) - rows[0].target) <= 400


def test_mix_reaches_its_targets(spark):
    texts = {i: prose(i, i % 37 + 1) for i in range(3000)} | {5000: None, 5001: "", 5002: prose(1, 900)}
    rows = docs(spark, texts, sources="aaaabbcdefg").withColumn("source", F.when(F.col("source") != "g", F.col("source")))
    mixed = [r for r in mixing.with_copies(rows).collect()]
    assert len(mixed) == 3003 and all(0 <= r["copies"] <= 2 for r in mixed)
    sizes, taken = {}, {}
    for r in mixed:
        assert r["size"] == len((r.doc.text or "").split())
        sizes[r.doc.source] = sizes.get(r.doc.source, 0) + r["size"]
        taken[r.doc.source] = taken.get(r.doc.source, 0) + r["size"] * r["copies"]
    want = _plain_targets(sizes)
    assert {r.doc.source: pytest.approx(r.target) for r in mixed} == want
    assert all(abs(taken[s] - want[s]) <= 450 for s in want)
    again = mixing.with_copies(rows.repartition(7)).collect()
    assert {r.doc.doc_id: r["copies"] for r in again} == {r.doc.doc_id: r["copies"] for r in mixed}
    corpus = mixing.mixed_documents(rows)
    assert corpus.columns == rows.columns and corpus.count() == sum(r["copies"] for r in mixed)
    assert mixing.with_copies(rows.limit(0)).count() == 0


@pytest.mark.parametrize("length", [1, 1023, 1024, 1025, 200_000])
def test_block_coding_round_trip(length):
    symbols = np.minimum(np.random.default_rng(length).zipf(1.3, length), 40_000).astype(np.uint32)
    table = rans.Table.of(rans.scaled(np.bincount(symbols)))
    coded = rans.encode(symbols, table)
    assert (rans.decode(*coded, length, table) == symbols).all()
    for first in (0, length // 2, length - 1):
        assert (rans.decode(*coded, length, table, first, first + 3000) == symbols[first:first + 3000]).all()


def test_token_file_round_trip(spark, workdir):
    odd = ["Don't, 3.14!!! 'tis é. É… ÀÉ́  x y", "<|endoftext|> is special", None, "", "\x1c\x85 K İ", "a" * 5000, prose(1, 30_000)]
    rows = docs(spark, [*enumerate(odd, 10), *((i, prose(i, 30)) for i in range(40, 90)), (3, "twice"), (3, "twice")])
    tokens.write_token_file(rows, f"{workdir}/file", TOKENIZER, block_tokens=1000)
    found = tokens.read_token_file(spark, f"{workdir}/file").orderBy("start").collect()
    plain, at = Tokenizer.from_file(TOKENIZER), 0
    for row, got in zip(sorted(rows.collect(), key=lambda r: r.doc_id), found, strict=True):
        ids = np.array(plain.encode(row.text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (got.doc_id, got.start, zlib.crc32(got.ids)) == (row.doc_id, at, zlib.crc32(ids.tobytes()))
        at += len(ids)
    tokens.write_token_file(rows.limit(0), f"{workdir}/empty", TOKENIZER)
    assert tokens.read_token_file(spark, f"{workdir}/empty").count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_long_pieces_are_not_remembered():
    # Made-up texts without spaces.
    pieces = tokens.PieceTokenizer(TOKENIZER)
    for i in range(50):
        pieces.ids("字詞" * (1000 + i) + " short")
    assert sum(len(k) + len(v) for k, v in pieces.items()) < 1000 and b"short" in pieces


def test_wide_tables_are_not_broadcast(spark):
    rows = spark.range(100).withColumn("text", F.repeat(F.lit("x"), 10_000))
    hint = lambda df: "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()
    assert hint(counted_small(rows)) and not hint(counted_small(rows, max_bytes=500_000)) and not hint(counted_small(rows, max_rows=99))
