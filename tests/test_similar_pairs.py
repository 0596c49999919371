"""All similar pairs, activity cliffs and twins in other folds against plain loops; the structures are made up."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from assayflow.operators import similar
from assayflow.operators.similar import pieces
from assayflow.plans import similarity


def variants(n: int) -> list[str]:
    """Different texts, many of them one or two tokens apart, and some with the same pieces."""
    pick = random.Random(3)
    base = ["".join(pick.choice("CcNO1()=") for _ in range(pick.randint(1, 40))) for _ in range(n // 10)]
    texts = {"C" * i for i in range(1, 8)}
    while len(texts) < n:
        text = list(pick.choice(base))
        for _ in range(pick.randint(0, 2)):
            text[pick.randrange(len(text))] = pick.choice("CcNO")
        texts.add("".join(text) + "C" * pick.randint(0, 4))
    return sorted(texts)


def shares(spark, texts):
    """(a, b) -> similarity of all pairs, by comparing every two."""
    sets = {r.Smiles: set(r.pieces) for r in spark.createDataFrame([(t,) for t in texts], "Smiles string").select("Smiles", pieces("Smiles").alias("pieces")).collect()}
    return {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in combinations(texts, 2)}


@pytest.mark.parametrize("part_rows", [32_768, 100])
def test_cliffs_are_all_similar_pairs_with_distant_labels(spark, monkeypatch, part_rows):
    monkeypatch.setattr(similar, "PART_ROWS", part_rows)
    texts = variants(300)
    label = {t: 6 + random.Random(i).randrange(0, 257) / 64 for i, t in enumerate(texts)}
    want = {(*sorted(pair, key=label.get), share) for pair, share in shares(spark, texts).items()
            if 5 * share >= 4 and abs(label[pair[0]] - label[pair[1]]) >= 2}
    rows = similarity.cliffs(spark.createDataFrame(list(label.items()), "Smiles string, pIC50 double")).collect()
    assert len(rows) == len(want) > 50
    assert {(r.Smiles_low, r.Smiles_high, r.similarity) for r in rows} == want
    assert all((r.pIC50_low, r.pIC50_high) == (label[r.Smiles_low], label[r.Smiles_high]) for r in rows)
    assert similarity.cliffs(spark.createDataFrame([], "Smiles string, pIC50 double")).count() == 0


@pytest.mark.parametrize("part_rows", [32_768, 60])
def test_twins_are_in_another_fold_of_the_same_run(spark, monkeypatch, part_rows):
    monkeypatch.setattr(similar, "PART_ROWS", part_rows)
    texts = variants(150)
    near = [pair for pair, share in shares(spark, texts).items() if 5 * share >= 4]
    fold = {(run, t): random.Random(f"{run}{t}").randint(1, 2 + run) for run in (1, 2) for t in texts if run == 1 or len(t) % 2}
    want = {key: False for key in fold}
    for run in (1, 2):
        for a, b in near:
            if (run, a) in fold and (run, b) in fold and fold[run, a] != fold[run, b]:
                want[run, a] = want[run, b] = True
    rows = similarity.with_twins(spark.createDataFrame([(r, f, t) for (r, t), f in fold.items()], "run_id long, fold int, Smiles string")).collect()
    assert len(rows) == len(want) and {(r.run_id, r.Smiles): r.has_twin for r in rows} == want
    assert len(set(want.values())) == 2


def test_few_pairs_are_compared_piece_by_piece():
    pick = np.random.default_rng(5)
    base = [pick.choice(400, size, replace=False) for size in pick.integers(1, 40, 60)]
    sets = [np.unique(np.where(pick.random(len(b)) < 0.08, pick.integers(0, 400, len(b)), b)) for b in base for _ in range(10)]
    found = similar.PieceSets(pd.Series(sets), np.arange(400))
    likely = [pair for x, y in similar.close_rows(found, found, 8) for pair in zip(x.tolist(), y.tolist())]
    each = [set(s.tolist()) for s in sets]
    want = {(x, y) for x, a in enumerate(each) for y, b in enumerate(each) if 5 * len(a & b) >= 4 * len(a | b)}
    assert len(likely) == len(set(likely)) and want <= set(likely)
    assert len(each) < len(want) and len(likely) < 2 * len(want)


def test_pieces_of_long_molecules_are_looked_up_in_blocks(monkeypatch):
    monkeypatch.setattr(similar, "PIECES", 1_000)
    looked_up, of = [], similar.PieceSets.of
    monkeypatch.setattr(similar.PieceSets, "of", lambda self, rows: looked_up.append(self.sizes[rows].sum()) or of(self, rows))
    sets = [np.arange(start, start + 300) for start in range(0, 200, 10)]
    found = similar.PieceSets(pd.Series(sets), np.arange(500))
    x, y = (side.ravel() for side in np.indices((20, 20)))
    assert found.shared(x, found, y).tolist() == (300 - 10 * np.abs(x - y)).tolist()
    assert max(looked_up) <= 1_300 and sum(looked_up) == 400 * 300
    assert found.shared(x[:0], found, y[:0]).tolist() == []
