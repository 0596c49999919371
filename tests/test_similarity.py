"""Similarity search against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest

from assayflow.functions.tokens import TOKEN_PATTERN
from assayflow.operators import similar
from assayflow.plans import curation, similarity


def parts(smiles: str) -> set[tuple]:
    found = re.findall(TOKEN_PATTERN, smiles)
    return {tuple(found[i:i + 3]) for i in range(max(1, len(found) - 2))}


def alike(a: str, b: str) -> float:
    a, b = parts(a), parts(b)
    return len(a & b) / len(a | b)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nearest_molecules_are_close_to_the_best(spark, request, scale):
    folder = request.getfixturevalue("sf001" if scale == "sf0.01" else "odd")
    labels = {r.Smiles: r.pIC50 for r in curation.curated_labels(spark, folder).collect()}
    want = {r.row_id: (r.ID, r.Smiles) for r in curation.standardize_candidates(spark, folder).collect() if r.Smiles and r.Smiles not in labels}
    found = similarity.nearest_known_molecule(spark, folder).collect()
    assert {r.row_id: (r.ID, r.Smiles) for r in found} == want and len(found) == len(want)
    short = []
    for r in found:
        assert r.similarity == pytest.approx(alike(r.Smiles, r.nearest_Smiles)) and r.nearest_pIC50 == labels[r.nearest_Smiles]
        short.append(max(alike(r.Smiles, k) for k in labels) - r.similarity)
    assert np.mean(np.array(short) <= 0.05) >= 0.95


def test_texts_unlike_all_others(spark):
    table = lambda *texts: spark.createDataFrame([(t,) for t in texts], "Smiles string")
    found = {r.Smiles: tuple(r)[1:] for r in similar.most_similar(table("CCO", "CCO", "C", "FFFF", ""), table("CCO", "CCOC", "C", "NN")).collect()}
    assert found == {"CCO": ("CCO", 1.0), "C": ("C", 1.0), "FFFF": ("C", 0.0), "": ("C", 0.0)}
    assert [tuple(r) for r in similar.most_similar(table("CCO"), table("x").limit(0)).collect()] == [("CCO", None, None)]
    assert similar.most_similar(table("x").limit(0), table("CCO")).count() == 0


def test_the_best_match_is_found_in_whichever_part_it_lies(spark, monkeypatch):
    monkeypatch.setattr(similar, "PART_ROWS", 40)
    texts = [a + "CC" * n + b for n in range(1, 4) for a in ("N", "OC", "F", "c1", "Br", "S=") for b in ("O", "N", "[nH]", "Cl", "=O", "#N", "P")]
    known, asked = texts[::2], texts[1::2]
    table = lambda of: spark.createDataFrame([(t,) for t in of], "Smiles string")
    found = {r.Smiles: r.similarity for r in similar.most_similar(table(asked), table(known)).collect()}
    assert found == {t: pytest.approx(max(alike(t, k) for k in known)) for t in asked}
