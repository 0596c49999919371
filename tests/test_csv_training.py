"""Train on one CSV file and score another; the structures and potencies are made up."""

from __future__ import annotations

import csv
import random

import pytest

from assayflow.plans import intake
from assayflow.sources.files import is_dir


def write(path, header, rows):
    with open(path, "w", newline="") as out:
        csv.writer(out).writerows([header, *rows])
    return str(path)


def test_candidates_are_scored_in_file_order(spark, tmp_path):
    pick = random.Random(5)
    texts = sorted({"".join(pick.choice("CNO") for _ in range(pick.randint(3, 12))) for _ in range(120)})
    lookup = spark.createDataFrame([(t, t, t[:3]) for t in texts] + [("alias", texts[0], texts[0][:3])], "raw string, canonical string, scaffold string")
    # More nitrogen, more potent: 1 nM for eight, 1000 nM for none.
    export = write(tmp_path / "export.csv", ["Smiles", "ic50_nM", "note"],
                   [(t, 10 ** (3 - 3 * min(t.count("N"), 8) / 8), 'a, "b"\nc') for t in texts] + [("N/A", 5, ""), (texts[0], "n/a", "")])
    asked = [("T1", texts[0]), ('T,"2"\nx', "alias"), ("", "unknown"), ("T1", "NA"), *[(f"M{i}", t) for i, t in enumerate(texts)]]
    candidates = write(tmp_path / "candidates.csv", ["ID", "Smiles"], asked)

    scored = intake.train_and_score(spark, export, candidates, lookup, str(tmp_path / "run"), k=3).orderBy("position").collect()
    assert [r.position for r in scored] == list(range(len(asked)))
    assert [r.ID for r in scored] == [name or None for name, _ in asked]
    value = [r.ASK1_IC50_nM for r in scored]
    assert value[0] == value[1] == value[4] > 0 and value[2] is value[3] is None
    rich, poor = ([v for v, (_, t) in zip(value[4:], asked[4:]) if few(t.count("N"))] for few in (lambda n: n >= 5, lambda n: n <= 1))
    assert max(rich) < min(poor)
    for name in ("vocabulary", "oof_predictions.csv", "fold_metrics.csv", "submission.csv"):
        assert is_dir(spark, str(tmp_path / "run" / name))
    lines = []
    for part in sorted((tmp_path / "run" / "submission.csv").glob("part-*")):
        with open(part, newline="") as text:
            head, *rows = csv.reader(text)
        assert head == ["ID", "ASK1_IC50_nM"]
        lines += rows
    assert [(name, bool(nm)) for name, nm in lines] == [(name, v is not None) for (name, _), v in zip(asked, value)]


def test_unfit_files_fail_before_training(spark, tmp_path):
    lookup = spark.createDataFrame([("C", "C", "")], "raw string, canonical string, scaffold string")
    fit = write(tmp_path / "fit.csv", ["Smiles", "pIC50"], [("C", 7)])
    lower = write(tmp_path / "lower.csv", ["smiles", "pIC50"], [("C", 7)])
    bare = write(tmp_path / "bare.csv", ["Smiles", "other"], [("C", 7), ("C", 7)])
    for export, candidates in ((lower, fit), (bare, fit), (fit, lower)):
        with pytest.raises(ValueError):
            intake.train_and_score(spark, export, candidates, lookup, str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()
    assert [tuple(r) for r in intake.csv_candidates(spark, bare).orderBy("position").collect()] == [(0, "0", "C"), (1, "1", "C")]


def test_a_file_without_any_known_structure_has_no_values(spark, tmp_path):
    texts = [("CN" * n + "O" * m, 6 + n / 2) for n in range(1, 7) for m in range(3)]
    lookup = spark.createDataFrame([(t, t, t[:4] + t[-2:]) for t, _ in texts], "raw string, canonical string, scaffold string")
    export = write(tmp_path / "export.csv", ["Smiles", "pIC50"], texts)
    candidates = write(tmp_path / "candidates.csv", ["Smiles"], [("unknown",), ("other",)])
    scored = intake.train_and_score(spark, export, candidates, lookup, str(tmp_path / "run"), k=2).orderBy("position").collect()
    assert [tuple(r) for r in scored] == [(0, "0", None), (1, "1", None)]


def test_measurements_name_their_file_by_number(spark, tmp_path):
    export = write(tmp_path / "export.csv", ["record_id", "Smiles", "pIC50"], [(1, "C", 7)])
    assert [tuple(r) for r in intake.csv_measurements(spark, export, 3).collect()] == [(3, "1", "C", 7.0)]
