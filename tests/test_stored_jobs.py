"""Jobs that write their result return the same rows as the plain plans; lines of runs with one fold."""

from __future__ import annotations

import pytest

from assayflow.plans import evaluation


def test_a_single_fold_has_no_line(spark, workdir):
    rows = [(1, 1, 1, s, 7.0, 7.0) for s in ("C", "CC")] + [(2, f, 1, "C" * (f + i), 6.0 + f + i, 7.0) for f in (1, 2) for i in (0, 2)]
    spark.createDataFrame(rows, "run_id long, fold int, epoch int, Smiles string, y_true double, y_pred double").write.parquet(f"{workdir}/validation_predictions.parquet")
    found = {(r.run_id, r.fold): tuple(r)[2:] for r in evaluation.one_feature_fit(spark, workdir).collect()}
    assert found == {(1, 1): (0, None, None), (2, 1): (2, pytest.approx(1.0), pytest.approx(6.0)), (2, 2): (2, pytest.approx(1.0), pytest.approx(6.0))}
