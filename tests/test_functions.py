"""Hand-sized cases for the column functions and the per-group operators."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from assayflow.functions.metrics import metric_columns, metric_partials
from assayflow.functions.numeric import ic50_to_pic50, parse_number, pic50_to_ic50
from assayflow.functions.tokens import token_count, tokens
from assayflow.operators.epochs import best_entries, snapped_epoch


def test_parse_number_accepts_plain_numbers(spark):
    df = spark.createDataFrame([(" 7.5 ",), ("1e3",), ("inf",), ("-Infinity",), ("+6",), (".5",), ("7.",), ("+INF",)],
                               "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [7.5, 1000.0, math.inf, -math.inf, 6.0, 0.5, 7.0, math.inf]


@pytest.mark.parametrize("text", [">10", "1,000", "7,5", "7.5d", "7f", "0x1p3", "1_0", "NaN", "", "~7.2",
                                  "7.25 pIC50", "> 8", "n.d.", "N/A", "35 nM", None])
def test_parse_number_rejects_everything_else(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_number("t")).first()[0] is None


def test_ic50_to_pic50_floor_and_nulls(spark):
    df = spark.createDataFrame([(1000.0,), (1.0,), (0.1,), (0.0,), (-5.0,), (None,), (math.inf,)], "x double")
    got = [r[0] for r in df.select(ic50_to_pic50("x")).collect()]
    assert [round(v, 9) if v is not None and math.isfinite(v) else v for v in got] == \
        [6.0, 9.0, 10.0, 19.0, 19.0, None, -math.inf]


def test_pic50_round_trip(spark):
    df = spark.createDataFrame([(6.0,), (7.25,), (None,)], "p double")
    back = df.select(ic50_to_pic50(pic50_to_ic50("p")).alias("b"), "p").collect()
    assert [round(r.b, 9) if r.b is not None else None for r in back] == [6.0, 7.25, None]
    assert round(df.select(pic50_to_ic50("p")).first()[0], 6) == 1000.0


def test_tokens_and_counts(spark):
    df = spark.createDataFrame([("ClCc1cc[nH]c1",), ("CO",), ("C%12Br",), ("",), (None,)], "s string")
    rows = df.select(tokens("s").alias("t"), token_count("s").alias("n")).collect()
    assert rows[0].t == ["Cl", "C", "c", "1", "c", "c", "[nH]", "c", "1"]
    assert rows[2].t == ["C", "%12", "Br"]
    assert [r.n for r in rows[:4]] == [9, 2, 3, 0]


def _metrics(spark, pairs):
    df = spark.createDataFrame(pairs, "y double, p double")
    return df.agg(*metric_partials("y", "p")).select("n_pairs", *metric_columns()).first().asDict()


def test_metrics_worked_example(spark):
    m = _metrics(spark, [(6.0, 6.5), (7.0, 7.0), (8.0, 7.5), (9.0, 9.0)])
    expected = {"rmse": 0.353553, "mae": 0.25, "r2": 0.9, "rmse_ic50": 342.057017, "A_nrmse": 0.342399,
                "B_r2": 0.914286, "score": 0.811612}
    assert {k: round(m[k], 6) for k in expected} == expected


def test_metrics_degenerate_and_empty(spark):
    m = _metrics(spark, [(7.0, 7.0), (7.0, 7.0)])
    assert (m["A_nrmse"], m["B_r2"], m["r2"], round(m["score"], 9)) == (0.0, 0.0, 0.0, 0.4)
    empty = _metrics(spark, [(7.0, float("nan")), (None, 7.0)])
    assert empty["n_pairs"] == 0 and all(empty[k] is None for k in ("score", "rmse", "B_r2"))


def _log(spark, scores):
    rows = [(1, 1, i * 10, float(i), s, i) for i, s in enumerate(scores, start=1)]
    df = spark.createDataFrame(rows, "run_id long, fold int, step long, epoch double, eval_score double, t long")
    return df.withColumn("logged_at", F.timestamp_seconds("t")).drop("t")


def test_best_epoch_is_earliest_maximum(spark):
    best = best_entries(_log(spark, [0.5, 0.7, float("nan"), 0.7])).first()
    assert (best.best_epoch, best.best_step, best.best_score) == (2.0, 20, 0.7)


def test_best_epoch_falls_back_to_last_entry(spark):
    best = best_entries(_log(spark, [float("nan")] * 3)).first()
    assert (best.best_epoch, best.best_score) == (3.0, None)
    minus_inf = best_entries(_log(spark, [float("-inf"), float("-inf")])).first()
    assert (minus_inf.best_epoch, minus_inf.best_score) == (2.0, None)


def test_snapped_epoch(spark):
    df = spark.createDataFrame([(3.000000000000012,), (2.5,), (2.9999999999999996,)], "e double")
    assert [r[0] for r in df.select(snapped_epoch("e")).collect()] == [3.0, 2.5, 2.9999999999999996]
