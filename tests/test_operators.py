"""Table-level rules: curation edge cases, folds, ids, ensembles, lookups and column checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from assayflow.operators.curate import activity, curate
from assayflow.operators.ids import with_positions
from assayflow.operators.structures import clean_lookup
from assayflow.plans import curation, scoring, splits
from assayflow.plans.scoring import ensemble, submission_rows

LOOKUP_SCHEMA = "raw string, canonical string, scaffold string"


def _lookup(spark, rows):
    return clean_lookup(spark.createDataFrame(rows, LOOKUP_SCHEMA))


def test_filter_precedes_median_and_spellings_merge(spark):
    lookup = _lookup(spark, [("OC1CC1", "OC1CC1", "C1CC1"), ("OC2CC2", "OC1CC1", "C1CC1")])
    m = spark.createDataFrame([(1, "OC1CC1", "5"), (2, "OC2CC2", "6"), (3, "OC1CC1", "7"), (3, "OC1CC1", "7")],
                              "record_id long, Smiles string, pIC50 string")
    assert [tuple(r) for r in curate(m, lookup).collect()] == [("OC1CC1", 6.5)]


def test_range_ends_are_kept(spark):
    lookup = _lookup(spark, [("C", "C", "")])
    m = spark.createDataFrame([(i, "C", v) for i, v in enumerate(["5.999", "6", "10", "10.001"])],
                              "record_id long, Smiles string, pIC50 string")
    assert curate(m, lookup).first().pIC50 == 8.0


def test_unresolved_padded_and_invisible_spellings_do_not_match(spark):
    lookup = _lookup(spark, [("CCO", "CCO", "")])
    # Made-up spellings: a padded copy and one with a zero-width space.
    m = spark.createDataFrame([(1, " CCO", "7"), (2, "CC​O", "7"), (3, "cco", "7")],
                              "record_id long, Smiles string, pIC50 string")
    assert curate(m, lookup).count() == 0


def test_column_checks_are_case_sensitive(spark):
    with pytest.raises(ValueError):
        activity(spark.createDataFrame([("C", "7")], "smiles string, pIC50 string"))
    with pytest.raises(ValueError):
        activity(spark.createDataFrame([("C", "7")], "Smiles string, potency string"))


def test_value_column_decides_never_the_row(spark):
    df = spark.createDataFrame([("C", None, "10")], "Smiles string, pIC50 string, ic50_nM string")
    assert activity(df).first().value is None
    nm = spark.createDataFrame([("C", "10")], "Smiles string, ic50_nM string")
    assert activity(nm).first().value == 8.0


def test_conflicting_lookup_fails_the_plan(spark):
    bad = _lookup(spark, [("C", "C", ""), ("C", "CC", "")])
    with pytest.raises(Exception, match="several molecules"):
        bad.collect()


def test_lookup_copies_do_not_multiply_rows(spark, sf001):
    std = curation.standardize_candidates(spark, sf001)
    assert std.count() == std.select("row_id").distinct().count() == \
        spark.read.parquet(f"{sf001}/candidates.parquet").count()


def _families(spark, sizes):
    rows = [(f"s{g}", i % 3) for g, n in enumerate(sizes) for i in range(n)]
    return spark.createDataFrame(rows, "scaffold string, bin int")


def test_split_table_balance_at_scale(spark, sf001):
    split = splits.split_table(spark, sf001).toPandas()
    sizes = split.groupby("fold").size()
    assert split.groupby("scaffold").fold.nunique().max() == 1
    assert len(sizes) == 5 and sizes.max() <= 1.2 * sizes.min()


def test_positions_are_gap_free_in_order(spark):
    df = spark.createDataFrame([(v,) for v in [50, 3, 17, 8, 99, 42, 1]], "row_id long").repartition(3)
    got = {r.row_id: r.position for r in with_positions(df, "row_id", partitions=4).collect()}
    assert got == {1: 0, 3: 1, 8: 2, 17: 3, 42: 4, 50: 5, 99: 6}


def test_ensure_id_keeps_an_existing_id(spark):
    df = spark.createDataFrame([(1, "A")], "row_id long, ID string")
    assert scoring.ensure_id(df, "row_id").first().ID == "A"


def test_ensemble_is_geometric_in_nm(spark):
    preds = spark.createDataFrame([(1, 1, 0, 6.0), (1, 2, 0, 8.0), (1, 1, 1, 7.0), (1, 2, 1, None)],
                                  "run_id long, fold int, row_id long, pred double")
    runs = spark.createDataFrame([(1, 2)], "run_id long, n_folds int")
    cands = spark.createDataFrame([(0, "X"), (1, "X"), (2, None)], "row_id long, ID string")
    subs = {r.row_id: r for r in submission_rows(cands, ensemble(preds, runs), runs).collect()}
    assert round(subs[0].ASK1_IC50_nM, 6) == 100.0
    assert subs[1].ASK1_IC50_nM is None and subs[2].ASK1_IC50_nM is None and len(subs) == 3


def test_merge_is_idempotent(spark, sf001):
    changes = curation.curated_upsert(spark, sf001)
    cutoff = curation.DEFAULT_UPSERT_CUTOFF
    m = spark.read.parquet(f"{sf001}/potency_log.parquet").filter(F.col("loaded_at") < F.lit(cutoff))
    before = curate(m.select("record_id", "Smiles", "pIC50"), curation.load_lookup(spark, sf001))
    once = curation.merge_labels(before, changes)
    twice = curation.merge_labels(once, changes)
    after = curation.curated_labels(spark, sf001)
    as_set = lambda df: {(r.Smiles, round(r.pIC50, 9)) for r in df.collect()}
    assert as_set(once) == as_set(after) == as_set(twice)


def test_error_width_is_the_order_statistic_with_ties(spark):
    # Run 1: 19 errors, so k = 18; run 2: 9 errors, k = 9; run 3: 8 errors, k = 9 exceeds them.
    errors = [(1, 0.5)] * 17 + [(1, 0.50001), (1, float("inf"))] + [(2, i / 1000) for i in range(9)] + [(3, 1.0)] * 8
    got = scoring.error_widths(spark.createDataFrame(errors, "run_id long, error double")).collect()
    assert sorted(map(tuple, got)) == [(1, 0.50001), (2, 0.008)]
