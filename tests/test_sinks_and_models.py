"""Sinks round-trip, manifests are checked, and models train, reload and score."""

from __future__ import annotations

import json
import os
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from assayflow.functions.tokens import token_count
from assayflow.operators.structures import clean_lookup, resolve
from assayflow.plans import curation, evaluation, intake, scoring, splits
from assayflow.streaming import jobs


def test_csv_candidates_keep_their_rows_and_get_labels(spark, workdir):
    # Made-up files: quoted commas, quotes and line breaks, in two files that follow each other by name.
    def write(name, text):
        os.makedirs(os.path.dirname(f"{workdir}/{name}"), exist_ok=True)
        with open(f"{workdir}/{name}", "w", newline="") as out:
            out.write(text)
        return f"{workdir}/{name}"
    log = write("log.csv", 'record_id,Smiles,pIC50,comment\n1,CO,7,"a, ""b""\nc"\n1,CO,7,"a, ""b""\nc"\n2,OC,8,\n3,NA,9,\n')
    nm = write("nm.csv", "Smiles,ic50_nM\nCO,1\nCO,1\n")
    write("cands/a.csv", 'Smiles,library\nCO,"x\ny"\n CO,z\nNA,z\n')
    write("cands/b.csv", "Smiles,library\n,z\nOC,z\nN,z\n")
    lookup = clean_lookup(spark.createDataFrame([("CO", "CO", ""), ("OC", "CO", ""), ("NA", "NA", ""), ("N", "N", "")],
                                                "raw string, canonical string, scaffold string"))
    got = intake.labelled_candidates(spark, [log, nm], f"{workdir}/cands", lookup).orderBy("ID").collect()
    assert [tuple(r) for r in got] == [(0, "CO", 8.5), (1, None, None), (2, None, None), (3, None, None),
                                       (4, "CO", 8.5), (5, "N", None)]
    own = write("own.csv", "ID,Smiles\nT7,N\nT7,CO\n")
    kept = intake.labelled_candidates(spark, [log], own, lookup).orderBy("Smiles").collect()
    assert [tuple(r) for r in kept] == [("T7", "CO", 7.5), ("T7", "N", None)]
    with pytest.raises(ValueError):
        intake.csv_measurements(spark, write("case.csv", "smiles,pIC50\nC,7\n"))


def test_split_is_stored_by_fold(spark, sf001, workdir):
    path = os.path.join(workdir, "split")
    splits.write_split(splits.split_table(spark, sf001), path)
    assert sorted(d for d in os.listdir(path) if d.startswith("fold=")) == [f"fold={i}" for i in range(1, 6)]
    assert spark.read.parquet(path).filter("fold = 2").count() > 0


def test_oof_files_are_sorted_with_header(spark, sf001, workdir):
    path = os.path.join(workdir, "oof")
    evaluation.write_oof(evaluation.out_of_fold(spark, sf001), path)
    run_dir = os.path.join(path, sorted(d for d in os.listdir(path) if d.startswith("run_id="))[0])
    lines = []
    for name in sorted(f for f in os.listdir(run_dir) if f.startswith("part-")):
        with open(os.path.join(run_dir, name)) as fh:
            rows = fh.read().splitlines()
        assert rows[0] == "Smiles,pIC50_true,pIC50_oof"
        lines += [r.split(",")[0] for r in rows[1:]]
    assert lines == sorted(lines)


def test_manifests_round_trip_and_checks(spark, sf001, workdir):
    runs = spark.read.parquet(f"{sf001}/training_runs.parquet")
    paths = evaluation.write_manifests(evaluation.manifests(spark, sf001), workdir, runs)
    doc = json.load(open(paths[0].replace("file:", "")))
    assert doc["folds"] == sorted(doc["folds"], key=lambda f: f["fold"])
    assert all(isinstance(f["best_epoch"], int) for f in doc["folds"] if float(f["best_epoch"]).is_integer())
    flat = evaluation.read_manifests(spark, paths)
    assert flat.count() == len(doc["folds"])

    empty = os.path.join(workdir, "empty.json")
    with open(empty, "w") as fh:
        json.dump({"model_name": "m", "folds": []}, fh)
    with pytest.raises(Exception, match="no folds"):
        evaluation.read_manifests(spark, empty).collect()
    blank = os.path.join(workdir, "blank.json")
    with open(blank, "w") as fh:
        json.dump({"model_name": "m", "folds": [{"fold": 1, "checkpoint": ""}]}, fh)
    with pytest.raises(Exception, match="no checkpoint"):
        evaluation.read_manifests(spark, blank).collect()
    assert flat.first().max_len in (doc["max_len"],)


def test_one_feature_fit_matches_numpy(spark, sf001):
    fits = {(r.run_id, r.fold): r for r in evaluation.one_feature_fit(spark, sf001).collect()}
    mols = (splits.run_molecules(spark, sf001)
            .withColumn("x", token_count("Smiles").cast("double")).toPandas())
    for (run, fold), r in fits.items():
        train = mols[(mols.run_id == run) & (mols.fold != fold)]
        slope, intercept = np.polyfit(train.x, train.y_true, 1)
        assert r.n_train == len(train)
        assert round(r.slope, 6) == round(slope, 6) and round(r.intercept, 6) == round(intercept, 6)


def test_submission_files_follow_row_order(spark, sf001, workdir):
    subs = scoring.submissions(spark, sf001)
    runs = spark.read.parquet(f"{sf001}/training_runs.parquet")
    written = scoring.write_submissions(subs, runs, workdir).collect()
    path = written[0].path.replace("file:", "")
    assert path.endswith("submission.csv")
    back = spark.read.option("header", True).csv(path)
    assert back.columns == ["ID", "ASK1_IC50_nM"] and back.count() == subs.filter(
        F.col("run_id") == written[0].run_id).count()
    with pytest.raises(FileExistsError):
        scoring.write_submissions(subs, runs, workdir)


def test_jobs_that_read_only_families_check_the_lookup(spark, sf0001, workdir):
    lookup = spark.read.parquet(f"{sf0001}/structure_lookup.parquet")
    twisted = lookup.union(lookup.withColumn("scaffold", F.lit("another")))
    with pytest.raises(Exception, match="several molecules or families"):
        clean_lookup(twisted).select("scaffold").collect()


def test_unevaluated_runs_keep_their_manifest_row(spark, sf0001, workdir):
    for name in ("training_runs", "epoch_log"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        extra = table.limit(1).withColumn("run_id", F.lit(-5).cast("bigint"))
        if name == "epoch_log":
            extra = extra.withColumn("eval_score", F.lit(None).cast("double"))
        table.union(extra).write.parquet(f"{workdir}/{name}.parquet")
    rows = {r.run_id: r.folds for r in evaluation.manifests(spark, workdir).collect()}
    assert rows.pop(-5) == [] and rows and all(rows.values())


def test_late_records_and_copies_reach_the_curated_stream(spark, workdir):
    # Made-up measurements; the second delivery was loaded a day before the first.
    schema = "record_id long, Smiles string, pIC50 string, loaded_at timestamp"
    lookup = spark.createDataFrame([("C", "C", "")], "raw string, canonical string, scaffold string")
    deliveries = [[(1, "C", "7.0", datetime(2024, 1, 2))], [(2, "C", "9.0", datetime(2024, 1, 1))], [(2, "C", "9.0", datetime(2024, 1, 1))]]
    for number, (rows, label) in enumerate(zip(deliveries, (7.0, 8.0, 8.0))):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{workdir}/in")
        stream = spark.readStream.schema(schema).parquet(f"{workdir}/in")
        jobs.curate_stream(stream, lookup, f"{workdir}/out", f"{workdir}/checkpoint").awaitTermination()
        assert [r.pIC50 for r in jobs.read_upsert_log(spark, f"{workdir}/out", ["Smiles"]).collect()] == [label], number


def test_fold_drift_counts_silent_folds_but_not_their_scores(spark, workdir):
    spark.createDataFrame([(1, 3), (2, 2)], "run_id long, n_folds int").write.parquet(f"{workdir}/training_runs.parquet")
    log = [(1, 1, 10, 1.0, 0.4), (1, 1, 20, 2.0, 0.6), (1, 2, 10, 1.0, 0.2), (1, 2, 10, 1.0, 0.2), (1, 3, 10, 1.0, float("nan"))]
    rows = [(run, fold, step, epoch, None, None, None, score, datetime(2024, 1, int(epoch))) for run, fold, step, epoch, score in log]
    spark.createDataFrame(rows, "run_id long, fold int, step long, epoch double, loss double, learning_rate double, eval_loss double, "
                                "eval_score double, logged_at timestamp").write.parquet(f"{workdir}/epoch_log.parquet")
    drift = {(r.run_id, r.fold): r.drift for r in evaluation.fold_drift(spark, workdir).collect()}
    assert drift == {(1, 1): pytest.approx(0.2), (1, 2): pytest.approx(-0.2), (1, 3): None, (2, 1): None, (2, 2): None}


def test_novel_candidates_have_unseen_families(spark, sf001):
    families = {r.scaffold for r in splits.attach_scaffold(spark, sf001).collect()}
    canonical = {r.row_id: r.Smiles for r in curation.standardize_candidates(spark, sf001).collect() if r.Smiles}
    family = {r.raw: r.scaffold for r in spark.read.parquet(f"{sf001}/structure_lookup.parquet").collect()}
    want = {i for i, smiles in canonical.items() if family.get(smiles, "NONE") not in families}
    assert {r.row_id for r in splits.candidate_novelty(spark, sf001).collect()} == want


def test_quarantine_remembers_rejected_records_only(spark, workdir):
    rows = [(i, "C" if i % 4 else None, "7.5") for i in range(40)]  # made-up records, each delivered twice
    spark.createDataFrame(rows * 2, "record_id long, Smiles string, pIC50 string").write.parquet(f"{workdir}/in")
    lookup = spark.createDataFrame([("C", "C", "")], "raw string, canonical string, scaffold string")
    stream = spark.readStream.schema("record_id long, Smiles string, pIC50 string").parquet(f"{workdir}/in")
    query = jobs.quarantine_stream(stream, lookup, f"{workdir}/out", f"{workdir}/checkpoint")
    query.awaitTermination()
    assert sorted(r.record_id for r in spark.read.parquet(f"{workdir}/out").collect()) == list(range(0, 40, 4))
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) == 10
