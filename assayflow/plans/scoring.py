"""Scoring jobs: ensemble means, submissions and their checks.

``fold_predictions`` holds one pIC50 prediction per scored run, fold model
and candidate row (NULL where the candidate's structure did not resolve).
A run's ensemble value for a row is the plain mean over its folds 1..n_folds,
defined only when every fold predicted; averaging happens in pIC50, so the
nanomolar value is the geometric mean.  Rows are matched by ``row_id``, never
by ``ID``, which may repeat or be NULL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayflow.functions.metrics import metric_columns, metric_partials
from assayflow.functions.numeric import pic50_to_ic50
from assayflow.operators.ids import with_positions
from assayflow.operators.structures import scaffold_of
from assayflow.plans.curation import (CURATED_ALL_SOURCES_SQL, STANDARDIZED_CANDIDATES_SQL, curated_all_sources, load_lookup,
                                      standardize_candidates)
from assayflow.plans.evaluation import OUT_OF_FOLD_SQL, _sql_metrics, _sql_partials, out_of_fold
from assayflow.session import checkpointed
from assayflow.sources.files import exists, move
from assayflow.sources.tables import CSV_FORM, read_table


def ensemble_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scored run and row: folds that predicted and the ensemble pIC50."""
    fp = read_table(spark, tables_dir, "fold_predictions", ["run_id", "fold", "row_id", "pred"])
    runs = read_table(spark, tables_dir, "training_runs", ["run_id", "n_folds"])
    return ensemble(fp, runs)


def ensemble(fold_preds: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_id, row_id, n_preds, pIC50_mean`` from long-form fold predictions.

    One partial-then-final aggregate on (run, row); the run table (one row per
    run) is broadcast when small.
    """
    j = fold_preds.join(runs.select("run_id", "n_folds"), "run_id", "left")
    in_range = (F.col("fold") >= 1) & (F.col("fold") <= F.col("n_folds"))
    agg = (j.groupBy("run_id", "row_id")
           .agg(F.count("pred").alias("n_preds"),
                F.count(F.when(in_range, F.col("pred"))).alias("_n_ok"),
                F.avg(F.when(in_range, F.col("pred"))).alias("_mean"),
                F.max("n_folds").alias("_k")))
    mean = F.when(F.col("_n_ok") == F.col("_k"), F.col("_mean"))
    return agg.select("run_id", "row_id", "n_preds", mean.alias("pIC50_mean"))


def once_per_run(cands: DataFrame, runs: DataFrame) -> DataFrame:
    """Every candidate row once for each ``run_id`` of ``runs``.

    The run ids (one value per run) enter the plan as a one-value subquery.
    """
    return cands.withColumn("run_id", F.explode(runs.agg(F.collect_set("run_id")).scalar()))


def submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored run's submission: each candidate row's ID with its ensemble value in nM."""
    fp = read_table(spark, tables_dir, "fold_predictions", ["run_id", "fold", "row_id", "pred"])
    runs = read_table(spark, tables_dir, "training_runs", ["run_id", "n_folds"])
    cands = read_table(spark, tables_dir, "candidates", ["row_id", "ID"])
    return submission_rows(cands, ensemble(fp, runs), fp)


def submission_rows(cands: DataFrame, means: DataFrame, scored: DataFrame) -> DataFrame:
    """``run_id, row_id, ID, ASK1_IC50_nM``: every candidate row once per ``run_id`` of ``scored``.

    Candidate rows are left-joined to the means on (run, row), so the row
    count per run always equals the candidate count.
    """
    joined = once_per_run(cands, scored).join(means.select("run_id", "row_id", "pIC50_mean"), ["run_id", "row_id"], "left")
    return joined.select("run_id", "row_id", "ID", pic50_to_ic50("pIC50_mean").alias("ASK1_IC50_nM"))


def candidate_intervals(spark: SparkSession, tables_dir: str, share: tuple[int, int] = (9, 10)) -> DataFrame:
    """Each submission value with a range meant to hold the true potency in ``share`` of all cases.

    The range reaches as far as that share of the run's out-of-fold errors
    (with the usual correction for a finite sample), the same on the log
    scale for all rows of a run.  Runs with too few errors get no range.
    """
    fp = read_table(spark, tables_dir, "fold_predictions", ["run_id", "fold", "row_id", "pred"])
    runs = read_table(spark, tables_dir, "training_runs", ["run_id", "n_folds"])
    cands = read_table(spark, tables_dir, "candidates", ["row_id", "ID"])
    errors = (out_of_fold(spark, tables_dir).filter(F.col("pIC50_oof").isNotNull())
              .select("run_id", F.abs(F.col("pIC50_true") - F.col("pIC50_oof")).alias("error")))
    width = error_widths(errors, share)
    rows = (once_per_run(cands, fp).join(ensemble(fp, runs), ["run_id", "row_id"], "left")
            .join(width, "run_id", "left"))
    mean, reach = F.col("pIC50_mean"), F.col("width")
    return rows.select("run_id", "row_id", "ID", pic50_to_ic50(mean).alias("ASK1_IC50_nM"),
                       pic50_to_ic50(mean + reach).alias("low_nM"), pic50_to_ic50(mean - reach).alias("high_nM"))


def error_widths(errors: DataFrame, share: tuple[int, int] = (9, 10)) -> DataFrame:
    """``run_id, width``: the k-th smallest ``error`` of each run, k the smallest whole number >= share * (n + 1).

    A histogram of fixed steps finds the step that holds the k-th error; only
    that step's distinct errors are then put in order, so no run has to fit in
    one task.  Runs with k > n have no row.
    """
    part, whole = share
    stepped = checkpointed(errors.withColumn("step", F.floor(F.least("error", F.lit(64.0)) * 1024)))
    run = Window.partitionBy("run_id")

    def holding(counts: DataFrame, order: str) -> DataFrame:
        """The rows whose running count first reaches ``k``; ``k`` counts on from the rows before them."""
        below = F.coalesce(F.sum("c").over(run.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        placed = counts.withColumn("below", below)
        return placed.filter("below < k AND k <= below + c").withColumn("k", F.col("k") - F.col("below"))
    k = F.ceil((F.sum("c").over(run) + 1) * part / whole)
    steps = stepped.groupBy("run_id", "step").agg(F.count(F.lit(1)).alias("c")).withColumn("k", k)
    inside = stepped.join(holding(steps, "step").select("run_id", "step", "k"), ["run_id", "step"])
    return (holding(inside.groupBy("run_id", "error", "k").agg(F.count(F.lit(1)).alias("c")), "error")
            .select("run_id", F.col("error").alias("width")))


def diverse_shortlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scored run, the most potent predicted candidate of every chemical family, ranked.

    Families are reduced molecule by molecule first, so a family that holds
    most candidates is combined before it meets in one task.
    """
    fp = read_table(spark, tables_dir, "fold_predictions", ["run_id", "fold", "row_id", "pred"])
    runs = read_table(spark, tables_dir, "training_runs", ["run_id", "n_folds"])
    resolved = standardize_candidates(spark, tables_dir).filter(F.col("Smiles").isNotNull())
    placed = scaffold_of(resolved, load_lookup(spark, tables_dir))
    scored = ensemble(fp, runs).filter(F.col("pIC50_mean").isNotNull()).join(placed, "row_id")
    first = F.max(F.struct("pIC50_mean", (-F.col("row_id")).alias("_before"), "row_id", "ID", "Smiles"))
    best = (scored.groupBy("run_id", "scaffold", "Smiles").agg(first.alias("top"))
            .groupBy("run_id", "scaffold").agg(F.count(F.lit(1)).alias("n_molecules"), F.max("top").alias("top")))
    rank = F.rank().over(Window.partitionBy("run_id").orderBy(F.desc("top.pIC50_mean")))  # over one row per family
    return best.select("run_id", "scaffold", "n_molecules", "top.row_id", "top.ID", "top.Smiles",
                       pic50_to_ic50(F.col("top.pIC50_mean")).alias("ASK1_IC50_nM"), rank.alias("family_rank"))


def write_submissions(subs: DataFrame, runs: DataFrame, root: str) -> DataFrame:
    """Write each run's submission CSV (``ID, ASK1_IC50_nM`` in row order, with header).

    The file lands at ``root + output_root + '/' + name`` where the name is
    the run's ``submission_name``, else ``submission.csv``.  Spark writes a
    folder of that name whose part files, in name order, follow ``row_id``.
    One job writes all runs; then each run's folder gets its name.
    Returns one row per run with its target path.  Existing files are never
    replaced: the write fails instead.
    """
    target = runs.select("run_id", F.concat(F.lit(root.rstrip("/")), F.col("output_root"), F.lit("/"),
                                            F.coalesce("submission_name", F.lit("submission.csv"))).alias("path"))
    paths = [(r["run_id"], r["path"]) for r in
             target.join(subs.select("run_id").distinct(), "run_id").collect()]
    spark = subs.sparkSession
    taken = [path for _, path in paths if exists(spark, path)]
    if taken:
        raise FileExistsError(f"{taken} already exist")
    attempt = f"{root.rstrip('/')}/_attempt-{uuid.uuid4().hex[:12]}"
    (subs.select("run_id", "row_id", "ID", "ASK1_IC50_nM").orderBy("run_id", "row_id").drop("row_id")
     .write.partitionBy("run_id").options(**CSV_FORM).csv(attempt))
    for run_id, path in paths:
        move(spark, f"{attempt}/run_id={run_id}", path)
    return spark.createDataFrame(paths, "run_id bigint, path string")


def submission_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scored run: candidate count, row count, NULL values, NULL ids and repeated ids."""
    cands = read_table(spark, tables_dir, "candidates", ["row_id", "ID"])
    subs = submissions(spark, tables_dir)
    n_candidates = cands.count()
    repeated = (cands.filter(F.col("ID").isNotNull()).groupBy("ID").agg(F.count(F.lit(1)).alias("_c"))
                .filter(F.col("_c") > 1).select("ID", F.lit(True).alias("_repeated")))
    flagged = subs.join(repeated, "ID", "left")
    return (flagged.groupBy("run_id")
            .agg(F.lit(n_candidates).cast("bigint").alias("n_candidates"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("ASK1_IC50_nM").isNull(), 1)).alias("n_null_values"),
                 F.count(F.when(F.col("ID").isNull(), 1)).alias("n_null_ids"),
                 F.count(F.when(F.col("_repeated"), 1)).alias("n_repeated_ids")))


def prediction_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much a run's fold models disagree on each candidate row."""
    fp = read_table(spark, tables_dir, "fold_predictions", ["run_id", "row_id", "pred"])
    return (fp.filter(F.col("pred").isNotNull()).groupBy("run_id", "row_id")
            .agg(F.count(F.lit(1)).alias("n_preds"), F.min("pred").alias("min_pred"),
                 F.max("pred").alias("max_pred"), F.stddev_pop("pred").alias("sd_pred")))


def fold_predictions_nm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fold prediction converted from pIC50 to nM."""
    fp = read_table(spark, tables_dir, "fold_predictions", ["run_id", "fold", "row_id", "pred"])
    return fp.select("run_id", "fold", "row_id", pic50_to_ic50("pred").alias("ic50_nM"))


def generated_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates read without their ID column, numbered 0..n-1 in file (row_id) order."""
    cands = read_table(spark, tables_dir, "candidates", ["row_id", "Smiles"])
    return ensure_id(cands, "row_id").select("row_id", "ID")


def submission_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of each scored run's submitted values where the molecule has a measured label.

    Molecules that the run trained on are scored apart (``trained``), since
    only the others show how well it predicts new ones.
    """
    fp = read_table(spark, tables_dir, "fold_predictions", ["run_id", "fold", "row_id", "pred"])
    means = ensemble(fp, read_table(spark, tables_dir, "training_runs", ["run_id", "n_folds"]))
    labelled = standardize_candidates(spark, tables_dir).join(curated_all_sources(spark, tables_dir), "Smiles").select("row_id", "Smiles", "pIC50")
    seen = read_table(spark, tables_dir, "validation_predictions", ["run_id", "Smiles"]).distinct().withColumn("trained", F.lit(True))
    pairs = means.join(labelled, "row_id").join(seen, ["run_id", "Smiles"], "left").fillna(False, ["trained"])
    partials = pairs.groupBy("run_id", "trained").agg(*metric_partials("pIC50", "pIC50_mean"))
    grid = fp.select("run_id").distinct().withColumn("trained", F.explode(F.array(F.lit(False), F.lit(True))))
    return (grid.join(partials, ["run_id", "trained"], "left").fillna(0, ["n_pairs"]).select("run_id", "trained", "n_pairs", *metric_columns())
            .select("run_id", "trained", "n_pairs", "score", "A_nrmse", "B_r2", "rmse_ic50", "rmse"))


def ensure_id(df: DataFrame, order_col: str) -> DataFrame:
    """Keep ``ID`` when present; otherwise add it as the 0-based position in ``order_col`` order."""
    if "ID" in df.columns:
        return df
    return with_positions(df, order_col, "ID")


# ---------------------------------------------------------------- reference SQL (DuckDB)

ENSEMBLE_MEANS_SQL = ("SELECT f.run_id, f.row_id, count(f.pred) AS n_preds, "
                      "CASE WHEN count(f.pred) FILTER (WHERE f.fold BETWEEN 1 AND r.n_folds) = max(r.n_folds) "
                      "THEN avg(f.pred) FILTER (WHERE f.fold BETWEEN 1 AND r.n_folds) END AS pIC50_mean "
                      "FROM fold_predictions f LEFT JOIN training_runs r ON r.run_id = f.run_id GROUP BY 1, 2")

SUBMISSIONS_SQL = (f"WITH m AS ({ENSEMBLE_MEANS_SQL}), runs AS (SELECT DISTINCT run_id FROM fold_predictions) "
                   "SELECT runs.run_id, c.row_id, c.ID, pow(10.0, 9 - m.pIC50_mean) AS ASK1_IC50_nM "
                   "FROM runs CROSS JOIN candidates c LEFT JOIN m ON m.run_id = runs.run_id AND m.row_id = c.row_id")

SUBMISSION_CHECK_SQL = (f"WITH s AS ({SUBMISSIONS_SQL}), rep AS (SELECT ID FROM candidates WHERE ID IS NOT NULL "
                        "GROUP BY ID HAVING count(*) > 1) "
                        "SELECT run_id, (SELECT count(*) FROM candidates) AS n_candidates, count(*) AS n_rows, "
                        "count(*) FILTER (WHERE ASK1_IC50_nM IS NULL) AS n_null_values, "
                        "count(*) FILTER (WHERE ID IS NULL) AS n_null_ids, "
                        "count(*) FILTER (WHERE ID IN (SELECT ID FROM rep)) AS n_repeated_ids FROM s GROUP BY run_id")

PREDICTION_SPREAD_SQL = ("SELECT run_id, row_id, count(*) AS n_preds, min(pred) AS min_pred, max(pred) AS max_pred, "
                         "stddev_pop(pred) AS sd_pred FROM fold_predictions WHERE pred IS NOT NULL GROUP BY 1, 2")

FOLD_PREDICTIONS_NM_SQL = "SELECT run_id, fold, row_id, pow(10.0, 9 - pred) AS ic50_nM FROM fold_predictions"

GENERATED_IDS_SQL = "SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS ID FROM candidates"

SUBMISSION_ACCURACY_SQL = (f"WITH m AS ({ENSEMBLE_MEANS_SQL}), c AS ({STANDARDIZED_CANDIDATES_SQL}), lb AS ({CURATED_ALL_SOURCES_SQL}), "
                           "seen AS (SELECT DISTINCT run_id, Smiles FROM validation_predictions), "
                           "g AS (SELECT run_id, unnest([true, false]) AS trained FROM (SELECT DISTINCT run_id FROM fold_predictions)), "
                           "p AS (SELECT m.run_id, seen.run_id IS NOT NULL AS trained, lb.pIC50 AS y, m.pIC50_mean AS p FROM m "
                           "JOIN c ON c.row_id = m.row_id JOIN lb ON lb.Smiles = c.Smiles "
                           "LEFT JOIN seen ON seen.run_id = m.run_id AND seen.Smiles = c.Smiles), "
                           f"s AS (SELECT g.run_id, g.trained, {_sql_partials('y', 'p')} FROM g "
                           "LEFT JOIN p ON p.run_id = g.run_id AND p.trained = g.trained GROUP BY ALL) "
                           f"SELECT run_id, trained, n_pairs, score, A_nrmse, B_r2, rmse_ic50, rmse FROM (SELECT *, {_sql_metrics()} FROM s)")

CANDIDATE_INTERVALS_SQL = (f"WITH s AS ({ENSEMBLE_MEANS_SQL}), e AS (SELECT run_id, abs(pIC50_true - pIC50_oof) AS e "
                           f"FROM ({OUT_OF_FOLD_SQL}) WHERE pIC50_oof IS NOT NULL), "
                           "o AS (SELECT run_id, e, row_number() OVER (PARTITION BY run_id ORDER BY e) AS i, "
                           "count(*) OVER (PARTITION BY run_id) AS n FROM e), "
                           "w AS (SELECT run_id, e AS w FROM o WHERE i = (9 * (n + 1) + 9) // 10), "
                           "runs AS (SELECT DISTINCT run_id FROM fold_predictions) "
                           "SELECT runs.run_id, c.row_id, c.ID, pow(10.0, 9 - pIC50_mean) AS ASK1_IC50_nM, "
                           "pow(10.0, 9 - pIC50_mean - w) AS low_nM, pow(10.0, 9 - pIC50_mean + w) AS high_nM "
                           "FROM runs CROSS JOIN candidates c LEFT JOIN s ON s.run_id = runs.run_id AND s.row_id = c.row_id "
                           "LEFT JOIN w ON w.run_id = runs.run_id")

DIVERSE_SHORTLIST_SQL = (f"WITH s AS ({ENSEMBLE_MEANS_SQL}), "
                         "lk AS (SELECT raw, min(canonical) AS canonical, min(scaffold) AS scaffold FROM structure_lookup GROUP BY raw), "
                         "c AS (SELECT c.row_id, c.ID, l.canonical, coalesce(f.scaffold, 'NONE') AS scaffold FROM candidates c "
                         "JOIN lk l ON l.raw = c.Smiles LEFT JOIN lk f ON f.raw = l.canonical), "
                         "r AS (SELECT s.run_id, c.*, s.pIC50_mean AS m, count(DISTINCT c.canonical) OVER w AS n_molecules, "
                         "row_number() OVER (w ORDER BY s.pIC50_mean DESC, c.row_id) AS i FROM s JOIN c USING (row_id) "
                         "WHERE s.pIC50_mean IS NOT NULL WINDOW w AS (PARTITION BY s.run_id, c.scaffold)) "
                         "SELECT run_id, scaffold, n_molecules, row_id, ID, canonical AS Smiles, pow(10.0, 9 - m) AS ASK1_IC50_nM, "
                         "rank() OVER (PARTITION BY run_id ORDER BY m DESC) AS family_rank FROM r WHERE i = 1")
