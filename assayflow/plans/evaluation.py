"""Evaluation jobs over what training runs record.

Inputs are the trainer log (``epoch_log``), the staged validation
predictions (one row per run, epoch and validation molecule) and the run
table.  The jobs pick best epochs, score every fold and epoch with the
contest metric set, assemble out-of-fold tables, rank runs, and write and
read the manifests that scoring starts from.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayflow.functions.metrics import metric_columns, metric_partials
from assayflow.functions.tokens import token_count
from assayflow.operators.epochs import best_entries, evaluation_entries, snapped_epoch
from assayflow.operators.structures import scaffold_of
from assayflow.plans.curation import load_lookup
from assayflow.plans.splits import run_molecules
from assayflow.session import scratch_dir
from assayflow.sources.tables import read_table

LOG_COLUMNS = ["run_id", "fold", "step", "epoch", "eval_score", "logged_at"]


def read_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "epoch_log", LOG_COLUMNS + ["loss", "learning_rate", "eval_loss"])


def best_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and fold: the best evaluated epoch, its step and score."""
    best = best_entries(evaluation_entries(read_log(spark, tables_dir)))
    return best.select("run_id", "fold", "best_epoch", "best_step", "best_score")


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and epoch: the logged validation score averaged over folds."""
    entries = evaluation_entries(read_log(spark, tables_dir))
    score = F.col("eval_score")
    return (entries.withColumn("epoch", F.round("epoch").cast("int"))
            .groupBy("run_id", "epoch")
            .agg(F.count(F.when(~F.isnan(score), F.lit(1))).alias("n_scored"),
                 F.avg(F.when(~F.isnan(score), score)).alias("mean_score"),
                 F.count(F.when(F.isnan(score), F.lit(1))).alias("n_nan")))


def run_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs ranked by the mean of their folds' best scores (1 = best)."""
    runs = read_table(spark, tables_dir, "training_runs", ["run_id", "model_name", "n_folds"])
    best = best_entries(evaluation_entries(read_log(spark, tables_dir)))
    per_run = (best.join(runs.select("run_id", "n_folds"), "run_id")
               .filter((F.col("fold") >= 1) & (F.col("fold") <= F.col("n_folds")))
               .groupBy("run_id")
               .agg(F.avg("best_score").alias("mean_best_score"), F.min("best_score").alias("min_best_score"),
                    F.count("best_score").alias("_n_ok")))
    board = runs.join(per_run, "run_id", "left")
    board = board.withColumn("n_failed_folds",
                             (F.col("n_folds") - F.coalesce(F.col("_n_ok"), F.lit(0))).cast("int"))
    by_score = Window.orderBy(F.desc_nulls_last("mean_best_score"))  # over one row per run
    return (board.withColumn("rank", F.when(F.col("mean_best_score").isNotNull(), F.rank().over(by_score)))
            .select("run_id", "model_name", "n_folds", "mean_best_score", "min_best_score",
                    "n_failed_folds", "rank"))


def fold_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each fold's best score lies from its run's mean; folds without a score keep their row."""
    runs = read_table(spark, tables_dir, "training_runs", ["run_id", "n_folds"])
    folds = runs.filter("n_folds > 0").select("run_id", F.explode(F.sequence(F.lit(1), F.col("n_folds"))).alias("fold"))
    best = best_entries(evaluation_entries(read_log(spark, tables_dir))).select("run_id", "fold", "best_score")
    mean = F.avg("best_score").over(Window.partitionBy("run_id"))
    return (folds.join(best, ["run_id", "fold"], "left").withColumn("run_mean_score", mean)
            .withColumn("drift", F.col("best_score") - F.col("run_mean_score")))


# ---------------------------------------------------------------- manifests

MANIFEST_SCHEMA = T.StructType([
    T.StructField("created_at", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("max_len", T.IntegerType()),
    T.StructField("n_folds", T.IntegerType()),
    T.StructField("folds", T.ArrayType(T.StructType([
        T.StructField("fold", T.IntegerType()),
        T.StructField("best_epoch", T.DoubleType()),
        T.StructField("best_score", T.DoubleType()),
        T.StructField("checkpoint", T.StringType()),
    ]))),
    T.StructField("submission_name", T.StringType()),
    T.StructField("run_id", T.LongType()),
])


def manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One manifest row per run with log entries: header plus one struct per fold."""
    runs = read_table(spark, tables_dir, "training_runs",
                      ["run_id", "created_at", "model_name", "max_len", "n_folds", "output_root"])
    log = read_log(spark, tables_dir)
    best = best_entries(evaluation_entries(log))
    with_root = best.join(runs.select("run_id", "output_root"), "run_id")
    checkpoint = F.concat(F.col("output_root"), F.lit("/fold"), F.col("fold").cast("string"),
                          F.lit("/checkpoint-"), F.col("best_step").cast("string"))
    entry = F.struct(F.col("fold").cast("int").alias("fold"),
                     snapped_epoch("best_epoch").alias("best_epoch"),
                     F.col("best_score").alias("best_score"),
                     checkpoint.alias("checkpoint"))
    # At most n_folds (<= 10) structs per run, sorted by fold (the first field).
    folds = with_root.groupBy("run_id").agg(F.sort_array(F.collect_list(entry)).alias("folds"))
    # A run that has only training entries so far keeps its row, without folds.
    none = F.array().cast(folds.schema["folds"].dataType)
    return (runs.join(log.select("run_id").distinct(), "run_id", "left_semi").join(folds, "run_id", "left")
            .select("run_id", "created_at", "model_name", "max_len", "n_folds", F.coalesce("folds", none).alias("folds")))


def write_manifests(manifest_rows: DataFrame, root: str, output_roots: DataFrame | None = None) -> list[str]:
    """Write each run's ``manifest.json`` under ``root + output_root``; return the paths.

    Manifests are small (one header and at most ten folds per run), so the
    driver streams the rows with ``toLocalIterator`` and writes each file
    through the Hadoop file system API, which works for any store Spark can
    write to.  An existing manifest is never replaced: the write fails.
    """
    spark = manifest_rows.sparkSession
    rows = manifest_rows
    if "output_root" not in rows.columns:
        if output_roots is None:
            raise ValueError("need output_root per run")
        rows = rows.join(output_roots.select("run_id", "output_root"), "run_id")
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    written = []
    for row in rows.toLocalIterator():
        doc = {
            "run_id": row["run_id"], "created_at": row["created_at"], "model_name": row["model_name"],
            "max_len": row["max_len"], "n_folds": row["n_folds"],
            "folds": [{"fold": f["fold"],
                       "best_epoch": int(f["best_epoch"]) if f["best_epoch"] is not None
                       and float(f["best_epoch"]).is_integer() else f["best_epoch"],
                       "best_score": f["best_score"], "checkpoint": f["checkpoint"]} for f in row["folds"]],
        }
        if "submission_name" in row.asDict() and row["submission_name"] is not None:
            doc["submission_name"] = row["submission_name"]
        path = root.rstrip("/") + "/" + row["output_root"].strip("/") + "/manifest.json"
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        out = fs.create(hpath, False)
        try:
            out.write(bytearray(json.dumps(doc, indent=2).encode("utf-8")))
        finally:
            out.close()
        written.append(path)
    return written


def read_manifests(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Flatten manifests into one row per run and fold entry.

    ``max_len`` defaults to 256 when absent.  The plan fails when a manifest
    has no folds or a fold entry has an empty checkpoint.
    """
    raw = spark.read.schema(MANIFEST_SCHEMA).option("multiLine", True).json(paths)
    guarded_folds = F.when(F.coalesce(F.size("folds"), F.lit(0)) <= 0,
                           F.raise_error(F.lit("manifest has no folds"))).otherwise(F.col("folds"))
    flat = (raw.select("run_id", "model_name", F.coalesce("max_len", F.lit(256)).alias("max_len"),
                       F.explode(guarded_folds.cast(MANIFEST_SCHEMA["folds"].dataType)).alias("f"))
            .select("run_id", "model_name", "max_len", "f.fold", "f.best_epoch", "f.best_score", "f.checkpoint"))
    checkpoint = F.when(F.coalesce(F.length("checkpoint"), F.lit(0)) == 0,
                        F.raise_error(F.lit("manifest fold entry has no checkpoint"))).otherwise(F.col("checkpoint"))
    return flat.withColumn("checkpoint", checkpoint.cast("string"))


def manifest_round_trip(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write every run's manifest, then read them back as one row per run and fold."""
    runs = read_table(spark, tables_dir, "training_runs", ["run_id", "output_root"])
    target = root or scratch_dir(spark, f"manifests-{uuid.uuid4().hex[:12]}")
    paths = write_manifests(manifests(spark, tables_dir).filter(F.size("folds") > 0), target, runs)
    if not paths:
        raise ValueError("no run has evaluation entries, so there is no manifest to read")
    return read_manifests(spark, paths)


# ---------------------------------------------------------------- metrics

def _with_metrics(grouped_partials: DataFrame, keys: list[str], prefix: str = "",
                  keep_pairs: bool = True) -> DataFrame:
    cols = [*keys] + (["n_pairs"] if keep_pairs else []) + metric_columns(prefix)
    return grouped_partials.select(*cols)


def epoch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of every run, fold and epoch over its validation molecules."""
    vp = read_table(spark, tables_dir, "validation_predictions",
                    ["run_id", "fold", "epoch", "y_true", "y_pred"])
    keys = ["run_id", "fold", "epoch"]
    return _with_metrics(vp.groupBy(*keys).agg(*metric_partials("y_true", "y_pred")), keys)


def best_epoch_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation rows annotated with their fold's best epoch (rounded); NULL when the fold has none."""
    vp = read_table(spark, tables_dir, "validation_predictions",
                    ["run_id", "fold", "epoch", "Smiles", "y_true", "y_pred"])
    best = (best_entries(evaluation_entries(read_log(spark, tables_dir)))
            .select("run_id", "fold", F.round("best_epoch").cast("int").alias("best_round")))
    return vp.join(best, ["run_id", "fold"], "left")


def fold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fold's metrics at its best epoch, named with an ``eval_`` prefix."""
    vp = read_table(spark, tables_dir, "validation_predictions", ["run_id", "fold", "epoch", "y_true", "y_pred"])
    best = (best_entries(evaluation_entries(read_log(spark, tables_dir)))
            .select("run_id", "fold", F.round("best_epoch").cast("int").alias("epoch")))
    at_best = vp.join(best, ["run_id", "fold", "epoch"])
    partials = at_best.groupBy("run_id", "fold").agg(*metric_partials("y_true", "y_pred"))
    # Folds whose best epoch has no predictions keep a row with NULL metrics.
    rows = best.select("run_id", "fold").join(partials, ["run_id", "fold"], "left")
    rows = rows.withColumn("n_pairs", F.coalesce("n_pairs", F.lit(0)))
    return _with_metrics(rows, ["run_id", "fold"], prefix="eval_", keep_pairs=False)


def out_of_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every molecule of a run with its own fold's prediction at that fold's best epoch."""
    rows = best_epoch_predictions(spark, tables_dir)
    at_best = F.when(F.col("epoch") == F.col("best_round"), F.col("y_pred"))
    per_mol = (rows.groupBy("run_id", "Smiles")
               .agg(F.any_value("y_true").alias("pIC50_true"), F.max(at_best).alias("_p")))
    oof = F.when(~F.isnan("_p"), F.col("_p"))
    return per_mol.select("run_id", "Smiles", "pIC50_true", oof.alias("pIC50_oof"))


def write_oof(oof: DataFrame, path: str) -> None:
    """One CSV folder per run (``run_id=<id>``), with header, rows in Smiles order.

    A global sort by (run, Smiles) spreads each run over range partitions, so
    no run has to fit in one task; part files are in Smiles order by name.
    """
    (oof.orderBy("run_id", "Smiles").write.mode("errorifexists").partitionBy("run_id")
     .option("header", True).csv(path))


def oof_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics over each run's pooled out-of-fold predictions."""
    oof = out_of_fold(spark, tables_dir)
    return _with_metrics(oof.groupBy("run_id").agg(*metric_partials("pIC50_true", "pIC50_oof")), ["run_id"])


def mean_baseline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of predicting each fold with the mean label of the run's other folds."""
    mols = run_molecules(spark, tables_dir)
    per_fold = mols.groupBy("run_id", "fold").agg(F.sum("y_true").alias("_s"), F.count(F.lit(1)).alias("_n"))
    per_run = per_fold.groupBy("run_id").agg(F.sum("_s").alias("_rs"), F.sum("_n").alias("_rn"))
    baseline = (per_fold.join(per_run, "run_id")
                .select("run_id", "fold",
                        F.try_divide(F.col("_rs") - F.col("_s"), F.col("_rn") - F.col("_n")).alias("p")))
    scored = mols.join(baseline, ["run_id", "fold"])
    partials = scored.groupBy("run_id", "fold").agg(*metric_partials("y_true", "p"))
    return _with_metrics(partials, ["run_id", "fold"], keep_pairs=False)


def one_feature_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line from token count to label on each fold's training molecules.

    A fold's training sums are the run's sums less its own, so each molecule
    is read once, whatever the number of folds.  A run's only fold has no
    training molecules (``n_train`` 0) and no line.
    """
    x, y = F.col("x"), F.col("y_true")
    sums = {"n": F.lit(1), "sx": x, "sy": y, "sxx": x * x, "sxy": x * y}
    own = (run_molecules(spark, tables_dir).withColumn("x", token_count("Smiles").cast("double"))
           .groupBy("run_id", "fold").agg(*[F.sum(e).alias(name) for name, e in sums.items()]))
    run = Window.partitionBy("run_id")  # over one row per fold
    rest = own.select("run_id", "fold", *[(F.sum(name).over(run) - F.col(name)).alias(name) for name in sums])
    slope = F.try_divide(F.expr("n * sxy - sx * sy"), F.expr("n * sxx - sx * sx"))
    return (rest.withColumn("slope", slope)
            .select("run_id", "fold", F.col("n").alias("n_train"), "slope", F.expr("try_divide(sy - slope * sx, n)").alias("intercept")))


def family_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-fold error of each run per chemical family, to find the chemistry on which its models fail."""
    oof = out_of_fold(spark, tables_dir).filter(F.col("pIC50_oof").isNotNull())
    error = F.col("pIC50_oof") - F.col("pIC50_true")
    families = (scaffold_of(oof, load_lookup(spark, tables_dir)).groupBy("run_id", "scaffold")
                .agg(F.count(F.lit(1)).alias("n_molecules"), F.avg(error).alias("mean_error"),
                     F.sum(error * error).alias("_squares")))
    total = F.sum("_squares").over(Window.partitionBy("run_id"))  # over one row per family
    return families.select("run_id", "scaffold", "n_molecules", "mean_error",
                           F.sqrt(F.col("_squares") / F.col("n_molecules")).alias("rmse"),
                           F.coalesce(F.try_divide(F.col("_squares"), total), F.lit(0.0)).alias("error_share"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _sql_partials(y: str, p: str) -> str:
    ok = f"({y} IS NOT NULL AND {p} IS NOT NULL AND NOT isnan({y}) AND NOT isnan({p}))"
    yv, pv = f"CASE WHEN {ok} THEN {y} END", f"CASE WHEN {ok} THEN {p} END"
    by, bp = f"pow(10.0, 9 - ({yv}))", f"pow(10.0, 9 - ({pv}))"
    return (f"count(*) FILTER (WHERE {ok}) AS n_pairs, avg(({pv} - {yv}) * ({pv} - {yv})) AS _mse, "
            f"avg(abs({pv} - {yv})) AS _mae, var_pop({yv}) AS _var_y, "
            f"avg(({by} - {bp}) * ({by} - {bp})) AS _mse_ic50, max({by}) AS _max_y, min({by}) AS _min_y, "
            f"covar_pop({yv}, {pv}) AS _cov, stddev_pop({yv}) AS _sd_y, stddev_pop({pv}) AS _sd_p")


def _sql_metrics(prefix: str = "") -> str:
    a = "sqrt(_mse_ic50) / CASE WHEN _max_y - _min_y <= 1e-12 THEN 1.0 ELSE _max_y - _min_y END"
    b = "pow(coalesce(CASE WHEN _sd_y * _sd_p = 0 THEN NULL ELSE _cov / (_sd_y * _sd_p) END, 0), 2)"
    parts = {"score": f"0.4 * (1 - least({a}, 1.0)) + 0.6 * {b}", "A_nrmse": a, "B_r2": b,
             "rmse_ic50": "sqrt(_mse_ic50)", "rmse": "sqrt(_mse)", "mae": "_mae",
             "r2": "CASE WHEN _var_y = 0 THEN 0.0 ELSE 1 - _mse / _var_y END"}
    return ", ".join(f"CASE WHEN n_pairs > 0 THEN CAST({parts[m]} AS DOUBLE) END AS {prefix}{m}"
                     for m in ("score", "A_nrmse", "B_r2", "rmse_ic50", "rmse", "mae", "r2"))


_BEST_SQL = ("SELECT run_id, fold, "
             "coalesce(arg_min(struct_pack(epoch := epoch, step := step, score := eval_score), "
             "struct_pack(a := -eval_score, b := logged_at, c := step)) "
             "FILTER (WHERE NOT isnan(eval_score) AND eval_score > '-inf'::DOUBLE), "
             "arg_max(struct_pack(epoch := epoch, step := step, score := NULL::DOUBLE), "
             "struct_pack(b := logged_at, c := step))) AS b "
             "FROM (SELECT DISTINCT * FROM epoch_log WHERE eval_score IS NOT NULL) GROUP BY run_id, fold")

BEST_EPOCHS_SQL = (f"SELECT run_id, fold, b.epoch AS best_epoch, b.step AS best_step, b.score AS best_score "
                   f"FROM ({_BEST_SQL})")

LEARNING_CURVE_SQL = ("SELECT run_id, CAST(round(epoch) AS INT) AS epoch, "
                      "count(*) FILTER (WHERE NOT isnan(eval_score)) AS n_scored, "
                      "avg(eval_score) FILTER (WHERE NOT isnan(eval_score)) AS mean_score, "
                      "count(*) FILTER (WHERE isnan(eval_score)) AS n_nan "
                      "FROM (SELECT DISTINCT * FROM epoch_log WHERE eval_score IS NOT NULL) GROUP BY 1, 2")

RUN_LEADERBOARD_SQL = (f"WITH best AS ({BEST_EPOCHS_SQL}), per AS (SELECT r.run_id, avg(b.best_score) AS m, "
                       "min(b.best_score) AS mn, count(b.best_score) AS ok FROM training_runs r "
                       "LEFT JOIN best b ON b.run_id = r.run_id AND b.fold BETWEEN 1 AND r.n_folds GROUP BY r.run_id) "
                       "SELECT r.run_id, r.model_name, r.n_folds, p.m AS mean_best_score, p.mn AS min_best_score, "
                       "CAST(r.n_folds - p.ok AS INT) AS n_failed_folds, "
                       "CASE WHEN p.m IS NULL THEN NULL ELSE CAST(1 + (SELECT count(*) FROM per q WHERE q.m > p.m) AS INT) END AS rank "
                       "FROM training_runs r JOIN per p ON p.run_id = r.run_id")

MANIFEST_FOLDS_SQL = (f"WITH best AS ({BEST_EPOCHS_SQL}) SELECT b.run_id, r.model_name, r.max_len, b.fold, "
                      "CASE WHEN b.best_epoch - floor(b.best_epoch) < 1e-9 THEN floor(b.best_epoch) "
                      "ELSE b.best_epoch END AS best_epoch, b.best_score, "
                      "r.output_root || '/fold' || CAST(b.fold AS VARCHAR) || '/checkpoint-' || CAST(b.best_step AS VARCHAR) "
                      "AS checkpoint FROM best b JOIN training_runs r ON r.run_id = b.run_id")

EPOCH_METRICS_SQL = (f"SELECT run_id, fold, epoch, n_pairs, {_sql_metrics()} FROM (SELECT run_id, fold, epoch, "
                     f"{_sql_partials('y_true', 'y_pred')} FROM validation_predictions GROUP BY 1, 2, 3)")

FOLD_METRICS_SQL = (f"WITH best AS (SELECT run_id, fold, CAST(round(best_epoch) AS INT) AS e FROM ({BEST_EPOCHS_SQL})), "
                    f"p AS (SELECT b.run_id, b.fold, {_sql_partials('v.y_true', 'v.y_pred')} FROM best b "
                    "LEFT JOIN validation_predictions v ON v.run_id = b.run_id AND v.fold = b.fold AND v.epoch = b.e "
                    f"GROUP BY 1, 2) SELECT run_id, fold, {_sql_metrics('eval_')} FROM p")

OUT_OF_FOLD_SQL = (f"WITH best AS (SELECT run_id, fold, CAST(round(best_epoch) AS INT) AS e FROM ({BEST_EPOCHS_SQL})), "
                   "m AS (SELECT v.run_id, v.Smiles, any_value(v.y_true) AS t, "
                   "max(CASE WHEN v.epoch = b.e THEN v.y_pred END) AS p FROM validation_predictions v "
                   "LEFT JOIN best b ON b.run_id = v.run_id AND b.fold = v.fold GROUP BY 1, 2) "
                   "SELECT run_id, Smiles, t AS pIC50_true, CASE WHEN isnan(p) THEN NULL ELSE p END AS pIC50_oof FROM m")

OOF_METRICS_SQL = (f"SELECT run_id, n_pairs, {_sql_metrics()} FROM (SELECT run_id, "
                   f"{_sql_partials('pIC50_true', 'pIC50_oof')} FROM ({OUT_OF_FOLD_SQL}) GROUP BY run_id)")

MEAN_BASELINE_SQL = ("WITH m AS (SELECT DISTINCT run_id, Smiles, fold, y_true FROM validation_predictions), "
                     "f AS (SELECT run_id, fold, sum(y_true) AS s, count(*) AS n FROM m GROUP BY 1, 2), "
                     "r AS (SELECT run_id, sum(s) AS rs, sum(n) AS rn FROM f GROUP BY 1), "
                     "b AS (SELECT f.run_id, f.fold, CASE WHEN r.rn - f.n = 0 THEN NULL ELSE (r.rs - f.s) / (r.rn - f.n) END AS p "
                     "FROM f JOIN r USING (run_id)) "
                     f"SELECT run_id, fold, {_sql_metrics()} FROM (SELECT m.run_id, m.fold, "
                     f"{_sql_partials('m.y_true', 'b.p')} FROM m JOIN b ON b.run_id = m.run_id AND b.fold = m.fold GROUP BY 1, 2)")

FAMILY_ERRORS_SQL = (f"WITH lk AS (SELECT raw, min(scaffold) AS scaffold FROM structure_lookup GROUP BY raw), "
                     f"e AS (SELECT o.run_id, coalesce(l.scaffold, 'NONE') AS scaffold, pIC50_oof - pIC50_true AS e "
                     f"FROM ({OUT_OF_FOLD_SQL}) o LEFT JOIN lk l ON l.raw = o.Smiles WHERE pIC50_oof IS NOT NULL) "
                     "SELECT run_id, scaffold, count(*) AS n_molecules, avg(e) AS mean_error, sqrt(avg(e * e)) AS rmse, "
                     "coalesce(sum(e * e) / nullif(sum(sum(e * e)) OVER (PARTITION BY run_id), 0), 0) AS error_share "
                     "FROM e GROUP BY run_id, scaffold")
