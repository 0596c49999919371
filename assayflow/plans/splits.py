"""Splitting jobs: label bins, families, fold assignment and fold audits.

The first group works on the curated table of the log-form export; the
audits read the staged validation predictions that training runs leave
behind, where a run's molecules are its distinct ``Smiles``, each with one
fold and one label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayflow.operators.bins import approx_bins, label_bins
from assayflow.operators.folds import (DEFAULT_FOLDS, DEFAULT_SEED, assign_folds, deal_folds, family_table,
                                      fold_roles)
from assayflow.operators.structures import scaffold_of
from assayflow.plans.curation import CURATED_LABELS_SQL, curated_labels, load_lookup, standardize_candidates
from assayflow.session import checkpointed
from assayflow.sources.tables import read_table


def curated_with_scaffold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated molecules with their family: ``Smiles, pIC50, scaffold``."""
    return scaffold_of(curated_labels(spark, tables_dir), load_lookup(spark, tables_dir))


def quantile_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact equal-frequency label bins of the curated molecules.

    The edges need a pass over all labels before any bin is known, so the
    curated table is checkpointed once and read by both passes.
    """
    curated = checkpointed(curated_labels(spark, tables_dir))
    return label_bins(curated, "pIC50").select("Smiles", "pIC50", "bin")


def approx_quantile_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label bins from approximate quantile edges (rank error 1e-4 n)."""
    curated = checkpointed(curated_labels(spark, tables_dir))
    return approx_bins(curated, "pIC50").select("Smiles", "pIC50", "bin")


def attach_scaffold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each curated molecule with its family (empty string if ring-free, NONE if unknown)."""
    return curated_with_scaffold(spark, tables_dir).select("Smiles", "pIC50", "scaffold")


def scaffold_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Molecules and mean label per family, ranked by size (ties share a rank)."""
    fam = checkpointed(curated_with_scaffold(spark, tables_dir).groupBy("scaffold")
                       .agg(F.count(F.lit(1)).alias("n_molecules"), F.avg("pIC50").alias("mean_pIC50")))
    return (fam.join(rank_desc(fam, "n_molecules", "size_rank"), "n_molecules")
            .select("scaffold", "n_molecules", "mean_pIC50", "size_rank"))


def candidate_novelty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates whose family has no curated molecule, where models extrapolate: ``row_id, ID, Smiles, scaffold``."""
    known = curated_with_scaffold(spark, tables_dir).select("scaffold").distinct()
    resolved = standardize_candidates(spark, tables_dir).filter(F.col("Smiles").isNotNull())
    placed = scaffold_of(resolved, load_lookup(spark, tables_dir)).select("row_id", "ID", "Smiles", "scaffold")
    return placed.join(known, "scaffold", "left_anti").select("row_id", "ID", "Smiles", "scaffold")


def rank_desc(df: DataFrame, value: str, name: str) -> DataFrame:
    """``value, name``: 1 + the number of rows of ``df`` with a larger ``value``.

    Ranks come from the histogram of distinct values, so only that small
    table passes through an unpartitioned window, never the rows.
    """
    hist = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    above = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    return hist.select(value, (F.coalesce(F.sum("_c").over(above), F.lit(0)) + 1).cast("int").alias(name))


def binned_molecules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated molecules with family and label bin, checkpointed.

    Fold assignment runs a few small jobs over this table (bin edges, the
    largest families, totals); the checkpoint in the shared checkpoint folder
    lets them read it instead of redoing the curation, and cuts the lineage
    so a lost executor does not replay the scan.
    """
    return _binned(curated_with_scaffold(spark, tables_dir))


def _binned(curated: DataFrame) -> DataFrame:
    return label_bins(checkpointed(curated), "pIC50")


def split_labels(labels: DataFrame, lookup: DataFrame, k: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Any curated table (``Smiles, pIC50``) with ``bin``, ``scaffold`` and ``fold``."""
    return assign_folds(_binned(scaffold_of(labels, lookup)), k, seed).select("Smiles", "pIC50", "bin", "scaffold", "fold")


def split_table(spark: SparkSession, tables_dir: str, k: int = DEFAULT_FOLDS,
                seed: int = DEFAULT_SEED) -> DataFrame:
    """The split job: curated molecules with ``bin``, ``scaffold`` and ``fold``."""
    return split_labels(curated_labels(spark, tables_dir), load_lookup(spark, tables_dir), k, seed)


def family_folds(spark: SparkSession, tables_dir: str, k: int = DEFAULT_FOLDS,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """One row per family of the curated table: ``scaffold, n_molecules, fold``."""
    binned = binned_molecules(spark, tables_dir)
    return deal_folds(family_table(binned), k, seed).select("scaffold", "n_molecules", "fold")


def write_split(split: DataFrame, path: str) -> None:
    """Store the split table partitioned by fold, so a fold's rows are read alone; fails if ``path`` exists."""
    split.write.mode("errorifexists").partitionBy("fold").parquet(path)


# ---------------------------------------------------------------- audits of recorded runs

def run_molecules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct molecules of each recorded run: ``run_id, Smiles, fold, y_true``."""
    vp = read_table(spark, tables_dir, "validation_predictions", ["run_id", "Smiles", "fold", "y_true"])
    return vp.distinct()


def fold_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and fold: molecules, distinct families and mean label."""
    mols = scaffold_of(run_molecules(spark, tables_dir), load_lookup(spark, tables_dir))
    return (mols.groupBy("run_id", "fold")
            .agg(F.count(F.lit(1)).alias("n_molecules"), F.count_distinct("scaffold").alias("n_families"),
                 F.avg("y_true").alias("mean_y_true")))


def scaffold_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families that a run split across folds: ``run_id, scaffold, n_folds``."""
    mols = scaffold_of(run_molecules(spark, tables_dir).select("run_id", "Smiles", "fold"),
                       load_lookup(spark, tables_dir))
    return (mols.groupBy("run_id", "scaffold").agg(F.count_distinct("fold").alias("n_folds"))
            .filter(F.col("n_folds") > 1))


def fold_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and validation molecule sets of every run and fold."""
    mols = run_molecules(spark, tables_dir)
    folds = mols.groupBy("run_id").agg(F.array_sort(F.collect_set("fold")).alias("folds"))
    return fold_roles(mols, folds).select("run_id", "fold", "Smiles", "y_true", "role")


def fold_bin_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How evenly each run spread every label bin over its folds.

    ``share_sd`` is the population standard deviation over the run's folds of
    the fold's share of the bin; folds without molecules of the bin count as
    share 0, through the moments sum(s) and sum(s^2) over the run's K folds.
    """
    mols = run_molecules(spark, tables_dir)
    binned = label_bins(mols, "y_true", by=["run_id"])
    fold_tot = binned.groupBy("run_id", "fold").agg(F.count(F.lit(1)).alias("_fold_n"))
    run_tot = fold_tot.groupBy("run_id").agg(F.sum("_fold_n").alias("_run_n"),
                                             F.count(F.lit(1)).alias("_k"))
    cell = (binned.groupBy("run_id", "fold", "bin").agg(F.count(F.lit(1)).alias("_cell_n"))
            .join(fold_tot, ["run_id", "fold"])
            .withColumn("_share", F.col("_cell_n") / F.col("_fold_n")))
    per_bin = (cell.groupBy("run_id", "bin")
               .agg(F.sum("_cell_n").alias("n_molecules"), F.sum("_share").alias("_s1"),
                    F.sum(F.col("_share") * F.col("_share")).alias("_s2")))
    out = per_bin.join(run_tot, "run_id")
    mean = F.col("_s1") / F.col("_k")
    var = F.greatest(F.col("_s2") / F.col("_k") - mean * mean, F.lit(0.0))
    return out.select("run_id", "bin", "n_molecules",
                      (F.col("n_molecules") / F.col("_run_n")).alias("overall_share"),
                      F.sqrt(var).alias("share_sd"))


def oof_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: molecules, molecules in several folds, molecules missing an epoch."""
    vp = read_table(spark, tables_dir, "validation_predictions", ["run_id", "Smiles", "fold", "epoch"])
    runs = read_table(spark, tables_dir, "training_runs", ["run_id", "num_epochs"])
    with_e = vp.join(runs, "run_id", "left")
    in_range = (F.col("epoch") >= 1) & (F.col("epoch") <= F.col("num_epochs"))
    per_mol = (with_e.groupBy("run_id", "Smiles")
               .agg(F.count_distinct("fold").alias("_folds"),
                    F.count_distinct(F.when(in_range, F.col("epoch"))).alias("_epochs"),
                    F.max("num_epochs").alias("_need")))
    return (per_mol.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("n_molecules"),
                 F.count(F.when(F.col("_folds") > 1, 1)).alias("n_multi_fold"),
                 F.count(F.when(F.col("_epochs") < F.col("_need"), 1)).alias("n_incomplete")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PROBS = ", ".join(repr(i / q) for q in range(1, 11) for i in range(q + 1))


def _sql_edges(source: str, label: str, by: str = "") -> str:
    """Per group: n and the distinct rounded edges of its own q."""
    group = f"GROUP BY {by}" if by else ""
    sel = f"{by}, " if by else ""
    return (f"SELECT {sel}n, list_distinct(list_transform(list_slice(qs, "
            f"CAST((least(10, n) - 1) * (least(10, n) + 2) / 2 + 1 AS INT), "
            f"CAST((least(10, n) - 1) * (least(10, n) + 2) / 2 + least(10, n) + 1 AS INT)), "
            f"lambda e: round(e, 9))) AS edges FROM (SELECT {sel}count({label}) AS n, "
            f"quantile_cont({label}, [{_PROBS}]) AS qs FROM {source} {group})")


def _sql_bin(label: str) -> str:
    return f"CAST(greatest(len(list_filter(edges, lambda e: e < round({label}, 9))) - 1, 0) AS INT)"


QUANTILE_BINS_SQL = (f"WITH labels AS ({CURATED_LABELS_SQL}), e AS ({_sql_edges('labels', 'pIC50')}) "
                     f"SELECT Smiles, pIC50, {_sql_bin('pIC50')} AS bin FROM labels, e")

_SCAFFOLD_JOIN = ("LEFT JOIN (SELECT raw, min(scaffold) AS scaffold FROM structure_lookup GROUP BY raw) s "
                  "ON s.raw = m.Smiles")

CURATED_SCAFFOLDS_SQL = (f"SELECT m.Smiles, m.pIC50, coalesce(s.scaffold, 'NONE') AS scaffold "
                         f"FROM ({CURATED_LABELS_SQL}) m {_SCAFFOLD_JOIN}")

SCAFFOLD_SIZES_SQL = (f"SELECT scaffold, count(*) AS n_molecules, avg(pIC50) AS mean_pIC50, "
                      f"CAST(rank() OVER (ORDER BY count(*) DESC) AS INT) AS size_rank "
                      f"FROM ({CURATED_SCAFFOLDS_SQL}) GROUP BY scaffold")

_RUN_MOLECULES = "(SELECT DISTINCT run_id, Smiles, fold, y_true FROM validation_predictions)"

FOLD_SIZES_SQL = (f"SELECT m.run_id, m.fold, count(*) AS n_molecules, "
                  f"count(DISTINCT coalesce(s.scaffold, 'NONE')) AS n_families, avg(m.y_true) AS mean_y_true "
                  f"FROM {_RUN_MOLECULES} m {_SCAFFOLD_JOIN} GROUP BY m.run_id, m.fold")

SCAFFOLD_LEAKAGE_SQL = (f"SELECT m.run_id, coalesce(s.scaffold, 'NONE') AS scaffold, count(DISTINCT m.fold) AS n_folds "
                        f"FROM {_RUN_MOLECULES} m {_SCAFFOLD_JOIN} GROUP BY 1, 2 HAVING count(DISTINCT m.fold) > 1")

FOLD_VIEWS_SQL = (f"SELECT m.run_id, f.fold, m.Smiles, m.y_true, "
                  f"CASE WHEN m.fold = f.fold THEN 'validation' ELSE 'train' END AS role "
                  f"FROM {_RUN_MOLECULES} m JOIN (SELECT DISTINCT run_id, fold FROM validation_predictions) f "
                  f"ON f.run_id = m.run_id")

FOLD_BIN_BALANCE_SQL = (f"WITH m AS {_RUN_MOLECULES}, e AS ({_sql_edges('m', 'y_true', 'run_id')}), "
                        f"b AS (SELECT m.*, {_sql_bin('m.y_true')} AS bin FROM m JOIN e USING (run_id)), "
                        "folds AS (SELECT run_id, fold, count(*) AS fn FROM b GROUP BY 1, 2), "
                        "bins AS (SELECT run_id, bin, count(*) AS bn FROM b GROUP BY 1, 2), "
                        "cells AS (SELECT run_id, fold, bin, count(*) AS cn FROM b GROUP BY 1, 2, 3), "
                        "grid AS (SELECT f.run_id, f.fold, bi.bin, coalesce(c.cn, 0) * 1.0 / f.fn AS share "
                        "FROM folds f JOIN bins bi ON f.run_id = bi.run_id "
                        "LEFT JOIN cells c ON c.run_id = f.run_id AND c.fold = f.fold AND c.bin = bi.bin) "
                        "SELECT g.run_id, g.bin, any_value(bi.bn) AS n_molecules, "
                        "any_value(bi.bn) * 1.0 / (SELECT count(*) FROM b WHERE b.run_id = g.run_id) AS overall_share, "
                        "stddev_pop(g.share) AS share_sd FROM grid g JOIN bins bi ON bi.run_id = g.run_id AND bi.bin = g.bin "
                        "GROUP BY g.run_id, g.bin")

OOF_COVERAGE_SQL = ("WITH v AS (SELECT v.*, r.num_epochs FROM validation_predictions v "
                    "LEFT JOIN training_runs r USING (run_id)), "
                    "pm AS (SELECT run_id, Smiles, count(DISTINCT fold) AS nf, "
                    "count(DISTINCT CASE WHEN epoch BETWEEN 1 AND num_epochs THEN epoch END) AS ne, "
                    "max(num_epochs) AS need FROM v GROUP BY 1, 2) "
                    "SELECT run_id, count(*) AS n_molecules, count(*) FILTER (WHERE nf > 1) AS n_multi_fold, "
                    "count(*) FILTER (WHERE ne < need) AS n_incomplete FROM pm GROUP BY run_id")
