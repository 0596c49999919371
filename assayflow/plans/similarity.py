"""Reports that compare molecules by their pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.functions.metrics import metric_columns, metric_partials
from assayflow.operators.similar import most_similar, pieces, similar_sets
from assayflow.plans.curation import curated_labels, standardize_candidates
from assayflow.plans.evaluation import out_of_fold
from assayflow.session import checkpointed
from assayflow.sources.tables import read_table

CLIFF = 2.0  # a hundredfold difference in potency


def nearest_known_molecule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every candidate whose molecule has no measured label, the most similar molecule that has one, with its label.

    A prediction for a candidate unlike anything measured deserves less trust.
    """
    known = checkpointed(curated_labels(spark, tables_dir))
    new = checkpointed(standardize_candidates(spark, tables_dir).where("Smiles IS NOT NULL")
                       .join(known.select("Smiles"), "Smiles", "left_anti").select("row_id", "ID", "Smiles"))
    nearest = most_similar(new, known)
    labels = known.select(F.col("Smiles").alias("nearest_Smiles"), F.col("pIC50").alias("nearest_pIC50"))
    return (new.join(nearest, "Smiles").join(labels, "nearest_Smiles", "left")
            .select("row_id", "ID", "Smiles", "nearest_Smiles", "similarity", "nearest_pIC50"))


def cliffs(labels: DataFrame) -> DataFrame:
    """Pairs of molecules (``Smiles, pIC50``) at least 0.8 similar with labels ``CLIFF`` or more apart, the weaker one first.

    Molecules with the same pieces are compared as one with others, and pairs of
    such groups are only opened where their labels reach far enough apart.
    """
    rows = checkpointed(labels.select("Smiles", "pIC50", F.array_sort(pieces("Smiles")).alias("pieces")))
    groups = checkpointed(rows.groupBy("pieces").agg(F.min("Smiles").alias("Smiles"), F.min("pIC50").alias("low"), F.max("pIC50").alias("high")))
    members = rows.join(groups.select("pieces", F.col("Smiles").alias("group")), "pieces").select("group", "Smiles", "pIC50")
    far = lambda low, high: high["high"] - low["low"] > CLIFF - 1e-5  # the exact test follows
    near = checkpointed(similar_sets(groups.where(F.size("pieces") > 0), lambda a, b: far(a, b) | far(b, a)))
    ordered = near.union(near.select("b", "a", "similarity")).union(groups.select("Smiles", "Smiles", F.lit(1.0)))
    apart = lambda low, high: F.round(F.col(high) - F.col(low), 6) >= CLIFF
    reach = (ordered.join(groups.select(F.col("Smiles").alias("a"), "low"), "a").join(groups.select(F.col("Smiles").alias("b"), "high"), "b")
             .where(apart("low", "high")).select("a", "b", "similarity"))
    side = lambda name, kind: members.select(F.col("group").alias(name), F.col("Smiles").alias(f"Smiles_{kind}"), F.col("pIC50").alias(f"pIC50_{kind}"))
    return (reach.join(side("a", "low"), "a").join(side("b", "high"), "b").where(apart("pIC50_low", "pIC50_high"))
            .select("Smiles_low", "pIC50_low", "Smiles_high", "pIC50_high", "similarity"))


def activity_cliffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Very similar measured molecules whose potencies differ a hundredfold or more.

    Either a label is wrong, or a small change matters in a way that models will miss.
    """
    return cliffs(curated_labels(spark, tables_dir))


def with_twins(molecules: DataFrame) -> DataFrame:
    """Adds ``has_twin`` to ``run_id, fold, Smiles``: whether another fold of the run has a molecule at least 0.8 similar.

    Similarity does not depend on the run, so all runs are searched at once, over
    the different sets of pieces.  Sets whose folds are the same in every run
    are of one kind; only similar sets of different kinds can be new twins.
    """
    texts = checkpointed(molecules.select("Smiles").distinct().withColumn("pieces", F.array_sort(pieces("Smiles"))))
    groups = checkpointed(texts.groupBy("pieces").agg(F.min("Smiles").alias("group")))
    rows = checkpointed(molecules.select("run_id", "fold", "Smiles").join(texts.join(groups, "pieces").select("Smiles", "group"), "Smiles"))
    # Of molecules with the same pieces, the lowest and highest fold tell whether any is in another one.
    spans = rows.groupBy("group", "run_id").agg(F.min("fold").alias("low"), F.max("fold").alias("high"))
    placed = checkpointed(spans.groupBy("group").agg(F.array_sort(F.collect_list(F.struct("run_id", "low", "high"))).alias("runs")))
    kinds = checkpointed(placed.select("runs").distinct().withColumn("kind", F.monotonically_increasing_id()))
    kind_of = checkpointed(placed.join(kinds, "runs").select("group", "kind"))
    sets = groups.where(F.size("pieces") > 0).join(kind_of, "group").select(F.col("group").alias("Smiles"), "pieces", "kind")
    near = checkpointed(similar_sets(sets, lambda a, b: a["kind"] != b["kind"]).select("a", "b"))
    around = (near.union(near.select("b", "a")).join(kind_of.withColumnRenamed("group", "b"), "b").select(F.col("a").alias("group"), "kind").distinct()
              .union(kind_of).join(kinds, "kind").select("group", F.inline("runs"))
              .groupBy("group", "run_id").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    return rows.join(around, ["group", "run_id"]).select("run_id", "fold", "Smiles", ((F.col("low") < F.col("fold")) | (F.col("high") > F.col("fold"))).alias("has_twin"))


def _both_kinds(runs: DataFrame, kind: str, partials: DataFrame) -> DataFrame:
    """A row per run for either value of ``kind``, also where ``partials`` has none."""
    grid = runs.select("run_id").distinct().withColumn(kind, F.explode(F.array(F.lit(False), F.lit(True))))
    return grid.join(partials, ["run_id", kind], "left").fillna(0, [c for c in ("n_pairs", "n_molecules") if c in partials.columns])


def twin_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-fold accuracy of each run, apart for molecules with a near-identical one in another fold.

    Folds keep chemical families together, but two families may hold almost the
    same molecule.  If only molecules with such a twin are predicted well, the run's
    score promises too much.
    """
    validated = read_table(spark, tables_dir, "validation_predictions", ["run_id", "fold", "Smiles"]).distinct()
    twins = with_twins(validated)
    rated = twins.join(out_of_fold(spark, tables_dir), ["run_id", "Smiles"], "left")
    partials = rated.groupBy("run_id", "has_twin").agg(F.count(F.lit(1)).alias("n_molecules"), *metric_partials("pIC50_true", "pIC50_oof"))
    return (_both_kinds(twins, "has_twin", partials).select("run_id", "has_twin", "n_molecules", "n_pairs", *metric_columns())
            .select("run_id", "has_twin", "n_molecules", "n_pairs", "score", "rmse", "mae"))
