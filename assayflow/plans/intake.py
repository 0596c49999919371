"""Work on assay exports and candidate lists that arrive as CSV files: label the candidates, or train on one and score the other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.functions.numeric import is_missing_word
from assayflow.operators.curate import activity, median_labels, resolved_values
from assayflow.operators.ids import with_positions
from assayflow.operators.structures import resolve
from assayflow.plans.models import DEFAULT_FOLDS, DEFAULT_SEED, cross_validate, score_candidates, submission_name, write_submission
from assayflow.plans.scoring import ensure_id
from assayflow.session import checkpointed
from assayflow.sources.files import publish
from assayflow.sources.tables import read_csv


def csv_measurements(spark: SparkSession, path: str, number: int = 0) -> DataFrame:
    """``export, record_id, Smiles, value`` of one export with ``pIC50`` or ``ic50_nM``.

    ``export`` is the ``number``, as a path in every row would fill the memory of tasks.
    Without a ``record_id`` column every row is a record of its own.
    """
    df = activity(read_csv(spark, path)).filter(~is_missing_word("Smiles"))
    record = F.col("record_id") if "record_id" in df.columns else F.to_json("file_order")
    return df.select(F.lit(number).alias("export"), record.alias("record_id"), "Smiles", "value")


def labelled_candidates(spark: SparkSession, exports: list[str], candidates: str, lookup: DataFrame) -> DataFrame:
    """``ID, Smiles, pIC50`` for every row of a candidate file.

    ``ID`` is the file's own, or the row's 0-based position where it has none;
    ``Smiles`` is the canonical text, NULL if missing or unknown; ``pIC50`` is
    the label that all ``exports`` together give the molecule, NULL if none.
    """
    keys = ("export", "record_id")
    measured = reduce(DataFrame.unionByName, [csv_measurements(spark, path, number) for number, path in enumerate(exports)])
    labels = median_labels(resolved_values(measured, lookup, keys), record_keys=keys).withColumnRenamed("Smiles", "canonical")
    rows = ensure_id(read_csv(spark, candidates), "file_order")
    present = rows.select("ID", F.when(~is_missing_word("Smiles"), F.col("Smiles")).alias("Smiles"))
    resolved = resolve(present, lookup, how="left", keep_scaffold=False).select("ID", "canonical")
    return resolved.join(labels, "canonical", "left").select("ID", F.col("canonical").alias("Smiles"), "pIC50")


def csv_candidates(spark: SparkSession, path: str) -> DataFrame:
    """``position, ID, Smiles`` of a candidate file: 0-based places in the file, missing-value words as NULL.

    Without an ``ID`` column the position is the ``ID``.
    """
    rows = with_positions(read_csv(spark, path), "file_order")
    present = lambda name: F.when(~is_missing_word(name), F.col(name)).alias(name)
    own = present("ID") if "ID" in rows.columns else F.col("position").cast("string").alias("ID")
    return rows.select("position", own, present("Smiles"))


def train_and_score(spark: SparkSession, export: str, candidates: str, lookup: DataFrame, model_dir: str,
                    k: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED) -> DataFrame:
    """From a training file and a candidate file to a submission: ``position, ID, ASK1_IC50_nM`` per candidate.

    The fold models, their vocabulary, out-of-fold predictions, metrics and
    manifest are stored in ``model_dir``, and the submission beside them, in
    file order.  Candidates without a known structure keep their row, with no value.
    """
    rows = checkpointed(csv_candidates(spark, candidates))  # fails before training if the file is unfit
    keys = ("export", "record_id")
    labels = median_labels(resolved_values(csv_measurements(spark, export), lookup, keys), record_keys=keys)
    manifest = cross_validate(spark, None, model_dir, k, seed, labels=(labels, lookup))["manifest"]
    scored = checkpointed(score_candidates(spark, manifest, rows.withColumnRenamed("position", "row_id"), lookup))
    publish(spark, f"{model_dir}/{submission_name(spark, manifest)}", lambda attempt: write_submission(scored, attempt))
    return scored.withColumnRenamed("row_id", "position")
