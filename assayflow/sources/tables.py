"""Readers for the workflow's tables, with case-sensitive column checks.

Spark resolves column names case-insensitively by default, so a file with a
``smiles`` header would silently satisfy ``col('Smiles')``.  The readers here
check ``df.columns`` exactly and select only the columns a job needs, so the
Parquet scan reads nothing else (its ``ReadSchema`` lists just those).
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schemas of the stored tables.  Files are read with these types, so a
# job never depends on what a file happened to infer.
SCHEMAS: dict[str, T.StructType] = {
    "potency_log": T.StructType([
        T.StructField("record_id", T.LongType()),
        T.StructField("Smiles", T.StringType()),
        T.StructField("pIC50", T.StringType()),
        T.StructField("assay_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("measured_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("comment", T.StringType()),
    ]),
    "potency_nm": T.StructType([
        T.StructField("record_id", T.LongType()),
        T.StructField("Smiles", T.StringType()),
        T.StructField("ic50_nM", T.StringType()),
        T.StructField("assay_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("measured_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("comment", T.StringType()),
    ]),
    "structure_lookup": T.StructType([
        T.StructField("raw", T.StringType()),
        T.StructField("canonical", T.StringType()),
        T.StructField("scaffold", T.StringType()),
    ]),
    "candidates": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("ID", T.StringType()),
        T.StructField("Smiles", T.StringType()),
        T.StructField("library", T.StringType()),
    ]),
    "training_runs": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("created_at", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("max_len", T.IntegerType()),
        T.StructField("n_folds", T.IntegerType()),
        T.StructField("random_state", T.IntegerType()),
        T.StructField("num_epochs", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("output_root", T.StringType()),
        T.StructField("submission_name", T.StringType()),
    ]),
    "epoch_log": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("step", T.LongType()),
        T.StructField("epoch", T.DoubleType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("eval_loss", T.DoubleType()),
        T.StructField("eval_score", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]),
    "validation_predictions": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("Smiles", T.StringType()),
        T.StructField("y_true", T.DoubleType()),
        T.StructField("y_pred", T.DoubleType()),
    ]),
    "fold_predictions": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("pred", T.DoubleType()),
    ]),
}


# Headed CSV as other programs read it: quotes are doubled, and spaces at the ends of a text are kept.
CSV_FORM = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table: ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def require_columns(df: DataFrame, required: Iterable[str], what: str = "input") -> None:
    """Raise ``ValueError`` unless every name is a column, compared case-sensitively."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required column(s) {missing}; has {df.columns}")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read one stored table, keeping only ``columns`` (all when None).

    Columns are checked by exact name; then the files are read with the
    declared types, and the scan touches exactly these columns.
    """
    path = table_path(tables_dir, name)
    stored = spark.read.parquet(path)
    wanted = list(columns) if columns is not None else list(stored.columns)
    require_columns(stored, wanted, name)
    declared = SCHEMAS.get(name, stored.schema)
    fields = [declared[c] if c in declared.names else stored.schema[c] for c in wanted]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def read_csv(spark: SparkSession, path: str, required: Iterable[str] = ("Smiles",)) -> DataFrame:
    """Headed CSV files as text columns, plus ``file_order``, which sorts rows as they stand in the files.

    Quoted fields may hold commas, quotes (doubled) and line breaks.  Since a
    line break need not end a row, each file is read by one task: deliver
    large exports as several files.  Several files follow each other by name.
    """
    df = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    require_columns(df, required, path)
    return df.withColumn("file_order", F.struct("_metadata.file_path", F.monotonically_increasing_id()))
