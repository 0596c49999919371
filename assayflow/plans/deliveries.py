"""Keep a curated table current from export files that arrive delivery by delivery.

The incoming folder has one sub-folder per delivery, with log-form export files in
it.  :func:`load_new_files` loads every file once.  A load adds one folder to the
store, complete under its number or not there at all::

    <root>/00000007/ledger    the delivery, its files, its rows and records
                   /records   one row per record in the files
                   /values    how many new records each molecule and value got
                   /changes   labels that the new records inserted or changed
                   /all_values, /all_labels   sums so far, in every twelfth load

So a stop loses nothing and repeats nothing: the next call finds which files no
finished load lists.  A load reads its own files, the stored record ids between its
lowest and highest, and the value counts of the molecules it touches; earlier
export files are not read again.  Counts and labels belong to one structure
lookup: start a new store when spellings were added to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayflow.operators.curate import activity, in_label_range, medians
from assayflow.operators.structures import resolve
from assayflow.plans.curation import label_changes
from assayflow.sources.files import is_dir, names, publish
from assayflow.sources.tables import SCHEMAS, require_columns

SNAPSHOT_EVERY = 12

LEDGER = "load int, delivery string, files array<string>, n_rows bigint, n_records bigint"
RECORDS = "record_id bigint, Smiles string, pIC50 string, n_rows bigint, is_new boolean, is_first boolean, delivery string"
VALUES = "Smiles string, value double, n bigint"
CHANGES = "Smiles string, pIC50_before double, pIC50_after double, change string, delivery string, load int"
LABELS = "Smiles string, pIC50 double, load int"


def _loads(spark: SparkSession, root: str) -> list[str]:
    return [name for name in names(spark, root) if name.isdigit()]


def _read(spark: SparkSession, root: str, loads: list[str], part: str, schema: str) -> DataFrame:
    """One part of several loads; no rows without loads."""
    paths = [f"{root}/{load}/{part}" for load in loads]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _since_snapshot(loads: list[str]) -> tuple[list[str], list[str]]:
    """The newest load that holds sums of everything so far, if any, and the loads after it."""
    at = max((i for i, load in enumerate(loads) if int(load) % SNAPSHOT_EVERY == 0), default=-1)
    return loads[at:at + 1] if at >= 0 else [], loads[at + 1:]


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row per finished load: ``load, delivery, files, n_rows, n_records``.

    ``n_records`` counts records that no earlier load of the same delivery had.
    """
    return _read(spark, root, _loads(spark, root), "ledger", LEDGER)


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """``Smiles, value, n``: kept records per molecule and value.  A pair may have several rows, which add up."""
    snapshot, later = _since_snapshot(_loads(spark, root))
    return _read(spark, root, snapshot, "all_values", VALUES).union(_read(spark, root, later, "values", VALUES))


def _versions(spark: SparkSession, root: str, loads: list[str]) -> DataFrame:
    snapshot, later = _since_snapshot(loads)
    changed = _read(spark, root, later, "changes", CHANGES).select("Smiles", F.col("pIC50_after").alias("pIC50"), "load")
    return _read(spark, root, snapshot, "all_labels", LABELS).union(changed)


def _latest(versions: DataFrame) -> DataFrame:
    return versions.groupBy("Smiles").agg(F.max_by("pIC50", "load").alias("pIC50"), F.max("load").alias("load"))


def stored_labels(spark: SparkSession, root: str) -> DataFrame:
    """The curated table (``Smiles, pIC50``) over everything loaded so far."""
    return _latest(_versions(spark, root, _loads(spark, root))).select("Smiles", "pIC50")


def load_files(spark: SparkSession, files: list[str], delivery: str, lookup: DataFrame, root: str) -> None:
    """Load export files, none of which was loaded before, as the next load of ``delivery``."""
    loads = _loads(spark, root)
    number = 1 + max(map(int, loads), default=0)
    require_columns(spark.read.parquet(*files), ["record_id", "Smiles", "pIC50"], delivery)
    arrived = (spark.read.schema(SCHEMAS["potency_log"]).parquet(*files).groupBy("record_id")
               .agg(F.any_value("Smiles").alias("Smiles"), F.any_value("pIC50").alias("pIC50"), F.count(F.lit(1)).alias("n_rows")))

    def write(attempt: str) -> None:
        # Ids mostly rise with time, so a range of them touches the files of few loads.
        low, high = spark.read.schema("record_id bigint").parquet(*files).agg(F.min("record_id"), F.max("record_id")).first()
        known = (_read(spark, root, loads, "records", RECORDS).where(F.col("record_id").between(low, high)).groupBy("record_id")
                 .agg(F.bool_or(F.col("delivery") == delivery).alias("here")))
        # Every load joins the same tables, so none of them is sent through the driver to all tasks each time.
        records = arrived.join(known.hint("merge"), "record_id", "left").select(
            "record_id", "Smiles", "pIC50", "n_rows", F.col("here").isNull().alias("is_new"),
            (~F.coalesce("here", F.lit(False))).alias("is_first"), F.lit(delivery).alias("delivery"))
        records.write.parquet(f"{attempt}/records")
        records = spark.read.schema(RECORDS).parquet(f"{attempt}/records")

        kept = activity(records.where("is_new"), "pIC50").where(in_label_range("value"))
        (resolve(kept.hint("merge"), lookup, keep_scaffold=False).groupBy(F.col("canonical").alias("Smiles"), "value").agg(F.count(F.lit(1)).alias("n"))
         .write.parquet(f"{attempt}/values"))
        added = spark.read.schema(VALUES).parquet(f"{attempt}/values")

        before = value_counts(spark, root)
        touched = before.join(added.select("Smiles").distinct().hint("merge"), "Smiles", "left_semi")
        counts = (touched.select("*", F.col("n").alias("old")).union(added.select("*", F.lit(0).cast("bigint")))
                  .groupBy("Smiles", "value").agg(F.sum("old").alias("before"), F.sum("n").alias("after")))
        changes = label_changes(medians(counts, {"pIC50_before": "before", "pIC50_after": "after"}))
        changes = changes.select("*", F.lit(delivery).alias("delivery"), F.lit(number).alias("load"))
        changes.write.parquet(f"{attempt}/changes")

        if number % SNAPSHOT_EVERY == 0:
            before.union(added).groupBy("Smiles", "value").agg(F.sum("n").alias("n")).write.parquet(f"{attempt}/all_values")
            newest = spark.read.schema(CHANGES).parquet(f"{attempt}/changes").select("Smiles", F.col("pIC50_after").alias("pIC50"), "load")
            _latest(_versions(spark, root, loads).union(newest)).write.parquet(f"{attempt}/all_labels")

        (records.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"), F.count_if("is_first").alias("n_records"))
         .select(F.lit(number).alias("load"), F.lit(delivery).alias("delivery"), F.array(*map(F.lit, files)).alias("files"), "n_rows", "n_records")
         .write.parquet(f"{attempt}/ledger"))

    publish(spark, f"{root}/{number:08d}", write)


def load_new_files(spark: SparkSession, incoming: str, lookup: DataFrame, root: str) -> int:
    """Load all files below ``incoming`` that no finished load has, delivery by delivery in name order; how many loads that took.

    A file counts as loaded by its path, so files must not change after they
    arrive; write them elsewhere and move them in.  Names that start with
    ``_`` or ``.`` are left out.
    """
    done = {file for row in ledger(spark, root).select("files").collect() for file in row.files}
    visible = lambda folder: [f"{folder}/{name}" for name in names(spark, folder) if name[0] not in "_."]
    count = 0
    for folder in visible(incoming):
        files = [file for file in visible(folder) if file not in done] if is_dir(spark, folder) else []
        if files:
            load_files(spark, files, folder.rsplit("/", 1)[1], lookup, root)
            count += 1
    return count


def delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """What every delivery changed: ``delivery, n_rows, n_records, n_inserted, n_updated, n_molecules``.

    A delivery that came in several loads is one row: a molecule is compared
    before the first and after the last of them.  ``n_molecules`` are those
    curated once the delivery and all before it, by name, are in.
    """
    changes = _read(spark, root, _loads(spark, root), "changes", CHANGES)
    effect = changes.groupBy("delivery", "Smiles").agg(
        F.min_by(F.struct("pIC50_before"), "load")["pIC50_before"].alias("before"), F.max_by("pIC50_after", "load").alias("after"))
    effects = effect.groupBy("delivery").agg(F.count_if(F.col("before").isNull()).alias("n_inserted"),
                                             F.count_if(F.col("before") != F.col("after")).alias("n_updated"))
    totals = ledger(spark, root).groupBy("delivery").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_records").alias("n_records"))
    # One row per delivery from here on.
    so_far = Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (totals.join(effects, "delivery", "left").fillna(0, ["n_inserted", "n_updated"])
            .select("delivery", "n_rows", "n_records", "n_inserted", "n_updated", F.sum("n_inserted").over(so_far).alias("n_molecules")))
