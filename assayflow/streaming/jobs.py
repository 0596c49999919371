"""Incremental versions of curation, quarantine, epoch scoring, best-epoch tracking and submissions.

Every job takes a *streaming* DataFrame (``spark.readStream...``), a target
folder and a checkpoint folder, and returns the started ``StreamingQuery``.
State (seen record ids, per-molecule median buffers, per-fold metric
moments) lives in Spark's state store under the checkpoint, so a restart
with the same checkpoint neither loses nor double-counts input.

Keyed results are kept as an *upsert log*: each micro-batch writes the keys
it changed to a fresh ``<target>/_batch=<id>/_attempt=<uuid>`` folder, and
:func:`read_upsert_log` returns the latest value per key.  A batch replayed
after a failure is recomputed from the same input and state, so a second
committed attempt holds the same values and nothing is ever deleted.  Append-only
results (quarantine, completed submission rows) use the file sink, whose
own log makes them exactly-once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayflow.functions.metrics import metric_columns, metric_partials
from assayflow.functions.numeric import pic50_to_ic50
from assayflow.operators.curate import activity, in_label_range, rejection_reason
from assayflow.operators.epochs import best_entries
from assayflow.operators.structures import resolve
from assayflow.plans.scoring import once_per_run

BATCH_COL = "_batch"
ATTEMPT_COL = "_attempt"


def _start(df: DataFrame, checkpoint: str, once: bool, mode: str, sink) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return sink(writer).start()


def _upsert_sink(target: str, finish=None):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = finish(batch) if finish else batch
        attempt = uuid.uuid4().hex[:12]
        rows.write.mode("errorifexists").parquet(f"{target}/{BATCH_COL}={batch_id}/{ATTEMPT_COL}={attempt}")
    return lambda writer: writer.foreachBatch(write_batch)


def read_upsert_log(spark: SparkSession, target: str, keys: Sequence[str]) -> DataFrame:
    """Latest value per key of an upsert log (the row of the highest batch id)."""
    log = spark.read.parquet(target)
    values = [c for c in log.columns if c not in set(keys) | {BATCH_COL, ATTEMPT_COL}]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def unique_records(stream: DataFrame, key: str = "record_id") -> DataFrame:
    """Drop re-delivered copies of a record, however late they or the first delivery come.

    Nothing may be lost for lateness, so there is no watermark and every id
    stays in the state.  Sessions keep state in RocksDB, on disk and outside
    the heap.
    """
    return stream.dropDuplicates([key])


def curate_stream(stream: DataFrame, lookup: DataFrame, target: str, checkpoint: str,
                  once: bool = True) -> StreamingQuery:
    """Keep the curated label table (``Smiles, pIC50``) current as log-form records arrive.

    Late measurements (long before their load time) count like any other;
    only copies are dropped.  The median buffer of each molecule (a value ->
    count map) is the streaming state.
    """
    records = unique_records(stream.select("record_id", "Smiles", "pIC50"))
    kept = resolve(activity(records, "pIC50").filter(in_label_range("value")), lookup,
                   how="inner", keep_scaffold=False)
    labels = kept.groupBy(F.col("canonical").alias("Smiles")).agg(F.median("value").alias("pIC50"))
    return _start(labels, checkpoint, once, "update", _upsert_sink(target))


def quarantine_stream(stream: DataFrame, lookup: DataFrame, target: str, checkpoint: str,
                      once: bool = True) -> StreamingQuery:
    """Append every rejected record (``record_id, Smiles, pIC50, reason``) as it arrives.

    Copies of a record are equal, so all are rejected or none; only the ids of
    rejected records have to be remembered.
    """
    scored = resolve(activity(stream.select("record_id", "Smiles", "pIC50"), "pIC50"), lookup, how="left", keep_scaffold=False)
    rejected = (scored.withColumn("reason", rejection_reason()).filter(F.col("reason").isNotNull())
                .select("record_id", "Smiles", "pIC50", "reason"))
    return _start(unique_records(rejected), checkpoint, once, "append",
                  lambda w: w.format("parquet").option("path", target))


def best_epoch_stream(stream: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Track each (run, fold)'s best evaluated epoch as trainer log entries arrive.

    Repeated entries cannot change a best epoch, so none are dropped.
    """
    best = best_entries(stream.filter(F.col("eval_score").isNotNull())).drop("best_logged_at")
    return _start(best, checkpoint, once, "update", _upsert_sink(target))


def epoch_metrics_stream(stream: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Score each (run, fold, epoch) as its staged validation predictions arrive."""
    keys = ["run_id", "fold", "epoch"]
    partials = stream.groupBy(*keys).agg(*metric_partials("y_true", "y_pred"))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(*keys, "n_pairs", *metric_columns())
    return _start(partials, checkpoint, once, "update", _upsert_sink(target, finish))


def submission_stream(stream: DataFrame, runs: DataFrame, target: str, checkpoint: str,
                      once: bool = True) -> StreamingQuery:
    """Emit a submission value for (run, row) once every fold of the run has predicted it.

    Rows whose folds are all in are written once, in the batch that completes
    them; ``run_id, row_id, pIC50_mean, ASK1_IC50_nM`` (NULL unless every fold
    gave a non-null prediction).
    """
    j = stream.join(F.broadcast(runs.select("run_id", "n_folds")), "run_id")
    in_range = (F.col("fold") >= 1) & (F.col("fold") <= F.col("n_folds"))
    agg = (j.filter(in_range).groupBy("run_id", "row_id")
           .agg(F.count(F.lit(1)).alias("_arrived"), F.count("pred").alias("_n_ok"),
                F.avg("pred").alias("_mean"), F.max("n_folds").alias("_k")))

    def finish(batch: DataFrame) -> DataFrame:
        done = batch.filter(F.col("_arrived") == F.col("_k"))
        mean = F.when(F.col("_n_ok") == F.col("_k"), F.col("_mean"))
        return done.select("run_id", "row_id", mean.alias("pIC50_mean"),
                           pic50_to_ic50(mean).alias("ASK1_IC50_nM"))
    return _start(agg, checkpoint, once, "update", _upsert_sink(target, finish))


def final_submission(spark: SparkSession, target: str, candidates: DataFrame, scored: DataFrame) -> DataFrame:
    """Every candidate row once per ``run_id`` of ``scored``, with the emitted value where its folds completed."""
    emitted = read_upsert_log(spark, target, ["run_id", "row_id"])
    per_run = once_per_run(candidates.select("row_id", "ID"), scored)
    return (per_run.join(emitted.select("run_id", "row_id", "ASK1_IC50_nM"), ["run_id", "row_id"], "left")
            .select("run_id", "row_id", "ID", "ASK1_IC50_nM"))


