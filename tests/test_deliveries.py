"""Loading export files delivery by delivery equals curating everything at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from assayflow.plans import deliveries
from assayflow.plans.curation import curated_labels, load_lookup
from assayflow.sources.tables import SCHEMAS, read_table

LOOKUP = [("C", "C", ""), ("[CH4]", "C", ""), ("CC", "CC", ""), ("CO", "CO", "")]


def deliver(spark, folder, delivery, name, rows):
    """One export file with (record_id, Smiles, pIC50) rows."""
    full = [(r, s, p, "a1", "lab", None, None, None) for r, s, p in rows]
    spark.createDataFrame(full, SCHEMAS["potency_log"]).coalesce(1).write.parquet(f"{folder}/{delivery}/{name}")


def report(spark, root):
    return [tuple(r) for r in deliveries.delivery_report(spark, root).orderBy("delivery").collect()]


@pytest.fixture()
def lookup(spark):
    return spark.createDataFrame(LOOKUP, "raw string, canonical string, scaffold string")


def test_every_file_is_loaded_once(spark, workdir, lookup):
    incoming, root = f"{workdir}/incoming", f"{workdir}/store"
    load = lambda: deliveries.load_new_files(spark, incoming, lookup, root)
    deliver(spark, incoming, "2024-01", "a", [(1, "C", "7"), (1, "C", "7"), (2, "[CH4]", "8"), (3, "CC", "5")])
    deliver(spark, incoming, "2024-02", "a", [(4, "XX", "7"), (5, None, None)])
    assert (load(), load()) == (2, 0)
    assert report(spark, root) == [("2024-01", 4, 3, 1, 0, 1), ("2024-02", 2, 2, 0, 0, 1)]

    # A later file of a delivery that was loaded before, with a record again, and a new delivery.
    deliver(spark, incoming, "2024-02", "b", [(2, "[CH4]", "8"), (5, None, None), (6, "CC", "6.5")])
    deliver(spark, incoming, "2024-03", "a", [(7, "C", "9"), (6, "CC", "6.5"), (8, "CO", "10")])
    assert load() == 2
    assert report(spark, root) == [("2024-01", 4, 3, 1, 0, 1), ("2024-02", 5, 4, 1, 0, 2), ("2024-03", 3, 3, 1, 1, 3)]
    assert {tuple(r) for r in deliveries.stored_labels(spark, root).collect()} == {("C", 8.0), ("CC", 6.5), ("CO", 10.0)}


def test_a_stopped_load_is_done_again(spark, workdir, lookup, monkeypatch):
    incoming, root = f"{workdir}/incoming", f"{workdir}/store"
    deliver(spark, incoming, "2024-01", "a", [(1, "C", "7")])
    deliver(spark, incoming, "2024-02", "a", [(2, "C", "9"), (3, "CC", "8")])
    with monkeypatch.context() as patched:
        def stop(counts, *args):
            raise InterruptedError
        deliveries.load_files(spark, [f"{incoming}/2024-01/a"], "2024-01", lookup, root)
        patched.setattr(deliveries, "medians", stop)
        with pytest.raises(InterruptedError):
            deliveries.load_new_files(spark, incoming, lookup, root)
    assert deliveries.ledger(spark, root).count() == 1
    assert deliveries.load_new_files(spark, incoming, lookup, root) == 1
    assert report(spark, root) == [("2024-01", 1, 1, 1, 0, 1), ("2024-02", 2, 2, 1, 1, 2)]


def test_the_store_equals_full_curation(spark, sf0001, workdir, monkeypatch):
    monkeypatch.setattr(deliveries, "SNAPSHOT_EVERY", 2)
    part = (F.year("loaded_at") * 2 + F.quarter("loaded_at") % 2).alias("part")
    read_table(spark, sf0001, "potency_log").select("*", part).write.partitionBy("part").parquet(f"{workdir}/incoming")
    deliveries.load_new_files(spark, f"{workdir}/incoming", load_lookup(spark, sf0001), f"{workdir}/store")
    labels = lambda df: sorted(map(tuple, df.select("Smiles", "pIC50").collect()))
    assert labels(deliveries.stored_labels(spark, f"{workdir}/store")) == labels(curated_labels(spark, sf0001))
