"""The corpus pipeline from end to end; texts are made up."""

from __future__ import annotations

import os

import pytest

from rows import prose

pipeline = pytest.importorskip("corpus_pipeline")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def tables(spark, folder, docs, labels):
    rows = [(i, t, "en", "ab"[k % 2], len(t or "")) for k, (i, t) in enumerate(docs)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


PASSAGE = prose(900, 40)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_documents_are_kept_when_labels_teach_nothing(spark, workdir):
    texts = [(i, prose(i, 60)) for i in range(30)]
    odd = [(3, texts[5][1]), (3, texts[3][1]), (None, prose(100, 60)), (None, prose(100, 60)), (40, PASSAGE)]
    folder = tables(spark, workdir, texts + odd, [(i, 1, 0) for i in range(20)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = pipeline.keep_good(spark, docs, folder)
    assert kept.count() == 35
    single = pipeline.keep_one_copy(spark, kept, folder)
    assert single.columns == docs.columns and sorted(str(r.doc_id) for r in single.collect()) == sorted([str(i) for i in range(30) if i != 5] + ["3", "None", "40"])
    clean = pipeline.drop_contaminated(spark, single, folder)
    assert {r.doc_id for r in single.collect()} - {r.doc_id for r in clean.collect()} == {40}
    assert pipeline.run(spark, folder).count() > 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_empty_tables(spark, workdir):
    assert pipeline.run(spark, tables(spark, workdir, [], [])).count() == 0
