"""Score documents for quality with a factorisation machine.

The machine sees hashed words, structure statistics of the text and numeric
metadata.  It learns a weight and a short vector for each; the inner products
of the vectors weigh every pair of features.  Fitting and scoring use MLlib's
factorisation machine, which gets the sum over all pairs in linear time, as half
the square of the sum less the sum of the squares.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from assayflow.llm.text import documents, words
from assayflow.session import checkpointed

# Labelled documents that a model is fitted on, at most (within sampling noise).
TRAINING_ROWS = 20_000
WORD_SLOTS = 1 << 12
THRESHOLD = 0.7

_BYTE_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b".,;:", b"#$%&*+<=>@\\^_`{|}~/[]", b"\n", b" \t"]


def structure(text: str | None) -> list[float]:
    """Numbers between 0 and 1 that describe how a text is built; zeros for an empty one.

    Square roots of the shares of byte classes (small shares tell much), shares of
    different words, of words that repeat the word before and of different
    lines, and the squeezed word length and text length.
    """
    data = (text or "").encode()
    if not data:
        return [0.0] * (len(_BYTE_CLASSES) + 5)
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = [(float(seen[list(c)].sum()) / len(data)) ** 0.5 for c in _BYTE_CLASSES]
    found, lines = data.lower().split(), data.split(b"\n")
    n = max(len(found), 1)
    return shares + [len(set(found)) / n, sum(map(bytes.__eq__, found, found[1:])) / n, len(set(lines)) / len(lines),
                     min(len(data) / n / 20, 1.0), min(float(np.log1p(len(data))) / 16, 1.0)]


@F.pandas_udf(ArrayType(DoubleType()))
def _structure(texts: pd.Series) -> pd.Series:
    return texts.map(structure, na_action=None)


def features(docs: DataFrame, metadata: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` in a struct ``row`` beside the vector ``features``.

    ``metadata`` names numeric columns; each is squeezed by a logarithm, and
    null, negative and non-finite values count as 0.
    """
    squeezed = [F.when((docs[c] >= 0) & (docs[c] < float("inf")), F.least(F.log1p(docs[c].cast("double")) / 20, F.lit(1.0)))
                for c in metadata]
    numbers = F.concat(_structure(docs["text"]), F.array(*[F.coalesce(c, F.lit(0.0)) for c in squeezed]).cast("array<double>"))
    table = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), words(docs["text"]).alias("tokens"),
                        array_to_vector(numbers).alias("numbers"))
    size = len(_BYTE_CLASSES) + 5 + len(metadata)
    stages = [VectorSizeHint(inputCol="numbers", size=size, handleInvalid="optimistic"),  # an empty table has no row to infer it from
              HashingTF(inputCol="tokens", outputCol="counts", numFeatures=WORD_SLOTS),
              Normalizer(inputCol="counts", outputCol="shares", p=1.0),
              VectorAssembler(inputCols=["numbers", "shares"], outputCol="features")]
    return PipelineModel(stages).transform(table).select("row", "features")


def fit_quality(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), max_rows: int = TRAINING_ROWS, seed: int = 0):
    """Fit on documents joined to ``labels`` (``doc_id, quality``); rows without a 0 or 1 are ignored.

    With more than ``max_rows`` labels, ids are thinned by a hash on both sides
    of the join, so only the texts that are used get shuffled.  Returns None
    when the labels do not hold both classes, as then nothing can be learned.
    """
    usable = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    part = min(1.0, max_rows / max(usable.count(), 1))
    thin = lambda c: F.pmod(F.xxhash64(c, F.lit(seed)), F.lit(1_000_000)) < int(part * 1_000_000)
    chosen = docs.where(thin(docs["doc_id"])).join(usable.where(thin("doc_id")).withColumnRenamed("doc_id", "labelled"),
                                                   F.col("doc_id") == F.col("labelled"))
    label = chosen["label"]
    rows = checkpointed(features(chosen.select(*[docs[c] for c in docs.columns], label.alias("fm_label")), metadata)
                        .select("features", F.col("row.fm_label").alias("label")).repartition(6))
    if rows.select("label").distinct().count() < 2:
        return None
    machine = FMClassifier(factorSize=4, maxIter=80, stepSize=0.1, regParam=1e-4, initStd=0.05, miniBatchFraction=0.5, seed=seed)
    return machine.fit(rows)


def score_quality(docs: DataFrame, model, metadata: tuple[str, ...] = ()) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``score``: how likely label 1 is, 0.5 for all without a model.

    Null and empty texts are scored by their zero statistics; repeated rows come out repeated.
    """
    if model is None:
        return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.lit(0.5).alias("score"))
    return model.transform(features(docs, metadata)).select("row", vector_to_array("probability")[1].alias("score"))


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, by checksum, that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def _fitted(docs: DataFrame, tables_dir: str):
    labels = docs.sparkSession.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return fit_quality(docs, labels, ("n_chars",))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from labels outside the held-out quarter."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "n_chars")
    scored = score_quality(docs, _fitted(docs, tables_dir), ("n_chars",))
    return scored.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, tables_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those scored below ``threshold``, with the same columns.

    Null and empty texts are scored like any other, repeated rows alike.  All
    documents stay when the labels do not hold both classes, as nothing can
    then be told apart.
    """
    model = _fitted(docs, tables_dir)
    if model is None:
        return docs
    return score_quality(docs, model, ("n_chars",)).where(F.col("score") >= threshold).select("row.*")
