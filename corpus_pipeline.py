"""Turn a raw corpus into a token file for language-model training.

Each stage takes the documents that its predecessor kept; between stages they
are written as Parquet, so a stage that fails can be repeated on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from assayflow.llm import decontaminate, mixing, quality, simhash, tokens
from assayflow.llm.text import documents
from assayflow.session import scratch_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.good_documents(docs, sf_dir)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.clean_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources have their target weights."""
    return mixing.mixed_documents(docs, preference=mixing.longer_first())


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token file and list its documents as read back."""
    return tokens.token_file_report(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_copy),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = documents(spark, sf_dir)
    folder = scratch_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
