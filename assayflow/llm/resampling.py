"""Draw the documents that look most like a target collection.

Words (or short runs of them) fall into a fixed number of buckets.  A bucket's
gain is the log of how much more of the target than of the corpus it holds; a
document weighs the sum of its words' gains.  Adding Gumbel noise to the weights
and keeping the highest sums draws documents without replacement, in
proportion to their importance.

The gains are one array, so a document is scored where it lies.  Scores are
written out, and jobs that only count rows narrow down the lowest score drawn;
only drawn rows are sorted, in ranges, to get their ranks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.llm.text import documents, words
from assayflow.operators.ids import with_positions
from assayflow.session import scratch_dir

SLOTS = 10_000
PERCENT = 10
LEAST_WORDS = 20
SEED = 2024
_COUNTS_AT_ONCE = 15
_NO_ID = (1 << 63) - 1


def slots_of(found: Column, longest: int = 1, slots: int = SLOTS) -> Column:
    """The bucket of every run of 1 to ``longest`` consecutive words, repeats included."""
    run = lambda n: F.transform(found, lambda w, at: F.concat_ws(" ", w, *[F.get(found, at + k) for k in range(1, n)]))
    runs = [found] + [F.slice(run(n), 1, F.greatest(F.size(found) - n + 1, F.lit(0))) for n in range(2, longest + 1)]
    return F.transform(F.concat(*runs), lambda f: F.crc32(f.cast("binary")) % slots)


def slot_counts(texts: DataFrame, longest: int, slots: int) -> dict[int, int]:
    """How many runs of all texts fall into each bucket."""
    each = texts.select(words(F.col("text")).alias("found")).select(F.explode(slots_of(F.col("found"), longest, slots)).alias("slot"))
    return {r["slot"]: r["count"] for r in each.groupBy("slot").count().collect()}


def gains(spark: SparkSession, corpus: dict[int, int], target: dict[int, int], slots: int = SLOTS) -> list[int]:
    """A thousand times the log ratio of target to corpus per bucket, rounded down; one is added to each count."""
    counts = spark.createDataFrame([(b, float(corpus.get(b, 0)), float(target.get(b, 0))) for b in range(slots)], "slot int, s double, t double")
    s, t = sum(corpus.values()) + float(slots), sum(target.values()) + float(slots)
    gain = F.floor(1000 * F.ln((F.col("t") + 1) * s / ((F.col("s") + 1) * t)))
    return [r.gain for r in counts.select("slot", gain.alias("gain")).orderBy("slot").collect()]


def lowest_cut(rows: DataFrame, value: str, wanted: int) -> int:
    """The smallest number that at least ``wanted`` values don't exceed (the largest value if there are fewer)."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        steps = min(_COUNTS_AT_ONCE, high - low)
        edges = [low + (high - low) * i // (steps + 1) for i in range(1, steps + 1)]
        counts = rows.agg(*[F.count_if(F.col(value) <= e) for e in edges]).first()
        enough = [e for e, n in zip(edges, counts) if n >= wanted]
        short = [e for e, n in zip(edges, counts) if n < wanted]
        low, high = max([low] + [e + 1 for e in short]), min([high] + enough)
    return low


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, longest: int = 1, slots: int = SLOTS,
              least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; ``rank`` is null unless it is drawn.

    Draws ``percent`` of the documents with at least ``least_words`` words,
    rounded down.  Null texts have no words and weigh 0.  Equal scores go by the
    smaller id, null ids last; of repeated rows that tie for the last places,
    any are drawn.  Both tables need a ``text``; other columns are ignored.
    """
    spark = docs.sparkSession
    table = gains(spark, slot_counts(docs, longest, slots), slot_counts(target, longest, slots), slots)
    gain = F.split(F.lit(",".join(map(str, table))), ",").cast("array<long>")
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.ln(-F.ln((chance + 0.5) / 4294967296)))
    found = docs.select("doc_id", words(F.col("text")).alias("found")).select(
        "doc_id", F.size("found").alias("n_words"), slots_of(F.col("found"), longest, slots).alias("slots"))
    weight = F.aggregate("slots", F.lit(0).cast("long"), lambda total, slot: total + F.get(gain, slot.cast("int")))
    folder = scratch_dir(spark, f"resampling-{uuid.uuid4().hex}")
    found.select("doc_id", (F.col("n_words") >= least_words).alias("long_enough"), F.size("slots").cast("long").alias("n_features"),
                 weight.alias("weight"), (weight + noise).alias("score")).write.parquet(folder)

    scored = spark.read.parquet(folder)
    # Sorted upwards: the highest score first, then the smallest id.
    ordered = scored.withColumns({"down": -F.col("score"), "id": F.coalesce("doc_id", F.lit(_NO_ID))})
    able = ordered.where("long_enough")
    wanted = able.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    cut = lowest_cut(able, "down", wanted)
    tied = able.where(F.col("down") == cut)
    last_id = lowest_cut(tied, "id", wanted - able.where(F.col("down") < cut).count())
    drawn = F.col("long_enough") & ((F.col("down") < cut) | (F.col("down") == cut) & (F.col("id") <= last_id))
    ranked = with_positions(ordered.where(drawn).withColumn("place", F.struct("down", "id")), "place")
    rank = F.when(F.col("position") < wanted, F.col("position") + 1)
    return ranked.select(*columns, rank.alias("rank")).union(ordered.where(~drawn).select(*columns, F.lit(None).cast("long")))


def resampling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document of the corpus by its likeness to the benchmark, and draw a tenth."""
    return resampled(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
