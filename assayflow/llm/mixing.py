"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words.  Every document is first taken as
many whole times as the target covers its source; the rest of the target is
filled by an order sample: documents are ranked by random odds over inclusion
odds, and the best-ranked ones are taken until their words fill it.

The random number of a document is a hash of its id and the seed, so reruns
and retried tasks agree.  The cut in the ranking is found from a histogram of
ranks and then an exact ranking of the one bin that holds the cut, so no
source is ever sorted as a whole, and the decision for a document needs only
one small row for its source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayflow.llm.text import TOKEN, counted_small, documents

RANK_BINS = 4096
TYPICAL_WORDS = 200


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(TOKEN)), F.lit(0)).cast("long")


def longer_first(text_col: str = "text") -> Column:
    """A preference for longer texts, which hold more context: from a half for the shortest to two for the longest."""
    return F.least(F.greatest(F.sqrt(word_count(F.col(text_col)) / TYPICAL_WORDS), F.lit(0.5)), F.lit(2.0))


def source_targets(sizes: DataFrame, weights=(5, 2, 1), share: float = 1.5, max_copies: int = 2) -> DataFrame:
    """Per source: ``source_size`` and ``target`` in words.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null
    last, take the weights in turn and share ``share`` times all words.  No
    target passes ``max_copies`` times its source; what a full source leaves is
    shared among the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(max_copies)
    table = totals.withColumn("weight", weight).withColumn("cap", cap).withColumn("fills_at", F.col("cap") / F.col("weight"))
    # Sources fill up in the order of cap / weight.  The common level is set by
    # the first source that the level, computed without the fuller ones, leaves unfilled.
    by_level = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    goal = F.sum("source_size").over(everything) * share
    table = table.withColumn("level", (goal - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    # Of sources that fill up together the first counts, which has the highest level.
    first = F.struct("fills_at", (-F.col("level")).alias("lowered"))
    level = -F.min(F.when(F.col("level") <= F.col("fills_at"), first)).over(everything)["lowered"]
    return (table.withColumn("common", level)
            .select("source", "source_size",
                    F.coalesce(F.least("cap", F.col("common") * F.col("weight")), "cap").alias("target")))


def _rank(id_col: str, preference: Column, seed: int) -> Column:
    """Random odds over inclusion odds, squeezed into 0..1; smaller ranks are taken first."""
    u = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(2 ** 53))
    chance = F.least(F.greatest(F.col("rest_rate"), F.lit(1e-12)), F.lit(1 - 1e-12))
    odds = (u / (1 - u)) / (chance / (1 - chance) * F.greatest(preference, F.lit(1e-12)))
    return odds / (1 + odds)


def with_copies(docs: DataFrame, weights=(5, 2, 1), share: float = 1.5, max_copies: int = 2, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                preference: Column | None = None) -> DataFrame:
    """``docs`` (all columns, clashing names included) inside a struct ``doc``, with how often to take each.

    Adds ``size``, ``source_size``, ``target`` and ``copies``.  ``preference``
    multiplies a document's inclusion odds within its source (mean about 1); it
    needs columns of ``docs`` only.  Null and empty texts have size 0: they cost no words and
    are kept or left like any other document.  Rows that repeat an id share
    their fate.  An empty table gives an empty result.
    """
    chosen_by = F.coalesce(preference, F.lit(1.0)) if preference is not None else F.lit(1.0)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.col(id_col).alias("key"),
                       F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                       chosen_by.cast("double").alias("preference"))
    narrow = rows.select("key", "source", "size", "preference")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = counted_small(source_targets(narrow, weights, share, max_copies)
                            .withColumn("whole", F.floor(rate + 1e-12))
                            .withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
                            .withColumn("rest_rate", F.greatest(rate - F.col("whole"), F.lit(0.0)))
                            .withColumnRenamed("source", "mix_source"))
    same_source = F.col("source").eqNullSafe(F.col("mix_source"))

    def ranked(table: DataFrame) -> DataFrame:
        return (table.join(targets, same_source).withColumn("rank", _rank("key", F.col("preference"), seed))
                .withColumn("bin", F.floor(F.col("rank") * RANK_BINS)))

    order = ranked(narrow).where("rest > 0")
    bins = order.groupBy("mix_source", "bin").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    upto = Window.partitionBy("mix_source").orderBy("bin")
    cut_bins = counted_small(bins.withColumn("before", F.sum("words").over(upto) - F.col("words"))
                             .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
                             .select(F.col("mix_source").alias("cut_source"), F.col("bin").alias("cut_bin"), "before"))
    inside = order.join(cut_bins, F.col("mix_source").eqNullSafe(F.col("cut_source")) & (F.col("bin") == F.col("cut_bin")))
    one_by_one = Window.partitionBy("mix_source").orderBy("rank", "key").rowsBetween(Window.unboundedPreceding, -1)
    place = F.struct("rank", "key")
    # The document on which the target falls is taken when that ends nearer to the target.
    cuts = counted_small(inside.withColumn("so_far", F.col("before") + F.coalesce(F.sum("size").over(one_by_one), F.lit(0)))
                         .where(F.col("rest") - F.col("so_far") >= F.col("size") / 2)
                         .groupBy("mix_source").agg(F.max(place).alias("last"))
                         .join(cut_bins, F.col("mix_source").eqNullSafe(F.col("cut_source")), "right")
                         .select("cut_source", "cut_bin", "last"))
    drawn = ((F.col("rest") > 0)
             & (F.col("cut_bin").isNull() | (F.col("bin") < F.col("cut_bin"))
                | ((F.col("bin") == F.col("cut_bin")) & F.coalesce(place <= F.col("last"), F.lit(False)))))
    return (ranked(rows).join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
            .select("doc", "size", "source_size", "target", (F.col("whole") + drawn.cast("int")).cast("int").alias("copies")))


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the 5:2:1 mix of the corpus takes from every document."""
    mixed = with_copies(documents(spark, tables_dir), preference=longer_first())
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, with its own columns."""
    return (with_copies(docs, **settings).where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*"))
