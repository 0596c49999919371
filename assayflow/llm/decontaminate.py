"""Find benchmark passages in training text through a positional inverted index.

The index stores, for each term that a search may start from, every position at
which the training text holds it.  A phrase search starts from the phrase's
rarest terms: their position lists, each shifted by the term's place in the
phrase, are intersected, and what survives is compared word by word with the
document.  A proximity search asks the same lists for rare terms that stand
near each other in any order.

Only counts, positions and the few documents with surviving alignments are
shuffled.  Every list is keyed with its document, so a passage that a third of
all documents share spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.llm.text import counted_small, documents, words
from assayflow.session import checkpointed

WINDOW = 13
RAREST = 3
NEAR_TERMS = 5


def benchmark_items(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per different word sequence: ``item``, ``item_words``, ``item_ids``, ``length`` of its windows.

    Null and wordless texts have no window and are left out; items with the
    same words share a row, and a null item id hits words but is not listed.
    """
    split = benchmark.select("item_id", words(F.col("text")).alias("item_words")).where(F.size("item_words") > 0)
    return (split.groupBy("item_words").agg(F.collect_set("item_id").alias("item_ids"))
            .select(F.xxhash64("item_words").alias("item"), "item_words", "item_ids",
                    F.least(F.size("item_words"), F.lit(window)).alias("length")))


def term_counts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of ``terms`` occurs in the texts; 0 for those that don't."""
    seen = texts.select(F.explode("words").alias("term")).join(terms, "term").groupBy("term").agg(F.count("*").alias("n"))
    return terms.join(seen, "term", "left").fillna(0, ["n"])


def search_terms(items: DataFrame, counts: DataFrame, rarest: int = RAREST) -> DataFrame:
    """Per item and window the places of its rarest terms: ``item, start, places``, and no row for a window with an unseen term."""
    placed = items.select("item", "length", F.size("item_words").alias("n_words"), F.posexplode("item_words").alias("place", "term")).join(counts, "term")
    first = F.greatest(F.col("place") - F.col("length") + 1, F.lit(0))
    last = F.least(F.col("place"), F.col("n_words") - F.col("length"))
    each = placed.withColumn("start", F.explode(F.sequence(first, last)))
    by_rarity = F.sort_array(F.collect_list(F.struct("n", "place")))
    return (each.groupBy("item", "start").agg(F.slice(by_rarity, 1, rarest).alias("few"))
            .where(F.col("few")[0]["n"] > 0).select("item", "start", F.col("few.place").alias("places")))


def rarest_terms(items: DataFrame, counts: DataFrame, most: int = NEAR_TERMS) -> DataFrame:
    """Each item as a proximity search: ``query`` and ``terms``, its rarest ones, the rarest first."""
    each = items.select(F.col("item").alias("query"), F.explode(F.array_distinct("item_words")).alias("term")).join(counts, "term")
    few = F.slice(F.sort_array(F.collect_list(F.struct("n", "term"))), 1, most)
    return each.groupBy("query").agg(few.alias("few")).where(F.col("few")[0]["n"] > 0).select("query", F.col("few.term").alias("terms"))


def build_index(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """The position lists of ``terms``: one row ``term, doc, place`` per occurrence, materialised."""
    postings = texts.select("doc", F.posexplode("words").alias("place", "term")).join(terms, "term")
    return checkpointed(postings)


def intersect(index: DataFrame, windows: DataFrame, items: DataFrame) -> DataFrame:
    """Alignments ``doc, item, shift, starts`` at which all rarest terms of some window stand in place.

    ``shift`` is the document position of the item's first word (it may lie
    before the text), ``starts`` the windows whose lists intersect there.
    """
    wanted = windows.select("item", F.explode("places").alias("item_place")).distinct()
    spelled = items.select("item", F.posexplode("item_words").alias("item_place", "term"))
    lists = counted_small(wanted.join(spelled, ["item", "item_place"]))
    plan = counted_small(windows.groupBy("item").agg(F.collect_list(F.struct("start", "places")).alias("windows")))
    met = (index.join(lists, "term")
           .groupBy("doc", "item", (F.col("place") - F.col("item_place")).alias("shift"))
           .agg(F.collect_set("item_place").alias("met")))
    whole = F.filter("windows", lambda w: (F.size(F.array_except(w["places"], F.col("met"))) == 0) & (w["start"] + F.col("shift") >= 0))
    return met.join(plan, "item").select("doc", "item", "shift", F.transform(whole, lambda w: w["start"]).alias("starts")).where(F.size("starts") > 0)


def near_terms(index: DataFrame, queries: DataFrame, distance: int) -> DataFrame:
    """Proximity search: ``doc, query`` where every term of the query stands within ``distance`` words of its rarest.

    ``queries`` has ``query`` and ``terms``, the rarest first.  Order and
    repetition do not matter.  A query with a term outside the index finds nothing.
    """
    asked = counted_small(queries.select("query", F.size(F.array_distinct("terms")).alias("n_terms"),
                                         F.posexplode(F.array_distinct("terms")).alias("rank", "term")))
    pairs = index.join(asked, "term")
    # Each position is put beside the positions of the rarest term in its own
    # and the neighbouring stretch of text, so no document's lists meet as a whole.
    stretch = F.floor(F.col("place") / (distance + 1))
    rare = pairs.where("rank = 0").select("doc", "query", "n_terms", F.col("place").alias("pivot"),
                                          F.explode(F.sequence(stretch - 1, stretch + 1)).alias("stretch"))
    others = pairs.select("doc", "query", "rank", "place", stretch.alias("stretch"))
    return (rare.join(others, ["doc", "query", "stretch"]).where(F.abs(F.col("place") - F.col("pivot")) <= distance)
            .groupBy("doc", "query", "pivot", "n_terms").agg(F.collect_set("rank").alias("ranks"))
            .where(F.size("ranks") == F.col("n_terms")).select("doc", "query").distinct())


def _covered(spans: Column) -> Column:
    """Number of positions that a sorted list of (start, end) spans covers."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    return F.aggregate(spans, zero, lambda acc, s: F.struct(
        F.greatest(acc["end"], s["end"]).alias("end"),
        (acc["total"] + F.greatest(s["end"] - F.greatest(s["start"], acc["end"]), F.lit(0))).alias("total")), lambda acc: acc["total"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, distance: int | None = None) -> DataFrame:
    """Per document with a match: ``doc, n_hit, item_ids, near_ids``.

    The first two tell of exact windows.  With a ``distance``, ``near_ids`` are the
    items whose rarest terms all stand within so many words of the rarest one, in
    any order: reordered or edited passages.

    ``docs`` has ``doc_id`` and ``text``.  ``doc`` is a hash of both, so that
    repeated ids and repeated rows each get their own answer.
    """
    texts = docs.select(document_key().alias("doc"), words(F.col("text")).alias("words"))
    items = checkpointed(benchmark_items(benchmark, window))
    terms = counted_small(items.select(F.explode("item_words").alias("term")).distinct())
    counts = counted_small(term_counts(texts, terms))
    windows = checkpointed(search_terms(items, counts))
    starting = windows.select("item", F.explode("places").alias("place")).distinct()
    spelled = items.select("item", F.posexplode("item_words").alias("place", "term"))
    needed = starting.join(spelled, ["item", "place"]).select("term")
    near = checkpointed(rarest_terms(items, counts)) if distance else None
    if near:
        needed = needed.union(near.select(F.explode("terms")))
    index = build_index(texts, counted_small(needed.distinct()))

    found = checkpointed(intersect(index, windows, items))
    # Only documents with an alignment are read again for the comparison.
    suspects = counted_small(found.select("doc").distinct())
    again = texts.join(suspects, "doc", "left_semi").dropDuplicates(["doc"])
    aligned = (found.join(counted_small(items), "item").groupBy("doc")
               .agg(F.collect_list(F.struct("item_ids", "item_words", "length", "shift", "starts")).alias("found")))

    def exact(alignment: Column) -> Column:
        at = lambda s: F.slice(F.col("words"), alignment["shift"] + s + 1, alignment["length"])
        same = F.filter(alignment["starts"], lambda s: at(s) == F.slice(alignment["item_words"], s + 1, alignment["length"]))
        return F.struct(alignment["item_ids"].alias("item_ids"), F.transform(same, lambda s: F.struct(
            (alignment["shift"] + s).alias("start"), (alignment["shift"] + s + alignment["length"]).alias("end"))).alias("spans"))

    hits = again.join(aligned, "doc").select("doc", F.filter(F.transform("found", exact), lambda a: F.size(a["spans"]) > 0).alias("hits"))
    hits = hits.where(F.size("hits") > 0).select(
        "doc", _covered(F.array_sort(F.array_distinct(F.flatten("hits.spans")))).cast("long").alias("n_hit"),
        F.array_distinct(F.flatten("hits.item_ids")).alias("item_ids"))
    if not near:
        return hits.withColumn("near_ids", F.array().cast(hits.schema["item_ids"].dataType))
    met = near_terms(index, near, distance).join(counted_small(items.select(F.col("item").alias("query"), "item_ids")), "query")
    return hits.join(met.groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_list("item_ids"))).alias("near_ids")), "doc", "full")


def document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, distance: int | None = None) -> DataFrame:
    """Every document in a struct ``row`` with ``n_words``, ``n_hit``, ``item_ids``, ``near_ids`` and ``contaminated``.

    A document counts as contaminated when at least a twentieth of its words
    lie inside benchmark windows; items that are only near do not count.  Null and empty texts have no words and are
    clean; without benchmark items all documents are clean.
    """
    hits = counted_small(benchmark_hits(docs.select("doc_id", "text"), benchmark, window, distance))
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), document_key().alias("doc"),
                        F.size(words(docs["text"])).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    listed = [F.coalesce(c, F.array().cast(hits.schema[c].dataType)).alias(c) for c in ("item_ids", "near_ids")]
    return keyed.join(hits, "doc", "left").select(
        "row", "n_words", n_hit.alias("n_hit"), *listed,
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark overlap of every document of the corpus."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), distance=WINDOW)
    ids = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), "contaminated", F.array_sort("near_ids").alias("near_items"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones, with the same columns."""
    return contamination(docs, benchmark).where("NOT contaminated").select("row.*")
