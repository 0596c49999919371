"""Exact top-k inner-product search by the threshold algorithm.

Candidates are dealt into blocks by a hash of their id.  Within a block every
dimension has a list of candidates sorted by that component.  A query walks all
lists from its good end at the same pace, scores what it meets in full, and
stops once the sum of the components at its present depth cannot beat its kth
best score.  Blocks answer on their own; the best k of their answers are the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
QUERY_ROWS = 1024
_FIRST_DEPTH = 32

TOP_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * CAST(x AS DOUBLE))) AS v
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(list_inner_product(q.v, c.v) AS BIGINT) AS score
    FROM whole q JOIN whole c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def quantised(vector: Column, steps: int = 1024) -> Column:
    """Components as whole steps; null for a vector that is null or holds a null or non-finite component."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def best_in_block(vectors: np.ndarray, ids: np.ndarray, order: np.ndarray, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
    """The (id, score) of the query's k best rows of a block, ties to smaller ids.

    ``order`` sorts each column of ``vectors`` upwards.  The query's ``own`` id is left out.
    """
    used = np.flatnonzero(query)
    n, met = len(ids), np.zeros(len(ids), bool)
    down = query[used] > 0
    found, scores = np.empty(0, np.int64), np.empty(0)
    at, depth = 0, _FIRST_DEPTH
    while at < n:
        if len(used):
            to = min(depth, n)
            new = np.unique(np.concatenate((order[n - to:n - at, used[down]].ravel(), order[at:to, used[~down]].ravel())))
            new = new[~met[new]]
        else:  # all scores are 0
            to, new = n, np.arange(n)
        met[new] = True
        new = new[ids[new] != own]
        found, scores = np.concatenate((found, new)), np.concatenate((scores, vectors[new] @ query))
        best = np.lexsort((ids[found], -scores))[:k]
        found, scores = found[best], scores[best]
        if to < n and len(found) == k:
            edge = np.where(down, vectors[order[n - to, used], used], vectors[order[to - 1, used], used])
            if edge @ query[used] < scores[-1]:
                break
        at, depth = to, depth * 2
    return [(int(ids[i]), int(s)) for i, s in zip(found, scores)]


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the k best other rows for each row that ``is_query`` names.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers).  Null vectors
    and ids take no part; shorter vectors count as filled up with zeros.
    Repeated ids each count as a candidate, a repeated query is asked once.
    Each task holds about ``block_rows`` candidates and ``query_rows`` queries.
    """
    rows = vectors.where("vector IS NOT NULL AND vec_id IS NOT NULL").select(
        "vec_id", F.col("vector").cast("array<double>").alias("vector"), is_query.alias("asks"))
    n, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, chunks = max(1, -(-n // block_rows)), max(1, -(-n_queries // query_rows))
    dealt = lambda parts, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).cast("int")
    candidates = rows.select("vec_id", "vector", F.lit(False).alias("asks"), dealt(blocks, 1).alias("block"),
                             F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
    queries = rows.where("asks").dropDuplicates(["vec_id"]).select(
        "vec_id", "vector", "asks", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), dealt(chunks, 2).alias("chunk"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        width = max(map(len, group["vector"]))
        matrix = np.zeros((len(group), width))
        for row, vector in zip(matrix, group["vector"]):
            row[:len(vector)] = vector
        asks, ids = group["asks"].to_numpy(bool), group["vec_id"].to_numpy(np.int64)
        block, block_ids = matrix[~asks], ids[~asks]
        order = np.argsort(block, axis=0)
        found = [(q, i, s) for q, v in zip(ids[asks], matrix[asks])
                 for i, s in best_in_block(block, block_ids, order, v, q, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    near = candidates.union(queries).groupBy("block", "chunk").applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth stored embedding among all others."""
    stored = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_k(stored.select("vec_id", quantised(F.col("embedding")).alias("vector")), F.col("vec_id") % 100 == 0)
