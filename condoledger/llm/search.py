"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector's segments are summarised by their mean and their deviation from it.
These bound the distance of two vectors from below, and with their norms the
inner product from above. Candidates are pruned by few long segments, then by
many short ones; what survives is computed in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from condoledger.llm.common import checkpointed, ship_package

# Candidates and queries that one task compares.
CANDIDATES = 4096
QUERIES = 2048
LEVELS = (4, 16)


def finite_vector(vector: Column) -> Column:
    """Whether a vector is not null and holds finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means (scaled by the root of the length) and deviations, whose products bound inner products."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = [p.mean(axis=1) for p in parts]
    deviations = [np.sqrt(((p - m[:, None]) ** 2).sum(axis=1)) for p, m in zip(parts, means)]
    return np.stack([*(m * np.sqrt(p.shape[1]) for p, m in zip(parts, means)), *deviations], axis=1)


def best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, same: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query the positions of its k highest inner products, ties to smaller ids.

    ``same`` holds the position of the query's own row among the vectors, or -1.
    """
    levels = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in LEVELS]
    slack = 1e-6 * (1 + np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1])
    found = []
    for i, query in enumerate(queries):
        bound = levels[0][1] @ levels[0][0][i]
        if same[i] >= 0:
            bound[same[i]] = -np.inf
        first = np.argpartition(-bound, min(4 * k, len(bound) - 1))[: 4 * k + 1]
        first = first[bound[first] > -np.inf]
        exact = np.sort(vectors[first] @ query)
        least = exact[-k] - slack if len(exact) >= k else -np.finfo(float).max
        left = np.flatnonzero(bound >= least)
        for own, others in levels[1:]:
            left = left[others[left] @ own[i] >= least]
        score = vectors[left] @ query
        found.append(left[np.lexsort((ids[left], -score))[:k]])
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The k highest integer inner products of every query row with all other rows.

    ``vectors`` has vec_id and embedding; components x become floor(scale * x).
    Returns query_id, rank from 1, vec_id and score, ties to the smaller
    vec_id. Null vectors and those with null or non-finite components take no
    part; vectors are compared with those of equal length only. Rows that
    repeat an id are rows of their own. Queries and candidates meet in
    blocks, so no task holds either side whole.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = checkpointed(vectors.where(finite_vector(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), whole.alias("v"), is_query.alias("is_query")))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    chunks, blocks = -(-total // CANDIDATES) or 1, -(-asked // QUERIES) or 1
    block = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("v").alias("size")
    candidates = rows.select("vec_id", "v", "row", size, block(chunks).alias("chunk"), every(blocks).alias("block"))
    queries = rows.where("is_query").select("vec_id", "v", "row", size, block(blocks).alias("block"), every(chunks).alias("chunk"))

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        names = ["query_row", "query_id", "vec_id", "score"]
        matrix = lambda t: t["v"].combine_chunks().flatten().to_numpy().reshape(len(t), -1).astype(float)
        if not len(asked) or not len(given) or not asked["size"][0].as_py():
            return pa.table([pa.array([], pa.int64())] * 4, names)
        q, x, ids = matrix(asked), matrix(given), given["vec_id"].to_numpy()
        places = {r: i for i, r in enumerate(given["row"].to_pylist())}
        same = np.array([places.get(r, -1) for r in asked["row"].to_pylist()])
        found = best(q, x, ids, same, k)
        who, at = np.repeat(np.arange(len(q)), [len(f) for f in found]), np.concatenate(found)
        score = np.einsum("ij,ij->i", q[who], x[at]).astype(np.int64)
        return pa.table([asked["row"].to_numpy()[who], asked["vec_id"].to_numpy()[who], ids[at], score], names)

    ship_package(vectors.sparkSession)
    keys = ["size", "chunk", "block"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(
        search, "query_row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
