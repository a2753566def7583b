"""Nearest neighbours by inner product from tiles of an 8-bit matrix product.

Queries and candidates are dealt into blocks, and every pair of blocks is one
tile. A tile multiplies vectors rounded to 8 bits. What rounding can change is
bounded by the lengths of the rounding errors, so a candidate whose highest
possible product is below the k-th of the lowest possible ones is out. The
others are computed in full, and each query merges its tiles in a heap.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from condoledger.llm.common import checkpointed, map_rows, ship_package

# Candidates and queries of one tile.
CANDIDATES = 4096
QUERIES = 1024

# Components whose products of 8-bit numbers add up exactly in single precision.
EXACT = 1024


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Vectors as 8-bit numbers, their scale, and the lengths of the rounded vectors and of the errors."""
    scale = np.abs(vectors).max(axis=1) / 127
    scale[scale == 0] = 1  # components too small to divide by 127
    codes = np.rint(vectors / scale[:, None])
    near = codes * scale[:, None]
    return codes.astype(np.int8), scale, np.linalg.norm(near, axis=1), np.linalg.norm(vectors - near, axis=1)


def product_range(queries: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of the rounded vectors, and how far the exact ones can be from them."""
    (q, q_scale, q_length, q_error), (x, x_scale, x_length, x_error) = rounded(queries), rounded(vectors)
    product = np.zeros((len(q), len(x)))
    for at in range(0, q.shape[1], EXACT):
        product += q[:, at : at + EXACT].astype(np.float32) @ x[:, at : at + EXACT].astype(np.float32).T
    product *= q_scale[:, None] * x_scale
    error = q_error[:, None] * (x_length + x_error) + q_length[:, None] * x_error
    return product, error + 1e-9 * (q_length[:, None] * x_length + error)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Row by row, added up in the order of the components, so that equal vectors have equal products."""
    total = np.zeros(len(left))
    for a, b in zip(left.T, right.T):
        total += a * b
    return total


def best_in_tile(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, candidate and exact product of each query's k nearest, nearest first, ties to smaller ids.

    ``own`` holds the place of the query's own row among the candidates, or -1.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        product, error = product_range(queries, vectors)
        least = product - error
        asked = np.flatnonzero(own >= 0)
        least[asked, own[asked]] = -np.inf
        least = np.where(np.isnan(least), -np.inf, least)
        bar = np.partition(least, -k, axis=1)[:, -k] if least.shape[1] >= k else np.full(len(least), -np.inf)
        left = ~(product + error < bar[:, None])  # what overflows stays
        left[asked, own[asked]] = False
        query, found = np.nonzero(left)
        score = inner_products(queries[query], vectors[found])
    order = np.lexsort((ids[found], -score, query))
    query, found, score = query[order], found[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], found[place < k], score[place < k]


def usable_vector(vector: Column) -> Column:
    """Whether a vector has finite components only, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def merged(found: DataFrame, k: int) -> DataFrame:
    """Merge the tiles' lists of each query: a heap holds its k best so far, whatever the number of tiles."""

    def best(tiles: Iterator[tuple]) -> list[tuple]:
        near = ((-score, vec_id, query_id) for _, query_id, scores, ids in tiles for score, vec_id in zip(scores, ids))
        return [(query_id, rank, vec_id, -score) for rank, (score, vec_id, query_id) in enumerate(heapq.nsmallest(k, near), 1)]

    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        lists = chain.from_iterable(zip(*(b[c].to_pylist() for c in ("query_row", "query_id", "scores", "ids"))) for b in batches)
        queries = (best(tiles) for _, tiles in groupby(lists, itemgetter(0)))
        kinds = {"query_id": pa.int64(), "rank": pa.int32(), "vec_id": pa.int64(), "score": pa.float64()}
        while some := list(chain.from_iterable(islice(queries, QUERIES))):
            yield {name: pa.array(c, kind) for (name, kind), c in zip(kinds.items(), zip(*some))}

    lists = found.repartition("query_row").sortWithinPartitions("query_row")
    return map_rows(lists, rows, "query_id long, rank int, vec_id long, score double")


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k nearest other rows of every query row by inner product in double precision.

    ``vectors`` has vec_id and embedding. Returns query_id, rank from 1,
    vec_id and score, ties to the smaller vec_id; no neighbour is missed.
    Rows without an id and vectors that are null or zero, or have null or
    non-finite components, take no part; vectors are compared with those of equal length only. Rows that
    repeat an id are rows of their own.
    """
    whole = F.transform("embedding", lambda x: x.cast("double"))
    rows = checkpointed(vectors.where(usable_vector(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"), F.size("embedding").alias("size")))
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    chunks, blocks = total // CANDIDATES + 1, asked // QUERIES + 1
    block = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("row", "vec_id", "v", "size", block(chunks).alias("chunk"), every(blocks).alias("block"))
    queries = rows.where("is_query").select("row", "vec_id", "v", "size", block(blocks).alias("block"), every(chunks).alias("chunk"))

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        query, found, score = np.array([], np.int64), np.array([], np.int64), np.array([])
        if len(asked) and len(given):
            matrix = lambda t: t["v"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
            places = {row: i for i, row in enumerate(given["row"].to_pylist())}
            own = np.array([places.get(row, -1) for row in asked["row"].to_pylist()])
            query, found, score = best_in_tile(matrix(asked), matrix(given), given["vec_id"].to_numpy(), own, k)
        which, start = np.unique(query, return_index=True)
        lists = lambda values: pa.ListArray.from_arrays(pa.array([*start, len(query)], pa.int32()), pa.array(values))
        found_ids = given["vec_id"].to_numpy()[found]
        return pa.table([asked["row"].to_numpy()[which], asked["vec_id"].to_numpy()[which], lists(score), lists(found_ids)],
                        ["query_row", "query_id", "scores", "ids"])

    ship_package(vectors.sparkSession)
    keys = ["size", "chunk", "block"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(
        search, "query_row long, query_id long, scores array<double>, ids array<long>")
    return merged(found, k)
