"""Near-duplicate embeddings by E8 lattice hashing.

Each table projects the unit vectors to eight dimensions and decodes them to
the nearest point of the E8 lattice. A vector also enters the cells of the
next nearest lattice points. Vectors that share a cell are compared by
cosine.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from condoledger.llm.common import checkpointed, connected_components, map_rows
from condoledger.llm.search import finite_vector

# Hash tables, cells per table that a vector enters, and lattice units per
# unit of distance: vectors at cosine 0.98 lie 0.2 apart.
TABLES = 5
PROBES = 3
SCALE = 2.5
# Vectors of a cell that one task compares with as many others.
BLOCK = 2048


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of E8."""
    whole = [[(i == a) * s + (i == b) * t for i in range(8)] for a, b in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    half = [p for p in product((0.5, -0.5), repeat=8) if sum(p) % 2 == 0]
    return np.array(whole + half)


SHORTEST = _shortest()


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row of eight numbers."""

    def even(y: np.ndarray) -> np.ndarray:
        near = np.rint(y)
        rest = y - near
        odd = near.sum(axis=1) % 2 != 0
        worst = np.abs(rest).argmax(axis=1)[odd]
        near[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def cells(unit: np.ndarray, seed: int = 8) -> np.ndarray:
    """Hashes of the lattice cells that each unit vector enters, PROBES for each table in turn."""
    random = np.random.default_rng([seed, unit.shape[1]])
    weights = random.integers(1, 1 << 62, (TABLES, 8), dtype=np.int64) | 1
    out = []
    for table in range(TABLES):
        x = unit @ random.normal(size=(unit.shape[1], 8)) * SCALE / np.sqrt(8)
        near = nearest_point(x)
        next_ = np.argsort(-((x - near) @ SHORTEST.T), axis=1, kind="stable")[:, : PROBES - 1]
        points = np.concatenate([near[:, None], near[:, None] + SHORTEST[next_]], axis=1)
        hashed = ((2 * points).astype(np.int64) * weights[table]).sum(axis=2)
        out.append(hashed ^ (hashed >> 29))
    return np.concatenate(out, axis=1)


def _unit(vectors: pa.Array) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def compare(unit: np.ndarray, copies: np.ndarray, cell: int, one: np.ndarray, other: np.ndarray, cosine: float):
    """Links between two blocks of a cell: the linked copies of each vector, and its smallest reachable position.

    A pair that shares several cells counts in the smallest of them only.
    """
    links, label = np.zeros(len(unit), np.int64), np.arange(len(unit))
    pairs = []
    for at in range(0, len(one), 512):
        a = one[at : at + 512]
        i, j = np.nonzero(unit[a] @ unit[other].T >= cosine)
        i, j = a[i], other[j]
        i, j = (i[i < j], j[i < j]) if one is other else (i, j)
        if len(i):
            pairs.append((i, j))
            linked, places = np.unique(np.concatenate([i, j]), return_inverse=True)
            hashes, (x_at, y_at) = cells(unit[linked]), places.reshape(2, -1)
        for cut in range(0, len(i), 1 << 16):
            p, q = i[cut : cut + (1 << 16)], j[cut : cut + (1 << 16)]
            least = np.full(len(p), np.iinfo(np.int64).max)
            for t in range(0, hashes.shape[1], PROBES):
                x, y = hashes[x_at[cut : cut + (1 << 16)], t : t + PROBES], hashes[y_at[cut : cut + (1 << 16)], t : t + PROBES]
                common = (x[:, :, None] == y[:, None, :]).any(axis=2)
                least = np.minimum(least, np.where(common, x, np.iinfo(np.int64).max).min(axis=1))
            own = least == cell
            np.add.at(links, p[own], copies[q[own]])
            np.add.at(links, q[own], copies[p[own]])
    if not pairs:
        return links, label
    i, j = (np.concatenate(x) for x in zip(*pairs))
    while (label[i] != label[j]).any():
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = label[label]
    return links, label


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Returns vec_id, n_links (vectors linked directly), component_id (smallest
    vec_id reachable) and kept (vec_id is component_id) for every row. Rows
    with a null label, and vectors that are null, zero or hold null or
    non-finite components, link with nothing. Equal vectors are compared
    once; crowded cells are split into blocks.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    good = F.col("label").isNotNull() & finite_vector(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    distinct = checkpointed(rows.where(good).groupBy("label", "embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least"))).withColumn("node", F.monotonically_increasing_id())

    def hashed(batches):
        for b in batches:
            size = b["embedding"].value_lengths().to_numpy()
            for n in np.unique(size):
                mask = pa.array(size == n)
                nodes = b["node"].filter(mask).to_numpy()
                found = cells(_unit(b["embedding"].filter(mask)))
                yield {"node": np.repeat(nodes, found.shape[1]), "label": np.repeat(b["label"].filter(mask).to_numpy(), found.shape[1]), "cell": found.ravel()}

    kind = vectors.schema["label"].dataType.simpleString()
    entered = map_rows(distinct.select("node", "label", "embedding"), hashed, f"node long, label {kind}, cell long").distinct()
    entered = checkpointed(entered)
    shared = entered.groupBy("label", "cell").count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    met = (
        entered.join(shared, ["label", "cell"]).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "cell", "own", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
        .join(distinct, "node")
        .withColumn("size", F.size("embedding"))
    )

    def verify(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("node").combine_chunks()
        mine, nodes = group["own"].to_numpy(), group["node"].to_numpy()
        one, other = np.flatnonzero(mine == key[2].as_py()), np.flatnonzero(mine == key[3].as_py())
        other = one if key[2].as_py() == key[3].as_py() else other
        links, label = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        if len(one) and len(other):
            links, label = compare(_unit(group["embedding"].chunk(0)), group["copies"].to_numpy(), key[1].as_py(), one, other, cosine)
        keep = (links > 0) | (label != np.arange(len(nodes)))
        return pa.table({"node": nodes[keep], "links": links[keep], "to": nodes[label[keep]]})

    found = checkpointed(met.groupBy("label", "cell", "one", "two", "size").applyInArrow(verify, "node long, links long, to long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("to").alias("b")))
    named = distinct.join(links, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least, "component").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = rows.where(~good).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = rows.where(good).join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
