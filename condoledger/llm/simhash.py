"""SimHash fingerprints and near-duplicate groups by pigeonring filtering.

A fingerprint is seen as a ring of m segments. If two fingerprints differ in
at most d bits, some chain of consecutive segments exists in which the first
l segments differ in at most l * d / m bits, for every l. The segments whose
budget is below one bit must be equal, which gives the join key (nearly half
of the bits for an odd m); the rest of the chain prunes the candidates
before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from condoledger.llm.common import checkpointed, connected_components, map_rows

BITS = 64


def fingerprint(text: str | None, width: int = 3) -> int:
    """SimHash of a text's word shingles.

    Words are separated by ASCII white space, A-Z count as a-z. Fewer words
    than ``width`` make one shingle; no word at all gives 0. A bit is set if
    it is set in over half of the shingles' XXH64 (seed 42).
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width))) if len(words) >= width else [words]
    count = max(1, len(words) - width + 1)
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(42)), "<u8", count)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """Return doc_id, key (see ``row_key``) and fingerprint (a signed 64-bit number) of every document."""

    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), width) for t in batch["text"]), "<u8", len(batch["text"]))
            yield {"doc_id": batch["doc_id"], "key": batch["key"], "fingerprint": pa.array(values.view("<i8"))}

    kinds = "doc_id long, key struct<a: bigint, b: bigint>, fingerprint long"
    return map_rows(docs.select(F.col("doc_id").cast("long"), "text", row_key()), rows, kinds)


def row_key() -> Column:
    """Two hashes of doc_id and text: with 64 bits alone, billions of rows would have pairs with one key."""
    return F.struct(*(F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), "text").alias(n) for seed, n in enumerate("ab"))).alias("key")


def _ring(segments: int) -> list[int]:
    """Each segment's bits as a mask."""
    cuts = [BITS * i // segments for i in range(segments + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def close_pairs(values: DataFrame, distance: int = 2, segments: int = 7, crowded: int = 200) -> DataFrame:
    """Links between distinct ``fingerprint`` values that join all those within ``distance`` bits.

    Keys that more than ``crowded`` values share are not compared in pairs.
    For them, two values within 2k bits have a neighbour within k bits in
    common, so each value is linked to the smallest value that shares one of
    its neighbours. That links the same components with work in proportion
    to the values. (For an odd distance the step applies to distance - 1 and
    such keys are compared in pairs as well.)
    """
    ring = _ring(segments)

    def chain(start: int, length: int) -> int:
        return _signed(sum(ring[(start + i) % segments] for i in range(length)))

    equal = (segments - 1) // distance if distance else segments  # segments with a budget below one bit
    keyed = values.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(i).alias("start"), F.col("fingerprint").bitwiseAND(F.lit(chain(i, equal))).alias("part"))
        for i in range(segments)))).alias("key"))
    crowds = keyed.groupBy("key").count().where(F.col("count") > crowded).select("key", F.lit(True).alias("crowd"))
    keyed = checkpointed(keyed.join(crowds, "key", "left"))
    spread = distance % 2 == 0
    few = keyed.where("crowd IS NULL") if spread else keyed
    differ = F.col("a").bitwiseXOR(F.col("b"))
    within = F.bit_count(differ) <= distance
    for length in range(equal + 1, segments):
        masks = F.element_at(F.array(*(F.lit(chain(i, length)) for i in range(segments))), F.col("key.start") + 1)
        within = (F.bit_count(differ.bitwiseAND(masks)) <= length * distance // segments) & within
    pairs = (
        few.select("key", F.col("fingerprint").alias("a"))
        .join(few.select("key", F.col("fingerprint").alias("b")), "key")
        .where((F.col("a") < F.col("b")) & within)
        .select("a", "b")
    )
    if not spread:
        return pairs.distinct()
    near = F.array(F.lit(0), *(F.lit(_signed(1 << i)) for i in range(BITS)))
    many = keyed.where("crowd").select("fingerprint", F.col("fingerprint").alias("near")).distinct()
    for _ in range(distance // 2):
        many = many.select("fingerprint", F.explode(F.transform(near, lambda x: F.col("near").bitwiseXOR(x))).alias("near")).distinct()
    least = many.groupBy("near").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("last")).where("a < last")
    stars = many.join(least, "near").where("fingerprint > a").select("a", F.col("fingerprint").alias("b"))
    return pairs.unionByName(stars).distinct()


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by differences of at most ``distance`` bits.

    Returns doc_id, fingerprint (16 hexadecimal digits), component_id (the
    smallest doc_id of the group), the document's key and its group. Null
    texts count as empty, repeated rows stay, other columns are ignored. A
    group without any doc_id has a null component_id.
    """
    prints = checkpointed(fingerprints(docs, width))
    values = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    groups = connected_components(close_pairs(values.select("fingerprint"), distance))
    values = values.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    least = values.groupBy("component").agg(F.min("least").alias("component_id"))
    named = values.join(least, "component").select("fingerprint", "component_id", F.col("component").alias("group"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "key", "group")


def unique_documents(docs: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest doc_id; all columns stay."""
    stay = near_duplicates(docs, width, distance).groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")).select(F.col("first.key").alias("key"))
    records = docs.select(row_key(), F.struct("*").alias("record"))
    return records.join(stay, "key", "left_semi").dropDuplicates(["key"]).select("record.*")
