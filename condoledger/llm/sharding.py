"""Sharding by weighted rendezvous hashing, in DataFrame functions only.

Every shard draws a score from the record's key; the highest score wins.
A score depends on the key, the shard and its weight alone, so a new shard
takes records only for itself and all others stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from condoledger.llm.common import checkpointed


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) of a key; shares follow the weights. A null key is a key like any other."""
    text = F.coalesce(F.concat(F.lit("="), key.cast("string")), F.lit(""))

    def score(shard: int, weight: float) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(text, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((F.log(draw) / weight).alias("score"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*(score(i, float(w)) for i, w in enumerate(weights) if w > 0)))["shard"]


def number_slots(rows: DataFrame, shard: str, order: Sequence[str]) -> DataFrame:
    """Add ``slot``, a gapless number from 0 within each shard.

    Rows are numbered within the partition they come from, and partitions
    follow each other, so that no task holds a whole shard. Rows are written
    to the checkpoint folder once, to keep their partitions fixed.
    """
    placed = checkpointed(rows.withColumn("_part", F.spark_partition_id()))
    counts = placed.groupBy(shard, "_part").count()
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(shard, "_part").orderBy(*order)
    return (
        placed.withColumn("_row", F.row_number().over(within))
        .join(starts, [shard, "_part"])
        .withColumn("slot", (F.col("_start") + F.col("_row") - 1).cast("long"))
        .drop("_part", "_row", "_start")
    )


def shard_documents(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Place all documents on weighted shards by their doc_id.

    Returns doc_id, size (UTF-8 bytes plus 16 for the record), text_crc32,
    shard, slot and grown_shard, the shard once one more shard of average
    weight is added. A null text has no bytes; a null doc_id is a key too.
    """
    grown = [*weights, sum(weights) / len(weights)]
    text = F.coalesce(F.col("text"), F.lit(""))
    return number_slots(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).cast("long").alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), grown).alias("grown_shard"),
    ), "shard", ["doc_id", "text_crc32"])
