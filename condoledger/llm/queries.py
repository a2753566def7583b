"""The corpus operations with production settings, each over the tables of a folder.

Every function takes the session and the folder that holds ``documents``,
``embeddings`` and ``pages`` (Parquet), reads its table whole and returns one
row per record or piece, with checksums in place of texts and token ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from condoledger.llm import (
    bpe, divergence, infill, lattice, links, packing, quality, search, sharding, simhash, suffixes, tiles,
)
from condoledger.llm.common import map_rows

TOKENIZER = "byte_bpe_50k.json"

URL_RULES = (
    links.Rule("org", "/", "allow"),
    links.Rule("example.org", "/es/", "block"),
    links.Rule("example.org", "/en/1", "block"),
    links.Rule("com", "/fr/", "allow"),
    links.Rule("com", "/de/", "block"),
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_source(folder: str | None = None) -> str:
    """The text of the tokenizer file in a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences of 1024 tokens."""
    pieces = packing.pack_documents(read(spark, folder, "documents"), tokenizer_source())

    def check(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            yield {n: packing.piece_checksum(c) if n == "ids" else c for n, c in b.items()}

    return map_rows(
        pieces.select("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"), check,
        "doc_id long, start long, length long, ids long, doc_tokens long, sequence_id long, offset long",
    ).withColumnRenamed("ids", "ids_crc32")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash."""
    return simhash.near_duplicates(read(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score, toxicity and decision for all documents."""
    judged = quality.classify_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return judged.select("record.doc_id", "keep", "score", "toxicity", "vote_posterior")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents on 40 equal shards by their key, and where they go with one more."""
    return sharding.shard_documents(read(spark, folder, "documents"), [1.0] * 40).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL by the rules and the links between hosts."""
    pages = read(spark, folder, "pages")
    return links.judge_urls(pages, links.host_edges(pages), URL_RULES)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of all documents' token ids and of the text decoded from them."""
    coded = bpe.encode_documents(read(spark, folder, "documents").withColumn("doc_id", F.col("doc_id").cast("long")), tokenizer_source())
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of all documents without the passages of 200 bytes and more that repeat."""
    kept = suffixes.remove_repeats(read(spark, folder, "documents"))
    return kept.select("record.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every 50th vector."""
    return search.top_k(read(spark, folder, "embeddings"), F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False)))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all vectors with equal labels."""
    return lattice.near_duplicate_vectors(read(spark, folder, "embeddings"))


def audited_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language diverge in their words."""
    return divergence.audit_sources(read(spark, folder, "documents"))


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every 20th vector."""
    return tiles.nearest_vectors(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of all documents as fill-in-middle examples and of the texts restored from them."""
    made = infill.fill_in_middle(read(spark, folder, "documents"))
    checksum = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", checksum(F.col("output")).alias("output_sha256"),
        checksum(infill.restored_text(F.col("output"), F.col("form"))).alias("restored_sha256"))
