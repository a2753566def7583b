"""A training corpus from raw documents: filter, de-duplicate, cut repeats, pack.

Each stage takes the session, the documents that the stage before has kept
and the folder of tables, and returns what it keeps. ``run`` writes every
result to the shared checkpoint folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from condoledger import session
from condoledger.llm import packing, quality, simhash, suffixes
from condoledger.llm.queries import read, tokenizer_source


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject as badly formed or toxic."""
    return quality.classify_quality(docs, read(spark, sf_dir, "labels")).where("keep").select("record.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.unique_documents(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the passages of 200 bytes and more that repeat; cut characters go."""
    cut = suffixes.remove_repeats(docs, whole_characters=True)
    text = F.col("text").cast("string")
    columns = {c: F.col("record")[c] for c in docs.columns if c != "text"} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return cut.select(*(columns[c].alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, placed in sequences of 1024."""
    return packing.pack_documents(docs, tokenizer_source())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = session.fresh_work_dir(spark, "corpus", str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
