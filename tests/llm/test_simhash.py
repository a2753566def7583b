"""One document of each near-duplicate group stays."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from condoledger.llm import simhash


def test_documents_stay_when_half_of_their_key_is_equal(spark, monkeypatch):
    texts = ["a quick brown fox", "seven old wizards", None, "a quick brown fox", "", "river banks at dawn", "a quick brown fox"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(1, texts[1], "x"), (None, "no id at all here", "x"), (None, "a quick brown fox", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, key string")
    want = Counter([rows[0], rows[1], rows[2], rows[5], rows[8]])
    assert Counter(map(tuple, simhash.unique_documents(docs).collect())) == want
    own = simhash.row_key

    def colliding():  # made up: the first hash is the same for all rows
        return F.struct(F.lit(7).cast("long").alias("a"), own().getField("b").alias("b")).alias("key")

    monkeypatch.setattr(simhash, "row_key", colliding)
    assert Counter(map(tuple, simhash.unique_documents(docs).collect())) == want
