"""Condominiums that a control-list entry probably means although it selects none.

The least number of edits that turn an entry into some piece of a name is
found in one pass over the name, however long both are.
Only few names are compared: an entry with at most ``n`` edits is cut into
``n + 1`` parts, one of which the name must contain unchanged, and names are
looked up by the rarest gram of each part.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of an entry for each edit that is allowed, and the longest gram that names are looked up by.
LENGTH_PER_EDIT = 8
GRAM = 4


def without_accents(text: Column) -> Column:
    """Lower-cased text without combining marks, each run of white space as one space, ends trimmed."""

    def plain(values: pd.Series) -> pd.Series:
        split = (unicodedata.normalize("NFD", v.lower()) for v in values)
        return pd.Series([re.sub(r"\s+", " ", "".join(c for c in v if unicodedata.category(c)[0] != "M")).strip() for v in split], dtype=object)

    return F.pandas_udf(plain, "string")(text)


def _grams(text: Column, size: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(text) - size + 1), lambda i: F.substring(text, i, size))


def edits_into(key: str, name: str) -> int:
    """Least edits that turn the key into a piece of the name.

    For the pieces that end at each character of the name, the edits of the
    key's beginnings differ by at most one from one length to the next. The
    bits of ``more`` and ``less`` say where they rise and fall.
    """
    every, last = (1 << len(key)) - 1, 1 << len(key) >> 1
    places: dict[str, int] = {}
    for i, c in enumerate(key):
        places[c] = places.get(c, 0) | 1 << i
    more, less, edits = every, 0, len(key)
    least = edits
    for c in name:
        same = places.get(c, 0)
        kept = same | less
        across = (((same & more) + more) ^ more) | same
        up, down = less | ~(across | more) & every, more & across
        edits += bool(up & last) - bool(down & last)
        least = min(least, edits)
        up, down = up << 1 & every, down << 1 & every
        more, less = down | ~(kept | up) & every, up & kept
    return least


def _edits_into(key: Column, name: Column) -> Column:
    def edits(keys: pd.Series, names: pd.Series) -> pd.Series:
        return pd.Series([edits_into(k, n) for k, n in zip(keys, names)], dtype="int32")

    return F.pandas_udf(edits, "int")(key, name)


def suggested_condominiums(condos: DataFrame, keys: DataFrame) -> DataFrame:
    """(report_key, IDCond, Resumo, distance): for each key, the condominiums whose names come closest to containing it.

    Case, accents and white space don't count, and every character of a key
    is literal. All condominiums at the key's smallest distance are listed;
    keys without a name that is close enough are absent.
    """
    names = condos.where(F.col("Resumo").isNotNull()).select("IDCond", "Resumo").distinct().withColumn("name", without_accents(F.col("Resumo")))
    sizes = F.array(*map(F.lit, range(1, GRAM + 1)))
    name_grams = (
        names.select("name").distinct().select("name", F.explode(sizes).alias("size")).where(F.length("name") >= F.col("size"))
        .select("name", F.explode(F.array_distinct(_grams(F.col("name"), F.col("size")))).alias("gram"))
    )
    counts = name_grams.groupBy("gram").agg(F.count("*").alias("names"))

    wanted = keys.select("report_key", without_accents(F.col("report_key")).alias("key")).where("key <> ''").withColumn(
        "edits", F.floor(F.length("key") / LENGTH_PER_EDIT).cast("int"))
    bound = lambda i: F.floor(i * F.length("key") / (F.col("edits") + 1)).cast("int")
    parts = F.transform(F.sequence(F.lit(0), F.col("edits")), lambda i: F.substring(F.col("key"), bound(i) + 1, bound(i + 1) - bound(i)))
    entry = ["report_key", "key", "edits"]
    probes = (
        wanted.select(*entry, F.explode(F.array_distinct(parts)).alias("part"))
        .select(*entry, "part", F.explode(_grams(F.col("part"), F.least(F.lit(GRAM), F.length("part")))).alias("gram"))
        .join(counts, "gram", "left")
        .groupBy(*entry, "part").agg(F.min_by("gram", F.coalesce("names", F.lit(0))).alias("gram"))
    )
    close = (
        probes.join(name_grams, "gram").where(F.contains("name", "part")).select(*entry, "name").distinct()
        .withColumn("distance", _edits_into(F.col("key"), F.col("name"))).where("distance <= edits")
    )
    least = close.groupBy("report_key").agg(F.min("distance").alias("distance"))
    return close.join(least, ["report_key", "distance"]).join(names, "name").select("report_key", "IDCond", "Resumo", "distance")
