"""Resolve control-list keys to condominiums.

Two selections exist and both are kept:

* substring selection (per-entry reports): the lower-cased name contains the
  key, where '%' in a key matches any run of characters and '_' any single
  character, and every other character is literal;
* exact selection (portfolio report): the lower-cased name, with trailing
  spaces removed, equals the key.

Exact selection is an equi-join. Substring selection would be a nested-loop
join of every key against every name; instead keys and names meet through
an index of short substrings ("grams"): each name lists its distinct grams
of length 1 to ``GRAM``, each key picks the rarest gram of its literal text,
and only names carrying that gram are tested with ``LIKE``. Any name that
contains the key contains all of the key's literal grams, so the result is
exact. Keys made only of wildcards constrain nothing but the name's length
and are joined through the distinct name lengths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longest gram in the substring index.
GRAM = 3


def _like_pattern(key: Column) -> Column:
    """LIKE pattern for 'name contains key': backslash is literal, % and _ are wildcards."""
    escaped = F.replace(key, F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.lit("%"), escaped, F.lit("%"))


def _named(condos: DataFrame, case_sensitive: bool = False) -> DataFrame:
    name = F.col("Resumo") if case_sensitive else F.lower(F.col("Resumo"))
    return condos.where(F.col("Resumo").isNotNull()).select("IDCond", "Resumo", name.alias("lname"))


def _grams_of(text: Column, lengths: range) -> Column:
    """All substrings of ``text`` whose length is in ``lengths``, as an array."""
    n = F.length(text)

    def of_length(g: int) -> Column:
        starts = F.sequence(F.lit(1), n - g + 1)
        grams = F.transform(starts, lambda i: F.substring(text, i, g))
        return F.when(n >= g, grams).otherwise(F.array().cast("array<string>"))

    return F.array_distinct(F.flatten(F.array(*[of_length(g) for g in lengths])))


def _key_grams(key: Column) -> Column:
    """Grams a matching name must contain: from each literal run of the key,
    its grams of length GRAM, or the whole run when it is shorter."""
    segments = F.filter(F.split(key, "[%_]"), lambda s: F.length(s) > 0)
    per_segment = F.transform(
        segments,
        lambda s: F.when(
            F.length(s) >= GRAM,
            F.transform(
                F.sequence(F.lit(1), F.length(s) - GRAM + 1),
                lambda i: F.substring(s, i, GRAM),
            ),
        ).otherwise(F.array(s)),
    )
    return F.array_distinct(F.flatten(per_segment))


def name_matches(condos: DataFrame, keys: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """(report_key, IDCond, Resumo) for every name containing an active key.

    Names are lower-cased to meet the lower-cased keys, unless
    ``case_sensitive`` (keys then keep their case too).
    """
    names = _named(condos, case_sensitive)
    name_grams = names.select(
        "IDCond", "Resumo", "lname", F.explode(_grams_of(F.col("lname"), range(1, GRAM + 1))).alias("gram")
    )
    gram_counts = name_grams.groupBy("gram").agg(F.count(F.lit(1)).alias("names"))

    key_grams = keys.select("report_key", _key_grams(F.col("report_key")).alias("grams"))

    # Keys with literal text: probe the index with their rarest gram.
    probes = (
        key_grams.where(F.size("grams") > 0)
        .select("report_key", F.explode("grams").alias("gram"))
        .join(gram_counts, "gram", "left")
        .groupBy("report_key")
        .agg(F.min_by("gram", F.coalesce(F.col("names"), F.lit(0))).alias("gram"))
    )
    literal = probes.join(name_grams, "gram").where(
        F.like(F.col("lname"), _like_pattern(F.col("report_key")))
    )

    # Keys of wildcards only: '%' any run, '_' one character each, so they
    # match exactly the names at least as long as their '_' count.
    wild = key_grams.where(F.size("grams") == 0).select(
        "report_key",
        (F.length("report_key") - F.length(F.replace(F.col("report_key"), F.lit("_"), F.lit("")))).alias(
            "min_len"
        ),
    )
    lengths = names.select(F.length("lname").alias("len")).distinct()
    wild_hits = (
        wild.join(lengths, F.col("len") >= F.col("min_len"))
        .join(names.withColumn("len", F.length("lname")), "len")
    )

    cols = ["report_key", "IDCond", "Resumo"]
    return literal.select(*cols).unionByName(wild_hits.select(*cols))


def exact_name_matches(
    condos: DataFrame, keys: DataFrame, case_sensitive: bool = False
) -> DataFrame:
    """(report_key, IDCond, Resumo) for every name equal to an active key,
    compared with trailing spaces removed and lower-cased unless
    ``case_sensitive``."""
    trimmed = F.rtrim(F.col("Resumo"))
    name = trimmed if case_sensitive else F.lower(trimmed)
    names = condos.where(F.col("Resumo").isNotNull()).select(
        "IDCond", "Resumo", name.alias("report_key")
    )
    return names.join(keys.select("report_key"), "report_key").select(
        "report_key", "IDCond", "Resumo"
    )


def report_key_overlaps(matches: DataFrame) -> DataFrame:
    """Condominiums selected by two or more distinct keys, with those keys sorted."""
    return (
        matches.select("IDCond", "Resumo", "report_key")
        .distinct()
        .groupBy("IDCond", "Resumo")
        .agg(
            F.count(F.lit(1)).alias("keys"),
            F.sort_array(F.collect_list("report_key")).alias("report_keys"),
        )
        .where(F.col("keys") >= 2)
        .orderBy("IDCond")
    )
