"""Account lines whose unit number is mistyped.

Unit numbers are compared in a plain form, without white space, case and
leading zeros. Repairs are worked out once per spelling of a unit, however
many account lines carry it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPAIRED, AMBIGUOUS, UNKNOWN = "repaired", "ambiguous", "unknown"
UNIT = ["IDCond", "NumLoja"]


def plain_unit(number: Column) -> Column:
    """A unit number without spaces, tabs, line breaks, case and leading zeros; null if nothing is left."""
    text = F.lower(F.translate(number, " \t\r\n", ""))
    return F.nullif(F.regexp_replace(text, r"(?s)^0+(?=.)", ""), F.lit(""))


def unit_repairs(contas: DataFrame, lojas: DataFrame) -> DataFrame:
    """Every (IDCond, NumLoja) of account lines that is no unit, with ``outcome`` and ``new_unit``."""
    broken = contas.select(*UNIT).distinct().join(lojas.select(*UNIT).distinct(), UNIT, "left_anti")
    candidates = (
        lojas.select(*UNIT).distinct().groupBy("IDCond", plain_unit(F.col("NumLoja")).alias("plain"))
        .agg(F.count("NumLoja").alias("units"), F.min("NumLoja").alias("unit"))
    )
    units = F.coalesce("units", F.lit(0))
    return broken.withColumn("plain", plain_unit(F.col("NumLoja"))).join(candidates, ["IDCond", "plain"], "left").select(
        *UNIT, F.when(units == 1, REPAIRED).when(units > 1, AMBIGUOUS).otherwise(UNKNOWN).alias("outcome"),
        F.when(units == 1, F.col("unit")).alias("new_unit"))


def broken_lines(contas: DataFrame, repairs: DataFrame) -> DataFrame:
    """One row per distinct account line that names no unit, with the rows that carry it."""
    lines = contas.groupBy("NossoNumCNAB", *UNIT).agg(F.count("*").alias("lines")).alias("l")
    same = F.col("l.IDCond").eqNullSafe(F.col("r.IDCond")) & F.col("l.NumLoja").eqNullSafe(F.col("r.NumLoja"))
    return lines.join(repairs.alias("r"), same).select("l.*", "outcome", "new_unit")


def repaired_lines(contas: DataFrame, repairs: DataFrame) -> DataFrame:
    """All account lines, repeats included, with the unit number corrected where one unit fits."""
    known = repairs.where(F.col("outcome") == REPAIRED).select(*UNIT, "new_unit")
    return contas.join(known, UNIT, "left").withColumn("NumLoja", F.coalesce("new_unit", "NumLoja")).select(*contas.columns)
