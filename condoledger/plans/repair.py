"""Writes a repaired account-line table beside the source, and the lines that nobody can decide."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from condoledger.operators import repairs
from condoledger.schema import CONTAS
from condoledger.sources.tables import conform


def repaired_table(spark: SparkSession, output_root: str) -> DataFrame:
    """The account lines as the last repair wrote them."""
    return conform(spark.read.schema(CONTAS).parquet(posixpath.join(output_root, "contas")), CONTAS)


def run_account_line_repair(spark: SparkSession, contas: DataFrame, lojas: DataFrame, output_root: str) -> DataFrame:
    """Repair account lines with a mistyped unit number, below ``output_root``.

    Writes ``contas``, the whole repaired table, and ``undecided_lines``,
    the lines with several possible units or none. A rerun replaces both;
    the source stays as it is, so it must not lie in either folder. Returns
    a row for every broken line.
    """
    found, lines = (posixpath.join(output_root, name) for name in ("unit_repairs", "broken_lines"))
    repairs.unit_repairs(contas, lojas).write.mode("overwrite").parquet(found)
    of_units = spark.read.parquet(found)
    repairs.broken_lines(contas, of_units).write.mode("overwrite").parquet(lines)
    broken = spark.read.parquet(lines)
    repairs.repaired_lines(contas, of_units).write.mode("overwrite").parquet(posixpath.join(output_root, "contas"))
    undecided = broken.where(F.col("outcome") != repairs.REPAIRED).drop("new_unit")
    undecided.write.mode("overwrite").parquet(posixpath.join(output_root, "undecided_lines"))
    return broken
