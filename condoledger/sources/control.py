"""Control list: which condominiums to report on.

The list is typed by hand, so keys and flags are normalised here once and
every report works from the normalised keys: a key is the entry trimmed of
spaces and lower-cased; it is active when any of its rows carries a flag
that reads as true.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from condoledger.functions.rules import normalised_key, report_slug
from condoledger.schema import CONTROL_LIST
from condoledger.sources.tables import conform

# Flag texts, trimmed and lower-cased, that switch an entry on.
TRUE_FLAGS = ("true", "1", "1.0")


def read_control(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the control list by column name from Parquet, CSV or JSON.

    Columns are picked by header name, not position, and read as text.
    """
    fmt = fmt or posixpath.splitext(path.rstrip("/"))[1].lstrip(".") or "parquet"
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "false")
    return conform(reader.load(path), CONTROL_LIST)


def control_keys(control: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """One row per normalised key: report_key, active, entries, report_slug.

    ``case_sensitive`` keeps the entry's case (spaces are still trimmed), for
    name matching that distinguishes case.
    """
    flag = F.lower(F.trim(F.col("Ativo")))
    key = F.trim(F.col("Condominio")) if case_sensitive else normalised_key(F.col("Condominio"))
    return (
        control.where(F.col("Condominio").isNotNull())
        .select(
            key.alias("report_key"),
            F.coalesce(flag.isin(*TRUE_FLAGS), F.lit(False)).alias("is_on"),
        )
        .where(F.col("report_key") != "")
        .groupBy("report_key")
        .agg(
            F.bool_or("is_on").alias("active"),
            F.count(F.lit(1)).alias("entries"),
        )
        .withColumn("report_slug", report_slug(F.col("report_key")))
    )


def active_keys(control: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """The active keys with their slug: report_key, report_slug, entries."""
    return (
        control_keys(control, case_sensitive)
        .where(F.col("active"))
        .select("report_key", "report_slug", "entries")
    )


def slug_collisions(control: DataFrame) -> DataFrame:
    """Active keys whose slug is shared with another distinct active key."""
    keys = active_keys(control)
    per_slug = keys.groupBy("report_slug").agg(F.count(F.lit(1)).alias("keys"))
    return (
        keys.join(per_slug.where(F.col("keys") > 1), "report_slug")
        .select("report_slug", "report_key", "keys")
        .orderBy("report_slug", "report_key")
    )


class SlugCollisionError(ValueError):
    """Two active keys would write to one output partition."""


def require_unique_slugs(control: DataFrame) -> None:
    """Refuse to run a report job when two active keys share a slug."""
    found = slug_collisions(control)
    clashes = found.limit(20).collect()
    if clashes:
        listed = ", ".join(f"{r.report_key!r}->{r.report_slug!r}" for r in clashes)
        raise SlugCollisionError(f"active control keys share an output slug ({found.count()} keys): {listed}")
