"""Folding a landed change log into the invoice table, one month after the other.

Each round writes a whole new table, ``round=<yyyyMM>``. Readers take the
newest round that has finished, so they see the old table or the new one. A
round keeps the change that each row comes from, and deleted invoices as
rows with ``op`` D, so that a late change never overrides a newer one. The
months that a finished round covers are never read from the log again. A
rerun after a stop starts at the first month without a finished round.

The rounds that are still to do differ little from each other, so all their
rows are worked out at once, each with the rounds in which it holds. A round
then only picks its rows and writes them.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from condoledger.functions.rules import cents, is_open
from condoledger.operators.changes import OP_DELETE
from condoledger.plans.sinks import finished_folders
from condoledger.schema import BOLETO_COLUMNS
from condoledger.session import fresh_work_dir

SOURCE_COLUMNS = ["change_seq", "loaded_at", "op"]


def land_change_log(changes: DataFrame, log_path: str) -> None:
    """Write changes below ``log_path``, one folder for each month in which they were loaded."""
    month = F.date_format("loaded_at", "yyyyMM").cast("int").alias("month")
    changes.select("*", month).write.mode("overwrite").partitionBy("month").parquet(log_path)


def round_rows(table: DataFrame, changes: DataFrame, months: Sequence[int]) -> DataFrame:
    """The rows of the table after each of ``months``, with the rounds in which they hold.

    ``table`` is the one before the first of them. A row holds from round number
    ``since`` on and before round number ``until``. Invoices that no change has
    touched keep all their rows.
    """
    columns = [*BOLETO_COLUMNS, *SOURCE_COLUMNS]
    number = (F.array_position(F.array(*map(F.lit, months)), F.col("month")) - 1).cast("int")
    known = table.where("change_seq IS NOT NULL").select(*columns, F.lit(0).alias("since"))
    rows = known.unionByName(changes.select(*columns, number.alias("since")))
    # As in latest_changes: the highest change_seq, and of its copies the first delivered one.
    change = F.struct((-F.col("change_seq")).alias("order"), "loaded_at", "op", "change_seq", *(c for c in BOLETO_COLUMNS if c != "NossoNumCNAB"))
    latest = rows.select("NossoNumCNAB", "since", change.alias("change")).groupBy("NossoNumCNAB", "since").agg(F.min("change").alias("change"))
    by_round = Window.partitionBy("NossoNumCNAB").orderBy("since")
    changed = latest.select(
        "NossoNumCNAB", "since", F.coalesce(F.lead("since").over(by_round), F.lit(len(months))).alias("until"),
        F.min("change").over(by_round.rowsBetween(Window.unboundedPreceding, 0)).alias("change"))
    first = latest.groupBy("NossoNumCNAB").agg(F.min("since").alias("until"))
    untouched = table.where("change_seq IS NULL").join(first, "NossoNumCNAB", "left").withColumn("since", F.lit(0)).na.fill(len(months), ["until"])
    columns += ["since", "until"]
    return untouched.where("until > 0").select(columns).unionByName(changed.select("NossoNumCNAB", "since", "until", "change.*").select(columns))


def fold_changes(rows: DataFrame, number: int) -> DataFrame:
    """The table after one round, from the rows of :func:`round_rows`."""
    return rows.where((F.col("since") <= number) & (F.col("until") > number)).select(*BOLETO_COLUMNS, *SOURCE_COLUMNS)


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The invoices of the newest finished round."""
    return spark.read.parquet(max(finished_folders(spark, root, "round"))[1]).where(_exists()).select(BOLETO_COLUMNS)


def _exists() -> F.Column:
    return F.coalesce(F.col("op") != OP_DELETE, F.lit(True))


def compact_change_log(spark: SparkSession, boleto: DataFrame, log_path: str, root: str) -> DataFrame:
    """Fold every month of the log that has no finished round yet, then describe all rounds.

    Returns month, changes (rows folded in, copies included), invoices (rows
    of the table afterwards) and open_amount.
    """
    log = spark.read.parquet(log_path)
    months = [r.month for r in log.select("month").distinct().orderBy("month").collect()]  # one per month
    done = dict(finished_folders(spark, root, "round"))
    finished = len(list(takewhile(lambda month: month in done, months)))
    missing = months[finished:]
    if missing:
        table = spark.read.parquet(done[months[finished - 1]]) if finished else boleto.select(
            "*", *(F.lit(None).cast(log.schema[c].dataType).alias(c) for c in SOURCE_COLUMNS))
        landed = fresh_work_dir(spark, "compaction_rows")
        round_rows(table, log.where(F.col("month").isin(missing)), missing).write.parquet(landed)
        rows = spark.read.parquet(landed)
        for number, month in enumerate(missing):
            done[month] = posixpath.join(root, f"round={month}")
            fold_changes(rows, number).write.mode("overwrite").parquet(done[month])

    folded = log.groupBy("month").agg(F.count("*").alias("changes"))
    open_amount = cents(F.coalesce(F.sum(F.when(is_open(), F.col("Valor"))), F.lit(0)))
    tables = (
        spark.read.option("basePath", root).parquet(*(done[m] for m in months)).where(_exists())
        .groupBy(F.col("round").alias("month")).agg(F.count("*").alias("invoices"), open_amount.alias("open_amount"))
    )
    name = F.concat_ws("-", F.substring(F.col("month").cast("string"), 1, 4), F.substring(F.col("month").cast("string"), 5, 2))
    rounds = folded.join(tables, "month", "left").na.fill(0, ["invoices", "open_amount"])
    return rounds.select(name.alias("month"), "changes", "invoices", "open_amount")
