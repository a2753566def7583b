"""Structured Streaming jobs over the invoice change feed.

The feed lands as Parquet files; each job reads it with ``readStream`` and
keeps its progress in a checkpoint folder. A micro-batch is appended to a
change log (see :mod:`condoledger.streaming.logs`), and the job's table
follows from that log alone. So late and repeated rows are harmless, and a
stop and a restart from the checkpoint give the same result as one
uninterrupted run. Besides its table, a job emits the rows that each
micro-batch has changed: new balances, alerts raised and alerts taken back.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from condoledger.functions.rules import cents
from condoledger.operators.changes import OP_DELETE, OP_UPDATE, dedup_changes, latest_changes, merge_changes
from condoledger.schema import BOLETO_CHANGES, STATUS_OPEN
from condoledger.streaming import logs

# ------------------------------------------------------------------ source


def change_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The change feed as a stream of the Parquet files in ``folder``.

    ``file_glob`` narrows the files (for a folder shared with other tables);
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(BOLETO_CHANGES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(writer, available_now: bool = True):
    """Start a stream; with ``available_now`` process what is there and stop."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


# ----------------------------------------------------------------- change logs


def run_merge_stream(changes: DataFrame, log_path: str, checkpoint: str, available_now: bool = True):
    """Append each micro-batch's latest change per invoice to a log, which is folded to one row per invoice."""

    def append(batch: DataFrame, batch_id: int) -> None:
        logs.append(latest_changes(batch), batch_id, log_path)
        logs.fold(batch.sparkSession, log_path, latest_changes)

    writer = changes.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def current_invoices(spark: SparkSession, boleto: DataFrame, log_path: str) -> DataFrame:
    """The maintained invoice table: the extract merged with the change log."""
    return merge_changes(boleto, logs.read(spark, log_path))


def run_table_stream(
    changes: DataFrame,
    output: str,
    checkpoint: str,
    table: Callable[[DataFrame], DataFrame],
    keys: list[str],
    merge: Callable[[DataFrame], DataFrame],
    available_now: bool = True,
):
    """Maintain a table that follows from all changes so far, and emit what each micro-batch changes in it.

    ``merge`` reduces the log to what ``table`` needs of it: the batch before
    it is appended, and the whole log when it is folded. ``logs.published``
    reads the newest table, ``logs.updates`` the changed rows batch by batch.
    """
    log_path = posixpath.join(output, "log")

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        logs.append(merge(batch), batch_id, log_path)
        logs.fold(spark, log_path, merge)
        logs.publish(table(logs.read(spark, log_path)), batch_id, output, keys)

    writer = changes.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


# --------------------------------------------------------- daily collections


def daily_collections(changes: DataFrame) -> DataFrame:
    """Payments, invoices paid and amount per payment day.

    Each change counts once, with the values of its first delivered copy,
    however often and late it is delivered.
    """
    payments = dedup_changes(changes).where((F.col("op") == OP_UPDATE) & F.col("DataPagamento").isNotNull())
    by_invoice = payments.groupBy(F.to_date("DataPagamento").alias("pay_date"), "NossoNumCNAB").agg(
        F.count("*").alias("payments"), F.sum("ValorPagamento").alias("amount"))
    return by_invoice.groupBy("pay_date").agg(
        F.sum("payments").alias("payments"), F.count("*").alias("invoices"),
        cents(F.coalesce(F.sum("amount"), F.lit(0))).alias("amount"))


def run_daily_collections(changes: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Maintain the daily collections below ``output``; late payments update past days."""
    return run_table_stream(changes, output, checkpoint, daily_collections, ["pay_date"], dedup_changes, available_now)


# ------------------------------------------------- open balance and alerts


def _units(contas: DataFrame) -> DataFrame:
    """The units that each invoice belongs to."""
    named = F.col("IDCond").isNotNull() & F.col("NumLoja").isNotNull()
    return contas.where(named).select("NossoNumCNAB", "IDCond", "NumLoja").distinct()


def _open() -> Column:
    status = F.coalesce(F.col("Situacao") == STATUS_OPEN, F.lit(False))
    return (F.col("op") != OP_DELETE) & status & F.col("DataPagamento").isNull()


def open_balances(changes: DataFrame, contas: DataFrame) -> DataFrame:
    """Open invoices and amount per unit still owing, by the latest change of each invoice."""
    return (
        latest_changes(changes).where(_open())
        .join(_units(contas), "NossoNumCNAB")
        .groupBy("IDCond", "NumLoja")
        .agg(F.count("*").alias("open_invoices"), cents(F.coalesce(F.sum("Valor"), F.lit(0))).alias("open_amount"))
    )


def run_open_balances(changes: DataFrame, contas: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Maintain the open balance of each unit below ``output``."""
    table = lambda log: open_balances(log, contas)
    return run_table_stream(changes, output, checkpoint, table, ["IDCond", "NumLoja"], latest_changes, available_now)


def overdue_alerts(changes: DataFrame, contas: DataFrame) -> DataFrame:
    """One alert per invoice, and unit, that was open past its due date.

    A version of an invoice holds from its commit to the commit of the next
    one; the latest holds until the newest commit of all. The first version
    that is open and holds past its due date raises the alert, at the due
    date or, if later, at its own commit. So the alerts depend on the changes
    alone: not on how they were cut into files, and a payment that arrives
    late takes back an alert that it shows to be wrong.
    """
    clock = changes.agg(F.max("changed_at").alias("clock"))
    versions = Window.partitionBy("NossoNumCNAB").orderBy("change_seq")
    overdue = (
        dedup_changes(changes)
        .withColumn("until", F.lead("changed_at").over(versions))
        .where(_open() & F.col("DataVencimento").isNotNull())
        .withColumn("alerted_at", F.greatest("DataVencimento", "changed_at"))
        .join(F.broadcast(clock), F.col("alerted_at") < F.coalesce("until", "clock"))
    )
    columns = ["change_seq", "DataVencimento", "Valor", "alerted_at"]
    first = overdue.groupBy("NossoNumCNAB").agg(F.min_by(F.struct(*columns), "change_seq").alias("alert"))
    return (
        first.select("NossoNumCNAB", "alert.*")
        .join(_units(contas), "NossoNumCNAB", "left")
        .select("NossoNumCNAB", "IDCond", "NumLoja", *columns)
    )


def run_overdue_alerts(changes: DataFrame, contas: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Maintain the overdue alerts below ``output``.

    Each batch emits the alerts that it raises, because the newest commit has
    passed a due date, and with ``removed`` set those that it takes back.
    """
    table = lambda log: overdue_alerts(log, contas)
    keys = ["NossoNumCNAB", "IDCond", "NumLoja"]
    return run_table_stream(changes, output, checkpoint, table, keys, dedup_changes, available_now)
