"""Data-quality checks on the billing tables.

Each check explains rows the reports silently drop, multiply or misread:
invoices no account line reaches, account lines that fail a join, repeated
rows, inconsistent payment fields, billing-month formats and control-list
entries that select nothing. All are single passes or equi-joins over the
tables; none collects data to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from condoledger.functions.rules import (
    is_open,
    kept_status,
    money_sum,
    month_format,
    month_index,
    parsed_month,
)
from condoledger.schema import BOLETO_COLUMNS, STATUS_OPEN, STATUS_SETTLED

LINE_COLUMNS = ["NossoNumCNAB", "IDCond", "NumLoja"]


def invoices_without_account_line(boleto: DataFrame, contas: DataFrame) -> DataFrame:
    """Invoice numbers no account line carries, with their open rows and amount."""
    linked = contas.select("NossoNumCNAB").distinct()
    return (
        boleto.join(linked, "NossoNumCNAB", "left_anti")
        .groupBy("NossoNumCNAB")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(is_open()).alias("open_rows"),
            money_sum(F.when(is_open(), F.col("Valor"))).alias("open_amount"),
        )
        .orderBy("NossoNumCNAB")
    )


def orphan_account_lines(
    contas: DataFrame, boleto: DataFrame, condos: DataFrame, lojas: DataFrame
) -> DataFrame:
    """Distinct account lines that a report join drops, with the first reason.

    Reasons in order: 'no_invoice', 'no_condominium', 'no_unit'. Each side
    is reduced to its distinct keys before the lookup join, so repeated
    dimension rows never multiply the lines.
    """
    lines = contas.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("lines"))
    invoices = boleto.select("NossoNumCNAB").distinct().withColumn("has_invoice", F.lit(True))
    condo_ids = condos.select("IDCond").distinct().withColumn("has_condo", F.lit(True))
    units = lojas.select("IDCond", "NumLoja").distinct().withColumn("has_unit", F.lit(True))
    flagged = (
        lines.join(invoices, "NossoNumCNAB", "left")
        .join(condo_ids, "IDCond", "left")
        .join(units, ["IDCond", "NumLoja"], "left")
    )
    reason = (
        F.when(F.col("has_invoice").isNull(), F.lit("no_invoice"))
        .when(F.col("has_condo").isNull(), F.lit("no_condominium"))
        .when(F.col("has_unit").isNull(), F.lit("no_unit"))
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*LINE_COLUMNS, "reason", "lines")
        .orderBy(*LINE_COLUMNS)
    )


def duplicate_account_lines(contas: DataFrame) -> DataFrame:
    """Account lines carried by two or more rows."""
    return (
        contas.groupBy(*LINE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") >= 2)
        .orderBy(*LINE_COLUMNS)
    )


def unmatched_control_entries(keys: DataFrame, matches: DataFrame) -> DataFrame:
    """Active keys that select no condominium by substring."""
    return (
        keys.join(matches.select("report_key").distinct(), "report_key", "left_anti")
        .select("report_key", "entries")
        .orderBy("report_key")
    )


def namesake_condominiums(condos: DataFrame) -> DataFrame:
    """Names shared by several condominiums up to case and surrounding spaces."""
    return (
        condos.where(F.col("Resumo").isNotNull())
        .withColumn("name_key", F.lower(F.trim(F.col("Resumo"))))
        .groupBy("name_key")
        .agg(
            F.count_distinct("IDCond").alias("condominiums"),
            F.count_distinct("Resumo").alias("spellings"),
            F.min("IDCond").alias("min_id"),
            F.max("IDCond").alias("max_id"),
        )
        .where(F.col("condominiums") >= 2)
        .orderBy("name_key")
    )


# Payment anomaly kinds, in reporting order, with the predicate of each.
def _anomaly_kinds():
    date, amount = F.col("DataPagamento"), F.col("ValorPagamento")
    status = F.col("Situacao")
    return [
        ("date_without_amount", date.isNotNull() & amount.isNull()),
        ("amount_without_date", amount.isNotNull() & date.isNull()),
        ("settled_with_open_code", (status == STATUS_OPEN) & date.isNotNull() & amount.isNotNull()),
        ("settled_code_without_payment", (status == STATUS_SETTLED) & date.isNull()),
        ("null_status", status.isNull()),
        ("null_amount", F.col("Valor").isNull()),
        ("null_month", F.col("MesReferencia").isNull()),
    ]


def _unpivot_counts(totals: DataFrame, labels: list[str], label_name: str, fields: list[str]) -> DataFrame:
    """One row per label from one row of per-label aggregate columns, in label order."""
    entries = F.array(
        *[
            F.struct(
                F.lit(label).alias(label_name),
                *[F.col(f"{i}_{field}").alias(field) for field in fields],
            )
            for i, label in enumerate(labels)
        ]
    )
    return totals.select(F.posexplode(entries).alias("pos", "e")).orderBy("pos").select("e.*")


def payment_anomalies(boleto: DataFrame) -> DataFrame:
    """Rows and billed amount per anomaly kind; every kind is always listed."""
    kinds = _anomaly_kinds()
    aggs = []
    for i, (_, predicate) in enumerate(kinds):
        hit = F.coalesce(predicate, F.lit(False))
        aggs.append(F.count_if(hit).alias(f"{i}_rows"))
        aggs.append(money_sum(F.when(hit, F.col("Valor"))).alias(f"{i}_amount"))
    return _unpivot_counts(boleto.agg(*aggs), [k for k, _ in kinds], "kind", ["rows", "amount"])


def duplicate_invoices(boleto: DataFrame) -> DataFrame:
    """Invoice numbers on several rows: exact repeats versus conflicting versions."""
    versions = boleto.groupBy(*BOLETO_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("NossoNumCNAB")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
        )
        .where(F.col("rows") >= 2)
        .withColumn("conflicting", F.col("versions") > 1)
        .orderBy("NossoNumCNAB")
    )


MONTH_FORMATS = ["yyyy-MM", "MM/yyyy", "null", "other"]


def reference_month_formats(boleto: DataFrame) -> DataFrame:
    """Billing-month texts by format, and how many name another month than the due date."""
    fmt = month_format(F.col("MesReferencia"))
    differs = F.coalesce(
        parsed_month(F.col("MesReferencia")) != F.trunc(F.to_date("DataVencimento"), "month"),
        F.lit(False),
    )
    aggs = []
    for i, name in enumerate(MONTH_FORMATS):
        aggs.append(F.count_if(fmt == name).alias(f"{i}_rows"))
        aggs.append(F.count_if((fmt == name) & differs).alias(f"{i}_due_month_differs"))
    return _unpivot_counts(
        boleto.agg(*aggs), MONTH_FORMATS, "format", ["rows", "due_month_differs"]
    )


def status_distribution(boleto: DataFrame) -> DataFrame:
    """Rows, billed and paid amounts per status code, and whether reports drop it."""
    return (
        boleto.groupBy("Situacao")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            money_sum(F.col("Valor")).alias("billed"),
            F.count_if(F.col("DataPagamento").isNotNull()).alias("paid_rows"),
            money_sum(F.when(F.col("DataPagamento").isNotNull(), F.col("ValorPagamento"))).alias(
                "paid_amount"
            ),
        )
        .withColumn("excluded", ~kept_status())
        .orderBy("Situacao")
    )


def units_without_invoices(lojas: DataFrame, contas: DataFrame, condos: DataFrame) -> DataFrame:
    """Units no account line reaches, with their condominium's name."""
    units = lojas.where(F.col("IDCond").isNotNull() & F.col("NumLoja").isNotNull()).distinct()
    reached = contas.select("IDCond", "NumLoja").distinct()
    return (
        units.join(reached, ["IDCond", "NumLoja"], "left_anti")
        .join(condos.select("IDCond", "Resumo"), "IDCond", "left")
        .select("IDCond", "NumLoja", "Resumo")
        .orderBy("IDCond", "NumLoja")
    )


def missing_billing_months(lojas: DataFrame, contas: DataFrame, boleto: DataFrame) -> DataFrame:
    """Months in which a unit was not billed between two billed months, one row per gap."""
    billed = boleto.select("NossoNumCNAB", month_index(parsed_month(F.col("MesReferencia"))).alias("month")).where("month is not null")
    months = (
        contas.select("NossoNumCNAB", "IDCond", "NumLoja")
        .join(lojas.select("IDCond", "NumLoja"), ["IDCond", "NumLoja"], "left_semi")
        .join(billed, "NossoNumCNAB")
        .select("IDCond", "NumLoja", "month")
        .distinct()
    )
    before = F.lag("month").over(Window.partitionBy("IDCond", "NumLoja").orderBy("month"))
    text = lambda month: F.format_string("%04d-%02d", F.floor(month / 12), month % 12 + 1)
    return months.withColumn("before", before).where("month - before > 1").select(
        "IDCond",
        "NumLoja",
        text(F.col("before") + 1).alias("gap_start"),
        text(F.col("month") - 1).alias("gap_end"),
        (F.col("month") - F.col("before") - 1).cast("int").alias("months"),
    )
