"""Overdue debt per unit, and which invoices the reports leave out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from condoledger.functions import rules
from condoledger.operators.ledger import billing_ledger
from condoledger.operators.matching import exact_name_matches, name_matches
from condoledger.schema import BOLETO_COLUMNS, BillingTables

REPORTED = "reported"
# Why an invoice is missing from the reports, in the order in which reasons apply.
OUTCOMES = (
    "null_status", "excluded_status", "not_settled_nor_open", "no_account_line",
    "unknown_condominium", "unknown_unit", "not_selected", REPORTED,
)


def notice_lines(
    tables: BillingTables,
    keys: DataFrame,
    as_of: dt.date,
    fine: Decimal = Decimal("0.02"),
    monthly_interest: Decimal = Decimal("0.01"),
) -> DataFrame:
    """One row per overdue invoice of the selected condominiums: what it owes as of a day.

    Interest is simple and counted by the day, a month having 30. Fine and
    interest are rounded to cents per invoice.
    """
    selected = exact_name_matches(tables.condominios, keys).select("IDCond", "Resumo").distinct()
    overdue = rules.is_open() & F.col("Valor").isNotNull() & (F.to_date("DataVencimento") < F.lit(as_of))
    days = F.datediff(F.lit(as_of), F.to_date("DataVencimento"))
    # The quotient keeps nine decimal places, enough to tell which side of half a cent it is on.
    interest = F.col("Valor") * days.cast("decimal(7,0)") * F.lit(monthly_interest) / F.lit(Decimal(30))
    return billing_ledger(tables, selected, overdue).distinct().select(
        "IDCond", "NumLoja", F.col("Resumo").alias("Condominio"), "NossoNumCNAB", "MesReferencia", "DataVencimento",
        days.alias("days_late"), "Valor",
        rules.cents(F.col("Valor") * F.lit(fine)).alias("fine"), rules.cents(interest).alias("interest"))


def notice_totals(lines: DataFrame) -> DataFrame:
    """One row per unit with the sums of its notice lines."""
    sums = lines.groupBy("IDCond", "NumLoja").agg(
        F.min("Condominio").alias("Condominio"), F.count("*").alias("invoices"),
        *(rules.money_sum(F.col(c)).alias(name) for c, name in (("Valor", "principal"), ("fine", "fine"), ("interest", "interest"))))
    return sums.withColumn("total", rules.cents(F.col("principal") + F.col("fine") + F.col("interest")))


def invoice_outcomes(tables: BillingTables, keys: DataFrame) -> DataFrame:
    """Every invoice row with its outcome: reported, or the first reason why not.

    How far an invoice gets is decided by its best account line. Condominiums
    and units are looked up once per distinct pair that the lines name, so a
    large condominium's lines are spread over its units.
    """
    condos = tables.condominios.select("IDCond").distinct().withColumn("known", F.lit(True))
    selected = name_matches(tables.condominios, keys).select("IDCond").distinct().withColumn("selected", F.lit(True))
    units = tables.lojas.select("IDCond", "NumLoja").distinct().withColumn("unit", F.lit(True))
    places = (
        tables.contas.select("IDCond", "NumLoja").distinct()
        .join(condos.join(selected, "IDCond", "left"), "IDCond").join(units, ["IDCond", "NumLoja"], "left")
        .select(F.col("IDCond").alias("condo"), F.col("NumLoja").alias("place"),
                F.when(F.col("unit") & F.col("selected"), 7).when(F.col("unit"), 6).otherwise(5).alias("reached"))
    )
    same = (F.col("IDCond") == F.col("condo")) & F.col("NumLoja").eqNullSafe(F.col("place"))
    best = tables.contas.join(places, same, "left").groupBy("NossoNumCNAB").agg(F.max(F.coalesce("reached", F.lit(4))).alias("reached"))
    number = (
        F.when(F.col("Situacao").isNull(), 0)
        .when(rules.excluded(), 1)
        .when(~(rules.settled() | rules.is_open()), 2)
        .otherwise(F.coalesce("reached", F.lit(3)))
    )
    outcome = F.element_at(F.array(*map(F.lit, OUTCOMES)), number + 1)
    return tables.boleto.join(best, "NossoNumCNAB", "left").select(outcome.alias("outcome"), *BOLETO_COLUMNS)
