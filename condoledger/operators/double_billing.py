"""Charges that a unit was probably billed twice.

A band join on due date and amount: both are cut into steps as wide as the
band, so that matching rows lie in the same step or in neighbouring ones. A
unit with many invoices is thereby spread over its steps, and only rows that
are close in both respects meet.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIT = ["IDCond", "NumLoja"]
STEPS = ["day_step", "sign", "amount_step"]


def double_billed(ledger: DataFrame, max_days: int = 5, max_difference: Decimal = Decimal("0.01")) -> DataFrame:
    """Pairs of a unit's invoices due within ``max_days`` for nearly the same amount.

    Amounts differ by at most ``max_difference`` of the larger one. Returns
    the invoice numbers in text order, the fewest days between matching rows
    and whether both have been paid.
    """
    width = -math.log(1 - float(max_difference)) + 1e-6  # a little wider than the band, for rounding
    due = F.to_date("DataVencimento")
    rows = (
        ledger.where(due.isNotNull() & F.col("Valor").isNotNull())
        .groupBy(*UNIT, "NossoNumCNAB", due.alias("due"), "Valor")
        .agg(F.bool_or(F.col("DataPagamento").isNotNull()).alias("paid"))
        .withColumn("day_step", F.floor(F.unix_date("due") / (max_days + 1)))
        .withColumn("sign", F.signum(F.col("Valor").cast("double")).cast("int"))
        .withColumn("amount_step", F.coalesce(F.floor(F.ln(F.abs("Valor").cast("double")) / width), F.lit(0)))
    )
    near = lambda c: F.explode(F.array(*(F.col(c) + i for i in (-1, 0, 1)))).alias(c)
    named = lambda side: [F.struct("NossoNumCNAB", "due", "Valor", "paid").alias(side)]
    first = rows.select(*UNIT, *STEPS, *named("a"))
    second = rows.select(*UNIT, near("day_step"), "sign", "amount_step", *named("b")).select(
        *UNIT, "day_step", "sign", near("amount_step"), "b")
    days = F.abs(F.datediff("a.due", "b.due"))
    larger = F.greatest(F.abs("a.Valor"), F.abs("b.Valor"))
    matches = first.join(second, [*UNIT, *STEPS]).where(
        (F.col("a.NossoNumCNAB") < F.col("b.NossoNumCNAB")) & (days <= max_days)
        & (F.abs(F.col("a.Valor") - F.col("b.Valor")) <= larger * F.lit(max_difference)))
    return matches.groupBy(*UNIT, F.col("a.NossoNumCNAB").alias("first_invoice"), F.col("b.NossoNumCNAB").alias("second_invoice")).agg(
        F.min(days).alias("days_apart"), (F.bool_or("a.paid") & F.bool_or("b.paid")).alias("both_paid"))
