"""The risk that invoices stay unpaid, learned from what was known at earlier months.

Every invoice is described by its unit's history as of the morning of the
month in which it falls due: how many earlier invoices were still unpaid,
and what part of all earlier ones was paid late or not at all. The default
rate of past invoices with the same description is the risk. Histories and
rates are whole counts, so equal inputs always give equal risks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from condoledger.functions.rules import is_open, month_index, paid

# Days after the due date by which an invoice must be paid.
GRACE_DAYS = 90

# Unpaid invoices told apart, and parts of a whole for the share of trouble.
MOST_UNPAID, PARTS = 6, 10

# Past invoices that a coarser rate counts for when a finer one rests on few.
WEIGHT = 20

UNIT = ["IDCond", "NumLoja"]


def billed_lines(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per invoice, unit and month of its due date, with what ``as_of``'s morning knew.

    ``month`` numbers the due month, ``due`` is the last due date in it,
    ``paid_on`` the first payment known by ``as_of`` and ``late`` whether it came after
    the due date. ``defaulted`` is the outcome, later payments included.
    """
    due, payment = F.to_date("DataVencimento"), F.to_date("DataPagamento")
    known = F.when(payment < F.lit(as_of), payment)
    rows = ledger.where(F.col("DataVencimento").isNotNull() & (paid() | is_open()))
    return rows.groupBy("NossoNumCNAB", *UNIT, month_index(due).alias("month")).agg(
        F.max(due).alias("due"), F.min(known).alias("paid_on"), F.coalesce(F.bool_and(known > due), F.lit(False)).alias("late"),
        (~F.bool_or(F.coalesce(payment <= F.date_add(due, GRACE_DAYS), F.lit(False)))).alias("defaulted"))


def unit_history(lines: DataFrame) -> DataFrame:
    """What each unit had been billed, owed and paid late by the first morning of each month."""
    paid_month = F.greatest("month", month_index(F.col("paid_on")))
    event = lambda month, billed, unpaid, late: F.struct(
        month.alias("month"), F.lit(billed).alias("billed"), F.lit(unpaid).alias("unpaid"), late.cast("int").alias("late"))
    nothing = F.lit(0)
    events = lines.select(*UNIT, F.inline(F.array(
        event(F.col("month"), 0, 0, nothing),
        event(F.col("month") + 1, 1, 1, nothing),
        event(F.when(F.col("paid_on").isNotNull(), paid_month + 1), 0, -1, F.col("late")))))
    so_far = Window.partitionBy(*UNIT).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    counts = ["billed", "unpaid", "late"]
    monthly = events.where("month IS NOT NULL").groupBy(*UNIT, "month").agg(*(F.sum(c).alias(c) for c in counts))
    return monthly.select(*UNIT, "month", *(F.sum(c).over(so_far).alias(c) for c in counts))


def default_risk(ledger: DataFrame, as_of: dt.date = dt.date(2025, 11, 1), tasks: int | None = None) -> DataFrame:
    """Risk and outcome of every invoice and unit due in the month that starts on ``as_of``.

    ``ledger`` holds distinct ledger rows. Only invoices whose days of grace had ended by
    ``as_of`` teach. Units without a history get the rate of such units. ``tasks``
    is the number of tasks among which units are dealt, Spark's own choice if None.
    """
    deal = lambda rows, *by: rows.repartition(*([tasks] if tasks else []), *by)
    lines, monthly = billed_lines(ledger, as_of), [*UNIT, "month"]
    history = unit_history(deal(lines, *UNIT))
    described = deal(lines.drop("late"), *monthly).join(deal(history, *monthly), monthly).select(
        "NossoNumCNAB", *UNIT, "month", "due", "defaulted",
        F.least("unpaid", F.lit(MOST_UNPAID)).alias("owing"),
        F.when(F.col("billed") > 0, F.floor(PARTS * (F.col("unpaid") + F.col("late")) / F.col("billed"))).otherwise(-1).alias("trouble"))

    past = described.where(F.date_add("due", GRACE_DAYS) < F.lit(as_of))
    rates = past.groupBy("owing", "trouble").agg(F.count("*").alias("n"), F.count_if("defaulted").alias("bad"))
    coarse = rates.groupBy("owing").agg(F.sum("n").alias("n_owing"), F.sum("bad").alias("bad_owing"))
    whole = rates.agg(((F.coalesce(F.sum("bad"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("rate"))
    blended = lambda bad, n, rate: (F.coalesce(bad, F.lit(0)) + WEIGHT * rate) / (F.coalesce(n, F.lit(0)) + WEIGHT)

    month = as_of.year * 12 + as_of.month - 1
    scored = (
        described.where(F.col("month") == month)
        .join(F.broadcast(rates), ["owing", "trouble"], "left")
        .join(F.broadcast(coarse), "owing", "left")
        .crossJoin(F.broadcast(whole))  # one row
    )
    return scored.select("NossoNumCNAB", *UNIT, blended("bad", "n", blended("bad_owing", "n_owing", F.col("rate"))).alias("risk"), "defaulted")
