"""Portfolio analytics over the whole billing ledger (no control list).

All of these start from the distinct ledger: rows equal in all ten ledger
columns count once, so repeated account lines and repeated unit rows do not
inflate counts or amounts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from condoledger.functions.rules import (
    cents,
    days_between,
    is_open,
    money_sum,
    paid,
    parsed_month,
    month_index,
    ratio,
    raw_difference,
    year_month,
)

DEFAULT_AS_OF = dt.date(2026, 3, 1)

# Aging buckets: upper bound of days overdue (inclusive) and label, in order.
AGING_BUCKETS = [(0, "not_due"), (30, "1-30"), (60, "31-60"), (90, "61-90"), (180, "91-180")]
AGING_OVERFLOW = "181+"
AGING_UNKNOWN = "unknown"

# Quantiles reported by the quantile queries, and the sketch accuracy
# (relative rank error about 1 / accuracy).
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def monthly_collections(ledger: DataFrame) -> DataFrame:
    """Per condominium and payment month: paid rows, amount paid, interest."""
    diff = raw_difference()
    return (
        ledger.where(paid())
        .groupBy("IDCond", year_month(F.col("DataPagamento")).alias("pay_month"))
        .agg(
            F.count(F.lit(1)).alias("paid_invoices"),
            money_sum(F.col("ValorPagamento")).alias("amount_paid"),
            money_sum(F.when(diff > 0, diff)).alias("interest"),
        )
        .orderBy("IDCond", "pay_month")
    )


def open_by_reference_month(ledger: DataFrame) -> DataFrame:
    """Per condominium and billing month: open rows, units and amount still open."""
    per_unit = (
        ledger.where(is_open())
        .groupBy("IDCond", "MesReferencia", "NumLoja")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("Valor").alias("amount"))
    )
    return (
        per_unit.groupBy("IDCond", "MesReferencia")
        .agg(
            F.sum("n").cast("bigint").alias("open_invoices"),
            F.count("NumLoja").alias("units"),
            money_sum(F.col("amount")).alias("open_amount"),
        )
        .orderBy("IDCond", "MesReferencia")
    )


def aging_bucket(days: F.Column) -> F.Column:
    expr = F.when(days.isNull(), F.lit(AGING_UNKNOWN))
    for upper, label in AGING_BUCKETS:
        expr = expr.when(days <= upper, F.lit(label))
    return expr.otherwise(F.lit(AGING_OVERFLOW))


def delinquency_aging(ledger: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per unit with open rows: count, amount, oldest due date, days overdue, bucket."""
    aging = (
        ledger.where(is_open())
        .groupBy("IDCond", "NumLoja")
        .agg(
            F.count(F.lit(1)).alias("open_invoices"),
            cents(F.sum("Valor")).alias("open_amount"),
            F.min("DataVencimento").alias("oldest_due"),
        )
        .withColumn("days_overdue", days_between(F.lit(as_of), F.col("oldest_due")))
    )
    return aging.withColumn("bucket", aging_bucket(F.col("days_overdue")))


def top_delinquent_units(aging: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` units owing the most, ranked; ties by condominium then unit.

    The limit is applied as a distributed top-k, so only ``n`` rows per
    partition travel to the final ranking.
    """
    order = [F.desc("open_amount"), F.asc("IDCond"), F.asc("NumLoja")]
    top = aging.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "IDCond",
        "NumLoja",
        "open_invoices",
        "open_amount",
        "oldest_due",
        "days_overdue",
        "bucket",
    ).orderBy("rank")


def _unit_flags(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("IDCond", "NumLoja").agg(F.bool_or(is_open()).alias("has_open"))


def worst_condominiums(ledger: DataFrame, condos: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` condominiums with the highest share of delinquent units."""
    per_condo = (
        _unit_flags(ledger)
        .groupBy("IDCond")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.count_if("has_open").alias("delinquent_units"),
        )
        .withColumn("rate", ratio(F.col("delinquent_units"), F.col("units")))
    )
    order = [F.desc("rate"), F.desc("delinquent_units"), F.asc("IDCond")]
    top = per_condo.orderBy(*order).limit(n)
    return (
        top.join(condos.select("IDCond", "Resumo"), "IDCond", "left")
        .select(
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            "IDCond",
            "Resumo",
            "units",
            "delinquent_units",
            "rate",
        )
        .orderBy("rank")
    )


def chronic_delinquent_units(ledger: DataFrame, min_run: int = 3) -> DataFrame:
    """Units whose open billing months form a run of ``min_run`` or more consecutive months.

    Months are first made distinct per unit, which bounds every window
    partition by the calendar, however many rows a unit has. Runs are found
    as islands: within a run, month index minus row number is constant.
    """
    months = (
        ledger.where(is_open())
        .select("IDCond", "NumLoja", parsed_month(F.col("MesReferencia")).alias("month"))
        .where(F.col("month").isNotNull())
        .distinct()
        .withColumn("idx", month_index(F.col("month")))
    )
    by_unit = Window.partitionBy("IDCond", "NumLoja").orderBy("idx")
    runs = (
        months.withColumn("island", F.col("idx") - F.row_number().over(by_unit))
        .groupBy("IDCond", "NumLoja", "island")
        .agg(
            F.count(F.lit(1)).alias("length"),
            F.min("month").alias("start"),
            F.max("month").alias("end"),
        )
    )
    best = runs.groupBy("IDCond", "NumLoja").agg(
        F.min(F.struct((-F.col("length")).alias("neg"), "start", "end")).alias("best"),
        F.sum("length").alias("open_months"),
    )
    return (
        best.where(-F.col("best.neg") >= min_run)
        .select(
            "IDCond",
            "NumLoja",
            (-F.col("best.neg")).cast("int").alias("longest_run"),
            year_month(F.col("best.start")).alias("run_start"),
            year_month(F.col("best.end")).alias("run_end"),
            F.col("open_months").cast("int").alias("open_months"),
        )
        .orderBy("IDCond", "NumLoja")
    )


def _late_rows(ledger: DataFrame) -> DataFrame:
    return ledger.where(
        F.col("DataPagamento").isNotNull() & F.col("DataVencimento").isNotNull()
    ).withColumn("days_late", days_between(F.col("DataPagamento"), F.col("DataVencimento")))


def late_payment_stats(ledger: DataFrame) -> DataFrame:
    """Per condominium: paid rows, rows paid after the due date, mean days late, late share."""
    late = F.col("days_late") > 0
    return (
        _late_rows(ledger)
        .groupBy("IDCond")
        .agg(
            F.count(F.lit(1)).alias("paid_invoices"),
            F.count_if(late).alias("late_invoices"),
            F.avg(F.when(late, F.col("days_late"))).alias("avg_days_late"),
        )
        .withColumn("late_share", ratio(F.col("late_invoices"), F.col("paid_invoices")))
        .orderBy("IDCond")
    )


def collection_rate_by_due_month(ledger: DataFrame) -> DataFrame:
    """Per condominium and due month: billed, collected and the collection rate."""
    rows = ledger.where(F.col("Valor").isNotNull() & F.col("DataVencimento").isNotNull())
    sums = rows.groupBy("IDCond", year_month(F.col("DataVencimento")).alias("due_month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("Valor").alias("billed_raw"),
        F.coalesce(F.sum(F.when(paid(), F.col("Valor"))), F.lit(0)).alias("collected_raw"),
    )
    return (
        sums.select(
            "IDCond",
            "due_month",
            "invoices",
            cents(F.col("billed_raw")).alias("billed"),
            cents(F.col("collected_raw")).alias("collected"),
            ratio(F.col("collected_raw"), F.col("billed_raw")).alias("collection_rate"),
        )
        .orderBy("IDCond", "due_month")
    )


# Days after the due date by which the collection curve measures payment.
CURVE_DAYS = (0, 30, 60, 90)


def collection_curve(ledger: DataFrame) -> DataFrame:
    """Per condominium and due month: billed amount and how much of it was
    paid by the due date and within 30, 60 and 90 days after it.

    Amounts are billed values of the invoices paid in each window (calendar
    dates), cumulative, so the curve shows how fast a month's billing turns
    into cash.
    """
    rows = ledger.where(F.col("Valor").isNotNull() & F.col("DataVencimento").isNotNull())
    days = days_between(F.col("DataPagamento"), F.col("DataVencimento"))
    names = ["paid_by_due"] + [f"paid_within_{d}" for d in CURVE_DAYS[1:]]
    windows = [
        money_sum(F.when(F.col("DataPagamento").isNotNull() & (days <= d), F.col("Valor"))).alias(name)
        for d, name in zip(CURVE_DAYS, names)
    ]
    return (
        rows.groupBy("IDCond", year_month(F.col("DataVencimento")).alias("due_month"))
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            money_sum(F.col("Valor")).alias("billed"),
            *windows,
        )
        .orderBy("IDCond", "due_month")
    )


def open_balance_history(
    ledger: DataFrame, first: str = "2018-01", last: str = "2026-02"
) -> DataFrame:
    """Month-end overdue receivables per condominium, rebuilt from dates.

    A row is overdue at the end of month M when it fell due in or before M
    and was paid after M, or is still unpaid with status 10. Each row is
    therefore overdue over one contiguous range of months; it contributes
    +1 where its range starts and -1 where it ends, and a running sum per
    condominium over the months turns those changes into month-end balances.
    Work is proportional to rows plus condominiums times months, never rows
    times months.
    """
    lo = int(first[:4]) * 12 + int(first[5:7]) - 1
    hi = int(last[:4]) * 12 + int(last[5:7]) - 1
    due_idx = month_index(F.col("DataVencimento"))
    paid_idx = month_index(F.col("DataPagamento"))
    start = F.greatest(due_idx, F.lit(lo))
    # First month (exclusive end) in which the row is no longer overdue.
    stop = F.when(
        F.col("DataPagamento").isNotNull(), F.least(paid_idx, F.lit(hi + 1))
    ).when(F.col("Situacao") == 10, F.lit(hi + 1))
    ranged = ledger.where(F.col("DataVencimento").isNotNull()).select(
        "IDCond",
        start.alias("start"),
        stop.alias("stop"),
        F.col("Valor"),
        F.col("Valor").isNotNull().cast("int").alias("valued"),
    ).where(F.col("stop") > F.col("start"))
    zero = F.lit(0).cast(ranged.schema["Valor"].dataType)
    events = ranged.select(
        "IDCond",
        F.explode(
            F.array(
                F.struct(
                    F.col("start").alias("idx"),
                    F.lit(1).alias("n"),
                    F.coalesce(F.col("Valor"), zero).alias("amount"),
                    F.col("valued").alias("valued"),
                ),
                F.struct(
                    F.col("stop").alias("idx"),
                    F.lit(-1).alias("n"),
                    (-F.coalesce(F.col("Valor"), zero)).alias("amount"),
                    (-F.col("valued")).alias("valued"),
                ),
            )
        ).alias("e"),
    ).select("IDCond", "e.*").where(F.col("idx") <= hi)
    deltas = events.groupBy("IDCond", "idx").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.sum("valued").alias("valued")
    )
    # Every month from a condominium's first change to the window's end.
    span = deltas.groupBy("IDCond").agg(F.min("idx").alias("from_idx"))
    months = span.select(
        "IDCond", F.explode(F.sequence(F.col("from_idx"), F.lit(hi))).alias("idx")
    )
    running = Window.partitionBy("IDCond").orderBy("idx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = months.join(deltas, ["IDCond", "idx"], "left").select(
        "IDCond",
        "idx",
        F.sum(F.coalesce(F.col("n"), F.lit(0))).over(running).alias("overdue"),
        F.sum(F.coalesce(F.col("amount"), zero)).over(running).alias("amount"),
        F.sum(F.coalesce(F.col("valued"), F.lit(0))).over(running).alias("valued"),
    )
    month = F.make_date(
        (F.col("idx") / 12).cast("int"), (F.col("idx") % 12 + 1).cast("int"), F.lit(1)
    )
    return (
        filled.where(F.col("overdue") > 0)
        .select(
            "IDCond",
            year_month(month).alias("month"),
            F.col("overdue").cast("bigint").alias("overdue_invoices"),
            F.when(F.col("valued") > 0, cents(F.col("amount"))).alias("overdue_amount"),
        )
        .orderBy("IDCond", "month")
    )


def unit_payment_profile(ledger: DataFrame) -> DataFrame:
    """Per unit over its whole history: invoices, on time, late, open, due-date span."""
    days = days_between(F.col("DataPagamento"), F.col("DataVencimento"))
    on_time = paid() & (days <= 0)
    late = paid() & F.col("DataVencimento").isNotNull() & (days > 0)
    return (
        ledger.groupBy("IDCond", "NumLoja")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.count_if(paid()).alias("paid"),
            F.count_if(F.coalesce(on_time, F.lit(False))).alias("on_time"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
            F.count_if(is_open()).alias("open"),
            money_sum(F.when(is_open(), F.col("Valor"))).alias("open_amount"),
            F.min("DataVencimento").alias("first_due"),
            F.max("DataVencimento").alias("last_due"),
        )
        .orderBy("IDCond", "NumLoja")
    )


def _quantiles(df: DataFrame, count_name: str, value: F.Column) -> DataFrame:
    """Per condominium: exact value count and approximate quantiles as doubles."""
    sketch = F.percentile_approx(value.cast("double"), list(QUANTILES), QUANTILE_ACCURACY)
    return (
        df.groupBy("IDCond")
        .agg(F.count(F.lit(1)).alias(count_name), sketch.alias("q"))
        .select(
            "IDCond",
            count_name,
            *[F.col("q")[i].alias(f"p{round(p * 100)}") for i, p in enumerate(QUANTILES)],
        )
        .orderBy("IDCond")
    )


def open_amount_quantiles(aging: DataFrame) -> DataFrame:
    """Approximate quantiles of unit open balances per condominium."""
    return _quantiles(aging, "units", F.col("open_amount"))


def days_late_quantiles(ledger: DataFrame) -> DataFrame:
    """Approximate quantiles of days late, over rows paid after their due date."""
    late = _late_rows(ledger).where(F.col("days_late") > 0)
    return _quantiles(late, "late_invoices", F.col("days_late"))
