"""How payment behaviour develops: survival of unpaid invoices, moves between overdue buckets, breaks.

All functions take distinct ledger rows. Every window runs over the days or
months of one condominium or unit, after rows have been counted per day or month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from condoledger.functions.rules import is_open, month_index, paid, year_month
from condoledger.operators.analytics import DEFAULT_AS_OF, aging_bucket

CURRENT = "current"


def _month_start(index: Column) -> Column:
    return F.make_date((index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1))


def time_to_payment(ledger: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Share of a condominium's invoices still unpaid so many days after the due date.

    The product-limit estimate: invoices that are unpaid at ``as_of`` count as at risk
    for as long as they have been observed, so recent ones don't distort the share.
    """
    due, payment = F.to_date("DataVencimento"), F.to_date("DataPagamento")
    made = F.coalesce(payment < F.lit(as_of), F.lit(False))
    days = F.when(made, F.greatest(F.datediff(payment, due), F.lit(0))).otherwise(F.datediff(F.date_sub(F.lit(as_of), 1), due))
    counts = (
        ledger.where((paid() | is_open()) & (due < F.lit(as_of)))
        .groupBy("IDCond", days.alias("days")).agg(F.count("*").alias("n"), F.count_if(made).alias("paid"))
    )
    by_day = Window.partitionBy("IDCond").orderBy("days")
    at_risk = F.sum("n").over(by_day.rowsBetween(0, Window.unboundedFollowing))
    left = counts.withColumn("at_risk", at_risk).where("paid > 0")
    share = F.product(1 - F.col("paid") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return left.select("IDCond", "days", "at_risk", "paid", share.alias("unpaid_share"))


def bucket_movements(ledger: DataFrame, first: str = "2018-02", last: str = "2026-02") -> DataFrame:
    """Units by their overdue bucket at one month's end and at the next.

    Only months in which a unit is or was overdue are looked at one by one;
    the units that stay current are what is left of all units billed so far.
    """
    low, high = (int(m[:4]) * 12 + int(m[5:7]) - 1 for m in (first, last))
    unit = ["IDCond", "NumLoja"]
    due, payment = F.to_date("DataVencimento"), F.to_date("DataPagamento")
    start = month_index(due) + (due == F.last_day(due)).cast("int")
    stop = F.when(payment.isNotNull(), F.least(month_index(payment), F.lit(high + 1))).when(is_open(), F.lit(high + 1))
    rows = ledger.where(due.isNotNull())

    # Of the rows that are overdue until the same month, the one due first tells all.
    spells = (
        rows.select(*unit, due.alias("due"), F.greatest(start, F.lit(low - 1)).alias("start"), stop.alias("stop"))
        .where("start < stop").groupBy(*unit, "stop").agg(F.min("start").alias("start"), F.min("due").alias("due"))
    )
    overdue = (
        spells.select(*unit, "due", F.explode(F.sequence("start", F.col("stop") - 1)).alias("month"))
        .groupBy(*unit, "month").agg(F.min("due").alias("due"))
    )
    bucket = aging_bucket(F.datediff(F.last_day(_month_start(F.col("month"))), "due"))
    by_month = Window.partitionBy(*unit).orderBy("month")
    billed = rows.groupBy(*unit).agg(F.greatest(F.min(month_index(due)) + 1, F.lit(low)).alias("counted"))
    states = overdue.withColumn("bucket", bucket).join(billed, unit).select(
        "IDCond", "month", "bucket", "counted",
        F.when(F.lag("month").over(by_month) == F.col("month") - 1, F.lag("bucket").over(by_month)).alias("before"),
        F.coalesce(F.lead("month").over(by_month) == F.col("month") + 1, F.lit(False)).alias("goes_on"))
    move = lambda month, source, target: F.struct(month.alias("month"), source.alias("from_bucket"), target.alias("to_bucket"))
    into = move(F.col("month"), F.coalesce("before", F.lit(CURRENT)), F.col("bucket"))
    cured = F.when(~F.col("goes_on"), move(F.col("month") + 1, F.col("bucket"), F.lit(CURRENT)))
    moves = (
        states.select("IDCond", "counted", F.explode(F.array(into, cured)).alias("move")).where("move IS NOT NULL")
        .select("IDCond", "counted", "move.*").where(F.col("month").between(F.col("counted"), F.lit(high)))
        .groupBy("IDCond", "month", "from_bucket", "to_bucket").agg(F.count("*").alias("units"))
    )

    so_far = Window.partitionBy("IDCond").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    new = billed.where(F.col("counted") <= high).groupBy("IDCond", F.col("counted").alias("month")).agg(F.count("*").alias("new"))
    months = new.groupBy("IDCond").agg(F.min("month").alias("from")).select("IDCond", F.explode(F.sequence("from", F.lit(high))).alias("month"))
    all_units = months.join(new, ["IDCond", "month"], "left").select("IDCond", "month", F.sum("new").over(so_far).alias("all"))
    moved = moves.groupBy("IDCond", "month").agg(F.sum("units").alias("moved"))
    stayed = all_units.join(moved, ["IDCond", "month"], "left").select(
        "IDCond", "month", F.lit(CURRENT).alias("from_bucket"), F.lit(CURRENT).alias("to_bucket"),
        (F.col("all") - F.coalesce("moved", F.lit(0))).alias("units"))
    return moves.unionByName(stayed.where("units > 0")).withColumn("month", year_month(_month_start(F.col("month"))))


def behaviour_breaks(ledger: DataFrame, as_of: dt.date = DEFAULT_AS_OF, min_months: int = 12) -> DataFrame:
    """The month that best splits a condominium's share of punctual payments into two levels.

    ``strength`` is the part of the shares' squared deviations that the two
    means explain. Strengths within 1e-9 tie, and the earliest month wins.
    """
    due, payment = F.to_date("DataVencimento"), F.to_date("DataPagamento")
    on_time = F.coalesce(payment <= due, F.lit(False))
    shares = (
        ledger.where((paid() | is_open()) & (due < F.lit(as_of)))
        .groupBy("IDCond", F.trunc(due, "month").alias("month")).agg((F.count_if(on_time) / F.count("*")).alias("share"))
    )
    whole = Window.partitionBy("IDCond")
    earlier = whole.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    off = F.col("share") - F.col("mean")
    sums = (
        shares.withColumn("mean", F.avg("share").over(whole)).where("mean IS NOT NULL")
        .select("IDCond", "month", "mean", F.count("*").over(earlier).alias("n"), F.count("*").over(whole).alias("months"),
                F.sum(off).over(earlier).alias("before"), F.sum(off).over(whole).alias("all"), F.sum(off * off).over(whole).alias("squares"),
                (F.max("share").over(whole) > F.min("share").over(whole)).alias("varies"))
        .where(F.col("varies") & (F.col("n") >= min_months) & (F.col("months") - F.col("n") >= min_months))
    )
    rest, after = F.col("months") - F.col("n"), F.col("all") - F.col("before")
    explained = F.col("before") ** 2 / F.col("n") + after**2 / rest - F.col("all") ** 2 / F.col("months")
    splits = sums.select(
        "IDCond", "month", (F.col("mean") + F.col("before") / F.col("n")).alias("share_before"),
        (F.col("mean") + after / rest).alias("share_after"), (explained / F.col("squares")).alias("strength"))
    best = splits.withColumn("best", F.max("strength").over(whole)).where("strength >= best - 1e-9")
    found = best.groupBy("IDCond").agg(F.min(F.struct("month", "share_before", "share_after", "strength")).alias("split"))
    return found.select("IDCond", year_month(F.col("split.month")).alias("break_month"), "split.share_before", "split.share_after", "split.strength")
