"""Column expressions for payment state, classification and formatting.

Every rule is a built-in Spark expression, so it runs inside whole-stage
code generation next to the scan that feeds it.

Three predicates recur and must stay distinct:

* settled: payment date and paid amount both present;
* paid: payment date present, whatever the amount;
* open: status 10 and no payment date (false for a null status).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from condoledger.schema import (
    DIFF,
    EXCLUDED_STATUSES,
    KIND_EXACT,
    KIND_OPEN,
    KIND_OVERPAID,
    KIND_UNDERPAID,
    MONEY_OUT,
    STATUS_LABEL_OPEN,
    STATUS_LABEL_OTHER,
    STATUS_LABEL_SETTLED,
    STATUS_OPEN,
    UNIT_DELINQUENT,
    UNIT_GOOD,
)

# Billing-month texts the reports understand: 'yyyy-MM' and 'MM/yyyy',
# month 01 to 12, ASCII digits, no surrounding spaces.
ISO_MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
SLASH_MONTH_PATTERN = r"^(0[1-9]|1[0-2])/[0-9]{4}\z"


def settled() -> Column:
    return F.col("DataPagamento").isNotNull() & F.col("ValorPagamento").isNotNull()


def paid() -> Column:
    return F.col("DataPagamento").isNotNull()


def is_open() -> Column:
    return F.coalesce(
        (F.col("Situacao") == STATUS_OPEN) & F.col("DataPagamento").isNull(),
        F.lit(False),
    )


def kept_status() -> Column:
    """Status codes the reports keep: not cancelled, not renegotiated, not null."""
    return F.col("Situacao").isNotNull() & ~F.col("Situacao").isin(*EXCLUDED_STATUSES)


def excluded() -> Column:
    return ~kept_status()


def raw_difference() -> Column:
    """Paid minus billed, unrounded."""
    return F.col("ValorPagamento") - F.col("Valor")


def dif_valor() -> Column:
    """Paid minus billed for settled rows, rounded half away from zero to cents."""
    return F.when(settled(), raw_difference().cast(DIFF))


def tipo_dif() -> Column:
    """Difference kind, decided on the unrounded difference, first match wins."""
    diff = raw_difference()
    return (
        F.when(~settled(), F.lit(KIND_OPEN))
        .when(diff > 0, F.lit(KIND_OVERPAID))
        .when(diff < 0, F.lit(KIND_UNDERPAID))
        .otherwise(F.lit(KIND_EXACT))
    )


def status_label() -> Column:
    return (
        F.when(settled(), F.lit(STATUS_LABEL_SETTLED))
        .when(F.col("Situacao") == STATUS_OPEN, F.lit(STATUS_LABEL_OPEN))
        .otherwise(F.lit(STATUS_LABEL_OTHER))
    )


def unit_standing(open_count: Column) -> Column:
    return F.when(open_count > 0, F.lit(UNIT_DELINQUENT)).otherwise(F.lit(UNIT_GOOD))


def day_month_year(col: Column) -> Column:
    """A date rendered as dd/MM/yyyy; null stays null."""
    return F.date_format(col, "dd/MM/yyyy")


def cents(col: Column) -> Column:
    """Round half away from zero to cents in the report money type."""
    return col.cast(MONEY_OUT)


def money_sum(col: Column) -> Column:
    """Sum ignoring nulls, 0 when empty, rounded to cents."""
    return cents(F.coalesce(F.sum(col), F.lit(0)))


def percent_ties_even(part: Column, whole: Column) -> Column:
    """100 * part / whole to two places, ties to even; null for a zero whole."""
    pct = F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)
    return F.rint(pct * F.lit(100.0)) / F.lit(100.0)


def ratio(part: Column, whole: Column) -> Column:
    """part / whole as a double, null for a zero whole."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def report_slug(key: Column) -> Column:
    """Output slug of a report key: each space becomes '_'."""
    return F.replace(key, F.lit(" "), F.lit("_"))


def normalised_key(text: Column) -> Column:
    """Control-list key: spaces trimmed at both ends, lower-cased."""
    return F.lower(F.trim(text))


def month_format(text: Column) -> Column:
    """'yyyy-MM', 'MM/yyyy', 'null' or 'other' for a billing-month text."""
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(text.rlike(ISO_MONTH_PATTERN), F.lit("yyyy-MM"))
        .when(text.rlike(SLASH_MONTH_PATTERN), F.lit("MM/yyyy"))
        .otherwise(F.lit("other"))
    )


def parsed_month(text: Column) -> Column:
    """First day of the month a billing-month text names, or null if it names none."""
    iso = F.make_date(
        F.substring(text, 1, 4).cast("int"), F.substring(text, 6, 2).cast("int"), F.lit(1)
    )
    slash = F.make_date(
        F.substring(text, 4, 4).cast("int"), F.substring(text, 1, 2).cast("int"), F.lit(1)
    )
    return F.when(text.rlike(ISO_MONTH_PATTERN), iso).when(
        text.rlike(SLASH_MONTH_PATTERN), slash
    )


def month_index(month: Column) -> Column:
    """Months since year 0 for a date: consecutive months differ by one."""
    return F.year(month) * 12 + F.month(month) - 1


def year_month(col: Column) -> Column:
    return F.date_format(col, "yyyy-MM")


def days_between(later: Column, earlier: Column) -> Column:
    """Calendar days from the date of ``earlier`` to the date of ``later``."""
    return F.datediff(F.to_date(later), F.to_date(earlier))
