"""The joined billing rows every report starts from.

Invoice ⋈ account line ⋈ condominium ⋈ unit, inner joins on exact keys,
with cancelled, renegotiated and null status codes removed. Repeated rows
in any input multiply the output, as the reports expect.

Join order matters at scale: the condominium side (which carries the report
selection, if any) meets the units first, so account lines are joined once,
on condominium and unit number. That spreads large condominiums over many
tasks. Only the lines that are left meet the invoice table, by invoice number,
so that copies of a row meet in one task. Both joins are dealt to more tasks as the
account lines grow, but no more than Spark can write rows for without holding
them in memory, as long as that gives no task too many lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from condoledger.functions.rules import kept_status
from condoledger.schema import BOLETO_COLUMNS, BillingTables

# Account lines of the whole table for each task that joins them to units or invoices.
LINES_PER_TASK = 100_000
# Rows read from a table for more tasks than this (Spark's default) are first sorted in memory, a whole file part at a time.
UNSORTED_TASKS = 200
# Account lines that a task may get so that there are no more tasks than that.
MOST_LINES_PER_TASK = 1_000_000

LEDGER_COLUMNS = ["IDCond", "Resumo", "NumLoja"] + BOLETO_COLUMNS


def kept_invoices(boleto: DataFrame) -> DataFrame:
    """Invoice rows whose status the reports keep; pushed into the scan."""
    return boleto.where(kept_status())


def ledger_tasks(tables: BillingTables) -> int:
    """Tasks among which ledger rows are dealt, so that none holds more when the tables grow."""
    return tables.contas.count() // LINES_PER_TASK + 1


def join_tasks(tables: BillingTables) -> int:
    """Tasks among which rows are dealt as they are read from the tables."""
    tasks = ledger_tasks(tables)
    return max(min(tasks, UNSORTED_TASKS), tasks * LINES_PER_TASK // MOST_LINES_PER_TASK)


def billing_ledger(
    tables: BillingTables,
    condos: DataFrame | None = None,
    invoice_filter=None,
) -> DataFrame:
    """Joined billing rows.

    ``condos`` replaces the condominium table with a selection of it. Extra
    columns of it, such as ``report_key``, and of the invoices are carried through.
    ``invoice_filter`` is an extra predicate on invoice columns, applied
    before the join so it reaches the scan.
    """
    condo_side = tables.condominios if condos is None else condos
    invoices = kept_invoices(tables.boleto)
    if invoice_filter is not None:
        invoices = invoices.where(invoice_filter)
    units = tables.lojas.join(condo_side, "IDCond")
    tasks, unit = join_tasks(tables), ["IDCond", "NumLoja"]
    lines = tables.contas
    if tasks > 1:  # lines that one task can hold stay where they are, for units that are broadcast
        lines, units = (side.repartition(tasks, *unit) for side in (lines, units))
    lines = lines.join(units, unit)
    joined = lines.repartition(tasks, "NossoNumCNAB").join(invoices.repartition(tasks, "NossoNumCNAB"), "NossoNumCNAB")
    extra = [c for c in [*condo_side.columns, *invoices.columns] if c not in LEDGER_COLUMNS]
    return joined.select(*extra, *LEDGER_COLUMNS)


def distinct_ledger(tables: BillingTables, invoice_filter=None) -> DataFrame:
    """Ledger rows equal in all ten columns counted once."""
    return billing_ledger(tables, invoice_filter=invoice_filter).distinct()
