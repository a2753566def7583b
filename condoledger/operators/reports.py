"""The five reports: invoice detail, unit summary, condominium summary,
delinquent units and the portfolio overview, with their variants.

The reports deliberately disagree with each other, and the defaults keep
that behaviour because downstream readers compare against it:

* invoice detail selects condominiums by substring and de-duplicates rows
  after the join; the portfolio reports select by exact name and count the
  joined rows as they are (an invoice with two account lines counts twice);
* the unit summary groups by unit number alone, so equal numbers of two
  matched condominiums merge; the portfolio reports group by the stored
  name, so namesakes merge;
* "paid" (a payment date) and "settled" (payment date and amount) differ.

``grain="invoice"`` de-duplicates ledger rows first; ``by_identity`` keeps the
condominium id in the unit grouping; ``parse_months`` orders billing months
by calendar instead of text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from condoledger.functions.rules import (
    cents,
    day_month_year,
    dif_valor,
    is_open,
    money_sum,
    paid,
    parsed_month,
    percent_ties_even,
    ratio,
    raw_difference,
    settled,
    status_label,
    tipo_dif,
    unit_standing,
)
from condoledger.operators.ledger import billing_ledger, ledger_tasks
from condoledger.operators.matching import exact_name_matches, name_matches
from condoledger.schema import (
    BOLETO_COLUMNS,
    KIND_EXACT,
    KIND_OVERPAID,
    OVERVIEW_METRICS,
    STATUS_LABEL_OPEN,
    STATUS_LABEL_SETTLED,
    UNIT_DELINQUENT,
    UNIT_GOOD,
    BillingTables,
)

SUMMARY_COLUMNS = [
    "Condominio",
    "Total_Unidades",
    "Unidades_Inadimplentes",
    "Boletos_Pagos",
    "Boletos_Em_Aberto",
    "Valor_Total_Pago",
    "Valor_Total_Em_Aberto",
    "Total_Juros_Recebidos",
    "Perc_Inadimplencia",
]

# ---------------------------------------------------------------- detail


DETAIL_ORDER = ["report_key", "NumLoja", "DataVencimento", "NossoNumCNAB"]


def selected_rows(tables: BillingTables, matches: DataFrame, by_identity: bool = False) -> DataFrame:
    """De-duplicated, classified ledger rows, each once with the array ``report_keys`` of the keys that select it.

    ``matches`` holds (report_key, IDCond, Resumo). Keys select names, so
    condominiums of one name have the same keys. Rows are settled or open
    ledger rows, one per distinct (name, unit, seven invoice columns), plus
    the condominium id when ``by_identity``. A unit's rows follow each other,
    so that whatever repeats them for several keys moves little data.
    """
    selection = matches.groupBy("Resumo", "IDCond").agg(F.sort_array(F.collect_set("report_key")).alias("report_keys"))
    # Condominiums of one name share their units; the least id stands for them.
    shared = F.col("IDCond") if by_identity else F.min("IDCond").over(Window.partitionBy("Resumo"))
    selection = selection.withColumn("owner", shared)
    ledger = billing_ledger(tables, condos=selection.drop("report_keys"), invoice_filter=settled() | is_open())
    tasks, unit = ledger_tasks(tables), ["owner", "NumLoja"]
    rows = ledger.select(*unit, *BOLETO_COLUMNS).repartition(tasks, *unit).distinct()
    # Names and keys are long, so they meet the rows last.
    units = tables.lojas.join(selection, "IDCond").select(*unit, "Resumo", "report_keys").repartition(tasks, *unit).distinct()
    columns = ["report_keys", "Resumo", "NumLoja"] + ([F.col("owner").alias("IDCond")] if by_identity else [])
    return classified(rows.join(units, unit).sortWithinPartitions(*unit).select(*columns, *BOLETO_COLUMNS))


def classified(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"DifValor": dif_valor(), "TipoDif": tipo_dif(), "Status": status_label()})


def per_key(rows: DataFrame) -> DataFrame:
    """Rows with ``report_keys`` as one row for each key, ``report_key``."""
    return rows.select(F.explode("report_keys").alias("report_key"), *(c for c in rows.columns if c != "report_keys"))


def detail_rows(tables: BillingTables, matches: DataFrame, by_identity: bool = False) -> DataFrame:
    """The rows of :func:`selected_rows` for every report key that selects them."""
    return per_key(selected_rows(tables, matches, by_identity))


def format_detail(rows: DataFrame, order: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """The detail report's columns, dates rendered dd/MM/yyyy, in report order.

    ``carry`` names extra columns of ``rows`` kept after the report columns.
    """
    if order:
        rows = rows.orderBy(*DETAIL_ORDER)
    return rows.select(
        "report_key",
        F.col("Resumo").alias("Condominio"),
        F.col("NumLoja").alias("Unidade"),
        "MesReferencia",
        day_month_year(F.col("DataVencimento")).alias("DataVencimento"),
        day_month_year(F.col("DataPagamento")).alias("DataPagamento"),
        "NossoNumCNAB",
        "Valor",
        "ValorPagamento",
        "DifValor",
        "TipoDif",
        "Status",
        *carry,
    )


def invoice_detail(
    tables: BillingTables, keys: DataFrame, match: str = "like", case_sensitive: bool = False
) -> DataFrame:
    """Invoice detail for every active key; ``match`` is 'like' or 'exact'.

    With ``case_sensitive``, pass keys built with the same flag.
    """
    rows = detail_rows(tables, select_condos(tables, keys, match, case_sensitive))
    return format_detail(_ordered(rows, tables, DETAIL_ORDER), order=False)


def _ordered(rows: DataFrame, tables: BillingTables, order: list[str]) -> DataFrame:
    """Rows in report order, dealt to more tasks as the tables grow.

    What follows from other columns is worked out again afterwards, not moved with every key's rows.
    """
    rows = rows.drop("DifValor", "TipoDif", "Status")
    return classified(rows.repartitionByRange(ledger_tasks(tables), *order).sortWithinPartitions(*order))


def select_condos(
    tables: BillingTables, keys: DataFrame, match: str, case_sensitive: bool = False
) -> DataFrame:
    if match == "like":
        return name_matches(tables.condominios, keys, case_sensitive)
    if match == "exact":
        return exact_name_matches(tables.condominios, keys, case_sensitive)
    raise ValueError(f"match must be 'like' or 'exact', not {match!r}")


def unit_statement(tables: BillingTables, keys: DataFrame) -> DataFrame:
    """Each unit's invoices by due date, numbered, with the balance open after each.

    Units with equal numbers in different condominiums have their own
    statements. Settled invoices are listed but do not change the balance.
    """
    order = ["DataVencimento", "NossoNumCNAB", "MesReferencia", "DataPagamento", "Valor", "ValorPagamento", "Situacao"]
    unit = Window.partitionBy("IDCond", "NumLoja").orderBy(*(F.col(c).asc_nulls_last() for c in order), "Resumo")
    so_far = unit.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    still_open = F.when(F.col("Status") == STATUS_LABEL_OPEN, F.col("Valor"))
    # Every key that selects a condominium lists the same rows of its units.
    rows = selected_rows(tables, name_matches(tables.condominios, keys), by_identity=True).select(
        "*",
        F.row_number().over(unit).alias("Linha"),
        F.round(F.coalesce(F.sum(still_open).over(so_far), F.lit(0)), 2).cast("decimal(38,2)").alias("Saldo_Em_Aberto"),
    )
    in_order = _ordered(per_key(rows), tables, ["report_key", "NumLoja", "IDCond", "Linha"])
    lines = format_detail(in_order, order=False, carry=("IDCond", "Linha", "Saldo_Em_Aberto"))
    first = ["report_key", "IDCond", "Condominio", "Unidade", "Linha"]
    return lines.select(*first, *(c for c in lines.columns if c not in first))


# ---------------------------------------------------------- unit summary


def unit_summary_from_detail(rows: DataFrame, by_identity: bool = False) -> DataFrame:
    """Per (key, unit number) counts, interest and open amount from detail rows.

    ``rows`` come from :func:`selected_rows` or :func:`detail_rows`. The former are
    summed up before they are repeated for every key.
    """
    unit = (["IDCond"] if by_identity else []) + ["NumLoja"]
    open_label = F.col("Status") == STATUS_LABEL_OPEN
    counts = {
        "Total_Boletos": F.count("NossoNumCNAB"),
        "Meses_Em_Aberto": F.count_if(open_label),
        "Meses_Pagos": F.count_if(F.col("Status") == STATUS_LABEL_SETTLED),
        "Pagos_Em_Dia": F.count_if(F.col("TipoDif") == KIND_EXACT),
        "Pagos_Com_Juros": F.count_if(F.col("TipoDif") == KIND_OVERPAID),
    }
    amounts = {
        "Total_Juros_Pagos": F.sum(F.when(F.col("DifValor") > 0, F.col("DifValor"))),
        "Valor_Em_Aberto": F.sum(F.when(open_label, F.col("Valor"))),
    }
    summed = _with_key_arrays(rows).groupBy("report_keys", *unit).agg(*(v.alias(c) for c, v in (counts | amounts).items()))
    summary = (
        per_key(summed).groupBy("report_key", *unit)
        .agg(*(F.sum(c).alias(c) for c in counts), *(money_sum(F.col(c)).alias(c) for c in amounts))
        .withColumn("Status_Unidade", unit_standing(F.col("Meses_Em_Aberto")))
        .withColumnRenamed("NumLoja", "Unidade")
    )
    order = ["report_key", "Unidade"] + (["IDCond"] if by_identity else [])
    cols = (
        ["report_key"]
        + (["IDCond"] if by_identity else [])
        + [
            "Unidade",
            "Total_Boletos",
            "Meses_Em_Aberto",
            "Meses_Pagos",
            "Pagos_Em_Dia",
            "Pagos_Com_Juros",
            "Total_Juros_Pagos",
            "Valor_Em_Aberto",
            "Status_Unidade",
        ]
    )
    return summary.orderBy(*order).select(*cols)


def _with_key_arrays(rows: DataFrame) -> DataFrame:
    return rows if "report_keys" in rows.columns else rows.withColumn("report_keys", F.array("report_key")).drop("report_key")


def unit_summary(
    tables: BillingTables, keys: DataFrame, by_identity: bool = False
) -> DataFrame:
    rows = selected_rows(tables, name_matches(tables.condominios, keys), by_identity)
    return unit_summary_from_detail(rows, by_identity)


def report_stats(keys: DataFrame, rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Per active key: detail rows, units, good and delinquent units; zeros when empty."""
    counted = _with_key_arrays(rows).groupBy("report_keys").agg(F.count(F.lit(1)).alias("n"))
    detail_counts = per_key(counted).groupBy("report_key").agg(F.sum("n").alias("detail_rows"))
    unit_counts = summary.groupBy("report_key").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(F.col("Status_Unidade") == UNIT_GOOD).alias("units_good"),
        F.count_if(F.col("Status_Unidade") == UNIT_DELINQUENT).alias("units_delinquent"),
    )
    counts = ["detail_rows", "units", "units_good", "units_delinquent"]
    return (
        keys.select("report_key")
        .join(detail_counts, "report_key", "left")
        .join(unit_counts, "report_key", "left")
        .select("report_key", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts])
        .orderBy("report_key")
    )


# ------------------------------------------------- portfolio, per unit


def portfolio_ledger(
    tables: BillingTables, keys: DataFrame, grain: str, invoice_filter=None
) -> DataFrame:
    """Ledger rows of the condominiums whose name equals an active key."""
    if grain not in ("joined", "invoice"):
        raise ValueError(f"grain must be 'joined' or 'invoice', not {grain!r}")
    selection = exact_name_matches(tables.condominios, keys).select("IDCond", "Resumo").distinct()
    ledger = billing_ledger(tables, condos=selection, invoice_filter=invoice_filter)
    rows = ledger.select("Resumo", "NumLoja", *BOLETO_COLUMNS)
    return rows.distinct() if grain == "invoice" else rows


def unit_balances(ledger: DataFrame, parse_months: bool = False) -> DataFrame:
    """Per (name, unit): paid and open rows and amounts, interest, oldest open month.

    This first aggregation level serves both the condominium summary (which
    counts its units) and the delinquent-unit list (its rows with open
    invoices). Grouping by unit first replaces two distinct counts, and
    partial aggregation before the shuffle collapses hot condominiums.
    """
    opened = is_open()
    diff = raw_difference()
    if parse_months:
        month = F.when(opened, parsed_month(F.col("MesReferencia")))
        oldest = F.min(
            F.when(month.isNotNull(), F.struct(month.alias("m"), F.col("MesReferencia").alias("t")))
        ).getField("t")
    else:
        oldest = F.min(F.when(opened, F.col("MesReferencia")))
    return ledger.groupBy("Resumo", "NumLoja").agg(
        F.count_if(paid()).alias("paid_rows"),
        F.count_if(opened).alias("open_rows"),
        F.sum(F.when(paid(), F.col("ValorPagamento"))).alias("paid_amount"),
        F.sum(F.when(opened, F.col("Valor"))).alias("open_amount"),
        F.sum(F.when(paid() & (diff > 0), diff)).alias("interest"),
        oldest.alias("oldest_month"),
    )


def summary_from_balances(balances: DataFrame) -> DataFrame:
    summary = balances.groupBy("Resumo").agg(
        F.count(F.lit(1)).alias("Total_Unidades"),
        F.count_if(F.col("open_rows") > 0).alias("Unidades_Inadimplentes"),
        F.sum("paid_rows").cast("bigint").alias("Boletos_Pagos"),
        F.sum("open_rows").cast("bigint").alias("Boletos_Em_Aberto"),
        money_sum(F.col("paid_amount")).alias("Valor_Total_Pago"),
        money_sum(F.col("open_amount")).alias("Valor_Total_Em_Aberto"),
        money_sum(F.col("interest")).alias("Total_Juros_Recebidos"),
    )
    return (
        summary.withColumn(
            "Perc_Inadimplencia",
            percent_ties_even(F.col("Unidades_Inadimplentes"), F.col("Total_Unidades")),
        )
        .withColumnRenamed("Resumo", "Condominio")
        .orderBy(F.desc("Valor_Total_Em_Aberto"), "Condominio")
        .select(*SUMMARY_COLUMNS)
    )


def delinquents_from_balances(balances: DataFrame) -> DataFrame:
    return (
        balances.where(F.col("open_rows") > 0)
        .select(
            F.col("Resumo").alias("Condominio"),
            F.col("NumLoja").alias("Unidade"),
            F.col("open_rows").alias("Meses_Em_Aberto"),
            cents(F.coalesce(F.col("open_amount"), F.lit(0))).alias("Valor_Em_Aberto"),
            F.col("oldest_month").alias("Mes_Mais_Antigo"),
        )
        .orderBy("Condominio", F.desc("Valor_Em_Aberto"), "Unidade")
    )


def condominium_summary(
    tables: BillingTables, keys: DataFrame, grain: str = "joined"
) -> DataFrame:
    """Per selected condominium name: units, delinquency, counts and amounts."""
    return summary_from_balances(unit_balances(portfolio_ledger(tables, keys, grain)))


def condominium_summary_approx(
    tables: BillingTables, keys: DataFrame, relative_sd: float = 0.01
) -> DataFrame:
    """Condominium summary with unit counts from HyperLogLog++ sketches.

    One aggregation level instead of two: counts and amounts stay exact,
    the two distinct unit counts are estimated with relative standard
    deviation ``relative_sd``.
    """
    ledger = portfolio_ledger(tables, keys, "joined")
    opened = is_open()
    diff = raw_difference()
    summary = ledger.groupBy("Resumo").agg(
        F.approx_count_distinct("NumLoja", relative_sd).alias("Total_Unidades"),
        F.approx_count_distinct(F.when(opened, F.col("NumLoja")), relative_sd).alias(
            "Unidades_Inadimplentes"
        ),
        F.count_if(paid()).alias("Boletos_Pagos"),
        F.count_if(opened).alias("Boletos_Em_Aberto"),
        money_sum(F.when(paid(), F.col("ValorPagamento"))).alias("Valor_Total_Pago"),
        money_sum(F.when(opened, F.col("Valor"))).alias("Valor_Total_Em_Aberto"),
        money_sum(F.when(paid() & (diff > 0), diff)).alias("Total_Juros_Recebidos"),
    )
    return (
        summary.withColumn(
            "Perc_Inadimplencia",
            percent_ties_even(F.col("Unidades_Inadimplentes"), F.col("Total_Unidades")),
        )
        .withColumnRenamed("Resumo", "Condominio")
        .orderBy(F.desc("Valor_Total_Em_Aberto"), "Condominio")
        .select(*SUMMARY_COLUMNS)
    )


def delinquent_units(
    tables: BillingTables,
    keys: DataFrame,
    grain: str = "joined",
    parse_months: bool = False,
) -> DataFrame:
    """Units with open invoices in the selected condominiums."""
    ledger = portfolio_ledger(tables, keys, grain, invoice_filter=is_open())
    return delinquents_from_balances(unit_balances(ledger, parse_months))


# ------------------------------------------------------------ portfolio


def portfolio_totals(summary: DataFrame) -> DataFrame:
    """One typed row of portfolio totals from the condominium summary.

    Per-condominium unit counts are added, so a unit number present in two
    condominiums counts twice. An empty summary gives zeros and a null rate.
    """
    totals = summary.agg(
        F.count(F.lit(1)).alias("condominiums"),
        F.coalesce(F.sum("Total_Unidades"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("Unidades_Inadimplentes"), F.lit(0)).cast("bigint").alias(
            "delinquent_units"
        ),
        money_sum(F.col("Valor_Total_Em_Aberto")).alias("open_amount"),
        money_sum(F.col("Valor_Total_Pago")).alias("paid_amount"),
        money_sum(F.col("Total_Juros_Recebidos")).alias("interest_amount"),
    )
    return totals.withColumn(
        "delinquency_rate", ratio(F.col("delinquent_units"), F.col("units"))
    )


def _reais(col) -> F.Column:
    return F.concat(F.lit("R$ "), F.format_number(col, 2))


def portfolio_overview(totals: DataFrame) -> DataFrame:
    """The seven overview metrics as (Métrica, Valor) text rows, in printed order."""
    rate = F.concat(F.format_number(F.col("delinquency_rate") * 100, 2), F.lit("%"))
    values = [
        F.col("condominiums").cast("string"),
        F.col("units").cast("string"),
        F.col("delinquent_units").cast("string"),
        rate,
        _reais(F.col("open_amount")),
        _reais(F.col("paid_amount")),
        _reais(F.col("interest_amount")),
    ]
    pairs = F.array(
        *[
            F.struct(F.lit(label).alias("metric"), value.alias("value"))
            for label, value in zip(OVERVIEW_METRICS, values)
        ]
    )
    return (
        totals.select(F.posexplode(pairs).alias("pos", "kv"))
        .orderBy("pos")
        .select(F.col("kv.metric").alias("Métrica"), F.col("kv.value").alias("Valor"))
    )
