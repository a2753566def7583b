"""Report results on the hand-made portfolio, including row order."""

from __future__ import annotations

from decimal import Decimal

import pytest

from condoledger.operators import reports
from condoledger.operators.matching import name_matches
from condoledger.sources.control import active_keys
from tests.fixtures import golden_control, golden_tables


@pytest.fixture(scope="module")
def golden(spark):
    return golden_tables(spark), active_keys(golden_control(spark))


def D(text):
    return Decimal(text)


def test_invoice_detail_rows_and_order(golden):
    tables, keys = golden
    rows = reports.invoice_detail(tables, keys).collect()
    got = [
        (r.report_key, r.Condominio, r.Unidade, r.NossoNumCNAB, r.DataVencimento, r.DifValor, r.TipoDif, r.Status)
        for r in rows
    ]
    assert got == [
        ("lua", "Lua", "201", "B10", "10/11/2025", None, "Saldo em Aberto", "Em Aberto"),
        ("lua", "Lua", "201", "B11", "10/01/2099", None, "Saldo em Aberto", "Em Aberto"),
        ("lua", "Lua", "202", "B12", "10/12/2025", None, "Saldo em Aberto", "Em Aberto"),
        ("sol", "Sol", "101", "B01", "10/11/2025", D("0.00"), "Pago exato", "Baixado"),
        ("sol", "Sol", "101", "B02", "10/12/2025", D("10.00"), "Pagou a mais (juros/multa)", "Baixado"),
        ("sol", "Sol Nascente", "101", "B09", "20/12/2025", None, "Saldo em Aberto", "Em Aberto"),
        ("sol", "Sol", "101", "B03", "05/01/2026", None, "Saldo em Aberto", "Em Aberto"),
        ("sol", "Sol", "102", "B04", "10/12/2025", D("-10.00"), "Pagou a menos (desconto/parcial)", "Baixado"),
    ]
    assert rows[3].DataPagamento == "20/11/2025" and rows[0].DataPagamento is None


def test_unit_summary(golden):
    tables, keys = golden
    got = [tuple(r) for r in reports.unit_summary(tables, keys).collect()]
    assert got == [
        ("lua", "201", 2, 2, 0, 0, 0, D("0.00"), D("1250.00"), "Inadimplente"),
        ("lua", "202", 1, 1, 0, 0, 0, D("0.00"), D("75.50"), "Inadimplente"),
        ("sol", "101", 4, 2, 2, 1, 1, D("10.00"), D("400.00"), "Inadimplente"),
        ("sol", "102", 1, 0, 1, 0, 0, D("0.00"), D("0.00"), "Adimplente"),
    ]


def test_unit_summary_by_identity_splits_namesake_units(golden):
    tables, keys = golden
    got = [
        (r.report_key, r.IDCond, r.Unidade, r.Total_Boletos)
        for r in reports.unit_summary(tables, keys, by_identity=True).collect()
    ]
    assert ("sol", 1, "101", 3) in got and ("sol", 2, "101", 1) in got


def test_report_stats_lists_empty_keys(golden):
    tables, keys = golden
    rows = reports.detail_rows(tables, name_matches(tables.condominios, keys))
    stats = reports.report_stats(keys, rows, reports.unit_summary_from_detail(rows))
    assert [tuple(r) for r in stats.collect()] == [
        ("lua", 3, 2, 0, 2),
        ("sol", 5, 2, 1, 1),
        ("vazio", 0, 0, 0, 0),
    ]


def test_condominium_summary(golden):
    tables, keys = golden
    got = [tuple(r) for r in reports.condominium_summary(tables, keys).collect()]
    assert got == [
        ("Lua", 2, 2, 0, 3, D("0.00"), D("1325.50"), D("0.00"), 100.0),
        ("Sol", 3, 1, 5, 2, D("510.00"), D("200.00"), D("20.00"), 33.33),
    ]


def test_condominium_summary_invoice_grain(golden):
    tables, keys = golden
    got = {r.Condominio: tuple(r)[1:] for r in reports.condominium_summary(tables, keys, "invoice").collect()}
    assert got["Sol"] == (3, 1, 4, 1, D("400.00"), D("100.00"), D("10.00"), 33.33)


def test_delinquent_units(golden):
    tables, keys = golden
    got = [tuple(r) for r in reports.delinquent_units(tables, keys).collect()]
    assert got == [
        ("Lua", "201", 2, D("1250.00"), "2025-11"),
        ("Lua", "202", 1, D("75.50"), "2025-12"),
        ("Sol", "101", 2, D("200.00"), "2026-01"),
    ]


def test_portfolio_totals_and_overview(golden):
    tables, keys = golden
    totals = reports.portfolio_totals(reports.condominium_summary(tables, keys))
    assert tuple(totals.first()) == (2, 5, 3, D("1525.50"), D("510.00"), D("20.00"), 0.6)
    overview = [tuple(r) for r in reports.portfolio_overview(totals).collect()]
    assert overview == [
        ("Total de Condomínios", "2"),
        ("Total de Unidades", "5"),
        ("Unidades Inadimplentes", "3"),
        ("Taxa de Inadimplência", "60.00%"),
        ("Valor Total em Aberto", "R$ 1,525.50"),
        ("Valor Total Pago", "R$ 510.00"),
        ("Total Juros Recebidos", "R$ 20.00"),
    ]


def test_no_active_key_gives_empty_reports_and_zero_totals(spark):
    tables = golden_tables(spark)
    keys = active_keys(golden_control(spark, [("Sol", "false")]))
    assert reports.invoice_detail(tables, keys).count() == 0
    summary = reports.condominium_summary(tables, keys)
    assert summary.count() == 0
    totals = reports.portfolio_totals(summary).first()
    assert tuple(totals) == (0, 0, 0, D("0.00"), D("0.00"), D("0.00"), None)
    rate = [r for r in reports.portfolio_overview(reports.portfolio_totals(summary)).collect()][3]
    assert rate.Valor is None


def test_month_text_order_versus_calendar_order(spark):
    from condoledger.schema import BOLETO, CONTAS
    tables = golden_tables(spark)
    boleto = spark.createDataFrame(
        [("X1", "12/2025", None, None, D("10"), None, 10), ("X2", "01/2026", None, None, D("10"), None, 10)],
        BOLETO,
    )
    contas = spark.createDataFrame([("X1", 3, "201"), ("X2", 3, "201")], CONTAS)
    t = type(tables)(boleto, contas, tables.condominios, tables.lojas)
    keys = active_keys(golden_control(spark, [("Lua", "1")]))
    assert reports.delinquent_units(t, keys).first().Mes_Mais_Antigo == "01/2026"
    assert reports.delinquent_units(t, keys, parse_months=True).first().Mes_Mais_Antigo == "12/2025"
