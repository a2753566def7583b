"""Unit statements and billing gaps against rows worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from condoledger.operators import quality, reports
from condoledger.sources.control import active_keys
from tests.fixtures import golden_control, golden_tables


def test_statement_keeps_a_running_balance_per_unit(spark):
    rows = reports.unit_statement(golden_tables(spark), active_keys(golden_control(spark))).collect()
    got = [(r.report_key, r.Unidade, r.IDCond, r.Linha, r.NossoNumCNAB, r.Saldo_Em_Aberto) for r in rows]
    assert got == [
        ("lua", "201", 3, 1, "B10", Decimal("1200.00")),
        ("lua", "201", 3, 2, "B11", Decimal("1250.00")),
        ("lua", "202", 3, 1, "B12", Decimal("75.50")),
        ("sol", "101", 1, 1, "B01", Decimal("0.00")),
        ("sol", "101", 1, 2, "B02", Decimal("0.00")),
        ("sol", "101", 1, 3, "B03", Decimal("100.00")),
        ("sol", "101", 2, 1, "B09", Decimal("300.00")),
        ("sol", "102", 1, 1, "B04", Decimal("0.00")),
    ]


def test_gaps_lie_between_billed_months(spark):
    t = golden_tables(spark)
    gaps = {tuple(r) for r in quality.missing_billing_months(t.lojas, t.contas, t.boleto).collect()}
    assert gaps == {(1, "102", "2025-11", "2025-11", 1), (3, "201", "2025-12", "2098-12", 877)}
