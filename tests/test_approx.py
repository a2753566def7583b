"""Approximate queries stay within their stated error against exact answers."""

from __future__ import annotations

import math

from condoledger.plans import catalog
from tests.conftest import data_dir


def test_condominium_summary_approx_within_tolerance(spark):
    root = data_dir("sf0.01")
    exact = {r.Condominio: r for r in catalog.condominium_summary(spark, root).collect()}
    approx = {r.Condominio: r for r in catalog.condominium_summary_approx(spark, root).collect()}
    assert exact.keys() == approx.keys()
    close = 0
    for name, e in exact.items():
        a = approx[name]
        assert (a.Boletos_Pagos, a.Boletos_Em_Aberto) == (e.Boletos_Pagos, e.Boletos_Em_Aberto)
        assert (a.Valor_Total_Pago, a.Valor_Total_Em_Aberto, a.Total_Juros_Recebidos) == (
            e.Valor_Total_Pago, e.Valor_Total_Em_Aberto, e.Total_Juros_Recebidos)
        ok = True
        for col in ("Total_Unidades", "Unidades_Inadimplentes"):
            diff = abs(getattr(a, col) - getattr(e, col))
            assert diff <= max(0.15 * getattr(e, col), 2)
            ok = ok and diff <= max(0.05 * getattr(e, col), 1)
        close += ok
    assert close >= 0.95 * len(exact)


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, math.ceil(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def test_quantiles_are_actual_values_near_their_rank(spark):
    root = data_dir("sf0.01")
    aging = catalog.delinquency_aging(spark, root).collect()
    by_condo = {}
    for r in aging:
        by_condo.setdefault(r.IDCond, []).append(float(r.open_amount))
    for r in catalog.open_amount_quantiles(spark, root).collect():
        values = by_condo[r.IDCond]
        assert r.units == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, q, got), (r.IDCond, q, got)
