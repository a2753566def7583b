"""Ledger queries against plain Python over tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from condoledger.operators import double_billing, ledger, reports, risk
from condoledger.plans import catalog
from condoledger.schema import BillingTables
from tests import plain
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return data_dir("odd")


@pytest.fixture(scope="module")
def rows(root):
    return plain.ledger(root)


@pytest.fixture(scope="module")
def selected(spark, root):
    return {(r.IDCond, r.Resumo) for r in catalog.exact_name_matches(spark, root).collect()}


def assert_rows(frame, expected) -> None:
    """Equal as multisets, floats to nine digits."""
    plain_value = lambda v: round(v, 9) if isinstance(v, float) else v.normalize() if isinstance(v, Decimal) else v
    as_rows = lambda found: Counter(tuple(map(plain_value, r)) for r in found)
    got, want = as_rows(frame.collect()), as_rows(expected)
    assert want and got == want, f"{list((want - got).elements())[:3]} expected, {list((got - want).elements())[:3]} found"


@pytest.mark.parametrize("name", [
    "monthly_collections", "open_by_reference_month", "delinquency_aging", "top_delinquent_units", "worst_condominiums",
    "chronic_delinquent_units", "late_payment_stats", "collection_rate_by_due_month", "collection_curve", "open_balance_history",
    "unit_payment_profile", "time_to_payment_curves", "aging_bucket_movements", "payment_behaviour_breaks",
    "double_billed_charges",
])
def test_distinct_ledger_queries(spark, root, rows, name):
    assert_rows(getattr(catalog, name)(spark, root), getattr(plain, name)(list(dict.fromkeys(rows))))


def test_ledger_and_delinquent_units(spark, root, rows, selected):
    own = [r for r in rows if (r.cond, r.name) in selected]
    assert_rows(catalog.billing_ledger(spark, root), rows)
    assert_rows(catalog.delinquent_units(spark, root), plain.delinquents(own))
    assert_rows(catalog.delinquent_units_parsed_month(spark, root), plain.delinquents(own, parsed=True))
    without_ids = list(dict.fromkeys(r._replace(cond=0) for r in own))
    assert_rows(catalog.delinquent_units_invoice_grain(spark, root), plain.delinquents(without_ids))


def test_reports_after_changes(spark, root, selected):
    own = [r for r in plain.ledger(root, plain.merged(root)) if (r.cond, r.name) in selected]
    assert_rows(catalog.delinquent_units_after_changes(spark, root), plain.delinquents(own))
    assert_rows(catalog.condominium_summary_after_changes(spark, root), plain.condominiums(own))


def test_exact_name_detail_is_part_of_the_detail(spark, root):
    exact = {(r.report_key, r.IDCond) for r in catalog.exact_name_matches(spark, root).collect()}
    names = {(key, r["Resumo"]) for r in plain.table(root, "condominios") for key, cond in exact if cond == r["IDCond"]}
    whole = Counter(tuple(r) for r in catalog.invoice_detail(spark, root).collect() if (r.report_key, r.Condominio) in names)
    found = Counter(tuple(r) for r in catalog.invoice_detail_exact_match(spark, root).collect())
    assert found and found == whole


def test_quantiles_of_days_late_are_values_of_the_right_rank(spark, root, rows):
    late = plain.grouped([r for r in dict.fromkeys(rows) if (plain.late_days(r) or 0) > 0], lambda r: r.cond)
    found = catalog.days_late_quantiles(spark, root).collect()
    assert {r.IDCond for r in found} == set(late)
    for r in found:
        days = sorted(map(plain.late_days, late[r.IDCond]))
        assert r.late_invoices == len(days)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank, off = math.ceil(q * len(days)), max(1, 0.01 * len(days))
            assert any(abs(i - rank) <= off for i, d in enumerate(days, 1) if d == value)


def test_double_billing_at_the_limits(spark):
    """Made-up charges of one unit: limits included, cents beyond them not, zero and negative amounts."""
    day = lambda d: dt.datetime(2025, 1, d)
    charges = [("a", 1, "100"), ("b", 6, "99"), ("c", 7, "100"), ("d", 1, "98.99"), ("e", 20, "0"), ("f", 20, "0"), ("g", 20, "-5"), ("h", 21, "5"),
               ("i", 22, "-5.05"), ("j", 28, "0.01"), ("k", 28, "0.0101"), ("l", 28, "1000000"), ("m", 28, "1010101.0101")]
    rows = [plain.Row(1, "Sol", "101", n, None, day(d), day(d) if n in "ab" else None, Decimal(v), None, 10) for n, d, v in charges]
    ledger = spark.createDataFrame(
        [(r.cond, r.unit, r.number, r.due, r.paid_at, r.value) for r in rows],
        "IDCond long, NumLoja string, NossoNumCNAB string, DataVencimento timestamp_ntz, DataPagamento timestamp_ntz, Valor decimal(19,4)")
    want = plain.double_billed_charges(rows)
    assert {r[2:] for r in want} >= {("a", "b", 5, True), ("e", "f", 0, False), ("g", "i", 2, False), ("j", "k", 0, False)}
    assert_rows(double_billing.double_billed(ledger), want)


AS_OF = dt.date(2025, 11, 1)


def test_default_risk_ranks_and_knows_nothing_of_later_payments(spark):
    ledger = catalog.billing_ledger(spark, data_dir("sf0.1")).distinct()
    scores = {tuple(r)[:3]: (r.risk, r.defaulted) for r in risk.default_risk(ledger, AS_OF).collect()}
    bad, good = ([s for s, defaulted in scores.values() if defaulted == kind] for kind in (True, False))
    assert len(bad) >= 50 and all(0 <= s <= 1 for s in bad + good)
    assert sum((b > g) + (b == g) / 2 for b in bad for g in good) / len(bad) / len(good) >= 0.7

    later = F.col("DataPagamento") >= F.lit(AS_OF)
    moved = ledger.withColumn("DataPagamento", F.when(later, F.lit("2026-12-31").cast("timestamp_ntz")).otherwise(F.col("DataPagamento")))
    again = {tuple(r)[:3]: r.risk for r in risk.default_risk(moved, AS_OF).collect()}
    assert again == {key: s for key, (s, _) in scores.items()}


def test_default_outcomes_equal_a_plain_count(spark, root, rows):
    due = plain.grouped([r for r in rows if r.due and plain.index(r.due) == plain.index(AS_OF) and (r.paid_at or r.open)],
                        lambda r: (r.number, r.cond, r.unit))
    want = {(*key, not any(r.paid_at and plain.late_days(r) <= 90 for r in own)) for key, own in due.items()}
    assert {(*tuple(r)[:3], r.defaulted) for r in catalog.default_risk_scores(spark, root).collect()} == want
    assert risk.default_risk(catalog.billing_ledger(spark, root).limit(0), AS_OF).count() == 0


def test_tasks_hold_no_more_rows_when_tables_grow(spark, monkeypatch):
    monkeypatch.setattr(ledger, "LINES_PER_TASK", 100)
    invoices = spark.range(4000).selectExpr(
        "string(id) NossoNumCNAB", "'2025-01' MesReferencia", "timestamp_ntz'2025-01-10' DataVencimento", "CAST(NULL AS timestamp_ntz) DataPagamento",
        "CAST(10 AS decimal(19,4)) Valor", "CAST(NULL AS decimal(19,4)) ValorPagamento", "10 Situacao")
    tables = BillingTables(
        boleto=invoices, contas=spark.range(4000).selectExpr("string(id) NossoNumCNAB", "id % 4 IDCond", "string(id % 400) NumLoja"),
        condominios=spark.range(4).selectExpr("id IDCond", "concat('Sol ', id % 2) Resumo"), lojas=spark.range(400).selectExpr("id % 4 IDCond", "string(id) NumLoja"))
    keys = spark.createDataFrame([("sol",), ("sol 1",)], "report_key string")
    for rows, expected in ((ledger.billing_ledger(tables), 4000), (reports.invoice_detail(tables, keys), 6000)):
        sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == expected and max(sizes) < 600
