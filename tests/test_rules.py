"""Single-purpose cases of the payment rules, keys and formatting."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from condoledger.functions import rules
from condoledger.schema import BOLETO, CONTROL_LIST
from condoledger.sources.control import control_keys, slug_collisions


def classify(spark, rows):
    df = spark.createDataFrame(rows, BOLETO)
    return df.select(
        rules.dif_valor().alias("dif"), rules.tipo_dif().alias("kind"), rules.status_label().alias("status"),
        rules.is_open().alias("open"), rules.excluded().alias("excluded"),
    ).collect()


def test_settled_with_null_bill_is_exact(spark):
    r = classify(spark, [("A", "2025-01", None, dt.datetime(2025, 1, 2), None, Decimal("5"), 40)])[0]
    assert r.dif is None and r.kind == "Pago exato" and r.status == "Baixado"


def test_tiny_overpayment_rounds_to_zero_but_counts_as_overpaid(spark):
    r = classify(spark, [("A", "2025-01", None, dt.datetime(2025, 1, 2), Decimal("100"), Decimal("100.004"), 40)])[0]
    assert r.dif == Decimal("0.00") and r.kind == "Pagou a mais (juros/multa)"


def test_half_cent_rounds_away_from_zero(spark):
    rows = classify(spark, [
        ("A", None, None, dt.datetime(2025, 1, 2), Decimal("100"), Decimal("100.005"), 40),
        ("B", None, None, dt.datetime(2025, 1, 2), Decimal("100.005"), Decimal("100"), 40),
    ])
    assert [r.dif for r in rows] == [Decimal("0.01"), Decimal("-0.01")]


def test_open_is_false_for_null_status_and_null_status_is_excluded(spark):
    r = classify(spark, [("A", None, None, None, Decimal("1"), None, None)])[0]
    assert r.open is False and r.excluded is True and r.status == "Outro"


def test_percent_ties_to_even(spark):
    df = spark.createDataFrame([(1, 32), (1, 4000), (0, 0)], "a long, b long")
    got = [r.p for r in df.select(rules.percent_ties_even(F.col("a"), F.col("b")).alias("p")).collect()]
    assert got == [3.12, 0.02, None]


def test_control_keys_normalise_flags_and_spaces(spark):
    rows = [
        (" Sol ", "TRUE"), ("sol", "0"), ("Lua", "1.0"), ("Mar", " true "), ("Rio", "sim"),
        ("Céu", None), (None, "true"), ("   ", "true"), ("A B", "1"), ("a_b", "true"),
    ]
    keys = {r.report_key: (r.active, r.entries, r.report_slug)
            for r in control_keys(spark.createDataFrame(rows, CONTROL_LIST)).collect()}
    assert keys["sol"] == (True, 2, "sol")
    assert keys["lua"][0] and keys["mar"][0]
    assert not keys["rio"][0] and not keys["céu"][0]
    assert "" not in keys and None not in keys
    clashes = slug_collisions(spark.createDataFrame(rows, CONTROL_LIST)).collect()
    assert sorted((r.report_slug, r.report_key, r.keys) for r in clashes) == [("a_b", "a b", 2), ("a_b", "a_b", 2)]


def test_month_formats_and_parsing(spark):
    df = spark.createDataFrame([("2025-12",), ("12/2025",), ("2025-13",), ("2025-12\n",), (None,)], "m string")
    got = df.select(rules.month_format(F.col("m")).alias("f"), rules.parsed_month(F.col("m")).alias("p")).collect()
    assert [r.f for r in got] == ["yyyy-MM", "MM/yyyy", "other", "other", "null"]
    assert got[0].p == got[1].p == dt.date(2025, 12, 1) and got[2].p is None


def test_overview_rate_rounds_like_the_printed_report(spark):
    from condoledger.operators.reports import portfolio_overview

    totals = spark.createDataFrame(
        [(1, 4000, 1, Decimal("0"), Decimal("0"), Decimal("1234567.5"), 1 / 4000)],
        "condominiums long, units long, delinquent_units long, open_amount decimal(38,2), "
        "paid_amount decimal(38,2), interest_amount decimal(38,2), delinquency_rate double",
    )
    values = [r.Valor for r in portfolio_overview(totals).collect()]
    assert values[3] == "0.03%" and values[6] == "R$ 1,234,567.50"
