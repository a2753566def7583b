"""A small hand-made billing portfolio with known report results.

Every row is made up for the tests. Condominiums 'Sol' and 'Sol Nascente'
share a substring, unit numbers repeat across condominiums, invoices have
zero, one or two account lines, and the payment fields cover each
classification case.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from condoledger.schema import BOLETO, CONDOMINIOS, CONTAS, CONTROL_LIST, LOJAS, BillingTables

CONDOS = [(1, "Sol"), (2, "Sol Nascente"), (3, "Lua"), (4, "Mar")]
UNITS = [(1, "101"), (1, "102"), (1, "103"), (1, "104"), (2, "101"), (3, "201"), (3, "202"), (4, "301")]
CONTROL = [("Sol", "true"), ("Sol Nascente", "false"), ("Lua", "true"), ("Mar", None), ("Vazio", "true")]


def _d(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def _m(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


# number, month, due, paid_at, billed, paid, status, account lines (IDCond, unit)
INVOICES = [
    ("B01", "2025-11", "2025-11-10", "2025-11-20", "100", "100", 40, [(1, "101")]),
    ("B02", "2025-12", "2025-12-10", "2025-12-15", "100", "110", 40, [(1, "101"), (1, "101")]),
    ("B03", "2026-01", "2026-01-05", None, "100", None, 10, [(1, "101"), (1, "101")]),
    ("B04", "2025-12", "2025-12-10", "2025-12-05", "200", "190", 10, [(1, "102")]),
    ("B05", "2026-01", "2026-01-05", "2026-01-06", "200", None, 10, [(1, "102")]),
    ("B06", "2025-10", "2025-10-10", None, "200", None, 20, [(1, "102")]),
    ("B07", "2025-09", "2025-09-10", "2025-09-10", "200", "200", 30, [(1, "102")]),
    ("B08", "2026-01", "2026-01-05", None, "150", None, 40, [(1, "104")]),
    ("B09", "2025-12", "2025-12-20", None, "300", None, 10, [(2, "101")]),
    ("B10", "2025-11", "2025-11-10", None, "1200", None, 10, [(3, "201")]),
    ("B11", "2099-01", "2099-01-10", None, "50", "20", 10, [(3, "201")]),
    ("B12", "2025-12", "2025-12-10", None, "75.50", None, 10, [(3, "202")]),
    ("B13", "2025-11", "2025-11-10", "2025-11-10", "80", "80", None, [(3, "202")]),
    ("B14", "2025-12", "2025-12-10", None, "500", None, 10, [(4, "301")]),
    ("B15", "2025-12", "2025-12-10", None, "60", None, 10, []),
    ("B16", "2025-12", "2025-12-10", None, "70", None, 10, [(3, "999")]),
]


def golden_tables(spark: SparkSession) -> BillingTables:
    boleto = [
        (n, month, _d(due), _d(paid_at), _m(billed), _m(paid), status)
        for n, month, due, paid_at, billed, paid, status, _ in INVOICES
    ]
    contas = [(n, cond, unit) for n, *_, lines in INVOICES for cond, unit in lines]
    return BillingTables(
        boleto=spark.createDataFrame(boleto, BOLETO),
        contas=spark.createDataFrame(contas, CONTAS),
        condominios=spark.createDataFrame(CONDOS, CONDOMINIOS),
        lojas=spark.createDataFrame(UNITS, LOJAS),
    )


def golden_control(spark: SparkSession, rows=CONTROL):
    return spark.createDataFrame(rows, CONTROL_LIST)
