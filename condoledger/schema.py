"""Declared schemas, status codes and report labels.

The billing source has no DDL of its own, so the types the reports rely on
are fixed here and every table is cast to them on load: invoice numbers and
unit numbers stay text (leading zeros and spaces are significant), dates are
timestamps without zone, money is ``decimal(19,4)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

MONEY_IN = T.DecimalType(19, 4)
# Rounded amounts in every report: cents, wide enough for any sum.
MONEY_OUT = T.DecimalType(38, 2)
# The per-invoice payment difference is rounded to cents at this width.
DIFF = T.DecimalType(18, 2)

BOLETO_COLUMNS = [
    "NossoNumCNAB",
    "MesReferencia",
    "DataVencimento",
    "DataPagamento",
    "Valor",
    "ValorPagamento",
    "Situacao",
]

BOLETO = T.StructType(
    [
        T.StructField("NossoNumCNAB", T.StringType()),
        T.StructField("MesReferencia", T.StringType()),
        T.StructField("DataVencimento", T.TimestampNTZType()),
        T.StructField("DataPagamento", T.TimestampNTZType()),
        T.StructField("Valor", MONEY_IN),
        T.StructField("ValorPagamento", MONEY_IN),
        T.StructField("Situacao", T.IntegerType()),
    ]
)

CONTAS = T.StructType(
    [
        T.StructField("NossoNumCNAB", T.StringType()),
        T.StructField("IDCond", T.LongType()),
        T.StructField("NumLoja", T.StringType()),
    ]
)

CONDOMINIOS = T.StructType(
    [
        T.StructField("IDCond", T.LongType()),
        T.StructField("Resumo", T.StringType()),
    ]
)

LOJAS = T.StructType(
    [
        T.StructField("IDCond", T.LongType()),
        T.StructField("NumLoja", T.StringType()),
    ]
)

# The control list is typed by hand into a sheet, so the flag stays text
# and is interpreted by the control-list loader.
CONTROL_LIST = T.StructType(
    [
        T.StructField("Condominio", T.StringType()),
        T.StructField("Ativo", T.StringType()),
    ]
)

BOLETO_CHANGES = T.StructType(
    [
        T.StructField("change_seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
    + list(BOLETO.fields)
)

TABLE_SCHEMAS = {
    "boleto": BOLETO,
    "contas": CONTAS,
    "condominios": CONDOMINIOS,
    "lojas": LOJAS,
    "control_list": CONTROL_LIST,
    "boleto_changes": BOLETO_CHANGES,
}

BILLING_TABLES = ("boleto", "contas", "condominios", "lojas")

# Status codes (Situacao) of the billing source.
STATUS_OPEN = 10
STATUS_CANCELLED = 20
STATUS_RENEGOTIATED = 30
STATUS_SETTLED = 40
# Codes every report drops; a null code is dropped with them.
EXCLUDED_STATUSES = (STATUS_CANCELLED, STATUS_RENEGOTIATED)

# Labels the reports print, kept verbatim from the source system's reports.
KIND_OPEN = "Saldo em Aberto"
KIND_OVERPAID = "Pagou a mais (juros/multa)"
KIND_UNDERPAID = "Pagou a menos (desconto/parcial)"
KIND_EXACT = "Pago exato"
STATUS_LABEL_SETTLED = "Baixado"
STATUS_LABEL_OPEN = "Em Aberto"
STATUS_LABEL_OTHER = "Outro"
UNIT_DELINQUENT = "Inadimplente"
UNIT_GOOD = "Adimplente"

# Dataset (sheet) names of the written reports.
SHEET_DETAIL = "Detalhado"
SHEET_UNIT_SUMMARY = "Resumo por Unidade"
SHEET_OVERVIEW = "Resumo Geral"
SHEET_CONDOMINIUMS = "Por Condomínio"
SHEET_DELINQUENTS = "Inadimplentes"
SHEET_DETAIL_EXPORT = "boletos"

# Portfolio overview metric labels, in their printed order.
OVERVIEW_METRICS = [
    "Total de Condomínios",
    "Total de Unidades",
    "Unidades Inadimplentes",
    "Taxa de Inadimplência",
    "Valor Total em Aberto",
    "Valor Total Pago",
    "Total Juros Recebidos",
]


@dataclass(frozen=True)
class BillingTables:
    """The four billing tables every report joins."""

    boleto: DataFrame
    contas: DataFrame
    condominios: DataFrame
    lojas: DataFrame

    def replace_boleto(self, boleto: DataFrame) -> "BillingTables":
        return BillingTables(boleto, self.contas, self.condominios, self.lojas)

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "boleto": self.boleto,
            "contas": self.contas,
            "condominios": self.condominios,
            "lojas": self.lojas,
        }
