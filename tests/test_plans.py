"""Physical plans: filters reach the scans, no Python in report plans,
no nested-loop join over the invoice table."""

from __future__ import annotations

import dataclasses
import re

import pytest

from condoledger.operators import ledger
from condoledger.plans import catalog
from tests.conftest import data_dir
from tests.fixtures import golden_tables

REPORTS = [
    "invoice_detail",
    "unit_summary",
    "condominium_summary",
    "delinquent_units",
    "monthly_collections",
    "open_balance_history",
    "boleto_changes_merge",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in REPORTS if n != "boleto_changes_merge"])
def test_report_plans_stay_in_the_jvm(spark, name):
    plan = plan_of(getattr(catalog, name)(spark, data_dir("sf0.01")))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    # The only nested loop allowed pairs wildcard-only keys with the distinct
    # name lengths, both bounded by the name length; never billing rows.
    loops = [line for line in plan.splitlines() if "NestedLoopJoin" in line]
    assert all(">= min_len" in line for line in loops), loops


def test_status_filter_is_pushed_to_the_invoice_scan(spark):
    plan = plan_of(catalog.delinquent_units(spark, data_dir("sf0.01")))
    scan = [line for line in plan.splitlines() if "boleto.parquet" in line and "FileScan" in line]
    assert scan and "Situacao" in scan[0] and "PushedFilters" in scan[0]
    assert "IsNotNull(Situacao)" in scan[0]


@pytest.mark.parametrize("name", ["unit_summary_by_unit_identity", "default_risk_scores"])
def test_rows_dealt_by_unit_take_more_tasks_as_tables_grow(spark, monkeypatch, name):
    monkeypatch.setattr(ledger, "LINES_PER_TASK", 1000)
    tasks = spark.read.parquet(f"{data_dir('sf0.01')}/contas.parquet").count() // 1000 + 1
    plan = plan_of(getattr(catalog, name)(spark, data_dir("sf0.01")))
    assert set(re.findall(r"hashpartitioning\(IDCond#\d+L, NumLoja#\d+[^)]*, (\d+)\)", plan)) == {str(tasks)}


def test_scans_deal_rows_to_as_many_tasks_as_take_them_unsorted(spark, monkeypatch):
    monkeypatch.setattr(ledger, "LINES_PER_TASK", 1)
    lines = spark.range(450).selectExpr("string(id) NossoNumCNAB", "1L IDCond", "'101' NumLoja")
    tables = dataclasses.replace(golden_tables(spark), contas=lines)

    def dealt() -> set[str]:
        return set(re.findall(r"hashpartitioning\(NossoNumCNAB#\d+, (\d+)\)", plan_of(ledger.billing_ledger(tables))))

    assert dealt() == {"200"}
    monkeypatch.setattr(ledger, "MOST_LINES_PER_TASK", 2)  # no task gets too many lines for that
    assert dealt() == {"225"}


def test_columns_that_follow_from_others_are_not_moved_into_report_order(spark, monkeypatch):
    monkeypatch.setattr(ledger, "LINES_PER_TASK", 1000)
    plan = plan_of(catalog.unit_statement(spark, data_dir("sf0.01")))
    assert "AS DifValor" in plan and "AS DifValor" not in plan.split("rangepartitioning", 1)[1]


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(catalog.monthly_collections(spark, data_dir("sf0.01")))
    lojas = [line for line in plan.splitlines() if "lojas.parquet" in line and "FileScan" in line]
    assert lojas and "ReadSchema: struct<IDCond:bigint,NumLoja:string>" in lojas[0]


def test_selected_condominiums_are_broadcast_not_the_account_lines_shuffled(spark):
    df = catalog.invoice_detail(spark, data_dir("sf0.01"))
    df.collect()
    plan = plan_of(df)
    assert "hashpartitioning(IDCond" not in plan.split("AdaptiveSparkPlan isFinalPlan=true")[-1].split("+- == Initial Plan ==")[0]
