"""Ready-to-run queries over a folder of billing tables.

Each function takes a session and the folder holding the tables
(``boleto``, ``contas``, ``condominios``, ``lojas``, ``control_list``,
``boleto_changes``, one Parquet file or folder each) and returns a lazy
DataFrame. Nothing runs until the caller acts on the result, except for
counting the account lines, and the jobs, which write their outputs under the
session's shared folder.
"""

from __future__ import annotations

import datetime as dt
import os
import posixpath

from pyspark.sql import DataFrame, SparkSession

from condoledger.functions import rules
from condoledger.operators import (
    analytics, changes, double_billing, matching, quality, reports, risk, states, suggestions, trends,
)
from condoledger.operators.ledger import billing_ledger as _billing_ledger
from condoledger.operators.ledger import distinct_ledger, ledger_tasks
from condoledger.plans import backfill, compaction, jobs, repair
from condoledger.plans.sinks import write_invoice_table
from condoledger.schema import BillingTables
from condoledger.session import fresh_work_dir
from condoledger.sources.control import active_keys, control_keys, read_control
from condoledger.sources.control import slug_collisions as _slug_collisions
from condoledger.sources.tables import read_billing_tables, read_table
from condoledger.streaming import feeds, logs


def _tables(spark: SparkSession, root: str) -> BillingTables:
    return read_billing_tables(spark, root)


def _keys(spark: SparkSession, root: str) -> DataFrame:
    return active_keys(read_control(spark, posixpath.join(root, "control_list.parquet")))


# ------------------------------------------------------------- building blocks


def control_list_load(spark: SparkSession, root: str) -> DataFrame:
    return control_keys(read_control(spark, posixpath.join(root, "control_list.parquet"))).orderBy("report_key")


def slug_collisions(spark: SparkSession, root: str) -> DataFrame:
    return _slug_collisions(read_control(spark, posixpath.join(root, "control_list.parquet")))


def name_matches(spark: SparkSession, root: str) -> DataFrame:
    return matching.name_matches(read_table(spark, root, "condominios"), _keys(spark, root))


def exact_name_matches(spark: SparkSession, root: str) -> DataFrame:
    return matching.exact_name_matches(
        read_table(spark, root, "condominios"), _keys(spark, root)
    )


def report_key_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return matching.report_key_overlaps(name_matches(spark, root))


def billing_ledger(spark: SparkSession, root: str) -> DataFrame:
    return _billing_ledger(_tables(spark, root))


def payment_classification(spark: SparkSession, root: str) -> DataFrame:
    boleto = read_table(spark, root, "boleto")
    return boleto.select(
        "NossoNumCNAB",
        "Situacao",
        rules.settled().alias("settled"),
        rules.paid().alias("paid"),
        rules.is_open().alias("open"),
        rules.excluded().alias("excluded"),
        rules.dif_valor().alias("DifValor"),
        rules.tipo_dif().alias("TipoDif"),
        rules.status_label().alias("Status"),
    )


# ------------------------------------------------------------------ reports


def invoice_detail(spark: SparkSession, root: str) -> DataFrame:
    return reports.invoice_detail(_tables(spark, root), _keys(spark, root), match="like")


def invoice_detail_exact_match(spark: SparkSession, root: str) -> DataFrame:
    return reports.invoice_detail(_tables(spark, root), _keys(spark, root), match="exact")


def unit_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.unit_summary(_tables(spark, root), _keys(spark, root))


def unit_summary_by_unit_identity(spark: SparkSession, root: str) -> DataFrame:
    return reports.unit_summary(_tables(spark, root), _keys(spark, root), by_identity=True)


def unit_statement(spark: SparkSession, root: str) -> DataFrame:
    return reports.unit_statement(_tables(spark, root), _keys(spark, root))


def report_stats(spark: SparkSession, root: str) -> DataFrame:
    tables, keys = _tables(spark, root), _keys(spark, root)
    rows = reports.selected_rows(tables, matching.name_matches(tables.condominios, keys))
    summary = reports.unit_summary_from_detail(rows)
    return reports.report_stats(keys, rows, summary)


def condominium_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.condominium_summary(_tables(spark, root), _keys(spark, root))


def condominium_summary_invoice_grain(spark: SparkSession, root: str) -> DataFrame:
    return reports.condominium_summary(
        _tables(spark, root), _keys(spark, root), grain="invoice"
    )


def delinquent_units(spark: SparkSession, root: str) -> DataFrame:
    return reports.delinquent_units(_tables(spark, root), _keys(spark, root))


def delinquent_units_invoice_grain(spark: SparkSession, root: str) -> DataFrame:
    return reports.delinquent_units(_tables(spark, root), _keys(spark, root), grain="invoice")


def delinquent_units_parsed_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.delinquent_units(_tables(spark, root), _keys(spark, root), parse_months=True)


def portfolio_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.portfolio_totals(condominium_summary(spark, root))


def portfolio_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.portfolio_overview(portfolio_totals(spark, root))


def condominium_summary_approx(spark: SparkSession, root: str) -> DataFrame:
    return reports.condominium_summary_approx(_tables(spark, root), _keys(spark, root))


# ---------------------------------------------------------------- analytics


def _distinct_ledger(spark: SparkSession, root: str) -> DataFrame:
    return distinct_ledger(_tables(spark, root))


def monthly_collections(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_collections(_distinct_ledger(spark, root))


def open_by_reference_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.open_by_reference_month(_distinct_ledger(spark, root))


def delinquency_aging(spark: SparkSession, root: str) -> DataFrame:
    return analytics.delinquency_aging(_distinct_ledger(spark, root)).orderBy(
        "IDCond", "NumLoja"
    )


def top_delinquent_units(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_delinquent_units(analytics.delinquency_aging(_distinct_ledger(spark, root)))


def worst_condominiums(spark: SparkSession, root: str) -> DataFrame:
    tables = _tables(spark, root)
    return analytics.worst_condominiums(distinct_ledger(tables), tables.condominios)


def chronic_delinquent_units(spark: SparkSession, root: str) -> DataFrame:
    return analytics.chronic_delinquent_units(_distinct_ledger(spark, root))


def late_payment_stats(spark: SparkSession, root: str) -> DataFrame:
    return analytics.late_payment_stats(_distinct_ledger(spark, root))


def collection_rate_by_due_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.collection_rate_by_due_month(_distinct_ledger(spark, root))


def collection_curve(spark: SparkSession, root: str) -> DataFrame:
    return analytics.collection_curve(_distinct_ledger(spark, root))


def open_balance_history(spark: SparkSession, root: str) -> DataFrame:
    return analytics.open_balance_history(_distinct_ledger(spark, root))


def unit_payment_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.unit_payment_profile(_distinct_ledger(spark, root))


def open_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.open_amount_quantiles(analytics.delinquency_aging(_distinct_ledger(spark, root)))


def days_late_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.days_late_quantiles(_distinct_ledger(spark, root))


def default_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Risk of the invoices due in November 2025, learned from what its first morning knew."""
    tables = _tables(spark, root)
    return risk.default_risk(distinct_ledger(tables), tasks=ledger_tasks(tables))


def time_to_payment_curves(spark: SparkSession, root: str) -> DataFrame:
    return trends.time_to_payment(_distinct_ledger(spark, root))


def aging_bucket_movements(spark: SparkSession, root: str) -> DataFrame:
    return trends.bucket_movements(_distinct_ledger(spark, root))


def double_billed_charges(spark: SparkSession, root: str) -> DataFrame:
    return double_billing.double_billed(_distinct_ledger(spark, root))


def payment_behaviour_breaks(spark: SparkSession, root: str) -> DataFrame:
    return trends.behaviour_breaks(_distinct_ledger(spark, root))


# ------------------------------------------------------------- data quality


def invoices_without_account_line(spark: SparkSession, root: str) -> DataFrame:
    return quality.invoices_without_account_line(
        read_table(spark, root, "boleto"), read_table(spark, root, "contas")
    )


def orphan_account_lines(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.orphan_account_lines(t.contas, t.boleto, t.condominios, t.lojas)


def duplicate_account_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_account_lines(read_table(spark, root, "contas"))


def unmatched_control_entries(spark: SparkSession, root: str) -> DataFrame:
    keys = _keys(spark, root)
    matches = matching.name_matches(read_table(spark, root, "condominios"), keys)
    return quality.unmatched_control_entries(keys, matches)


def control_entry_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Condominiums that the entries selecting none probably mean."""
    return suggestions.suggested_condominiums(read_table(spark, root, "condominios"), unmatched_control_entries(spark, root))


def namesake_condominiums(spark: SparkSession, root: str) -> DataFrame:
    return quality.namesake_condominiums(read_table(spark, root, "condominios"))


def payment_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return quality.payment_anomalies(read_table(spark, root, "boleto"))


def duplicate_invoices(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_invoices(read_table(spark, root, "boleto"))


def reference_month_formats(spark: SparkSession, root: str) -> DataFrame:
    return quality.reference_month_formats(read_table(spark, root, "boleto"))


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return quality.status_distribution(read_table(spark, root, "boleto"))


def units_without_invoices(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.units_without_invoices(t.lojas, t.contas, t.condominios)


def missing_billing_months(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.missing_billing_months(t.lojas, t.contas, t.boleto)


# -------------------------------------------------------------- change feed


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "boleto_changes")


def change_feed_dedup(spark: SparkSession, root: str) -> DataFrame:
    return changes.dedup_changes(_changes(spark, root))


def invoice_versions(spark: SparkSession, root: str) -> DataFrame:
    return changes.invoice_versions(_changes(spark, root))


def boleto_changes_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed into the extract and write the current invoice table."""
    merged = changes.merge_changes(read_table(spark, root, "boleto"), _changes(spark, root))
    return write_invoice_table(spark, merged, fresh_work_dir(spark, "merged_boleto"))


def snapshot_feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return changes.snapshot_feed_reconciliation(read_table(spark, root, "boleto"), _changes(spark, root))


def change_feed_lateness(spark: SparkSession, root: str) -> DataFrame:
    return changes.change_feed_lateness(_changes(spark, root))


def _merged_tables(spark: SparkSession, root: str) -> BillingTables:
    tables = _tables(spark, root)
    return tables.replace_boleto(changes.merge_changes(tables.boleto, _changes(spark, root)))


def condominium_summary_after_changes(spark: SparkSession, root: str) -> DataFrame:
    return reports.condominium_summary(_merged_tables(spark, root), _keys(spark, root))


def delinquent_units_after_changes(spark: SparkSession, root: str) -> DataFrame:
    return reports.delinquent_units(_merged_tables(spark, root), _keys(spark, root))


def weekly_report_changes(spark: SparkSession, root: str) -> DataFrame:
    """What changed in the delinquent-unit report between the Mondays of March 2026."""
    return states.report_changes(_tables(spark, root), _changes(spark, root), _keys(spark, root))


def change_log_compaction_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the change feed as a log, then fold it into the invoice table month by month."""
    work = fresh_work_dir(spark, "compaction")
    log_path = posixpath.join(work, "log")
    compaction.land_change_log(_changes(spark, root), log_path)
    return compaction.compact_change_log(spark, read_table(spark, root, "boleto"), log_path, posixpath.join(work, "table"))


# ---------------------------------------------------------------- streaming


def _feed(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    path = os.path.join(root, "boleto_changes.parquet")
    if os.path.isdir(path):
        return feeds.change_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    return feeds.change_stream(spark, root, "boleto_changes.parquet", max_files_per_trigger)


def daily_collections_stream(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_work_dir(spark, "daily_collections")
    feeds.run_daily_collections(_feed(spark, root), work, posixpath.join(work, "checkpoint"))
    return logs.published(spark, work)


def boleto_changes_stream_merge(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_work_dir(spark, "invoice_merge")
    log = posixpath.join(work, "change_log")
    feeds.run_merge_stream(_feed(spark, root), log, posixpath.join(work, "checkpoint"))
    current = feeds.current_invoices(spark, read_table(spark, root, "boleto"), log)
    return write_invoice_table(spark, current, posixpath.join(work, "invoices"))


def open_balance_stream(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_work_dir(spark, "open_balance")
    feeds.run_open_balances(_feed(spark, root), read_table(spark, root, "contas"), work, posixpath.join(work, "checkpoint"))
    return logs.published(spark, work)


def overdue_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_work_dir(spark, "overdue_alerts")
    feeds.run_overdue_alerts(_feed(spark, root), read_table(spark, root, "contas"), work, posixpath.join(work, "checkpoint"))
    return logs.published(spark, work)


# --------------------------------------------------------------------- jobs


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _control(spark: SparkSession, root: str) -> DataFrame:
    return read_control(spark, posixpath.join(root, "control_list.parquet"))


def billing_tables_load(spark: SparkSession, root: str) -> DataFrame:
    """Land this run's snapshot of the four billing tables."""
    _, manifest = jobs.land_snapshot(
        spark, _tables(spark, root), fresh_work_dir(spark, "snapshots"), jobs.run_id_of(_now())
    )
    return manifest.orderBy("table")


def individual_reports_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.run_individual_reports(
        spark, _tables(spark, root), _control(spark, root), fresh_work_dir(spark, "reports"),
        jobs.run_id_of(_now()),
    )


def individual_reports_restart(spark: SparkSession, root: str) -> DataFrame:
    """Run the per-entry reports twice under one stamp; the rerun replaces the first."""
    tables, control = _tables(spark, root), _control(spark, root)
    output, run_id = fresh_work_dir(spark, "reports"), jobs.run_id_of(_now())
    jobs.run_individual_reports(spark, tables, control, output, run_id).count()
    return jobs.run_individual_reports(spark, tables, control, output, run_id)


def consolidated_report_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.run_consolidated_report(
        spark, _tables(spark, root), _control(spark, root), fresh_work_dir(spark, "reports"),
        jobs.run_id_of(_now()),
    )


def detail_export_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.run_detail_export(
        spark, _tables(spark, root), _control(spark, root), fresh_work_dir(spark, "exports"),
        jobs.run_id_of(_now()),
    )


def weekly_reports_run(spark: SparkSession, root: str) -> DataFrame:
    """The weekly run over a snapshot of the tables landed for this run."""
    return jobs.run_weekly(
        spark,
        _tables(spark, root),
        _control(spark, root),
        fresh_work_dir(spark, "reports"),
        _now(),
        snapshot_root=fresh_work_dir(spark, "snapshots"),
    )


def collection_notices_job(spark: SparkSession, root: str) -> DataFrame:
    """Collection notices for the debt overdue on 1 March 2026."""
    return jobs.run_collection_notices(
        spark, _tables(spark, root), _control(spark, root), fresh_work_dir(spark, "notices"),
        jobs.run_id_of(_now()), dt.date(2026, 3, 1),
    )


def report_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Account for every invoice: in the per-entry reports, or why not."""
    return jobs.run_report_reconciliation(
        spark, _tables(spark, root), _control(spark, root), fresh_work_dir(spark, "reconciliation"),
        jobs.run_id_of(_now()),
    )


def account_line_repair_job(spark: SparkSession, root: str) -> DataFrame:
    """Repair mistyped unit numbers in a copy of the account lines."""
    return repair.run_account_line_repair(
        spark, read_table(spark, root, "contas"), read_table(spark, root, "lojas"), fresh_work_dir(spark, "repair"))


def _two_runs(spark: SparkSession, tables: BillingTables, control: DataFrame) -> str:
    """An output root with a weekly run that ended, and one stopped before the portfolio report."""
    output = fresh_work_dir(spark, "reports")
    jobs.run_weekly(spark, tables, control, output, dt.datetime(2026, 3, 2, 6))
    jobs.run_individual_reports(spark, tables, control, output, "20260309_060000")
    return output


def report_runs_status(spark: SparkSession, root: str) -> DataFrame:
    """The state of a finished and a stopped run."""
    return jobs.runs_status(spark, _two_runs(spark, _tables(spark, root), _control(spark, root)))


def missed_runs_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """Make up the runs of March 2026 after one that ended and one that stopped."""
    tables, control = _tables(spark, root), _control(spark, root)
    return backfill.backfill_runs(spark, tables, _changes(spark, root), control, _two_runs(spark, tables, control), states.WEEKLY_RUNS)


def output_audit(spark: SparkSession, root: str) -> DataFrame:
    """Write today's per-entry and portfolio reports, then audit the day."""
    tables, control = _tables(spark, root), _control(spark, root)
    output, when = fresh_work_dir(spark, "reports"), _now()
    jobs.run_individual_reports(spark, tables, control, output, jobs.run_id_of(when)).count()
    jobs.run_consolidated_report(spark, tables, control, output, jobs.run_id_of(when)).count()
    return jobs.audit_outputs(spark, output, when.strftime("%Y%m%d"))
