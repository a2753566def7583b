"""Queries over the billing ledger in plain Python, one row at a time, to compare results with."""

from __future__ import annotations

import calendar
import datetime as dt
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

import pyarrow.parquet as pq


class Row(NamedTuple):
    cond: int
    name: str | None
    unit: str
    number: str
    month: str | None
    due: dt.datetime | None
    paid_at: dt.datetime | None
    value: Decimal | None
    paid_value: Decimal | None
    status: int

    @property
    def open(self) -> bool:
        return self.status == 10 and self.paid_at is None

    @property
    def due_day(self) -> dt.date | None:
        return self.due and self.due.date()

    @property
    def paid_day(self) -> dt.date | None:
        return self.paid_at and self.paid_at.date()

    @property
    def interest(self) -> Decimal:
        return max(Decimal(0), self.paid_value - self.value) if None not in (self.paid_value, self.value) else Decimal(0)


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def ledger(folder: str, boleto: list[dict] | None = None) -> list[Row]:
    """Every combination of invoice, account line, condominium and unit, repeats included."""
    names = {r["IDCond"]: r["Resumo"] for r in table(folder, "condominios")}
    units = Counter((r["IDCond"], r["NumLoja"]) for r in table(folder, "lojas") if None not in r.values())
    lines = defaultdict(list)
    for r in table(folder, "contas"):
        lines[r["NossoNumCNAB"]] += [(r["IDCond"], r["NumLoja"])] * units[r["IDCond"], r["NumLoja"]]
    rows = []
    for r in table(folder, "boleto") if boleto is None else boleto:
        if r["Situacao"] not in (20, 30, None):
            values = [r[c] for c in ("MesReferencia", "DataVencimento", "DataPagamento", "Valor", "ValorPagamento", "Situacao")]
            rows += [Row(c, names[c], u, r["NossoNumCNAB"], *values) for c, u in lines[r["NossoNumCNAB"]] if c in names]
    return rows


def merged(folder: str, until: dt.datetime = dt.datetime.max) -> list[dict]:
    """The invoice table after all changes committed by a time, whenever they arrived."""
    latest: dict = {}
    for r in table(folder, "boleto_changes"):
        if r["changed_at"] <= until:
            order = (-r["change_seq"], r["loaded_at"])
            if r["NossoNumCNAB"] not in latest or order < latest[r["NossoNumCNAB"]][0]:
                latest[r["NossoNumCNAB"]] = order, r
    kept = [r for r in table(folder, "boleto") if r["NossoNumCNAB"] not in latest]
    return kept + [r for _, r in latest.values() if r["op"] != "D"]


def cents(amount: Decimal) -> Decimal:
    return Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)


def total(values) -> Decimal:
    return cents(sum((v for v in values if v is not None), Decimal(0)))


def grouped(rows: list[Row], key) -> dict:
    found = defaultdict(list)
    for row in rows:
        found[key(row)].append(row)
    return found


def by_unit(row: Row) -> tuple:
    return row.cond, row.unit


def late_days(row: Row) -> int | None:
    return (row.paid_day - row.due_day).days if row.paid_at and row.due else None


def index(day: dt.date) -> int:
    return day.year * 12 + day.month - 1


def month_end(month: int) -> dt.date:
    return dt.date(month // 12, month % 12 + 1, calendar.monthrange(month // 12, month % 12 + 1)[1])


def text(month: int) -> str:
    return f"{month // 12:04d}-{month % 12 + 1:02d}"


def read_month(name: str | None) -> int | None:
    if found := re.fullmatch(r"([0-9]{4})-(0[1-9]|1[0-2])", name or ""):
        return int(found[1]) * 12 + int(found[2]) - 1
    if found := re.fullmatch(r"(0[1-9]|1[0-2])/([0-9]{4})", name or ""):
        return int(found[2]) * 12 + int(found[1]) - 1
    return None


def bucket(days: int | None) -> str:
    if days is None:
        return "unknown"
    return next((b for most, b in ((0, "not_due"), (30, "1-30"), (60, "31-60"), (90, "61-90"), (180, "91-180")) if days <= most), "181+")


# ------------------------------------------------------- reports, not de-duplicated


def delinquents(rows: list[Row], parsed: bool = False) -> set[tuple]:
    found = set()
    for (name, unit), own in grouped([r for r in rows if r.open], lambda r: (r.name, r.unit)).items():
        months = [r.month for r in own if r.month is not None and (not parsed or read_month(r.month) is not None)]
        oldest = min(months, key=lambda m: (read_month(m), m) if parsed else m, default=None)
        found.add((name, unit, len(own), total(r.value for r in own), oldest))
    return found


def condominiums(rows: list[Row]) -> set[tuple]:
    found = set()
    for name, own in grouped(rows, lambda r: r.name).items():
        units, owing = {r.unit for r in own}, {r.unit for r in own if r.open}
        paid = [r for r in own if r.paid_at]
        found.add((name, len(units), len(owing), len(paid), sum(r.open for r in own), total(r.paid_value for r in paid),
                   total(r.value for r in own if r.open), total(r.interest for r in paid), round(100 * len(owing) / len(units), 2)))
    return found


def weekly_changes(folder: str, selected: set, runs: list[dt.datetime]) -> set[tuple]:
    """Compute the delinquent-unit report for every run time on its own, then compare each with the one before."""
    found, before = set(), None
    for when in runs:
        rows = [r for r in ledger(folder, merged(folder, when)) if (r.cond, r.name) in selected]
        now = {r[:2]: r[2:4] for r in delinquents(rows)}
        for unit in (now.keys() | before.keys() if before is not None else ()):
            (n, amount), (m, old) = now.get(unit, (0, Decimal("0.00"))), before.get(unit, (0, Decimal("0.00")))
            if (n, amount) != (m, old):
                found.add((when.date(), *unit, "entered" if not m else "left" if not n else "changed", m, n, old, amount))
        before = now
    return found


# ------------------------------------------------------------ over distinct rows


def monthly_collections(rows: list[Row]) -> set[tuple]:
    paid = grouped([r for r in rows if r.paid_at], lambda r: (r.cond, text(index(r.paid_at))))
    return {(*key, len(own), total(r.paid_value for r in own), total(r.interest for r in own)) for key, own in paid.items()}


def open_by_reference_month(rows: list[Row]) -> set[tuple]:
    found = grouped([r for r in rows if r.open], lambda r: (r.cond, r.month))
    return {(*key, len(own), len({r.unit for r in own}), total(r.value for r in own)) for key, own in found.items()}


def delinquency_aging(rows: list[Row], as_of: dt.date = dt.date(2026, 3, 1)) -> set[tuple]:
    found = set()
    for unit, own in grouped([r for r in rows if r.open], by_unit).items():
        values, oldest = [r.value for r in own if r.value is not None], min((r.due for r in own if r.due), default=None)
        days = (as_of - oldest.date()).days if oldest else None
        found.add((*unit, len(own), total(values) if values else None, oldest, days, bucket(days)))
    return found


def top_delinquent_units(rows: list[Row]) -> set[tuple]:
    ranked = sorted((r for r in delinquency_aging(rows) if r[3] is not None), key=lambda r: (-r[3], r[0], r[1].encode()))
    return {(i, *r) for i, r in enumerate(ranked[:100], 1)}


def worst_condominiums(rows: list[Row]) -> set[tuple]:
    rates = []
    for (cond, name), own in grouped(rows, lambda r: (r.cond, r.name)).items():
        units, owing = len({r.unit for r in own}), len({r.unit for r in own if r.open})
        rates.append((-owing / units, -owing, cond, name, units))
    return {(i, cond, name, units, -owing, -rate) for i, (rate, owing, cond, name, units) in enumerate(sorted(rates)[:20], 1)}


def chronic_delinquent_units(rows: list[Row]) -> set[tuple]:
    found = set()
    for unit, own in grouped([r for r in rows if r.open], by_unit).items():
        months = {read_month(r.month) for r in own} - {None}
        runs = [next(n for n in range(1, 9999) if m + n not in months) for m in sorted(months) if m - 1 not in months]
        starts = [m for m in sorted(months) if m - 1 not in months]
        if runs and max(runs) >= 3:
            start = starts[runs.index(max(runs))]
            found.add((*unit, max(runs), text(start), text(start + max(runs) - 1), len(months)))
    return found


def late_payment_stats(rows: list[Row]) -> set[tuple]:
    found = set()
    for cond, own in grouped([r for r in rows if late_days(r) is not None], lambda r: r.cond).items():
        late = [late_days(r) for r in own if late_days(r) > 0]
        found.add((cond, len(own), len(late), sum(late) / len(late) if late else None, len(late) / len(own)))
    return found


def by_due_month(rows: list[Row]) -> dict:
    return grouped([r for r in rows if r.value is not None and r.due], lambda r: (r.cond, text(index(r.due))))


def collection_rate_by_due_month(rows: list[Row]) -> set[tuple]:
    found = set()
    for key, own in by_due_month(rows).items():
        billed, collected = sum(r.value for r in own), sum(r.value for r in own if r.paid_at)
        found.add((*key, len(own), cents(billed), cents(collected), float(collected) / float(billed) if billed else None))
    return found


def collection_curve(rows: list[Row]) -> set[tuple]:
    within = lambda own, days: total(r.value for r in own if r.paid_at and late_days(r) <= days)
    return {(*key, len(own), total(r.value for r in own), *(within(own, d) for d in (0, 30, 60, 90))) for key, own in by_due_month(rows).items()}


def open_balance_history(rows: list[Row]) -> set[tuple]:
    found = set()
    for month in range(2018 * 12, 2026 * 12 + 2):
        end = month_end(month)
        overdue = [r for r in rows if r.due and r.due_day <= end and (r.paid_day > end if r.paid_at else r.status == 10)]
        for cond, own in grouped(overdue, lambda r: r.cond).items():
            values = [r.value for r in own if r.value is not None]
            found.add((cond, text(month), len(own), total(values) if values else None))
    return found


def unit_payment_profile(rows: list[Row]) -> set[tuple]:
    found = set()
    for unit, own in grouped(rows, by_unit).items():
        days, due = [d for d in map(late_days, own) if d is not None], [r.due for r in own if r.due]
        found.add((*unit, len(own), sum(bool(r.paid_at) for r in own), sum(d <= 0 for d in days), sum(d > 0 for d in days),
                   sum(r.open for r in own), total(r.value for r in own if r.open), min(due, default=None), max(due, default=None)))
    return found


def time_to_payment_curves(rows: list[Row], as_of: dt.date = dt.date(2026, 3, 1)) -> set[tuple]:
    found = set()
    observed = [r for r in rows if r.due and r.due_day < as_of and (r.paid_at or r.open)]
    for cond, own in grouped(observed, lambda r: r.cond).items():
        made = lambda r: r.paid_at is not None and r.paid_day < as_of
        days = [(max(0, late_days(r)) if made(r) else (as_of - r.due_day).days - 1, made(r)) for r in own]
        left = 1.0
        for day in sorted({d for d, paid in days if paid}):
            at_risk, paid = sum(d >= day for d, _ in days), sum(d == day and p for d, p in days)
            left *= 1 - paid / at_risk
            found.add((cond, day, at_risk, paid, left))
    return found


def aging_bucket_movements(rows: list[Row]) -> set[tuple]:
    counts: Counter = Counter()
    for (cond, _), own in grouped([r for r in rows if r.due], by_unit).items():
        first, before = min(r.due_day for r in own), None
        for month in range(2018 * 12, 2026 * 12 + 2):
            end = month_end(month)
            overdue = [r.due_day for r in own if r.due_day < end and (r.paid_day > end if r.paid_at else r.status == 10)]
            now = bucket((end - min(overdue)).days) if overdue else "current"
            if before is not None and first <= month_end(month - 1):
                counts[cond, text(month), before, now] += 1
            before = now
    return {(*key, n) for key, n in counts.items()}


def payment_behaviour_breaks(rows: list[Row], as_of: dt.date = dt.date(2026, 3, 1), least: int = 12) -> set[tuple]:
    found = set()
    observed = [r for r in rows if r.due and r.due_day < as_of and (r.paid_at or r.open)]
    for cond, own in grouped(observed, lambda r: r.cond).items():
        months = sorted(grouped(own, lambda r: index(r.due)).items())
        shares = [sum(late_days(r) is not None and late_days(r) <= 0 for r in m) / len(m) for _, m in months]
        mean = lambda part: sum(part) / len(part)
        off = lambda part: sum((s - mean(part)) ** 2 for s in part)
        if len(set(shares)) > 1:
            splits = [(i, 1 - (off(shares[:i]) + off(shares[i:])) / off(shares)) for i in range(least, len(shares) - least + 1)]
            if splits:
                i, strength = next(s for s in splits if s[1] >= max(x for _, x in splits) - 1e-9)
                found.add((cond, text(months[i][0]), mean(shares[:i]), mean(shares[i:]), strength))
    return found


def double_billed_charges(rows: list[Row], max_days: int = 5, most: Decimal = Decimal("0.01")) -> set[tuple]:
    matches = defaultdict(list)
    for unit, own in grouped([r for r in rows if r.due and r.value is not None], by_unit).items():
        for a in own:
            for b in own:
                days = abs((a.due_day - b.due_day).days)
                if a.number < b.number and days <= max_days and abs(a.value - b.value) <= most * max(abs(a.value), abs(b.value)):
                    matches[*unit, a.number, b.number].append((days, bool(a.paid_at), bool(b.paid_at)))
    return {(*key, min(d for d, *_ in m), any(a for _, a, _ in m) and any(b for *_, b in m)) for key, m in matches.items()}
