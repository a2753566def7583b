"""Suggestions, repaired account lines and made-up report runs against plain Python."""

from __future__ import annotations

import datetime as dt
import re
import time
import unicodedata
from collections import Counter, defaultdict

import pytest
from condoledger.operators.suggestions import suggested_condominiums
from condoledger.plans import catalog, repair
from condoledger.schema import CONDOMINIOS, CONTAS, LOJAS
from condoledger.sources.tables import read_table
from tests import plain
from tests.conftest import data_dir


def simple(text: str) -> str:
    split = unicodedata.normalize("NFD", text.lower())
    return " ".join("".join(c for c in split if not unicodedata.category(c).startswith("M")).split())


def edits_into_a_piece(key: str, name: str) -> int:
    row = [0] * (len(name) + 1)
    for i, k in enumerate(key, 1):
        before, row = row, [i]
        for j, n in enumerate(name, 1):
            row.append(min(before[j - 1] + (k != n), before[j] + 1, row[j - 1] + 1))
    return min(row)


def suggested(names: list[tuple], keys: list[str]) -> set[tuple]:
    found = set()
    for key in keys:
        near = [(edits_into_a_piece(simple(key), simple(n)), cond, n) for cond, n in names if n is not None]
        least = min(near, default=(99,))[0]
        if simple(key) and least <= len(simple(key)) // 8:
            found |= {(key, cond, n, d) for d, cond, n in near if d == least}
    return found


def test_suggestions_for_made_up_names(spark):
    names = [(1, "Residencial São João"), (2, "RESIDENCIAL SAO  JOAO II"), (3, "Edifício Jardim das Acácias"), (4, None), (5, ""),
             (6, "Edificio Jardim das Arcadias"), (7, "Sol"), (8, "100% Mar_Azul"), (9, "Condomínio Parque dos Girassóis Amarelos")]
    keys = ["residencial sao joao", "residencal são joão", "jardim das acasias", "jardim das a%", "sól", "sal", " ", "mar-azul", "marazul",
            "condominio parqe dos girasois amarelo", "parque dos girassois vermelhos", "xxxxxxxxxxxxxxxxxxxxxxxx"]
    found = suggested_condominiums(spark.createDataFrame(names, CONDOMINIOS), spark.createDataFrame([(k,) for k in keys], "report_key string"))
    want = suggested(names, keys)
    assert {r[0] for r in want} >= {"residencal são joão", "jardim das acasias", "sól", "mar-azul", "condominio parqe dos girasois amarelo"}
    assert Counter(map(tuple, found.collect())) == Counter(want)


def test_suggestions_for_long_names_take_seconds(spark):
    """Names made up for the test, as long as the longest that registers hold."""
    rest = " - associacao dos proprietarios e moradores do conjunto, administracao condominial integrada, setor de cobranca"
    names = [(i, f"Condominio Estrela {i:04d}{rest}") for i in range(2000)]
    key = f"condominio estrela 0007{rest}".replace("moradores", "moradoras")
    began = time.monotonic()
    found = suggested_condominiums(spark.createDataFrame(names, CONDOMINIOS), spark.createDataFrame([(key,)], "report_key string")).collect()
    assert time.monotonic() - began < 60
    assert [tuple(r) for r in found] == [(key, 7, names[7][1], 1)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_suggestions_for_the_control_list(spark, folder):
    root = data_dir(folder)
    names = [(r["IDCond"], r["Resumo"]) for r in plain.table(root, "condominios")]
    keys = [r.report_key for r in catalog.unmatched_control_entries(spark, root).collect()]
    assert Counter(map(tuple, catalog.control_entry_suggestions(spark, root).collect())) == Counter(suggested(names, keys))


def repaired(contas: list[tuple], lojas: list[tuple]) -> tuple[set[tuple], Counter]:
    form = lambda n: re.sub(r"^0+(?=.)", "", re.sub("[ \t\r\n]", "", n).lower(), flags=re.S) if n is not None else ""
    units = defaultdict(set)
    for cond, number in lojas:
        if cond is not None and form(number):
            units[cond, form(number)].add(number)
    exact = {u for u in lojas if None not in u}
    lines, table = set(), Counter()
    for line, count in Counter(contas).items():
        number, *unit = line
        fits = units.get((unit[0], form(unit[1])), set())
        new = next(iter(fits)) if len(fits) == 1 else None
        if tuple(unit) not in exact:
            lines.add((*line, count, {0: "unknown", 1: "repaired"}.get(len(fits), "ambiguous"), new))
            line = (number, unit[0], new or unit[1])
        table[line] += count
    return lines, table


def check_repair(spark, contas, lojas, scratch) -> set[str]:
    lines, table = repaired([tuple(r) for r in contas.collect()], [tuple(r) for r in lojas.collect()])
    for _ in range(2):  # a rerun replaces what the first run wrote
        found = repair.run_account_line_repair(spark, contas, lojas, scratch)
        assert Counter(map(tuple, found.collect())) == Counter(lines)
        assert Counter(map(tuple, repair.repaired_table(spark, scratch).collect())) == table
        assert spark.read.parquet(f"{scratch}/undecided_lines").count() == sum(r[4] != "repaired" for r in lines)
    again = repair.run_account_line_repair(spark, repair.repaired_table(spark, scratch), lojas, f"{scratch}/again")
    assert again.where("outcome = 'repaired'").count() == 0
    return {r[4] for r in lines}


def test_repair_of_made_up_lines(spark, scratch):
    lojas = [(1, "101"), (1, "0102"), (1, "A 1"), (1, "a1"), (1, "0"), (1, None), (1, " "), (2, "7"), (2, "7"), (None, "9")]
    contas = [("n1", 1, "101"), ("n2", 1, "0101"), ("n2", 1, "0101"), ("n3", 1, " 102\n"), ("n4", 1, "A1"), ("n5", 1, "000"), ("n6", 1, None),
              ("n7", 1, ""), ("n8", 2, "07 "), ("n9", 3, "7"), ("n10", None, "9"), ("n11", None, None), ("n12", 1, "101 ")]
    assert len(check_repair(spark, spark.createDataFrame(contas, CONTAS), spark.createDataFrame(lojas, LOJAS), scratch)) == 3


def test_repair_of_the_account_lines(spark, scratch):
    root = data_dir("odd")
    assert check_repair(spark, read_table(spark, root, "contas"), read_table(spark, root, "lojas"), scratch)
