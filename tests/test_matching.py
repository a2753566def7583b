"""Substring selection through the gram index equals a brute-force LIKE."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from condoledger.operators.matching import exact_name_matches, name_matches

ALPHABET = "ab %_\\['é"


def brute_like(name: str | None, key: str) -> bool:
    """Reference semantics: name contains key; % any run, _ one character."""
    if name is None:
        return False
    parts = []
    for ch in key:
        parts.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return re.search("".join(parts), name.lower(), re.S) is not None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    names=st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=8)), min_size=1, max_size=8),
    keys=st.lists(st.text(ALPHABET, min_size=1, max_size=4), min_size=1, max_size=5, unique=True),
)
def test_name_matches_equals_brute_force(spark, names, keys):
    condos = spark.createDataFrame(list(enumerate(names)), "IDCond long, Resumo string")
    key_df = spark.createDataFrame([(k,) for k in keys], "report_key string")
    got = sorted((r.report_key, r.IDCond) for r in name_matches(condos, key_df).collect())
    want = sorted((k, i) for i, n in enumerate(names) for k in keys if brute_like(n, k))
    assert got == want


def test_exact_matches_ignore_case_and_trailing_spaces(spark):
    condos = spark.createDataFrame(
        [(1, "Sol"), (2, "SOL  "), (3, " Sol"), (4, "Sol Nascente"), (5, "50%_off"), (6, None)],
        "IDCond long, Resumo string",
    )
    keys = spark.createDataFrame([("sol",), ("50%_off",)], "report_key string")
    got = sorted((r.report_key, r.IDCond) for r in exact_name_matches(condos, keys).collect())
    assert got == [("50%_off", 5), ("sol", 1), ("sol", 2)]
    like = sorted((r.report_key, r.IDCond) for r in name_matches(condos, keys).collect())
    assert set(got) <= set(like)


def test_case_sensitive_matching_keeps_case(spark):
    from condoledger.schema import CONTROL_LIST
    from condoledger.sources.control import active_keys

    condos = spark.createDataFrame([(1, "Sol"), (2, "SOL"), (3, "Solar ")], "IDCond long, Resumo string")
    control = spark.createDataFrame([(" Sol ", "true")], CONTROL_LIST)
    keys = active_keys(control, case_sensitive=True)
    like = sorted(r.IDCond for r in name_matches(condos, keys, case_sensitive=True).collect())
    exact = sorted(r.IDCond for r in exact_name_matches(condos, keys, case_sensitive=True).collect())
    assert like == [1, 3] and exact == [1]
    folded = sorted(r.IDCond for r in name_matches(condos, active_keys(control)).collect())
    assert folded == [1, 2, 3]
