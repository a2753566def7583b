"""Reference SQL for the queries, one file per query, named after it.

Each file is a single SELECT over the source tables registered as views
under their own names (``boleto``, ``contas``, ``condominios``, ``lojas``,
``control_list``, ``boleto_changes``). They state what a query returns in
plain SQL and serve as its independent check.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    """The reference SQL of one query."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
