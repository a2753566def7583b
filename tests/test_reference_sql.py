"""Every query with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from condoledger.operators import sql
from condoledger.plans import catalog
from tests.compare import assert_same_rows
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sql.names())
def test_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(catalog, name)(spark, root)
    assert_same_rows(df, root, sql.load(name))
