"""Every report that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from listlens import reports
from listlens.operators.reference_sql import all_sql
from tests.compare import duck, rows_of_duck, rows_of_spark, same_bag

SQL = all_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    got = getattr(reports, name)(spark, root)
    cols, want = rows_of_duck(duck(root), SQL[name])
    assert got.columns == cols
    have = rows_of_spark(got)
    assert len(have) == len(want)
    assert same_bag(have, want)
