"""Every query that has reference SQL returns the same rows as that SQL.

The SQL runs in DuckDB over the same Parquet tables; rows are compared
without regard to order. Both the small tables and the odd ones (nulls,
repeated rows, repeated keys) are checked.
"""

from __future__ import annotations

import pytest

from bastion.functions import reference_sql
from bastion.plans import jobs

from compare import diff, duck, rows_of_duck, rows_of_spark

NAMES = sorted(reference_sql.available())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    got = rows_of_spark(getattr(jobs, name)(spark, tables_dir))
    want = rows_of_duck(duck(tables_dir), reference_sql.load(name))
    assert got == want, diff(got, want)
