import os

import pytest
from sql_compare import compare, duck

from salesflow.expected_sql import EXPECTED_SQL
from salesflow.plans import jobs


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_its_sql(spark, data_dir, name, folder):
    path = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, path)
    ok, why = compare(df, duck(path), EXPECTED_SQL[name])
    assert ok, f"{name} on {folder}: {why}"
