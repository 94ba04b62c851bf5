"""Each query with reference SQL agrees with it on the small and the odd tables."""

import os

import pytest

from compare import diff
from payflow.operators.sql import reference_sql
from payflow.plans import catalog

NAMES = sorted(reference_sql.all_queries())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    result = getattr(catalog, name)(spark, data_dir)
    problems = diff(result, data_dir, reference_sql.query_sql(name))
    assert not problems, "\n".join(problems)
