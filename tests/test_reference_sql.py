"""Every job that has reference SQL returns the same rows as that SQL."""

import pytest

from conftest import assert_matches_sql
from wordloom.plans import catalog
from wordloom.plans.sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("level", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, name, level):
    from conftest import sf_dir

    root = sf_dir(level)
    df = catalog.JOBS[name](spark, root)
    assert_matches_sql(df, root, SQL[name])
