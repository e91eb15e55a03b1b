"""Each job equals the SQL statement of its result, run in DuckDB, on the
small copy of the tables that carries NULLs, repeated rows and repeated keys."""

import pytest

from cohortkit.plans import result_sql, result_sql_names
from cohortkit.plans.catalog import JOB_NAMES, job
from tests.helpers import assert_same_rows

NAMES = [n for n in result_sql_names() if n in JOB_NAMES]


def test_every_statement_names_a_job():
    assert set(result_sql_names()) <= set(JOB_NAMES)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement_on_odd_rows(spark, odd, name):
    assert_same_rows(job(name)(spark, odd), result_sql(name), odd)
