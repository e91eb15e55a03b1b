"""Every job runs on empty tables: no rows of data, at most its summary rows
(for example one per bin, cell or profiled column)."""

import pytest

from cohortkit.plans.catalog import JOB_NAMES, job
from tests.tables import write_tables


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    return write_tables(folder, health_interviews=[], risk_factor_responses=[], study_participants=[], sensor_readings=[])


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_runs_on_empty_tables(spark, empty, name):
    df = job(name)(spark, empty)
    rows = df.collect()
    assert len(rows) <= 21 and df.columns
