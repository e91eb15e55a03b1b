"""Results do not depend on how many partitions the shuffles use."""

import pytest

from cohortkit.plans import participants, readings, surveys

JOBS = [
    surveys.prevalence_report,
    surveys.stratum_counts,
    participants.imputation_by_group,
    participants.histogram,
    readings.gap_fill_comparison,
    readings.location_gap_runs,
    readings.activity_sessions,
    readings.histogram_by_subject,
]


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_for_any_partition_count(spark, odd, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(job(spark, odd))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = _rows(job(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven
