"""The command line lists jobs, runs one and builds the report from exports."""

from cohortkit.__main__ import main
from cohortkit.plans import surveys


def test_list(capsys):
    assert main(["list"]) == 0
    assert "prevalence_report" in capsys.readouterr().out.split()


def test_run_writes_the_job_result(spark, odd, tmp_path):
    out = str(tmp_path / "race")
    assert main(["run", "prevalence_by_race", odd, "--output", out, "--format", "csv"]) == 0
    got = spark.read.option("header", True).schema("_IMPRACE DOUBLE, n_pairs BIGINT, prevalence DOUBLE").csv(out)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, surveys.prevalence_by_race(spark, odd).collect()))
    assert not spark.sparkContext._jsc.sc().isStopped()
