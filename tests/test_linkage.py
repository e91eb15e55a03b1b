"""Survey linkage: the two-row golden join and pre-aggregated prevalence."""

from pathlib import Path

from pyspark.sql import functions as F

from cohortkit.operators.linkage import (
    link_pairs,
    linked_strata,
    prevalence,
    prevalence_breakdowns,
    stratum_counts,
)
from cohortkit.plans import surveys
from tests.tables import ts, write_tables

INTERVIEW_ROWS = [
    # SEX, MRACBPI2, HISPAN_I, AGE_P, DIBEV1 of five sample interviews (a fixed example)
    (2, 1, 12, 65, 2),
    (1, 1, 12, 19, 2),
    (1, 1, 12, 45, 2),
    (2, 1, 12, 67, 2),
    (1, 1, 0, 40, 2),
]
RESPONSE_ROWS = [
    # SEX, _AGEG5YR, _IMPRACE, _LLCPWT of five sample responses (a fixed example)
    (2.0, 11.0, 1.0, 79.4259469451),
    (1.0, 10.0, 1.0, 89.6945803304),
    (1.0, 11.0, 1.0, 440.1213761783),
    (2.0, 11.0, 1.0, 194.8671644651),
    (2.0, 10.0, 1.0, 169.0878883272),
]


def _surveys(spark):
    i = spark.createDataFrame(
        [(n, 2015, *r) for n, r in enumerate(INTERVIEW_ROWS)],
        "interview_id LONG, SRVY_YR INT, SEX INT, MRACBPI2 INT, HISPAN_I INT, AGE_P INT, DIBEV1 INT",
    )
    r = spark.createDataFrame(
        [(n, 1.0, *x) for n, x in enumerate(RESPONSE_ROWS)],
        "response_id LONG, _STATE DOUBLE, SEX DOUBLE, _AGEG5YR DOUBLE, _IMPRACE DOUBLE, _LLCPWT DOUBLE",
    )
    return r, i


def test_golden_join(spark):
    r, i = _surveys(spark)
    pairs = link_pairs(r, i).select("SEX", "_AGEG5YR", "_IMPRACE", "_LLCPWT", "DIBEV1").collect()
    assert sorted(tuple(p) for p in pairs) == [(2.0, 10.0, 1.0, 169.0878883272, 2)] * 2


def test_golden_prevalence_is_zero(spark):
    r, i = _surveys(spark)
    rows = prevalence_breakdowns(linked_strata(r, i)).collect()
    assert {(x["breakdown"], x["level"]) for x in rows} == {("_IMPRACE", 1.0), ("SEX", 2.0), ("_AGEG5YR", 10.0)}
    assert all(x["n_pairs"] == 2 and x["prevalence"] == 0.0 for x in rows)


def test_preaggregated_equals_pairs(spark, odd):
    from cohortkit.sources.tables import read_interviews, read_responses

    r = read_responses(spark, odd).dropDuplicates(["response_id"])
    i = read_interviews(spark, odd).dropDuplicates(["interview_id"])
    pairs = link_pairs(r, i).withColumn("c", F.when(F.col("DIBEV1") == 1, 1).otherwise(0))
    brute = {
        row["_IMPRACE"]: (row["n"], row["p"])
        for row in pairs.groupBy("_IMPRACE").agg(F.count("*").alias("n"), F.avg("c").alias("p")).collect()
    }
    fast = {row["_IMPRACE"]: (row["n_pairs"], row["prevalence"]) for row in prevalence(linked_strata(r, i), ["_IMPRACE"]).collect()}
    assert brute.keys() == fast.keys()
    for k in brute:
        assert brute[k][0] == fast[k][0]
        assert abs(brute[k][1] - fast[k][1]) < 1e-12


def test_stratum_counts_include_one_sided_strata(spark):
    r, i = _surveys(spark)
    rows = {(x["SEX"], x["_AGEG5YR"], x["_IMPRACE"]): x for x in stratum_counts(r, i).collect()}
    assert rows[(2.0, 10.0, 1.0)]["n_pairs"] == 2
    assert rows[(2.0, 11.0, 1.0)]["n_interviews"] == 0
    assert rows[(1.0, 5.0, 5.0)]["n_responses"] == 0


def test_copies_count_once_and_nulls_never_link(spark, scratch):
    # Made-up survey records: copies, NULL codes, a NaN age band, a NULL weight.
    when = ts(1.5e9)
    interviews = [
        dict(interview_id=1, SRVY_YR=2015, SEX=2, MRACBPI2=1, HISPAN_I=12, AGE_P=47, DIBEV1=1, received_at=when),
        dict(interview_id=1, SRVY_YR=2015, SEX=2, MRACBPI2=1, HISPAN_I=12, AGE_P=47, DIBEV1=1, received_at=when),
        dict(interview_id=2, SRVY_YR=2015, SEX=2, MRACBPI2=1, HISPAN_I=12, AGE_P=48, DIBEV1=2, received_at=when),
        dict(interview_id=3, SRVY_YR=2015, SEX=None, MRACBPI2=1, HISPAN_I=12, AGE_P=48, DIBEV1=1, received_at=when),
        dict(interview_id=4, SRVY_YR=2015, SEX=2, MRACBPI2=None, HISPAN_I=12, AGE_P=48, DIBEV1=1, received_at=when),
    ]
    responses = [
        dict(response_id=10, _STATE=1.0, SEX=2.0, _AGEG5YR=6.0, _IMPRACE=1.0, _LLCPWT=2.0, received_at=when),
        dict(response_id=10, _STATE=1.0, SEX=2.0, _AGEG5YR=6.0, _IMPRACE=1.0, _LLCPWT=2.0, received_at=when),
        dict(response_id=11, _STATE=1.0, SEX=2.0, _AGEG5YR=6.0, _IMPRACE=1.0, _LLCPWT=None, received_at=when),
        dict(response_id=12, _STATE=1.0, SEX=None, _AGEG5YR=6.0, _IMPRACE=1.0, _LLCPWT=1.0, received_at=when),
        dict(response_id=13, _STATE=1.0, SEX=2.0, _AGEG5YR=float("nan"), _IMPRACE=1.0, _LLCPWT=1.0, received_at=when),
    ]
    folder = write_tables(scratch, health_interviews=interviews, risk_factor_responses=responses)
    race = surveys.prevalence_by_race(spark, folder).collect()
    assert [(x["_IMPRACE"], x["n_pairs"], x["prevalence"]) for x in race] == [(1.0, 4, 0.5)]
    weighted = surveys.weighted_prevalence_by_race(spark, folder).collect()
    assert [(x["_IMPRACE"], x["weight_total"], x["prevalence"]) for x in weighted] == [(1.0, 4.0, 0.5)]
    assert surveys.survey_linkage(spark, folder).count() == 4


def test_risk_model_is_calibrated_on_its_training_rows(spark, odd):
    from pyspark.ml.functions import vector_to_array

    from cohortkit.sources.tables import read_interviews

    scored = surveys.diabetes_risk_model(spark, odd).collect()
    assert scored and all(0.0 < r["predicted_risk"] < 1.0 for r in scored)
    # An unregularised logistic fit with an intercept predicts, in total, as many
    # cases as it was trained on.
    train = surveys.risk_training_rows(read_interviews(spark, odd).dropDuplicates(["interview_id"]))
    model = surveys.fit_risk_model(train)
    totals = model.transform(train).agg(
        F.sum(vector_to_array("probability")[1]).alias("predicted"), F.sum("label").alias("observed")
    ).first()
    assert abs(totals["predicted"] - totals["observed"]) < 1e-3 * max(totals["observed"], 1)


def test_risk_of_every_response_stratum(spark, scratch):
    interviews = [
        {"interview_id": k, "SRVY_YR": 2015, "SEX": 1 + k % 2, "MRACBPI2": 1, "HISPAN_I": 12, "AGE_P": 30 if k % 4 < 2 else 70, "DIBEV1": 1 if k % 5 == 0 or k % 12 == 3 else 2}
        for k in range(120)
    ]
    strata = [(1.0, 3.0), (1.0, 11.0), (1.0, 14.0), (9.0, 3.0), (None, None), (2.0, 5.0)]
    responses = [{"response_id": k, "SEX": s, "_AGEG5YR": b, "_IMPRACE": 1.0} for k, (s, b) in enumerate(strata * 2)]
    folder = write_tables(scratch, health_interviews=interviews, risk_factor_responses=responses)
    risk = {(r["SEX"], r["_AGEG5YR"]): r["predicted_risk"] for r in surveys.diabetes_risk_model(spark, folder).collect()}
    assert risk.keys() == set(strata)
    # An unknown age is as risky as the ages are on average.
    low, high = sorted((risk[1.0, 3.0], risk[1.0, 11.0]))
    assert low < risk[1.0, 14.0] < high


def test_hot_stratum_is_written_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr("cohortkit.operators.linkage.SLICE_ROWS", 8)
    interview = {"SRVY_YR": 2015, "SEX": 1, "MRACBPI2": 1, "HISPAN_I": 12, "AGE_P": 30, "DIBEV1": 1}
    response = {"SEX": 1.0, "_AGEG5YR": 3.0, "_IMPRACE": 1.0, "_LLCPWT": 1.0}
    folder = write_tables(
        scratch,
        health_interviews=[interview | {"interview_id": k, "SEX": 1 if k % 9 else 2} for k in range(200)],
        risk_factor_responses=[response | {"response_id": k, "SEX": 1.0 if k % 7 else 2.0} for k in range(300)],
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        pairs = surveys.write_linkage(spark, folder, f"{scratch}/pairs", pairs_per_task=2000)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    files = [r["count"] for r in pairs.groupBy(F.input_file_name()).count().collect()]
    assert sum(files) == pairs.select("response_id", "interview_id").distinct().count() == 257 * 177 + 43 * 23
    assert max(files) < 3 * 2000


def test_written_pairs_take_few_bytes(spark, scratch):
    interview = {"SRVY_YR": 2015, "SEX": 1, "MRACBPI2": 1, "HISPAN_I": 12, "AGE_P": 30}
    response = {"SEX": 1.0, "_AGEG5YR": 3.0, "_IMPRACE": 1.0}
    folder = write_tables(
        scratch,
        health_interviews=[interview | {"interview_id": 10**6 + 7 * k, "DIBEV1": 1 + k % 2} for k in range(300)],
        risk_factor_responses=[response | {"response_id": 10**6 + 3 * k, "_LLCPWT": 100 + k / 7} for k in range(300)],
    )
    pairs = surveys.write_linkage(spark, folder, f"{scratch}/pairs")
    assert pairs.distinct().count() == 300 * 300
    assert sum(f.stat().st_size for f in Path(scratch, "pairs").iterdir()) < 10 * 300 * 300
