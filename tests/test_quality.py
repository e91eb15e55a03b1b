"""Validation: the first failed check names the reason; NaN never passes."""

from cohortkit.operators.quality import interview_checks, response_checks, split_valid, with_reason


def test_first_failed_check_is_the_reason(spark):
    # Made-up interview records, each breaking one or more rules.
    rows = [
        (1, 2015, 1, 1, 12, 40, 2),      # valid
        (2, 2015, 3, 1, 12, 140, 2),     # SEX and AGE_P wrong: SEX is reported
        (3, 2015, 2, 5, 12, 40, 2),      # unknown race code
        (4, 2015, 2, 1, 12, 86, 2),      # age above 85
        (5, 2015, 2, 1, None, 40, 2),    # missing ethnicity
        (6, 2015, 2, 1, 12, 40, 4),      # unknown answer code
    ]
    df = spark.createDataFrame(rows, "interview_id LONG, SRVY_YR INT, SEX INT, MRACBPI2 INT, HISPAN_I INT, AGE_P INT, DIBEV1 INT")
    got = {r["interview_id"]: r["reason"] for r in with_reason(df, interview_checks()).collect()}
    assert got == {
        1: None,
        2: "SEX not 1 or 2",
        3: "MRACBPI2 not a race code",
        4: "AGE_P not in 0-85",
        5: "HISPAN_I not in 0-12",
        6: "DIBEV1 not an answer code",
    }
    valid, quarantined = split_valid(df, interview_checks())
    assert [r["interview_id"] for r in valid.collect()] == [1] and quarantined.count() == 5
    assert "reason" not in valid.columns


def test_nan_and_fractions_fail_response_checks(spark):
    nan = float("nan")
    # Made-up response records.
    rows = [
        (1, 1.0, 2.0, 5.0, 1.0, 10.0),
        (2, 1.0, nan, 5.0, 1.0, 10.0),
        (3, 1.0, 2.0, 5.5, 1.0, 10.0),
        (4, 1.0, 2.0, 5.0, nan, 10.0),
        (5, 1.0, 2.0, 5.0, 1.0, nan),
        (6, 1.0, 2.0, 5.0, 1.0, 0.0),
        (7, 1.0, 2.0, 15.0, 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "response_id LONG, _STATE DOUBLE, SEX DOUBLE, _AGEG5YR DOUBLE, _IMPRACE DOUBLE, _LLCPWT DOUBLE")
    got = {r["response_id"]: r["reason"] for r in with_reason(df, response_checks()).collect()}
    assert got == {
        1: None,
        2: "SEX not 1 or 2",
        3: "_AGEG5YR not an integer in 1-14",
        4: "_IMPRACE not an integer in 1-6",
        5: "_LLCPWT not positive",
        6: "_LLCPWT not positive",
        7: "_AGEG5YR not an integer in 1-14",
    }
