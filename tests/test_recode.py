"""Recodes checked exhaustively against a plain statement of each rule."""

from cohortkit.functions.recode import age_band, case_flag, race_code, race_code_corrected

RACE_TABLE = {1: 1, 2: 2, 6: 3, 7: 3, 12: 3, 3: 4, 16: 6, 17: 6}


def expected_race(h, r):
    if h is None or r is None:
        return None
    if h in (1, 2, 3, 4, 5, 6, 7, 8, 12):
        return RACE_TABLE.get(r, 5)
    return 5


def expected_race_corrected(h, r):
    if h is not None and 0 <= h <= 11:
        return 5
    if h == 12 and r is not None:
        return RACE_TABLE.get(r, 6)
    return None


def expected_band(a):
    if a is None:
        return None
    a = int(a)
    if a >= 80:
        return 13
    if 25 <= a <= 79:
        return (a - 25) // 5 + 2
    if 18 <= a <= 24:
        return 1
    if 7 <= a <= 9:
        return 14
    return -1


def test_race_codes_all_pairs(spark):
    hisp = list(range(-1, 15)) + [97, 99, None]
    race = list(range(0, 21)) + [97, 98, 99, None]
    rows = [(h, r) for h in hisp for r in race]
    df = spark.createDataFrame(rows, "h INT, r INT")
    got = df.select("h", "r", race_code("h", "r").alias("a"), race_code_corrected("h", "r").alias("b")).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row["a"] == expected_race(row["h"], row["r"]), row
        assert row["b"] == expected_race_corrected(row["h"], row["r"]), row


def test_race_code_edge_cases(spark):
    cases = [((12, 2), 2), ((12, 7), 3), ((12, 3), 4), ((12, 17), 6), ((9, 1), 5), ((2, 1), 1), ((12, 99), 5)]
    df = spark.createDataFrame([c[0] for c in cases], "h INT, r INT")
    got = [r[0] for r in df.select(race_code("h", "r")).collect()]
    assert got == [c[1] for c in cases]
    fixed = [r[0] for r in df.select(race_code_corrected("h", "r")).collect()]
    assert fixed == [2, 3, 4, 6, 5, 5, 6]


def test_age_bands_all_ages(spark):
    ages = list(range(-1, 121)) + [None]
    df = spark.createDataFrame([(a,) for a in ages], "a INT")
    for row in df.select("a", age_band("a").alias("b")).collect():
        assert row["b"] == expected_band(row["a"]), row


def test_age_band_truncates_fractions(spark):
    df = spark.createDataFrame([(6.0,), (7.0,), (9.0,), (10.0,), (17.0,), (18.0,), (24.0,), (24.9,), (25.0,), (79.0,), (80.0,), (120.0,)], "a DOUBLE")
    got = [r[0] for r in df.select(age_band("a")).collect()]
    assert got == [-1, 14, 14, -1, -1, 1, 1, 1, 2, 12, 13, 13]
    odd = spark.createDataFrame([(float("nan"),), (1e12,), (-1e12,)], "a DOUBLE")
    assert [r[0] for r in odd.select(age_band("a")).collect()] == [None, None, None]


def test_case_flag(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (7,), (None,)], "d INT")
    assert [r[0] for r in df.select(case_flag("d")).collect()] == [1, 0, 0, 0, 0]


def test_recodes_are_native_expressions(spark):
    df = spark.createDataFrame([(12, 1, 40)], "h INT, r INT, a INT")
    plan = df.select(race_code("h", "r"), age_band("a"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
