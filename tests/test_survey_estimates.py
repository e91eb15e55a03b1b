"""Donors, raked weights and the operators behind them."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortkit.operators import matching
from cohortkit.operators.numbering import number_within
from cohortkit.operators.raking import rake
from cohortkit.plans.survey_estimates import donor_matching, match_donors, rake_interviews, raked_interview_weights
from tests.tables import write_tables

INTERVIEW = {"SRVY_YR": 2015, "SEX": 1, "MRACBPI2": 1, "HISPAN_I": 12, "AGE_P": 30, "DIBEV1": 2}
RESPONSE = {"_STATE": 1.0, "SEX": 1.0, "_AGEG5YR": 3.0, "_IMPRACE": 1.0, "_LLCPWT": 10.0}


def tables(spark, folder, interviews, responses):
    return write_tables(
        folder,
        health_interviews=[INTERVIEW | {"interview_id": i} | row for i, row in enumerate(interviews)],
        risk_factor_responses=[RESPONSE | {"response_id": i} | row for i, row in enumerate(responses)],
    )


def test_numbers_have_no_gaps(spark):
    rows = spark.createDataFrame([(k % 3 or None, k, 1 + k % 4) for k in range(3000)], "g int, k int, n int")
    plain, sized = defaultdict(list), defaultdict(list)
    for r in number_within(rows, ["g"], ["k"], "at").collect():
        plain[r["g"]].append(r["at"])
    assert all(sorted(at) == list(range(1000)) for at in plain.values())
    for r in number_within(rows.repartition(3), ["g"], ["k"], "at", size="n").collect():
        sized[r["g"]] += range(r["at"], r["at"] + r["n"])
    assert all(sorted(at) == list(range(2500)) for at in sized.values())


def test_donors_are_used_evenly(spark, scratch, monkeypatch):
    monkeypatch.setattr(matching, "TAKERS_PER_PART", 3)
    # A third of all responses fall in one stratum, with seven donors; another stratum has a single one.
    interviews = [{"DIBEV1": 1 + k % 3} for k in range(7)] + [{"DIBEV1": 9}, {"DIBEV1": None}, {"AGE_P": None}, {"SEX": 2, "DIBEV1": 3}, {"SEX": 2, "AGE_P": 80}]
    other = [{"SEX": 2.0}] * 41 + [{"SEX": None}, {"SEX": float("nan")}, {"_AGEG5YR": 9.0}, {"_LLCPWT": None}] + [{"SEX": 2.0, "_AGEG5YR": 13.0, "_IMPRACE": 6.0}] * 50
    folder = tables(spark, scratch, interviews, [{}] * 50 + other)
    rows = donor_matching(spark, folder).collect()
    assert Counter(r["response_id"] for r in rows) == Counter(range(50 + len(other)))
    uses = Counter(r["interview_id"] for r in rows)
    assert uses.pop(None) == 53 and uses.pop(10) == 41
    assert set(uses) == set(range(7)) and max(uses.values()) - min(uses.values()) <= 1
    for r in rows:
        assert r["n_donors"] == (0 if r["interview_id"] is None else 1 if r["interview_id"] == 10 else 7)
        assert r["DIBEV1"] == (None if r["interview_id"] is None else interviews[r["interview_id"]]["DIBEV1"])
    assert rows[0].__fields__ == ["response_id", "SEX", "_AGEG5YR", "_IMPRACE", "_LLCPWT", "n_donors", "interview_id", "DIBEV1"]


def test_choice_of_donors_ignores_answers(spark, odd):
    from cohortkit.operators.dedup import distinct_records
    from cohortkit.sources import read_interviews, read_responses

    responses, interviews = distinct_records(read_responses(spark, odd), "response_id"), distinct_records(read_interviews(spark, odd), "interview_id").where("DIBEV1 IN (1, 2, 3)")
    first = match_donors(responses, interviews).select("response_id", "interview_id").collect()
    again = match_donors(responses.repartition(5), interviews.selectExpr("* EXCEPT (DIBEV1)", "4 - DIBEV1 AS DIBEV1")).select("response_id", "interview_id").collect()
    assert sorted(first) == sorted(again)


def test_rake_finds_the_product_weights():
    rng = np.random.default_rng(1)
    levels = [rng.integers(0, n, 60) for n in (2, 13, 6)]
    levels = [np.unique(level, return_inverse=True)[1] for level in levels]
    counts = rng.integers(1, 500, 60).astype(float)
    weights = np.prod([rng.uniform(0.2, 50, 13)[level] for level in levels], axis=0)
    totals = [np.bincount(level, counts * weights) for level in levels]
    assert np.allclose(rake(counts, levels, totals), weights, rtol=1e-6)
    assert len(rake(np.zeros(0), [np.zeros(0, int)] * 3, [np.zeros(0)] * 3)) == 0


def test_rake_refuses_what_cannot_be_met():
    # Both men are white and so is nobody else, but the totals differ.
    with pytest.raises(ValueError, match="totals"):
        rake(np.array([2.0, 3.0]), [np.array([0, 1]), np.array([0, 1])], [np.array([10.0, 20.0]), np.array([12.0, 18.0])])


def test_weights_meet_totals(spark, scratch):
    rng = random.Random(7)
    races = {1.0: 1, 2.0: 2, 3.0: 6, 4.0: 3}
    strata = [(s, b, r) for s in (1.0, 2.0) for b in (3.0, 4.0, 5.0) for r in races]
    people = [s for s in strata for _ in range(rng.randrange(1, 9))]
    interviews = [{"SEX": int(s), "AGE_P": int(15 + 5 * b), "MRACBPI2": races[r]} for s, b, r in people]
    responses = [{"SEX": s, "_AGEG5YR": b, "_IMPRACE": r, "_LLCPWT": rng.uniform(1, 900)} for s, b, r in strata * 3]
    left_out = [{"_LLCPWT": w} for w in (0.0, -5.0, None, float("nan"), float("inf"))] + [{"_AGEG5YR": 13.0, "_LLCPWT": 7.0}]
    folder = tables(spark, scratch, interviews + [{"AGE_P": 70}], responses + left_out)
    rows = raked_interview_weights(spark, folder).collect()
    assert sorted(r["interview_id"] for r in rows) == list(range(len(people)))
    for column, own in {"SEX": "SEX", "band": "_AGEG5YR", "race": "_IMPRACE"}.items():
        got, wanted = Counter(), Counter()
        for r in rows:
            got[r[column]] += r["weight"]
        for r in responses:
            wanted[int((RESPONSE | r)[own])] += r["_LLCPWT"]
        assert got.keys() == wanted.keys() and all(abs(got[k] / wanted[k] - 1) < 1e-9 for k in got)


def test_no_valid_response(spark, scratch):
    folder = tables(spark, scratch, [{}], [{"_LLCPWT": None}])
    assert raked_interview_weights(spark, folder).count() == 0
