"""Survey jobs that carry answers and weights from one survey to the other.

Both avoid the linked pairs: a response gets the answer of a single donor interview,
and interviews get weights from the totals of the responses they stand for.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.missing import nan_to_null
from cohortkit.functions.recode import age_band, race_code
from cohortkit.operators.dedup import distinct_records
from cohortkit.operators.linkage import STRATUM, linked_strata
from cohortkit.operators.matching import assign_donors
from cohortkit.operators.raking import rake
from cohortkit.sources.tables import read_interviews, read_responses

#: Codes of DIBEV1 that answer the question: yes, no, borderline.
ANSWERS = (1, 2, 3)


def _strata_of(interviews: DataFrame, *columns: str) -> DataFrame:
    """Interviews with their stratum in response-survey codes, as doubles."""
    return interviews.select(
        *columns,
        F.col("SEX").cast("double").alias("SEX"),
        age_band("AGE_P").cast("double").alias("_AGEG5YR"),
        race_code("HISPAN_I", "MRACBPI2").cast("double").alias("_IMPRACE"),
    )


def match_donors(responses: DataFrame, interviews: DataFrame) -> DataFrame:
    """Give every response the diabetes answer of one interview of its stratum."""
    donors = _strata_of(interviews.where(F.col("DIBEV1").isin(*ANSWERS)), "interview_id", "DIBEV1")
    own = [F.col(c).alias(f"own_{c}") for c in STRATUM]
    takers = responses.select("response_id", "_LLCPWT", *own, *(nan_to_null(c).alias(c) for c in STRATUM))
    matched = assign_donors(takers, donors, STRATUM, "response_id", "interview_id")
    return matched.select("response_id", *(F.col(f"own_{c}").alias(c) for c in STRATUM), "_LLCPWT", "n_donors", "interview_id", "DIBEV1")


def donor_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every response with a donor interview of the same sex, age band and race.

    Columns: the response's id, stratum and weight; n_donors, the interviews that
    could have been its donor; interview_id and DIBEV1 of the one it got. The donors
    of a stratum are used equally often, give or take one.
    """
    responses = distinct_records(read_responses(spark, data_dir), "response_id")
    return match_donors(responses, distinct_records(read_interviews(spark, data_dir), "interview_id"))


def rake_interviews(responses: DataFrame, interviews: DataFrame) -> DataFrame:
    """Weight interviews so that their totals by sex, age band and race equal the responses'.

    Only responses with a finite weight above 0 count, and only strata that both surveys
    have. The driver gets one row for each of these: sexes times 15 age bands times 6 races.
    """
    valid = responses.where((F.col("_LLCPWT") > 0) & (F.col("_LLCPWT") < float("inf")))
    cells = linked_strata(valid, interviews, weight="_LLCPWT").select(*STRATUM, "n_interviews", "weight_sum").orderBy(*STRATUM).collect()
    counts = np.array([c["n_interviews"] for c in cells], dtype=np.float64)
    levels = [np.unique([c[k] for c in cells], return_inverse=True)[1] for k in STRATUM]
    wanted = np.array([c["weight_sum"] for c in cells], dtype=np.float64)
    weights = rake(counts, levels, [np.bincount(level, wanted) for level in levels])
    rows = [(*(c[k] for k in STRATUM), float(w)) for c, w in zip(cells, weights, strict=True)]
    weighted = interviews.sparkSession.createDataFrame(rows, "SEX double, _AGEG5YR double, _IMPRACE double, weight double")
    return _strata_of(interviews, "interview_id").join(F.broadcast(weighted), STRATUM).select(
        "interview_id", F.col("SEX").cast("int").alias("SEX"), F.col("_IMPRACE").cast("int").alias("race"), F.col("_AGEG5YR").cast("int").alias("band"), "weight"
    )


def raked_interview_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interview weights that reproduce the response survey's population totals.

    A weight is the product of a factor for the sex, one for the age band and one for
    the race. The job fails if no such weights meet all totals.
    """
    responses = distinct_records(read_responses(spark, data_dir), "response_id")
    return rake_interviews(responses, distinct_records(read_interviews(spark, data_dir), "interview_id"))
