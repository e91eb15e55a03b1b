"""Survey jobs: harmonize the interview survey, link it to the response survey
and report diabetes prevalence; ingest and validate deliveries.

Every job reads both surveys with declared schemas and counts each
``interview_id`` / ``response_id`` once (re-deliveries are identical copies).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.missing import nan_to_null
from cohortkit.functions.recode import age_band, case_flag, race_code, race_code_corrected
from cohortkit.operators.dedup import distinct_records
from cohortkit.operators.linkage import (
    PAIRS,
    STRATUM,
    harmonize,
    link_pairs,
    link_pairs_evenly,
    linked_strata,
    prevalence,
    prevalence_breakdowns,
    weighted_breakdowns,
)
from cohortkit.operators.linkage import stratum_counts as count_strata
from cohortkit.operators.quality import interview_checks, response_checks, split_valid, with_reason
from cohortkit.session import run_folder
from cohortkit.sources.schemas import INTERVIEW_SCHEMA, RESPONSE_SCHEMA
from cohortkit.sources.sinks import write_sample, write_table
from cohortkit.sources.tables import read_interviews, read_responses, scan_csv, scan_json

PAIR_COLUMNS = ["SEX", "_AGEG5YR", "_IMPRACE", "_LLCPWT", "DIBEV1"]


def _surveys(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    responses = distinct_records(read_responses(spark, data_dir), "response_id")
    interviews = distinct_records(read_interviews(spark, data_dir), "interview_id")
    return responses, interviews


def prevalence_report_of(responses: DataFrame, interviews: DataFrame) -> DataFrame:
    """The prevalence report for survey tables read any way (CSV, JSON, Parquet)."""
    return prevalence_breakdowns(
        linked_strata(distinct_records(responses, "response_id"), distinct_records(interviews, "interview_id"))
    )


def prevalence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship report: prevalence over linked pairs by race, sex and age band.

    Columns: breakdown, level, n_pairs, prevalence. Computed from per-stratum
    counts, never from the pairs themselves.
    """
    responses, interviews = _surveys(spark, data_dir)
    return prevalence_breakdowns(linked_strata(responses, interviews))


def _prevalence_by(spark: SparkSession, data_dir: str, key: str, race_rule=race_code) -> DataFrame:
    responses, interviews = _surveys(spark, data_dir)
    return prevalence(linked_strata(responses, interviews, race_rule), [key])


def prevalence_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted prevalence over linked pairs per response ``_IMPRACE``."""
    return _prevalence_by(spark, data_dir, "_IMPRACE")


def prevalence_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted prevalence over linked pairs per response ``SEX``."""
    return _prevalence_by(spark, data_dir, "SEX")


def prevalence_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted prevalence over linked pairs per response ``_AGEG5YR``."""
    return _prevalence_by(spark, data_dir, "_AGEG5YR")


def prevalence_by_race_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prevalence by race with Hispanic origin 0-11 filed as Hispanic."""
    return _prevalence_by(spark, data_dir, "_IMPRACE", race_code_corrected)


def prevalence_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prevalence within every linked (SEX, _AGEG5YR, _IMPRACE) stratum."""
    responses, interviews = _surveys(spark, data_dir)
    return prevalence(linked_strata(responses, interviews), STRATUM)


def stratum_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses, interviews, cases and pairs for every stratum on either side."""
    responses, interviews = _surveys(spark, data_dir)
    return count_strata(responses, interviews)


def prevalence_single_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breakdowns when responses link to every interview of the same sex."""
    responses, interviews = _surveys(spark, data_dir)
    by_sex = (
        interviews.select(
            F.col("SEX").cast("double").alias("SEX"), case_flag(F.col("DIBEV1")).alias("is_case")
        )
        .where(F.col("SEX").isNotNull())
        .groupBy("SEX")
        .agg(F.count(F.lit(1)).alias("n_interviews"), F.sum("is_case").alias("n_cases"))
    )
    # Breakdown levels may be NULL on the response side; only SEX must link.
    resp = responses.select(
        *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in STRATUM]
    ).where(F.col("SEX").isNotNull())
    resp_counts = resp.groupBy(*STRATUM).agg(F.count(F.lit(1)).alias("n_responses"))
    strata = resp_counts.join(by_sex, "SEX", "inner").withColumns(
        {
            "n_pairs": F.col("n_responses").cast(PAIRS) * F.col("n_interviews"),
            "case_pairs": F.col("n_responses").cast(PAIRS) * F.col("n_cases"),
        }
    )
    return prevalence_breakdowns(strata)


def weighted_prevalence_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prevalence by race with each linked pair weighted by the response weight."""
    responses, interviews = _surveys(spark, data_dir)
    strata = linked_strata(responses, interviews, weight="_LLCPWT")
    return (
        strata.where(F.col("weighted_pairs") > 0)
        .groupBy("_IMPRACE")
        .agg(F.sum("weight_total").alias("weight_total"), F.sum("case_weight").alias("_cw"))
        .select(
            "_IMPRACE",
            "weight_total",
            F.try_divide(F.col("_cw"), F.col("weight_total")).alias("prevalence"),
        )
    )


def weighted_prevalence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey-weighted prevalence by race, sex and age band in one report.

    Each linked pair weighs its response's final weight (NULL or NaN weights
    are left out); all three breakdowns come from one grouping-sets pass over
    the per-stratum weight sums.
    """
    responses, interviews = _surveys(spark, data_dir)
    return weighted_breakdowns(linked_strata(responses, interviews, weight="_LLCPWT"))


def prevalence_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked-pair prevalence per interview survey year (2014-2017)."""
    responses, interviews = _surveys(spark, data_dir)
    strata = linked_strata(responses, interviews, extra=["SRVY_YR"])
    return prevalence(strata, ["SRVY_YR"])


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct delivered records per survey and validation outcome.

    ``reason`` is the first failed check, or NULL for valid records; one row
    per (table_name, reason) that occurs.
    """
    parts = []
    for table, records, key, checks in [
        ("health_interviews", read_interviews(spark, data_dir), "interview_id", interview_checks()),
        ("risk_factor_responses", read_responses(spark, data_dir), "response_id", response_checks()),
    ]:
        tagged = with_reason(distinct_records(records, key), checks)
        parts.append(
            tagged.groupBy("reason").agg(F.count(F.lit(1)).alias("n_records")).select(
                F.lit(table).alias("table_name"), "reason", "n_records"
            )
        )
    return parts[0].unionByName(parts[1])


def harmonize_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every interview row with its race and age-band codes; SEX renamed SEX_1."""
    return harmonize(read_interviews(spark, data_dir))


def recode_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race/ethnicity code per interview by the listed-ethnicity rule and corrected."""
    interviews = distinct_records(read_interviews(spark, data_dir), "interview_id")
    return interviews.select(
        "interview_id",
        "HISPAN_I",
        "MRACBPI2",
        race_code("HISPAN_I", "MRACBPI2").alias("race"),
        race_code_corrected("HISPAN_I", "MRACBPI2").alias("race_corrected"),
    )


def recode_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-year age band per interview."""
    interviews = distinct_records(read_interviews(spark, data_dir), "interview_id")
    return interviews.select("interview_id", "AGE_P", age_band("AGE_P").alias("band"))


def case_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 diabetes case flag per interview."""
    interviews = distinct_records(read_interviews(spark, data_dir), "interview_id")
    return interviews.select("interview_id", "DIBEV1", case_flag("DIBEV1").alias("is_case"))


def count_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interviews and diabetes cases per raw age (NULL ages form one row)."""
    interviews = distinct_records(read_interviews(spark, data_dir), "interview_id")
    return interviews.groupBy("AGE_P").agg(
        F.count(F.lit(1)).alias("n_interviews"),
        F.count_if(F.col("DIBEV1") == 1).alias("n_cases"),
    )


#: Pairs that one task writes, about: some 50 MB of CSV, before they are compressed.
PAIRS_PER_TASK = 1_000_000


PAIR_SCHEMA = "response_id BIGINT, interview_id BIGINT, SEX DOUBLE, _AGEG5YR DOUBLE, " \
    "_IMPRACE DOUBLE, _LLCPWT DOUBLE, DIBEV1 INT"


def write_linkage(spark: SparkSession, data_dir: str, out_path: str, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Write every linked pair as CSV with a header (replacing ``out_path``) and
    return the table read back from the file.

    The pairs outnumber the inputs by orders of magnitude, so the number of tasks, and
    of files, follows from the number of pairs. The files are gzipped: pairs of one
    response stand together and differ in little, so they shrink to a tenth or less.
    """
    responses, interviews = _surveys(spark, data_dir)
    pairs = link_pairs_evenly(responses, interviews, ["interview_id", "DIBEV1"], pairs_per_task)
    write_table(pairs.select("response_id", "interview_id", *PAIR_COLUMNS), out_path, fmt="csv", compression="gzip")
    return spark.read.option("header", True).schema(PAIR_SCHEMA).csv(out_path)


def survey_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every linked pair, written as CSV under the shared folder and read back."""
    return write_linkage(spark, data_dir, os.path.join(run_folder(spark, "survey_linkage"), "linked"))


@dataclass
class SampledLinkage:
    interviews_sample: str
    responses_sample: str
    pairs_path: str
    pairs: DataFrame
    report: DataFrame


LINKED_SCHEMA = "SEX DOUBLE, _AGEG5YR DOUBLE, _IMPRACE DOUBLE, _LLCPWT DOUBLE, DIBEV1 INT"
REPORT_SCHEMA = "breakdown STRING, level DOUBLE, n_pairs BIGINT, prevalence DOUBLE"


def run_sampled_linkage(
    spark: SparkSession,
    interviews: DataFrame,
    responses: DataFrame,
    interviews_path: str,
    responses_path: str,
    pairs_path: str,
    n: int = 5,
) -> SampledLinkage:
    """Save ``n``-row samples of both surveys (``test_`` prefixed names), link the
    saved samples, save the pairs as CSV and report prevalence on them (saved
    as CSV next to the pairs, ``<pairs_path>_prevalence``).

    The samples are read back from the files before linking, so the pairs are
    exactly those of the saved rows.
    """
    i_path = write_sample(interviews, interviews_path, fmt="csv", n=n)
    r_path = write_sample(responses, responses_path, fmt="json", n=n)
    i_sample = scan_csv(spark, i_path, schema=INTERVIEW_SCHEMA)
    r_sample = scan_json(spark, r_path, schema=RESPONSE_SCHEMA)
    pairs = link_pairs(r_sample, i_sample).select(*PAIR_COLUMNS)
    write_table(pairs, pairs_path, fmt="csv")
    saved = scan_csv(spark, pairs_path, schema=LINKED_SCHEMA)
    report = prevalence_breakdowns(
        saved.groupBy(*STRATUM).agg(
            F.count(F.lit(1)).alias("n_pairs"), F.sum(case_flag("DIBEV1")).alias("case_pairs")
        )
    )
    report_path = pairs_path.rstrip("/") + "_prevalence"
    write_table(report, report_path, fmt="csv")
    return SampledLinkage(i_path, r_path, pairs_path, saved, scan_csv(spark, report_path, schema=REPORT_SCHEMA))


def sampled_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked pairs of five-row samples of both surveys, as saved and read back."""
    base = run_folder(spark, "sampled_linkage")
    result = run_sampled_linkage(
        spark,
        read_interviews(spark, data_dir),
        read_responses(spark, data_dir),
        os.path.join(base, "interviews.csv"),
        os.path.join(base, "responses.json"),
        os.path.join(base, "linked.csv"),
    )
    return result.pairs


def ingest(
    records: DataFrame, key: str, checks, valid_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by ``key``, validate, write valid and quarantined records as
    Parquet and return both tables read back."""
    spark = records.sparkSession
    valid, quarantined = split_valid(distinct_records(records, key), checks)
    write_table(valid, valid_path)
    write_table(quarantined, quarantine_path)
    return spark.read.parquet(valid_path), spark.read.parquet(quarantine_path)


def interviews_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid distinct interview records; the rest are written to quarantine."""
    base = run_folder(spark, "interviews_ingest")
    valid, _ = ingest(
        read_interviews(spark, data_dir),
        "interview_id",
        interview_checks(),
        os.path.join(base, "valid"),
        os.path.join(base, "quarantine"),
    )
    return valid


def responses_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid distinct response records; the rest are written to quarantine."""
    base = run_folder(spark, "responses_ingest")
    valid, _ = ingest(
        read_responses(spark, data_dir),
        "response_id",
        response_checks(),
        os.path.join(base, "valid"),
        os.path.join(base, "quarantine"),
    )
    return valid


RISK_SCHEMA = (
    "SEX DOUBLE, _AGEG5YR DOUBLE, _IMPRACE DOUBLE, n_responses BIGINT, predicted_risk DOUBLE, "
    "n_interviews BIGINT, observed_prevalence DOUBLE, expected_cases DOUBLE"
)


def risk_training_rows(interviews: DataFrame) -> DataFrame:
    """Interviews with a complete stratum in response-survey codes and a 0/1 label."""
    complete = F.col("SEX").isin(1.0, 2.0) & F.col("_AGEG5YR").between(1, 13) & F.col("_IMPRACE").between(1, 6)
    return interviews.select(
        F.col("SEX").cast("double").alias("SEX"),
        age_band("AGE_P").cast("double").alias("_AGEG5YR"),
        race_code("HISPAN_I", "MRACBPI2").cast("double").alias("_IMPRACE"),
        case_flag("DIBEV1").cast("double").alias("label"),
    ).where(complete)


def fit_risk_model(train: DataFrame) -> PipelineModel:
    """Logistic regression of ``label`` on sex, age band and race.

    The rows are counted by stratum and label first (2 x 13 x 6 strata at most), and the
    model is fitted on these counts. A sex, band or race that is unknown, or that no
    training row has, counts as the average over the training rows.
    """
    spark = train.sparkSession
    counts = train.groupBy(*STRATUM, "label").agg(F.count("*").cast("double").alias("weight")).collect()
    total, terms = sum(c["weight"] for c in counts), []
    for column in STRATUM:
        levels = sorted({c[column] for c in counts})
        for level in levels[1:]:
            share = sum(c["weight"] for c in counts if c[column] == level) / total
            known = ", ".join(f"{v}D" for v in levels)
            terms.append(f"CASE WHEN {column} = {level}D THEN 1D WHEN {column} IN ({known}) THEN 0D ELSE {share!r}D END")
    names = [f"_x{i}" for i in range(len(terms))]
    coded = SQLTransformer(statement=f"SELECT *{''.join(f', {t} AS {n}' for t, n in zip(terms, names, strict=True))} FROM __THIS__")
    regression = LogisticRegression(maxIter=200, tol=1e-9, regParam=0.0, weightCol="weight")
    table = spark.createDataFrame(counts, train.select(*STRATUM, "label", F.lit(1.0).alias("weight")).schema).coalesce(1)
    return Pipeline(stages=[coded, VectorAssembler(inputCols=names, outputCol="features"), regression]).fit(table)


def diabetes_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model of case status on sex, age band and race, scored per stratum.

    The model is fitted on distinct interviews with a complete stratum. Each response
    stratum, those with an unknown part included, gets the modelled probability, its
    response count and the expected number of cases among its responses, next to the
    observed interview prevalence.
    """
    responses, interviews = _surveys(spark, data_dir)
    train = risk_training_rows(interviews)
    if train.limit(1).count() == 0:
        return spark.createDataFrame([], RISK_SCHEMA)
    model = fit_risk_model(train)
    strata = responses.groupBy(*(nan_to_null(c).alias(c) for c in STRATUM)).agg(F.count("*").alias("n_responses"))
    observed = train.groupBy(*STRATUM).agg(
        F.count(F.lit(1)).alias("n_interviews"), F.avg("label").alias("observed_prevalence")
    )
    scored = model.transform(strata).select(
        *STRATUM, "n_responses", vector_to_array("probability")[1].alias("predicted_risk")
    )
    return scored.join(observed, STRATUM, "left").withColumn(
        "expected_cases", F.col("predicted_risk") * F.col("n_responses")
    )
