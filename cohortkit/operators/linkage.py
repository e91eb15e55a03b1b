"""Survey harmonization, linkage and diabetes prevalence.

Responses link to interviews on sex, age band and race. Because the link is a
many-to-many equi-join, its output grows with the product of stratum sizes.
Prevalence over linked pairs only needs per-stratum counts, so the jobs count
each side per stratum first (map-side partial aggregation) and join the two
small count tables: with ``m`` responses, ``n`` interviews and ``k`` cases in a
stratum, the stratum holds ``m * n`` pairs of which ``m * k`` are case pairs.
:func:`link_pairs` produces the pairs themselves for callers who need them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.missing import nan_to_null
from cohortkit.functions.recode import age_band, case_flag, race_code

STRATUM = ["SEX", "_AGEG5YR", "_IMPRACE"]
BREAKDOWNS = ["_IMPRACE", "SEX", "_AGEG5YR"]
RACE_COLUMN = "hisp_mrac_to_imprace"
BAND_COLUMN = "agep_to_ageg5yr"

RaceRule = Callable[[Column, Column], Column]

# Pair counts are products of stratum sizes; they are summed as exact decimals
# so that a very large stratum cannot overflow 64-bit arithmetic.
PAIRS = "decimal(38,0)"


def harmonize(interviews: DataFrame, race_rule: RaceRule = race_code) -> DataFrame:
    """Add the response survey's race and age-band codes; rename SEX to SEX_1."""
    return interviews.withColumns(
        {
            RACE_COLUMN: race_rule(F.col("HISPAN_I"), F.col("MRACBPI2")),
            BAND_COLUMN: age_band(F.col("AGE_P")),
        }
    ).withColumnRenamed("SEX", "SEX_1")


def interview_strata(
    interviews: DataFrame, race_rule: RaceRule = race_code, extra: list[str] | None = None
) -> DataFrame:
    """Interviews and cases per (SEX, _AGEG5YR, _IMPRACE) in response-survey codes.

    Keys are doubles so they compare with the response side as numbers. Rows
    with any NULL key part are left out: they can never link. ``extra``
    interview columns become further grouping keys.
    """
    extra = extra or []
    keyed = interviews.select(
        F.col("SEX").cast("double").alias("SEX"),
        age_band(F.col("AGE_P")).cast("double").alias("_AGEG5YR"),
        race_rule(F.col("HISPAN_I"), F.col("MRACBPI2")).cast("double").alias("_IMPRACE"),
        case_flag(F.col("DIBEV1")).alias("is_case"),
        *extra,
    ).dropna(subset=STRATUM)
    return keyed.groupBy(*STRATUM, *extra).agg(
        F.count(F.lit(1)).alias("n_interviews"), F.sum("is_case").cast("long").alias("n_cases")
    )


def response_strata(responses: DataFrame, weight: str | None = None) -> DataFrame:
    """Responses per (SEX, _AGEG5YR, _IMPRACE); NULL or NaN key parts never link.

    With ``weight``, also the number and the sum of valid (non-NULL, non-NaN)
    weights per stratum.
    """
    keys = [nan_to_null(F.col(c)).alias(c) for c in STRATUM]
    cols = keys + ([nan_to_null(F.col(weight)).alias("_w")] if weight else [])
    keyed = responses.select(*cols).dropna(subset=STRATUM)
    aggs = [F.count(F.lit(1)).alias("n_responses")]
    if weight:
        aggs += [F.count("_w").alias("n_weighted"), F.sum("_w").alias("weight_sum")]
    return keyed.groupBy(*STRATUM).agg(*aggs)


def stratum_counts(responses: DataFrame, interviews: DataFrame, race_rule: RaceRule = race_code) -> DataFrame:
    """Per stratum present on either side: responses, interviews, cases and pairs."""
    left = response_strata(responses)
    right = interview_strata(interviews, race_rule)
    joined = left.join(right, STRATUM, "full_outer")
    n_resp = F.coalesce(F.col("n_responses"), F.lit(0)).cast("long")
    n_int = F.coalesce(F.col("n_interviews"), F.lit(0)).cast("long")
    return joined.select(
        *STRATUM,
        n_resp.alias("n_responses"),
        n_int.alias("n_interviews"),
        F.coalesce(F.col("n_cases"), F.lit(0)).cast("long").alias("n_cases"),
        (n_resp.cast(PAIRS) * n_int).cast("long").alias("n_pairs"),
    )


def linked_strata(
    responses: DataFrame,
    interviews: DataFrame,
    race_rule: RaceRule = race_code,
    weight: str | None = None,
    extra: list[str] | None = None,
) -> DataFrame:
    """Strata present on both sides, with pair and case-pair counts.

    Adds ``weight_total`` and ``case_weight`` (sums of pair weights) when
    ``weight`` names the response weight column; ``extra`` interview columns
    split the interview side further (for example by survey year).
    """
    left = response_strata(responses, weight)
    right = interview_strata(interviews, race_rule, extra)
    joined = left.join(right, STRATUM, "inner")
    cols = {
        "n_pairs": F.col("n_responses").cast(PAIRS) * F.col("n_interviews"),
        "case_pairs": F.col("n_responses").cast(PAIRS) * F.col("n_cases"),
    }
    if weight:
        cols["weighted_pairs"] = F.col("n_weighted") * F.col("n_interviews")
        cols["weight_total"] = F.col("weight_sum") * F.col("n_interviews")
        cols["case_weight"] = F.col("weight_sum") * F.col("n_cases")
    return joined.withColumns(cols)


def prevalence(strata: DataFrame, by: list[str]) -> DataFrame:
    """Pair-weighted prevalence per group of linked strata."""
    return strata.groupBy(*by).agg(
        F.sum("n_pairs").cast("long").alias("n_pairs"),
        F.try_divide(F.sum("case_pairs").cast("double"), F.sum("n_pairs").cast("double")).alias("prevalence"),
    )


def _breakdown_label(breakdowns: list[str]):
    name = None
    level = None
    for b in breakdowns:
        here = F.col(f"_g_{b}") == 0
        name = F.when(here, F.lit(b)) if name is None else name.when(here, F.lit(b))
        level = F.when(here, F.col(b)) if level is None else level.when(here, F.col(b))
    return name.alias("breakdown"), level.cast("double").alias("level")


def weighted_breakdowns(strata: DataFrame, breakdowns: list[str] = BREAKDOWNS) -> DataFrame:
    """Survey-weighted prevalence per (breakdown, level) from weighted strata.

    Levels need at least one pair with a valid weight.
    """
    grouped = (
        strata.where(F.col("weighted_pairs") > 0)
        .groupingSets([[b] for b in breakdowns], *breakdowns)
        .agg(
            F.sum("weight_total").alias("weight_total"),
            F.sum("case_weight").alias("_cw"),
            *[F.grouping(b).alias(f"_g_{b}") for b in breakdowns],
        )
    )
    name, level = _breakdown_label(breakdowns)
    return grouped.select(
        name, level, "weight_total", F.try_divide(F.col("_cw"), F.col("weight_total")).alias("prevalence")
    )


def prevalence_breakdowns(strata: DataFrame, breakdowns: list[str] = BREAKDOWNS) -> DataFrame:
    """One row per (breakdown, level): all breakdowns from one grouping-sets pass."""
    grouped = strata.groupingSets([[b] for b in breakdowns], *breakdowns).agg(
        F.sum("n_pairs").cast("long").alias("n_pairs"),
        F.sum("case_pairs").alias("_cases"),
        *[F.grouping(b).alias(f"_g_{b}") for b in breakdowns],
    )
    name = None
    level = None
    for b in breakdowns:
        here = F.col(f"_g_{b}") == 0
        name = F.when(here, F.lit(b)) if name is None else name.when(here, F.lit(b))
        level = F.when(here, F.col(b)) if level is None else level.when(here, F.col(b))
    return grouped.select(
        name.alias("breakdown"),
        level.cast("double").alias("level"),
        "n_pairs",
        F.try_divide(F.col("_cases").cast("double"), F.col("n_pairs").cast("double")).alias("prevalence"),
    )


def link_pairs(
    responses: DataFrame,
    interviews: DataFrame,
    race_rule: RaceRule = race_code,
    keep: list[str] | None = None,
) -> DataFrame:
    """Every linked (response, interview) pair of two small tables.

    The output grows with the product of stratum sizes; :func:`link_pairs_evenly`
    spreads it over tasks.
    """
    right = _interview_keys(interviews, race_rule, keep if keep is not None else ["DIBEV1"])
    return responses.join(right, _same_stratum(), "inner").drop(*_RIGHT_KEYS)


#: A stratum is cut into slices of about this many responses and interviews.
SLICE_ROWS = 256
_RIGHT_KEYS = ["_sex", "_band", "_race"]  # in the order of STRATUM


def _interview_keys(interviews: DataFrame, race_rule: RaceRule, keep: list[str]) -> DataFrame:
    return harmonize(interviews, race_rule).select(
        F.col("SEX_1").cast("double").alias("_sex"),
        F.col(BAND_COLUMN).cast("double").alias("_band"),
        F.col(RACE_COLUMN).cast("double").alias("_race"),
        *keep,
    )


def _same_stratum() -> Column:
    return (F.col("SEX") == F.col("_sex")) & (F.col("_AGEG5YR") == F.col("_band")) & (F.col("_IMPRACE") == F.col("_race"))


def link_pairs_evenly(responses: DataFrame, interviews: DataFrame, keep: list[str], pairs_per_task: int) -> DataFrame:
    """Every linked pair, formed by tasks of about ``pairs_per_task`` pairs each.

    Both tables need their ids, ``response_id`` and ``interview_id``. Each stratum is
    cut into slices on both sides, and each slice of responses meets each slice of
    interviews in a join key of its own, so a stratum that holds a third of all rows
    goes to as many tasks as its pairs need. The rows sent for that are under a
    hundredth of the pairs in a large stratum. The stratum sizes are counted first; the
    driver gets one row for each stratum that links.
    """
    sizes = linked_strata(responses, interviews).select(*STRATUM, "n_responses", "n_interviews").collect()
    tasks = max(1, -(-sum(s["n_responses"] * s["n_interviews"] for s in sizes) // pairs_per_task))
    cuts = [(*(s[c] for c in STRATUM), -(-s["n_responses"] // SLICE_ROWS), -(-s["n_interviews"] // SLICE_ROWS)) for s in sizes]
    strata = F.broadcast(responses.sparkSession.createDataFrame(cuts, "SEX double, _AGEG5YR double, _IMPRACE double, _rows long, _columns long"))

    def slices(id_column: str, own: str, other: str) -> dict[str, Column]:
        return {f"_in{own}": F.pmod(F.xxhash64(id_column), F.col(own)), f"_in{other}": F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))}

    # One text as the key: Spark would shuffle again for keys that are floating-point numbers.
    cell = F.concat_ws(" ", *(F.col(c).cast("long") for c in STRATUM), "_in_rows", "_in_columns")
    left = responses.join(strata, STRATUM).withColumns(slices("response_id", "_rows", "_columns")).select(*responses.columns, cell.alias("_cell"))
    right = _interview_keys(interviews, race_code, list(dict.fromkeys(["interview_id", *keep])))
    right = right.withColumnsRenamed(dict(zip(_RIGHT_KEYS, STRATUM, strict=True))).join(strata, STRATUM)
    right = right.withColumns(slices("interview_id", "_columns", "_rows")).select(*keep, cell.alias("_cell"))
    return left.repartition(tasks, "_cell").join(right.repartition(tasks, "_cell"), "_cell").drop("_cell")
