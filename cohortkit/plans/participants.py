"""Participant jobs: missing screen-time answers, imputation and tests.

``v`` is the perceived daily screen time, ``-1.0`` its non-response sentinel,
and NaN counts as NULL. Unless a job says otherwise it first drops every
participant row with a NULL or NaN anywhere (sentinel rows stay).

Fill values come from one aggregate attached to rows as a scalar subquery, so
every job is a single lazy plan with no driver round trip.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.missing import is_sentinel, nan_to_null, text_group
from cohortkit.operators.histogram import histogram as histogram_of
from cohortkit.operators.hypothesis import (
    chi_square as chi_square_test,
    crosstab_cells,
    drop_empty_levels,
    expected_counts,
    grouped_cells,
    moments,
    normal_sample,
    pooled_t,
    with_margins,
)
from cohortkit.operators.impute import (
    as_scalar,
    drop_incomplete as drop_incomplete_rows,
    fill_aggregates,
    fill_statistics,
    flag_above,
    impute,
    impute_by_group,
    random_fill,
)
from cohortkit.operators.profile import null_profile as profile_nulls
from cohortkit.session import run_folder
from cohortkit.sources.schemas import PARTICIPANT_SCHEMA
from cohortkit.sources.sinks import export_csv
from cohortkit.sources.tables import read_participants, read_readings

V = "perceived_average_screen_time"
A = "actual_average_screen_time"
SENTINEL = -1.0
METHODS = ["mean", "median", "random"]


def _complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete_rows(read_participants(spark, data_dir))


def _stats(df: DataFrame, value: str = V) -> Column:
    """Fill statistics without the median, which costs far more than the rest."""
    return as_scalar(df.agg(*fill_aggregates(value, SENTINEL)))


def _stats_with_median(df: DataFrame) -> Column:
    return as_scalar(fill_statistics(df, V, SENTINEL, median="bounded"))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants with no NULL or NaN in any column, untouched."""
    return _complete(spark, data_dir)


def filter_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants whose perceived screen time is exactly the sentinel."""
    p = read_participants(spark, data_dir)
    return p.where(is_sentinel(V, SENTINEL)).select("uuid", V)


def sentinel_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentinel-summed fill mean: sum of all values over the non-sentinel count."""
    s = fill_statistics(_complete(spark, data_dir), V, SENTINEL)
    return s.select("n_rows", "n_sentinel", F.col("fill_mean_summed").alias("fill_mean"))


def sentinel_mean_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of observed (non-sentinel) values."""
    s = fill_statistics(_complete(spark, data_dir), V, SENTINEL)
    return s.select("n_observed", "fill_mean")


def sentinel_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of observed values (middle two averaged)."""
    s = fill_statistics(_complete(spark, data_dir), V, SENTINEL, median="bounded")
    return s.select("n_observed", "fill_median")


def value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range of v with and without the sentinel: bounds for random imputation."""
    s = fill_statistics(_complete(spark, data_dir), V, SENTINEL)
    return s.select("min_value", "max_value", "observed_min", "observed_max")


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentinels replaced by the sentinel-summed fill mean and by the observed mean."""
    p = _complete(spark, data_dir)
    s = _stats(p)
    return p.select(
        "uuid",
        impute(V, s["fill_mean_summed"], SENTINEL).alias("imputed"),
        impute(V, s["fill_mean"], SENTINEL).alias("imputed_corrected"),
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentinels replaced by the exact median of observed values."""
    p = _complete(spark, data_dir)
    s = _stats_with_median(p)
    return p.select("uuid", impute(V, s["fill_median"], SENTINEL).alias("imputed"))


def impute_random_with(spark: SparkSession, data_dir: str, u: float = 0.5) -> DataFrame:
    """Sentinels replaced by one shared draw ``min + (max - min) * u``; the
    plain range includes the sentinel, the corrected one does not."""
    p = _complete(spark, data_dir)
    s = _stats(p)
    return p.select(
        "uuid",
        impute(V, random_fill(s["min_value"], s["max_value"], u), SENTINEL).alias("imputed"),
        impute(V, random_fill(s["observed_min"], s["observed_max"], u), SENTINEL).alias(
            "imputed_corrected"
        ),
    )


def impute_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-draw imputation with the draw ``u = 0.5``."""
    return impute_random_with(spark, data_dir, 0.5)


def imputed_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation after mean imputation, sentinel-summed and corrected."""
    p = _complete(spark, data_dir)
    s = _stats(p)
    return p.agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp(impute(V, s["fill_mean_summed"], SENTINEL)).alias("sd"),
        F.stddev_samp(impute(V, s["fill_mean"], SENTINEL)).alias("sd_corrected"),
    )


def _intense(p: DataFrame, fill: str) -> DataFrame:
    """Mean-imputed v (``x``) and the intense flag x > fill + sd(x)."""
    s = _stats(p)
    x = impute(V, s[fill], SENTINEL)
    with_x = p.select("uuid", nan_to_null(V).alias("v"), x.alias("x"))
    sd = with_x.agg(F.stddev_samp("x").alias("sd")).select("sd").scalar()
    return with_x.withColumn("intense", flag_above(F.col("x"), s[fill], sd))


def flag_intense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intense users: mean-imputed v (sentinel-summed fill mean) above mean + 1 sd."""
    flagged = _intense(_complete(spark, data_dir), "fill_mean_summed")
    return flagged.select("uuid", F.col("x").alias("imputed"), "intense")


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of raw v over all participants, sentinels included."""
    return histogram_of(read_participants(spark, data_dir), V, bins=10)


def _missing_by_intense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of non-response (v is the sentinel) by intense use, observed mean."""
    flagged = _intense(_complete(spark, data_dir), "fill_mean")
    return crosstab_cells(flagged, is_sentinel("v", SENTINEL), F.col("intense"), [False, True], [False, True])


def crosstab_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-response by intense use with zero cells and 'All' totals (nine rows)."""
    cells = with_margins(_missing_by_intense(spark, data_dir))
    return cells.select(
        F.col("row_level").alias("missing_level"),
        F.col("col_level").alias("intense_level"),
        F.col("observed").alias("n"),
    )


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson chi-square (Yates) of non-response against intense use."""
    return chi_square_test(_missing_by_intense(spark, data_dir)).select("chi2", "p_value", "dof")


def chi_square_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and expected counts of the non-response by intense-use table."""
    e = expected_counts(_missing_by_intense(spark, data_dir))
    return e.select(
        F.col("row_level").alias("missing_level"),
        F.col("col_level").alias("intense_level"),
        "observed",
        "expected",
    )


def _normal_moments(spark: SparkSession) -> Column:
    return as_scalar(normal_sample(spark).agg(*moments(F.col("value"))))


def ttest_independent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student t-test of the seeded normal sample against mean-imputed v."""
    p = _complete(spark, data_dir)
    s = _stats(p)
    nm = _normal_moments(spark)
    m2 = p.agg(*moments(impute(V, s["fill_mean_summed"], SENTINEL)))
    t = pooled_t(nm["n"], nm["mean"], nm["var"], F.col("n"), F.col("mean"), F.col("var"))
    return m2.select(
        nm["n"].alias("n1"), F.col("n").alias("n2"), t["dof"], t["t_statistic"], t["p_value"]
    )


def _method_tests(p: DataFrame, fills: dict[str, Column], nm: Column) -> DataFrame:
    """Per imputation method: fill value, n2 and the t-test against the normal sample."""
    parts = []
    for i, (method, fill) in enumerate(fills.items()):
        parts.append(fill.alias(f"_f{i}"))
        parts.extend(moments(impute(V, fill, SENTINEL), prefix=f"_{i}_"))
    agg = p.agg(*parts)
    rows = []
    for i, method in enumerate(fills):
        t = pooled_t(
            nm["n"], nm["mean"], nm["var"], F.col(f"_{i}_n"), F.col(f"_{i}_mean"), F.col(f"_{i}_var")
        )
        rows.append(
            F.struct(
                F.lit(method).alias("method"),
                F.col(f"_f{i}").alias("fill_value"),
                F.col(f"_{i}_n").alias("n2"),
                t["t_statistic"].alias("t_statistic"),
                t["p_value"].alias("p_value"),
            )
        )
    return agg.select(F.inline(F.array(*rows)))


@dataclass
class ImputationComparison:
    """Every table of the imputation comparison; ``tests`` is the summary."""

    null_profile: DataFrame
    raw_histogram: DataFrame
    complete: DataFrame
    imputed: DataFrame
    imputed_histograms: DataFrame
    tests: DataFrame


def compare_imputations(spark: SparkSession, data_dir: str, corrected: bool = False, u: float = 0.5) -> ImputationComparison:
    """Impute v by mean, median and one random draw; histogram each and t-test it
    against the seeded normal sample (normal sample first)."""
    raw = read_participants(spark, data_dir)
    profiled = {"study_participants": raw}
    if not corrected:
        profiled["sensor_readings"] = read_readings(spark, data_dir)
    profile = profile_nulls(profiled)
    raw_hist = histogram_of(raw, V, bins=10)
    p = drop_incomplete_rows(raw)
    s = _stats_with_median(p)
    if corrected:
        lo, hi, mean = s["observed_min"], s["observed_max"], s["fill_mean"]
    else:
        lo, hi, mean = s["min_value"], s["max_value"], s["fill_mean_summed"]
    fills = {"mean": mean, "median": s["fill_median"], "random": random_fill(lo, hi, u)}
    imputed = p.select("uuid", *[impute(V, f, SENTINEL).alias(m) for m, f in fills.items()])
    normal = normal_sample(spark)
    long = imputed.select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("series"), F.col(m).alias("value")) for m in fills]))
    ).unionByName(normal.select(F.lit("normal").alias("series"), "value"))
    hists = histogram_of(long, "value", bins=5, by=["series"])
    nm = _normal_moments(spark)
    return ImputationComparison(profile, raw_hist, p, imputed, hists, _method_tests(p, fills, nm))


def write_comparison(result: ImputationComparison, folder: str) -> None:
    """Write the comparison's side tables (null profile, raw histogram, imputed
    columns and their histograms) as Parquet under ``folder``."""
    for name in ["null_profile", "raw_histogram", "imputed", "imputed_histograms"]:
        getattr(result, name).write.mode("overwrite").parquet(os.path.join(folder, name))


def imputation_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """t-tests of mean, median and random imputation (sentinel-summed mean, range
    with the sentinel); the side tables are written under the shared folder."""
    result = compare_imputations(spark, data_dir)
    write_comparison(result, run_folder(spark, "imputation_comparison"))
    return result.tests


def imputation_comparison_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """t-tests of the three imputations with sentinels kept out of the fills; the
    side tables are written under the shared folder."""
    result = compare_imputations(spark, data_dir, corrected=True)
    write_comparison(result, run_folder(spark, "imputation_comparison_corrected"))
    return result.tests


def missingness_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The non-response test with its flag taken after imputation.

    The missing flag is read from the already imputed column (so it is always
    false) and the chi-square test runs on the crosstab including its 'All'
    row and column.
    """
    flagged = _intense(_complete(spark, data_dir), "fill_mean_summed")
    cells = crosstab_cells(
        flagged, is_sentinel("x", SENTINEL), F.col("intense"), [False, True], [False, True]
    )
    test = chi_square_test(with_margins(drop_empty_levels(cells)))
    counts = flagged.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("intense").alias("n_intense")
    )
    t = as_scalar(test)
    return counts.select("n_rows", "n_intense", t["chi2"].alias("chi2"), t["p_value"].alias("p_value"), t["dof"].alias("dof"))


def missingness_test_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is non-response on v associated with intense measured screen time?

    missing is taken before imputation; intense compares measured screen time
    with its own mean plus one standard deviation (false when not measured).
    """
    p = _complete(spark, data_dir)
    a = nan_to_null(A)
    measured = F.when(~is_sentinel(a, SENTINEL), a)
    st = as_scalar(p.agg(F.avg(measured).alias("m"), F.stddev_samp(measured).alias("sd")))
    flagged = p.select(
        is_sentinel(V, SENTINEL).alias("missing"),
        F.coalesce(flag_above(measured, st["m"], st["sd"]), F.lit(False)).alias("intense"),
    )
    cells = crosstab_cells(flagged, F.col("missing"), F.col("intense"), [False, True], [False, True])
    return chi_square_test(cells).select("n_rows", "chi2", "p_value", "dof")


def imputation_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median imputation of v within each gender group."""
    p = _complete(spark, data_dir)
    out = impute_by_group(p, V, text_group("gender"), SENTINEL, keep=["uuid"])
    return out.select("uuid", F.col("_group").alias("gender_group"), "imputed_mean", "imputed_median")


def imputation_comparison_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median imputation within gender groups, each imputed group
    t-tested against the seeded normal sample (normal sample first).

    One row per (gender_group, method): the group's fill value, its number of
    participants and the pooled-variance t-test; NULL where undefined.
    """
    p = _complete(spark, data_dir)
    g = text_group("gender")
    obs = F.when(~is_sentinel(V, SENTINEL), nan_to_null(V))
    fills = p.groupBy(g.alias("gender_group")).agg(F.avg(obs).alias("_mean"), F.median(obs).alias("_median"))
    imputed = impute_by_group(p, V, g, SENTINEL, keep=["uuid"]).withColumnRenamed("_group", "gender_group")
    m = imputed.groupBy("gender_group").agg(
        *moments(F.col("imputed_mean"), "a_"), *moments(F.col("imputed_median"), "b_")
    )
    joined = m.join(fills, m["gender_group"].eqNullSafe(fills["gender_group"]), "inner").drop(fills["gender_group"])
    nm = _normal_moments(spark)
    rows = []
    for method, prefix, fill in [("mean", "a_", "_mean"), ("median", "b_", "_median")]:
        t = pooled_t(
            nm["n"], nm["mean"], nm["var"], F.col(f"{prefix}n"), F.col(f"{prefix}mean"), F.col(f"{prefix}var")
        )
        rows.append(
            F.struct(
                F.lit(method).alias("method"),
                F.col(fill).alias("fill_value"),
                F.col(f"{prefix}n").alias("n2"),
                t["t_statistic"].alias("t_statistic"),
                t["p_value"].alias("p_value"),
            )
        )
    return joined.select("gender_group", F.inline(F.array(*rows)))


def chi_square_missing_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of non-response on v across phone systems."""
    p = read_participants(spark, data_dir)
    v = nan_to_null(V)
    rows = p.select(text_group("system").alias("g"), v.alias("v")).where(
        F.col("v").isNotNull() & F.col("g").isNotNull()
    )
    cells = grouped_cells(rows, F.col("g"), is_sentinel("v", SENTINEL), [False, True])
    test = chi_square_test(cells)
    n_groups = rows.agg(F.count_distinct("g").alias("n_groups"))
    t = as_scalar(test)
    return n_groups.select(
        F.coalesce(t["n_rows"], F.lit(0)).cast("long").alias("n_rows"),
        "n_groups",
        t["chi2"].alias("chi2"),
        t["p_value"].alias("p_value"),
        F.coalesce(t["dof"], F.lit(0)).cast("long").alias("dof"),
    )


def ttest_screen_time_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled-variance t-test of measured screen time, female against male."""
    p = read_participants(spark, data_dir)
    a = nan_to_null(A)
    valid = F.when(~is_sentinel(a, SENTINEL), a)
    g = text_group("gender")
    agg = p.agg(
        *moments(F.when(g == "female", valid), "f_"), *moments(F.when(g == "male", valid), "m_")
    )
    t = pooled_t(
        F.col("f_n"), F.col("f_mean"), F.col("f_var"), F.col("m_n"), F.col("m_mean"), F.col("m_var")
    )
    return agg.select(
        F.col("f_n").alias("n1"),
        F.col("m_n").alias("n2"),
        F.col("f_mean").alias("mean1"),
        F.col("m_mean").alias("mean2"),
        t["dof"],
        t["t_statistic"],
        t["p_value"],
    )


def screen_time_regression_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing v from measured screen time by a least-squares line.

    The line is fitted on participants with both values; sentinel rows without
    a measurement (or without a fit) get the observed mean of v.
    """
    p = _complete(spark, data_dir)
    v, a = nan_to_null(V), nan_to_null(A)
    both = ~is_sentinel(v, SENTINEL) & ~is_sentinel(a, SENTINEL)
    fit = as_scalar(
        p.agg(
            F.regr_slope(F.when(both, v), F.when(both, a)).alias("b1"),
            F.regr_intercept(F.when(both, v), F.when(both, a)).alias("b0"),
            F.avg(F.when(~is_sentinel(v, SENTINEL), v)).alias("g"),
        )
    )
    line = fit["b0"] + fit["b1"] * a
    imputed = (
        F.when(~is_sentinel(v, SENTINEL), v)
        .when(~is_sentinel(a, SENTINEL) & fit["b1"].isNotNull(), line)
        .otherwise(fit["g"])
    )
    return p.select("uuid", imputed.alias("imputed"), fit["b0"].alias("b0"), fit["b1"].alias("b1"))


def export_participants(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the participant table as one CSV file with a header row and no index."""
    p = read_participants(spark, data_dir)
    export_csv(p, path, single_file=True)
    return p


def participants_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The participant table as stored, after exporting it under the shared folder."""
    return export_participants(spark, data_dir, os.path.join(run_folder(spark, "participants_export"), "participants.csv"))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported participant CSV back with the declared schema."""
    return spark.read.option("header", True).schema(PARTICIPANT_SCHEMA).csv(path)
