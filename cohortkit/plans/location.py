"""Jobs on missing locations: what goes with them, and how well gaps can be filled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.logistic import fit_logistic
from cohortkit.operators.series import neighbours
from cohortkit.plans.readings import readings
from cohortkit.sources.schemas import READING_FEATURES

CONDITIONS = [f for f in READING_FEATURES if f not in ("latitude", "longitude")]


def location_missingness_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the odds of a missing latitude change with each phone condition, the others held equal.

    One row per condition: the readings used (those with all conditions known), the
    factor on the odds when the condition rises by its standard deviation, and the
    standard error of that factor's logarithm. NULL for a condition that never varies,
    and for all of them if the data fix no finite model.
    """
    fit = fit_logistic(readings(spark, data_dir), F.col("latitude").isNull(), CONDITIONS)
    effects = [(f, fit.rows, *(fit.effects or {}).get(f, (None, None))) for f in CONDITIONS]
    rows = spark.createDataFrame(effects, "feature string, n_readings long, effect double, standard_error double")
    return rows.select("feature", "n_readings", F.exp("effect").alias("odds_ratio"), "standard_error")


def gap_fill_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each way of filling gaps misses latitudes that are known.

    Every known latitude is estimated from the subject's other readings, as if it alone
    were missing. One row per method: latitudes known, those it can estimate, and over
    these the mean absolute error and the root of the mean squared error.
    """
    rows = readings(spark, data_dir, segmented=True).select("uuid", "eventid", "_seg", "latitude")
    rows = neighbours(rows, "latitude").where("latitude IS NOT NULL")
    before, after = F.col("before"), F.col("after")
    between = before + (after - before) * (F.col("at") - F.col("before_at")) / (F.col("after_at") - F.col("before_at"))
    methods = {
        "filled_forward": before,
        "filled_forward_backward": F.coalesce(before, after),
        "interpolated": F.coalesce(between, before),
    }
    errors = rows.select(*((estimate - F.col("latitude")).alias(m) for m, estimate in methods.items()))
    facts = {"n_observed": lambda e: F.count("*"), "n_estimated": F.count, "mean_abs_error": lambda e: F.avg(F.abs(e)), "rmse": lambda e: F.sqrt(F.avg(e * e))}
    totals = errors.agg(*(F.struct(F.lit(m).alias("method"), *(f(F.col(m)).alias(name) for name, f in facts.items())).alias(m) for m in methods))
    return totals.select(F.inline(F.array(*methods)))
