"""Fill values and imputation of a sentinel-coded column.

All fill values come from one aggregate pass. They are attached to rows as a
scalar subquery (one struct), so no join and no driver round trip is needed;
with ``by`` columns they come from a grouped aggregate joined back on the
group (a small table, one row per group).

Medians are exact. By default they use Spark's ``median`` (one count per
distinct value, merged map-side), which suits small tables such as the
participant table; ``median="bounded"`` switches to
:func:`cohortkit.operators.quantiles.exact_median`, which ranks only a
sketch-bracketed slice of each group and suits groups with very many distinct
values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.missing import is_sentinel, nan_to_null, replace_sentinel
from cohortkit.operators.quantiles import exact_median


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no NULL and no NaN in any column; sentinels are ordinary values."""
    return df.na.drop(how="any")


def fill_aggregates(value: Column | str, sentinel: float = -1.0) -> list[Column]:
    """Aggregate expressions of every fill statistic of ``value``.

    - ``fill_mean_summed``: sum of all values, sentinels included, over the
      number of non-sentinel values (biased low when sentinels are present).
    - ``fill_mean``: mean of observed values (the exact median is added by
      :func:`fill_statistics`).
    - ``min_value`` / ``max_value``: range with sentinels; ``observed_*`` without.
    """
    v = nan_to_null(_col(value))
    sent = is_sentinel(v, sentinel)
    obs = F.when(~sent, v)
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(sent).alias("n_sentinel"),
        F.count(obs).alias("n_observed"),
        F.try_divide(F.sum(v), F.count(v) - F.count_if(sent)).alias("fill_mean_summed"),
        F.avg(obs).alias("fill_mean"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.min(obs).alias("observed_min"),
        F.max(obs).alias("observed_max"),
    ]


def observed(value: Column | str, sentinel: float = -1.0) -> Column:
    """``value`` with NaN and the sentinel as NULL."""
    v = nan_to_null(_col(value))
    return F.when(~is_sentinel(v, sentinel), v)


def fill_statistics(df: DataFrame, value: Column | str, sentinel: float = -1.0, median: str = "spark") -> DataFrame:
    """One row of fill statistics, including ``fill_median`` (exact median of
    observed values, NULL when there is none).

    ``median`` is ``"spark"`` (Spark's exact median) or ``"bounded"``
    (:func:`cohortkit.operators.quantiles.exact_median`).
    """
    obs = observed(value, sentinel)
    if median == "bounded":
        m = exact_median(df, obs).select("median").scalar()
        return df.agg(*fill_aggregates(value, sentinel)).withColumn("fill_median", m)
    if median != "spark":
        raise ValueError("median must be 'spark' or 'bounded'")
    return df.agg(*fill_aggregates(value, sentinel), F.median(obs).alias("fill_median"))


def as_scalar(one_row: DataFrame) -> Column:
    """The single row of ``one_row`` as a struct Column usable in any other query."""
    return one_row.select(F.struct(*[F.col(c) for c in one_row.columns]).alias("s")).scalar()


def random_fill(lo: Column, hi: Column, u: float) -> Column:
    """One shared draw ``lo + (hi - lo) * u`` from a range, given the draw ``u``."""
    if not 0.0 <= u < 1.0:
        raise ValueError("u must lie in [0, 1)")
    return lo + (hi - lo) * F.lit(u)


def impute(value: Column | str, fill: Column, sentinel: float = -1.0) -> Column:
    """``value`` with NaN as NULL and every sentinel replaced by ``fill``."""
    return replace_sentinel(nan_to_null(_col(value)), fill, sentinel)


def flag_above(x: Column, center: Column, spread: Column, k: float = 1.0) -> Column:
    """True where ``x`` lies strictly above ``center + k * spread``."""
    return x > center + F.lit(k) * spread


def impute_by_group(
    df: DataFrame,
    value: str,
    group: Column,
    sentinel: float = -1.0,
    keep: list[str] | None = None,
    median: str = "spark",
) -> DataFrame:
    """Mean and median imputation within groups (NULL groups form one group).

    Group statistics are a grouped aggregate (partial aggregation absorbs a
    dominant group); they are joined back null-safely on the group label.
    """
    keep = keep or []
    labelled = df.select(*keep, group.alias("_group"), nan_to_null(F.col(value)).alias("_v"))
    obs = observed("_v", sentinel)
    if median == "bounded":
        means = labelled.groupBy("_group").agg(F.avg(obs).alias("_mean"))
        medians = exact_median(labelled, obs, ["_group"]).select(
            F.col("_group").alias("_gm"), F.col("median").alias("_median")
        )
        stats = means.join(medians, means["_group"].eqNullSafe(medians["_gm"]), "left").select(
            F.col("_group").alias("_g"), "_mean", "_median"
        )
    else:
        stats = labelled.groupBy("_group").agg(
            F.avg(obs).alias("_mean"), F.median(obs).alias("_median")
        ).withColumnRenamed("_group", "_g")
    joined = labelled.join(stats, labelled["_group"].eqNullSafe(stats["_g"]), "left")
    return joined.select(
        *keep,
        F.col("_group"),
        replace_sentinel("_v", F.col("_mean"), sentinel).alias("imputed_mean"),
        replace_sentinel("_v", F.col("_median"), sentinel).alias("imputed_median"),
    )
