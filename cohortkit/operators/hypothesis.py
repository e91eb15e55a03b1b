"""Hypothesis tests and contingency tables over Spark aggregates.

Tests run on moments (count, mean, variance) or on cell counts, which are
small aggregate tables; only the final statistic calls the distribution tail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.distributions import chi2_upper_p, normal_draw, t_two_sided_p


def moments(x: Column, prefix: str = "") -> list[Column]:
    """Count, mean and sample variance of the non-NULL values of ``x``."""
    return [
        F.count(x).alias(f"{prefix}n"),
        F.avg(x).alias(f"{prefix}mean"),
        F.var_samp(x).alias(f"{prefix}var"),
    ]


def pooled_t(n1: Column, mean1: Column, var1: Column, n2: Column, mean2: Column, var2: Column) -> dict[str, Column]:
    """Two-sided pooled-variance Student t-test from the two samples' moments.

    Returns ``dof``, ``t_statistic`` and ``p_value``; undefined values are NULL.
    """
    dof = (n1 + n2 - 2).cast("long")
    pooled = F.try_divide((n1 - 1) * var1 + (n2 - 1) * var2, dof.cast("double"))
    se = F.sqrt(pooled * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2)))
    t = F.when((dof > 0) & (se > 0), F.try_divide(mean1 - mean2, se))
    return {
        "dof": dof.alias("dof"),
        "t_statistic": t.alias("t_statistic"),
        "p_value": t_two_sided_p(t, dof.cast("double")).alias("p_value"),
    }


def normal_sample(spark: SparkSession, n: int = 60, mean: float = 3.75, sd: float = 1.25, seed: int = 42) -> DataFrame:
    """``n`` seeded Normal(mean, sd) draws (column ``value``), the same on any cluster."""
    return spark.range(n).select(F.col("id"), normal_draw(F.col("id"), mean, sd, seed).alias("value"))


def level_label(v) -> Column:
    return F.lit(str(v).lower() if isinstance(v, bool) else str(v))


def crosstab_cells(
    df: DataFrame, row: Column, col: Column, row_levels: list, col_levels: list
) -> DataFrame:
    """Long table (row_level, col_level, observed) over the full level grid.

    Every combination of the given levels appears, zero cells included; rows
    whose levels are not listed (NULL included) are not counted. One aggregate
    pass with one conditional count per cell.
    """
    cells = []
    for rl in row_levels:
        for cl in col_levels:
            cells.append(((rl, cl), F.count_if((row == F.lit(rl)) & (col == F.lit(cl)))))
    counted = df.agg(*[c.alias(f"_c{i}") for i, (_, c) in enumerate(cells)])
    structs = [
        F.struct(
            level_label(rl).alias("row_level"),
            level_label(cl).alias("col_level"),
            F.col(f"_c{i}").alias("observed"),
        )
        for i, ((rl, cl), _) in enumerate(cells)
    ]
    return counted.select(F.inline(F.array(*structs)))


def grouped_cells(df: DataFrame, row: Column, col: Column, col_levels: list) -> DataFrame:
    """Like :func:`crosstab_cells` for data-dependent row levels (non-NULL).

    One grouped aggregate: each occurring row level gets one count per listed
    column level, so zero cells are kept.
    """
    wide = df.where(row.isNotNull()).groupBy(row.alias("_row")).agg(
        *[F.count_if(col == F.lit(cl)).alias(f"_c{i}") for i, cl in enumerate(col_levels)]
    )
    structs = [
        F.struct(
            F.col("_row").cast("string").alias("row_level"),
            level_label(cl).alias("col_level"),
            F.col(f"_c{i}").alias("observed"),
        )
        for i, cl in enumerate(col_levels)
    ]
    return wide.select(F.inline(F.array(*structs)))


def with_margins(cells: DataFrame, label: str = "All") -> DataFrame:
    """Add row, column and grand totals to a long cell table (levels 'All')."""
    g = cells.groupingSets(
        [["row_level", "col_level"], ["row_level"], ["col_level"], []], "row_level", "col_level"
    ).agg(
        F.sum("observed").cast("long").alias("observed"),
        F.grouping("row_level").alias("_gr"),
        F.grouping("col_level").alias("_gc"),
    )
    return g.select(
        F.when(F.col("_gr") == 1, F.lit(label)).otherwise(F.col("row_level")).alias("row_level"),
        F.when(F.col("_gc") == 1, F.lit(label)).otherwise(F.col("col_level")).alias("col_level"),
        "observed",
    )


def drop_empty_levels(cells: DataFrame) -> DataFrame:
    """Keep only row and column levels that occur (total above zero)."""
    w_row = Window.partitionBy("row_level")
    w_col = Window.partitionBy("col_level")
    return (
        cells.withColumn("_r", F.sum("observed").over(w_row))
        .withColumn("_c", F.sum("observed").over(w_col))
        .where((F.col("_r") > 0) & (F.col("_c") > 0))
        .drop("_r", "_c")
    )


def expected_counts(cells: DataFrame) -> DataFrame:
    """Add ``expected`` = row total * column total / grand total to each cell.

    The cell table is small (levels x levels), so its totals are windows over it.
    """
    w_row = Window.partitionBy("row_level")
    w_col = Window.partitionBy("col_level")
    w_all = Window.partitionBy()
    return (
        cells.withColumn("_row_total", F.sum("observed").over(w_row))
        .withColumn("_col_total", F.sum("observed").over(w_col))
        .withColumn("_grand", F.sum("observed").over(w_all))
        .withColumn("_n_rows", F.size(F.collect_set("row_level").over(w_all)))
        .withColumn("_n_cols", F.size(F.collect_set("col_level").over(w_all)))
        .withColumn(
            "expected",
            F.try_divide((F.col("_row_total") * F.col("_col_total")).cast("double"), F.col("_grand")),
        )
    )


def chi_square(cells: DataFrame) -> DataFrame:
    """Pearson chi-square test of independence on a complete long cell table.

    ``dof = (rows - 1) * (columns - 1)``; with one degree of freedom each
    ``|O - E|`` is reduced by ``min(0.5, |O - E|)`` (Yates). chi2 and the
    p-value are NULL when a row or column total is 0 or dof is 0. One row:
    ``chi2``, ``p_value``, ``dof``, ``n_rows`` (the grand total).
    """
    e = expected_counts(cells)
    dof = ((F.col("_n_rows") - 1) * (F.col("_n_cols") - 1)).cast("long")
    dev = F.abs(F.col("observed") - F.col("expected"))
    reduced = F.when(dof == 1, dev - F.least(F.lit(0.5), dev)).otherwise(dev)
    per_cell = e.select(
        dof.alias("dof"),
        F.col("_grand").alias("grand"),
        ((F.col("_row_total") == 0) | (F.col("_col_total") == 0)).alias("empty_total"),
        F.try_divide(reduced * reduced, F.col("expected")).alias("term"),
    )
    agg = per_cell.agg(
        F.max("dof").alias("dof"),
        F.max("grand").cast("long").alias("n_rows"),
        F.max(F.col("empty_total").cast("int")).alias("_empty"),
        F.sum("term").alias("_chi2"),
    )
    chi2 = F.when((F.col("_empty") == 0) & (F.col("dof") > 0), F.col("_chi2"))
    return agg.select(
        chi2.alias("chi2"),
        chi2_upper_p(chi2, F.col("dof").cast("double")).alias("p_value"),
        F.col("dof"),
        F.col("n_rows"),
    )
