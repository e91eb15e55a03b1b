"""Missing-data profiles: per column, per combination, per subject."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.missing import FLOAT_TYPES, is_missing


def _ref(name: str):
    return F.col(f"`{name}`")


def _missing(df: DataFrame, name: str):
    floating = isinstance(df.schema[name].dataType, FLOAT_TYPES)
    return is_missing(_ref(name), floating)


def _per_table(name: str, df: DataFrame) -> DataFrame:
    """One aggregate pass: row count and missing count of every column."""
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)
    ]
    counted = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col("_n").alias("n_rows"),
            F.col(f"_m{i}").alias("n_missing"),
        )
        for i, c in enumerate(df.columns)
    ]
    return counted.select(F.inline(F.array(*structs)))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table_name, column_name): data_type, n_rows, n_missing (NULL or NaN)."""
    out = None
    for name, df in tables.items():
        part = _per_table(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column: whether any value is NULL or NaN (sentinels are values)."""
    return column_profile(tables).select(
        "table_name", "column_name", (F.col("n_missing") > 0).alias("has_missing")
    )


def completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column: type, rows, present (neither NULL nor NaN) values and their share."""
    return column_profile(tables).select(
        "table_name",
        "column_name",
        "data_type",
        "n_rows",
        (F.col("n_rows") - F.col("n_missing")).alias("n_present"),
        F.try_divide((F.col("n_rows") - F.col("n_missing")).cast("double"), F.col("n_rows")).alias(
            "share_present"
        ),
    )


def null_patterns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per combination of missing columns (ascending list of names)."""
    names = sorted(columns)
    pattern = F.array_compact(
        F.array(*[F.when(_missing(df, c), F.lit(c)).otherwise(F.lit(None)) for c in names])
    )
    return df.groupBy(pattern.alias("missing_columns")).agg(F.count(F.lit(1)).alias("n_rows"))


def missing_by_key(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per (key, column): rows, missing values and their share.

    One grouped aggregate with a missing count per column (partial aggregation
    absorbs a dominant key), then one output row per column.
    """
    counted = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(columns)],
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_m{i}").alias("n_missing"),
        )
        for i, c in enumerate(columns)
    ]
    return counted.select(key, F.col("_n").alias("n_readings"), F.inline(F.array(*structs))).select(
        key,
        "column_name",
        "n_readings",
        "n_missing",
        F.try_divide(F.col("n_missing").cast("double"), F.col("n_readings")).alias("share_missing"),
    )
