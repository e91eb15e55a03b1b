"""Readers for the delivered tables and for CSV / JSON exports.

Tables are stored as ``<data_dir>/<name>.parquet`` (a file or a folder of part
files). Every reader takes its location as an argument and applies a declared
schema, so Parquet filters and column pruning reach the scan.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.sources.schemas import (
    INTERVIEW_SCHEMA,
    PARTICIPANT_SCHEMA,
    READING_SCHEMA,
    RESPONSE_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read one Parquet table, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household interview survey records, as delivered (copies included)."""
    return read_table(spark, data_dir, "health_interviews", INTERVIEW_SCHEMA)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telephone risk-factor survey records, as delivered (copies included)."""
    return read_table(spark, data_dir, "risk_factor_responses", RESPONSE_SCHEMA)


def read_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone-study participant table, as delivered."""
    return read_table(spark, data_dir, "study_participants", PARTICIPANT_SCHEMA)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sensor readings, as uploaded (copies and re-sent versions included)."""
    return read_table(spark, data_dir, "sensor_readings", READING_SCHEMA)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    header: bool = True,
) -> DataFrame:
    """Read a CSV file or a folder of part files with a header row.

    Without a schema the types are inferred, which costs one extra pass.
    """
    reader = spark.read.option("header", header)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def scan_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON lines, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def union_keyed(tables: Mapping[str, DataFrame], key: str = "uuid") -> DataFrame:
    """UNION ALL of tables aligned by column name, each tagged with its key.

    Columns absent from a table become NULL. For many tables prefer
    :func:`cohortkit.sources.subjects.scan_subjects`, which plans one scan instead of one per table.
    """
    out = None
    for value, df in tables.items():
        tagged = df.withColumn(key, F.lit(value))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("union_keyed needs at least one table")
    return out
