"""Deduplication of delivered records and of re-sent sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.missing import normalize_nan

#: Width of the time segments that split each subject's readings (one UTC day).
#: A segment holds at most one reading per second, so it has at most 86,400
#: rows whatever the data size; ordered operators work segment by segment and
#: carry values across segment boundaries.
SEGMENT_SECONDS = 86400


def distinct_records(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``; copies of a record are identical, so any one is kept.

    Planned as an aggregate with map-side partial deduplication.
    """
    return df.dropDuplicates([key])


def subject_key(uuid_col: str = "uuid"):
    """A reading's subject: its participant id upper-cased."""
    return F.upper(F.col(uuid_col))


def latest_readings(raw: DataFrame, segmented: bool = False) -> DataFrame:
    """One row per reading ``(subject, eventid)``: the version ingested last.

    ``uuid`` becomes the upper-cased subject and NaN becomes NULL. Ties on
    ``ingested_at`` are identical copies. With ``segmented`` the rows are
    hash-clustered by ``(uuid, _seg)``, where ``_seg`` is the UTC day of the
    reading; ordered operators downstream reuse that clustering without another
    shuffle, and one heavy subject is spread over many tasks.
    """
    df = normalize_nan(raw.withColumn("uuid", subject_key()))
    newest_first = F.col("ingested_at").desc()
    if segmented:
        df = df.withColumn("_seg", F.floor(F.col("eventid") / SEGMENT_SECONDS))
        # Keys are never NULL; stating it lets every branch that reads these rows
        # share one plan, so Spark reuses a single shuffle of the readings.
        df = df.where(F.col("uuid").isNotNull() & F.col("_seg").isNotNull())
        df = df.repartition("uuid", "_seg")
        w = Window.partitionBy("uuid", "_seg", "eventid").orderBy(newest_first)
    else:
        w = Window.partitionBy("uuid", "eventid").orderBy(newest_first)
    return df.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


def reading_keys(raw: DataFrame) -> DataFrame:
    """Distinct ``(uuid, eventid)`` readings, for jobs that need no values."""
    return raw.select(subject_key().alias("uuid"), "eventid").distinct()
