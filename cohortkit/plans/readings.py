"""Sensor-reading jobs: clean readings, dropout, gap fills, runs, sessions,
per-subject profiles and missing-data profiles.

A reading is ``(subject, eventid)`` where the subject is the upper-cased
participant id. Of its stored rows only the one ingested last counts (re-sent
corrections win; equal ``ingested_at`` means identical copies), and NaN counts
as NULL. Ordered jobs work on day segments of each subject, see
:mod:`cohortkit.operators.series`.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.missing import normalize_nan, text_group
from cohortkit.operators.dedup import latest_readings, reading_keys, subject_key
from cohortkit.operators.histogram import histogram
from cohortkit.operators.iterative import iterative_impute
from cohortkit.operators.merge import current_readings, merge_readings
from cohortkit.operators.periods import count_periods, summarise_days
from cohortkit.operators.profile import (
    completeness as completeness_of,
    missing_by_key,
    null_patterns as null_patterns_of,
    null_profile as null_profile_of,
)
from cohortkit.operators.series import falls_below, forward_fill, gap_fills, gap_runs, sessions
from cohortkit.session import run_folder, shared_listing
from cohortkit.sources.schemas import READING_FEATURES, READING_SCHEMA
from cohortkit.sources.subjects import scan_subjects as load_subjects
from cohortkit.sources.subjects import write_subjects
from cohortkit.sources.tables import read_participants, read_readings

LOW_BATTERY = 0.20
READING_COLUMNS = [f.name for f in READING_SCHEMA.fields]


def readings(spark: SparkSession, data_dir: str, segmented: bool = False) -> DataFrame:
    """Clean readings: one row per (subject, eventid), latest version, NaN as NULL."""
    return latest_readings(read_readings(spark, data_dir), segmented=segmented)


def dropout(c_lat: str = "latitude", c_batt: str = "battery_level") -> Column:
    """No location fix while the battery is strictly below 20% (unknown is not below)."""
    return F.col(c_lat).isNull() & F.coalesce(F.col(c_batt) < LOW_BATTERY, F.lit(False))


def event_day(order: str = "eventid") -> Column:
    """UTC calendar day of an eventid read as Unix seconds (any session time zone)."""
    return F.date_from_unix_date(F.floor(F.col(order) / 86400).cast("int"))


def write_readings(clean: DataFrame, path: str) -> None:
    """Write clean readings partitioned by subject.

    Range partitioning on (uuid, eventid) gives each task a contiguous slice of
    subjects, so a task writes into few subject folders, and a heavy subject's
    rows are split over several tasks instead of one.
    """
    (
        clean.select(*READING_COLUMNS)
        .repartitionByRange("uuid", "eventid")
        .sortWithinPartitions("uuid", "eventid")
        .write.mode("overwrite")
        .partitionBy("uuid")
        .parquet(path)
    )


def read_clean_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean readings table written by :func:`write_readings`."""
    with shared_listing(spark):
        return spark.read.schema(READING_SCHEMA).parquet(path).select(*READING_COLUMNS)


def ingest_readings(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Load uploaded readings into one clean table at ``path`` and read it back."""
    write_readings(readings(spark, data_dir), path)
    return read_clean_readings(spark, path)


def readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings, written partitioned by subject under the shared folder."""
    return ingest_readings(spark, data_dir, os.path.join(run_folder(spark, "readings_ingest"), "readings"))


def scan_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored readings, through a separate set of files per participant and back.

    A participant's files hold only the features that this phone ever sent, and the
    participant is told by their location. Uploads repeated or corrected stay as they are.
    """
    path = os.path.join(run_folder(spark, "scan_subjects"), "sets")
    raw = read_readings(spark, data_dir).withColumn("uuid", subject_key())
    write_subjects(raw, path, optional=READING_FEATURES, order="eventid")
    return normalize_nan(load_subjects(spark, path, READING_SCHEMA)).select(*READING_COLUMNS)


UPSERT_CUTOFF = "2016-07-01 00:00:00"


def utc_seconds(text: str) -> int:
    """Unix seconds of a 'YYYY-MM-DD HH:MM:SS' time read as UTC."""
    when = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return int(when.timestamp())


def upsert_readings(spark: SparkSession, data_dir: str, target: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Build a readings table from rows that arrived before ``cutoff`` (UTC), then
    merge the rows that arrived later; return the table's current content."""
    raw = read_readings(spark, data_dir)
    t = F.timestamp_seconds(F.lit(utc_seconds(cutoff)))
    merge_readings(raw.where(F.col("ingested_at") < t), target)
    merge_readings(raw.where(F.col("ingested_at") >= t), target)
    return current_readings(spark, target)


def readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings loaded before 2016-07-01, then merged with everything after."""
    return upsert_readings(spark, data_dir, os.path.join(run_folder(spark, "readings_upsert"), "readings"))


def low_battery_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject, readings without location on low battery (subjects with any)."""
    clean = readings(spark, data_dir)
    return clean.where(dropout()).groupBy("uuid").agg(F.count(F.lit(1)).alias("n_readings"))


def dropout_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropout share per phone-system group of the participants.

    Readings are counted per subject first (map-side), then the small
    per-subject table is joined to the participants on the normalised id;
    readings of subjects without a participant row are left out.
    """
    per_subject = readings(spark, data_dir).groupBy("uuid").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(dropout()).alias("_d")
    )
    p = read_participants(spark, data_dir).select(
        F.upper(F.trim("uuid")).alias("uuid"), text_group("system").alias("system_group")
    )
    joined = per_subject.join(p, "uuid", "inner")
    return joined.groupBy("system_group").agg(
        F.count(F.lit(1)).alias("n_subjects"),
        F.sum("_n").alias("n_readings"),
        F.sum("_d").alias("n_dropout"),
    ).withColumn("share", F.col("n_dropout") / F.col("n_readings"))


def subject_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject and UTC day: readings, distinct hours with a reading, and the
    share of readings with a location fix.

    One grouped aggregate over clean readings; the distinct hours of a group
    are at most 24, so the distinct count stays small per group.
    """
    clean = readings(spark, data_dir)
    hour = F.floor(F.col("eventid") / 3600)
    return clean.groupBy("uuid", event_day().alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct(hour).alias("n_hours"),
        (F.count("latitude") / F.count(F.lit(1))).alias("share_with_location"),
    )


def dropout_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject and UTC day with any dropout: dropout and all readings that day."""
    clean = readings(spark, data_dir)
    per_day = clean.groupBy("uuid", event_day().alias("day")).agg(
        F.count_if(dropout()).alias("n_dropout"), F.count(F.lit(1)).alias("n_readings")
    )
    return per_day.where(F.col("n_dropout") > 0).withColumn(
        "share", F.col("n_dropout") / F.col("n_readings")
    )


def approx_distinct_dropout_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, distinct subjects with a dropout reading.

    Counted exactly: on days with few subjects, one collision in a sketch would
    be an error of over 5%. Readings are reduced to one row per subject and day
    before they are shuffled."""
    clean = readings(spark, data_dir)
    return (
        clean.where(dropout())
        .groupBy(event_day().alias("day"))
        .agg(F.count_distinct("uuid").cast("double").alias("n_subjects_est"))
    )


def write_day_summaries(clean: DataFrame, path: str) -> None:
    """Add one summary per UTC day to those at ``path``: who sent readings, and who had a dropout."""
    counts = {"n_subjects_est": F.lit(True), "n_dropout_subjects_est": dropout()}
    summarise_days(clean, event_day(), "uuid", counts).write.mode("append").parquet(path)


def distinct_subjects_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants who sent readings, and who lost location on low battery, in the
    day, week, four weeks and year up to each day.

    The readings are read once, into a summary per day; all periods are answered from
    the stored summaries. Up to 16,000 participants are counted exactly.
    """
    path = os.path.join(run_folder(spark, "distinct_subjects_by_period"), "days")
    write_day_summaries(readings(spark, data_dir), path)
    return count_periods(spark.read.parquet(path), [1, 7, 28, 365])


def approx_battery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th battery percentiles per subject.

    ``percentile_approx`` keeps a bounded sketch per subject (accuracy 1000:
    rank error at most n / 1000), merged map-side, so a heavy subject costs no
    more memory than a light one.
    """
    clean = readings(spark, data_dir).where(F.col("battery_level").isNotNull())
    q = F.percentile_approx("battery_level", [0.1, 0.5, 0.9], 1000)
    return clean.groupBy("uuid").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "uuid", "n", F.col("_q")[0].alias("q10"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q90")
    )


def gap_fill_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude raw, carried forward, forward then backward, and interpolated."""
    clean = readings(spark, data_dir, segmented=True).select("uuid", "_seg", "eventid", "latitude")
    filled = gap_fills(clean, "latitude")
    return filled.select(
        "uuid", "eventid", "latitude", "filled_forward", "filled_forward_backward", "interpolated"
    )


def _one_fill(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    clean = readings(spark, data_dir, segmented=True).select("uuid", "_seg", "eventid", "latitude")
    filled = gap_fills(clean, "latitude")
    return filled.select("uuid", "eventid", F.col(column).alias("value"))


def fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude carried forward over gaps (leading gaps stay NULL)."""
    return _one_fill(spark, data_dir, "filled_forward")


def fill_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude carried backward from the next known value (trailing gaps stay NULL)."""
    return _one_fill(spark, data_dir, "filled_backward")


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude carried forward, leading gaps filled from the first known value."""
    return _one_fill(spark, data_dir, "filled_forward_backward")


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude gaps filled linearly over reading position."""
    return _one_fill(spark, data_dir, "interpolated")


def gap_fill_all_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor feature carried forward over gaps, for all subjects at once."""
    clean = readings(spark, data_dir, segmented=True).select("uuid", "_seg", "eventid", *READING_FEATURES)
    return forward_fill(clean, READING_FEATURES).select("uuid", "eventid", *READING_FEATURES)


def location_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unbroken run of readings without a location fix, per subject."""
    clean = readings(spark, data_dir, segmented=True).select("uuid", "_seg", "eventid", "latitude", "battery_level")
    low = F.count_if(F.coalesce(F.col("battery_level") < LOW_BATTERY, F.lit(False)))
    return gap_runs(clean, "latitude", {"low_battery_readings": low})


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions split at gaps over ten minutes, with size and app-activity share."""
    clean = readings(spark, data_dir, segmented=True).select("uuid", "_seg", "eventid", "is_active")
    out = sessions(clean, max_gap=600, extra={"active_share": F.avg("is_active")})
    return out.select("uuid", "session_start", "session_end", "n_readings", "active_share")


def low_battery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts where a subject's battery falls below 20% (batch form of the stream)."""
    clean = readings(spark, data_dir, segmented=True).select("uuid", "_seg", "eventid", "battery_level", "latitude")
    alerts = falls_below(clean, "battery_level", LOW_BATTERY)
    return alerts.select(
        "uuid", "eventid", "battery_level", F.col("latitude").isNull().alias("location_missing")
    )


FRACTIONS = ["battery_level", "screen_brightness", "is_active", "is_plugged_ac"]


def iterative_sensor_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing sensor features by iterated regressions on the other features.

    Over clean readings, every feature starts at its mean and is re-fitted
    from the other nine each round until no fill moves by more than a
    thousandth of its feature's deviation. Filled fractions and flags are
    clipped to [0, 1]; observed values stay.
    ``rounds`` reports how many rounds ran.
    """
    bounds = dict.fromkeys(FRACTIONS, (0.0, 1.0))
    result = iterative_impute(readings(spark, data_dir), READING_FEATURES, ["uuid", "eventid"], bounds=bounds)
    return result.table.withColumn("rounds", F.lit(result.rounds))


def histogram_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width battery bins per subject over the subject's own range."""
    return histogram(readings(spark, data_dir), "battery_level", bins=10, by=["uuid"])


def select_subject_id(spark: SparkSession, data_dir: str, subject: str) -> DataFrame:
    """All clean readings of one subject; case and surrounding spaces ignored."""
    wanted = subject.strip().upper()
    return readings(spark, data_dir).where(F.col("uuid") == F.lit(wanted)).select(*READING_COLUMNS)


def select_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings of the first participant (by normalised id) of the table."""
    participants = read_participants(spark, data_dir)
    first = participants.select(F.min(F.upper(F.trim("uuid")))).scalar()
    return readings(spark, data_dir).where(F.col("uuid") == first).select(*READING_COLUMNS)


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of subjects with no participant row, counted per unknown subject."""
    keys = reading_keys(read_readings(spark, data_dir))
    known = read_participants(spark, data_dir).select(F.upper(F.trim("uuid")).alias("uuid"))
    return (
        keys.join(known, "uuid", "left_anti")
        .groupBy("uuid")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.min("eventid").alias("first_eventid"),
            F.max("eventid").alias("last_eventid"),
        )
    )


def subject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per participant: attributes plus reading statistics."""
    per_subject = readings(spark, data_dir).groupBy("uuid").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("eventid").alias("first_eventid"),
        F.max("eventid").alias("last_eventid"),
        F.count_if(F.col("latitude").isNull()).alias("_no_fix"),
        F.avg("battery_level").alias("mean_battery"),
        F.avg("is_active").alias("active_share"),
    )
    p = read_participants(spark, data_dir).select(
        "uuid",
        F.upper(F.trim("uuid")).alias("_subject"),
        text_group("gender").alias("gender_group"),
        text_group("system").alias("system_group"),
    )
    joined = p.join(per_subject.withColumnRenamed("uuid", "_subject"), "_subject", "left")
    return joined.select(
        "uuid",
        "gender_group",
        "system_group",
        F.coalesce(F.col("n_readings"), F.lit(0)).alias("n_readings"),
        "first_eventid",
        "last_eventid",
        F.try_divide(F.col("_no_fix").cast("double"), F.col("n_readings")).alias("share_missing_location"),
        "mean_battery",
        "active_share",
    )


def missingness_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject and sensor feature: readings, missing values and their share."""
    return missing_by_key(readings(spark, data_dir), "uuid", READING_FEATURES)


def _stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "study_participants": read_participants(spark, data_dir),
        "sensor_readings": read_readings(spark, data_dir),
    }


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the participant and sensor tables: any NULL or NaN?"""
    return null_profile_of(_stored_tables(spark, data_dir))


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the participant and sensor tables: type, present values, share."""
    return completeness_of(_stored_tables(spark, data_dir))


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per combination of missing sensor features (all stored rows)."""
    return null_patterns_of(read_readings(spark, data_dir), READING_FEATURES)
