"""Structured Streaming jobs over arriving sensor readings.

All three jobs read the readings table as a file stream, keep their progress in
a checkpoint folder and can be stopped and restarted at any point:

- :func:`stream_ingest` merges each micro-batch into a clean readings table
  with :func:`cohortkit.operators.merge.merge_readings`, which is idempotent,
  so a micro-batch replayed after a failure changes nothing.
- :func:`hourly_summary_stream` keeps one small state per (subject, UTC day)
  holding the latest version of each counted reading of the day's open hours,
  and emits each hour once, when the arrival-time watermark shows that no
  counting reading can still arrive (two hours after the hour ends).
- :func:`low_battery_alert_stream_job` merges each micro-batch into the clean
  table and recomputes only the day segments the batch touched (and the day
  after each), using a small per-(subject, day) index of last battery levels
  as state; alerts and index are versioned per batch.
"""

from __future__ import annotations

import math
import os
import sys
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortkit.functions.missing import nan_to_null
from cohortkit.operators.dedup import latest_readings, subject_key
from cohortkit.operators.merge import compact_readings, current_readings, is_by_subject, merge_readings, of_subjects, path_exists, write_shares
from cohortkit.operators.series import falls_below, last_value_before
from cohortkit.session import run_folder, shared_listing
from cohortkit.sources.schemas import READING_SCHEMA
from cohortkit.sources.tables import read_readings, table_path

# The stateful pandas functions below run in Python workers; shipping this
# module's functions by value means workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOUR = 3600
ALLOWED_LATENESS = 2 * HOUR
#: How far the order in which rows are read may differ from that of their arrival.
DISORDER = "1 day"
LOW_BATTERY = 0.20


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single
    file as a one-file glob."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw readings arriving as files under ``path``, with the declared schema."""
    reader = spark.readStream.schema(READING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def _run(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Merge arriving readings into the clean table at ``target``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running and the handle is returned.
    """
    stream = read_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda batch, _id: _merge_batch(batch, target))
    return _run(writer, checkpoint, available_now)


def _merge_batch(batch: DataFrame, target: str) -> None:
    """Merge one micro-batch; it is read several times, so it is kept while merging."""
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        merge_readings(batch, target)
    finally:
        batch.unpersist()


def readings_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings table into a clean table, then write its current
    content (one row per reading) as a compacted table and return that."""
    base = run_folder(spark, "readings_stream_ingest")
    target = os.path.join(base, "readings")
    stream_ingest(spark, table_path(data_dir, "sensor_readings"), target, os.path.join(base, "checkpoint"))
    return compact_readings(spark, target, os.path.join(base, "current"))


# ---------------------------------------------------------------- hourly summary

HOURLY_OUTPUT = "uuid STRING, window_sec LONG, n_readings LONG, mean_battery DOUBLE, n_missing_location LONG"
HOURLY_STATE = "eventid ARRAY<LONG>, ingested ARRAY<LONG>, battery ARRAY<DOUBLE>, no_fix ARRAY<BOOLEAN>"


def counted_rows(raw: DataFrame) -> DataFrame:
    """Rows that count for their hour: arrived at most two hours after it ends."""
    window_sec = F.col("eventid") - F.pmod(F.col("eventid"), F.lit(HOUR))
    return (
        raw.select(
            subject_key().alias("uuid"),
            "eventid",
            nan_to_null("battery_level").alias("battery"),
            nan_to_null("latitude").isNull().alias("no_fix"),
            "ingested_at",
            window_sec.alias("window_sec"),
        )
        .where(F.col("ingested_at") <= F.timestamp_seconds(F.col("window_sec") + HOUR + ALLOWED_LATENESS))
        .withColumn("ingested", F.unix_micros("ingested_at"))
    )


def _summary_row(uuid: str, hour: int, battery: list, no_fix: list) -> dict:
    present = [b for b in battery if b is not None]
    return {
        "uuid": uuid,
        "window_sec": int(hour),
        "n_readings": len(battery),
        "mean_battery": math.fsum(present) / len(present) if present else None,
        "n_missing_location": sum(1 for f in no_fix if f),
    }


def _deadline_ms(hour: int) -> int:
    return (int(hour) + HOUR + ALLOWED_LATENESS) * 1000


def _hourly_state(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """State of one (subject, UTC day): the latest version of each counted
    reading of the day's open hours. Hours whose lateness limit the watermark
    has passed are emitted once and dropped from the state."""
    latest: dict[int, tuple] = {}
    if state.exists:
        for e, i, b, f in zip(*state.get):
            latest[e] = (i, b, f)
    if not state.hasTimedOut:
        for pdf in batches:
            cols = zip(
                pdf["eventid"].tolist(), pdf["ingested"].tolist(), pdf["battery"].tolist(), pdf["no_fix"].tolist()
            )
            for e, i, b, f in cols:
                kept = latest.get(e)
                if kept is None or i > kept[0]:
                    latest[e] = (i, None if b is None or b != b else float(b), bool(f))
    watermark = state.getCurrentWatermarkMs()
    by_hour: dict[int, list] = {}
    for e in sorted(latest):
        by_hour.setdefault(e - e % HOUR, []).append(e)
    final = [h for h in by_hour if _deadline_ms(h) < watermark]
    out = [
        _summary_row(key[0], h, [latest[e][1] for e in by_hour[h]], [latest[e][2] for e in by_hour[h]])
        for h in sorted(final)
    ]
    for h in final:
        for e in by_hour.pop(h):
            del latest[e]
    if latest:
        eids = list(latest)
        state.update(
            (eids, [latest[e][0] for e in eids], [latest[e][1] for e in eids], [latest[e][2] for e in eids])
        )
        state.setTimeoutTimestamp(max(min(_deadline_ms(h) for h in by_hour), watermark + 1))
    else:
        state.remove()
    if out:
        yield pd.DataFrame(out, columns=["uuid", "window_sec", "n_readings", "mean_battery", "n_missing_location"])


def hourly_summary_stream(raw_stream: DataFrame, disorder: str = DISORDER) -> DataFrame:
    """Per (subject, hour) summaries, each emitted once when final.

    Many phones upload at once, so files are not read strictly by arrival time. A row
    is never lost while it is read at most ``disorder`` after rows that arrived later
    than it; hours stay open for that much longer.

    State is kept per (subject, UTC day): at most 86,400 readings, and a heavy
    subject is spread over its days.
    """
    rows = counted_rows(raw_stream).withWatermark("ingested_at", disorder)
    rows = rows.withColumn("_day", F.floor(F.col("eventid") / 86400))
    out = rows.groupBy("uuid", "_day").applyInPandasWithState(
        _hourly_state, HOURLY_OUTPUT, HOURLY_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return out


def exact_mean(c: str):
    """Mean whose sum is exact (decimal), so it does not depend on row order."""
    total = F.sum(F.col(c).cast("decimal(38,18)")).cast("double")
    return total / F.count(c)


def hourly_summary(raw: DataFrame) -> DataFrame:
    """Batch form of the hourly summary over all rows seen (window seconds)."""
    rows = counted_rows(raw)
    latest = latest_readings(rows.select("uuid", "eventid", "battery", "no_fix", "ingested_at"))
    return latest.groupBy("uuid", (F.col("eventid") - F.pmod(F.col("eventid"), F.lit(HOUR))).alias("window_sec")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        exact_mean("battery").alias("mean_battery"),
        F.count_if("no_fix").alias("n_missing_location"),
    )


def _with_window_start(df: DataFrame) -> DataFrame:
    return df.select(
        "uuid",
        F.timestamp_seconds("window_sec").alias("window_start"),
        "n_readings",
        "mean_battery",
        "n_missing_location",
    )


def run_hourly_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      disorder: str = DISORDER):
    """Append final hourly summaries to the Parquet table at ``output``."""
    stream = hourly_summary_stream(read_stream(spark, source, max_files_per_trigger), disorder)
    writer = stream.writeStream.format("parquet").option("path", output).outputMode("append")
    return _run(writer, checkpoint, available_now)


def last_watermark_seconds(query) -> float | None:
    """Event-time watermark (Unix seconds) used by the query's last micro-batch."""
    progress = query.lastProgress if query is not None else None
    mark = (progress or {}).get("eventTime", {}).get("watermark")
    if not mark:
        return None
    when = datetime.strptime(mark.replace("Z", "+0000"), "%Y-%m-%dT%H:%M:%S.%f%z")
    return when.timestamp()


def finalize_hourly(
    spark: SparkSession, source_rows: DataFrame, output: str, watermark_seconds: float | None = None
) -> DataFrame:
    """Emitted hours plus, once the input has ended, the hours still open.

    At the end of a bounded input no further reading can arrive, so the hours
    that the watermark has not yet closed are final too; they are computed from
    the same rows in batch. An hour is still open only if its lateness limit
    is not before the last watermark, so with ``watermark_seconds`` only events
    from the three hours before it onward are read (a filter pushed to the
    scan) instead of the whole input.
    """
    emitted = spark.read.schema(HOURLY_OUTPUT).parquet(output)
    recent = source_rows
    if watermark_seconds is not None and watermark_seconds > 0:
        first_open = int(watermark_seconds) - HOUR - ALLOWED_LATENESS - HOUR
        recent = source_rows.where(F.col("eventid") >= first_open)
    open_hours = hourly_summary(recent).join(emitted, ["uuid", "window_sec"], "left_anti")
    return _with_window_start(emitted.unionByName(open_hours))


def readings_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-subject summaries of the readings stream, in-time rows only."""
    base = run_folder(spark, "readings_hourly_stream")
    source = table_path(data_dir, "sensor_readings")
    output = os.path.join(base, "hourly")
    query = run_hourly_stream(spark, source, output, os.path.join(base, "checkpoint"))
    return finalize_hourly(spark, read_readings(spark, data_dir), output, last_watermark_seconds(query))


# ---------------------------------------------------------------- low-battery alerts

SEGMENT_SECONDS = 86400
SEGMENT_LOG = "uuid STRING, _seg LONG, last_battery DOUBLE, batch LONG"
ALERT_LOG = "uuid STRING, _seg LONG, eventid LONG, battery_level DOUBLE, location_missing BOOLEAN, batch LONG"


def _segment(col: str = "eventid"):
    return F.floor(F.col(col) / SEGMENT_SECONDS)


def _latest_version(log: DataFrame) -> DataFrame:
    """Per (uuid, _seg): the row of the latest batch that recomputed it."""
    return log.groupBy("uuid", "_seg").agg(F.max("batch").alias("batch"))


def _read_log(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    with shared_listing(spark):
        return spark.read.schema(schema).parquet(path)


def _segment_index(log: DataFrame | None, subjects: DataFrame) -> DataFrame:
    """Current per-(subject, day) summaries of the given subjects."""
    if log is None:
        return subjects.sparkSession.createDataFrame([], "uuid STRING, _seg LONG, last_battery DOUBLE")
    log = of_subjects(log, subjects)
    return log.join(_latest_version(log), ["uuid", "_seg", "batch"], "left_semi").select(
        "uuid", "_seg", "last_battery"
    )


def _alert_batch(batch: DataFrame, batch_id: int, readings_path: str, segments_path: str, alerts_path: str) -> None:
    """Merge one micro-batch and recompute the alerts of the day segments it
    touched, plus for each the next segment with a battery level (whose first
    alert depends on the last level before it)."""
    spark = batch.sparkSession
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    merge_readings(batch, readings_path)
    touched = batch.select(subject_key().alias("uuid"), _segment().alias("_seg")).distinct()
    subjects = touched.select("uuid").distinct()
    log = _read_log(spark, segments_path, SEGMENT_LOG)
    index = _segment_index(log, subjects)
    known = index.where("last_battery IS NOT NULL").select("uuid", "_seg", F.col("_seg").alias("_level"))
    known = known.unionByName(touched, allowMissingColumns=True).groupBy("uuid", "_seg").agg(F.max("_level").alias("_level"))
    later = Window.partitionBy("uuid").orderBy("_seg").rowsBetween(1, Window.unboundedFollowing)
    following = known.withColumn("_next", F.min("_level").over(later))
    nxt = following.join(touched, ["uuid", "_seg"], "left_semi").where(F.col("_next").isNotNull())
    affected = touched.unionByName(nxt.select("uuid", F.col("_next").alias("_seg"))).distinct()
    affected = affected.persist(StorageLevel.MEMORY_AND_DISK)
    bounds = affected.agg(F.min("_seg").alias("lo"), F.max("_seg").alias("hi")).first()
    if bounds["lo"] is None:
        affected.unpersist()
        batch.unpersist()
        return
    span = (int(bounds["lo"]) * SEGMENT_SECONDS, (int(bounds["hi"]) + 1) * SEGMENT_SECONDS - 1)
    clean = current_readings(spark, readings_path, subjects=affected.select("uuid"), eventid_range=span)
    # The batch's working set (readings of the affected days) feeds the index,
    # the carries and the alerts; it is kept for the duration of this batch.
    rows = clean.withColumn("_seg", _segment()).join(affected, ["uuid", "_seg"], "left_semi")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    fresh = rows.where(F.col("battery_level").isNotNull()).groupBy("uuid", "_seg").agg(
        F.max_by("battery_level", "eventid").alias("last_battery")
    )
    recomputed = affected.join(fresh, ["uuid", "_seg"], "left")
    combined = index.join(affected, ["uuid", "_seg"], "left_anti").unionByName(recomputed)
    carry = last_value_before(combined, "last_battery")
    alerts = falls_below(rows, "battery_level", LOW_BATTERY, carry=carry).select(
        "uuid", "_seg", "eventid", "battery_level", F.col("latitude").isNull().alias("location_missing")
    )
    # Each batch writes its own folders, so a replayed batch overwrites its output.
    number, by_subject = F.lit(batch_id).cast("long"), is_by_subject(log)
    write_shares(recomputed.withColumn("batch", number), f"{segments_path}/batch={batch_id}", "_seg", "overwrite", by_subject)
    write_shares(alerts.withColumn("batch", number), f"{alerts_path}/batch={batch_id}", "eventid", "overwrite", by_subject)
    rows.unpersist()
    affected.unpersist()
    batch.unpersist()


def low_battery_alert_stream_job(
    spark: SparkSession,
    source: str,
    readings_path: str,
    state_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep low-battery alerts current as readings arrive.

    ``state_path`` holds two versioned tables partitioned by shares of the subjects: a
    per-(subject, day) index of the last battery level, and the alerts of each
    recomputed day. Work per micro-batch is bounded by the days it touches.
    """
    segments, alerts = f"{state_path}/segments", f"{state_path}/alerts"
    stream = read_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: _alert_batch(batch, batch_id, readings_path, segments, alerts)
    )
    return _run(writer, checkpoint, available_now)


def read_alerts(spark: SparkSession, state_path: str) -> DataFrame:
    """Current alerts: for each day segment, the alerts of its latest recomputation."""
    segments, alerts = f"{state_path}/segments", f"{state_path}/alerts"
    empty = spark.createDataFrame([], "uuid STRING, eventid LONG, battery_level DOUBLE, location_missing BOOLEAN")
    index, log = _read_log(spark, segments, SEGMENT_LOG), _read_log(spark, alerts, ALERT_LOG)
    if index is None or log is None:
        return empty
    latest = _latest_version(index)
    return log.join(latest, ["uuid", "_seg", "batch"], "left_semi").select(
        "uuid", "eventid", "battery_level", "location_missing"
    )


def compact_alert_state(spark: SparkSession, state_path: str, new_state_path: str) -> None:
    """Rewrite the current segment index and alerts as one base version
    (batch -1) under ``new_state_path``.

    Later micro-batches have higher batch ids, so a stream continued on the
    new folder resolves versions exactly as before; the old folder is left
    for the caller to retire.
    """
    segments, alerts = f"{state_path}/segments", f"{state_path}/alerts"
    seg_log, log = _read_log(spark, segments, SEGMENT_LOG), _read_log(spark, alerts, ALERT_LOG)
    if seg_log is None:
        return
    base, keys = F.lit(-1).cast("long"), ["uuid", "_seg", "batch"]
    current = seg_log.join(_latest_version(seg_log), keys, "left_semi")
    write_shares(current.withColumn("batch", base), f"{new_state_path}/segments/batch=-1", "_seg", "overwrite")
    if log is not None:
        live = log.join(_latest_version(seg_log), keys, "left_semi")
        write_shares(live.withColumn("batch", base), f"{new_state_path}/alerts/batch=-1", "eventid", "overwrite")


def low_battery_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts each time a subject's battery falls below 20%, from the readings stream."""
    base = run_folder(spark, "low_battery_alert_stream")
    state = os.path.join(base, "state")
    low_battery_alert_stream_job(
        spark,
        table_path(data_dir, "sensor_readings"),
        os.path.join(base, "readings"),
        state,
        os.path.join(base, "checkpoint"),
    )
    return read_alerts(spark, state)
