"""Batch-by-batch appends into a deduplicated interview table.

Deliveries are grouped into batches by calendar month of ``received_at``. A
manifest next to the target records each loaded batch. Every run loads the
batches not in the manifest, oldest first; a record whose ``interview_id`` is
already in the target is skipped (anti-join on the id column only). Because
the manifest is written after the batches' rows, a run stopped between the
two reloads those batches next time and the anti-join drops what was already
appended: nothing is lost or doubled. One run appends all its pending batches
in one job. A rerun with no new batch does nothing.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.merge import path_exists
from cohortkit.session import run_folder
from cohortkit.sources.schemas import INTERVIEW_SCHEMA
from cohortkit.sources.tables import read_interviews

INTERVIEW_COLUMNS = [f.name for f in INTERVIEW_SCHEMA.fields]


def month_batch(ts: str = "received_at") -> Column:
    """Batch label of a record: the UTC calendar month of its delivery."""
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))
    return F.date_format(utc_day, "yyyy-MM")


def _in_month(label: str, ts: str = "received_at") -> Column:
    """Range filter on the delivery time for one month label (pushed to the scan)."""
    year, month = (int(x) for x in label.split("-"))
    first = datetime(year, month, 1, tzinfo=timezone.utc)
    after = datetime(year + month // 12, month % 12 + 1, 1, tzinfo=timezone.utc)
    start = F.timestamp_seconds(F.lit(int(first.timestamp())))
    end = F.timestamp_seconds(F.lit(int(after.timestamp())))
    return (F.col(ts) >= start) & (F.col(ts) < end)


def loaded_batches(spark: SparkSession, manifest: str) -> set[tuple[str, int, int]]:
    """Label, row count and key checksum of the batches recorded in the manifest (a small table)."""
    if not path_exists(spark, manifest):
        return set()
    return {tuple(r) for r in spark.read.parquet(manifest).select("batch", "n_rows", "keys").distinct().collect()}


def load_new_batches(
    source: DataFrame,
    target: str,
    manifest: str,
    key: str = "interview_id",
    batch: Column | None = None,
    max_batches: int | None = None,
) -> list[str]:
    """Append the records of ``source`` not yet loaded; return the labels of their batches.

    A batch is taken up again when its row count or keys differ from when it was
    loaded, so records that are delivered late still arrive; those already in the
    target are left out. Only one row per batch reaches the driver.
    ``max_batches`` bounds the work of one run.
    """
    spark = source.sparkSession
    label = batch if batch is not None else month_batch()
    labelled = source.withColumn("_batch", label)
    seen = labelled.groupBy("_batch").agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(key, F.lit(1))), F.count_distinct(key))
    available = sorted((r[0], r[1], r[2] ^ r[3]) for r in seen.where("_batch IS NOT NULL").collect())
    done = loaded_batches(spark, manifest)
    new = [b for b in available if b not in done]
    todo = [b[0] for b in new]
    if max_batches is not None:
        todo = todo[:max_batches]
    if not todo:
        return todo
    wanted = F.col("_batch").isin(todo)
    if batch is None:
        wanted = wanted & reduce(or_, map(_in_month, todo))
    rows = labelled.where(wanted).dropDuplicates([key])
    if path_exists(spark, target):
        present = spark.read.parquet(target).select(key)
        rows = rows.join(present, key, "left_anti")
    rows.withColumnRenamed("_batch", "batch").write.mode("append").partitionBy("batch").parquet(target)
    spark.createDataFrame(new[: len(todo)], "batch STRING, n_rows LONG, keys LONG").write.mode("append").parquet(manifest)
    return todo


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """The loaded table with its original columns (empty before any batch)."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], INTERVIEW_SCHEMA)
    return spark.read.parquet(target).select(*INTERVIEW_COLUMNS)


def interviews_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all interview deliveries month by month into a new deduplicated table."""
    base = run_folder(spark, "interviews_incremental_load")
    target, manifest = os.path.join(base, "interviews"), os.path.join(base, "manifest")
    load_new_batches(read_interviews(spark, data_dir), target, manifest)
    return read_loaded(spark, target)
