"""Merging newly arrived reading versions into a readings table.

The table at ``path`` is partitioned by shares of the subjects and may hold several
stored versions of a reading; its current content is the latest version of each
reading (:func:`current_readings`). A merge appends only incoming versions
that are strictly newer than the stored current version of their reading, so

- new readings are inserted and older versions are superseded,
- merging the same rows again appends nothing (idempotent), which also makes
  a replayed streaming micro-batch harmless after a failure,
- no stored file is ever rewritten, so a failed merge leaves the table as it was.

The comparison joins the incoming keys with the stored keys; because all readings of
a subject are in one share, a small incoming batch prunes the scan to the shares of
the subjects it touches (dynamic partition pruning). The number of shares is fixed, so
a merge writes no more files for more subjects. Tables partitioned by subject, as the
batch ingest writes them, can be merged into as well, and stay partitioned so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.dedup import latest_readings
from cohortkit.session import shared_listing
from cohortkit.sources.schemas import READING_SCHEMA

READING_COLUMNS = [f.name for f in READING_SCHEMA.fields]
KEYS = ["uuid", "eventid"]

#: Subjects are dealt to so many shares by a hash. Stored tables rely on both.
SHARES = 64


def share_of(subject: str = "uuid") -> Column:
    """The share that holds all stored rows of a subject."""
    return F.pmod(F.xxhash64(subject), F.lit(SHARES)).cast("int")


def is_by_subject(stored: DataFrame | None) -> bool:
    """Whether a stored table has a folder per subject; columns told by folders come last."""
    return stored is not None and stored.columns[-1] == "uuid"


def write_shares(rows: DataFrame, path: str, order: str, mode: str = "append", by_subject: bool = False) -> None:
    """Write rows with a ``uuid`` in a folder per share (or per subject), sorted by subject and ``order``."""
    folder = "uuid" if by_subject else "share"
    rows = rows if by_subject else rows.withColumn("share", share_of())
    by = list(dict.fromkeys([folder, "uuid", order]))
    rows.repartitionByRange(*by).sortWithinPartitions(*by).write.mode(mode).partitionBy(folder).parquet(path)


def of_subjects(stored: DataFrame, subjects: DataFrame) -> DataFrame:
    """The stored rows of ``subjects`` (by ``uuid``); only their shares, or folders, are read."""
    keys = [c for c in ("share", "uuid") if c in stored.columns]
    return stored.join(subjects.select("uuid", share_of().alias("share")).distinct(), keys, "left_semi")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def stored_versions(spark: SparkSession, path: str) -> DataFrame | None:
    """Every stored version in the table, or None when there is no table yet.

    Tables partitioned by shares also have the column ``share``.
    """
    if not path_exists(spark, path):
        return None
    with shared_listing(spark):
        return spark.read.schema(READING_SCHEMA).parquet(path)


def current_readings(
    spark: SparkSession,
    path: str,
    subjects: DataFrame | None = None,
    eventid_range: tuple[int, int] | None = None,
) -> DataFrame:
    """The table's current content: one row per reading, its latest version.

    With ``subjects`` (a DataFrame with a ``uuid`` column) only those subjects'
    shares are read: the semi-join sits directly on the scan of the
    partitioned table, so dynamic partition pruning skips the rest.
    ``eventid_range`` (inclusive) becomes a Parquet filter; files are written
    sorted by event, so row groups outside the range are skipped.
    """
    stored = stored_versions(spark, path)
    if stored is None:
        return spark.createDataFrame([], READING_SCHEMA)
    if eventid_range is not None:
        stored = stored.where(F.col("eventid").between(int(eventid_range[0]), int(eventid_range[1])))
    if subjects is not None:
        stored = of_subjects(stored, subjects)
    return latest_readings(stored).select(*READING_COLUMNS)


def compact_readings(spark: SparkSession, path: str, out_path: str) -> DataFrame:
    """Write the table's current content (one row per reading) to ``out_path``,
    partitioned by shares of the subjects, and return it read back. Superseded versions
    are left behind; readers of ``out_path`` need no version resolution."""
    write_shares(current_readings(spark, path), out_path, "eventid", mode="overwrite")
    return stored_versions(spark, out_path).select(*READING_COLUMNS)


def newer_versions(incoming_clean: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Incoming versions strictly newer than the stored latest of their reading.

    Only the stored shares of subjects present in the incoming rows are read
    (semi-join on the partition column, pruned at runtime).
    """
    if stored is None:
        return incoming_clean
    relevant = of_subjects(stored, incoming_clean)
    newest = relevant.groupBy(*KEYS).agg(F.max("ingested_at").alias("_stored_at"))
    joined = incoming_clean.join(newest, KEYS, "left")
    return joined.where(
        F.col("_stored_at").isNull() | (F.col("ingested_at") > F.col("_stored_at"))
    ).drop("_stored_at")


def merge_readings(raw_incoming: DataFrame, path: str) -> None:
    """Merge raw incoming rows (any casing, copies, NaN) into the table at ``path``.

    Appends, for each incoming reading, its latest incoming version when that
    is newer than the stored one; creates the table when there is none.
    """
    spark = raw_incoming.sparkSession
    incoming = latest_readings(raw_incoming).select(*READING_COLUMNS)
    stored = stored_versions(spark, path)
    write_shares(newer_versions(incoming, stored), path, "eventid", by_subject=is_by_subject(stored))
