"""A set of files per subject, written and loaded again."""

import math
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from cohortkit.sources import read_subject, scan_subjects, write_subjects

SCHEMA = T.StructType().add("uuid", "string").add("eventid", "long").add("x", "double").add("a b", "string")
SUBJECTS = ["", " ", "007", "7", "1.5", "a/b", "a.b", "A=1", "null", "id-", "%20", "a+b_*", "é ü", "NULL", ".", "..", "2016-01-01", None]


def test_every_subject_comes_back(spark, scratch):
    rows = [(s, k // 2, math.nan if i % 3 == 0 else k + 0.5, None if i % 2 else "v") for i, s in enumerate(SUBJECTS) for k in range(4)]
    write_subjects(spark.createDataFrame(rows, SCHEMA), f"{scratch}/sets", optional=["x", "a b"], order="eventid")
    got = scan_subjects(spark, f"{scratch}/sets", SCHEMA).select("uuid", "eventid", "x", "a b").collect()
    assert Counter(map(tuple, got)) == Counter((s, e, None if math.isnan(x) else x, v) for s, e, x, v in rows)
    assert read_subject(spark, f"{scratch}/sets", SCHEMA, "a/b").select("uuid").distinct().collect() == [("a/b",)]
    assert read_subject(spark, f"{scratch}/sets", SCHEMA, "b").count() == 0


def test_files_lack_what_a_subject_lacks(spark, scratch):
    write_subjects(spark.createDataFrame([("p", 1, math.nan, "v"), ("q", 1, 2.0, None)], SCHEMA), f"{scratch}/sets", optional=["x", "a b"])
    columns = {folder: set(pq.read_schema(os.path.join(at, f)).names) for at, _, files in os.walk(f"{scratch}/sets") for f in files if f.endswith("parquet") for folder in [os.path.basename(at)]}
    assert columns == {"uuid_encoded=id-p": {"eventid", "a b"}, "uuid_encoded=id-q": {"eventid", "x"}}


def test_subjects_named_by_others(spark, tmp_path):
    for at in ("folders/uuid=007/x.parquet", "folders/uuid=1e3/x.parquet", "files/a.b.parquet", "files/007.parquet", "files/a b+%20.parquet"):
        (tmp_path / at).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table({"x": [1.0], "eventid": [2]}), str(tmp_path / at))
    for folder, names in {"folders": {"007", "1e3"}, "files": {"a.b", "007", "a b+%20"}}.items():
        assert {tuple(r) for r in scan_subjects(spark, str(tmp_path / folder), SCHEMA).select("uuid", "eventid", "x", "a b").collect()} == {(n, 2, 1.0, None) for n in names}


def test_no_rows(spark, scratch):
    write_subjects(spark.createDataFrame([], SCHEMA), f"{scratch}/sets", optional=["x"])
    assert scan_subjects(spark, f"{scratch}/sets", SCHEMA).count() == 0


def test_few_tasks_list_many_subjects(spark, scratch):
    rows = spark.range(100).selectExpr("CAST(id AS STRING) AS uuid", "id AS eventid", "1.5D AS x", "'v' AS `a b`")
    write_subjects(rows, f"{scratch}/sets")
    tracker = spark.sparkContext.statusTracker()
    try:
        spark.sparkContext.setJobGroup(scratch, "listing")
        got = scan_subjects(spark, f"{scratch}/sets", SCHEMA)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = [s for job in tracker.getJobIdsForGroup(scratch) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 4 * spark.sparkContext.defaultParallelism
    assert got.distinct().count() == 100
