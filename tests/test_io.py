"""File sources and sinks keep rows and types through a round trip."""

import glob
import os

from cohortkit.plans import participants, surveys
from cohortkit.sources.schemas import INTERVIEW_SCHEMA, RESPONSE_SCHEMA
from cohortkit.sources.tables import read_interviews, read_responses, scan_csv, scan_json, union_keyed


def test_samples_are_linked_as_saved(spark, odd, tmp_path):
    result = surveys.run_sampled_linkage(
        spark, read_interviews(spark, odd), read_responses(spark, odd),
        str(tmp_path / "interviews.csv"), str(tmp_path / "responses.json"), str(tmp_path / "joined.csv"),
    )
    assert os.path.isdir(tmp_path / "test_interviews.csv") and os.path.isdir(tmp_path / "test_responses.json")
    i = scan_csv(spark, result.interviews_sample, schema=INTERVIEW_SCHEMA)
    assert i.count() == 5
    from cohortkit.operators.linkage import link_pairs

    again = link_pairs(scan_json(spark, result.responses_sample, schema=RESPONSE_SCHEMA), i)
    assert again.count() == result.pairs.count()
    assert result.report.columns == ["breakdown", "level", "n_pairs", "prevalence"]


def test_participant_export_is_one_csv_with_header(spark, odd, tmp_path):
    path = str(tmp_path / "out.csv")
    stored = participants.export_participants(spark, odd, path)
    files = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(files) == 1
    with open(files[0]) as fh:
        assert fh.readline().strip() == ",".join(stored.columns)
    back = participants.read_export(spark, path)
    assert back.count() == stored.count()
    assert sorted(r["uuid"] for r in back.collect()) == sorted(r["uuid"] for r in stored.collect())


def test_union_keyed_aligns_columns(spark):
    a = spark.createDataFrame([(1, 2.0)], "eventid LONG, latitude DOUBLE")
    b = spark.createDataFrame([(2,)], "eventid LONG")
    rows = sorted(tuple(r) for r in union_keyed({"A": a, "B": b}).collect())
    assert rows == [(1, 2.0, "A"), (2, None, "B")]


def test_ingest_quarantines_with_first_reason(spark, odd, tmp_path):
    from cohortkit.operators.quality import interview_checks

    valid, quarantined = surveys.ingest(
        read_interviews(spark, odd), "interview_id", interview_checks(), str(tmp_path / "v"), str(tmp_path / "q")
    )
    total = read_interviews(spark, odd).select("interview_id").distinct().count()
    assert valid.count() + quarantined.count() == total
    assert quarantined.where("reason IS NULL").count() == 0
    assert valid.join(quarantined, "interview_id").count() == 0


def test_scan_subjects_from_partition_folders_and_file_names(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from cohortkit.sources import scan_subjects

    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("eventid", T.LongType()), T.StructField("latitude", T.DoubleType())])
    by_folder = tmp_path / "by_folder"
    for uuid, n in [("AAA", 3), ("BBB", 2)]:
        folder = by_folder / f"uuid={uuid}"
        folder.mkdir(parents=True)
        pq.write_table(pa.table({"eventid": list(range(n)), "latitude": [1.0] * n}), str(folder / "part-0.parquet"))
    df = scan_subjects(spark, str(by_folder), schema)
    assert sorted((r["uuid"], r["n"]) for r in df.groupBy("uuid").count().withColumnRenamed("count", "n").collect()) == [("AAA", 3), ("BBB", 2)]
    assert df.where("uuid = 'BBB'").count() == 2
    by_name = tmp_path / "by_name"
    by_name.mkdir()
    for uuid, n in [("CCC", 1), ("DDD", 4)]:
        pq.write_table(pa.table({"eventid": list(range(n)), "latitude": [2.0] * n}), str(by_name / f"{uuid}.features.parquet"))
    df = scan_subjects(spark, str(by_name), schema, suffix=".features")
    assert sorted((r["uuid"], r["count"]) for r in df.groupBy("uuid").count().collect()) == [("CCC", 1), ("DDD", 4)]
