"""Streams, merges and incremental loads survive stops and replays."""

import os

import pyarrow.parquet as pq
import pytest

from cohortkit.operators.dedup import latest_readings
from cohortkit.operators.merge import SHARES, current_readings, merge_readings
from cohortkit.plans.readings import ingest_readings
from cohortkit.sources.tables import read_interviews, read_readings
from cohortkit.streaming import incremental, stream_jobs
from tests.tables import ts, write_tables


def split_by_arrival(src_file: str, folder: str, parts: int) -> list[str]:
    """Copy a readings table into ``parts`` files in arrival order."""
    table = pq.read_table(src_file).sort_by("ingested_at")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _key_rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def arrivals(tmp_path_factory):
    base = str(tmp_path_factory.mktemp("arrivals"))
    all_parts = split_by_arrival(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "sensor_readings.parquet"), os.path.join(base, "all"), 4)
    return base, all_parts


def _stage(base, all_parts, n, name):
    folder = os.path.join(base, name)
    os.makedirs(folder, exist_ok=True)
    for p in all_parts[:n]:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            pq.write_table(pq.read_table(p), target)
    return folder


def test_stream_ingest_restart_equals_batch(spark, odd, arrivals, tmp_path):
    base, parts = arrivals
    target, ck = str(tmp_path / "clean"), str(tmp_path / "ck")
    source = _stage(base, parts, 2, "ingest-src")
    stream_jobs.stream_ingest(spark, source, target, ck, max_files_per_trigger=1)
    source = _stage(base, parts, 4, "ingest-src")
    stream_jobs.stream_ingest(spark, source, target, ck, max_files_per_trigger=1)
    want = latest_readings(read_readings(spark, odd))
    got = current_readings(spark, target)
    assert _key_rows(got.select("uuid", "eventid", "ingested_at", "latitude")) == _key_rows(
        want.select("uuid", "eventid", "ingested_at", "latitude")
    )
    # Replaying every file again (a lost checkpoint) changes nothing.
    stream_jobs.stream_ingest(spark, source, target, str(tmp_path / "ck2"))
    assert current_readings(spark, target).count() == want.count()


def test_merge_is_idempotent(spark, odd, tmp_path):
    raw = read_readings(spark, odd)
    target = str(tmp_path / "t")
    merge_readings(raw, target)
    stored = spark.read.parquet(target).count()
    merge_readings(raw, target)
    assert spark.read.parquet(target).count() == stored
    assert current_readings(spark, target).count() == latest_readings(raw).count()


def test_hourly_stream_matches_batch(spark, odd, arrivals, tmp_path):
    base, parts = arrivals
    out, ck = str(tmp_path / "hourly"), str(tmp_path / "ck")
    source = _stage(base, parts, 2, "hourly-src")
    stream_jobs.run_hourly_stream(spark, source, out, ck, max_files_per_trigger=1)
    source = _stage(base, parts, 4, "hourly-src")
    query = stream_jobs.run_hourly_stream(spark, source, out, ck, max_files_per_trigger=1)
    emitted = spark.read.parquet(out)
    keys = emitted.select("uuid", "window_sec")
    assert keys.count() == keys.distinct().count(), "an hour was emitted twice"
    mark = stream_jobs.last_watermark_seconds(query)
    assert mark is not None
    got = stream_jobs.finalize_hourly(spark, read_readings(spark, odd), out, mark)
    want = stream_jobs._with_window_start(stream_jobs.hourly_summary(read_readings(spark, odd)))
    assert _key_rows(got.select("uuid", "window_start", "n_readings", "n_missing_location")) == _key_rows(
        want.select("uuid", "window_start", "n_readings", "n_missing_location")
    )


def test_late_rows_do_not_count(spark, tmp_path):
    hour = 1_450_000_800 - 1_450_000_800 % 3600
    rows = [
        dict(uuid="x", eventid=hour + 10, latitude=1.0, battery_level=0.5, ingested_at=ts(hour + 3 * 3600)),
        dict(uuid="x", eventid=hour + 20, latitude=1.0, battery_level=0.5, ingested_at=ts(hour + 3 * 3600 + 1)),
    ]
    from tests.tables import reading
    full = [dict(reading(r["uuid"], r["eventid"]), **r) for r in rows]
    folder = write_tables(str(tmp_path / "src"), sensor_readings=full)
    got = stream_jobs.hourly_summary(read_readings(spark, folder)).collect()
    assert [(r["uuid"], r["n_readings"]) for r in got] == [("X", 1)]


def test_on_time_rows_count_in_whatever_file_they_are(spark, tmp_path):
    from tests.tables import reading

    hour = 1_450_000_800 - 1_450_000_800 % 3600
    # Each file arrived hours before the one that is read before it.
    files = [[reading("x", hour + 3600 * k + n, ingested=hour + 3600 * k + 60) for n in range(3)] for k in (20, 9, 0, 14)]
    source = tmp_path / "src"
    for k, rows in enumerate(files):
        write_tables(str(tmp_path / str(k)), sensor_readings=rows)
        source.mkdir(exist_ok=True)
        pq.write_table(pq.read_table(tmp_path / str(k) / "sensor_readings.parquet"), source / f"{k}.parquet")
        os.utime(source / f"{k}.parquet", (1_500_000_000 + k, 1_500_000_000 + k))
    out = str(tmp_path / "hourly")
    query = stream_jobs.run_hourly_stream(spark, str(source), out, str(tmp_path / "ck"), max_files_per_trigger=1)
    rows = spark.read.schema(stream_jobs.READING_SCHEMA).parquet(str(source))
    got = stream_jobs.finalize_hourly(spark, rows, out, stream_jobs.last_watermark_seconds(query))
    assert [r["n_readings"] for r in got.collect()] == [3] * 4


def test_alert_stream_matches_batch(spark, tmp_path):
    from cohortkit.plans.readings import low_battery_alerts
    from tests.test_series import make_readings

    # Made-up readings with low batteries, copies and late re-sent corrections.
    folder = write_tables(str(tmp_path / "all"), sensor_readings=make_readings(seed=11))
    parts = split_by_arrival(os.path.join(folder, "sensor_readings.parquet"), str(tmp_path / "parts"), 6)
    source = tmp_path / "src"
    source.mkdir()
    readings_path, state, ck = str(tmp_path / "r"), str(tmp_path / "state"), str(tmp_path / "ck")
    compacted = str(tmp_path / "state2")
    for chunk, where in ((parts[:3], state), (parts[3:], compacted)):
        if where == compacted:
            stream_jobs.compact_alert_state(spark, state, compacted)
        for p in chunk:
            pq.write_table(pq.read_table(p), str(source / os.path.basename(p)))
        stream_jobs.low_battery_alert_stream_job(spark, str(source), readings_path, where, ck, max_files_per_trigger=1)
    want = _key_rows(low_battery_alerts(spark, folder))
    assert len(want) > 10
    # The second run continued on the compacted state of the first.
    assert _key_rows(stream_jobs.read_alerts(spark, compacted)) == want


def test_incremental_load_resumes(spark, odd, tmp_path):
    source = read_interviews(spark, odd)
    target, manifest = str(tmp_path / "t"), str(tmp_path / "m")
    first = incremental.load_new_batches(source, target, manifest, max_batches=3)
    assert len(first) == 3
    # A run stopped after appending rows but before recording its batches:
    stopped = incremental.load_new_batches(source, str(tmp_path / "t"), str(tmp_path / "m-lost"), max_batches=5)
    assert len(stopped) == 5
    rest = incremental.load_new_batches(source, target, manifest)
    assert set(first).isdisjoint(rest)
    loaded = incremental.read_loaded(spark, target)
    distinct = source.dropDuplicates(["interview_id"])
    assert loaded.count() == distinct.count() == loaded.select("interview_id").distinct().count()
    assert incremental.load_new_batches(source, target, manifest) == []
    assert incremental.read_loaded(spark, target).count() == distinct.count()


def test_late_records_of_a_loaded_month_arrive(spark, tmp_path):
    target, manifest = str(tmp_path / "target"), str(tmp_path / "manifest")
    rows = [(1, ts(1456826400)), (2, ts(1458468000))]
    for n in (1, 2, 2):
        source = spark.createDataFrame(rows[:n], "interview_id long, received_at timestamp")
        incremental.load_new_batches(source, target, manifest)
    assert sorted(r["interview_id"] for r in spark.read.parquet(target).collect()) == [1, 2]


def _subjects(spark, scratch, n, name="delivery", **columns):
    rows = [dict(uuid=f"s{k}", eventid=k, latitude=1.0, battery_level=0.1, ingested_at=ts(k)) | columns for k in range(n)]
    return write_tables(os.path.join(scratch, name), sensor_readings=rows)


def _folders(path):
    return {d for _, folders, _ in os.walk(path) for d in folders if not d.startswith("batch=")}


def test_folders_do_not_grow_with_subjects(spark, scratch):
    folder = _subjects(spark, scratch, 300)
    state = f"{scratch}/state"
    stream_jobs.low_battery_alert_stream_job(spark, f"{folder}/sensor_readings.parquet", f"{scratch}/readings", state, f"{scratch}/ck")
    assert stream_jobs.read_alerts(spark, state).select("uuid").distinct().count() == 300
    for path in (f"{scratch}/readings", f"{state}/segments", f"{state}/alerts"):
        assert 1 < len(_folders(path)) <= SHARES


def test_merge_into_table_with_a_folder_per_subject(spark, scratch):
    first, second = _subjects(spark, scratch, 3), _subjects(spark, scratch, 5, "later", latitude=2.0, ingested_at=ts(100))
    target = f"{scratch}/readings"
    ingest_readings(spark, first, target)
    for _ in range(2):
        merge_readings(read_readings(spark, second), target)
    assert _key_rows(current_readings(spark, target).select("uuid", "latitude")) == [(f"S{k}", 2.0) for k in range(5)]
    assert _folders(target) == {f"uuid=S{k}" for k in range(5)}
    assert spark.read.parquet(target).count() == 8


def test_alerts_go_on_from_state_with_a_folder_per_subject(spark, scratch, monkeypatch):
    source, state = _subjects(spark, scratch, 4), f"{scratch}/state"
    with monkeypatch.context() as earlier:
        earlier.setattr(stream_jobs, "is_by_subject", lambda log: True)
        stream_jobs.low_battery_alert_stream_job(spark, source, f"{scratch}/readings", state, f"{scratch}/ck")
    assert stream_jobs.read_alerts(spark, state).count() == 4
    # Corrections arrive: no battery was low.
    later = _subjects(spark, scratch, 6, "later", battery_level=0.5, ingested_at=ts(100))
    pq.write_table(pq.read_table(f"{later}/sensor_readings.parquet"), f"{source}/later.parquet")
    stream_jobs.low_battery_alert_stream_job(spark, source, f"{scratch}/readings", state, f"{scratch}/ck")
    assert _folders(f"{state}/segments") == {f"uuid=S{k}" for k in range(6)}
    assert stream_jobs.read_alerts(spark, state).count() == 0
