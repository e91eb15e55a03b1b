"""Ordered per-subject operators against brute-force pandas per subject.

The generated readings span many days, so every fill, run and session
crosses the day segments the operators work in.
"""

import math
import random

import numpy as np
import pandas as pd
import pytest

from cohortkit.plans import readings as jobs
from tests.tables import FEATURES, reading, write_tables

DAY = 86400
T0 = 1_450_000_000


def _rows(df):
    return {(r["uuid"], r["eventid"]): r for r in df.collect()}


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and abs(a - b) < 1e-9


def test_worked_series_across_days(spark, tmp_path):
    raw = [None, 1.0, None, None, 4.0, None]
    rows = [reading("S1", T0 + k * DAY + 17, latitude=v) for k, v in enumerate(raw)]
    folder = write_tables(str(tmp_path), sensor_readings=rows)
    got = sorted(jobs.gap_fill_comparison(spark, folder).collect(), key=lambda r: r["eventid"])
    assert [r["filled_forward"] for r in got] == [None, 1, 1, 1, 4, 4]
    assert [r["filled_forward_backward"] for r in got] == [1, 1, 1, 1, 4, 4]
    assert [r["interpolated"] for r in got] == [None, 1, 2, 3, 4, 4]
    back = sorted(jobs.fill_backward(spark, folder).collect(), key=lambda r: r["eventid"])
    assert [r["value"] for r in back] == [1, 1, 4, 4, 4, None]


def make_readings(seed=7):
    """Made-up readings over many days: copies, re-sent corrections, lower-case
    ids, NaN, a one-reading subject and a subject that never has a location."""
    rnd = random.Random(seed)
    rows = []
    for s in range(6):
        uuid = f"0000000{s}-AAAA-BBBB-CCCC-DDDDDDDDDDDD"
        t = T0 + rnd.randint(0, DAY)
        for _ in range(rnd.randint(150, 260)):
            t += rnd.choice([60, 60, 60, 120, 700, 3600, DAY + 5])
            lat = None if rnd.random() < 0.35 else round(rnd.uniform(30, 31), 4)
            if lat is not None and rnd.random() < 0.1:
                lat = float("nan")
            batt = rnd.choice([None, 0.1, 0.15, 0.2, 0.25, 0.5, 0.9, 0.19])
            row = reading(uuid, t, latitude=lat, battery_level=batt, is_active=float(rnd.random() < 0.5))
            rows.append(row)
            if rnd.random() < 0.05:
                rows.append(dict(row))
            if rnd.random() < 0.05:
                resent = dict(row, latitude=round(rnd.uniform(40, 41), 4), battery_level=0.12)
                resent["ingested_at"] = row["ingested_at"] + pd.Timedelta(days=2)
                rows.append(resent)
            if rnd.random() < 0.03:
                rows.append(dict(row, uuid=uuid.lower()))
    rows.append(reading("ONLY-ONE", T0 + 5, latitude=None, battery_level=0.05))
    rows += [reading("ALL-NULL", T0 + k * 3000, latitude=None, battery_level=0.3) for k in range(60)]
    return rows


def clean_frame(rows):
    df = pd.DataFrame(rows)
    df["uuid"] = df["uuid"].str.upper()
    df = df.sort_values("ingested_at", kind="stable").drop_duplicates(["uuid", "eventid"], keep="last")
    return df.sort_values(["uuid", "eventid"]).reset_index(drop=True)


@pytest.fixture(scope="module")
def generated(tmp_path_factory):
    rows = make_readings()
    folder = str(tmp_path_factory.mktemp("readings"))
    write_tables(folder, sensor_readings=rows)
    return folder, clean_frame(rows)


def test_gap_fills_match_pandas(spark, generated):
    folder, df = generated
    got = _rows(jobs.gap_fill_comparison(spark, folder))
    assert len(got) == len(df)
    for _, g in df.groupby("uuid"):
        lat = g["latitude"].astype(float)
        ff = lat.ffill()
        ffbf = ff.bfill()
        interp = lat.interpolate(method="linear", limit_direction="forward")
        for i, (key, row) in enumerate(g.iterrows()):
            r = got[(row["uuid"], row["eventid"])]
            assert _same(r["filled_forward"], ff.iloc[i])
            assert _same(r["filled_forward_backward"], ffbf.iloc[i])
            assert _same(r["interpolated"], interp.iloc[i])
            assert _same(r["latitude"], lat.iloc[i])


def test_forward_fill_every_feature(spark, generated):
    folder, df = generated
    got = _rows(jobs.gap_fill_all_subjects(spark, folder))
    for _, g in df.groupby("uuid"):
        filled = g[FEATURES].astype(float).ffill()
        for i, (_, row) in enumerate(g.iterrows()):
            r = got[(row["uuid"], row["eventid"])]
            for f in FEATURES:
                assert _same(r[f], filled[f].iloc[i]), (f, row["uuid"], row["eventid"])


def test_gap_runs_match_pandas(spark, generated):
    folder, df = generated
    want = set()
    for uuid, g in df.groupby("uuid"):
        missing = g["latitude"].isna().tolist()
        eids, batt = g["eventid"].tolist(), g["battery_level"].tolist()
        i = 0
        while i < len(missing):
            if missing[i]:
                j = i
                while j + 1 < len(missing) and missing[j + 1]:
                    j += 1
                low = sum(1 for b in batt[i : j + 1] if b is not None and not np.isnan(b) and b < 0.2)
                want.add((uuid, eids[i], eids[j], j - i + 1, low))
                i = j + 1
            else:
                i += 1
    got = {tuple(r) for r in jobs.location_gap_runs(spark, folder).collect()}
    assert got == want


def test_sessions_match_pandas(spark, generated):
    folder, df = generated
    want = set()
    for uuid, g in df.groupby("uuid"):
        start = (g["eventid"].diff().fillna(10**9) > 600).cumsum()
        for _, s in g.groupby(start):
            act = s["is_active"].dropna()
            want.add((uuid, int(s["eventid"].min()), int(s["eventid"].max()), len(s), round(act.mean(), 9) if len(act) else None))
    got = {(r[0], r[1], r[2], r[3], None if r[4] is None else round(r[4], 9)) for r in jobs.activity_sessions(spark, folder).collect()}
    assert got == want


def test_alerts_and_dropout_match_pandas(spark, generated):
    folder, df = generated
    want = set()
    for uuid, g in df.groupby("uuid"):
        b = g[g["battery_level"].notna()]
        prev = b["battery_level"].shift()
        hit = (b["battery_level"] < 0.2) & (prev.isna() | (prev >= 0.2))
        want |= {(uuid, int(e)) for e in b.loc[hit, "eventid"]}
    got = {(r["uuid"], r["eventid"]) for r in jobs.low_battery_alerts(spark, folder).collect()}
    assert got == want
    drop = df[df["latitude"].isna() & (df["battery_level"] < 0.2)].groupby("uuid").size().to_dict()
    got = {r["uuid"]: r["n_readings"] for r in jobs.low_battery_dropout(spark, folder).collect()}
    assert got == drop
    assert "ONLY-ONE" in got and "ALL-NULL" not in got


def test_exactly_twenty_percent_is_not_low(spark, tmp_path):
    rows = [reading("B", T0 + k * 60, latitude=None, battery_level=v) for k, v in enumerate([0.2, 0.19999, 0.2, None])]
    folder = write_tables(str(tmp_path), sensor_readings=rows)
    assert [r["n_readings"] for r in jobs.low_battery_dropout(spark, folder).collect()] == [1]
    assert [r["eventid"] for r in jobs.low_battery_alerts(spark, folder).collect()] == [T0 + 60]


def test_histogram_by_subject_counts_everything(spark, generated):
    folder, df = generated
    got = jobs.histogram_by_subject(spark, folder).collect()
    per = {}
    for r in got:
        per.setdefault(r["uuid"], []).append(r)
    present = df[df["battery_level"].notna()].groupby("uuid").size().to_dict()
    assert set(per) == set(present)
    for uuid, bins in per.items():
        assert sorted(b["bin"] for b in bins) == list(range(1, 11))
        assert sum(b["n"] for b in bins) == present[uuid]


def test_approximate_queries_within_bounds(spark, generated):
    folder, df = generated
    for r in jobs.approx_battery_quantiles(spark, folder).collect():
        vals = sorted(df.loc[(df["uuid"] == r["uuid"]) & df["battery_level"].notna(), "battery_level"])
        n = len(vals)
        assert r["n"] == n
        slack = max(1, int(0.01 * n))
        for k, q in [(10, r["q10"]), (50, r["q50"]), (90, r["q90"])]:
            target = math.ceil(k / 100 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert any(abs(rank - target) <= slack for rank in ranks), (r["uuid"], k, q)
    exact = (
        df[df["latitude"].isna() & (df["battery_level"] < 0.2)]
        .assign(day=lambda d: pd.to_datetime(d["eventid"], unit="s").dt.date)
        .groupby("day")["uuid"].nunique().to_dict()
    )
    got = {r["day"]: r["n_subjects_est"] for r in jobs.approx_distinct_dropout_subjects(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_orphans_and_summary(spark, tmp_path):
    rows = [reading("KNOWN-1", T0 + k, latitude=1.0) for k in range(3)] + [reading("lost-2", T0 + k, latitude=None) for k in range(2)]
    participants = [dict(uuid=" known-1 ", age=30, gender="Female ", system=" IOS", hours_in_study=3,
                         perceived_average_screen_time=1.0, actual_average_screen_time=1.0),
                    dict(uuid="NO-READINGS", age=30, gender=None, system="", hours_in_study=3,
                         perceived_average_screen_time=1.0, actual_average_screen_time=1.0)]
    folder = write_tables(str(tmp_path), sensor_readings=rows, study_participants=participants)
    orphans = [tuple(r) for r in jobs.orphan_readings(spark, folder).collect()]
    assert orphans == [("LOST-2", 2, T0, T0 + 1)]
    summary = {r["uuid"]: r for r in jobs.subject_summary(spark, folder).collect()}
    assert summary[" known-1 "]["n_readings"] == 3 and summary[" known-1 "]["gender_group"] == "female"
    assert summary[" known-1 "]["system_group"] == "ios"
    assert summary["NO-READINGS"]["n_readings"] == 0 and summary["NO-READINGS"]["system_group"] is None


def test_days_are_utc_in_any_session_time_zone(spark, generated):
    folder, df = generated
    want = (
        df[df["latitude"].isna() & (df["battery_level"] < 0.2)]
        .assign(day=lambda d: pd.to_datetime(d["eventid"], unit="s").dt.date)
        .groupby(["uuid", "day"]).size().to_dict()
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = {(r["uuid"], r["day"]): r["n_dropout"] for r in jobs.dropout_by_day(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == want
