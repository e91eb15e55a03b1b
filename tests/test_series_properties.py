"""Property test: segmented gap fills equal whole-series pandas fills for
random subjects, gaps and spacings (including days with no readings)."""

import math
from datetime import datetime, timezone

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortkit.operators.dedup import latest_readings
from cohortkit.operators.series import gap_fills

T0 = 1_460_000_000

series = st.lists(
    st.tuples(st.integers(min_value=1, max_value=3 * 86400), st.one_of(st.none(), st.floats(-90, 90, allow_nan=False))),
    min_size=1,
    max_size=25,
)


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not (isinstance(b, float) and math.isnan(b)) and abs(a - b) < 1e-9


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(subjects=st.lists(series, min_size=1, max_size=4))
def test_fills_match_pandas(spark, subjects):
    rows = []
    for s, steps in enumerate(subjects):
        t = T0
        for step, lat in steps:
            t += step
            rows.append((f"s{s}", t, lat, datetime.fromtimestamp(t + 60, tz=timezone.utc)))
    df = spark.createDataFrame(rows, "uuid STRING, eventid LONG, latitude DOUBLE, ingested_at TIMESTAMP")
    got = {
        (r["uuid"], r["eventid"]): r
        for r in gap_fills(latest_readings(df, segmented=True), "latitude").collect()
    }
    assert len(got) == len(rows)
    frame = pd.DataFrame(rows, columns=["uuid", "eventid", "latitude", "ingested_at"])
    frame["uuid"] = frame["uuid"].str.upper()
    for _, g in frame.sort_values(["uuid", "eventid"]).groupby("uuid"):
        lat = g["latitude"].astype(float)
        expected = {
            "filled_forward": lat.ffill(),
            "filled_backward": lat.bfill(),
            "filled_forward_backward": lat.ffill().bfill(),
            "interpolated": lat.interpolate(method="linear", limit_direction="forward"),
        }
        for i, (_, row) in enumerate(g.iterrows()):
            r = got[(row["uuid"], row["eventid"])]
            for col, values in expected.items():
                assert _same(r[col], values.iloc[i]), (col, row["uuid"], row["eventid"])
