"""Builders of small test tables, written as Parquet like the delivered tables."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq

INTERVIEWS = pa.schema(
    [
        ("interview_id", pa.int64()), ("SRVY_YR", pa.int32()), ("SEX", pa.int32()),
        ("MRACBPI2", pa.int32()), ("HISPAN_I", pa.int32()), ("AGE_P", pa.int32()),
        ("DIBEV1", pa.int32()), ("received_at", pa.timestamp("us", tz="UTC")),
    ]
)
RESPONSES = pa.schema(
    [
        ("response_id", pa.int64()), ("_STATE", pa.float64()), ("SEX", pa.float64()),
        ("_AGEG5YR", pa.float64()), ("_IMPRACE", pa.float64()), ("_LLCPWT", pa.float64()),
        ("received_at", pa.timestamp("us", tz="UTC")),
    ]
)
PARTICIPANTS = pa.schema(
    [
        ("uuid", pa.string()), ("age", pa.int32()), ("gender", pa.string()), ("system", pa.string()),
        ("hours_in_study", pa.int32()), ("perceived_average_screen_time", pa.float64()),
        ("actual_average_screen_time", pa.float64()),
    ]
)
FEATURES = [
    "acc_magnitude_mean", "acc_magnitude_std", "gyro_magnitude_mean", "audio_mfcc0_mean",
    "latitude", "longitude", "battery_level", "screen_brightness", "is_active", "is_plugged_ac",
]
READINGS = pa.schema(
    [("uuid", pa.string()), ("eventid", pa.int64())]
    + [(f, pa.float64()) for f in FEATURES]
    + [("source_file", pa.string()), ("ingested_at", pa.timestamp("us", tz="UTC"))]
)
SCHEMAS = {
    "health_interviews": INTERVIEWS,
    "risk_factor_responses": RESPONSES,
    "study_participants": PARTICIPANTS,
    "sensor_readings": READINGS,
}


def ts(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, tz=timezone.utc)


def write_tables(folder: str, **tables: list[dict]) -> str:
    """Write each table (a list of row dicts) as ``<folder>/<name>.parquet``."""
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
        pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, f"{name}.parquet"))
    return folder


def reading(uuid: str, eventid: int, ingested: float | None = None, **values) -> dict:
    row = {"uuid": uuid, "eventid": eventid, "source_file": f"uploads/{uuid}/f.csv.gz"}
    row["ingested_at"] = ts(ingested if ingested is not None else eventid + 60)
    for f in FEATURES:
        row[f] = values.get(f, 0.5)
    return row
