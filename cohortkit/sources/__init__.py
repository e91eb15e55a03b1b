"""Declared schemas, table readers, file scans and sinks."""

from cohortkit.sources.schemas import (
    INTERVIEW_SCHEMA,
    PARTICIPANT_SCHEMA,
    READING_FEATURES,
    READING_SCHEMA,
    RESPONSE_SCHEMA,
)
from cohortkit.sources.tables import (
    read_interviews,
    read_participants,
    read_readings,
    read_responses,
    read_table,
    scan_csv,
    scan_json,
    table_path,
    union_keyed,
)
from cohortkit.sources.subjects import read_subject, scan_subjects, write_subjects

__all__ = [
    "INTERVIEW_SCHEMA",
    "PARTICIPANT_SCHEMA",
    "READING_FEATURES",
    "READING_SCHEMA",
    "RESPONSE_SCHEMA",
    "read_interviews",
    "read_participants",
    "read_readings",
    "read_responses",
    "read_subject",
    "read_table",
    "scan_csv",
    "scan_json",
    "scan_subjects",
    "table_path",
    "union_keyed",
    "write_subjects",
]
