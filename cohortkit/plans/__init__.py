"""End-to-end jobs. Each public job has the form ``job(spark, data_dir)``.

``data_dir`` is a folder holding the delivered tables as
``<name>.parquet``. Jobs that write files put them in a new folder under the
session's shared ``spark.checkpoint.dir``. Next to the modules, ``<job>.sql``
files state what several jobs return as plain SQL over the same tables; the
test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)
_FOLDERS = [_HERE, os.path.join(os.path.dirname(_HERE), "streaming")]


def result_sql(name: str) -> str:
    """Text of the SQL statement that states what job ``name`` returns."""
    for folder in _FOLDERS:
        path = os.path.join(folder, f"{name}.sql")
        if os.path.exists(path):
            with open(path, encoding="utf-8") as fh:
                return fh.read()
    raise FileNotFoundError(name)


def result_sql_names() -> list[str]:
    """Jobs that have a SQL statement of their result."""
    return sorted({f[:-4] for folder in _FOLDERS for f in os.listdir(folder) if f.endswith(".sql")})
