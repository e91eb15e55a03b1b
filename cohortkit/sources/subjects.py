"""One set of files per subject: written from a long table, read back as one.

A subject's set lies in a folder of its own, and the subject is told by the folder's
name alone. Folder names can't hold every text (an empty one, slashes) and readers take
`007` for a number, so names are encoded: letters, digits, `.` and `-` stand for
themselves, any other byte is `_` and two hex digits, and each name begins with `id-`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.missing import FLOAT_TYPES
from cohortkit.session import run_folder, shared_listing

_NULL = "null"
_PREFIX = "id-"
#: Added to the key's name for the folders of encoded keys.
_ENCODED = "_encoded"


def encode_key(key: Column | str) -> Column:
    """A key as a folder name from which :func:`decode_key` gets exactly that key."""
    escaped = F.url_encode(key)
    for plain, code in (("_", "%5F"), ("*", "%2A"), ("+", "%20"), ("%", "_")):
        escaped = F.replace(escaped, F.lit(plain), F.lit(code))
    return F.coalesce(F.concat(F.lit(_PREFIX), escaped), F.lit(_NULL))


def decode_key(name: Column | str) -> Column:
    """The key that :func:`encode_key` made a folder name of."""
    name = F.col(name) if isinstance(name, str) else name
    escaped = F.substring(name, len(_PREFIX) + 1, 1 << 30)
    return F.when(name != _NULL, F.url_decode(F.replace(escaped, F.lit("_"), F.lit("%"))))


def write_subjects(df: DataFrame, path: str, key: str = "uuid", optional: list[str] | None = None, order: str | None = None) -> None:
    """Write a set of Parquet files per subject below ``path``, which must be new.

    The sets don't hold the key, nor those of the ``optional`` columns that are NULL
    or NaN in all of the subject's rows. All other columns and all rows are kept.
    Rows are cut into tasks by key and ``order``, so a subject with very many rows
    is written by several.

    Files of one write share their columns, so there is one write for each set of
    columns that occurs, from a copy of the rows that is split by it.
    """
    spark, optional = df.sparkSession, optional or []
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, FLOAT_TYPES)}
    present = [F.col(c).isNotNull() & ~F.isnan(c) if c in floating else F.col(c).isNotNull() for c in optional]
    rows = df.withColumn(key + _ENCODED, encode_key(key))
    flags = F.concat(F.lit("c"), *(F.max(p.cast("int")).cast("string") for p in present))
    kept = rows.groupBy(key + _ENCODED).agg(flags.alias("_kept"))
    staged = run_folder(spark, "subjects")
    rows.join(kept, key + _ENCODED).write.partitionBy("_kept").parquet(staged)
    staged_rows = spark.read.schema(rows.schema.add("_kept", "string")).parquet(staged)

    names = sorted(r["_kept"] for r in staged_rows.select("_kept").distinct().collect())
    for name in names or ["c" + "0" * len(optional)]:
        absent = [c for c, flag in zip(optional, name[1:], strict=True) if flag == "0"]
        part = staged_rows.where(F.col("_kept") == name).drop("_kept", key, *absent)
        by = [key + _ENCODED, *([order] if order else [])]
        part.repartitionByRange(*by).sortWithinPartitions(*by).write.mode("append").partitionBy(key + _ENCODED).parquet(path)


def scan_subjects(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    key: str = "uuid",
    fmt: str = "parquet",
    suffix: str = "",
) -> DataFrame:
    """Load a folder holding one table per subject as one long table.

    The subject comes from the file's location, as text: from folders written by
    :func:`write_subjects`, from folders named ``<key>=<value>``, or else from the
    file's name without ``suffix`` and the format's extension. Columns are matched by
    name where the format has names; those that a file lacks are NULL. A filter on
    ``<key>=<value>`` prunes whole folders; for encoded ones, see :func:`read_subject`.
    """
    schema = T.StructType([f for f in schema.fields if f.name != key])
    with shared_listing(spark):
        rows = _reader(spark, schema, fmt).option("basePath", path).load(path)
        named = next((c for c in (key + _ENCODED, key) if c in rows.columns), None)
        if named:  # again, so that names are not taken for numbers
            rows = _reader(spark, _add_text(schema, named), fmt).load(path)
    if named == key + _ENCODED:
        return rows.withColumn(key, decode_key(named)).drop(named)
    if named:
        return rows
    # Spark gives the name as in a URI, where + stands for itself.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    ending = F.concat(F.lit(suffix), F.regexp_extract(name, rf"(\.{fmt}(\.\w+)?)?$", 0))
    return rows.withColumn(key, F.substring(name, F.lit(1), F.length(name) - F.length(ending)))


def read_subject(spark: SparkSession, path: str, schema: T.StructType, subject: str, key: str = "uuid") -> DataFrame:
    """The rows of one subject from sets written by :func:`write_subjects`; opens no other set."""
    schema = T.StructType([f for f in schema.fields if f.name != key])
    with shared_listing(spark):
        rows = _reader(spark, _add_text(schema, key + _ENCODED), "parquet").load(path)
    return rows.where(F.col(key + _ENCODED) == encode_key(F.lit(subject))).withColumn(key, F.lit(subject)).drop(key + _ENCODED)


def _add_text(schema: T.StructType, name: str) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(name, T.StringType())])


def _reader(spark: SparkSession, schema: T.StructType, fmt: str):
    reader = spark.read.format(fmt).schema(schema)
    return reader.option("header", True) if fmt == "csv" else reader
