"""Fixed-schema readers for the telemetry tables, batch or streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetron.schemas import READINGS, TABLES

FORMATS = ("parquet", "json", "csv")
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
"""Timestamps in JSON and CSV files: ISO 8601 with microseconds and offset, so nothing is lost."""


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (not a dataset folder), on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.isFile(hpath))


def read_parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet dataset folder -- or a single Parquet file -- as a stream with a fixed schema.

    A file stream watches a folder, so a single file is read through its
    parent folder with a name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        parent, _, base = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", base).parquet(parent or "/")
    return reader.parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema, as a batch or a stream."""
    path = table_path(base_dir, name)
    if streaming:
        return read_parquet_stream(spark, path, TABLES[name], max_files_per_trigger)
    return spark.read.schema(TABLES[name]).parquet(path)


def read_readings(spark: SparkSession, path: str, format: str = "parquet",
                  streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Registry readings from Parquet, JSON lines or CSV with a header, never inferred.

    ``ts`` is a UTC timestamp.  In CSV, empty fields are null and quoted empty
    strings stay empty strings.  The same reader serves ``readStream``.
    """
    if format not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, got {format!r}")
    reader = (spark.readStream if streaming else spark.read).schema(READINGS).format(format)
    if format != "parquet":
        reader = reader.option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
    if format == "csv":
        # An unquoted empty field is null; a quoted empty field ("") stays an empty string.
        reader = reader.option("header", True).option("mode", "PERMISSIVE").option("nullValue", "\u0000")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def write_readings(readings: DataFrame, path: str, format: str = "parquet", mode: str = "errorifexists") -> None:
    """Write readings so that :func:`read_readings` gives the same rows back (CSV with a header)."""
    if format not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, got {format!r}")
    writer = readings.select(*READINGS.fieldNames()).write.mode(mode).format(format)
    if format != "parquet":
        writer = writer.option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
    if format == "csv":
        writer = writer.option("header", True).option("emptyValue", '""')
    writer.save(path)
