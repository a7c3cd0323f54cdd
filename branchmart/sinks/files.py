"""File sinks: CSV reports, the freshness marker, partitioned tables.

Every sink overwrites only what it owns: whole report folders, or with
dynamic partition overwrite only the partitions present in the data, so a
rerun replaces its own output and leaves other partitions untouched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV dialect of the reports: UTF-8, header, quotes doubled inside quoted
# fields, spaces kept, empty strings written empty.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, single_file_order: list[str] | None = None) -> str:
    """Write a report as CSV with header; the folder is replaced as a whole.

    ``single_file_order`` gathers the rows into one part file, sorted by these
    columns, which is meant for reports that are already aggregated (a matrix,
    a summary).
    """
    out = df.repartition(1).sortWithinPartitions(*single_file_order) if single_file_order else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def csv_rows(spark: SparkSession, path: str) -> int:
    """How many records a report written by ``write_csv`` holds."""
    return spark.read.options(**CSV_OPTIONS, multiLine="true").csv(path).count()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Give a small file a new content in one step: readers see the old one or the new one, never a part."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    place, temporary = (jvm.org.apache.hadoop.fs.Path(p) for p in (path, f"{path}.{uuid.uuid4().hex}.tmp"))
    out = temporary.getFileSystem(conf).create(temporary)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(place.toUri(), conf).rename(temporary, place, options)


def write_marker(df: DataFrame, column: str, path: str) -> str:
    """Overwrite a one-line text marker with the value of a one-row DataFrame.

    Dates are written as ``yyyy-MM-dd``; a NULL value writes an empty line.
    """
    value = df.select(F.coalesce(F.date_format(F.col(column), "yyyy-MM-dd"), F.lit("")).alias("value"))
    value.coalesce(1).write.mode("overwrite").text(path)
    return path


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> str:
    """Write a table partitioned by columns, replacing only the partitions written."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .format(fmt)
     .save(path))
    return path
