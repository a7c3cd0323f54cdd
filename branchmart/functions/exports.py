"""Column expressions over export file names ``{report}-{branch}-{yyyy-MM-dd}.xls``.

A cumulative export is saved by its end date, so the name without its date
part identifies the report and branch whose newest cut supersedes the others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_SUFFIX = r"-\d{4}-\d{2}-\d{2}\.xls$"
NAME_PATTERN = r"^(.*)-(\d+)-(\d{4}-\d{2}-\d{2})\.xls$"


def report_branch(name: Column) -> Column:
    """The export name without its trailing ``-yyyy-MM-dd.xls``."""
    return F.regexp_replace(name, DATE_SUFFIX, "")


def export_report(name: Column) -> Column:
    """The report part of an export name."""
    return F.regexp_extract(name, NAME_PATTERN, 1)


def export_branch(name: Column) -> Column:
    """The branch number of an export name, NULL when the name does not parse."""
    return F.nullif(F.regexp_extract(name, NAME_PATTERN, 2), F.lit("")).try_cast("bigint")


def export_date(name: Column) -> Column:
    """The end date written into an export name."""
    return F.try_to_date(F.regexp_extract(name, NAME_PATTERN, 3), "yyyy-MM-dd")
