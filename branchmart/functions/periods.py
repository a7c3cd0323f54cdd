"""Date texts, calendar-month windows and report labels as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stock_date_text(day: Column) -> Column:
    """Day-first text the stock service expects: ``dd-MM-yyyy``."""
    return F.date_format(day, "dd-MM-yyyy")


def iso_date_text(day: Column) -> Column:
    """ISO text the sales export expects: ``yyyy-MM-dd``."""
    return F.date_format(day, "yyyy-MM-dd")


def month_windows(date_from: Column, date_to: Column) -> Column:
    """Array of (month, window_from, window_to) structs: calendar months clipped to the range.

    Both ends are inclusive; an inverted range gives an empty array.
    """
    months = F.sequence(F.trunc(date_from, "MM").cast("date"), F.trunc(date_to, "MM").cast("date"),
                        F.expr("INTERVAL 1 MONTH"))
    windows = F.transform(months, lambda m: F.struct(
        m.alias("month"),
        F.greatest(m, date_from).alias("window_from"),
        F.least(F.last_day(m), date_to).alias("window_to")))
    return F.when(date_from <= date_to, windows).otherwise(F.array())


def split_month_windows(df: DataFrame, date_from: str = "date_from", date_to: str = "date_to",
                        keep: list[str] | None = None) -> DataFrame:
    """One row per calendar month that overlaps each row's range."""
    keep = keep or []
    return (df.where(F.col(date_from) <= F.col(date_to))
            .select(*keep, F.inline(month_windows(F.col(date_from), F.col(date_to)))))


def export_file_label(report: Column, branch: Column, date_to: Column) -> Column:
    """``{report}-{branch}-{yyyy-MM-dd}.xls``, the name a per-branch export is kept under."""
    return F.concat(report, F.lit("-"), branch.cast("string"), F.lit("-"), iso_date_text(date_to), F.lit(".xls"))


def summary_label(date_to: Column) -> Column:
    """``pivot-{yyyy-MM-dd}``, the name of the sales summary file."""
    return F.concat(F.lit("pivot-"), iso_date_text(date_to))


def month_title(day: Column) -> Column:
    """``Reporte {Month} {yyyy}`` with the English month name, e.g. ``Reporte May 2025``."""
    return F.concat(F.lit("Reporte "), F.date_format(day, "MMMM yyyy"))
