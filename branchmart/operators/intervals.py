"""Differences of date ranges, without listing their days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def uncovered_ranges(wanted: DataFrame, held: DataFrame, key: list[str]) -> DataFrame:
    """(*key, window_from, window_to): the longest runs of days that ``wanted`` holds and ``held`` doesn't.

    Both have the key (NULL equals NULL), ``date_from`` and ``date_to``, both
    included; ranges that end before they start are empty. A range opens on its
    first day and closes after its last one. The changes are summed per day
    before they are put in order, so a key has one row per day at most, however
    many ranges it has.
    """
    changes = []
    for ranges, wants, holds in ((wanted, 1, 0), (held, 0, 1)):
        ranges = ranges.where("date_from <= date_to")
        for day, sign in ((F.col("date_from"), 1), (F.date_add("date_to", 1), -1)):
            changes.append(ranges.select(*key, day.alias("day"), F.lit(sign * wants).alias("wants"),
                                         F.lit(sign * holds).alias("holds")))
    days = changes[0].union(changes[1]).union(changes[2]).union(changes[3])
    order = Window.partitionBy(*key).orderBy("day")
    missing = (F.sum("wants").over(order) > 0) & (F.sum("holds").over(order) == 0)
    return (days.groupBy(*key, "day").agg(F.sum("wants").alias("wants"), F.sum("holds").alias("holds"))
            .withColumn("missing", missing)
            .withColumn("before", F.lag("missing", 1, False).over(order)).where("missing <> before")
            .withColumn("until", F.lead("day").over(order)).where("missing")
            .select(*key, F.col("day").alias("window_from"), F.date_sub("until", 1).alias("window_to")))
