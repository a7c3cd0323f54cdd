"""Alarms for branches and clients that fall silent: gaps between the days on which they have lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from branchmart.sources.tables import SCHEMAS
from branchmart.streaming.common import BatchLog

# Days that may pass between two active days without an alarm.
QUIET_DAYS = {"branch": 3, "client": 14}
ANY_LINE = "line"


def active_days(lines: DataFrame) -> DataFrame:
    """(kind, id, day) of every subject, and of all lines as the kind ``line``."""
    subjects = F.array(*[F.struct(F.lit(kind).alias("kind"), value.cast("long").alias("id")) for kind, value in
                         (("branch", F.col("Sucursal")), ("client", F.col("Cliente")), (ANY_LINE, F.lit(0)))])
    return (lines.select(F.col("Fecha_Comprobante").alias("day"), F.inline(subjects)).select("kind", "id", "day")
            .where("id is not null and day is not null").distinct())


def silences(days: DataFrame, quiet_days: dict[str, int] | None = None) -> DataFrame:
    """(kind, id, last_date, resumed_on, days) of every gap that is too long; the last one may still go on."""
    latest = days.where(F.col("kind") == ANY_LINE).agg(F.max("day")).first()[0]
    following = F.lead("day").over(Window.partitionBy("kind", "id").orderBy("day"))
    limit = F.coalesce(*[F.when(F.col("kind") == kind, n) for kind, n in (quiet_days or QUIET_DAYS).items()])
    return (days.select("kind", "id", "day").where(F.col("kind") != ANY_LINE).distinct().withColumn("resumed_on", following)
            .withColumn("days", F.datediff(F.coalesce("resumed_on", F.lit(latest).cast("date")), "day"))
            .where(F.col("days") > limit).select("kind", "id", F.col("day").alias("last_date"), "resumed_on", "days"))


class SilenceAlarms(BatchLog):
    """Keeps the active days as lines land in any order, and tells the silences among them."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, SCHEMAS["sales_lines"], "kind string, id long, day date, batch_id long", active_days)

    def alarms(self) -> DataFrame:
        return silences(self.read())
