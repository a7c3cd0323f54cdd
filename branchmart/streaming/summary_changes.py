"""What each cumulative export changes in the cases per branch and article against the export before it.

An export's cases count once for itself and once against the next export, so
all changes are one sum over signed amounts. An export that arrives late takes
its place between its neighbours, and their changes follow by themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from branchmart.operators.sales import report_filters, with_report_branch, within_export_window, zero
from branchmart.sources.tables import SCHEMAS
from branchmart.streaming.common import BatchLog

EXPORT, PAIR = ["report_branch", "date_to"], ["Sucursal", "Codigo_de_Articulo"]


def export_cases(lines: DataFrame) -> DataFrame:
    """Cases per export, branch and article. Lines that don't count are one row without a pair, which names the export."""
    counts = (within_export_window() & report_filters() & F.col("Sucursal").isNotNull() & F.col("Codigo_de_Articulo").isNotNull())
    return (with_report_branch(lines)
            .select(*EXPORT, *[F.when(counts, F.col(c)).alias(c) for c in PAIR],
                    F.when(counts, F.coalesce("Bultos_Total", zero())).alias("cases"))
            .groupBy(*EXPORT, *PAIR).agg(F.sum("cases").cast("decimal(28,4)").alias("cases")))


def signed_changes(cases: DataFrame) -> DataFrame:
    """(report_branch, date_to, Sucursal, Codigo_de_Articulo, change) where an export's cases differ from the one before."""
    later = F.lead("date_to").over(Window.partitionBy("report_branch").orderBy("date_to"))
    exports = cases.select(*EXPORT).distinct().withColumn("later", later)
    amounts = F.array(F.struct(F.col("date_to"), F.col("cases").alias("amount")),
                      F.struct(F.col("later").alias("date_to"), (-F.col("cases")).alias("amount")))
    return (cases.where("Codigo_de_Articulo is not null").join(exports, EXPORT)
            .select("report_branch", *PAIR, F.inline(amounts)).where("date_to is not null")
            .groupBy(*EXPORT, *PAIR).agg(F.sum("amount").cast("decimal(28,4)").alias("change")).where("change <> 0"))


class SummaryChanges(BatchLog):
    """Keeps the changes current as lines land in any order."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, SCHEMAS["sales_lines"], "report_branch string, date_to date, Sucursal long, "
                         "Codigo_de_Articulo long, cases decimal(28,4), batch_id long", export_cases)

    def changes(self) -> DataFrame:
        return signed_changes(self.read())
