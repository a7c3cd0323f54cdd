"""Month-to-date cases per branch and article, kept current as export lines stream in.

Three tables live under the job's root:

* ``log``, partitioned by (report_branch, batch_id): per batch, one marker
  row per (report_branch, date_to) seen, so the newest cut is known even when
  none of its lines pass the filters, and the cases summed per (Sucursal,
  article) over the lines that pass the report filters;
* ``cuts``, partitioned by report_branch: the contribution of each report
  and branch's newest cut, rebuilt after each batch from that report and
  branch's log partitions only (partition pruning keeps the read local);
* ``summary``, partitioned by Sucursal: cases per branch and article over
  all newest cuts, rebuilt for the branches a batch touched from ``cuts``.

The newest cut is the greatest ``date_to`` in the log, so an older export
arriving later never replaces a newer one, and the lines of one export may
arrive over several batches.  Replayed batches overwrite their own log
partitions, and every rebuilt partition is recomputed, never patched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchmart.columns import REPORT_DOC_TYPES
from branchmart.functions.exports import export_branch, export_report, report_branch
from branchmart.operators.sales import report_filters, total
from branchmart.sources.tables import SCHEMAS
from branchmart.streaming.common import MARKER, landed_stream, overwrite_partitions, path_exists, run_available

LOG_SCHEMA = T.StructType([
    T.StructField("date_to", T.DateType()),
    T.StructField("Codigo_de_Articulo", T.LongType()),
    T.StructField("Bultos_Total", T.DecimalType(28, 4)),
    T.StructField(MARKER, T.BooleanType()),
    T.StructField("Sucursal", T.LongType()),
    T.StructField("report_branch", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])
CUTS_SCHEMA = T.StructType([
    T.StructField("Sucursal", T.LongType()),
    T.StructField("Codigo_de_Articulo", T.LongType()),
    T.StructField("Bultos_Total", T.DecimalType(28, 4)),
    T.StructField(MARKER, T.BooleanType()),
    T.StructField("report_branch", T.StringType()),
])
SUMMARY_SCHEMA = T.StructType([
    T.StructField("Codigo_de_Articulo", T.LongType()),
    T.StructField("Bultos_Total", T.DecimalType(28, 4)),
    T.StructField(MARKER, T.BooleanType()),
    T.StructField("Sucursal", T.LongType()),
])


class SalesSummaryTable:
    """Log and summary of one streaming month-to-date sales report, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, report: str, date_from: str, date_to: str,
                 branches: list[int], companies: list[int] = (1,), doc_types: list[str] = tuple(REPORT_DOC_TYPES)):
        self.spark = spark
        self.log_path = f"{root}/log"
        self.cuts_path = f"{root}/cuts"
        self.summary_path = f"{root}/summary"
        self.checkpoint = f"{root}/checkpoint"
        self.report, self.date_from, self.date_to = report, date_from, date_to
        self.branches, self.companies, self.doc_types = list(branches), list(companies), list(doc_types)

    def log_entries(self, batch: DataFrame, batch_id: int) -> DataFrame:
        name = F.col("export_file")
        mine = (batch.where(export_report(name) == F.lit(self.report))
                .withColumn("report_branch", report_branch(name)))
        markers = mine.select("report_branch", "date_to").distinct().select(
            "report_branch", "date_to", F.lit(None).cast("long").alias("Codigo_de_Articulo"),
            F.lit(None).cast("decimal(28,4)").alias("Bultos_Total"), F.lit(True).alias(MARKER),
            F.lit(None).cast("long").alias("Sucursal"))
        passing = mine.where(
            F.col("Fecha_Comprobante").between(F.lit(self.date_from).cast("date"), F.lit(self.date_to).cast("date"))
            & export_branch(name).isin(self.branches)
            & report_filters(self.companies, self.doc_types)
            & F.col("Sucursal").isNotNull() & F.col("Codigo_de_Articulo").isNotNull())
        cases = (passing.groupBy("report_branch", "date_to", "Sucursal", "Codigo_de_Articulo")
                 .agg(total("Bultos_Total")).withColumn(MARKER, F.lit(False)))
        return (cases.unionByName(markers).withColumn("batch_id", F.lit(batch_id).cast("long"))
                .select(*[f.name for f in LOG_SCHEMA.fields]))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(self.log_entries(batch, batch_id), self.log_path, ["report_branch", "batch_id"],
                             cluster=True)
        log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        touched = [r[0] for r in log.where(F.col("batch_id") == batch_id).select("report_branch")
                   .distinct().collect()]
        if not touched:
            return
        history = log.where(F.col("report_branch").isin(touched))
        newest = (history.where(F.col(MARKER)).groupBy("report_branch")
                  .agg(F.max("date_to").alias("date_to")))
        # the newest cut's marker stays, so a cut without passing lines still replaces its partition
        cut_rows = (history.join(newest, ["report_branch", "date_to"], "left_semi")
                    .groupBy("report_branch", "Sucursal", "Codigo_de_Articulo", MARKER)
                    .agg(F.sum("Bultos_Total").cast("decimal(28,4)").alias("Bultos_Total")))
        overwrite_partitions(cut_rows.select(*[f.name for f in CUTS_SCHEMA.fields]), self.cuts_path,
                             ["report_branch"], cluster=True)
        branches = (history.where(~F.col(MARKER)).select("Sucursal").distinct())
        cuts = self.spark.read.schema(CUTS_SCHEMA).parquet(self.cuts_path).where(~F.col(MARKER))
        rows = (cuts.join(branches, "Sucursal", "left_semi")
                .groupBy("Sucursal", "Codigo_de_Articulo")
                .agg(F.sum("Bultos_Total").cast("decimal(28,4)").alias("Bultos_Total"))
                .withColumn(MARKER, F.lit(False)))
        markers = branches.select(F.lit(None).cast("long").alias("Codigo_de_Articulo"),
                                  F.lit(None).cast("decimal(28,4)").alias("Bultos_Total"),
                                  F.lit(True).alias(MARKER), "Sucursal")
        summary = rows.unionByName(markers).select(*[f.name for f in SUMMARY_SCHEMA.fields])
        overwrite_partitions(summary, self.summary_path, ["Sucursal"], cluster=True)

    def run(self, source_dir: str, max_files: int | None = None) -> None:
        """Process every line file that has landed in ``source_dir`` since the last run."""
        stream = landed_stream(self.spark, SCHEMAS["sales_lines"], source_dir, max_files)
        run_available(stream, self.apply_batch, self.checkpoint)

    def read(self) -> DataFrame:
        """Cases per branch and article over the newest cut of every report and branch."""
        cols = ["Sucursal", "Codigo_de_Articulo", "Bultos_Total"]
        if not path_exists(self.spark, self.summary_path):
            return self.spark.createDataFrame([], SUMMARY_SCHEMA).select(*cols)
        summary = self.spark.read.schema(SUMMARY_SCHEMA).parquet(self.summary_path)
        return summary.where(~F.col(MARKER)).select(*cols)
