"""Landed sales detail holding, per report and branch, only its newest cumulative export.

Exports arrive in any order, whole or in several files, by batch or a file stream.  The
table is partitioned by ``report_branch``; applying a set of exports replaces
the partition of every report and branch for which the set holds an export at
least as new as the stored one, with the lines of that export.  An older
export arriving later is ignored, and applying the same export again writes
the same partition again.

The stored cut per report and branch is kept in a side table of one row per
report and branch (bounded by reports times branches), read into a literal
table, so neither write reads the partitions it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchmart.functions.exports import report_branch
from branchmart.session import checkpoint_root
from branchmart.sources.tables import SCHEMAS
from branchmart.streaming.common import landed_stream, overwrite_partitions, path_exists, run_available

TABLE_SCHEMA = T.StructType([f for f in SCHEMAS["sales_lines"].fields]
                            + [T.StructField("report_branch", T.StringType())])
CUTS_SCHEMA = T.StructType([T.StructField("date_to", T.DateType()), T.StructField("report_branch", T.StringType())])


class SalesDetailTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/detail"
        self.cuts_path = f"{root}/cuts"
        self.checkpoint = f"{root}/checkpoint"

    def stored_cuts(self) -> DataFrame:
        """The stored cut of every report and branch: one row each, from the small side table."""
        schema = "report_branch string, stored_to date"
        if not path_exists(self.spark, self.cuts_path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(CUTS_SCHEMA).parquet(self.cuts_path).collect()
        return self.spark.createDataFrame([(r["report_branch"], r["date_to"]) for r in rows], schema)

    def apply(self, lines: DataFrame) -> None:
        """Apply exports: each report and branch keeps only its newest export's lines, in whatever parts they come.

        The side table of cuts is written before the lines, so a run that
        stops between the two writes is repaired when it is applied again.
        """
        tagged = lines.withColumn("report_branch", report_branch(F.col("export_file")))
        newest = tagged.groupBy("report_branch").agg(F.max("date_to").alias("date_to"))
        accepted = (newest.join(self.stored_cuts(), "report_branch", "left")
                    .where(F.col("stored_to").isNull() | (F.col("date_to") >= F.col("stored_to")))
                    .select("report_branch", "date_to", "stored_to")).persist()
        try:
            overwrite_partitions(accepted.select("date_to", "report_branch"), self.cuts_path, ["report_branch"],
                                 cluster=True)
            columns = [f.name for f in TABLE_SCHEMA.fields]
            replacement = tagged.join(accepted, ["report_branch", "date_to"], "left_semi").select(*columns)
            same = accepted.where("stored_to = date_to").select("report_branch", "date_to")
            if path_exists(self.spark, self.path) and not same.isEmpty():
                # more of an export that is stored in part: its other lines stay
                stored = (self.spark.read.schema(TABLE_SCHEMA).parquet(self.path)
                          .join(same, ["report_branch", "date_to"], "left_semi")
                          .join(replacement.select("report_branch", "line_id"), ["report_branch", "line_id"], "left_anti"))
                checkpoint_root(self.spark)
                replacement = replacement.unionByName(stored.select(*columns)).checkpoint()
            overwrite_partitions(replacement, self.path, ["report_branch"])
        finally:
            accepted.unpersist()

    def run(self, source_dir: str, max_files: int | None = None) -> None:
        """Apply every export file that has landed in ``source_dir`` since the last run."""
        stream = landed_stream(self.spark, SCHEMAS["sales_lines"], source_dir, max_files)
        run_available(stream, lambda batch, _: self.apply(batch), self.checkpoint)

    def read(self) -> DataFrame:
        cols = ["line_id", "export_file", "report_branch", "date_to"]
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], TABLE_SCHEMA).select(*cols)
        return self.spark.read.schema(TABLE_SCHEMA).parquet(self.path).select(*cols)
