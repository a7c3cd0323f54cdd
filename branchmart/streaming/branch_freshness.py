"""Latest document date and line count per branch, maintained as export lines stream in.

A streaming aggregate keeps one state row per branch in the checkpointed
state store; each micro-batch emits only the branches it changed (update
mode), and those rows replace their branch partition of the table, so a
replayed batch writes the same values again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchmart.sources.tables import SCHEMAS
from branchmart.streaming.common import landed_stream, overwrite_partitions, path_exists

TABLE_SCHEMA = T.StructType([
    T.StructField("latest_date", T.DateType()),
    T.StructField("rows", T.LongType()),
    T.StructField("Sucursal", T.LongType()),
])


class BranchFreshnessTable:
    def __init__(self, spark: SparkSession, root: str, state_partitions: int = 8):
        self.spark = spark
        self.table_path = f"{root}/freshness"
        self.checkpoint = f"{root}/checkpoint"
        self.state_partitions = state_partitions

    def _write(self, updated: DataFrame, batch_id: int) -> None:
        overwrite_partitions(updated.select("latest_date", "rows", "Sucursal"), self.table_path, ["Sucursal"])

    def run(self, source_dir: str, max_files: int | None = None) -> None:
        lines = landed_stream(self.spark, SCHEMAS["sales_lines"], source_dir, max_files)
        per_branch = (lines.where(F.col("Sucursal").isNotNull()).groupBy("Sucursal")
                      .agg(F.max("Fecha_Comprobante").alias("latest_date"), F.count(F.lit(1)).alias("rows")))
        # the state holds one row per branch: its partition count is fixed at
        # the first run from the shuffle setting, so size it to that, not to the input
        previous = self.spark.conf.get("spark.sql.shuffle.partitions")
        self.spark.conf.set("spark.sql.shuffle.partitions", str(self.state_partitions))
        try:
            query = (per_branch.writeStream.outputMode("update").foreachBatch(self._write)
                     .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())
        finally:
            self.spark.conf.set("spark.sql.shuffle.partitions", previous)
        query.awaitTermination()

    def read(self) -> DataFrame:
        cols = ["Sucursal", "latest_date", "rows"]
        if not path_exists(self.spark, self.table_path):
            return self.spark.createDataFrame([], TABLE_SCHEMA).select(*cols)
        return self.spark.read.schema(TABLE_SCHEMA).parquet(self.table_path).select(*cols)
