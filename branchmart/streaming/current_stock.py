"""Current stock kept up to date as stock answers arrive, surviving restarts.

Answers are read as a file stream.  Each micro-batch logs the records of its
good fetches plus one marker row per fetch (so empty warehouses count), into
log partitions ``(tenant, snapshot_date, bucket, batch_id)``, where the
bucket is a hash of the warehouse into a fixed number of buckets.  The
(tenant, day, bucket) partitions touched by the batch are then rebuilt from
their log partitions alone with the batch operator ``current_stock``
(latest ``fetched_at``, ties to the larger ``fetch_id``) and replace their
partitions of the current table, so a batch costs what it touched, not a
whole day of every warehouse.  A later good fetch of a
warehouse and day therefore replaces all its earlier records, however late it
arrives; a failed fetch is never logged and so never removes stock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchmart.functions.ordering import ident_of, latest_key
from branchmart.sources.stock_payloads import is_good_fetch
from branchmart.sources.tables import SCHEMAS
from branchmart.streaming.common import MARKER, landed_stream, overwrite_partitions, path_exists, run_available

LOG_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("fetch_deposito", T.LongType()),
    T.StructField("idDeposito", T.LongType()),
    T.StructField("idArticulo", T.LongType()),
    T.StructField("dsArticulo", T.StringType()),
    T.StructField("cantBultos", T.DecimalType(18, 4)),
    T.StructField("cantUnidades", T.DecimalType(18, 4)),
    T.StructField(MARKER, T.BooleanType()),
    T.StructField("tenant", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("bucket", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
])
CURRENT_SCHEMA = T.StructType([f for f in LOG_SCHEMA.fields if f.name != "batch_id"])
KEY = ["tenant", "fetch_deposito", "snapshot_date"]
PARTITION = ["tenant", "snapshot_date", "bucket"]
BUCKETS = 64
RECORD = ["idDeposito", "idArticulo", "dsArticulo", "cantBultos", "cantUnidades"]


def warehouse_bucket(column: str = "idDeposito", buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


def log_entries(batch: DataFrame, batch_id: int, buckets: int = BUCKETS) -> DataFrame:
    """Records of the batch's good fetches plus one marker row per good fetch."""
    good = batch.where(is_good_fetch()).withColumn("bucket", warehouse_bucket(buckets=buckets))
    fetch = ["fetch_id", "fetched_at", F.col("idDeposito").alias("fetch_deposito"), "tenant", "snapshot_date",
             "bucket"]
    records = (good.select(*fetch, F.inline(F.col("payload.dsStockFisicoApi.dsStock")))
               .withColumn(MARKER, F.lit(False)))
    markers = good.select(*fetch, *[F.lit(None).cast(LOG_SCHEMA[c].dataType).alias(c) for c in RECORD],
                          F.lit(True).alias(MARKER))
    return (records.unionByName(markers).withColumn("batch_id", F.lit(batch_id).cast("long"))
            .select(*[f.name for f in LOG_SCHEMA.fields]))


def resolve_current(log: DataFrame) -> DataFrame:
    """Rows of the winning fetch of each key, one logged copy only (markers kept)."""
    markers = log.where(F.col(MARKER))
    winners = (markers.groupBy(*KEY)
               .agg(F.max(latest_key(F.col("fetched_at"), F.col("fetch_id"))).alias("w"))
               .select(ident_of(F.col("w")).alias("fetch_id")))
    first_copy = (markers.join(winners, "fetch_id", "left_semi")
                  .groupBy("fetch_id").agg(F.min("batch_id").alias("batch_id")))
    return log.join(first_copy, ["fetch_id", "batch_id"], "left_semi").drop("batch_id")


class CurrentStockTable:
    """The log and the current table of one incremental stock job, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log_path = f"{root}/log"
        self.current_path = f"{root}/current"
        self.checkpoint = f"{root}/checkpoint"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        # raw records: written by every task in parallel, not gathered per partition,
        # so a warehouse holding a large share of the stock never lands on one task
        overwrite_partitions(log_entries(batch, batch_id), self.log_path, PARTITION + ["batch_id"])
        log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        # the touched (tenant, day, bucket) triples: at most one per fetch of the batch
        touched = [tuple(r) for r in log.where(F.col("batch_id") == batch_id).select(*PARTITION)
                   .distinct().collect()]
        if not touched:
            return
        by_day: dict[tuple, list[int]] = {}
        for tenant, day, bucket in touched:
            by_day.setdefault((tenant, day), []).append(bucket)
        wanted = F.lit(False)
        for (tenant, day), buckets in by_day.items():
            wanted = wanted | ((F.col("tenant") == tenant) & (F.col("snapshot_date") == F.lit(day))
                               & F.col("bucket").isin(buckets))
        overwrite_partitions(resolve_current(log.where(wanted)), self.current_path, PARTITION)

    def run(self, source_dir: str, max_files: int | None = None) -> None:
        """Process every answer file that has landed in ``source_dir`` since the last run."""
        stream = landed_stream(self.spark, SCHEMAS["stock_payloads"], source_dir, max_files)
        run_available(stream, self.apply_batch, self.checkpoint)

    def read(self) -> DataFrame:
        """The current stock: one row per record of the winning fetch of every warehouse and day."""
        if not path_exists(self.spark, self.current_path):
            return self.spark.createDataFrame([], CURRENT_SCHEMA).select(*self.columns())
        current = self.spark.read.schema(CURRENT_SCHEMA).parquet(self.current_path)
        return current.where(~F.col(MARKER)).select(*self.columns())

    @staticmethod
    def columns() -> list[str]:
        return ["tenant", "fetch_deposito", "snapshot_date", "fetch_id", "idArticulo", "dsArticulo",
                "cantBultos", "cantUnidades"]
