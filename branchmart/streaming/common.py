"""Shared pieces of the incremental jobs: idempotent writes and stream runs.

Every incremental job keeps two tables under its own root:

* a *log*, where each micro-batch writes its contribution into partitions
  that carry the batch id; a replayed batch (after a crash between the write
  and the checkpoint commit) overwrites exactly its own partitions, so the
  log never double counts;
* a *current* table, whose affected partitions are recomputed from the log
  after each batch and replaced with dynamic partition overwrite.  Because
  they are recomputed, not patched, replays and late arrivals converge.

Partitions that must become empty still receive one marker row, so that the
overwrite replaces them; readers drop marker rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "_marker"


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], cluster: bool = False) -> None:
    """Replace the partitions present in ``df``; all others stay as they are.

    ``cluster`` first gathers each partition's rows into one task, so a
    partition is one file; it is meant for compact, pre-aggregated tables.
    """
    if cluster:
        df = df.repartition(*partition_by)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def landed_stream(spark: SparkSession, schema, source_dir: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a landing folder, read by a declared schema.

    ``max_files`` bounds the files of one micro-batch, so a large backlog is
    worked off in batches of bounded size rather than in one.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source_dir)


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None) -> None:
    """Process everything that has arrived, then stop; progress is kept in ``checkpoint``.

    Restarting with the same checkpoint resumes after the last committed batch.
    """
    writer = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


class BatchLog:
    """What each micro-batch of a landing folder adds to a result, in a partition of its own.

    A batch costs as much as its own rows, however long the history is. One
    that is repeated after a crash replaces what it wrote before, so nothing is
    lost or counted twice. Results are made from the whole log when they are read.
    """

    def __init__(self, spark: SparkSession, root: str, source_schema: T.StructType, schema: str,
                 contribution: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.checkpoint = spark, f"{root}/log", f"{root}/checkpoint"
        self.source_schema, self.schema, self.contribution = source_schema, schema, contribution

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.contribution(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        overwrite_partitions(rows, self.path, ["batch_id"])

    def run(self, source_dir: str, max_files: int | None = None) -> None:
        """Process every file that has landed in ``source_dir`` since the last run."""
        run_available(landed_stream(self.spark, self.source_schema, source_dir, max_files), self.apply_batch, self.checkpoint)

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)
