"""Order-dependent operators that stay distributed: row numbers and running sums.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  These helpers instead range-partition the rows (once, checkpointed),
compute one total per partition (a table of at most
``spark.sql.shuffle.partitions`` rows, fewer once AQE coalesces, so its
broadcast is bounded), turn
the totals into offsets, and finish each partition locally.  The order must
be total (add a unique tie-breaker).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from branchmart.session import checkpoint_root

_PID = "__part"


def _range_partitioned(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rows range-partitioned in the order, tagged with their partition, computed once.

    The totals and the final pass must see the same partition of every row,
    and range bounds come from sampling; so the tagged rows are written once
    with a reliable checkpoint (in ``spark.checkpoint.dir``) and both passes
    read that copy.  It also cuts the lineage, so a lost executor recomputes
    nothing upstream.
    """
    checkpoint_root(df.sparkSession)
    # no explicit count: AQE coalesces neighbouring range partitions to the
    # advisory size, which keeps them in order and sized to the data
    return df.repartitionByRange(*order).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)


def number_rows(df: DataFrame, order: list[Column], name: str = "row", start: int = 0) -> DataFrame:
    """Add consecutive row numbers (from ``start``) in a total order, without a one-task window."""
    ranged = _range_partitioned(df, order)
    totals = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = totals.select(
        _PID,
        F.coalesce(F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__offset"))
    local = F.row_number().over(Window.partitionBy(_PID).orderBy(*order))
    return (ranged.join(F.broadcast(offsets), _PID)
            .withColumn(name, (F.col("__offset") + local - 1 + start).cast("long"))
            .drop(_PID, "__offset"))


def running_sum(df: DataFrame, order: list[Column], value: Column, name: str,
                total_name: str | None = None) -> DataFrame:
    """Add the sum of ``value`` over all rows up to and including each row, in a total order.

    With ``total_name`` the grand total of ``value`` is added as well; it is
    summed from the per-partition totals, so it costs no extra pass.
    """
    ranged = _range_partitioned(df.withColumn("__v", value), order)
    totals = ranged.groupBy(_PID).agg(F.sum("__v").alias("__t"))
    columns = [_PID, F.sum("__t").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))
               .alias("__offset")]
    if total_name:
        columns.append(F.sum("__t").over(Window.partitionBy()).alias(total_name))
    offsets = totals.select(*columns)
    local = F.sum("__v").over(Window.partitionBy(_PID).orderBy(*order)
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    zero = F.lit(0).cast(df.select(value.alias("v")).schema["v"].dataType)
    return (ranged.join(F.broadcast(offsets), _PID)
            .withColumn(name, F.coalesce(F.col("__offset"), zero) + local)
            .drop(_PID, "__offset", "__v"))
