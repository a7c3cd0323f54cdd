"""Stock answers of the ERP: good and failed fetches, flattening, current snapshot.

Each row of ``stock_payloads`` is one request for one warehouse and day; the
answer holds the whole stock list of that warehouse under
``payload.dsStockFisicoApi.dsStock``.  A fetch is *good* when that array is
not null (an empty array is a real, empty warehouse).  The *current* snapshot
of a (tenant, warehouse, day) is the good fetch with the latest ``fetched_at``,
ties going to the larger ``fetch_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchmart.functions.ordering import ident_of, latest_key

STOCK_ARRAY = "payload.dsStockFisicoApi.dsStock"
SNAPSHOT_KEY = ["tenant", "idDeposito", "snapshot_date"]


def is_good_fetch() -> Column:
    """True when the answer carries a stock list (possibly empty).

    It tests one field of the records (NULL exactly when the list is NULL),
    so nested-column pruning reads a single leaf column instead of the
    whole answer.
    """
    return F.col(f"{STOCK_ARRAY}.idDeposito").isNotNull()


def quarantined_fetches(payloads: DataFrame) -> DataFrame:
    """Fetches that gave no stock list: failed calls and error envelopes."""
    return (payloads.where(~is_good_fetch())
            .select("fetch_id", "tenant", "idDeposito", "snapshot_date", "fetched_at",
                    "http_status", "error"))


def flatten_records(payloads: DataFrame) -> DataFrame:
    """One row per stock record of every good fetch, repeats and nulls kept.

    The fetch's warehouse is kept as ``fetch_deposito`` next to the record's
    own ``idDeposito``; ``inline`` drops empty arrays, so an empty warehouse
    yields no rows.
    """
    return (payloads.where(is_good_fetch())
            .select("fetch_id", "tenant", "snapshot_date", "fetched_at",
                    F.col("idDeposito").alias("fetch_deposito"),
                    F.inline(F.col(STOCK_ARRAY))))


def current_fetches(payloads: DataFrame) -> DataFrame:
    """The winning good fetch per (tenant, warehouse, day): one small row each.

    Only key columns and the ordering pair are aggregated, so the payload
    arrays never travel through this shuffle; the pair is packed into one
    comparable key, so the aggregate is a hash aggregate combining map-side.
    """
    return (payloads.where(is_good_fetch())
            .groupBy(*SNAPSHOT_KEY)
            .agg(F.max(latest_key(F.col("fetched_at"), F.col("fetch_id"))).alias("winner"))
            .select(*SNAPSHOT_KEY, ident_of(F.col("winner")).alias("fetch_id")))


def current_stock(payloads: DataFrame) -> DataFrame:
    """Records of the current snapshot of every (tenant, warehouse, day).

    The winners are found first (a tiny aggregate), then the payload rows
    are semi-joined on ``fetch_id``; AQE broadcasts the winner list once its
    real size is known, so the payloads are not shuffled.
    """
    winners = current_fetches(payloads).select("fetch_id")
    return flatten_records(payloads.join(winners, "fetch_id", "left_semi"))


def current_stock_of(payloads: DataFrame, tenant: str | None = None,
                     snapshot_date: str | None = None) -> DataFrame:
    """Current records restricted to one tenant and/or day.

    The filters sit on the fetch columns, so they reach the Parquet scan
    before the arrays are read.
    """
    if tenant is not None:
        payloads = payloads.where(F.col("tenant") == tenant)
    if snapshot_date is not None:
        payloads = payloads.where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
    return current_stock(payloads)
