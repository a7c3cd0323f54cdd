"""One comparable key for "latest by (time, id)", so the pick runs as a hash aggregate.

``max(struct(t, id))`` and ``max_by(v, struct(t, id))`` are correct but make
Spark fall back to sort-based aggregation, which sorts every input row.  A
single ``decimal(38,0)`` that orders exactly like (t, id) lets the same pick
run as a hash aggregate that combines map-side.

Layout: ``(t + OFFSET) * 10**20 + (id + 2**63)``.  The id part lies in
[0, 2**64) < 10**20, so the time part decides first and the id breaks ties.
Times are days (dates) or microseconds (timestamps), shifted by OFFSET to be
non-negative; a NULL time maps to the lowest time part, below every date.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_OFFSET = 10**17          # microseconds up to the year 5000, either side of 1970
_ID_SPAN = 10**20         # above 2**64, so ids never reach the time part
_ID_SHIFT = 2**63


def _dec(value: int) -> Column:
    return F.lit(Decimal(value)).cast("decimal(38,0)")


def latest_key(time: Column, ident: Column, time_kind: str = "timestamp") -> Column:
    """Key ordering rows by ``time`` (NULL lowest), then by ``ident`` (a non-NULL long)."""
    if time_kind == "timestamp":
        units = F.unix_micros(time)
    elif time_kind == "date":
        units = F.unix_date(time).cast("long")
    else:
        raise ValueError(f"unknown time kind {time_kind!r}")
    major = F.coalesce(units.cast("decimal(38,0)") + _dec(_OFFSET), _dec(0))
    minor = ident.cast("decimal(38,0)") + _dec(_ID_SHIFT)
    return major * _dec(_ID_SPAN) + minor


def ident_of(key: Column) -> Column:
    """The id packed into a key made by ``latest_key``."""
    return (F.pmod(key, _dec(_ID_SPAN)) - _dec(_ID_SHIFT)).cast("long")
