"""Order-insensitive comparison of Spark rows with rows from DuckDB or plain Python."""

import datetime
import decimal
from collections import Counter


def norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def bag(rows):
    return Counter(tuple(norm(v) for v in row) for row in rows)


def assert_same_rows(got, expected):
    g, e = bag(got), bag(expected)
    assert g == e, f"only in result: {list((g - e).items())[:5]}; only expected: {list((e - g).items())[:5]}"
