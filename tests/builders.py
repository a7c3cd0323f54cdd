"""Build small landed tables in a scratch folder, with the declared schemas."""

import datetime
from decimal import Decimal

from branchmart.columns import EXPORT_TYPED
from branchmart.sources.tables import SCHEMAS, table_path

UTC = datetime.timezone.utc


def write_tables(spark, base, tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(table_path(base, name))
    return base


def d(text):
    return datetime.date.fromisoformat(text)


def ts(text):
    return datetime.datetime.fromisoformat(text).replace(tzinfo=UTC)


def q(value):
    return None if value is None else Decimal(str(value))


def record(dep, art, desc, cases, units=0):
    return (dep, art, desc, q(cases), q(units))


def fetch(fetch_id, tenant, dep, day, at, records, status=200, error=None):
    payload = None if records is None else ({"dsStock": records},)
    return (fetch_id, tenant, dep, d(day), ts(at), status, payload, error)


def sales_line(line_id, export_file, date_from, date_to, **fields):
    """A sales line with every export column NULL unless given."""
    values = {name: None for name in EXPORT_TYPED}
    values.update(fields)
    empresa = values.pop("Empresa", 1)
    comprobante = values.pop("Comprobante", "FCVTA")
    return (line_id, export_file, d(date_from), d(date_to), empresa, comprobante,
            *[values[name] for name in EXPORT_TYPED])
