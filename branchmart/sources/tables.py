"""Readers of the landed Parquet tables, each by a declared schema.

Reading by a declared schema avoids an inference pass over the data and makes
a drifted file fail instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from branchmart.columns import EXPORT_TYPED, EXPORT_COLUMNS, export_type

STOCK_RECORD = T.StructType([
    T.StructField("idDeposito", T.LongType()),
    T.StructField("idArticulo", T.LongType()),
    T.StructField("dsArticulo", T.StringType()),
    T.StructField("cantBultos", T.DecimalType(18, 4)),
    T.StructField("cantUnidades", T.DecimalType(18, 4)),
])

STOCK_PAYLOAD = T.StructType([
    T.StructField("dsStockFisicoApi", T.StructType([
        T.StructField("dsStock", T.ArrayType(STOCK_RECORD)),
    ])),
])

SCHEMAS: dict[str, T.StructType] = {
    "stock_payloads": T.StructType([
        T.StructField("fetch_id", T.LongType()),
        T.StructField("tenant", T.StringType()),
        T.StructField("idDeposito", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("payload", STOCK_PAYLOAD),
        T.StructField("error", T.StringType()),
    ]),
    "warehouses": T.StructType([
        T.StructField("tenant", T.StringType()),
        T.StructField("Deposito", T.LongType()),
        T.StructField("Sucursal", T.StringType()),
        T.StructField("Descripcion_Deposito", T.StringType()),
        T.StructField("Activo", T.StringType()),
    ]),
    "article_categories": T.StructType([
        T.StructField("tenant", T.StringType()),
        T.StructField("CODIGO", T.LongType()),
        T.StructField("GENERICO", T.StringType()),
        T.StructField("MARCA", T.StringType()),
        T.StructField("Descripcion", T.StringType()),
        T.StructField("Proveedor", T.StringType()),
    ]),
    "excluded_articles": T.StructType([
        T.StructField("tenant", T.StringType()),
        T.StructField("CODIGO", T.LongType()),
        T.StructField("SIRVE", T.StringType()),
        T.StructField("Motivo", T.StringType()),
    ]),
    "sales_lines": T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("export_file", T.StringType()),
            T.StructField("date_from", T.DateType()),
            T.StructField("date_to", T.DateType()),
            T.StructField("Empresa", T.LongType()),
            T.StructField("Comprobante", T.StringType()),
        ]
        + [T.StructField(name, export_type(header)) for name, header in zip(EXPORT_TYPED, EXPORT_COLUMNS)]
    ),
    "export_files": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("report", T.StringType()),
        T.StructField("branch", T.LongType()),
        T.StructField("date_from", T.DateType()),
        T.StructField("date_to", T.DateType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "report_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("tenant", T.StringType()),
        T.StructField("report", T.StringType()),
        T.StructField("date_from", T.DateType()),
        T.StructField("date_to", T.DateType()),
        T.StructField("branches", T.ArrayType(T.LongType())),
        T.StructField("companies", T.ArrayType(T.LongType())),
        T.StructField("doc_types", T.ArrayType(T.StringType())),
        T.StructField("requested_at", T.TimestampType()),
    ]),
    "sales_branches": T.StructType([
        T.StructField("tenant", T.StringType()),
        T.StructField("Sucursal", T.LongType()),
        T.StructField("Descripcion_Sucursal", T.StringType()),
    ]),
    "export_calls": T.StructType([
        T.StructField("call_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("branch", T.LongType()),
        T.StructField("called_at", T.TimestampType()),
        T.StructField("export_status", T.IntegerType()),
        T.StructField("pcArchivo", T.StringType()),
        T.StructField("download_status", T.IntegerType()),
        T.StructField("content", T.BinaryType()),
    ]),
}


def table_path(base: str, name: str) -> str:
    """Location of a landed table under a base folder."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table by its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def stock_payloads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stock_payloads")


def warehouses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "warehouses")


def article_categories(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "article_categories")


def excluded_articles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "excluded_articles")


def sales_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sales_lines")


def export_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "export_files")


def report_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "report_requests")


def sales_branches(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sales_branches")


def export_calls(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "export_calls")
