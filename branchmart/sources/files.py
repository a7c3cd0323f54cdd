"""Readers of the raw files as they arrive on storage.

* Dimension files: UTF-8, comma-separated, with a header; one set per tenant.
  Keys are renamed to a common name (tenant S spells the article code
  ``Codigo``) and cast to integers by way of decimals, so ``10.0`` reads as 10.
* Stock answers: one JSON document per warehouse request, read by the
  declared nested schema; the file name becomes the request id.
* Export downloads: read as whole binary files and handed to the same
  tokenizer as the archived downloads, so headers bind by name per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.columns import MISSING_TOKENS
from branchmart.sources.export_files import tokenize_exports, type_records
from branchmart.sources.tables import STOCK_PAYLOAD

DIMENSION_OPTIONS = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": "true",
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# The columns that each dimension file must have beside its key.
DIMENSION_COLUMNS = {"warehouses": ["Sucursal", "Descripcion_Deposito", "Activo"], "excluded_articles": ["SIRVE"],
                     "article_categories": ["GENERICO", "MARCA"]}


def _text(column: str) -> Column:
    """A field as text, NULL for the tokens that mean a missing value."""
    return F.when(~F.col(f"`{column}`").isin(MISSING_TOKENS), F.col(f"`{column}`"))


def _key(path: str, column: str) -> Column:
    """A whole-number key; any other text fails the job, naming file and column."""
    text = _text(column)
    number = text.try_cast("decimal(38,4)")
    failure = F.raise_error(F.concat(F.lit(f"dimension file {path}: {column} is no whole number: "), text))
    return F.when(text.isNull() | (number == F.floor(number)), number.try_cast("bigint")).otherwise(failure.cast("bigint"))


def read_dimension_csv(spark: SparkSession, path: str, tenant: str, keys: dict[str, str],
                       required: list[str] | None = None) -> DataFrame:
    """One tenant's dimension file with its key columns renamed and typed.

    ``keys`` maps a column of the file to its common name (``{"Codigo":
    "CODIGO"}``); every column is read as text first, then keys are cast.
    A missing required or key column fails, naming it.
    """
    raw = spark.read.options(**DIMENSION_OPTIONS).csv(path)
    wanted = list(keys) + list(required or [])
    missing = [c for c in wanted if c not in raw.columns]
    if missing:
        raise ValueError(f"dimension file {path}: missing columns {missing}")
    # one select, not withColumn/drop: name resolution ignores case, so
    # renaming Codigo to CODIGO step by step would replace and then drop it
    columns = [_key(path, c).alias(keys[c]) if c in keys else _text(c).alias(c) for c in raw.columns]
    return raw.select(*columns, F.lit(tenant).alias("tenant"))


def load_dimension_file(spark: SparkSession, path: str, tenant: str, dimension: str, key: str) -> DataFrame:
    """A dimension file in the columns that all dimensions share; ``key`` is the heading of its key column.

    One row per row of the file. Columns of other dimensions are NULL.
    """
    own = DIMENSION_COLUMNS[dimension]
    rows = read_dimension_csv(spark, path, tenant, {key: "key_value"}, own)
    return rows.select("tenant", F.lit(dimension).alias("dimension"), "key_value",
                       *[(F.col(c) if c in own else F.lit(None).cast("string")).alias(c)
                         for columns in DIMENSION_COLUMNS.values() for c in columns])


def read_stock_json(spark: SparkSession, paths: list[str] | str, tenant: str, snapshot_date: str) -> DataFrame:
    """Stock answers stored as JSON documents, one per file, in the shape of ``stock_payloads``.

    The warehouse is the one its records name, else the number in the file
    name.  An answer without a stock list keeps a NULL payload, as a failed
    fetch.
    """
    docs = (spark.read.schema(STOCK_PAYLOAD).option("multiLine", "true").json(paths)
            .withColumn("file", F.input_file_name()))
    return docs.select(
        F.xxhash64("file").alias("fetch_id"), F.lit(tenant).alias("tenant"),
        F.coalesce(F.try_element_at(F.col("dsStockFisicoApi.dsStock.idDeposito"), F.lit(1)),
                   F.nullif(F.regexp_extract("file", r"(\d+)[^/]*$", 1), F.lit("")).try_cast("bigint"))
        .alias("idDeposito"),
        F.lit(snapshot_date).cast("date").alias("snapshot_date"),
        F.current_timestamp().alias("fetched_at"), F.lit(200).alias("http_status"),
        F.when(F.col("dsStockFisicoApi.dsStock").isNotNull(), F.struct("dsStockFisicoApi")).alias("payload"),
        F.lit(None).cast("string").alias("error"))


def read_export_files(spark: SparkSession, paths: list[str] | str, profile: str = "58") -> DataFrame:
    """Typed invoice lines of export files on storage, each bound to columns by its own header."""
    files = (spark.read.format("binaryFile").load(paths)
             .select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), "content"))
    return type_records(tokenize_exports(files, profile), profile)
