"""Exact deduplication: one row stays of every group of texts that are equal but for white space.

Rows are grouped by a 128-bit hash of the normalised text and the smallest id
stays. The texts of every group of more than one row are then compared byte
by byte; a group that turns out to hold different texts is regrouped by the
texts themselves, so a hash collision never drops a document.

Only DataFrame functions are used. Hashes and counts combine before they are
shuffled, so a text that fills a third of the table is no hot group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.session import checkpoint_root


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; NULL is the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def hash128(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_groups(docs: DataFrame, digest: Callable[[Column], Column] = hash128) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs`` (doc_id, text, ...).

    NULL texts count as empty. Rows that repeat both id and text are counted
    each, and exactly one row of a group has ``kept``. A NULL id sorts after
    all others. An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("body"))
    rows = (texts.select("doc_id", digest(F.col("body")).alias("hash"), F.unhex(F.sha2("body", 256)).alias("sha"))
            .groupBy("doc_id", "hash", "sha").agg(F.count(F.lit(1)).alias("copies")))
    groups = rows.groupBy("hash").agg(F.min("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))

    checkpoint_root(docs.sparkSession)
    hashed = texts.select(digest(F.col("body")).alias("hash"), "body")
    shared = groups.where("group_size > 1").select("hash")
    # The second grouping key differs from the join key, so equal texts combine before they are shuffled again
    # and a hot hash can be split in the join.
    clashing = (hashed.join(shared, "hash", "left_semi")
                .groupBy(F.hex("hash").alias("clash")).agg(F.min("body").alias("low"), F.max("body").alias("high"))
                .where("low <> high").select(F.unhex("clash").alias("hash")).checkpoint())
    if clashing.isEmpty():
        return _members(rows, groups, ["hash"])

    apart = (texts.withColumn("hash", digest(F.col("body"))).join(clashing, "hash", "left_semi")
             .groupBy("doc_id", "body", F.unhex(F.sha2("body", 256)).alias("sha"))
             .agg(F.count(F.lit(1)).alias("copies")))
    by_text = apart.groupBy("body").agg(F.min("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    return (_members(rows.join(clashing, "hash", "left_anti"), groups, ["hash"])
            .unionByName(_members(apart, by_text, ["body"])))


def _members(rows: DataFrame, groups: DataFrame, key: list[str]) -> DataFrame:
    return (rows.join(groups, key)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    F.lower(F.hex("sha")).alias("text_sha256")))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    stays = exact_groups(docs).where("kept").select(F.col("doc_id").alias("stay_id"),
                                                    F.col("text_sha256").alias("stay_sha"))
    sha = F.sha2(normalised(docs["text"]), 256)
    names = docs.columns
    row = docs.select(F.struct(*[docs[c] for c in names]).alias("row"), docs["doc_id"].alias("id"), sha.alias("sha"))
    return (row.join(stays, F.col("id").eqNullSafe(F.col("stay_id")) & (F.col("sha") == F.col("stay_sha")), "left_semi")
            .dropDuplicates(["id", "sha"]).select("row.*"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id that stays in its place."""
    return exact_groups(spark.read.parquet(f"{folder}/documents.parquet"))
