"""Articles bought together: pair support over sales documents.

The support of a pair can never exceed the support of either article, so
articles below the threshold are dropped before any pairing (the a-priori
rule).  Documents are reduced to their distinct articles first, so a
document's pairs are bounded by its distinct articles, not its lines; that
reduced table is checkpointed once and every later step reads it.  The
self-join on the document feeds the partial aggregate of the pair count in
the same stage, so only partial counts per (pair, task) are shuffled; AQE's
skew-join splitting spreads a very large document over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchmart.session import checkpoint_root


def pair_support(items: DataFrame, basket: list[str], item: str, min_support: int) -> DataFrame:
    """Unordered item pairs (a < b) with the number of baskets holding both, at least ``min_support``."""
    present = items
    for k in basket + [item]:
        present = present.where(F.col(k).isNotNull())
    # written once to the shared checkpoint folder: the support count and both
    # sides of the self-join read this copy instead of recomputing the lines
    checkpoint_root(items.sparkSession)
    distinct = present.select(*basket, item).distinct().checkpoint(eager=True)
    frequent = (distinct.groupBy(item).agg(F.count(F.lit(1)).alias("support"))
                .where(F.col("support") >= min_support).select(item))
    kept = distinct.join(frequent, item, "left_semi")
    left = kept.select(*basket, F.col(item).alias("article_a"))
    right = kept.select(*basket, F.col(item).alias("article_b"))
    return (left.join(right, basket).where(F.col("article_a") < F.col("article_b"))
            .groupBy("article_a", "article_b").agg(F.count(F.lit(1)).alias("documents"))
            .where(F.col("documents") >= min_support))
