"""Client segments: k-means over purchase frequency, amount and category mix.

Features are built with one grouped aggregate per client and a pivot of the
client's amount share per category; the categories are the distinct category
descriptions (a small dimension).  Spark ML's ``KMeans`` refines the centres
until they move less than ``tol``, each pass being a
distributed assignment and a map-side-combined mean per centre.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchmart.operators.sales import DOCUMENT_KEY, total


def client_features(detail: DataFrame, category: str = "Descripcion_GENERICO") -> DataFrame:
    """Per client: documents, lines, amount, and the share of amount per category."""
    lines = detail.where(F.col("Cliente").isNotNull())
    base = (lines.groupBy("Cliente")
            .agg(F.countDistinct(*DOCUMENT_KEY).alias("documents"), F.count(F.lit(1)).alias("lines"),
                 total("Subtotal_Final", "amount")))
    labels = sorted(r[0] for r in lines.select(category).where(F.col(category).isNotNull()).distinct().collect())
    positive = F.greatest(F.coalesce(F.col("Subtotal_Final"), F.lit(0)).cast("double"), F.lit(0.0))
    mix = (lines.where(F.col(category).isNotNull())
           .groupBy("Cliente").pivot(category, labels).agg(F.sum(positive)))
    share_cols = [f"share_{i}" for i in range(len(labels))]
    spent = sum((F.coalesce(F.col(f"`{label}`"), F.lit(0.0)) for label in labels), F.lit(0.0))
    shares = mix.select("Cliente", *[
        F.when(spent > 0, F.coalesce(F.col(f"`{label}`"), F.lit(0.0)) / spent).otherwise(0.0).alias(name)
        for label, name in zip(labels, share_cols)])
    out = base.join(shares, "Cliente", "left").fillna(0.0, subset=share_cols)
    return out.withColumn("log_documents", F.log1p(F.col("documents").cast("double"))) \
              .withColumn("log_amount", F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0))))


def segment_clients(features: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 500,
                    tol: float = 1e-6) -> DataFrame:
    """Assign every client to one of ``k`` segments; adds ``segment`` and the scaled ``features``.

    Fails if the centres still move after ``max_iter`` passes.
    """
    share_cols = [c for c in features.columns if c.startswith("share_")]
    assembler = VectorAssembler(inputCols=["log_documents", "log_amount"] + share_cols, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features",
                    predictionCol="segment", initMode="k-means||")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(features)
    if model.stages[-1].summary.numIter >= max_iter:
        raise RuntimeError(f"the segments are not stable after {max_iter} passes")
    return model.transform(features).withColumn("segment", F.col("segment").cast("int"))
