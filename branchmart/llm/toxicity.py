"""Toxicity severity by cumulative-link ordinal regression on the words of a text.

Grades are ordered. Where labels only say whether a text is toxic, toxic texts
get grade 1 or 2 by how many of the features that tell them apart they hold. One
weight per feature serves all thresholds between grades:
P(grade > k) = logistic(features . weights - threshold_k), and the expected
severity is the sum of these probabilities.

The model is fitted on a bounded sample of labelled documents and then scores
every document where it lies.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.llm.decontamination import words_of
from branchmart.session import checkpoint_root

SAMPLE_ROWS = 20_000
# The first bytes of a word stand for all its forms.
STEM_BYTES = 6
GRAM_LETTERS = 3
# The highest byte that begins an accented Latin letter in UTF-8.
LAST_LATIN_BYTE = 0xC9
MOST_COUNTED = 3
LEAST_DOCUMENTS = 5
LEAST_Z = 4.5
REJECTED_FROM = 0.5


def word_terms(word: bytes) -> Iterator[bytes]:
    """The stem of a word and, if it goes on, the whole word; beyond Latin letters also every few characters of it.

    A script without spaces gives long runs of text as one word, which only the latter tell apart.
    """
    yield word[:STEM_BYTES]
    if len(word) > STEM_BYTES:
        yield word
        if not word.isascii() and max(word) > LAST_LATIN_BYTE:
            letters = word.decode()
            for start in range(len(letters) - GRAM_LETTERS + 1):
                yield b"~" + letters[start:start + GRAM_LETTERS].encode()


def word_features(text: str | None) -> set[int]:
    """One number for each term of a text and each of the counts 1 to ``MOST_COUNTED`` that it reaches."""
    terms: dict[bytes, int] = {}
    for word, count in Counter(words_of(text)).items():
        for term in word_terms(word):
            terms[term] = terms.get(term, 0) + count
    found = set()
    for term, count in terms.items():
        feature = zlib.crc32(term) * MOST_COUNTED
        found.update(range(feature, feature + min(count, MOST_COUNTED)))
    return found


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    weights: dict[int, float]
    thresholds: np.ndarray

    def severity(self, text: str | None) -> float:
        known = self.weights
        score = sum(known[f] for f in word_features(text) if f in known)
        return float(logistic(score - self.thresholds).sum())


def telling_features(features: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features whose documents are toxic clearly more often than all are, and where they occur.

    Returns the features' names and, for every occurrence, its document and
    its place in the names.
    """
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    names, cols = np.unique(np.concatenate(features), return_inverse=True)
    held = np.bincount(cols, minlength=len(names))
    hits = np.bincount(cols, toxic[rows], len(names))
    share = toxic.mean()
    z = (hits - held * share) / np.sqrt(held * share * (1 - share))
    chosen = (held >= LEAST_DOCUMENTS) & (z >= LEAST_Z)
    inside = chosen[cols]
    return names[chosen], rows[inside], (np.cumsum(chosen) - 1)[cols[inside]]


def fit_severity(features: list[np.ndarray], toxic: np.ndarray, ridge: float = 1e-5, steps: int = 1500,
                 rate: float = 0.1) -> SeverityModel:
    """Fits weights and thresholds to documents given as arrays of different features, and their grades or 0/1 labels.

    Without a toxic document every severity is 0, without a harmless one it
    is the highest.
    """
    if not len(toxic) or toxic.max() < 1:
        return SeverityModel({}, np.full(1, 40.0))
    if toxic.min() > 0:
        return SeverityModel({}, np.full(int(toxic.max()), -40.0))
    names, rows, cols = telling_features(features, toxic > 0)
    grades = toxic
    if toxic.max() == 1:
        held = np.bincount(rows, minlength=len(toxic))
        grades = toxic + (toxic > 0) * (held > np.median(held[toxic > 0]))
    levels = int(grades.max())

    # thresholds are the first plus positive gaps, so they stay in order
    above = (grades[:, None] > np.arange(levels)).astype(float)
    weights, first, gaps = np.zeros(len(names)), 2.0, np.zeros(levels - 1)
    moment, spread = np.zeros(len(names) + levels), np.zeros(len(names) + levels)
    for step in range(1, steps + 1):
        thresholds = first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        scores = np.bincount(rows, weights[cols], len(toxic))
        error = (logistic(scores[:, None] - thresholds) - above) / len(toxic)
        by_threshold = -error.sum(0)
        tails = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(cols, error.sum(1)[rows], len(names)) + ridge * weights, tails[:1], tails[1:] * np.exp(gaps)])
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient**2
        move = rate * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-9)
        weights, first, gaps = weights - move[:-levels], first - move[-levels], gaps - move[len(move) - levels + 1:]
    thresholds = first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
    return SeverityModel(dict(zip(names.tolist(), weights.tolist())), thresholds)


def learn_severity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Fits the model to at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has (doc_id, toxic); rows without either are ignored, and of
    several labels of a document the gravest counts.
    """
    sample = (labels.where("doc_id is not null and toxic is not null")
              .groupBy(F.col("doc_id").alias("labelled")).agg(F.max("toxic").cast("int").alias("grade"))
              .orderBy(F.xxhash64("labelled"), "labelled").limit(sample_rows))

    @F.arrow_udf("array<long>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([list(word_features(t.as_py())) for t in texts], pa.list_(pa.int64()))

    checkpoint_root(docs.sparkSession)
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled"))
            .select("grade", features("text").alias("features"), F.monotonically_increasing_id().alias("row"))
            .checkpoint())
    # Only features that toxic documents have clearly more often than all come to the driver.
    share = rows.agg(F.avg((F.col("grade") > 0).cast("int"))).first()[0] or 0.0
    # a hair less than the model asks for, so that rounding drops nothing here
    deviation = (LEAST_Z - 1e-6) * F.sqrt(F.col("n") * share * (1 - share))
    held = rows.select("row", "grade", F.explode("features").alias("feature"))
    telling = (held.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("grade") > 0).cast("int")).alias("hits"))
               .where((F.col("n") >= LEAST_DOCUMENTS) & (F.col("hits") - F.col("n") * share > deviation)).select("feature"))
    found = held.join(telling, "feature").groupBy("row").agg(F.collect_list("feature").alias("found"))
    known = (rows.select("row", "grade").join(found, "row", "left")
             .select("grade", F.coalesce("found", F.array().cast("array<long>")).alias("found")).toArrow())
    return fit_severity([np.asarray(f.values) for f in known["found"]], known["grade"].to_numpy())


def severity_of(text: Column, model: SeverityModel) -> Column:
    """Expected severity of a text; NULL and empty texts have no features."""

    @F.arrow_udf("double")
    def severity(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([model.severity(t.as_py()) for t in batch], pa.float64())

    return severity(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, rejected_from: float = REJECTED_FROM) -> DataFrame:
    """The rows of ``docs`` below the severity that is rejected, with all their columns. A NULL text counts as the empty one."""
    return docs.where(severity_of(docs["text"], learn_severity(docs, labels)) < rejected_from)


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, and whether it is rejected for it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_severity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.select("doc_id", severity_of(docs["text"], model).alias("severity")).withColumn(
        "rejected", F.col("severity") >= REJECTED_FROM)
