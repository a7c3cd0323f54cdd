"""Scores texts with a log-bilinear language model.

The model gives the next word's class from the word before it, by embeddings
that are trained with noise-contrastive estimation. The most frequent words are
classes of their own, all others share a class with words of the same ending; a
word's share of its class comes from its count. As context, every word with
enough occurrences has an embedding of its own, so the vocabulary grows with
the corpus; rarer ones have that of their class. Transitions and counts are
those of all training documents.

The classes are trained first, on the table of their transitions, with the
noise by its expectation. Each word's embedding then depends on no other
word's, so they are trained in batches all over the cluster. Counts and
embeddings of frequent words travel to the documents; documents ask for those
of all others by a join, so no table that grows with the corpus is held in one
place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.llm.near_dedup import LOWER
from branchmart.session import checkpoint_root

OWN_CLASSES = 384
ENDINGS = 128
CLASSES = OWN_CLASSES + ENDINGS
SENT_WORDS = 300_000
KEPT_WORDS = 300_000
LEAST_OCCURRENCES = 50
TOKENS_AT_ONCE = 50_000


class WordCodes(dict):
    """Words to 64-bit codes whose last seven bits tell the word's ending; the end of a text is the empty word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        code = xxhash.xxh3_64_intdigest(word) & ~(ENDINGS - 1) | zlib.crc32(word[-3:]) % ENDINGS
        self[word] = code = code - (1 << 64) if code >> 63 else code
        return code


END = WordCodes()[b""]


def text_codes(text: bytes | None, codes: WordCodes) -> np.ndarray:
    """The codes of a text's words, A-Z lower-cased, and of its end."""
    words = (text or b"").translate(LOWER).split()
    words.append(b"")
    return np.fromiter(map(codes.__getitem__, words), np.int64, len(words))


def _texts(column: pa.Array) -> Iterator[bytes | None]:
    return (text.as_py() for text in column.cast(pa.binary()))


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) for every word code of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            if batch.num_rows:
                words, n = np.unique(np.concatenate([text_codes(t, codes) for t in _texts(batch["text"])]),
                                     return_counts=True)
                yield pa.RecordBatch.from_pydict({"word": words, "n": n})

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_classes(codes: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Classes of word codes; ``own`` are the sorted codes of the words with classes of their own."""
    place = np.minimum(np.searchsorted(own, codes), len(own) - 1)
    return np.where(own[place] == codes, place, OWN_CLASSES + (codes & (ENDINGS - 1)))


def find(codes: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Places of codes in a sorted array, -1 for those it lacks."""
    if not len(among):
        return np.full(len(codes), -1)
    place = np.minimum(np.searchsorted(among, codes), len(among) - 1)
    return np.where(among[place] == codes, place, -1)


def transitions(docs: DataFrame, own: np.ndarray, rare: np.ndarray, unsent_are_rare: bool, sent: np.ndarray) -> DataFrame:
    """(word, pair, n): how often classes follow each other, and how often they follow each word.

    Rows without a word count pairs of classes, as first * CLASSES + second;
    a text begins after the end of another. Rows with one count the classes
    after it, for all words but those with classes of their own and those
    known to be ``rare``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, total = WordCodes(), np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            words = np.concatenate([np.array([END]), *[text_codes(t, codes) for t in _texts(batch["text"])]])
            classes = word_classes(words, own)
            total += np.bincount(classes[:-1] * CLASSES + classes[1:], minlength=len(total))
            wanted = (classes[:-1] >= OWN_CLASSES) & (find(words[:-1], rare) < 0)
            if unsent_are_rare:
                wanted &= find(words[:-1], sent) >= 0
            contexts, place = np.unique(words[:-1][wanted], return_inverse=True)
            pairs, n = np.unique(place * CLASSES + classes[1:][wanted], return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": contexts[pairs // CLASSES], "pair": pairs % CLASSES, "n": n})
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"word": pa.nulls(len(found), pa.int64()), "pair": found, "n": total[found]})

    return (docs.select("text").mapInArrow(count, "word long, pair long, n long")
            .groupBy("word", "pair").agg(F.sum("n").alias("n")))


def class_table(counted: DataFrame) -> np.ndarray:
    """How often each class (column) follows each other (row)."""
    rows = counted.where("word IS NULL").select("pair", "n").toArrow()
    counts = np.zeros(CLASSES * CLASSES)
    counts[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return counts.reshape(CLASSES, CLASSES)


def class_shares(counts: np.ndarray) -> np.ndarray:
    """How frequent each class is, by which noise is drawn."""
    return (counts.sum(0) + 1) / (max(counts.sum(), 1) + len(counts))


def train_embeddings(counts: np.ndarray, width: int = 32, noise: int = 20, steps: int = 400, rate: float = 0.05,
                     seed: int = 7) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embeddings of classes as context and as next class, and a bias of each next class.

    Noise-contrastive estimation tells the observed transitions from ``noise``
    times as many whose second class is drawn by its frequency alone.
    """
    size, total = len(counts), max(counts.sum(), 1)
    share = class_shares(counts)
    drawn = noise * counts.sum(1, keepdims=True) / total * share
    seen, odds = counts / total, np.log(noise * share)
    draw = np.random.default_rng(seed)
    weights = {"context": draw.normal(0, 0.1, (size, width)), "link": np.eye(width),
               "target": draw.normal(0, 0.1, (size, width)), "bias": np.log(share)}
    moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in weights.items()}
    for step in range(1, steps + 1):
        context, link, target = weights["context"], weights["link"], weights["target"]
        scores = context @ link @ target.T + weights["bias"]
        real = 1 / (1 + np.exp(np.clip(odds - scores, -40, 40)))
        error = drawn * real - seen * (1 - real)
        slopes = {"context": error @ target @ link.T, "link": context.T @ error @ target,
                  "target": error.T @ context @ link, "bias": error.sum(0)}
        for name, slope in slopes.items():
            mean, spread = moments[name]
            mean += 0.1 * (slope - mean)
            spread += 0.01 * (slope**2 - spread)
            weights[name] = weights[name] - rate * (1 - step / steps) * (mean / (1 - 0.9**step)) / (
                np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    return weights["context"], weights["target"] @ weights["link"].T, weights["bias"]


def normalised(scores: np.ndarray) -> np.ndarray:
    """Log10-probabilities by row."""
    top = scores.max(1, keepdims=True)
    return (scores - top - np.log(np.exp(scores - top).sum(1, keepdims=True))) / np.log(10)


def train_classes(counts: np.ndarray, **options) -> np.ndarray:
    """Log10-probabilities of each class (column) after each class (row)."""
    context, target, bias = train_embeddings(counts, **options)
    return normalised(context @ target.T + bias)


def train_words(counts: np.ndarray, start: np.ndarray, target: np.ndarray, bias: np.ndarray, share: np.ndarray,
                noise: int = 20, pull: float = 2.0, steps: int = 8) -> np.ndarray:
    """Context embeddings of words (rows) from how often each class follows them.

    Noise-contrastive estimation with fixed classes, by Newton's method; ``pull``
    holds words with few occurrences near ``start``, their class's embedding.
    """
    size, width = start.shape
    drawn, odds, context = noise * counts.sum(1, keepdims=True) * share, np.log(noise * share), start.copy()
    products = (target[:, :, None] * target[:, None, :]).reshape(len(target), -1)
    for _ in range(steps):
        real = 1 / (1 + np.exp(np.clip(odds - context @ target.T - bias, -40, 40)))
        slope = (drawn * real - counts * (1 - real)) @ target + pull * (context - start)
        bend = (((drawn + counts) * real * (1 - real)) @ products).reshape(size, width, width) + pull * np.eye(width)
        step = np.linalg.solve(bend, slope[:, :, None])[:, :, 0]
        context -= step / np.maximum(np.linalg.norm(step, axis=1, keepdims=True), 1)
    return context


def word_embeddings(counted: DataFrame, model: tuple[np.ndarray, np.ndarray, np.ndarray], share: np.ndarray) -> DataFrame:
    """(word, embedding) of every word with enough occurrences; the last number normalises its probabilities."""
    shared = counted.sparkSession.sparkContext.broadcast((*model, share))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, target, bias, share = shared.value
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                words, after = batch["word"].to_numpy(), batch["after"]
                row = np.repeat(np.arange(len(words)), after.value_lengths().to_numpy())
                pairs = after.flatten()
                counts = np.zeros((len(words), CLASSES))
                counts[row, pairs.field("pair").to_numpy()] = pairs.field("n").to_numpy()
                own = train_words(counts, context[OWN_CLASSES + (words & (ENDINGS - 1))], target, bias, share)
                scores = own @ target.T + bias
                full = np.column_stack([own, (normalised(scores)[:, 0] * np.log(10) - scores[:, 0])]).astype(np.float32)
                yield pa.RecordBatch.from_pydict({"word": words, "embedding": pa.array(list(full), pa.list_(pa.float32()))})

    return (counted.where("word IS NOT NULL").groupBy("word")
            .agg(F.sum("n").alias("total"), F.collect_list(F.struct("pair", "n")).alias("after"))
            .where(F.col("total") >= LEAST_OCCURRENCES).select("word", "after")
            .mapInArrow(train, "word long, embedding array<float>"))


def gains_of_embeddings(embeddings: DataFrame, target: np.ndarray, bias: np.ndarray, logs: np.ndarray) -> DataFrame:
    """(word, gains): by how much each next class is likelier after the word than after its class, as log10."""
    shared = embeddings.sparkSession.sparkContext.broadcast((target, bias, logs))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, bias, logs = shared.value
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                words = batch["word"].to_numpy()
                own = batch["embedding"].flatten().to_numpy().reshape(-1, target.shape[1] + 1)[:, :-1]
                gains = normalised(own @ target.T + bias) - logs[OWN_CLASSES + (words & (ENDINGS - 1))]
                yield pa.RecordBatch.from_pydict({"word": words, "gains": pa.array(list(gains.astype(np.float32)), pa.list_(pa.float32()))})

    return embeddings.mapInArrow(compare, "word long, gains array<float>")


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by the checksum of its id; a missing id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 7 == 2


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text, ...) by models of the rows that are not held out.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score). The end of a text is a token, so a NULL or empty text has one.
    ``base_score`` is that of single words with one added to each count.
    """
    checkpoint_root(docs.sparkSession)
    training = docs.where(~is_held_out(F.col("doc_id")))
    counts = word_counts(training).checkpoint()
    row = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, types = int(row[0]), int(row[1])
    frequent = counts.orderBy(F.desc("n"), "word").limit(SENT_WORDS).toArrow()
    words, often = frequent["word"].to_numpy(), frequent["n"].to_numpy()
    own = np.unique(np.append(words[:OWN_CLASSES - 1], END))
    order = np.argsort(words)
    sent, sent_counts = words[order], often[order]
    # Words that aren't sent have at most as many occurrences as the rarest that is.
    unsent_are_rare = len(often) < SENT_WORDS or often[-1] < LEAST_OCCURRENCES
    counted = transitions(training, own, sent[sent_counts < LEAST_OCCURRENCES], unsent_are_rare, sent).checkpoint()
    table = class_table(counted)
    context, target, bias = model = train_embeddings(table)
    logs = normalised(context @ target.T + bias)
    embeddings = word_embeddings(counted, model, class_shares(table)).checkpoint()
    sent_words = F.broadcast(docs.sparkSession.createDataFrame(pa.table({"word": pa.array(sent, pa.int64())})))
    of_sent = embeddings.join(sent_words, "word", "left_semi").toArrow()
    places = np.full(len(sent), -1)
    places[find(of_sent["word"].to_numpy(), sent)] = np.arange(len(of_sent))
    vectors = np.array(of_sent["embedding"].combine_chunks().flatten(), np.float32).reshape(-1, context.shape[1] + 1)

    # What a class holds: tokens, words, and one unseen word.
    by_ending = (counts.join(F.broadcast(docs.sparkSession.createDataFrame([(int(w),) for w in own], "word long")),
                             "word", "left_anti")
                 .groupBy(F.col("word").bitwiseAND(ENDINGS - 1).alias("ending"))
                 .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect())
    held = np.ones(CLASSES)
    for r in by_ending:
        held[OWN_CLASSES + r["ending"]] = r["n"] + r["words"] + 1
    gains = gains_of_embeddings(embeddings.join(sent_words, "word", "left_anti"), target, bias, logs)
    shared = docs.sparkSession.sparkContext.broadcast(
        (own, logs, np.log10(held), sent, sent_counts, places, vectors, np.column_stack([target / np.log(10), np.full(CLASSES, 1 / np.log(10))])
         .astype(np.float32), bias / np.log(10)))

    @F.arrow_udf("n_tokens long, n_known long, own_logs double, logs double, class_logs double, rare array<long>, after array<long>")
    def describe(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own, logs, held, words, often, places, vectors, target, bias = shared.value
        codes, kind = WordCodes(), pa.struct(
            [("n_tokens", pa.int64()), ("n_known", pa.int64()), ("own_logs", pa.float64()), ("logs", pa.float64()),
             ("class_logs", pa.float64()), ("rare", pa.list_(pa.int64())), ("after", pa.list_(pa.int64()))])
        for batch in texts:
            rows = []
            for text in _texts(batch):
                tokens = text_codes(text, codes)
                classes = word_classes(np.append(END, tokens), own)
                place = find(tokens, words)
                rare = place < 0
                counted = np.zeros(len(tokens))
                counted[~rare] = np.log10(often[place[~rare]] + 1.0)
                class_logs = logs[classes[:-1], classes[1:]] - held[classes[1:]]
                # The word after each token is asked for with its class; none follows the end.
                row = np.full(len(tokens), -1)
                row[1:][~rare[:-1]] = places[place[:-1][~rare[:-1]]]
                own_context = np.flatnonzero(row >= 0)
                for some in np.split(own_context, range(TOKENS_AT_ONCE, len(own_context), TOKENS_AT_ONCE)):
                    after = classes[some + 1]
                    class_logs[some] = np.einsum("ij,ij->i", vectors[row[some]], target[after]) + bias[after] - held[after]
                rows.append((len(tokens), int((~rare).sum()), counted[classes[1:] < OWN_CLASSES].sum(), counted.sum(),
                             class_logs.sum(), tokens[rare], np.append(classes[2:], -1)[rare]))
            columns = zip(*rows) if rows else [()] * len(kind)
            yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind))

    described = docs.select("doc_id", describe(docs["text"]).alias("d")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "d.*").checkpoint()
    # A word that is neither sent nor counted has a count of 0, which adds nothing.
    rare = (described.select("row", F.inline(F.arrays_zip("rare", "after"))).withColumnRenamed("rare", "word")
            .groupBy("row", "word", "after").agg(F.count(F.lit(1)).alias("times"))
            .join(counts, "word").join(gains, "word", "left")
            .withColumn("gain", F.when(F.col("after") >= 0, F.get("gains", F.col("after").cast("int"))))
            .groupBy("row")
            .agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs"),
                 F.sum(F.col("times") * F.col("gain")).alias("rare_gain")))
    logs_of_counts = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return described.drop("rare").join(rare, "row", "left").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (logs_of_counts - F.col("n_tokens") * F.log10(F.lit(float(tokens + types + 1)))).alias("base_score"),
        (F.col("class_logs") + F.coalesce("rare_gain", F.lit(0.0)) + logs_of_counts - F.col("own_logs")).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10-probabilities of every document."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))
