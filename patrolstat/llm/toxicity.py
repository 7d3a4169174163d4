"""Toxicity by multiple-instance learning: documents carry labels, sentences are to blame.

Each sentence gets a probability from a linear model over its hashed words; a
document is toxic if at least one sentence is, so its probability is the
noisy-or of its sentences. Training on document labels alone therefore learns
which sentences offend, and the same weights locate them.

The model is fitted on a bounded sample of labelled documents (at most
``per_class`` of each label, in a fixed pseudo-random order, until their texts
reach ``MAX_TRAINING_CHARS``), weighted back to the labels' shares. Scoring
covers every whole text.

A null or empty text has no sentence and gets the score of an empty sentence,
which is close to 0. Rows without a label are not learned from. Without both
labels in the training rows every score is the share of toxic labels (0
without any). Repeated rows are scored each for itself.

An empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm.intermediate import written
from patrolstat.sources.tables import read_table

WORD_OR_STOP = re.compile(r"[^\W\d_]+|[.!?\n]")
STOPS = ".!?\n"
SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]?|[.!?\n]")
BUCKETS = 1 << 18
STOP = BUCKETS
PER_CLASS = 4000
MAX_TRAINING_CHARS = 30_000_000
CACHED_WORDS = 500_000
DECISION = 0.3
ROUNDS = 250
RATE = 0.15
SHRINK = 2e-5
LEAST_TEXTS = 3


class WordBuckets(dict):
    """Bucket of each word, remembered; sentence ends get the bucket after the last."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        bucket = STOP if word in STOPS else zlib.crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS
        self[word] = bucket
        return bucket


def bucket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as lists of word buckets with a marker at each sentence end."""
    words = WordBuckets()
    for batch in batches:
        rows = [np.fromiter(map(words.__getitem__, WORD_OR_STOP.findall(t.lower())), np.int32)
                for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(rows, pa.list_(pa.int32()))],
                                         names=["doc_id", "key", "toxic", "words"])


def sentence_sums(buckets: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of word weights of each sentence, and the first sentence of each text.

    ``buckets`` holds the texts one after the other, each closed by a stop.
    """
    stops = np.flatnonzero(buckets == STOP)
    first = np.append(0, stops[:-1] + 1)
    return np.add.reduceat(weights[buckets], first), np.searchsorted(stops, starts)


def noisy_or(logits: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability that at least one sentence of each text is toxic."""
    return -np.expm1(-np.add.reduceat(np.logaddexp(0, logits), first))


def fit(texts: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Word weights, with the intercept at the stop's place, by gradient steps on the noisy-or likelihood.

    Words in fewer than ``LEAST_TEXTS`` of the texts weigh nothing.
    """
    joined = np.concatenate([np.append(t, STOP) for t in texts]).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    spread = np.bincount(np.unique(owner * (STOP + 1) + joined) % (STOP + 1), minlength=STOP + 1)
    common = (spread[joined] >= LEAST_TEXTS) | (joined == STOP)
    joined = joined[common]
    texts = np.split(joined, np.searchsorted(owner[common], np.arange(1, len(texts))))
    starts = np.cumsum([0] + [len(t) for t in texts[:-1]])
    used, compact = np.unique(joined, return_inverse=True)
    stops = np.flatnonzero(joined == STOP)
    sentence = np.repeat(np.arange(len(stops)), np.diff(np.append(-1, stops)))
    first = np.searchsorted(stops, starts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(np.append(first, len(stops))))
    values, mean, square = np.zeros(len(used)), np.zeros(len(used)), np.zeros(len(used))
    values[-1] = -6.0
    for step in range(1, ROUNDS + 1):
        logits = np.bincount(sentence, values[compact], len(stops))
        chance = noisy_or(logits, first)
        pull = np.where(toxic, -(1 - chance) / np.maximum(chance, 1e-9), 1.0) * weight
        slope = pull[text_of] * np.exp(-np.logaddexp(0, -logits))
        gradient = np.bincount(compact, slope[sentence], len(used)) / weight.sum() + SHRINK * np.sign(values)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        values -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(BUCKETS + 1, np.float32)
    weights[used] = values
    return weights


def train(documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> np.ndarray:
    """Fit on up to ``per_class`` ``documents`` (doc_id, text) of each of the ``labels`` (doc_id, toxic).

    The sample is drawn from ids, text hashes and lengths; only the chosen
    documents' texts move.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("key"))
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1)")
    rows = written(keyed.select("doc_id", "key", F.length("text").alias("chars")).join(known, "doc_id"), "labelled_lengths")
    total = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(total) < 2:
        weights = np.zeros(BUCKETS + 1, np.float32)
        weights[STOP] = 20.0 if 1 in total else -20.0
        return weights
    chosen: set[tuple[int, int, int]] = set()
    for label in (0, 1):
        own = rows.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "chars", "key").limit(per_class).collect()
        fitting = max(1, int((np.cumsum([r["chars"] for r in own]) <= MAX_TRAINING_CHARS).sum()))
        chosen |= {(r["doc_id"], r["key"], label) for r in own[:fitting]}
    sample = F.broadcast(documents.sparkSession.createDataFrame(sorted(chosen), "doc_id long, key long, toxic int"))
    found = keyed.join(sample, ["doc_id", "key"]).select("doc_id", "key", "toxic", "text").mapInArrow(
        bucket_batches, "doc_id long, key long, toxic int, words array<int>").dropDuplicates(["doc_id", "key", "toxic"]).orderBy(
        "doc_id", "key", "toxic").toPandas()
    toxic = found["toxic"].to_numpy() == 1
    share = {label: total[label] / max(1, (toxic == bool(label)).sum()) for label in (0, 1)}
    return fit(list(found["words"]), toxic, np.where(toxic, share[1], share[0]))


def score_texts(texts: list[str | None], weights: np.ndarray, words: WordBuckets) -> np.ndarray:
    rows = [np.fromiter(map(words.__getitem__, WORD_OR_STOP.findall((t or "").lower() + "\n")), np.int32)
            for t in texts]
    if not rows:
        return np.zeros(0)
    starts = np.cumsum([0] + [len(r) for r in rows[:-1]])
    return noisy_or(*sentence_sums(np.concatenate(rows), starts, weights))


def score_toxicity(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score, sentence, sentence_score): the document's score and its most offending sentence."""
    model = documents.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordBuckets()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            values = np.concatenate([score_texts(texts[i : i + 500], model.value, words)
                                     for i in range(0, max(1, len(texts)), 500)])
            worst = [worst_sentence(t, model.value, words) if v >= DECISION else (None, None)
                     for t, v in zip(texts, values)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(values, pa.float64()), pa.array([w[0] for w in worst], pa.string()),
                 pa.array([w[1] for w in worst], pa.float64())],
                names=["doc_id", "score", "sentence", "sentence_score"])

    return documents.select("doc_id", "text").mapInArrow(
        score, "doc_id long, score double, sentence string, sentence_score double")


def worst_sentence(text: str | None, weights: np.ndarray, words: WordBuckets) -> tuple[str | None, float | None]:
    """The sentence with the highest probability, the first of equals."""
    sentences = SENTENCE.findall(text or "")
    if not sentences:
        return None, None
    scores = [float(sum(weights[words[w]] for w in WORD_OR_STOP.findall(s.lower().rstrip(STOPS)))) for s in sentences]
    best = int(np.argmax(scores))
    return sentences[best].strip(), float(1 / (1 + np.exp(-scores[best] - weights[STOP])))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them.

    A document's label is held out when the CRC-32 of its id, written in
    decimal, leaves 2 on division by 4.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    weights = train(docs, labels.where(~held_out))
    return score_toxicity(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score",
        F.when(F.col("score") >= DECISION, 1).otherwise(0).alias("predicted"), "sentence", "sentence_score")
