"""Language identification with multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in every task and sums them in one
aggregation; the table of log probabilities (languages x buckets) is all that
reaches the driver and goes back out as a broadcast. Scoring sums table rows
over whole texts in numpy.

Rows with a null text or a text without letters get the language ``und`` and
score 0. Rows without a language are not learned from. Repeated rows count
each time. Without any training row every text is ``und``.

An empty table gives an empty result; without labelled texts every language is unknown.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm.text_chunks import code_chunks
from patrolstat.sources.tables import read_table

BUCKETS = 1 << 16
SMOOTHING = 0.5
UNKNOWN = "und"
# Word characters that may be letters; some, such as fractions, are not.
WORD_SIGN = re.compile(r"[^\W\d_]")


def ngram_buckets(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the two- and three-character windows that start at each code point."""
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    two = a * np.uint32(2654435761) + b * np.uint32(2246822519)
    three = (two ^ (two >> np.uint32(15))) + c * np.uint32(3266489917)
    two = (two ^ (two >> np.uint32(13))) * np.uint32(668265263)
    three = (three ^ (three >> np.uint32(13))) * np.uint32(374761393)
    return two >> np.uint32(16), three >> np.uint32(16)


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: documents (bucket -1) and n-grams of each language and bucket."""
    counts: dict[str, np.ndarray] = {}
    documents: dict[str, int] = {}
    for batch in batches:
        texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
        names = sorted(set(langs))
        number = np.array([names.index(x) for x in langs])
        for name in langs:
            documents[name] = documents.get(name, 0) + 1
        total = np.zeros(len(names) * BUCKETS, np.int64)
        for codes, starts, owners in code_chunks(texts):
            base = np.repeat(number[owners] * BUCKETS, np.diff(np.append(starts, len(codes) - 2)))
            for buckets in ngram_buckets(codes):
                total += np.bincount(base + buckets, minlength=len(total))
        for i, name in enumerate(names):
            counts[name] = counts.get(name, 0) + total[i * BUCKETS : (i + 1) * BUCKETS]
    for name, values in counts.items():
        seen = np.flatnonzero(values)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([name] * (len(seen) + 1), pa.string()),
            "bucket": pa.array(np.append(seen, -1), pa.int32()),
            "n": pa.array(np.append(values[seen], documents[name]), pa.int64()),
        })


def train(documents: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, log priors and log probabilities from all rows with text and language."""
    rows = (
        documents.select("text", "lang")
        .where(F.col("text").isNotNull() & F.col("lang").isNotNull())
        .mapInArrow(count_ngrams, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    langs = sorted(rows["lang"].unique())
    counts = np.full((len(langs), BUCKETS), SMOOTHING)
    prior = np.zeros(len(langs))
    for i, lang in enumerate(langs):
        own = rows[rows["lang"] == lang]
        grams = own[own["bucket"] >= 0]
        counts[i, grams["bucket"].to_numpy()] += grams["n"].to_numpy()
        prior[i] = own.loc[own["bucket"] < 0, "n"].sum()
    logs = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    return langs, np.log(prior / max(prior.sum(), 1)), logs


def has_letter(text: str | None) -> bool:
    return any(found[0].isalpha() for found in WORD_SIGN.finditer(text or ""))


def predict_batch(texts: list[str | None], langs: list[str], prior: np.ndarray,
                  logs: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability."""
    if not langs:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    total = np.tile(prior, (len(texts), 1))
    for codes, starts, owners in code_chunks([t or "" for t in texts]):
        grams = ngram_buckets(codes)
        for j in range(len(langs)):
            value = logs[j][grams[0]] + logs[j][grams[1]]
            np.add.at(total[:, j], owners, np.add.reduceat(value, starts, dtype=np.float64))
    best = total.argmax(axis=1)
    score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    known = np.array([has_letter(t) for t in texts], bool)
    return [langs[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, score, 0.0)


def identify_language(documents: DataFrame, training: DataFrame) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``lang_score`` appended (replacing columns of those names)."""
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast(train(training))
    kept = documents.drop("lang_pred", "lang_score")
    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, value = predict_batch(batch.column("text").to_pylist(), *model.value)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(best, pa.string()), pa.array(value, pa.float64())],
                names=[*batch.schema.names, "lang_pred", "lang_score"])

    return kept.mapInArrow(score, schema)


def keep_identified(documents: DataFrame, training: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose language is recognised with at least ``least_score``."""
    model = documents.sparkSession.sparkContext.broadcast(train(training))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = predict_batch(batch.column("text").to_pylist(), *model.value)
            yield batch.filter(pa.array((np.array(best, object) != UNKNOWN) & (score >= least_score), pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones.

    A document is held out of training when the CRC-32 of its id, written in
    decimal, leaves 1 on division by 3.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = identify_language(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
