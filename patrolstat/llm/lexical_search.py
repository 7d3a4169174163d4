"""Rank documents by the terms they share with short query texts.

A term is a stretch of ASCII letters and digits and of all other characters
beyond ASCII; capitals A-Z count as small letters. Its impact on a document grows
with its rarity and its frequency there and shrinks with the document's length. A
document's score is the sum of the impacts of the query's terms.

1. Statistics. One pass counts documents, terms, and the documents that hold each
   query term.
2. Sketches. A second pass folds each document's impacts into a short vector, by
   hashed term, of which every place keeps the greatest. Looking up a query's
   terms there gives a bound that its score can't exceed. All queries are looked
   up in a block of documents by one matrix product.
3. Rescoring. Each query goes through the documents by descending bound and
   computes exact scores until the bound falls below its k-th best score. Scores
   found so far in a task carry over to its next block. The best of all tasks
   are merged by query.

Queries are handled in blocks of bounded size, each against all documents, so a
table of many queries never has to fit in memory. Terms are compared by 64-bit
hash.

A null or empty text has no terms: as a document it is never found, as a query it
finds nothing. Query rows that share an id, null too, are one query. Each document
row is ranked for itself; a null id comes before all others among equal scores.
Empty tables give an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.llm.byte_words import WordFinder, text_groups
from patrolstat.sources.tables import read_table

TERM_BREAKS = bytes(c for c in range(128) if not chr(c).isalnum())
SKETCH = 1024
QUERIES_AT_ONCE = 2048
TERMS_AT_ONCE = 200_000
RESCORED_AT_ONCE = 128
DOCUMENTS, TERMS = -1, -2
NO_ID = -(1 << 63)
SCALE = 1_000_000_000
ROUNDING = np.float32(1.0001)


@dataclass(frozen=True)
class Queries:
    """Terms of a block of queries as places in the sorted ``vocabulary``."""

    ids: list[int | None]
    vocabulary: np.ndarray
    terms: list[np.ndarray]

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(which hashes are query terms, their places)."""
        near = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[near] == hashes)
        return known, near[known]


def query_terms(queries: DataFrame, id_column: str) -> DataFrame:
    """Distinct (id, term) of the queries."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_groups(batch.column("text")):
                words = WordFinder(TERM_BREAKS, fold_case=True).find(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(words.owners() + part.start)), pa.array(words.hashes.view(np.int64))],
                    names=["id", "term"])

    return queries.select(F.col(id_column).cast("long").alias("id"), "text").mapInArrow(split, "id long, term long").distinct()


def query_blocks(terms: DataFrame) -> Iterator[Queries]:
    """The queries in blocks of about ``QUERIES_AT_ONCE`` queries and ``TERMS_AT_ONCE`` terms at most."""
    size = terms.agg(F.count("*").alias("terms"), F.count_distinct(F.coalesce("id", F.lit(NO_ID))).alias("queries")).first()
    blocks = max(math.ceil(size["terms"] / TERMS_AT_ONCE), math.ceil(size["queries"] / QUERIES_AT_ONCE))
    for block in range(blocks):
        found = terms.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if found.num_rows:
            ids, owner = np.unique(found.column("id").fill_null(NO_ID).to_numpy(), return_inverse=True)
            vocabulary, place = np.unique(found.column("term").to_numpy().view(np.uint64), return_inverse=True)
            order = np.argsort(owner, kind="stable")
            yield Queries([None if i == NO_ID else i for i in ids.tolist()], vocabulary,
                          np.split(place[order], np.cumsum(np.bincount(owner))[:-1]))


def corpus_counts(documents: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all terms, and how many documents hold each query term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = WordFinder(TERM_BREAKS, fold_case=True)
        holders = np.zeros(len(queries.vocabulary), np.int64)
        documents = terms = 0
        for batch in batches:
            for _, texts in text_groups(batch.column("text")):
                words = finder.find(texts)
                documents += int((np.diff(words.first) > 0).sum())
                terms += len(words.hashes)
                known, places = queries.places(words.hashes)
                held = np.unique(words.owners()[known] * len(holders) + places) % len(holders)
                holders += np.bincount(held, minlength=len(holders))
        used = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, [DOCUMENTS, TERMS])),
                                          pa.array(np.append(holders[used], [documents, terms]))], names=["place", "n"])

    counts = documents.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    found = {r["place"]: r["n"] for r in counts.collect()}
    holders = np.zeros(len(queries.vocabulary), np.int64)
    for place, n in found.items():
        if place >= 0:
            holders[place] = n
    return found.get(DOCUMENTS, 0), found.get(TERMS, 0), holders


class BestDocuments:
    """Keeps each query's ``k`` best documents over the blocks of a task."""

    def __init__(self, queries: Queries, weights: np.ndarray, documents: int, terms: int, k: int):
        self.queries, self.weights, self.documents, self.total, self.k = queries, weights, documents, terms, k
        self.slots = (queries.vocabulary % np.uint64(SKETCH)).astype(np.int64)
        self.lookup = np.stack([np.bincount(self.slots[t], minlength=SKETCH) for t in queries.terms], 1).astype(np.float32)
        self.asked = np.zeros(len(queries.vocabulary), bool)
        none = np.zeros(0, np.int64)
        self.best = [(none, none)] * len(queries.ids)

    def add(self, ids: np.ndarray, texts: list[bytes], finder: WordFinder) -> None:
        words = finder.find(texts)
        known, places = self.queries.places(words.hashes)
        size = len(self.weights)
        held, often = np.unique(words.owners()[known] * size + places, return_counts=True)
        text, term = held // size, held % size
        lengths = 50 + 50 * np.diff(words.first) * self.documents // max(1, self.total)
        impacts = self.weights[term] * (SCALE * often // (1000 * often + 20 * lengths[text]))
        sketch = np.zeros((len(texts), SKETCH), np.float32)
        np.maximum.at(sketch, (text, self.slots[term]), impacts.astype(np.float32))
        bounds = (sketch @ self.lookup) * ROUNDING
        begins = np.searchsorted(text, np.arange(len(texts) + 1))
        for query, asked in enumerate(self.queries.terms):
            self.asked[asked] = True
            self.rescore(query, bounds[:, query], begins, np.where(self.asked[term], impacts, 0), ids)
            self.asked[asked] = False

    def rescore(self, query: int, bounds: np.ndarray, begins: np.ndarray, impacts: np.ndarray, ids: np.ndarray) -> None:
        """Exact scores by descending bound, until none of the bounds left reaches the k-th best score."""
        scores, found = self.best[query]
        least = scores[-1] if len(scores) == self.k else 1
        order = np.flatnonzero(bounds >= least)
        order = order[np.argsort(-bounds[order], kind="stable")]
        for at in range(0, len(order), RESCORED_AT_ONCE):
            some = order[at : at + RESCORED_AT_ONCE]
            if bounds[some[0]] < least:
                break
            sizes = begins[some + 1] - begins[some]
            ends = np.cumsum(sizes)
            entries = np.arange(ends[-1]) + np.repeat(begins[some] - ends + sizes, sizes)
            exact = np.diff(np.append(0, np.cumsum(impacts[entries])[ends - 1]))
            scores, found = np.append(scores, exact), np.append(found, ids[some])
            chosen = np.lexsort((found, -scores))[: self.k]
            chosen = chosen[scores[chosen] > 0]
            scores, found = scores[chosen], found[chosen]
            least = scores[-1] if len(scores) == self.k else 1
        self.best[query] = scores, found

    def rows(self) -> pa.RecordBatch:
        query = np.repeat(np.arange(len(self.best)), [len(s) for s, _ in self.best])
        return pa.RecordBatch.from_arrays(
            [pa.array(query), *(pa.array(np.concatenate([b[i] for b in self.best])) for i in (1, 0))],
            names=["query", "doc_id", "score"])


def best_in_block(documents: DataFrame, queries: Queries, k: int) -> DataFrame:
    """(id, doc_id, score) of each query's best documents in every task."""
    n, total, holders = corpus_counts(documents, queries)
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    shared = documents.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = WordFinder(TERM_BREAKS, fold_case=True)
        best = BestDocuments(shared.value, weights, n, total, k)
        for batch in batches:
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False).astype(np.int64)
            for part, texts in text_groups(batch.column("text")):
                best.add(ids[part], texts, finder)
        found = best.rows()
        names = pa.array(shared.value.ids, pa.int64())
        yield pa.RecordBatch.from_arrays([names.take(found.column("query")), *found.columns[1:]], names=["id", "doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(search, "id long, doc_id long, score long")


def search_documents(documents: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "item_id") -> DataFrame:
    """(``id_column``, rank, doc_id, score): the ``k`` best ``documents`` for each of ``queries`` (id, text).

    Only scores above 0 count; equal scores rank by ascending document id.
    """
    found = None
    for block in query_blocks(query_terms(queries, id_column)):
        rows = best_in_block(documents, block, k)
        found = rows if found is None else found.unionByName(rows)
    if found is None:
        found = documents.sparkSession.createDataFrame([], "id long, doc_id long, score long")
    order = Window.partitionBy("id").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("id").alias(id_column), "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
