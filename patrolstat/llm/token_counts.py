"""Exact token counts for every context limit, from a histogram of document lengths.

Documents are aggregated by their length in tokens. Suffix sums over that
small histogram then say, for any limit, how many documents are longer, how
many tokens remain when documents are cut there, and which quantile the limit
is, without reading a text again.

Null and empty texts have length 0. Repeated rows count each time.

An empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.llm.packing import FILE, TextIds
from patrolstat.sources.tables import read_table


def token_lengths(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """(doc_id, n_tokens) of every whole text."""
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"]) / FILE
    definition = documents.sparkSession.sparkContext.broadcast(Path(path).read_text())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextIds(definition.value)
        for batch in batches:
            sizes = [len(encoder.encode(text.as_py())) // 4 for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64())],
                                             names=["doc_id", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(measure, "doc_id long, n_tokens long")


def limit_table(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs, with what a context limit of that length means.

    documents: texts of exactly this length; longer_documents: texts that a
    limit here would cut; truncated_tokens: tokens left of the whole corpus
    when cut here; dropped_tokens: the rest; quantile: share of documents that
    fit. A limit between two rows keeps the truncated_tokens of the row below
    plus its longer_documents for each further token.
    """
    histogram = lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    longer = Window.orderBy(F.col("n_tokens").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    tokens = F.col("n_tokens") * F.col("documents")
    sums = histogram.select(
        F.col("n_tokens").alias("context_limit"), "documents",
        F.coalesce(F.sum("documents").over(longer), F.lit(0)).alias("longer_documents"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("longer_tokens"),
        F.sum(tokens).over(everything).alias("total_tokens"),
        F.sum("documents").over(everything).alias("total_documents"))
    dropped = F.col("longer_tokens") - F.col("longer_documents") * F.col("context_limit")
    return sums.select(
        "context_limit", "documents", "longer_documents", (F.col("total_tokens") - dropped).alias("truncated_tokens"),
        dropped.alias("dropped_tokens"), (1 - F.col("longer_documents") / F.col("total_documents")).alias("quantile"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every context limit keeps and cuts of the documents."""
    return limit_table(token_lengths(read_table(spark, data_dir, "documents")))
