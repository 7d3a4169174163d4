"""Pack tokenised documents into fixed-length training sequences without padding between them.

All documents form one long stream that is cut every ``length`` tokens. The
first pass tokenises each partition, writes its ids with their running
position and totals the partition; prefix sums over the totals give every
partition its place in the stream. The second pass cuts each document where a
sequence ends. Every piece is a boundary record: which tokens of which
document lie where in which sequence. Only the last sequence can be short.

A null or empty text still contributes its end token. Repeated rows are packed
each for itself. The order of documents in the stream is the order of the
written ids, so a lost executor cannot change it.

An empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patrolstat.llm.word_bpe import BYTE_SYMBOLS, id_lists
from patrolstat.session import run_folder
from patrolstat.sources.tables import read_table

FILE = "byte_bpe_50k.json"
LENGTH = 1024
END_TOKEN = 0
# How a byte-level vocabulary's texts are split before merging: contractions, words, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TextIds:
    """Token ids of whole texts, as little-endian 32-bit integers, for a byte-level tokenizer file.

    The file's vocabulary is ordered by merge rank, which is all that the faster
    encoder needs. It gives up on texts with hundreds of thousands of white-space
    characters in a row; those go to the tokenizer itself.
    """

    def __init__(self, definition: str):
        rules = json.loads(definition)
        self.definition, self.slow = definition, None
        special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        byte = {chr(BYTE_SYMBOLS.get(b, b)): b for b in range(256)}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in rules["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str | None) -> bytes:
        try:
            return self.encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u4", copy=False).tobytes()
        except ValueError:
            self.slow = self.slow or Tokenizer.from_str(self.definition)
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def write_token_stream(documents: DataFrame, tokenizer_file: str | None = None, slice_rows: int = 500) -> DataFrame:
    """First pass: (doc_id, ids, part, at), the ids of each document and their place within its partition."""
    spark = documents.sparkSession
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"]) / FILE
    definition = spark.sparkContext.broadcast(Path(path).read_text())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TextIds(definition.value), np.array([END_TOKEN], "<i4").tobytes()
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, batch.num_rows, slice_rows):
                rows = batch.slice(first, slice_rows)
                ids = [encoder.encode(text.as_py()) + end for text in rows.column("text")]
                places = at + np.cumsum([0] + [len(x) // 4 for x in ids])
                at = int(places[-1])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), id_lists(ids), pa.array([part] * len(ids), pa.int32()),
                     pa.array(places[:-1], pa.int64())], names=["doc_id", "ids", "part", "at"])

    folder = run_folder(spark, "token_stream")
    documents.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, ids array<int>, part int, at long").write.parquet(folder)
    return spark.read.parquet(folder)


def cut_stream(stream: DataFrame, length: int = LENGTH) -> DataFrame:
    """Second pass: the pieces of each document.

    Returns doc_id, start and length within the document, its token count,
    sequence_id, offset in the sequence, the ids and their CRC-32, and the
    length the sequence is padded to: ``length``, or less for a last sequence
    that already ends at a power of two.
    """
    totals = stream.groupBy("part").agg(F.max(F.col("at") + F.size("ids")).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"),
                          F.sum("total").over(everything).alias("stream_length"))
    placed = stream.join(F.broadcast(bases), "part").select(
        "doc_id", "ids", (F.col("base") + F.col("at")).alias("at"), "stream_length")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                yield cut_rows(batch.slice(first, 500), length)

    return placed.mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                  "sequence_id long, offset long, padded_length long, ids array<int>")


def cut_rows(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    lists = batch.column("ids")
    values, offsets = lists.flatten().to_numpy(), np.cumsum([0, *lists.value_lengths().to_pylist()])
    rows, ids = [], []
    for i, (doc, at, total) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("doc_id", "at", "stream_length")))):
        own = values[offsets[i] : offsets[i + 1]]
        start = 0
        while start < len(own):
            sequence, offset = divmod(at + start, length)
            stop = min(len(own), start + length - offset)
            data = own[start:stop].astype("<i4").tobytes()
            filled = min(length, total - sequence * length)
            rows.append((doc, start, stop - start, zlib.crc32(data), len(own), sequence, offset,
                         filled if filled & (filled - 1) == 0 else length))
            ids.append(data)
            start = stop
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "padded_length"]
    return pa.RecordBatch.from_arrays(
        [*(pa.array([r[i] for r in rows], pa.int64()) for i in range(len(names))), id_lists(ids)],
        names=[*names, "ids"])


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None, length: int = LENGTH) -> DataFrame:
    """Tokenise ``documents`` (doc_id, text) and pack them into sequences of ``length`` tokens."""
    return cut_stream(write_token_stream(documents, tokenizer_file), length)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies in the packed sequences."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")
