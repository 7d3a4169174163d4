"""Quality rules from how well a text compresses.

Repetitive text compresses far better than prose of the same length, and
random or encoded text far worse. The zstandard ratio of the whole text, and of
fixed-size chunks of it, must lie in a band that depends on the length, because
short inputs leave a compressor less to work with.

The lower limit holds for input bytes per compressed byte, the upper one for
characters per compressed byte. Alphabets with two or three bytes a letter
compress better byte for byte without being repetitive, and counting characters
treats them like others.

A null text has no words and fails the base rules. Repeated rows are judged
each for itself.

An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from patrolstat.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLANK = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
LEVEL = 3
CHUNK_BYTES = 4096

# Least length in bytes, smallest and largest accepted ratio from there on.
BANDS = (
    (0, 0.0, float("inf")),
    (128, 0.95, 2.4),
    (256, 1.10, 2.4),
    (512, 1.25, 2.4),
    (1024, 1.40, 2.45),
    (2048, 1.50, 2.5),
    (4096, 1.60, 2.6),
    (8192, 1.65, 2.7),
    (16384, 1.70, 2.8),
    (32768, 1.75, 2.95),
    (65536, 1.75, 3.2),
)
# A text is rejected when more than this share of its full chunks lies outside the band.
BAD_CHUNK_SHARE = 0.25

COLUMNS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "kept": pa.bool_(), "zstd_ratio": pa.float64(),
    "bad_chunks": pa.int64(), "n_chunks": pa.int64(),
}
DDL = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
       "base_failed boolean, kept boolean, zstd_ratio double, bad_chunks long, n_chunks long")


def in_band(n_bytes: int, n_chars: int, compressed: int) -> bool:
    low, high = next((lo, hi) for least, lo, hi in reversed(BANDS) if n_bytes >= least)
    return n_bytes >= low * compressed and n_chars <= high * compressed


def repeated_window_words(words: list[str]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    covered, until = 0, 0
    for i, window in enumerate(windows):
        if found[window] > 1:
            covered += i + 3 - max(i, until)
            until = i + 3
    return covered


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANK)]
    return len(lines) - len(set(lines))


def judge(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """The values of COLUMNS for one text."""
    text = text or ""
    words = WORD.findall(text)
    repeats = repeated_window_words(words)
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    data = text.encode("utf-8", "surrogatepass")
    size = len(compressor.compress(data))
    chunks = [data[i : i + CHUNK_BYTES] for i in range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    bad = sum(not in_band(CHUNK_BYTES, len(c.decode("utf-8", "ignore")), len(compressor.compress(c))) for c in chunks)
    kept = not failed and in_band(len(data), len(text), size) and bad <= BAD_CHUNK_SHARE * len(chunks)
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), repeated_lines(text), repeats,
            failed, kept, len(data) / size, bad, len(chunks))


def judge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    for batch in batches:
        rows = [judge(t, compressor) for t in batch.column("text").to_pylist()]
        values = list(zip(*rows)) or [[] for _ in COLUMNS]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(v, kind) for v, kind in zip(values, COLUMNS.values()))],
            names=["doc_id", *COLUMNS])


def keep_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    for batch in batches:
        yield batch.filter(pa.array([judge(t, compressor)[6] for t in batch.column("text").to_pylist()], pa.bool_()))


def quality_measures(documents: DataFrame) -> DataFrame:
    """One row per document: text counts, base verdict, compression ratio and final verdict."""
    return documents.select("doc_id", "text").mapInArrow(judge_batches, f"doc_id long, {DDL}")


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The rows, with all their columns, whose text passes every rule."""
    return documents.mapInArrow(keep_batches, documents.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_measures(read_table(spark, data_dir, "documents"))
