"""Find passages that documents share, by seed and extend.

A passage repeats if its words, ``length`` of them or more, also occur in a
document with a smaller id.

1. Seeds. Of the short word sequences inside each window of ``length`` words the
   one with the smallest hash is its seed, so equal windows have equal seeds.
   Documents are joined on them, and seeds that no second document has end here.
2. Extension. Every seed left is extended to both sides, in each way that gives
   ``length`` words around it. The extended seeds are exchanged by their hash
   and the smallest id that holds one is found. Tasks settle the seeds they meet
   several times themselves, so a passage in a third of all documents costs one
   entry a task, and no pairs of documents are made.
3. Matches that overlap or touch join into the longest repeats.

Documents are judged on the input, not on what is left. A null or empty text has
no words. A null id comes before all others. Rows that share an id never count as
earlier than each other. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm.byte_words import Words, WordFinder, sequence_hashes, text_groups
from patrolstat.llm.shared_keys import BUCKETS_PER_PARTITION, Items, bucket_count, shared_keys
from patrolstat.sources.tables import read_table

LENGTH = 13
SEED = 6
FLUSH_MATCHES = 1_000_000
NO_ID = -(1 << 63)
COUNT_BITS = 31
PACKED = "bucket int, hashes binary, docs binary, owners binary, starts binary, settled binary"


def window_seeds(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows that lie within one text, and their seeds."""
    grams = sequence_hashes(words.hashes, min(SEED, length))
    ends = np.repeat(words.first[1:], np.diff(words.first))
    windows = np.flatnonzero(np.arange(len(ends)) + length <= ends)
    if not len(windows):
        return windows, np.zeros(0, np.uint64)
    least = grams
    span, width = 1, length - min(SEED, length) + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    return windows, least[windows] & ~np.uint64(1)


def spans_by_owner(owners: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(owner, packed span) with neighbouring windows of an owner joined into one span."""
    if not len(owners):
        return owners, starts
    order = np.lexsort((starts, owners))
    owners, starts, counts = owners[order], starts[order], counts[order]
    new = np.append(True, (owners[1:] != owners[:-1]) | (starts[1:] != starts[:-1] + counts[:-1]))
    first = np.flatnonzero(new)
    return owners[first], starts[first] << COUNT_BITS | np.add.reduceat(counts, first)


def repeated(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order by hash, whether a smaller id holds the same) of extended seeds."""
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, np.int64)
    return order, docs > np.repeat(docs[first], np.diff(np.append(first, len(hashes))))


def packed_matches(held: list[tuple[np.ndarray, ...]], buckets: int) -> Iterator[pa.RecordBatch]:
    """One row per bucket: extended seeds to compare with other tasks', and the repeats settled here."""
    hashes, docs, owners, starts = (np.concatenate(x) for x in zip(*held))
    order, later = repeated(hashes, docs)
    done, order = order[later], order[~later]
    settled = np.stack(spans_by_owner(owners[done], starts[done], np.ones(len(done), np.int64)), axis=1)
    home = settled[:, 0] % buckets
    place = (hashes[order] % np.uint64(buckets)).astype(np.int64)
    order = order[np.lexsort((starts[order], owners[order], place))]
    cuts = np.searchsorted(np.sort(place), np.arange(buckets + 1))
    by_home = np.argsort(home, kind="stable")
    home_cuts = np.searchsorted(home[by_home], np.arange(buckets + 1))
    rows = []
    for b in np.flatnonzero((np.diff(cuts) > 0) | (np.diff(home_cuts) > 0)).tolist():
        own, ready = order[cuts[b] : cuts[b + 1]], by_home[home_cuts[b] : home_cuts[b + 1]]
        rows.append((b, *(values[own].tobytes() for values in (hashes, docs, owners)),
                     starts[own].astype(np.int32).tobytes(), settled[ready].tobytes()))
    if rows:
        columns = list(zip(*rows))
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                         names=["bucket", "hashes", "docs", "owners", "starts", "settled"])


def joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def earliest_matches(table: pa.Table, homes: int) -> pa.Table:
    """Spans of a bucket's extended seeds that a document with a smaller id has too, packed for ``homes`` groups of owners."""
    owners, starts = joined(table, "owners", np.int64), joined(table, "starts", np.int32).astype(np.int64)
    order, later = repeated(joined(table, "hashes", np.uint64), joined(table, "docs", np.int64))
    found = order[later]
    spans = np.stack(spans_by_owner(owners[found], starts[found], np.ones(len(found), np.int64)), axis=1)
    spans = np.concatenate([spans, joined(table, "settled", np.int64).reshape(-1, 2)])
    home = spans[:, 0] % homes
    order = np.argsort(home, kind="stable")
    cuts = np.searchsorted(home[order], np.arange(homes + 1))
    used = np.flatnonzero(np.diff(cuts))
    return pa.table([pa.array(used, pa.int32()), pa.array([spans[order[cuts[b] : cuts[b + 1]]].tobytes() for b in used],
                                                          pa.binary())], names=["home", "spans"])


def spans_of_owners(table: pa.Table) -> pa.Table:
    """One row for each owner with all its spans, neighbouring ones joined."""
    spans = joined(table, "spans", np.int64).reshape(-1, 2)
    owner, span = spans_by_owner(spans[:, 0], spans[:, 1] >> COUNT_BITS, spans[:, 1] & ((1 << COUNT_BITS) - 1))
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, np.int64)
    return pa.table([pa.array(owner[first]), pa.ListArray.from_arrays(
        pa.array(np.append(first, len(owner)), pa.int32()), pa.array(span))], names=["owner", "spans"])


def with_matches(documents: DataFrame, length: int) -> DataFrame:
    """(owner, row, spans): each row's key, the row as a struct, and where its windows repeat others.

    The key is a hash of id and text, so equal rows share it and their answer.
    Both joins take the same columns by the same key: the texts move once.
    """
    columns = F.struct(*(F.col(f"`{c}`") for c in documents.columns))
    rows = documents.select(F.xxhash64("doc_id", "text").alias("owner"), columns.alias("row"))
    buckets = bucket_count(documents.sparkSession)

    def seeds(batch: pa.RecordBatch) -> Iterator[Items]:
        owners = batch.column("owner").to_numpy()
        for part, texts in text_groups(batch.column("text")):
            words = WordFinder().find(texts)
            windows, keys = window_seeds(words, length)
            text = np.searchsorted(words.first, windows, side="right") - 1
            order = np.lexsort((keys, text))
            keys, text, windows = keys[order], text[order], windows[order]
            new = np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))[: len(keys)]
            yield keys[new], owners[part][text[new]], (windows - words.first[text])[new]

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            row = batch.column("row")
            ids = row.field(row.type.get_field_index("doc_id")).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            owners, places = batch.column("owner").to_numpy(), batch.column("places").to_pylist()
            for part, texts in text_groups(row.field(row.type.get_field_index("text"))):
                words = WordFinder().find(texts)
                windows, keys = window_seeds(words, length)
                text = np.searchsorted(words.first, windows, side="right") - 1
                known = np.concatenate([np.array(p, np.int64) + at for p, at in zip(places[part], words.first)])
                shared = np.zeros(len(words.hashes), np.uint64)
                shared[windows] = keys
                wanted = mixed_owner(shared[known], np.searchsorted(words.first, known, side="right") - 1)
                chosen = np.isin(mixed_owner(keys, text), wanted)
                windows, text = windows[chosen], text[chosen]
                held.append((sequence_hashes(words.hashes, length)[windows], ids[part][text].astype(np.int64),
                             owners[part][text], windows - words.first[text]))
                size += len(windows)
                if size >= FLUSH_MATCHES:
                    yield from packed_matches(held, buckets)
                    held, size = [], 0
        if held:
            yield from packed_matches(held, buckets)

    found = shared_keys(rows.select("owner", F.col("row.text").alias("text")), seeds).where("detail >= 0").groupBy(
        "owner").agg(F.collect_set("detail").alias("places"))
    matches = rows.join(found, "owner").select("owner", "row", "places").mapInArrow(extended, PACKED).groupBy(
        "bucket").applyInArrow(lambda table: earliest_matches(table, buckets // BUCKETS_PER_PARTITION), "home int, spans binary")
    spans = matches.groupBy("home").applyInArrow(spans_of_owners, "owner long, spans array<long>")
    return rows.join(spans, "owner", "left")


def mixed_owner(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Seeds told apart by the text they are in."""
    return keys + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)


def covered(count: int, spans: list[int] | None, length: int) -> tuple[np.ndarray, int]:
    """(whether each word is kept, number of longest repeats) of a text with ``count`` words."""
    packed = np.array(spans or [], np.int64)
    starts = packed >> COUNT_BITS
    change = np.bincount(starts, minlength=count + 1) - np.bincount(
        starts + (packed & ((1 << COUNT_BITS) - 1)) + length - 1, minlength=count + 1)
    kept = np.cumsum(change)[:count] == 0
    return kept, int((~kept & np.append(True, kept[:-1])[:count]).sum())


def remove_shared_passages(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``documents``, all columns, without the words that a document with a smaller id has in the same sequence.

    Texts that lose words have the rest joined by single spaces; others, null
    among them, stay as they are.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            names = [f.name for f in row.type]
            texts = row.field(names.index("text")).cast(pa.binary()).to_pylist()
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                if spans:
                    words = texts[i].split()
                    texts[i] = b" ".join(compress(words, covered(len(words), spans, length)[0]))
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()).cast(pa.string()) if n == "text" else row.field(k)
                                              for k, n in enumerate(names)], names=names)

    return with_matches(documents, length).select("row", "spans").mapInArrow(cut, documents.schema)


def passage_digests(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: its words, those removed, the longest repeats they form, and the SHA-256 of the words left."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, found = batch.column("row"), []
            texts = row.field(row.type.get_field_index("text")).cast(pa.binary())
            for text, spans in zip(texts, batch.column("spans").to_pylist()):
                words = (text.as_py() or b"").split()
                kept, passages = covered(len(words), spans, length) if spans else (None, 0)
                left = list(compress(words, kept)) if spans else words
                found.append((len(words), len(words) - len(left), passages, hashlib.sha256(b" ".join(left)).hexdigest()))
            columns = list(zip(*found)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [row.field(row.type.get_field_index("doc_id")), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["doc_id", "n_words", "n_removed", "n_passages", "kept_sha256"])

    return with_matches(documents.select("doc_id", "text"), length).select("row", "spans").mapInArrow(
        digest, "doc_id long, n_words long, n_removed long, n_passages long, kept_sha256 string")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 13-word passages that earlier documents hold."""
    return passage_digests(read_table(spark, data_dir, "documents"))
