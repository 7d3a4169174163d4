"""Remove passages that occurred earlier in the corpus, by a distributed merge sort of suffixes.

Every byte covered by a string of ``width`` bytes that also starts earlier
(in a document with a smaller id, or earlier in the same one) is removed.
Strings never cross documents and are judged on the input.

1. Anchors. Within each window of ``width`` bytes the ``CORE``-byte string with
   the smallest hash is its anchor, so equal windows have equal anchors at the
   same place. One anchor serves some thirty windows. Anchors whose core
   occurs nowhere else are dropped (``shared_keys``).
2. Runs. For the others each task sorts the suffixes that start at an anchor,
   cut where the anchor's last window ends. Equal ones collapse to the
   earliest. Front coding keeps of each suffix only what the one before it
   lacks, and the runs are exchanged by core.
3. Merge. A loser tree merges the runs of a bucket. It knows how long a prefix
   each suffix shares with the last one out, and compares bytes only beyond.
   Suffixes that share a core come out together; their windows are compared
   and the earliest of each stays.

A null text counts as empty. Texts shorter than ``width`` stay whole. Every row
is a document of its own, known by a key written with it. Ids only tell which
document is earlier: a null id comes before all others, and rows that share an
id follow their keys.

An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm.intermediate import written
from patrolstat.llm.shared_keys import Items, bucket_count, shared_keys
from patrolstat.sources.tables import read_table

WIDTH = 100
CORE = 40
CHUNK_BYTES = 1 << 20
PLACE = np.uint64((1 << 21) - 1)
MULTIPLIER = 0xD6E8FEB86659FD93
ODD = np.uint64(0x9E3779B97F4A7C15)
RUN_BYTES = 64 << 20
NO_ID = -(1 << 63)
RUN_COLUMNS = ("shared", "tail_sizes", "tails", "left_sizes", "lefts", "docs", "starts")


def core_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the CORE bytes from each position on, by doubling."""
    hashes = (data.astype(np.uint64) + np.uint64(1)) * ODD
    out, done, size, factor = None, 0, 1, MULTIPLIER
    while size <= CORE:
        if CORE & size:
            step = hashes if out is None else hashes[done:]
            n = min(len(step), len(data) - done - size + 1)
            out = step[:n] if out is None else out[:n] * np.uint64(factor) + step[:n]
            done += size
        if 2 * size <= CORE:
            hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)
    out = (out ^ (out >> np.uint64(32))) * ODD
    return out ^ (out >> np.uint64(29))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def text_pieces(ids: list[int], texts: list[bytes], width: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks of joined texts with each piece's end, document and offset; long texts overlap by width - 1."""
    parts, ends, docs, offsets, size = [], [], [], [], 0
    for doc, text in zip(ids, texts):
        for at in range(0, max(0, len(text) - width + 1), CHUNK_BYTES // 2):
            piece = text[at : at + CHUNK_BYTES // 2 + width - 1]
            if size + len(piece) > CHUNK_BYTES:
                yield b"".join(parts), np.array(ends), np.array(docs), np.array(offsets)
                parts, ends, docs, offsets, size = [], [], [], [], 0
            offsets.append(at - size)
            size += len(piece)
            parts.append(piece)
            ends.append(size)
            docs.append(doc)
    if parts:
        yield b"".join(parts), np.array(ends), np.array(docs), np.array(offsets)


def anchors(joined: bytes, ends: np.ndarray, docs: np.ndarray, offsets: np.ndarray, width: int) -> Items:
    """(core hash, document, first window and its distance to the last one and to the anchor) of each anchor."""
    hashes = core_hashes(np.frombuffer(joined, np.uint8))
    places = np.arange(len(hashes), dtype=np.uint64)
    smallest = sliding_minimum((hashes & ~PLACE) | places, width - CORE + 1)
    whole = np.ones(len(smallest), bool)
    for end in ends:
        whole[end - width + 1 : end] = False
    windows = np.flatnonzero(whole)
    anchor = (smallest[windows] & PLACE).astype(np.int64)
    change = np.flatnonzero(anchor[1:] != anchor[:-1])
    first, last = windows[np.append(0, change + 1)], windows[np.append(change, len(windows) - 1)]
    anchor = anchor[np.append(0, change + 1)]
    piece = np.searchsorted(ends, first, side="right")
    detail = (first + offsets[piece]) << 14 | (last - first) << 7 | (anchor - first)
    return hashes[anchor] & ~np.uint64(1), docs[piece], detail


def packed_numbers(values: np.ndarray) -> bytes:
    """64-bit integers compressed byte by byte: their leading bytes are mostly equal."""
    return zstandard.compress(np.ascontiguousarray(values, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes())


def unpacked_numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (differ.bit_length() + 7) // 8


def write_run(entries: list[tuple[int, bytes, bytes, tuple[int, int], int]]) -> Iterator[tuple]:
    """Front-coded rows, one per bucket, of sorted (bucket, suffix, left context, (id, row key), first window)."""
    at = 0
    while at < len(entries):
        bucket, previous = entries[at][0], b""
        shared, tails, lefts, docs, starts = bytearray(), [], [], [], []
        while at < len(entries) and entries[at][0] == bucket:
            _, suffix, left, doc, start = entries[at]
            same = common_prefix(previous, suffix, 0)
            shared.append(same)
            tails.append(suffix[same:])
            lefts.append(left)
            docs.append(doc)
            starts.append(start)
            previous = suffix
            at += 1
        yield (bucket, bytes(shared), bytes(map(len, tails)), zstandard.compress(b"".join(tails)), bytes(map(len, lefts)),
               zstandard.compress(b"".join(lefts)), packed_numbers(np.array(docs, np.int64).T.ravel()),
               packed_numbers(np.array(starts, np.int64)), b"")


def read_run(row: dict) -> Iterator[tuple[int, bytes, bytes, tuple[int, int], int]]:
    """(bytes shared with the suffix before, suffix, left context, (id, row key), first window)."""
    suffix, tail_at, left_at = b"", 0, 0
    tails, lefts = zstandard.decompress(row["tails"]), zstandard.decompress(row["lefts"])
    docs = map(tuple, unpacked_numbers(row["docs"]).reshape(2, -1).T.tolist())
    starts = unpacked_numbers(row["starts"]).tolist()
    for same, tail, left, doc, start in zip(row["shared"], row["tail_sizes"], row["left_sizes"], docs, starts):
        suffix = suffix[:same] + tails[tail_at : tail_at + tail]
        yield same, suffix, lefts[left_at : left_at + left], doc, start
        tail_at += tail
        left_at += left


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree that never compares a known common prefix again.

    ``known[r]`` is how many bytes run r's head shares with the last suffix
    out. Of two heads the one that shares more is the smaller; only if both
    share as much are bytes compared, from there on.
    """
    count = 1
    while count < len(runs):
        count *= 2
    runs = runs + [iter(())] * (count - len(runs))
    heads = [next(run, None) for run in runs]
    known = [0] * count
    losers = [0] * count

    def winner(a: int, b: int) -> tuple[int, int]:
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        one, two = heads[a][1], heads[b][1]
        same = common_prefix(one, two, known[a])
        if one[same : same + 1] <= two[same : same + 1]:
            known[b] = same
            return a, b
        known[a] = same
        return b, a

    level = list(range(count))
    place = count // 2
    while len(level) > 1:
        played = [winner(a, b) for a, b in zip(level[::2], level[1::2])]
        losers[place : place + len(played)] = [loser for _, loser in played]
        level, place = [first for first, _ in played], place // 2
    best = level[0]
    while heads[best] is not None:
        yield (known[best], *heads[best][1:])
        heads[best] = next(runs[best], None)
        if heads[best] is not None:
            known[best] = heads[best][0]
        node = (best + count) // 2
        while node:
            best, losers[node] = winner(best, losers[node])
            node //= 2


def repeats_in_group(group: list[tuple], width: int) -> Iterator[tuple[int, int]]:
    """(row key, packed span) of the windows in suffixes of one core that start earlier elsewhere.

    Two windows of one suffix lie closer than their width, so the first and the
    last repeated one cover all that is removed.
    """
    earliest: dict[bytes, tuple[tuple[int, int], int]] = {}
    for _, suffix, left, doc, start in group:
        text = left + suffix
        earliest[text] = min(earliest.get(text, (doc, start)), (doc, start))
    windows: dict[bytes, tuple[tuple[int, int], int]] = {}
    if len(earliest) > 1:
        for text, (doc, start) in earliest.items():
            for i in range(len(text) - width + 1):
                window, place = text[i : i + width], (doc, start + i)
                if windows.setdefault(window, place) > place:
                    windows[window] = place
    for _, suffix, left, doc, start in group:
        text = left + suffix
        if earliest[text] != (doc, start):
            yield doc[1], start << 9 | len(text)
        elif windows:
            found = [i for i in range(len(text) - width + 1) if windows[text[i : i + width]] != (doc, start + i)]
            if found:
                yield doc[1], (start + found[0]) << 9 | (found[-1] - found[0] + width)


def merge_bucket(table: pa.Table, width: int) -> pa.Table:
    """Repeated spans of one bucket, one row for each document."""
    spans: list[tuple[int, int]] = []
    rows = table.to_pylist()
    for row in rows:
        spans += map(tuple, np.frombuffer(row["spans"], np.int64).reshape(-1, 2).tolist())
    group: list[tuple] = []
    for entry in merge_runs([read_run(row) for row in rows if row["shared"]]):
        if entry[0] < CORE and group:
            if len(group) > 1:
                spans += repeats_in_group(group, width)
            group = []
        group.append(entry)
    if len(group) > 1:
        spans += repeats_in_group(group, width)
    found = np.array(spans, np.int64).reshape(-1, 2)
    found = found[np.lexsort((found[:, 1], found[:, 0]))]
    first = np.flatnonzero(np.append(True, found[1:, 0] != found[:-1, 0])) if len(found) else np.zeros(0, np.int64)
    offsets = np.append(first, len(found))
    return pa.table([pa.array(found[first, 0]), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                                        pa.array(found[:, 1]))], names=["doc", "spans"])


def row_values(batch: pa.RecordBatch, name: str) -> list:
    """A field of a batch's structs."""
    rows = batch.column("row")
    return rows.field(rows.type.get_field_index(name)).to_pylist()


def row_texts(batch: pa.RecordBatch) -> list[str | None]:
    return row_values(batch, "text")


def utf8(texts: list[str | None]) -> list[bytes]:
    return [(t or "").encode("utf-8", "surrogatepass") for t in texts]


def with_spans(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc, row, spans): each row's key, the row as a struct, and where it repeats earlier text.

    A span packs its start and its size (nine bits). Both joins with the
    documents take all their columns by the same key, which is never null, so
    neither adds a filter and Spark moves the texts once and reads them twice.
    """
    columns = F.struct(*(F.col(f"`{c}`") for c in documents.columns))
    rows = written(documents.select(F.monotonically_increasing_id().alias("doc"), columns.alias("row")),
                   "repeated_text_rows").withColumn("doc", F.coalesce("doc", F.lit(0)))
    return rows.join(repeated_spans(rows, width), "doc", "left")


def repeated_spans(rows: DataFrame, width: int) -> DataFrame:
    """(doc, spans) of the documents in ``rows`` (doc, row) that repeat earlier text."""
    texts = rows.select("doc", F.col("row.text").alias("text"))
    buckets = bucket_count(rows.sparkSession)

    def items(batch: pa.RecordBatch) -> Iterator[Items]:
        ids = batch.column("doc").to_pylist()
        for at in range(0, len(ids), 500):
            data = utf8(batch.column("text").slice(at, 500).to_pylist())
            for chunk in text_pieces(ids[at : at + 500], data, width):
                yield anchors(*chunk, width)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[tuple[bytes, bytes], tuple[tuple[int, int], int]] = {}
        spans: list[tuple[int, int]] = []
        size = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [NO_ID if i is None else i for i in row_values(part, "doc_id")]
                for doc, data, places in zip(zip(ids, part.column("doc").to_pylist()), utf8(row_texts(part)),
                                             part.column("anchors").to_pylist()):
                    for place in places:
                        low = place >> 14
                        core, end = low + (place & 127), low + (place >> 7 & 127) + width
                        key, own = (data[core:end], data[low:core]), (doc, low)
                        other = kept.setdefault(key, own)
                        if other == own:
                            size += end - low
                        else:
                            if own < other:
                                kept[key], own = own, other
                            spans.append((own[0][1], own[1] << 9 | end - low))
                if size + 16 * len(spans) > RUN_BYTES:
                    yield run_rows(kept, spans, buckets)
                    kept, spans, size = {}, [], 0
        yield run_rows(kept, spans, buckets)

    found = shared_keys(texts, items).where("detail >= 0").groupBy(F.col("owner").alias("doc")).agg(
        F.collect_set("detail").alias("anchors"))
    ddl = "bucket int, " + ", ".join(f"{name} binary" for name in RUN_COLUMNS) + ", spans binary"
    merged = rows.join(found, "doc").select("doc", "row", "anchors").mapInArrow(runs, ddl).groupBy("bucket").applyInArrow(
        lambda table: merge_bucket(table, width), "doc long, spans array<long>")
    return merged.groupBy("doc").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def run_rows(kept: dict, spans: list[tuple[int, int]], buckets: int) -> pa.RecordBatch:
    """A task's front-coded run, split by bucket, and the repeats it settled itself."""
    entries = sorted((zlib.crc32(suffix[:CORE]) % buckets, suffix, left, doc, start)
                     for (suffix, left), (doc, start) in kept.items())
    rows = list(write_run(entries))
    settled = np.array(spans, np.int64).reshape(-1, 2)
    home = settled[:, 0] % buckets
    for bucket in np.unique(home).tolist():
        rows.append((bucket, *(b"" for _ in RUN_COLUMNS), settled[home == bucket].tobytes()))
    columns = list(zip(*rows)) or [[] for _ in range(len(RUN_COLUMNS) + 2)]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
        names=["bucket", *RUN_COLUMNS, "spans"])


def joined_spans(packed: list[int] | None) -> list[tuple[int, int]]:
    """Maximal (start, end) runs covered by packed spans."""
    out: list[tuple[int, int]] = []
    for span in sorted(packed or ()):
        start, end = span >> 9, (span >> 9) + (span & 511)
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def without(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at:start])
        at = end
    return b"".join([*kept, data[at:]])


def remove_repeated_text(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """``documents``, all columns, with earlier-seen passages cut out of ``text``.

    Bytes of a character that is cut in two are dropped with it. Null texts
    stay null.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row")
            texts = [text if text is None or not packed else
                     without(text.encode("utf-8", "surrogatepass"), joined_spans(packed)).decode("utf-8", "ignore")
                     for text, packed in zip(row_texts(batch), batch.column("spans").to_pylist())]
            names = [f.name for f in rows.type]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if n == "text" else rows.field(i) for i, n in enumerate(names)],
                names=names)

    return with_spans(documents, width).select("row", "spans").mapInArrow(cut, documents.schema)


def repeat_digests(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per document: bytes, bytes and passages removed, and the SHA-256 of what is left."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = []
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for data, packed in zip(utf8(row_texts(part)), part.column("spans").to_pylist()):
                    spans = joined_spans(packed)
                    left = without(data, spans)
                    digests.append((len(data), len(data) - len(left), len(spans), hashlib.sha256(left).hexdigest()))
            columns = list(zip(*digests)) or [[], [], [], []]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            rows = batch.column("row")
            yield pa.RecordBatch.from_arrays(
                [rows.field(rows.type.get_field_index("doc_id")), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return with_spans(documents.select("doc_id", "text"), width).select("row", "spans").mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once 100-byte strings that occurred earlier are removed."""
    return repeat_digests(read_table(spark, data_dir, "documents"))
