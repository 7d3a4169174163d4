"""Find which 64-bit keys occur more than once in a corpus, without a row per key.

Tasks turn their part of the corpus into arrays of (key, owner, detail) and
send them on in one binary row per bucket of keys. Keys that a task meets
several times are settled there and travel once, so a key that a third of the
corpus shares costs one entry per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Items = tuple[np.ndarray, np.ndarray, np.ndarray]
FLUSH_ITEMS = 500_000
BUCKETS_PER_PARTITION = 4
ROW = "bucket int, keys binary, owners binary, details binary, settled binary"


def bucket_count(spark: SparkSession) -> int:
    """Buckets follow the session's shuffle partitions, which are set to suit the data."""
    return BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def settle(items: list[Items], buckets: int) -> Iterator[pa.RecordBatch]:
    """One row per bucket: keys met once here, one entry for each repeated key, and the settled repeats.

    A settled item is (owner, hub, detail, key's lowest bit), its hub the
    smallest owner here. The entry of a repeated key has its hub as owner and
    detail -1.
    """
    keys, owners, details = (np.concatenate(x) for x in zip(*items))
    order = np.lexsort((owners, keys))
    keys, owners, details = keys[order], owners[order], details[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    hubs, repeated = np.repeat(owners[first], counts), np.repeat(counts > 1, counts)
    settled = np.stack([owners, hubs, details, (keys & np.uint64(1)).astype(np.int64)], axis=1)[repeated]
    settled = settled[np.lexsort((settled[:, 2], settled[:, 1], settled[:, 0]))]
    if len(settled):
        settled = settled[np.append(True, (settled[1:] != settled[:-1]).any(axis=1))]
    keys, owners = keys[first], owners[first]
    details = np.where(counts > 1, -1, details[first])
    place, home = keys >> np.uint64(1), settled[:, 0] % buckets
    place = (place % np.uint64(buckets)).astype(np.int64)
    order, by_home = np.lexsort((details, owners, place)), np.argsort(home, kind="stable")
    cuts = np.searchsorted(place[order], np.arange(buckets + 1))
    home_cuts = np.searchsorted(home[by_home], np.arange(buckets + 1))
    rows = []
    for b in range(buckets):
        own, ready = order[cuts[b] : cuts[b + 1]], by_home[home_cuts[b] : home_cuts[b + 1]]
        if len(own) or len(ready):
            rows.append((b, keys[own].tobytes(), owners[own].tobytes(), details[own].tobytes(),
                         settled[ready].tobytes()))
    if rows:
        columns = list(zip(*rows))
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
            names=["bucket", "keys", "owners", "details", "settled"])


def meet(table: pa.Table) -> pa.Table:
    """All items of a bucket's recurring keys, and all items with a detail of their own lowest-bit kind 1."""
    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

    keys, owners, details = joined("keys", np.uint64), joined("owners", np.int64), joined("details", np.int64)
    order = np.lexsort((owners, keys))
    keys, owners, details = keys[order], owners[order], details[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    kind = (keys & np.uint64(1)).astype(np.int64)
    found = np.stack([owners, np.repeat(owners[first], counts), details, kind], axis=1)
    found = found[np.repeat(counts > 1, counts) | ((kind == 1) & (details >= 0))]
    found = np.concatenate([found, joined("settled", np.int64).reshape(-1, 4)])
    return pa.table([pa.array(found[:, i]) for i in range(4)], names=["owner", "hub", "detail", "kind"])


def shared_keys(documents: DataFrame, items: Callable[[pa.RecordBatch], Iterator[Items]]) -> DataFrame:
    """(owner, hub, detail, kind): the items whose key occurs at least twice in ``documents``.

    ``items`` makes the (key, owner, detail) arrays of a batch; details are not
    negative. ``hub`` is an owner of the same key, and following hubs leads all
    owners of a key to the smallest one. Rows with detail -1 only link a hub to
    another. ``kind`` is the key's lowest bit; items of kind 1 are all
    returned, recurring or not.
    """
    buckets = bucket_count(documents.sparkSession)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Items] = []
        size = 0
        for batch in batches:
            for part in items(batch):
                held.append(part)
                size += len(part[0])
                if size >= FLUSH_ITEMS:
                    yield from settle(held, buckets)
                    held, size = [], 0
        if held:
            yield from settle(held, buckets)

    return documents.mapInArrow(gather, ROW).groupBy("bucket").applyInArrow(
        meet, "owner long, hub long, detail long, kind long")
