"""Jaccard join of documents on their word n-grams, by traversing prefix trees.

1. Candidates. A table of counters tells roughly how many documents hold each
   n-gram. Hashes deal the n-grams of every set into parts, more of them than
   there can be n-grams that only one of two linked sets has. So linked sets
   agree in whole parts, and with the rarest parts first, in one of their first
   few. Other texts seldom do, also when a large corpus has filled all counters.
   For low thresholds parts would be too small to tell texts apart; there, each
   n-gram is a part. Documents that share none of these parts with another are
   done; the others form clusters. Equal sets are merged here.
2. Join. Within a cluster the sets, ordered by how common their n-grams are
   there, go into a prefix tree one after the other. Each set first walks the
   tree: overlaps with a shared prefix are counted once for all sets below it,
   and a subtree is left when the sizes and lengths that remain cannot reach
   the threshold, or when all its sets are linked to this one already.
3. Clusters too large for one task are dealt into blocks, and every pair of
   blocks is joined, so no link is lost and no task grows with the cluster.

A null text, or one without words, has an empty set and links with nothing.
A text with fewer words than an n-gram counts as a single n-gram. Rows that
repeat an id count as one document. Rows with a null id take no part.

An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm.byte_words import WordFinder, mixed, sequence_hashes, text_groups
from patrolstat.llm.intermediate import written
from patrolstat.llm.shared_keys import Items, shared_keys
from patrolstat.operators.components import connected_components
from patrolstat.operators.lookup import broadcast_if_small
from patrolstat.sources.tables import read_table

BLOCK_SETS = 4096
# From this similarity on, parts hold enough n-grams to tell texts apart; it affects only speed.
PARTS_PERCENT = 75
COUNTERS_LOG2 = 26
SLICE = 1 << 16
ALONE = 1 << 40


def ngram_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams; ASCII capitals count as small letters."""
    words = WordFinder(fold_case=True).find(texts)
    grams, sets = sequence_hashes(words.hashes, n), []
    for begin, end in zip(words.first.tolist(), words.first[1:].tolist()):
        short = 0 < end - begin < n
        sets.append(np.unique(sequence_hashes(words.hashes[begin:end], end - begin) if short
                              else grams[begin : max(begin, end - n + 1)]))
    return sets


@dataclass(frozen=True)
class Similarity:
    """Sets link when intersection / union is at least ``percent`` in a hundred."""

    percent: int

    def links(self, shared: int, sizes: int) -> bool:
        return 100 * shared >= self.percent * (sizes - shared)

    def first_grams(self, size: int) -> int:
        """How many n-grams of a set of this size, in an order common to all sets, hold one of any linked set's.

        Linked sets share at least ``percent`` in a hundred of either, so no
        more than the rest can come before the first n-gram they share.
        """
        return size - -(-self.percent * size // 100) + 1

    def differing(self, size: int) -> int:
        """The most n-grams that only one of two linked sets has, when one of them has this size."""
        return size * (100 - self.percent) // self.percent


def counter_places(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - COUNTERS_LOG2)).astype(np.int64)


@dataclass
class DocumentCounts:
    """Counters packed in slices; tasks unpack them once, the driver never does."""

    slices: Broadcast

    @cached_property
    def values(self) -> np.ndarray:
        counts = np.zeros(1 << COUNTERS_LOG2, np.uint8).reshape(-1, SLICE)
        for place, packed in self.slices.value.items():
            counts[place] = np.frombuffer(zstandard.decompress(packed), np.uint8)
        return counts.ravel()


def document_counts(docs: DataFrame, n: int) -> DocumentCounts:
    """For each counter, how many documents have an n-gram that falls to it; 255 stands for more, too."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTERS_LOG2, np.uint8)
        for batch in batches:
            for _, texts in text_groups(batch.column("text")):
                for grams in ngram_sets(texts, n):
                    places = counter_places(grams)
                    counts[places] = np.minimum(counts[places], 254) + 1
        slices = counts.reshape(-1, SLICE)
        used = np.flatnonzero(slices.any(axis=1))
        packer = zstandard.ZstdCompressor(level=1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([packer.compress(slices[i].tobytes()) for i in used], pa.binary())],
            names=["slice", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(SLICE, np.uint16)
        for packed in table.column("counts"):
            total = np.minimum(total + np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8), 255)
        packed = zstandard.compress(total.astype(np.uint8).tobytes())
        return pa.table([table.column("slice")[:1], pa.array([packed], pa.binary())], names=["slice", "counts"])

    ddl = "slice int, counts binary"
    rows = docs.select("text").mapInArrow(count, ddl).groupBy("slice").applyInArrow(add, ddl).collect()
    return DocumentCounts(docs.sparkSession.sparkContext.broadcast({r["slice"]: bytes(r["counts"]) for r in rows}))


def rare_keys(grams: np.ndarray, similarity: Similarity, counts: np.ndarray) -> np.ndarray:
    """Keys, even numbers, of the set's rarest n-grams; any linked set that is not equal has one of them too.

    N-grams that no other document has need no key.
    """
    if similarity.percent >= 100:
        return np.zeros(0, np.uint64)
    own = counts[counter_places(grams)]
    first = np.argsort(own, kind="stable")[: similarity.first_grams(len(grams))]
    return grams[first[own[first] > 1]] & ~np.uint64(1)


def rarities() -> np.ndarray:
    """For each count, what an n-gram adds to the rarity of its part: hundredths of a halving, or ``ALONE``."""
    halvings = np.round(100 * (8 - np.log2(np.maximum(np.arange(256), 1)))).astype(np.int64)
    return np.where(np.arange(256) > 1, halvings, ALONE)


def part_keys(grams: np.ndarray, similarity: Similarity, counts: np.ndarray) -> np.ndarray:
    """Keys, even numbers, of the set's rarest parts; any linked set that is not equal has one of them too.

    Parts with an n-gram that no other document has need no key. ``grams`` are sorted. The number of parts suits all sets up to a power of
    two. A set that can be linked with larger ones beyond it has keys for both numbers.

    Each n-gram that only one of two sets has makes them differ in at most one
    part. So of the first parts of either, in an order common to all sets, one
    more than there can be such n-grams, they share at least one.
    """
    differing = similarity.differing(len(grams))
    if not differing:
        return np.zeros(0, np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(mixed(grams), dtype=np.uint64))
    rarity = np.append(0, np.cumsum(RARITIES[counts[counter_places(grams)]]))
    limit, found = 1 << (len(grams) - 1).bit_length(), []
    largest = 100 * len(grams) // similarity.percent
    for top in (limit, 2 * limit) if largest > limit else (limit,):
        parts = similarity.differing(top) * 5 // 4 + 1
        place = ((grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        ends = np.cumsum(np.bincount(place, minlength=parts))
        begins = np.append(0, ends[:-1])
        names = np.arange(parts, dtype=np.uint64) + np.uint64(top << 32)
        keys = mixed(sums[ends] - sums[begins] + mixed(names)) & ~np.uint64(1)
        rare = rarity[ends] - rarity[begins]
        first = np.lexsort((keys, -rare))[: differing + 1]
        found.append(keys[first[rare[first] < ALONE]])
    return np.concatenate(found)


RARITIES = rarities()


@dataclass
class Node:
    """A run of n-grams (as ranks) that all sets below share."""

    run: np.ndarray
    at: int
    children: list[Node] = field(default_factory=list)
    sets: list[int] = field(default_factory=list)
    smallest: int = 1 << 60
    largest: int = 0
    member: int = -1
    linked: bool = True


class PrefixTree:
    """Sets of ranks, joined with each new set before it is added."""

    def __init__(self, similarity: Similarity, sizes: list[int]):
        self.similarity = similarity
        self.sizes = sizes
        self.parent = list(range(len(sizes)))
        self.root = Node(np.zeros(0, np.int64), 0)

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, has: np.ndarray, below: np.ndarray) -> None:
        """Link set ``i`` with the sets in the tree that are similar enough.

        ``has`` marks its ranks and ``below`` counts them up to each rank.
        """
        size, stack = self.sizes[i], [(self.root, 0)]
        while stack:
            node, shared = stack.pop()
            if node.linked and node.member >= 0 and self.find(node.member) == self.find(i):
                continue
            shared += int(has[node.run].sum())
            depth = node.at + len(node.run)
            left = size - int(below[node.run[-1] + 1]) if len(node.run) else size
            for other in node.sets:
                if self.similarity.links(shared, size + self.sizes[other]):
                    self.parent[self.find(other)] = self.find(i)
            if node.children:
                most = shared + min(left, node.largest - depth)
                if self.similarity.links(most, size + max(node.smallest, most)):
                    stack += [(child, shared) for child in node.children]
            if not node.linked:
                members = {self.find(m) for m in node.sets} | {
                    self.find(c.member) if c.linked else -1 for c in node.children}
                node.linked = len(members) == 1 and -1 not in members

    def add(self, i: int, ranks: np.ndarray) -> None:
        node, at, size = self.root, 0, len(ranks)
        while True:
            node.smallest, node.largest = min(node.smallest, size), max(node.largest, size)
            if node.member < 0:
                node.member = i
            elif node.linked and self.find(node.member) != self.find(i):
                node.linked = False
            if at == size:
                node.sets.append(i)
                return
            child = next((c for c in node.children if c.run[0] == ranks[at]), None)
            if child is None:
                node.children.append(Node(ranks[at:], at, sets=[i], smallest=size, largest=size, member=i))
                return
            same = min(len(child.run), size - at)
            differ = np.flatnonzero(child.run[:same] != ranks[at : at + same])
            same = int(differ[0]) if len(differ) else same
            if same < len(child.run):
                upper = Node(child.run[:same], at, [child], [], child.smallest, child.largest, child.member,
                             child.linked)
                node.children[next(k for k, c in enumerate(node.children) if c is child)] = upper
                child.run, child.at = child.run[same:], at + same
                child = upper
            node, at = child, at + same


def link_sets(sets: list[np.ndarray], similarity: Similarity) -> list[int]:
    """For each set, the position of a set that stands for its connected component."""
    grams, ranks, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.empty(len(grams), np.int64)
    order[np.argsort(-counts, kind="stable")] = np.arange(len(grams))
    ranked = [np.sort(r) for r in np.split(order[ranks], np.cumsum([len(s) for s in sets])[:-1])]
    tree = PrefixTree(similarity, [len(s) for s in sets])
    has = np.zeros(len(grams), bool)
    for i in sorted(range(len(sets)), key=lambda i: len(sets[i])):
        has[ranked[i]] = True
        tree.join(i, has, np.append(0, np.cumsum(has)))
        has[ranked[i]] = False
        tree.add(i, ranked[i])
    return [tree.find(i) for i in range(len(sets))]


def similar_documents(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for ``documents`` (doc_id, text).

    The component is the smallest id that can be reached over links between
    documents whose n-gram sets have a Jaccard similarity of ``percent``.
    """
    similarity = Similarity(percent)
    docs = documents.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    counts = document_counts(docs, n)
    rarest = part_keys if percent >= PARTS_PERCENT else rare_keys

    def keys(batch: pa.RecordBatch) -> Iterator[Items]:
        ids = batch.column("doc_id").to_pylist()
        for part, texts in text_groups(batch.column("text")):
            found, owners, sizes = [], [], []
            for doc, grams in zip(ids[part], ngram_sets(texts, n)):
                whole = mixed(np.array([mixed(grams).sum(dtype=np.uint64) if len(grams) else doc % (1 << 64)], np.uint64))
                found.append(whole | np.uint64(1))
                sizes.append([len(grams)])
                if len(grams):
                    found.append(rarest(grams, similarity, counts.values))
                    sizes.append([0] * len(found[-1]))
                owners.append([doc] * (1 + (len(found[-1]) if len(grams) else 0)))
            yield np.concatenate(found), np.concatenate(owners), np.concatenate(sizes).astype(np.int64)

    found = written(shared_keys(docs, keys).distinct(), "ngram_candidates")
    sizes = found.where("kind = 1 AND detail >= 0").groupBy("owner").agg(F.max("detail").alias("n_shingles"))
    edges = found.where("owner <> hub")
    clusters = connected_components(edges.select(F.col("owner").alias("a"), F.col("hub").alias("b")))
    equal = edges.where("kind = 1").select(F.col("owner").alias("a"), F.col("hub").alias("b"))
    alone = clusters.join(equal.select(F.col("a").alias("id")).distinct(), "id", "left_anti")
    members = alone.groupBy("component").agg(F.count("*").alias("members")).where("members > 1")
    wanted = alone.join(members, "component")
    links = written(joined_clusters(docs, wanted, n, similarity), "ngram_links")
    final = connected_components(equal.unionByName(links))
    return sizes.join(final, sizes["owner"] == final["id"], "left").select(
        F.col("owner").alias("doc_id"), "n_shingles", F.coalesce("component", "owner").alias("component_id"))


def joined_clusters(docs: DataFrame, wanted: DataFrame, n: int, similarity: Similarity) -> DataFrame:
    """Edges (a, b) that connect the linked documents of each cluster (id, component, members)."""
    blocks = F.ceil(F.col("members") / BLOCK_SETS).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = wanted.withColumns({"blocks": blocks, "own": own}).withColumn("other", F.explode(others)).select(
        "id", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    dealt = broadcast_if_small(written(dealt, "ngram_blocks"))
    texts = docs.join(dealt, docs["doc_id"] == dealt["id"]).select("id", "text", "component", "low", "high")

    def link(table: pa.Table) -> pa.Table:
        table, ids, sets = table.combine_chunks().sort_by("id"), [], []
        for part, texts in text_groups(table.column("text").combine_chunks()):
            for doc, grams in zip(table.column("id")[part.start : part.stop].to_pylist(), ngram_sets(texts, n)):
                if len(grams):
                    ids.append(doc)
                    sets.append(grams)
        stands = link_sets(sets, similarity) if sets else []
        return pa.table([pa.array(ids, pa.int64()), pa.array([ids[i] for i in stands], pa.int64())], names=["a", "b"])

    return texts.groupBy("component", "low", "high").applyInArrow(link, "a long, b long").where("a <> b")


def drop_near_copies(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows, with all their columns, but only one of each group of near copies.

    It is the row with the smallest id; a null id comes before all others, and
    of rows that share an id the first stays. Rows without words all stay.
    """
    columns = F.struct(*(F.col(f"`{c}`") for c in documents.columns))
    rows = written(documents.select(F.monotonically_increasing_id().alias("key"), columns.alias("row")), "near_copy_rows")
    groups = similar_documents(rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")), n, percent).select(
        F.col("doc_id").alias("key"), "component_id")
    members = written(rows.select("key", F.col("row.doc_id").alias("id")).join(groups, "key"), "near_copy_groups")
    first = members.groupBy("component_id").agg(F.min(F.struct("id", "key")).alias("first"), F.count("*").alias("members"))
    copies = members.join(first.where("members > 1"), "component_id").where(F.col("key") != F.col("first.key"))
    copies = broadcast_if_small(written(copies.select("key"), "near_copies"))
    return rows.join(copies, "key", "left_anti").select("row.*")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 on three-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"), n=3, percent=90)
