"""Find stretches of text that repeat a sequence of words over and over.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are the
same) that no neighbour extends, at least ``REPEATS`` periods and ``LEAST_WORDS``
words long.

Each text is read once, word by word. The earlier occurrences of a word lie on
diagonals, one for each distance (lag), and every diagonal that the word
continues grows by one; those that it doesn't continue end, and the ones that
grew long enough are emitted at once. Only diagonals that grow are held.

Of a word's earlier occurrences, only those that can lie on a run's diagonal are
visited: for each power of two ``s``, the nearest one that follows the same ``s``
words, if its lag is above ``s / 2`` and not above ``s``. Inside a run with
period ``q``, the nearest repeat of at least ``q`` words is always ``q`` words back,
so nothing is lost, and a word that fills a very long text costs no more than
others.

A null or empty text has no words and no runs. Repeated rows are judged each for
itself. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstat.llm.byte_words import BASE, WHOLE, Words, WordFinder, mixed, text_groups

REPEATS = 4
LEAST_WORDS = 6

Run = tuple[int, int, int]


def earlier_occurrences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(word, lag) of the occurrences that can lie on a run's diagonal, by word."""
    owner = words.owners()
    begin = words.first[owner]
    context, alive = words.hashes.copy(), np.arange(len(owner))
    longest = int(np.diff(words.first).max(initial=0))
    places, lags, size, factor = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 1, BASE
    while len(alive) and REPEATS * (size // 2 + 1) <= longest:
        keys = mixed(context[alive] + owner[alive].astype(np.uint64))
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        later, earlier = alive[order[1:][same]], alive[order[:-1][same]]
        fits = (later - earlier > size // 2) & (later - earlier <= size)
        places.append(later[fits])
        lags.append(later[fits] - earlier[fits])
        repeated = np.zeros(len(owner), bool)
        repeated[later] = repeated[earlier] = True
        alive = np.flatnonzero(repeated)
        alive = alive[alive - size >= begin[alive]]
        alive = alive[repeated[alive - size]]
        context[alive] = context[alive - size] * np.uint64(factor) + context[alive]
        size, factor = 2 * size, factor * factor % WHOLE
    place, lag = np.concatenate(places), np.concatenate(lags)
    order = np.argsort(place, kind="stable")
    return place[order], lag[order]


def ended_diagonals(places: list[int], lags: list[int]) -> Iterator[Run]:
    """(word after the last match, matches, lag) of each diagonal as soon as a word fails to continue it."""
    growing: dict[int, int] = {}
    current: dict[int, int] = {}
    now = -1
    for place, lag in zip(places, lags):
        if place != now:
            yield from ((now, length, ended) for ended, length in growing.items() if ended not in current)
            if place != now + 1:
                yield from ((now + 1, length, ended) for ended, length in current.items())
                current = {}
            growing, current, now = current, {}, place
        current[lag] = growing.get(lag, 0) + 1
    yield from ((now, length, ended) for ended, length in growing.items() if ended not in current)
    yield from ((now + 1, length, ended) for ended, length in current.items())


def runs_in(words: Words) -> list[list[Run]]:
    """(start, length, period) of every run of each text, by start, then period."""
    found: list[list[Run]] = [[] for _ in range(len(words.first) - 1)]
    runs = []
    places, lags = earlier_occurrences(words)
    for end, matches, lag in ended_diagonals(places.tolist(), lags.tolist()):
        length = matches + lag + (1 << (lag - 1).bit_length()) - 1
        if length >= max(LEAST_WORDS, REPEATS * lag):
            runs.append((end - length, length, lag))
    runs.sort()
    owners = np.searchsorted(words.first, [start for start, _, _ in runs], side="right") - 1
    for (start, length, lag), text in zip(runs, owners.tolist()):
        found[text].append((start - int(words.first[text]), length, lag))
    return found


def first_period_only(text: bytes, runs: list[Run]) -> bytes:
    """The text's words without those that any run holds after its first period, joined by single spaces."""
    words = text.split()
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = compress(words, kept)
    return b" ".join(words)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, start, length, period) of every run in ``documents`` (doc_id, text); words count from 0."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for part, texts in text_groups(batch.column("text")):
                found = runs_in(WordFinder().find(texts))
                owners = np.repeat(np.arange(part.start, part.stop), [len(runs) for runs in found])
                columns = np.array([run for runs in found for run in runs], np.int64).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(owners)), *(pa.array(c) for c in columns.T)],
                                                 names=["doc_id", "start", "length", "period"])

    return documents.select("doc_id", "text").mapInArrow(find, "doc_id long, start long, length long, period long")


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``documents``, all columns, with each run cut to its first period; texts without runs stay as they are."""
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            names = [f.name for f in row.type]
            column = row.field(names.index("text"))
            out = []
            for part, texts in text_groups(column):
                whole = column[part.start : part.stop].cast(pa.binary()).to_pylist()
                out += [first_period_only(text, runs) if runs else kept
                        for text, runs, kept in zip(texts, runs_in(WordFinder().find(texts)), whole)]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()).cast(pa.string()) if n == "text" else row.field(k)
                                              for k, n in enumerate(names)], names=names)

    columns = F.struct(*(F.col(f"`{c}`") for c in documents.columns))
    return documents.select(columns.alias("row")).mapInArrow(collapse, documents.schema)


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document: its runs, the longest one, and SHA-256 digests of all runs and of the text without them.

    Of equally long runs the first counts, then the one with the smaller period.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, texts in text_groups(batch.column("text")):
                for text, runs in zip(texts, runs_in(WordFinder().find(texts))):
                    start, length, period = max(runs, key=lambda run: run[1], default=(None, None, None))
                    listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
                    rows.append((len(runs), start, length, period, length and 1000 * length // period,
                                 hashlib.sha256(listed.encode()).hexdigest(),
                                 hashlib.sha256(first_period_only(text, runs)).hexdigest()))
            columns = list(zip(*rows)) or [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:5]),
                 *(pa.array(c, pa.string()) for c in columns[5:])],
                names=["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"])

    return documents.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
                "runs_sha256 string, collapsed_sha256 string")
