"""Shared passages, periodic runs and lexical search against brute force, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from patrolstat.llm import lexical_search, periodic_runs, shared_passages
from patrolstat.llm.byte_words import WordFinder, sequence_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, owner string, spans long, row string, id long"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents with shared and repeated passages, odd white space, nulls and repeated rows."""
    rng = random.Random(11)

    def prose(words: int, vocabulary: int = 400) -> str:
        return rng.choice((" ", "\n", "\t ")).join(f"w{int(rng.random() ** 2 * vocabulary)}é" for _ in range(words))

    passages = [prose(n) for n in (12, 13, 14, 40)]
    texts = [prose(rng.randint(1, 300)) for _ in range(30)]
    texts += [f"{prose(20)} {p} {prose(9)} {rng.choice(passages)}" for p in passages * 4]
    texts += [texts[3]] * 4 + [None, "", " \t", "one", "A-b a_B İx ß\x00y", "  \x1c x", prose(30000, 90), "ha " * 3000]
    texts += ["".join(rng.choice("ab") + " " for _ in range(n)) for n in (40, 90, 200, 700)]
    texts += [" ".join(f"p{i % q}" if i % 97 else f"x{i}" for i in range(n)) for q, n in ((1, 300), (7, 400), (16, 900), (33, 500))]
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = [(order[i], t, "x", 1, "y", 2) for i, t in enumerate(texts)]
    rows += [(None, texts[33], None, None, None, None), rows[5], (rows[6][0], texts[35], "x", 1, "y", 2)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_words_and_sequences_are_told_apart():
    texts = ["a b", "ab", "", "b a", "é x\n\nx é", "A b"]
    found = WordFinder().find([t.encode() for t in texts])
    words = [w for t in texts for w in t.split()]
    assert found.first.tolist() == [0, 2, 3, 3, 5, 9, 11]
    assert len(set(zip(words, found.hashes.tolist()))) == len(set(words)) == len(set(found.hashes.tolist()))
    for n in range(1, 8):
        triples = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        assert len(set(zip(triples, sequence_hashes(found.hashes, n).tolist()))) == len(set(triples))


def kept_by_brute_force(rows: list, length: int) -> Counter:
    least: dict[tuple, int] = {}
    split = [(-1 if r.doc_id is None else r.doc_id, WORD.findall(r.text or "")) for r in rows]
    for doc, words in split:
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            least[window] = min(least.get(window, doc), doc)
    out: Counter = Counter()
    for doc, words in split:
        kept = [True] * len(words)
        for i in range(len(words) - length + 1):
            if least[tuple(words[i : i + length])] < doc:
                kept[i : i + length] = [False] * length
        left = [w for w, k in zip(words, kept) if k]
        out[doc, len(words), len(words) - len(left), digest(" ".join(left))] += 1
    return out


@pytest.mark.parametrize("length", [13, 3])
def test_shared_passages_match_brute_force(corpus, length):
    found = shared_passages.passage_digests(corpus, length).collect()
    assert Counter((-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept_sha256)
                   for r in found) == kept_by_brute_force(corpus.collect(), length)
    assert all((r.n_passages > 0) == (r.n_removed > 0) for r in found)


def test_shared_passages_settled_in_small_steps(corpus, monkeypatch):
    monkeypatch.setattr(shared_passages, "FLUSH_MATCHES", 50)
    found = shared_passages.passage_digests(corpus).collect()
    assert sum(r.n_removed for r in found) == sum(k[2] * n for k, n in kept_by_brute_force(corpus.collect(), 13).items())


def test_cut_documents_keep_their_columns(corpus):
    cut = shared_passages.remove_shared_passages(corpus)
    assert cut.schema == corpus.schema
    expected = Counter({(k[0], k[3]): 0 for k in kept_by_brute_force(corpus.collect(), 13)})
    for r in cut.collect():
        expected[-1 if r.doc_id is None else r.doc_id, digest(" ".join(WORD.findall(r.text or "")))] += 1
    assert all(expected.values()) and sum(expected.values()) == corpus.count()
    assert cut.where("text IS NULL").count() == 1


def runs_by_brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - at + q >= max(6, 4 * q):
                found.setdefault((at, end - at + q), q)
            at = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def test_runs_match_brute_force(corpus):
    found = Counter()
    for r in periodic_runs.run_digests(corpus).collect():
        found[tuple(r)] += 1
    listed = {tuple(r) for r in periodic_runs.periodic_runs(corpus).collect()}
    expected, runs_expected = Counter(), set()
    for r in corpus.collect():
        words = WORD.findall(r.text or "")
        runs = runs_by_brute_force(words) if len(words) < 5000 else []
        if len(words) >= 5000:
            continue
        runs_expected |= {(r.doc_id, *run) for run in runs}
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        best = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None))
        expected[r.doc_id, len(runs), *best, best[0] is not None and 1000 * best[1] // best[2] or None,
                 digest("".join(f"{a},{b},{c}\n" for a, b, c in runs)),
                 digest(" ".join(w for i, w in enumerate(words) if i not in dropped))] += 1
    assert len(runs_expected) > 40 and runs_expected <= listed
    assert not expected - found and sum((found - expected).values()) == 1


def test_runs_are_cut_to_one_period(spark):
    rows = [(1, "x " + "a b c " * 5 + "y", 1), (2, "a  a", None), (3, None, 2), (4, "no " * 6, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    assert {r.doc_id: r.text for r in periodic_runs.collapse_runs(docs).collect()} == {
        1: "x a b c y", 2: "a  a", 3: None, 4: "no"}


def ranked_by_brute_force(docs: list, queries: dict, k: int) -> set:
    def terms(text: str | None) -> list[str]:
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]

    counts = [(-1 if r.doc_id is None else r.doc_id, Counter(terms(r.text))) for r in docs]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    out = set()
    for item, text in queries.items():
        asked = set(terms(text))
        holders = {t: sum(t in c for _, c in counts) for t in asked}
        scores = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 20 * m)) for t in asked if c[t])
            scores.append((-score, doc))
        out |= {(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:k]) if s}
    return out


def test_search_matches_brute_force(spark, corpus, monkeypatch):
    queries = {1: "w1é W2é w300é w301é\tw7é", 2: "one", 3: "HA ha a B", 4: "İx ß unknown", 5: None, 6: "???", None: "p1 p5 x97"}
    asked = spark.createDataFrame([*queries.items(), (3, "ha"), (1, "w1é")], "item_id long, text string")
    for k, queries_at_once in ((50, 2048), (3, 2)):
        monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", queries_at_once)
        found = lexical_search.search_documents(corpus, asked, k).collect()
        assert {(r.item_id, r.rank, -1 if r.doc_id is None else r.doc_id, r.score)
                for r in found} == ranked_by_brute_force(corpus.collect(), queries, k)


def test_empty_tables(spark, corpus):
    none = corpus.limit(0)
    items = spark.createDataFrame([(1, "w1é")], "item_id long, text string")
    for result in (shared_passages.passage_digests(none), shared_passages.remove_shared_passages(none),
                   periodic_runs.run_digests(none), periodic_runs.periodic_runs(none), periodic_runs.collapse_runs(none),
                   lexical_search.search_documents(none, items), lexical_search.search_documents(corpus, items.limit(0))):
        assert result.count() == 0
