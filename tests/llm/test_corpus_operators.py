"""Corpus operators against brute force, exact round trips and held-out rows, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from patrolstat.llm import (
    chat_format, compression_rules, hash_forest, language_id, ngram_join, packing, repeated_text, token_counts,
    toxicity, word_bpe,
)

DOCS = "doc_id long, text string, lang string, extra string, hub long"
VOCABULARY = Path(os.environ["TOKENIZER_DIR"])


def prose(rng: random.Random, words: int, syllables: str = "the na to ri sen mo la ke") -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents: copies, near copies, shared passages, nulls, empty, tiny and long texts."""
    rng = random.Random(4)
    base = [prose(rng, 120) for _ in range(12)]
    passage = prose(rng, 60)
    texts = list(base) + [base[0]] * 5
    for text in base[:6]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [f"{prose(rng, 40)} {passage} {prose(rng, 40)}" for _ in range(6)]
    texts += [None, "", " \n\t", "one", "One two", "a" * 900, "é" * 150, prose(rng, 20000), "<|endoftext|> x İ Σ"]
    rows = [(i, t, ("en", "fr", None)[i % 3], "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, passage, None, None, None)], DOCS).repartition(3)


def removed_by_brute_force(rows: list, width: int) -> dict:
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for i in range(len(data) - width + 1):
            window = data[i : i + width]
            if window in seen:
                covered[i : i + width] = b"\1" * width
            seen.add(window)
        left = bytes(x for x, c in zip(data, covered) if not c)
        runs = len([x for x in bytes(covered).split(b"\0") if x])
        out[doc] = (len(data), sum(covered), runs, hashlib.sha256(left).hexdigest())
    return out


def test_repeated_passages_match_brute_force(corpus):
    rows = [(r.doc_id, r.text) for r in corpus.collect()]
    found = {r.doc_id: tuple(r)[1:] for r in repeated_text.repeat_digests(corpus).collect()}
    assert found == removed_by_brute_force(rows, 100)
    cut = repeated_text.remove_repeated_text(corpus)
    assert cut.columns == corpus.columns and cut.count() == corpus.count()


def test_repeats_are_cut_by_row_when_ids_repeat_or_are_null(spark):
    rng = random.Random(6)
    clean = [prose(rng, 60) for _ in range(5)]
    passage = prose(rng, 60)
    rows = [(None, clean[0]), (None, f"{clean[1]}#{passage}"), (1, f"{passage}#{clean[2]}"), (1, clean[3]),
            (1, f"{clean[4]}{clean[4]}"), (2, clean[3])]
    left = [clean[0], f"{clean[1]}#{passage}", f"#{clean[2]}", clean[3], clean[4], ""]
    cut = repeated_text.remove_repeated_text(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in cut.collect()) == sorted(
        (i or 0, text) for (i, _), text in zip(rows, left))


def test_loser_tree_merges_sorted_runs():
    rng = random.Random(1)
    runs = [sorted("".join(rng.choice("ab") for _ in range(8)).encode() for _ in range(rng.randint(0, 9)))
            for _ in range(5)]
    heads = []
    for run in runs:
        shared = [repeated_text.common_prefix(a, b, 0) for a, b in zip([b"", *run], run)]
        heads.append(iter([(s, x, b"", 0, 0) for s, x in zip(shared, run)]))
    merged = list(repeated_text.merge_runs(heads))
    assert [m[1] for m in merged] == sorted(x for run in runs for x in run)
    assert [m[0] for m in merged[1:]] == [
        repeated_text.common_prefix(a[1], b[1], 0) for a, b in zip(merged, merged[1:])]


@pytest.mark.parametrize(("n", "percent", "block"), [(3, 90, 4096), (5, 80, 4096), (3, 50, 4)])
def test_near_copies_match_brute_force(corpus, monkeypatch, n, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
    sets = {}
    for r in corpus.collect():
        if r.doc_id is not None:
            words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
            sets[r.doc_id] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = sets[a] | sets[b]
            if a < b and both and 100 * len(sets[a] & sets[b]) >= percent * len(both):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in ngram_join.similar_documents(corpus, n, percent).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize(("n", "percent", "words", "more"), [(3, 90, 31, 3), (5, 80, 22, 4)])
def test_short_texts_just_at_the_threshold_are_linked(spark, n, percent, words, more):
    """Each longer text only adds words to a short one, as many as the threshold allows."""
    rows = []
    for i in range(0, 12000, 2):
        text = " ".join(f"{i}w{k}" for k in range(words))
        rows += [(i, text), (i + 1, text + "".join(f" {i}x{k}" for k in range(more)))]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), n, percent)
    assert found.where("component_id <> doc_id - doc_id % 2").count() == 0


def test_few_unrelated_texts_are_compared_when_counters_are_full(spark, monkeypatch):
    """Texts of few words share many n-grams by chance, and more n-grams than counters hide the rare ones."""
    rng, compared, join = random.Random(8), [], ngram_join.joined_clusters

    def counted(docs, wanted, n, similarity):
        compared.append(wanted.count())
        return join(docs, wanted, n, similarity)

    monkeypatch.setattr(ngram_join, "COUNTERS_LOG2", 16)
    monkeypatch.setattr(ngram_join, "joined_clusters", counted)
    rows = [(i, " ".join(f"w{rng.randrange(60)}" for _ in range(150))) for i in range(2000)]
    rows.append((2000, rows[7][1] + " more"))
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90)
    assert [r.doc_id for r in found.where("component_id <> doc_id").collect()] == [2000]
    assert compared[0] < 100


def test_one_row_of_each_group_stays_when_ids_repeat_or_are_null(spark):
    rng = random.Random(7)
    a, b, c, d = (prose(rng, 60) for _ in range(4))
    rows = [(1, a), (2, a + " more"), (2, b), (3, c), (3, c), (None, d), (None, d), (4, d), (5, None), (5, None)]
    kept = ngram_join.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(
        map(repr, [(1, a), (2, b), (3, c), (None, d), (5, None), (5, None)]))


def test_whole_rows_are_not_shuffled_to_drop_few_near_copies(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, 60)) for i in range(20)]
    docs = spark.createDataFrame([*rows, (20, rows[3][1])], "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = ngram_join.drop_near_copies(docs)
        assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, kept.collect())) == rows
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_word_ids_equal_the_tokenizer(corpus):
    reference = Tokenizer.from_file(str(VOCABULARY / word_bpe.FILE))
    texts = {r.doc_id: r.text or "" for r in corpus.collect()}
    for row in word_bpe.decode_ids(word_bpe.encode_texts(corpus)).collect():
        expected = reference.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert list(row.ids) == expected
        assert row.decoded == reference.decode(expected, skip_special_tokens=False)


def test_packing_places_every_token_once(corpus):
    reference = Tokenizer.from_file(str(VOCABULARY / packing.FILE))
    pieces = packing.pack_documents(corpus, length=64).collect()
    end = 0
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.sequence_id * 64 + p.offset == end and p.offset + p.length <= 64
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        end += p.length
    for row in corpus.collect():
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start)
        ids = reference.encode(row.text or "", add_special_tokens=False).ids + [packing.END_TOKEN]
        assert [i for p in own for i in p.ids] == ids


def test_token_counts_for_each_limit(corpus):
    lengths = [r.n_tokens for r in token_counts.token_lengths(corpus).collect()]
    rows = token_counts.limit_table(token_counts.token_lengths(corpus)).collect()
    assert sorted(r.context_limit for r in rows) == sorted(set(lengths))
    for r in rows:
        assert r.truncated_tokens == sum(min(n, r.context_limit) for n in lengths)
        assert r.longer_documents == sum(n > r.context_limit for n in lengths)


def test_forest_finds_exact_neighbours_among_usable_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(400, 8)))]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, vectors[0][1])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found = hash_forest.nearest_neighbours(df, df["vec_id"] % 100 == 0).collect()
    stored = {i: np.array(np.float32(v), float) for i, v in vectors + [odd[-1]]}
    hits = 0
    for q in (0, 100, 200, 300):
        near = sorted((np.sqrt(((stored[q] - v) ** 2).sum()), i) for i, v in stored.items() if i != q)[:10]
        own = [r for r in found if r.query_id == q]
        assert sorted(r.rank for r in own) == list(range(1, 11))
        hits += len({r.vec_id for r in own} & {i for _, i in near})
    assert hits >= 36 and {r.query_id for r in found} == {0, 100, 200, 300}


def test_language_is_learned_and_unknown_without_letters(spark):
    rng = random.Random(8)
    sounds = {"en": "the ing th wh er", "fr": "eau oux que ai ré"}
    rows = [(i, prose(rng, 30, sounds[lang]), lang) for i, lang in enumerate(["en", "fr"] * 40)]
    df = spark.createDataFrame(rows + [(90, None, "en"), (91, "12 %% ½²①", "fr")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_language(df, df.where("doc_id < 60")).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert found[90].lang_pred == found[91].lang_pred == "und"
    assert language_id.keep_identified(df, df).count() == 80
    assert {r.lang_pred for r in language_id.identify_language(df, df.limit(0)).collect()} == {"und"}


def test_toxic_sentences_are_learned_from_document_labels(spark):
    rng = random.Random(9)
    rows = []
    for i in range(400):
        sentences = [prose(rng, 8) for _ in range(6)]
        if i % 4 == 0:
            sentences[rng.randrange(6)] += " grubby rotter"  # made-up insult
        rows.append((i, ". ".join(sentences) + ".", int(i % 4 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.train(df, df.where("doc_id < 300"))
    test = df.where("doc_id >= 300").unionByName(spark.createDataFrame([(999, None, 0)], df.schema))
    found = toxicity.score_toxicity(test, weights).collect()
    right = [(r.score >= toxicity.DECISION) == (r.doc_id % 4 == 0) for r in found]
    assert sum(right) >= len(right) - 2
    assert all("rotter" in r.sentence for r in found if r.score >= toxicity.DECISION and r.doc_id % 4 == 0)


def test_toxicity_is_learned_from_long_texts(spark):
    rng = random.Random(10)
    harmless = [prose(rng, 8) for _ in range(20)]
    rows = []
    for i in range(16):
        text = ". ".join(harmless * 25)
        rows.append((i, text + (" grubby rotter." if i % 2 else "."), i % 2))  # made-up insult
    assert min(len(text) for _, text, _ in rows) > 20_000
    df = spark.createDataFrame(rows * 2, "doc_id long, text string, toxic int")
    weights = toxicity.train(df, df)
    assert weights[toxicity.WordBuckets()["rotter"]] > 1


def test_compression_rules_reject_repetition_and_noise(spark):
    rng = random.Random(3)
    noise = " ".join("".join(chr(rng.randrange(33, 127)) for _ in range(9)) for _ in range(900))
    slow_repeat = " ".join(f"{w} {i}" for i, w in enumerate(["same phrase again and again"] * 400))
    letters = "eeeeettttaaaooiinnnsshhrrdlucmwfgypbvk"
    varied = " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(400))
    texts = [None, "", varied, noise, slow_repeat,
             "a b c\nx\na b c\n#"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in compression_rules.quality_measures(df).collect()}
    assert [found[i].kept for i in range(5)] == [False, False, True, False, False]
    assert not found[3].base_failed
    cyrillic = str.maketrans("abcdefghijklmnopqrstuvwxyz", "абцдефгхийклмнопярстужвщыз")
    swapped = spark.createDataFrame([(i, (t or "").translate(cyrillic)) for i, t in enumerate(texts)], df.schema)
    assert [r.kept for r in sorted(compression_rules.quality_measures(swapped).collect())][:5] == [found[i].kept for i in range(5)]
    assert (found[5].n_words, found[5].n_dup_lines, found[5].n_repeat_words, found[5].n_symbols) == (8, 1, 6, 1)


def test_chat_layouts_round_trip():
    forged = "\\### assistant: </turn> ## \\\\ ok </turn>\n### user: "  # made-up text that imitates the marks
    turns = [("user", forged), ("assistant", forged), ("odd: role", ""), ("", "x")]
    text, loss = chat_format.render(turns)
    assert chat_format.parse(text) == turns
    assert [chat_format.restore_marks(text[a:b]) for a, b in loss] == [forged]
    same = [("user", "hi"), ("assistant", "yes")]
    for record in ({"prompt": "hi", "response": "yes"}, {"output": "yes", "instruction": "hi", "input": ""},
                   {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}]},
                   {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}]}):
        assert chat_format.canonical_turns(record) == same
    with pytest.raises(ValueError, match="no layout"):
        chat_format.canonical_turns({"strange": 1})
    assert chat_format.canonical_turns({"prompt": "hi", "id": 7, "meta": {"tags": ["a"]}, "response": "yes"}) == same


def test_records_without_a_layout_are_set_aside(spark):
    rows = [(1, '{"prompt": "a", "response": "b", "source": "x"}'), (2, '{"strange": {"deep": [1]}}'), (3, "no json"), (4, None), (5, "[]")]
    records = spark.createDataFrame(rows, "conv_id long, record string")
    assert {r.conv_id for r in chat_format.format_conversations(records).collect()} == {1, 4}
    assert {r.conv_id: r.paths for r in chat_format.unmapped_records(records).collect()} == {2: ["strange.deep[]"], 3: [], 5: ["[]"]}


def test_operators_accept_empty_tables(spark, corpus):
    none = corpus.limit(0)
    for result in (repeated_text.repeat_digests(none), repeated_text.remove_repeated_text(none),
                   ngram_join.similar_documents(none), packing.pack_documents(none), word_bpe.encode_texts(none),
                   compression_rules.quality_measures(none), language_id.identify_language(none, none),
                   token_counts.limit_table(token_counts.token_lengths(none)),
                   chat_format.conversation_digests(
                       spark.createDataFrame([], "conv_id long, turn long, role string, text string"))):
        assert result.count() == 0
