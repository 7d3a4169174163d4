"""Byte-pair encoding of words through a trie of their prefixes.

The greedy merges of BPE have a useful property: the encoding of a word is
the encoding of the word without its last token, plus that token. So every
prefix is described by its last token alone. The distinct words of a batch,
sorted, are a trie laid out in depth-first order; each new node tries the
tokens that end there and takes the one that may follow the last token of the
prefix before it. Prefixes that words share are encoded once, and a word's
ids are read by walking back from its node.

The vocabulary comes from a tokenizer file for words with an end-of-word
suffix; normalisation and the split into words are that file's own. Each task
remembers the ids of the space-separated pieces it has met.

Null and empty texts have no ids. Special tokens written in a text get their
own id, as the tokenizer gives them. Decoding joins the tokens with spaces.

Repeated rows are encoded each on its own. An empty table gives an empty result.
"""

from __future__ import annotations

import gc
import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patrolstat.sources.tables import read_table

FILE = "word_bpe_49k.json"
SUFFIX = "</w>"
LAST = 0x10000
NEVER = 1 << 40
# Most bytes of pieces, with their ids, that a task remembers; each piece also counts ENTRY_BYTES for its objects.
REMEMBERED_BYTES = 150_000_000
ENTRY_BYTES = 150
# Visible ASCII and Latin letters: lower-casing is all that normalisation does to them.
PLAIN = re.compile("[!-~À-ɏ]+")
# Byte-level vocabularies write bytes without a visible Latin-1 character as code points from 256 on.
HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
BYTE_SYMBOLS = {b: 256 + i for i, b in enumerate(HIDDEN)}


class MergeRules:
    """Vocabulary and merges of a tokenizer file, and which token may follow which.

    A word is a string of symbols; its last symbol is shifted by ``LAST``, so
    an end of a word never equals the same letter inside one.
    """

    def __init__(self, definition: dict):
        model = definition["model"]
        self.ids = {self.symbols(token): i for token, i in model["vocab"].items()}
        self.text = {i: token for token, i in self.ids.items()}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            one, two, both = (model["vocab"][t] for t in (left, right, left + right))
            self.merges.setdefault((one, two), (rank, both))
        self.steps: dict[int, list[tuple[int, int, int]]] = {}
        self.follows: dict[tuple[int, int], bool] = {}

    @staticmethod
    def symbols(token: str) -> str:
        if token.endswith(SUFFIX) and len(token) > len(SUFFIX):
            token = token[: -len(SUFFIX)]
            return token[:-1] + chr(ord(token[-1]) + LAST)
        return token

    def merging(self, token: int) -> list[tuple[int, int, int]]:
        """How a token's symbols merge: after each step its first and last piece and the rank of the next merge.

        The lowest rank goes first, the leftmost among equals. ``NEVER`` ends the steps.
        """
        steps = self.steps.get(token)
        if steps is None:
            ids, steps = [self.ids[s] for s in self.text[token]], []
            while len(ids) > 1:
                ranks = [self.merges.get(pair, (NEVER, 0)) for pair in zip(ids, ids[1:])]
                best = min(ranks)
                steps.append((ids[0], ids[-1], best[0]))
                if best[0] == NEVER:
                    break
                at = ranks.index(best)
                ids[at : at + 2] = [best[1]]
            else:
                steps.append((ids[0], ids[0], NEVER))
            self.steps[token] = steps
        return steps

    def may_follow(self, before: int, token: int) -> bool:
        """Whether ``token`` arises at all and stays apart from the token ``before`` it (-1: starts a word).

        Both tokens' merges are replayed side by side; they stay apart unless
        the pieces that meet between them merge first.
        """
        known = self.follows.get((before, token))
        if known is None:
            right = self.merging(token)
            known = right[-1][0] == token
            if before >= 0 and known:
                left, i, j = self.merging(before), 0, 0
                while known and (i < len(left) - 1 or j < len(right) - 1):
                    known = not self.joins(left[i], right[j])
                    if left[i][2] <= right[j][2]:
                        i += 1
                    else:
                        j += 1
                known = known and not self.joins(left[-1], right[-1])
            self.follows[before, token] = known
        return known

    def joins(self, left: tuple[int, int, int], right: tuple[int, int, int]) -> bool:
        rank = self.merges.get((left[1], right[0]), (NEVER, 0))[0]
        return rank < left[2] and rank <= right[2] and rank < NEVER


def encode_sorted(words: list[str], rules: MergeRules) -> list[bytes]:
    """Token ids, as little-endian 32-bit integers, of sorted distinct words, visited as the trie of their prefixes, depth first.

    The path from the root holds, for every prefix of the current word, its
    last token and where that token starts. The next word keeps the path of
    the prefix it shares and extends it. Only one token can end a prefix, so
    the shortest ones are tried first.
    """
    out = []
    token, start, previous = [-1], [0], ""
    ids, follows = rules.ids, rules.follows
    for word in words:
        shared = 0
        for a, b in zip(previous, word):
            if a != b:
                break
            shared += 1
        del token[shared + 1 :], start[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            for at in range(end - 1, -1, -1):
                found = ids.get(word[at:end])
                if found is not None:
                    fits = follows.get((token[at], found))
                    if fits or fits is None and rules.may_follow(token[at], found):
                        token.append(found)
                        start.append(at)
                        break
            else:
                raise ValueError(f"no token ends {word[:end]!r}")
        own, at = [], len(word)
        while at:
            own.append(token[at])
            at = start[at]
        out.append(array("i", own[::-1]).tobytes())
        previous = word
    return out


class PieceEncoder:
    """Token ids of pieces of text between spaces, as little-endian 32-bit integers."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = {t["content"]: array("i", [t["id"]]).tobytes() for t in parsed["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.word = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.rules = MergeRules(parsed)
        self.known: dict[bytes, bytes] = {}
        self.size = 0

    def words(self, piece: str) -> list[str]:
        """The words of a piece in the vocabulary's symbols, the last one of each shifted."""
        if PLAIN.fullmatch(piece):
            found = self.word.findall(piece.lower())
            if not piece.isascii():
                found = [w.encode().decode("latin-1").translate(BYTE_SYMBOLS) for w in found]
        else:
            normal = self.tokenizer.normalizer.normalize_str(piece)
            found = [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        return [w[:-1] + chr(ord(w[-1]) + LAST) for w in found]

    def parts(self, piece: str) -> list[str]:
        """The words of a piece and the special tokens between them."""
        if "<" not in piece:
            return self.words(piece)
        out: list[str] = []
        for part in self.marks.split(piece):
            out += [part] if part in self.special else self.words(part) if part else []
        return out

    def learn(self, pieces: set[bytes]) -> None:
        """Encode the pieces not met before."""
        if self.size > REMEMBERED_BYTES:
            self.known.clear()
            self.size = 0
        new = {piece: self.parts(piece.decode("utf-8", "surrogatepass")) for piece in pieces.difference(self.known)}
        words = sorted(set(chain.from_iterable(new.values())).difference(self.special))
        ids = self.special | dict(zip(words, encode_sorted(words, self.rules)))
        for piece, parts in new.items():
            found = self.known[piece] = ids[parts[0]] if len(parts) == 1 else b"".join([ids[part] for part in parts])
            self.size += len(piece) + len(found) + ENTRY_BYTES

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
        self.learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


def id_lists(rows: list[bytes]) -> pa.Array:
    """Lists of 32-bit ids from their bytes."""
    offsets = np.cumsum([0] + [len(r) // 4 for r in rows])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(rows), "<i4")))


def read_definition(spark: SparkSession, path: str | None):
    """The tokenizer file at ``path`` (default: in the folder TOKENIZER_DIR names), as a broadcast."""
    return spark.sparkContext.broadcast(Path(path or Path(os.environ["TOKENIZER_DIR"]) / FILE).read_text())


def encode_texts(documents: DataFrame, tokenizer_file: str | None = None, slice_rows: int = 1000) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text."""
    definition = read_definition(documents.sparkSession, tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # Many small lists and no cycles: collections would take a third of the time.
        encoder = PieceEncoder(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, slice_rows):
                part = batch.slice(at, slice_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), id_lists(encoder.encode(part.column("text").to_pylist()))],
                    names=["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_file: str | None = None, slice_rows: int = 1000) -> DataFrame:
    """``encoded`` (doc_id, ids) with the decoded text: all tokens, special ones too, joined by spaces."""
    definition = read_definition(encoded.sparkSession, tokenizer_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed = json.loads(definition.value)
        names = {i: t for t, i in parsed["model"]["vocab"].items()}
        names |= {t["id"]: t["content"] for t in parsed["added_tokens"]}
        token = np.array([names.get(i, "") for i in range(max(names) + 1)], object)
        for batch in batches:
            for at in range(0, batch.num_rows, slice_rows):
                part = batch.slice(at, slice_rows)
                ids = part.column("ids")
                words = token[ids.flatten().to_numpy()].tolist()
                ends = np.cumsum(ids.value_lengths().to_numpy()).tolist()
                texts = [" ".join(words[a:b]) for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded string")


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    coded = decode_ids(encode_texts(read_table(spark, data_dir, "documents")))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
