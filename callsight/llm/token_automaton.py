"""BPE by a deterministic automaton over tokens, for byte-level vocabularies with merges.

The automaton accepts a sequence of tokens exactly if BPE could have produced it. It starts
as one state from which every byte leads back to it. Each merge ``(u, v)``, taken in order,
changes it by one gadget: what follows ``u`` becomes a copy of its state without the arc
``v``, since BPE would have joined the two, and a new arc for the joined token leads to where
``v`` led. As a copy differs from its original by that one arc, a state is stored as its
original and the arcs that it lacks. These are few ranges once tokens are numbered so that
all tokens built on the same first part lie together.

A word is then encoded from left to right by following arcs. Exactly one path fits the
bytes up to any position, so the search visits no position twice, and its cost grows in
proportion to the length of the word. Decoding puts the labels of the arcs together.

Odd input: NULL and empty texts have no tokens and decode to an empty text. Each input row
gives one result row, also repeated ones; columns other than the id and the text are ignored.
"""

from __future__ import annotations

import json
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Remembered words per Python worker; the memory starts anew when it is full.
CACHE_WORDS = 400_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, the other bytes for the letters from code point 256 on.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class TokenAutomaton:
    """Encoder of words for one vocabulary.

    ``vocabulary`` gives the id of each token's bytes. ``merges`` are pairs of ids in order of
    priority. As training leaves them, each pair can occur and no two give the same token.
    """

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[int, int]]):
        n = max(vocabulary.values()) + 1
        self.labels = [b""] * n
        for label, token in vocabulary.items():
            self.labels[token] = label
        joined = [vocabulary[self.labels[u] + self.labels[v]] for u, v in merges]

        # Number the tokens so that all those built on v after a given merge follow v directly.
        built, distance, width = [1] * n, [0] * n, [0] * len(merges)
        for k in range(len(merges) - 1, -1, -1):
            (u, v), w = merges[k], joined[k]
            distance[w] = built[u]
            built[u] += built[w]
            width[k] = built[v]  # with w itself where a token joins its like: the leftmost two join first
        self.place, place = [-1] * n, 0
        merged = set(joined)
        for token in vocabulary.values():
            if token not in merged:
                self.place[token], place = place, place + built[token]
        for (u, _), w in zip(merges, joined):
            self.place[w] = self.place[u] + distance[w]

        # One gadget for each merge; state 0 lacks no arc.
        self.original, self.lacks, self.after = [-1], [(0, 0)], [0] * n
        for k, ((u, v), w) in enumerate(zip(merges, joined)):
            landing = self.after[v]
            self.original.append(self.after[u])
            self.lacks.append((self.place[v], self.place[v] + width[k]))
            self.after[u], self.after[w] = len(self.lacks) - 1, landing
        self.borders: list[array | None] = [None] * len(self.lacks)

        # Every beginning of a token, with the token's id if it is a whole one.
        self.beginnings: dict[bytes, int] = {}
        for label, token in vocabulary.items():
            for end in range(1, len(label)):
                self.beginnings.setdefault(label[:end], -1)
            self.beginnings[label] = token

    def _borders(self, state: int) -> array:
        """Sorted starts and ends of the ranges of tokens that may not follow in this state."""
        if self.borders[state] is None:
            ranges, at = [], state
            while at > 0:
                ranges.append(self.lacks[at])
                at = self.original[at]
            flat = array("i")
            for start, end in sorted(ranges):
                if flat and start <= flat[-1]:
                    flat[-1] = max(flat[-1], end)
                else:
                    flat.extend((start, end))
            self.borders[state] = flat
        return self.borders[state]

    def _tokens_at(self, word: bytes, start: int) -> list[int]:
        """Tokens that the word has from ``start`` on, the longest last."""
        found, find = [], self.beginnings.get
        for end in range(start + 1, len(word) + 1):
            token = find(word[start:end])
            if token is None:
                break
            if token >= 0:
                found.append(token)
        return found

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of a word, by the one path of arcs whose labels give it.

        The longest arc is tried first, and a dead end takes the search back. Only one path
        leads to each position, so none is visited twice.
        """
        ids, at, state = [], 0, 0
        untried: list[list[int]] = []
        fitting = self._tokens_at(word, 0)
        while at < len(word):
            borders = self.borders[state] or self._borders(state)
            while fitting and bisect_right(borders, self.place[fitting[-1]]) & 1:
                fitting.pop()
            if fitting:
                ids.append(fitting.pop())
                untried.append(fitting)
                at += len(self.labels[ids[-1]])
                fitting = self._tokens_at(word, at)
            else:
                at -= len(self.labels[ids.pop()])
                fitting = untried.pop()
            state = self.after[ids[-1]] if ids else 0
        return ids


def _vocabulary(parts: dict) -> tuple[dict[bytes, int], dict[str, int]]:
    """(id by bytes of each ordinary token, id by text of each special token) of a parsed definition."""
    letters = byte_letters()
    special = {token["content"]: token["id"] for token in parts["added_tokens"]}
    ordinary = {token: i for token, i in parts["model"]["vocab"].items() if token not in special}
    return {bytes(map(letters.__getitem__, token)): i for token, i in ordinary.items()}, special


def arc_labels(definition: str) -> dict[int, bytes]:
    """What each id stands for."""
    ordinary, special = _vocabulary(json.loads(definition))
    return {i: token for token, i in ordinary.items()} | {i: token.encode() for token, i in special.items()}


class TextEncoder(dict):
    """Encodes whole texts; as a dictionary it holds the ids of words met before, packed as 32-bit numbers."""

    def __init__(self, definition: str, special_as_text: bool = False):
        super().__init__()
        parts = json.loads(definition)
        vocabulary, special = _vocabulary(parts)
        ids = parts["model"]["vocab"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in parts["model"]["merges"]]
        self.automaton = TokenAutomaton(vocabulary, [(ids[u], ids[v]) for u, v in pairs])
        self.special = {} if special_as_text else special
        self.cut_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split if self.special else None
        self.pre_tokens = regex.compile(PATTERN).findall
        self.other_space = re.compile(r"[^\S \n]").search
        self.segments = re.compile(r"[ \n]*[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[ \n,.]|$)|[ \n]*[^ \n]+|[ \n]+").findall

    def __missing__(self, segment: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        words = [word.encode() for word in self.pre_tokens(segment)]
        ids = array("i", chain.from_iterable(map(self.automaton.encode_word, words))).tobytes()
        if len(segment) <= 64:
            self[segment] = ids
        return ids

    def _pack_ordinary(self, text: str) -> bytes:
        # A word with the spaces and line breaks before it is cut the same way in any text, also
        # without the comma or full stop behind it, so such segments can be remembered. Other
        # kinds of space could join a run; that is rare.
        segments = self.pre_tokens(text) if self.other_space(text) else self.segments(text)
        return b"".join(map(self.__getitem__, segments))

    def packed(self, text: str) -> bytes:
        """The ids of a text as 32-bit numbers; special tokens written in it get their own unless read as text."""
        if self.cut_special is None:
            return self._pack_ordinary(text)
        return b"".join([array("i", [self.special[part]]).tobytes() if i % 2 else self._pack_ordinary(part)
                         for i, part in enumerate(self.cut_special(text))])

    def encode(self, text: str) -> list[int]:
        """The same as a list."""
        return array("i", self.packed(text)).tolist()


_encoders: dict[tuple[str, bool], TextEncoder] = {}


def _encoder(definition: str, special_as_text: bool = False) -> TextEncoder:
    """This worker's encoder, kept between tasks."""
    key = (definition, special_as_text)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(definition, special_as_text)
    return _encoders[key]


def _definition(df: DataFrame, path: str):
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, tokenizer_path: str, special_as_text: bool = False, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, ids array<int>) of every whole text, in one pass without a shuffle.

    The vocabulary is read where the job is defined and travels with the tasks.
    """
    definition = _definition(docs, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value, special_as_text)
        for batch in batches:
            packed = [encoder.packed(text.as_py() or "") for text in batch.column("text")]
            ends = np.cumsum([0, *map(len, packed)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, ids, text) for rows of :func:`encode_texts`; bytes that are no text become U+FFFD."""
    definition = _definition(encoded, tokenizer_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = arc_labels(definition.value).__getitem__
        for batch in batches:
            lists = batch.column("ids")
            texts = [b"".join(map(label, ids.values.to_numpy().tolist() if ids.is_valid else [])).decode("utf-8", "replace")
                     for ids in lists]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(texts, pa.string())],
                                             names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
