"""Byte-level BPE encoding and decoding with a published vocabulary.

A text is cut into pre-tokens by the vocabulary's split pattern. A pre-token that is
itself in the vocabulary is found by a minimal perfect hash, a table with exactly one
slot per entry. Any other is merged from its bytes: a heap holds the mergeable
neighbours by rank, over bytes linked to the next and the previous one.

Odd input: NULL and empty texts have no tokens and decode to nothing. Each input row
gives one result row.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Cached words per Python worker; the cache starts anew when it is full.
CACHE_WORDS = 800_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens in order of rank from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """A minimal perfect hash over the vocabulary: each token has a slot of its own.

    Tokens fall into buckets of about two. From the largest bucket on, each gets the
    first seed that sends its tokens to free slots; buckets of one token take the
    slots that are left, and store the slot itself.
    """

    def __init__(self, tokens: list[bytes]):
        n = len(tokens)
        self.tokens, self.n_buckets = tokens, n // 2 + 1
        buckets: dict[int, list[int]] = {}
        for rank, token in enumerate(tokens):
            buckets.setdefault(xxhash.xxh3_64_intdigest(token) % self.n_buckets, []).append(rank)
        self.seeds = [0] * self.n_buckets
        self.slots = [-1] * n
        free = None
        for bucket, ranks in sorted(buckets.items(), key=lambda item: -len(item[1])):
            if len(ranks) == 1:
                free = free or [slot for slot in range(n) if self.slots[slot] < 0]
                slot = free.pop()
                self.seeds[bucket], self.slots[slot] = -slot - 1, ranks[0]
                continue
            seed = 1
            while True:
                slots = {xxhash.xxh3_64_intdigest(tokens[rank], seed) % n for rank in ranks}
                if len(slots) == len(ranks) and all(self.slots[slot] < 0 for slot in slots):
                    break
                seed += 1
            self.seeds[bucket] = seed
            for rank in ranks:
                self.slots[xxhash.xxh3_64_intdigest(tokens[rank], seed) % n] = rank

    def rank(self, token: bytes) -> int:
        """The token's rank, or -1 if it is not in the vocabulary."""
        seed = self.seeds[xxhash.xxh3_64_intdigest(token) % self.n_buckets]
        slot = -seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(token, seed) % len(self.slots)
        rank = self.slots[slot]
        return rank if self.tokens[rank] == token else -1


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a word outside the vocabulary: always merge the pair of lowest rank, leftmost first."""
    n, get = len(word), ranks.get
    ends = list(range(1, n + 1))  # the piece that starts at i ends before ends[i]; 0 once it is merged away
    before = list(range(-1, n))
    heap = [(rank, i, i + 1, i + 2) for i in range(n - 1) if (rank := get(word[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, left, middle, end = heapq.heappop(heap)
        if ends[left] != middle or ends[middle] != end:
            continue  # one of the two has been merged with another piece
        ends[left], ends[middle] = end, 0
        if end < n:
            before[end] = left
            if (rank := get(word[left:ends[end]])) is not None:
                heapq.heappush(heap, (rank, left, end, ends[end]))
        if left:
            start = before[left]
            if (rank := get(word[start:end])) is not None:
                heapq.heappush(heap, (rank, start, left, end))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i:ends[i]]])
        i = ends[i]
    return ids


class ByteBpe:
    """Encoder and decoder for one vocabulary; each Python worker builds its own."""

    def __init__(self, tokens: list[bytes], pattern: str = PATTERN):
        self.tokens, self.rank = tokens, PerfectHash(tokens).rank
        self.merges = {token: rank for rank, token in enumerate(tokens)}
        self.split = regex.compile(pattern).findall
        self.space_then_space = re.compile(r" \s").search
        self.cache = _Words(self._encode_word)

    def _encode_word(self, text: str) -> tuple[int, ...]:
        ids: list[int] = []
        for part in self.split(text):
            word = part.encode()
            rank = self.rank(word)
            ids += [rank] if rank >= 0 else merge_bytes(word, self.merges)
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """Token ids of the text, without special tokens.

        No pre-token of the pattern reaches over a single space into the word before
        it, so words are encoded one by one, with the space in front, and remembered.
        Runs of white space do join; a text with any is cut by the pattern alone.
        """
        if not text:
            return []
        if self.space_then_space(text) or text[-1] == " ":
            words = self.split(text)
        else:
            first, *rest = text.split(" ")
            words = [first, *[" " + word for word in rest]]
        return list(chain.from_iterable(map(self.cache.__getitem__, words)))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


class _Words(dict):
    """Ids by word, encoded at first use, for a bounded number of words."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHE_WORDS:
            self.clear()
        ids = self.encode(word)
        if len(word) <= 64:
            self[word] = ids
        return ids


_encoders: dict[bytes, ByteBpe] = {}


def encoder(tokens: list[bytes]) -> ByteBpe:
    """This worker's encoder for a vocabulary, kept between tasks."""
    key = hashlib.sha256(b"\0".join(tokens)).digest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = ByteBpe(tokens)
    return _encoders[key]


def _with_exact_ids(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Ids as text: pandas would round large ones in a batch where another is missing."""
    return docs.select(F.col(id_col).cast("long").cast("string").alias("doc_id"), F.col(text_col).alias("text"))


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids array<int>) for every whole text, in one pass without a shuffle.

    The vocabulary is read where the job is defined and travels with the tasks, so
    workers need no copy of the file.
    """
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = encoder(tokens.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "ids": [np.array(bpe.encode(text or ""), np.int32) for text in batch["text"]]})

    return _with_exact_ids(docs, id_col, text_col).mapInPandas(encode, "doc_id string, ids array<int>").withColumn(
        "doc_id", F.col("doc_id").cast("long"))


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, bytes binary) from the rows of ``encode_texts``."""
    tokens = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = tokens.value
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "bytes": [b"".join(map(words.__getitem__, ids)) for ids in batch["ids"]]})

    return _with_exact_ids(encoded, "doc_id", "ids").withColumnRenamed("text", "ids").mapInPandas(
        decode, "doc_id string, bytes binary").withColumn("doc_id", F.col("doc_id").cast("long"))


def token_digests(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count and digests of each text's ids and of the bytes they decode to.

    Two runs over a corpus agree exactly if these rows do; a text has survived the
    round trip if ``decoded_sha256`` is the digest of its UTF-8 bytes.
    """
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = encoder(tokens.value)
        decimal = [str(i) for i in range(len(bpe.tokens))].__getitem__
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = bpe.encode(text or "")
                rows.append((len(ids), hashlib.sha256(",".join(map(decimal, ids)).encode()).hexdigest(),
                             hashlib.sha256(bpe.decode(ids)).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"])
            yield out

    return _with_exact_ids(docs, id_col, text_col).mapInPandas(
        digest, "doc_id string, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumn(
        "doc_id", F.col("doc_id").cast("long"))
