"""Packing tokenized documents into training sequences of fixed length.

Harmonic packing: pieces whose length lies between capacity/(k+1) and capacity/k form
class k, and every sequence of that class takes exactly k of them. No search for a
good fit is needed, so workers pack on their own and a piece's place depends only on
how many of its class came before. Documents are first cut so that most pieces are
exact fractions of a sequence, which then fill up without padding.

Odd input: a NULL or empty text is the end token alone. Each input row is packed, also
repeated ones. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CAPACITY = 2048
# Tails of documents are cut into halves, quarters and so on of a sequence, down to this length.
SMALLEST_CUT = 128
END_TOKEN = 1
# Cached words per Python worker; the cache starts anew when it is full.
CACHE_WORDS = 800_000
BATCH_CHARS = 4_000_000
WORD_END = "</w>"


class WordTokenizer:
    """Token ids for many texts at once, looking every distinct word up only once.

    For vocabularies that lower-case, drop white space and mark word ends. The
    tokenizer itself sees only words it has not seen before.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.ends_word[i] = token.endswith(WORD_END)
        self._forget()

    def _forget(self) -> None:
        # Each known word's number, and by number where its ids lie in one flat table.
        self.number: dict[str, int] = {}
        self.table = np.empty(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def _encoded(self, words: list[str]) -> list[np.ndarray]:
        return [np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.int32) for word in words]

    def _learn(self, words: list[str]) -> None:
        # A word of letters alone has one word end, so many can be encoded as one text.
        plain = [word for word in words if word.isalpha()]
        other = [word for word in words if not word.isalpha()]
        ids = np.array(self.tokenizer.encode(" ".join(plain), add_special_tokens=False).ids, np.int32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(plain):  # a letter may decompose into more than letters
            plain, other, ids, ends = [], words, ids[:0], ends[:0]
        rest = self._encoded(other)
        self.number.update(zip(plain + other, range(len(self.number), len(self.number) + len(words))))
        lengths = np.fromiter(map(len, rest), np.int64, len(rest))
        base = len(self.table)
        self.table = np.concatenate([self.table, ids, *rest])
        self.ends = np.concatenate([self.ends, base + ends, base + len(ids) + np.cumsum(lengths)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the tokenizer gives them without special tokens."""
        column = pc.ascii_lower(pa.array(texts, pa.large_string()))
        # Punctuation after a word is a token of its own; cutting it off makes words repeat more.
        column = pc.replace_substring_regex(column, r"([a-zß-öø-ÿ])([.,!|#$%&*]+)([ \n]|$)", r"\1 \2\3")
        words = pc.split_pattern(pc.replace_substring(column, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.number) + len(distinct) > CACHE_WORDS:
            self._forget()
        if missing := [word for word in distinct if word not in self.number]:
            self._learn(missing)
        numbers = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        starts = self.ends[numbers]
        length = self.ends[numbers + 1] - starts
        ends = np.cumsum(length)
        flat = self.table[np.repeat(starts - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.concatenate([[0], ends])[words.offsets.to_numpy()]
        return [flat[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def cut_lengths(n: int, capacity: int = CAPACITY) -> list[int]:
    """Piece lengths of a document of n tokens: full sequences, exact fractions, a remainder."""
    pieces, rest, size = [capacity] * (n // capacity), n % capacity, capacity // 2
    while size >= SMALLEST_CUT:
        if rest >= size:
            pieces.append(size)
            rest -= size
        size //= 2
    return pieces + [rest] * (rest > 0)


class HarmonicPacker:
    """Assigns pieces to sequences, one open sequence for each class.

    Rows are (doc_id, start, length, crc32, doc_tokens, sequence, offset).
    """

    def __init__(self, first_sequence: int, capacity: int = CAPACITY):
        self.next, self.capacity = first_sequence, capacity
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> list[tuple]:
        rows, offset = [], 0
        for doc_id, start, ids, total in pieces:
            rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, self.next, offset))
            offset += len(ids)
        self.next += 1
        return rows

    def add(self, doc_id: int | None, ids: np.ndarray) -> list[tuple]:
        """Cut a document; return the rows of the sequences that it completes."""
        rows, start = [], 0
        for length in cut_lengths(len(ids), self.capacity):
            kind = self.capacity // length
            pieces = self.open.setdefault(kind, [])
            pieces.append((doc_id, start, ids[start:start + length], len(ids)))
            start += length
            if len(pieces) == kind:
                rows += self._close(self.open.pop(kind))
        return rows

    def finish(self) -> list[tuple]:
        """Lay what is left of all classes end to end, cut to full sequences and then to powers of two."""
        left = [piece for kind in sorted(self.open) for piece in self.open[kind]]
        self.open = {}
        rows, total = [], sum(len(ids) for _, _, ids, _ in left)
        while total:
            room = size = min(self.capacity, 1 << (total.bit_length() - 1))
            taken = []
            while room:
                doc_id, start, ids, doc_tokens = left.pop(0)
                if len(ids) > room:
                    left.insert(0, (doc_id, start + room, ids[room:], doc_tokens))
                    ids = ids[:room]
                taken.append((doc_id, start, ids, doc_tokens))
                room -= len(ids)
            rows += self._close(taken)
            total -= size
        return rows


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: where it lies in its document and in which sequence.

    Sequences hold at most ``CAPACITY`` tokens. Their ids start with the partition's
    number, so workers never agree on anything. Packing follows the order of rows
    within a partition: read the documents from a stored table, which is dealt alike
    when a lost task runs again.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordTokenizer(definition.value)
        packer = None
        for batch in batches:
            packer = packer or HarmonicPacker(int(batch["part"].iloc[0]) << 33)
            ids, texts, chars, rows = [], [], 0, []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(None if doc_id is None else int(doc_id))
                texts.append(text or "")
                chars += len(texts[-1])
                if chars >= BATCH_CHARS:
                    rows += _packed(packer, words, ids, texts)
                    ids, texts, chars = [], [], 0
            yield _frame(rows + _packed(packer, words, ids, texts), columns)
        if packer:
            yield _frame(packer.finish(), columns)

    # Ids travel as text: pandas would round large ones in a batch where another is missing.
    rows = docs.select(F.col(id_col).cast("long").cast("string").alias("doc_id"), F.col(text_col).alias("text"),
                       F.spark_partition_id().alias("part"))
    return rows.mapInPandas(pack, ", ".join(f"{name} long" for name in columns))


def _packed(packer: HarmonicPacker, words: WordTokenizer, ids: list[int | None], texts: list[str]) -> list[tuple]:
    rows = []
    for doc_id, tokens in zip(ids, words.encode(texts)):
        rows += packer.add(doc_id, np.append(tokens, np.int32(END_TOKEN)))
    return rows


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns).assign(doc_id=pd.array([row[0] for row in rows], "Int64"))
