"""Removing passages that a document shares with an earlier one.

Comparing every window of every text would move several times the corpus. Instead
each text is first hashed at few positions: seven-word anchors at the positions 0, 1
and 3 modulo 7, counted from the start of the text. These residues are a difference
cover: whatever the shift between two copies of a passage of thirteen words, both have
an anchor at the same place in it. So only windows around anchors that two documents
share are extended to their full length and compared.

Documents are handled in batches. Batches send their hashes, packed in arrays, to
ranges of the hash space, which answer with the ones that matter, so a passage that
is in every document arrives at most once from each batch.

Odd input: NULL and empty texts have no words and stay as they are. Rows with the same
id count as one document and don't remove each other's words; rows without an id come
after all others. Other columns are passed through.
"""

from __future__ import annotations

import re
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsight.llm.words import room_after, sequence_hashes, word_hashes

WINDOW = 13
PERIOD = 7
COVER = np.isin(np.arange(PERIOD), [0, 1, 3])
ANCHOR = WINDOW - PERIOD + 1
DOCS_PER_BATCH = 2_000
# Documents whose hashes one range compares; sets the memory of that step.
DOCS_PER_RANGE = 5_000
LAST = np.iinfo(np.int64).max
SPACED_WORD = re.compile(rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+")

BATCH, ID, TEXT = "__batch", "__id", "__text"
ANSWER = "range long, batch long, hashes binary, docs binary"
MESSAGE = ANSWER + ", several binary"


def _texts(table: pa.Table) -> list[bytes]:
    return [text.encode() if text else b"" for text in table[TEXT].to_pylist()]


def _doc_of_word(table: pa.Table, cuts: np.ndarray) -> np.ndarray:
    ids = table[ID].combine_chunks().fill_null(LAST).to_numpy()
    return np.repeat(ids, np.diff(cuts))


def _anchors(hashes: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors: runs of seven words that start at cover positions."""
    room = room_after(cuts)
    start = np.repeat(cuts[:-1], np.diff(cuts))
    at = np.flatnonzero(COVER[(np.arange(len(hashes)) - start) % PERIOD] & (room >= ANCHOR))
    return at, sequence_hashes(hashes, ANCHOR)[at]


def _windows(hashes: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all thirteen-word windows, and which of them lie in one text."""
    windows = sequence_hashes(hashes, WINDOW)
    return windows, room_after(cuts)[:len(windows)] >= WINDOW


def _member(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(where, found): each value's place in the sorted array ``known``, and if it is there."""
    where = np.searchsorted(known, values)
    where[where == len(known)] = 0
    return where, known[where] == values if len(known) else np.zeros(len(values), bool)


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """The top bits choose the range, so each range is a slice of the sorted hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)


def _short(hashes: np.ndarray) -> np.ndarray:
    """32 bits that tell anchors of one range apart well enough: a mix-up only means a window compared in vain."""
    return hashes.astype(np.uint32)


def _messages(hashes: np.ndarray, docs: np.ndarray, batch: int, ranges: int, short: bool) -> pa.Table:
    """One row for each range: this batch's distinct hashes with their smallest document, and which have several."""
    if not len(hashes):
        return pa.table({name: pa.array([], pa.int64() if name in ("range", "batch") else pa.binary())
                         for name in ("range", "batch", "hashes", "docs", "several")})
    order = np.lexsort((docs, _short(hashes), _range_of(hashes, ranges)) if short else (docs, hashes))
    docs, part = docs[order], _range_of(hashes, ranges)[order]
    hashes = _short(hashes)[order] if short else hashes[order]
    new = (hashes[1:] != hashes[:-1]) | (part[1:] != part[:-1])
    first = np.flatnonzero(np.concatenate([[True], new]))
    last = np.append(first[1:], len(hashes)) - 1
    several, hashes, docs = docs[first] != docs[last], hashes[first], docs[first]
    cuts = np.searchsorted(part[first], np.arange(ranges + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(cuts))

    def packed(values: np.ndarray) -> pa.Array:
        return pa.array([values[cuts[r]:cuts[r + 1]].tobytes() for r in used], pa.binary())

    # Anchors are only looked for; which document has them doesn't matter.
    return pa.table({"range": pa.array(used, pa.int64()), "batch": pa.array(np.full(len(used), batch), pa.int64()),
                     "hashes": packed(hashes), "docs": packed(docs[:0] if short else docs), "several": packed(several)})


def _answer(table: pa.Table, short: bool) -> pa.Table:
    """For one range: tell each batch which of its hashes several documents have, and the smallest of them."""
    hashes = [np.frombuffer(b, np.uint32 if short else np.uint64) for b in table["hashes"].to_pylist()]
    every = np.concatenate(hashes)
    order = np.argsort(every, kind="stable")
    every = every[order]
    first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    several = np.frombuffer(b"".join(table["several"].to_pylist()), bool)[order]
    # Batches hold different documents, so a hash from two batches is in two documents.
    shared = (np.diff(np.append(first, len(every))) > 1) | np.logical_or.reduceat(several, first)
    known = every[first[shared]]
    if not short:
        docs = np.frombuffer(b"".join(table["docs"].to_pylist()), np.int64)[order]
        smallest = np.minimum.reduceat(docs, first)[shared]
    rows = []
    for batch, own in zip(table["batch"].to_pylist(), hashes):
        where, found = _member(own, known)
        if found.any():
            rows.append((batch, own[found].tobytes(), b"" if short else smallest[where[found]].tobytes()))
    return pa.table({"range": pa.array([table["range"][0].as_py()] * len(rows), pa.int64()),
                     "batch": pa.array([r[0] for r in rows], pa.int64()),
                     "hashes": pa.array([r[1] for r in rows], pa.binary()),
                     "docs": pa.array([r[2] for r in rows], pa.binary())})


def _received_anchors(answers: pa.Table) -> np.ndarray:
    """The answers of all ranges as sorted numbers made of range and short hash."""
    parts = [np.frombuffer(hashes, np.uint32).astype(np.uint64) | np.uint64(part << 32)
             for part, hashes in zip(answers["range"].to_pylist(), answers["hashes"].to_pylist())]
    return np.sort(np.concatenate([np.empty(0, np.uint64), *parts]))


def _received(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The answers of all ranges as one sorted array of hashes and one of documents."""
    hashes = np.frombuffer(b"".join(answers["hashes"].to_pylist()), np.uint64)
    docs = np.frombuffer(b"".join(answers["docs"].to_pylist()), np.int64)
    order = np.argsort(hashes)
    return hashes[order], docs[order]


def _spread(marks: np.ndarray, before: int, after: int, n: int) -> np.ndarray:
    """True from ``before`` places before each marked position to ``after`` places after it."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, np.maximum(marks - before, 0), 1)
    np.add.at(steps, np.minimum(marks + after + 1, n), -1)
    return np.cumsum(steps[:-1]) > 0


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without words that lie in a thirteen-word window of a document with a smaller id.

    Windows are judged on the given texts. Adds ``n_words`` and ``n_removed``, in the place of
    columns with these names. The other words keep the white space before them, line breaks included.
    """
    n_docs = docs.count()
    batches, ranges = n_docs // DOCS_PER_BATCH + 1, n_docs // DOCS_PER_RANGE + 1
    results = ["n_words", "n_removed"]
    kept_columns = [name for name in docs.columns if name not in (text_col, *results)]
    rows = docs.select(
        F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(batches)).alias(BATCH),
        F.col(id_col).cast("long").alias(ID), F.col(text_col).alias(TEXT), *kept_columns)
    schema = T.StructType([*rows.schema.fields[2:], T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])

    def post_anchors(table: pa.Table) -> pa.Table:
        hashes, cuts = word_hashes(_texts(table))
        at, anchors = _anchors(hashes, cuts)
        return _messages(anchors, _doc_of_word(table, cuts)[at], table[BATCH][0].as_py(), ranges, short=True)

    def post_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        shared = _received_anchors(answers)
        hashes, cuts = word_hashes(_texts(table) if len(shared) else [])
        if not len(hashes):
            return _messages(hashes, np.empty(0, np.int64), 0, ranges, short=False)
        at, anchors = _anchors(hashes, cuts)
        windows, whole = _windows(hashes, cuts)
        anchors = _range_of(anchors, ranges) << np.uint64(32) | _short(anchors)
        near = _spread(at[_member(anchors, shared)[1]], PERIOD - 1, 0, len(hashes))[:len(windows)] & whole
        return _messages(windows[near], _doc_of_word(table, cuts)[:len(windows)][near], table[BATCH][0].as_py(), ranges,
                         short=False)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = _texts(table)
        hashes, cuts = word_hashes(texts)
        covered = np.zeros(len(hashes), bool)
        known, smallest = _received(answers)
        if len(known):
            windows, whole = _windows(hashes, cuts)
            where, found = _member(windows, known)
            repeated = found & whole & (smallest[where] < _doc_of_word(table, cuts)[:len(windows)])
            covered = _spread(np.flatnonzero(repeated), 0, WINDOW - 1, len(hashes))
        removed = np.diff(np.concatenate([[0], np.cumsum(covered)])[cuts])
        out = table[TEXT].to_pylist()
        for i in np.flatnonzero(removed):
            # Each word with the white space before it; a removed word takes that along.
            words = SPACED_WORD.findall(texts[i])
            end = texts[i][sum(map(len, words)):]
            out[i] = b"".join([*compress(words, ~covered[cuts[i]:cuts[i + 1]]), end]).decode()
        result = table.drop_columns([BATCH, ID]).set_column(0, TEXT, pa.array(out, pa.string()))
        return result.append_column("n_words", pa.array(np.diff(cuts))).append_column("n_removed", pa.array(removed))

    grouped = rows.groupBy(BATCH)
    anchors = grouped.applyInArrow(post_anchors, MESSAGE).groupBy("range").applyInArrow(
        lambda table: _answer(table, short=True), ANSWER)
    windows = grouped.cogroup(anchors.groupBy("batch")).applyInArrow(post_windows, MESSAGE)
    repeats = windows.groupBy("range").applyInArrow(lambda table: _answer(table, short=False), ANSWER)
    cleaned = grouped.cogroup(repeats.groupBy("batch")).applyInArrow(cut, schema)
    return cleaned.select(*[F.col(TEXT).alias(text_col) if name == text_col else name
                            for name in docs.columns if name not in results], *results)
