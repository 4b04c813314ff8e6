"""Fill-in-the-middle training examples: a document is cut in three and the middle moves to the end.

Cuts fall between units: whole runs of letters A-Z and a-z, or any other single character. To
find a cut, a text is not matched unit by unit. A rolling hash splits it into chunks whose
borders depend on the characters around them alone, so passages that documents share give
the same chunks. Each chunk is summarised once: its number of units, and whether a letter
starts and ends it. A lookup compares whole contents, so equal hashes can't mix up two
chunks. Summed up, with letter runs across a border counted once, the summaries tell which
chunk holds a cut, and only that chunk is searched for it.

Odd input: a NULL or empty text stays plain. So does a text that holds one of the markers,
which could not be restored. Rows without an id all draw the same numbers. Each input row
gives one result row, and columns other than the id and the text are ignored. Texts of any
length are hashed a million characters at a time, so only the text itself has to fit in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SCHEMA = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string"

BLOCK_CHARS = 1_000_000
# A border follows where the top nine bits of the hash are zero: after 512 characters on average.
BORDER_BITS = 9
# Longer chunks, which only monotonous text has, are not remembered.
LONGEST_CHUNK = 4_096
MEMO_CHARS = 32_000_000


def chunks(text: str) -> Iterator[str]:
    """The text in content-defined chunks, by a hash of the 16 characters before each border."""
    for at in range(0, len(text), BLOCK_CHARS):
        block = text[at:at + BLOCK_CHARS]
        rolling = np.frombuffer(block.encode("utf-32-le"), "<u4") * np.uint32(0x9E3779B1)
        for width in (1, 2, 4, 8):
            rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint32(width))
        start = 0
        for end in (np.flatnonzero(rolling >> np.uint32(32 - BORDER_BITS) == 0) + 1).tolist():
            yield block[start:end]
            start = end
        if start < len(block):
            yield block[start:]


def unit_starts(chunk: str) -> tuple[np.ndarray, bool, bool]:
    """(where units start, whether a letter is first, whether a letter is last)."""
    codes = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
    letter = (codes | 32) - ord("a") < 26
    starts = ~letter
    starts[0] = True
    starts[1:] |= ~letter[:-1]
    return np.flatnonzero(starts), bool(letter[0]), bool(letter[-1])


class ChunkMemo(dict):
    """Summary (units, first is a letter, last is a letter) by chunk content, for a bounded number of characters."""

    def __init__(self):
        super().__init__()
        self.chars = 0

    def __missing__(self, chunk: str) -> tuple[int, bool, bool]:
        starts, first, last = unit_starts(chunk)
        summary = len(starts), first, last
        if len(chunk) <= LONGEST_CHUNK:
            if self.chars + len(chunk) > MEMO_CHARS:
                self.clear()
                self.chars = 0
            self[chunk] = summary
            self.chars += len(chunk)
        return summary


class UnitIndex:
    """Number of units of a text, and the position after any number of them."""

    def __init__(self, text: str, memo: ChunkMemo):
        self.length, self.chunks = len(text), list(chunks(text))
        # Chunk i starts at character offsets[i]; before[i] units start in earlier chunks. A
        # run of letters that reaches over a border has started in the chunk before it.
        self.offsets, self.before, self.joined = [], [], []
        offset = total = 0
        in_run = False
        for chunk in self.chunks:
            units, first, last = memo[chunk]
            self.offsets.append(offset)
            self.before.append(total)
            self.joined.append(in_run and first)
            total += units - self.joined[-1]
            offset += len(chunk)
            in_run = last
        self.total = total

    def position(self, units: int) -> int:
        """Characters in the first ``units`` units."""
        if units >= self.total:
            return self.length
        i = int(np.searchsorted(self.before, units, "right")) - 1
        starts, _, _ = unit_starts(self.chunks[i])
        return self.offsets[i] + int(starts[units - self.before[i] + self.joined[i]])


def rearranged(text: str, key: str, memo: ChunkMemo, plain_percent: int, spm_percent: int) -> tuple:
    """(units, form, prefix length, middle length, output) of one text; ``key`` decides cuts and form."""
    index = UnitIndex(text, memo)
    digest = hashlib.sha256(key.encode()).hexdigest()
    cut_a, cut_b, form_draw, order_draw = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or form_draw % 100 >= 100 - plain_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return index.total, "plain", None, None, text
    start, end = sorted(index.position(cut % (index.total + 1)) for cut in (cut_a, cut_b))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order_draw % 100 < spm_percent:
        return index.total, "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return index.total, "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One training example for each document: its ``form`` and ``output`` text, without a shuffle.

    ``psm`` puts prefix, suffix and middle behind their markers, ``spm`` starts with the
    suffix, and ``plain`` keeps the text. Form and cuts follow from ``seed`` and the id, so a
    repeated run gives the same examples.
    """
    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = ChunkMemo()
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            rows = [rearranged(text.as_py() or "", f"{seed}:{'' if doc_id is None else doc_id}", memo, plain_percent, spm_percent)
                    for doc_id, text in zip(ids.to_pylist(), texts)]
            units, forms, before, middles, outputs = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(units, pa.int64()), pa.array(forms, pa.string()), pa.array(before, pa.int64()),
                 pa.array(middles, pa.int64()), pa.array(outputs, pa.string())],
                names=["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(rearrange, SCHEMA)


def restored_text(output: Column, form: Column) -> Column:
    """The original text of an example."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", 4)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
