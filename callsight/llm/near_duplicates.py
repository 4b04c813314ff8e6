"""Groups of documents whose five-word shingles are nearly the same.

Texts with the same set of shingles form a class and are compared once. Each class
gets a MinHash signature and is posted under its (coordinate, value) pairs. Two similar
sets collide in many coordinates, so it is enough to post each class under its rarest
pairs (prefix filtering) and to keep pairs of classes that collide there often enough.
Kept pairs are confirmed on the full sets of shingles.

Postings that very many classes share would give far too many pairs. Their classes are
gathered in crowds instead, cut into blocks, and each two blocks are compared in one
task by a matrix product that counts common shingles. A task returns only as many links
as connect its similar classes, never all pairs.

Odd input: texts without words have no shingles and link with nothing. Rows with the
same text are in one group, also if their ids repeat. Rows without an id are left out
of all groups and kept. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.llm.components import connected_components
from callsight.llm.words import mix, sequence_hashes, word_hashes

SHINGLE = 5
COORDINATES = 48
# How often a pair of sets that are just similar enough may collide in too few coordinates.
MISSED = 1 / 1_000_000
# Collisions asked for among a signature's rarest pairs.
LEAST_IN_PREFIX = 8
# Postings with more classes than this are compared in blocks of about this many classes.
LARGE_POSTING = 32
BLOCK = 400
DESCRIBED_TOGETHER = 500
SIMILAR_PERCENT = 85

_random = np.random.default_rng(11)
FACTORS = _random.integers(1, 2**63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)
SALTS = _random.integers(1, 2**63, COORDINATES, np.uint64)


def least_matches(percent: int) -> int:
    """In how many coordinates two sets of this similarity collide, but for a share of ``MISSED`` of such pairs."""
    p, missed = percent / 100, 0.0
    for matches in range(COORDINATES + 1):
        missed += math.comb(COORDINATES, matches) * p**matches * (1 - p)**(COORDINATES - matches)
        if missed > MISSED:
            return matches
    return COORDINATES


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles, with A-Z in lower case."""
    hashes, cuts = word_hashes([(text or "").encode().lower() for text in texts])
    shingles = sequence_hashes(hashes, SHINGLE)
    sets = []
    for start, end in zip(cuts[:-1], cuts[1:]):
        if end - start >= SHINGLE:
            sets.append(np.unique(shingles[start:end - SHINGLE + 1]))
        else:
            sets.append(sequence_hashes(hashes[start:end], end - start) if end > start else hashes[:0])
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """One key for each coordinate: the smallest of all hashes under that coordinate's order."""
    smallest = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        smallest = np.minimum(smallest, np.multiply.outer(FACTORS, shingles[start:start + 4096]).min(axis=1))
    return mix(smallest ^ SALTS).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), DESCRIBED_TOGETHER):
            part = batch.slice(start, DESCRIBED_TOGETHER)
            sets = shingle_sets(part["text"].to_pylist())
            yield pa.RecordBatch.from_pydict({
                **{name: part[name] for name in part.schema.names if name != "text"},
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "node": pa.array([hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets], pa.binary()),
                "keys": pa.array([signature(s) if len(s) else None for s in sets], pa.list_(pa.int64()))})


def _similar(both: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * both >= percent * (size_a + size_b - both)


def _confirm_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs that are similar on their full sets."""
    @lru_cache(200)
    def shingles(text: str) -> np.ndarray:
        return shingle_sets([text])[0]

    for batch in batches:
        linked = []
        for a, b in zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist()):
            a, b = shingles(a), shingles(b)
            linked.append(_similar(np.isin(a, b, assume_unique=True).sum(), len(a), len(b), percent))
        yield pa.RecordBatch.from_pydict({"src": batch["a"], "dst": batch["b"]}).filter(pa.array(linked, pa.bool_()))


def _common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share."""
    common = np.zeros((len(sets), len(sets)), np.float32)
    rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles of one set alone have no part in this.
    used = counts > 1
    columns, rows = (np.cumsum(used) - 1)[columns[used[columns]]], rows[used[columns]]
    order = np.argsort(columns, kind="stable")
    columns, rows = columns[order], rows[order]
    for start in range(0, int(used.sum()), 4096):
        part = slice(*np.searchsorted(columns, [start, start + 4096]))
        present = np.zeros((len(sets), 4096), np.float32)
        present[rows[part], columns[part] - start] = 1
        common += present @ present.T
    return common.astype(np.int64)


def _link_blocks(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect the similar classes of two blocks: for each group a tree, not all pairs."""
    nodes, sets = table["node"].to_pylist(), shingle_sets(table["text"].to_pylist())
    sizes = np.array(list(map(len, sets)))
    similar = _similar(_common_shingles(sets), sizes[:, None], sizes[None, :], percent)
    left, links = np.ones(len(nodes), bool), []
    for root in range(len(nodes)):
        reached = [root] if left[root] else []
        left[root] = False
        for at in reached:
            found = np.flatnonzero(similar[at] & left)
            left[found] = False
            reached += found.tolist()
            links += [(nodes[at], nodes[i]) for i in found]
    return pa.table({"src": pa.array([a for a, _ in links], pa.binary()), "dst": pa.array([b for _, b in links], pa.binary())})


def _texts_of(nodes: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """(node, text) of the given classes. Ids may repeat with other texts, so classes are worked out anew."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for described, start in zip(_describe([batch]), range(0, len(batch), DESCRIBED_TOGETHER)):
                yield pa.RecordBatch.from_arrays(
                    [described["node"], batch["text"].slice(start, DESCRIBED_TOGETHER)], ["node", "text"])

    ids = classes.join(nodes, "node", "left_semi").select("doc_id")
    return (docs.join(ids, "doc_id", "left_semi").mapInArrow(keyed, "node binary, text string")
            .join(nodes, "node", "left_semi").dropDuplicates(["node"]))


def similar_classes(classes: DataFrame, docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(src, dst) links between classes (node, doc_id, n_shingles, keys), enough to connect all similar ones."""
    # Two signatures with the least matches have LEAST_IN_PREFIX of them among this many of their rarest pairs.
    prefix = min(COORDINATES, COORDINATES - least_matches(percent) + LEAST_IN_PREFIX)
    posted = classes.select("node", F.explode("keys").alias("key"))
    shared = posted.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    # Keys that no other class has are the rarest and take the first places of the prefix.
    places = F.greatest(F.lit(0), F.size("shared") - (COORDINATES - prefix))
    postings = (posted.join(shared, "key").groupBy("node")
                .agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("shared"))
                .select("node", F.explode(F.slice("shared", F.lit(1), places)).alias("p"))
                .select("p.key", "node", "p.n"))
    postings = postings.checkpoint()

    small = postings.where(f"n <= {LARGE_POSTING}").select("key", "node")
    pairs = (small.join(small.withColumnRenamed("node", "b"), "key").where("node < b")
             .groupBy(F.col("node").alias("a"), "b").count().where(f"count >= {LEAST_IN_PREFIX}").select("a", "b").checkpoint())

    # A crowd is named for the class that is in most large postings, so that most postings of similar classes name one crowd.
    large = postings.where(f"n > {LARGE_POSTING}").select("key", "node")
    rank = large.groupBy("node").agg(F.count("*").alias("n_large"))
    names = large.join(rank, "node").groupBy("key").agg(F.max(F.struct("n_large", "node")).alias("name"))
    crowds = large.join(names, "key").select("node", F.col("name.node").alias("crowd")).distinct().checkpoint()
    blocks = crowds.groupBy("crowd").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = crowds.join(blocks, "crowd").select("node", "crowd", own.alias("own"), F.explode(
        F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select("node", "crowd", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).union(crowds.select("node")).distinct()
    texts = _texts_of(nodes, classes, docs).checkpoint()
    links = "src binary, dst binary"
    confirmed = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                 .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
                 .mapInArrow(lambda batches: _confirm_pairs(batches, percent), links))
    return confirmed.union(dealt.join(texts, "node").groupBy("crowd", "i", "j").applyInArrow(
        lambda table: _link_blocks(table, percent), links))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept, text_hash, component) for each row.

    Two documents are similar if they share at least ``percent`` of all their shingles.

    ``component_id`` is the smallest id that can be reached over links between similar
    documents; the document with that id is the one to keep. Where ids repeat, ``component`` tells
    groups apart and ``text_hash``, the text's ``xxhash64``, the rows of one id.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    described = docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        _describe, "doc_id long, text_hash long, n_shingles long, node binary, keys array<long>").checkpoint()
    usable = described.where("node IS NOT NULL AND doc_id IS NOT NULL")
    first = usable.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    classes = usable.join(first, ["node", "doc_id"]).dropDuplicates(["node"])

    members = connected_components(similar_classes(classes, docs, percent))
    grouped = first.join(members, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    component = grouped.join(smallest, "component").select("node", "component", "component_id")
    result = described.select("doc_id", "text_hash", "n_shingles", "node").join(component, "node", "left")
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", component_id.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component_id, F.lit(True)).alias("kept"),
                         "text_hash", "component")
