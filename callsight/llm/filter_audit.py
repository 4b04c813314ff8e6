"""How quality filters interact: what each removes, in every order in which they could run.

Every document gets one bit for each filter it fails. The report then needs only the number
of documents for each combination of bits, so all orders follow from one pass over the texts.

The filter for repeated texts depends on the whole table. A counting Bloom filter spares most
texts the shuffle: three counters for each text, of which Spark adds up those of all tasks. A
text with a counter of one is certainly unique. Only the others are shuffled as whole texts,
combined in each task first, to find the smallest id of each. Corrections by those first
copies then join the counts, which only add up.

The filter has at least eight counters for each document, up to ``MAX_COUNTERS``; from
there on it clears fewer texts, and more are shuffled, with the same result.

Odd input: a NULL text is an empty one, a NULL language an empty string. An empty table gives no
rows. Documents without an id come after all others, and of rows that repeat both id and text all but one
count as copies. Documents without a label are in no count of labelled ones; a document with
several labels counts by its highest. Other columns are ignored. Texts may have any length that fits in a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsight.session import new_run_dir

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
HASHES = 3
MAX_COUNTERS = 1 << 30
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
NOT_CAPITALS = bytes(set(range(256)) - set(CAPITALS))
# In UTF-8, each code point has one byte outside this range.
CONTINUATION = bytes(range(0x80, 0xC0))


def failed_filters(text: bytes) -> int:
    """Bits of the filters A to D that a text fails.

    A: under 100 words. B: under 80 percent of the words are distinct. C: over 10 percent of
    the characters are capitals A-Z. D: it holds one of the symbols.
    """
    words = text.split()
    capitals, chars = len(text.translate(None, NOT_CAPITALS)), len(text.translate(None, CONTINUATION))
    return ((len(words) < 100) | (100 * len(set(words)) < 80 * len(words)) << 1
            | (100 * capitals > 10 * chars) << 2 | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def _counters(text: Column, size: int) -> Column:
    """Numbers of the counters of a text, by double hashing."""
    first, step = F.pmod(F.xxhash64(text), F.lit(size)), F.pmod(F.xxhash64(text, F.lit(1)), F.lit(size))
    return F.array(*[F.pmod(first + k * step, F.lit(size)) for k in range(HASHES)])


def repeated_counters(texts: DataFrame, size: int) -> np.ndarray:
    """Which counters are above one when every text has raised its own, packed into bits.

    Only these bits reach the driver: an eighth of a byte for each counter, however many texts there are.
    """
    raised = texts.select(F.explode(F.array_distinct(_counters(F.col("text"), size))).alias("counter"))
    above_one = raised.groupBy("counter").count().where("count > 1")
    # Spark's bitmap functions count from one, in buckets of 32,768 bits.
    number = F.col("counter") + 1
    packed = above_one.groupBy(F.bitmap_bucket_number(number).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    found = np.zeros(size // 8, np.uint8)
    for row in packed.toLocalIterator():
        found[(row.bucket - 1) * 4096:row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)
    return found


def _judged(docs: DataFrame, repeated: np.ndarray) -> DataFrame:
    """(doc_id, part, mask, repeat): failed filters A to D, and the text itself where it may be a repeat."""
    bits = docs.sparkSession.sparkContext.broadcast(repeated)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            counters = np.asarray(batch.column("counters").flatten()).reshape(-1, HASHES)
            may_repeat = (bits.value[counters >> 3] >> (counters & 7).astype(np.uint8) & 1).all(axis=1)
            masks = [failed_filters(text.as_py().encode()) for text in texts]
            kept = pa.compute.if_else(pa.array(may_repeat), texts, pa.scalar(None, texts.type))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(masks, pa.int32()), kept],
                                             names=["doc_id", "part", "mask", "repeat"])

    rows = docs.withColumn("counters", _counters(F.col("text"), 8 * len(repeated)))
    return rows.mapInArrow(judge, "doc_id long, part string, mask int, repeat string")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, n, good, toxic): documents of each language by the exact set of filters that they fail."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
                       F.coalesce("text", F.lit("")).alias("text"))
    size = 1 << max(16, (8 * docs.count() - 1).bit_length())
    path = f"{new_run_dir(docs.sparkSession, 'audit')}/judged"
    _judged(docs, repeated_counters(docs.select("text"), min(size, MAX_COUNTERS))).write.parquet(path)
    judged = docs.sparkSession.read.parquet(path)

    # Every possible repeat counts as a copy at first. The first of each text takes that back.
    flags = judged.select("doc_id", "part", (F.col("mask") + F.when(F.col("repeat").isNotNull(), COPY).otherwise(0)).alias("mask"),
                          F.lit(1).alias("weight"))
    firsts = (judged.where("repeat IS NOT NULL").groupBy("repeat")
              .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "part", "mask")).alias("first")).select("first.*"))
    corrections = firsts.select("doc_id", "part", F.explode(F.array(
        F.struct("mask", F.lit(1).alias("weight")), F.struct((F.col("mask") + COPY).alias("mask"), F.lit(-1).alias("weight"))
    )).alias("change")).select("doc_id", "part", "change.*")
    by_doc = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    return (flags.unionByName(corrections).join(by_doc, "doc_id", "left").groupBy("part", "mask")
            .agg(F.sum("weight").alias("n"), F.sum(F.col("weight") * F.coalesce("good", F.lit(0))).alias("good"),
                 F.sum(F.col("weight") * F.coalesce("toxic", F.lit(0))).alias("toxic")))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each language, order of the filters and step, with what the filter of that step does there.

    ``removed`` and ``kept`` hold for this step, ``redundant`` is what the filter would have
    removed had no earlier one done so, and ``unique_fails`` what no other filter would.
    ``shapley`` sums what the filter removes over all orders.
    """
    steps = []
    for order in permutations(FILTERS):
        earlier = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            steps.append(("".join(order), step, bit, earlier))
            earlier |= bit
    table = F.from_json(F.lit(str([list(map(str, step)) for step in steps]).replace("'", '"')), "array<array<string>>")
    masks = failure_counts(docs, labels).groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    rows = masks.select("part", "masks", F.explode(table).alias("at")).select(
        "part", "masks", F.col("at")[0].alias("filter_order"), *[F.col("at")[i].cast("int").alias(name)
                                                                for i, name in enumerate(["step", "bit", "earlier"], 1)])

    def total(what: str, where: str) -> str:
        return f"aggregate(filter(masks, m -> {where}), 0L, (total, m) -> total + {what})"

    fails, gone = "(m.mask & bit) != 0", "(m.mask & earlier) != 0"
    counts = {"kept": total("m.n", "(m.mask & (earlier | bit)) = 0"), "removed": total("m.n", f"{fails} AND NOT {gone}"),
              "redundant": total("m.n", f"{fails} AND {gone}"), "unique_fails": total("m.n", "m.mask = bit"),
              "good_lost": total("m.good", f"{fails} AND NOT {gone}"), "toxic_lost": total("m.toxic", f"{fails} AND NOT {gone}"),
              # Of the 120 orders, a filter comes first among the k that a document fails in 120 / k.
              "shapley": total("m.n * (120 div bit_count(m.mask))", fails)}
    return rows.selectExpr("part", "filter_order", "step", *[f"{expression} AS {name}" for name, expression in counts.items()])
