"""One answer per group from all its texts: nothing lost, chunks within their limit."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from callsight.operators.aggregate_text import BRIEFING_INSTRUCTION, MERGE_INSTRUCTION, brief_groups, reduce_texts

LIMIT = 500


def counter():
    """Counts the texts behind its input, and fails when it gets too much at once."""
    def count(texts, instruction):
        assert len(texts) == 1 or sum(map(len, texts)) + 2 * (len(texts) - 1) <= LIMIT
        assert instruction in (BRIEFING_INSTRUCTION, MERGE_INSTRUCTION)
        return str(sum(map(int, texts)) if instruction == MERGE_INSTRUCTION else len(texts)).zfill(20)
    return count


def test_briefings_count_every_text_of_a_huge_a_small_and_a_null_group(spark):
    rows = spark.range(60_000).select(
        F.when(F.col("id") == 7, "small").when(F.col("id") % 500 == 0, F.lit(None)).otherwise("huge").alias("product"),
        F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("translated_transcript"))
    rows = rows.unionByName(spark.createDataFrame([("long", "y" * 5_000), ("long", "z"), ("none", None)], rows.schema)).repartition(7)
    expected = Counter(r.product for r in rows.where("translated_transcript IS NOT NULL").collect())
    found = brief_groups(rows, "product", counter, chunk_chars=LIMIT, max_answer_chars=20).collect()
    assert {r.product: r.n_interactions for r in found} == expected and len(found) == 4
    assert all(int(r.briefing) == r.n_interactions for r in found)


def test_every_text_arrives_whole_and_once(spark):
    texts = [f"text {i} " + "ab" * (i % 50) for i in range(300)]
    rows = spark.createDataFrame([(t,) for t in texts], "translated_transcript string").repartition(3)

    def listing():
        return lambda parts, _: "|".join(parts)

    answer = reduce_texts(rows, F.lit("all"), listing, "", "", chunk_chars=50_000, max_answer_chars=24_000).first()
    assert Counter(answer.text.split("|")) == Counter(texts) and answer.n == 300


def test_a_missing_answer_fails_the_job(spark):
    rows = spark.createDataFrame([("a", "b")], "product string, translated_transcript string")
    with pytest.raises(Exception, match="no answer"):
        brief_groups(rows, "product", lambda: lambda texts, instruction: None).collect()
