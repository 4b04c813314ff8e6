"""Reducing many texts to one answer per group with a model, by bounded chunks.

An instruction-driven aggregate cannot put a whole corpus into one model call, one task or
the driver. Each task sorts its own rows by group and packs them into chunks that never
exceed the limit, so texts are neither stored nor shuffled. The model turns each chunk into
an answer, and answers of a group are packed and reduced in the same way until one is left.
Only these small answers are shuffled. A group with very many of them is split over several
tasks first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsight.operators.models import ModelFactory
from callsight.operators.prepare import keep_where_computed

# Instruction used for topic discovery with a model.
DISCOVERY_INSTRUCTION = (
    "Read these customer conversations and name the eight subjects that cover most of them. Write one "
    "subject per line, in five words or fewer, and nothing else.")
BRIEFING_INSTRUCTION = (
    "These are conversations with customers about one product. Tell the people who own the product what "
    "customers like, what fails and what they ask for. Be brief.")
MERGE_INSTRUCTION = "These are partial answers about different conversations. Combine them into one answer of the same kind."

# Between two texts of a chunk, as far as its length is concerned.
GAP_CHARS = 2
# Answers that one task reduces in one level.
TASK_CHUNKS = 64

# A picklable factory; the model turns (texts of a chunk, instruction) into one text.
ReducerFactory = Callable[[], Callable[[list[str], str], str]]


def _reduce_chunks(rows: DataFrame, model: ReducerFactory, instruction: str, chunk_chars: int, max_answer_chars: int,
                   merging: bool) -> DataFrame:
    """Pack neighbouring rows (key, text, n) of one key into chunks, and reduce each to one row."""
    def reduce_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reduce, key, texts, size, n = None, None, [], 0, 0

        def finish() -> pd.DataFrame:
            nonlocal reduce
            if merging and len(texts) == 1:
                answer = texts[0]  # nothing to combine it with on this level
            else:
                reduce = reduce or model()
                answer = reduce(texts, instruction)
            if answer is None or len(str(answer)) > max_answer_chars:
                raise ValueError(f"the model gave no answer or one of over {max_answer_chars} characters for a chunk of texts")
            return pd.DataFrame({"key": [key], "text": [str(answer)], "n": [n]})

        for batch in batches:
            for next_key, text, count in zip(batch["key"], batch["text"], batch["n"]):
                if texts and (next_key != key or size + GAP_CHARS + len(text) > chunk_chars):
                    yield finish()
                    texts, size, n = [], 0, 0
                size += len(text) + GAP_CHARS * bool(texts)
                texts.append(text)
                key, n = next_key, n + count
        if texts:
            yield finish()

    return rows.mapInPandas(reduce_partition, "key string, text string, n long")


def reduce_texts(df: DataFrame, by: Column, model: ReducerFactory, instruction: str,
                 merge_instruction: str = MERGE_INSTRUCTION, text: str = "translated_transcript",
                 chunk_chars: int = 200_000, max_answer_chars: int = 20_000, max_levels: int = 20) -> DataFrame:
    """(key, n, text): for each value of ``by``, the number of its texts and the model's answer to all of them.

    Every text reaches the model once and in full. Chunks hold at most ``chunk_chars``
    characters, two between texts included; a longer text is a chunk of its own. The answers are then
    given to the model with ``merge_instruction``. A missing or over-long answer fails the job. Rows without a text are left out, and
    NULL is a key of its own.
    """
    if chunk_chars <= 2 * max_answer_chars + GAP_CHARS:
        raise ValueError("chunk_chars must be more than twice max_answer_chars")
    texts = df.select(by.cast("string").alias("key"), F.col(text).alias("text"), F.lit(1).cast("long").alias("n"))
    rows = keep_where_computed(texts, F.col("text").isNotNull()).sortWithinPartitions("key")
    answers = _reduce_chunks(rows, model, instruction, chunk_chars, max_answer_chars, merging=False).checkpoint()
    for _ in range(max_levels):
        sizes = answers.groupBy("key").agg(F.count(F.lit(1)).alias("answers"), F.sum(F.length("text")).alias("chars"))
        if sizes.where("answers > 1").isEmpty():
            return answers.select("key", "n", "text")
        # Answers are a checkpoint, so their row ids are the same when a task is repeated.
        share = F.ceil(F.col("chars") / (TASK_CHUNKS * chunk_chars))
        dealt = (answers.withColumnRenamed("key", "_key").withColumn("_id", F.monotonically_increasing_id())
                 .join(sizes, F.col("_key").eqNullSafe(F.col("key"))).withColumn("_share", F.col("_id") % share))
        packed = dealt.repartition("key", "_share").sortWithinPartitions("key", "_share", "_id").select("key", "text", "n")
        answers = _reduce_chunks(packed, model, merge_instruction, chunk_chars, max_answer_chars, merging=True).checkpoint()
    raise RuntimeError("aggregation did not converge; lower max_answer_chars")


def aggregate_text(df: DataFrame, model: ModelFactory, instruction: str, text: str = "translated_transcript",
                   chunk_chars: int = 200_000, max_answer_chars: int = 20_000, max_levels: int = 20) -> DataFrame:
    """One-row DataFrame ``(answer)``: ``model`` applied to the whole column, as in :func:`reduce_texts`.

    The model's batch function takes (texts, instructions) Series of one row, with the texts
    of a chunk put together, and returns one answer. It gets the same instruction for answers. No text gives no row.
    """
    def joined():
        answer = model()
        return lambda texts, task: list(answer(pd.Series(["\n\n".join(texts)]), pd.Series([task])))[0]

    return reduce_texts(df, F.lit(""), joined, instruction, instruction, text, chunk_chars, max_answer_chars,
                        max_levels).select(F.col("text").alias("answer"))


def brief_groups(df: DataFrame, by: str, model: ReducerFactory, instruction: str = BRIEFING_INSTRUCTION, **limits) -> DataFrame:
    """(``by``, n_interactions, briefing): what a model makes of all transcripts of each group.

    ``limits`` are those of :func:`reduce_texts`.
    """
    return reduce_texts(df, F.col(by), model, instruction, **limits).select(
        F.col("key").alias(by), F.col("n").alias("n_interactions"), F.col("text").alias("briefing"))


def topics_from_answer(answer: DataFrame, k: int = 8) -> DataFrame:
    """Split a model's topic list into (rank, topic) rows, markers and blank lines removed."""
    lines = answer.select(F.posexplode(F.split("answer", r"\r?\n")).alias("pos", "line"))
    cleaned = lines.select("pos", F.trim(F.regexp_replace("line", r"^\s*(?:[0-9]+[.)]|[-*])", "")).alias("topic"))
    kept = cleaned.where(F.col("topic") != "")
    # The lines of one answer, at most max_answer_chars long, share one window.
    return (kept.withColumn("rank", F.row_number().over(Window.orderBy("pos")).cast("int"))
            .where(F.col("rank") <= k).select("rank", "topic"))
