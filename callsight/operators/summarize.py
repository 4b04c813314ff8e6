"""Extractive summaries: the sentences richest in a transcript's own frequent words.

After Luhn (1958): a word's weight is its frequency in the transcript
(function words excluded) and a sentence scores the sum of the weights of its
distinct words. Counting word frequencies per text is a hash-map job that
Spark's array functions can only do in quadratic time, so the per-text step
runs as a vectorised pandas UDF over Arrow batches; Spark still partitions and
schedules the work, and each text is handled on its own.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from callsight.functions.wordlists import TextResources

SENTENCE_BREAK = re.compile(r"(?<=[.?!])\s+|[\r\n]+")
WORD = re.compile(r"[^\W\d_]+")


def summarize_text(text: str | None, stop: frozenset[str], sentences: int = 2) -> str | None:
    """The ``sentences`` best sentences of ``text``, in original order, joined by a space."""
    if text is None:
        return None
    parts = [s.strip() for s in SENTENCE_BREAK.split(text)]
    parts = [s for s in parts if s]
    if len(parts) <= sentences:
        return " ".join(parts)
    freq = Counter(w for w in WORD.findall(text.lower()) if w not in stop)
    scores = [sum(freq[w] for w in set(WORD.findall(p.lower())) if w not in stop) for p in parts]
    best = sorted(range(len(parts)), key=lambda i: (-scores[i], i))[:sentences]
    return " ".join(parts[i] for i in sorted(best))


def summary(text: Column, stop_words: Column, sentences: int = 2) -> Column:
    """Column expression: extractive summary of ``text`` given an array of stop words."""
    @pandas_udf("string")
    def summarize_batch(texts: pd.Series, stops: pd.Series) -> pd.Series:
        stop = frozenset(stops.iloc[0]) if len(stops) and stops.iloc[0] is not None else frozenset()
        return texts.map(lambda t: summarize_text(t, stop, sentences))

    return summarize_batch(text, stop_words)


def summarize(df: DataFrame, res: TextResources, text: str = "translated_transcript",
              sentences: int = 2, out: str = "summary") -> DataFrame:
    """Add ``out``: the ``sentences``-sentence extractive summary of ``text``."""
    return (df.withColumn("_stop", res.english_stop_words())
              .withColumn(out, summary(F.col(text), F.col("_stop"), sentences))
              .drop("_stop"))
