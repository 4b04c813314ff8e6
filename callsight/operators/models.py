"""Running user-supplied models in place of the default text operators.

A model is a picklable factory: called with no arguments inside a task, it
returns a batch function that maps pandas Series to a pandas Series. The
factory runs once per task (iterator pandas UDFs), so a model is loaded once
and then fed Arrow batches. The batch functions are:

- completion: ``fn(messages: Series[list[dict]]) -> Series[str]`` raw JSON
  responses shaped like ``{"choices": [{"messages": "..."}]}``;
- sentiment: ``fn(texts: Series[str]) -> Series[float]``;
- classifier: ``fn(texts: Series[str], labels: Series[list[str]]) -> Series[str]``;
- language detector: ``fn(texts: Series[str]) -> Series[str]``;
- summariser: ``fn(texts: Series[str]) -> Series[str]``.

Rows a model need not see (English text for translation, NULL text) reach it
as NULL and are skipped, because Spark evaluates a Python UDF on every row
whatever the surrounding ``when`` says. The UDFs are marked
non-deterministic so that a later filter on their output never makes Spark
call the model twice. A row whose call fails gives NULL ('unknown' for
language); task retries may repeat calls, so models should have no side
effects.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from callsight.functions.messages import TRANSLATE_INSTRUCTION, chat_messages, empty_options
from callsight.functions.wordlists import ENGLISH, UNKNOWN_LANGUAGE, TextResources
from callsight.operators.responses import json_string_at
from callsight.operators.text import with_topic_labels, with_subtopic_labels

ModelFactory = Callable[[], Callable[..., pd.Series]]


def _safe_map(fn, *series: pd.Series, fallback=None) -> pd.Series:
    """Apply a batch function; if the batch fails, retry row by row, failures giving ``fallback``."""
    present = series[0].notna()
    out = pd.Series([fallback] * len(series[0]), index=series[0].index, dtype=object)
    if not present.any():
        return out
    args = [s[present] for s in series]
    try:
        result = pd.Series(list(fn(*args)), index=args[0].index, dtype=object)
    except Exception:
        values = []
        for i in args[0].index:
            try:
                values.append(list(fn(*[pd.Series([a[i]]) for a in args]))[0])
            except Exception:
                values.append(fallback)
        result = pd.Series(values, index=args[0].index, dtype=object)
    out[present] = result
    return out


def _string_udf(factory: ModelFactory, n_args: int, fallback=None):
    @pandas_udf("string")
    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        fn = factory()
        for batch in batches:
            cols = batch if isinstance(batch, tuple) else (batch,)
            yield _safe_map(fn, *cols, fallback=fallback).astype(object)
    return run.asNondeterministic()


def _string_udf1(factory: ModelFactory, fallback=None):
    @pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fn = factory()
        for texts in batches:
            yield _safe_map(fn, texts, fallback=fallback).astype(object)
    return run.asNondeterministic()


def _double_udf1(factory: ModelFactory):
    @pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fn = factory()
        for texts in batches:
            yield pd.to_numeric(_safe_map(fn, texts), errors="coerce").astype("float64")
    return run.asNondeterministic()


# ---- completion ---------------------------------------------------------------
def complete(messages: Column, model: ModelFactory) -> Column:
    """Raw response of a chat-completion model for each message array (NULL skipped)."""
    @pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fn = factory()
        for batch in batches:
            as_lists = batch.map(lambda m: None if m is None else [dict(x) for x in m])
            yield _safe_map(fn, as_lists).astype(object)
    factory = model
    return run.asNondeterministic()(messages)


def complete_rows(df: DataFrame, model: ModelFactory, messages: str = "messages",
                  out: str = "response") -> DataFrame:
    """Add ``out``: the model's raw response to each row's messages."""
    return df.withColumn(out, complete(F.col(messages), model))


def translate_with_model(df: DataFrame, model: ModelFactory, text: str = "transcript",
                         lang: str = "original_language", out: str = "translated_transcript") -> DataFrame:
    """Translate non-English rows with a completion model; English rows pass unchanged.

    The request is the translation instruction plus the transcript; the
    answer is the first choice's message, NULL when the response has none.
    """
    needed = F.col(lang) != ENGLISH
    request = F.when(needed, chat_messages(TRANSLATE_INSTRUCTION, F.col(text)))
    with_response = df.withColumn("_response", complete(request, model))
    return (with_response.withColumn(out, F.when(~needed, F.col(text)).otherwise(
        json_string_at(F.col("_response"), "$.choices[0].messages"))).drop("_response"))


def build_translation_requests(df: DataFrame, text: str = "transcript") -> DataFrame:
    """Add the translation ``messages`` and empty ``options`` for each row."""
    return df.withColumns({"messages": chat_messages(TRANSLATE_INSTRUCTION, F.col(text)),
                           "options": empty_options()})


# ---- sentiment, language, summaries ------------------------------------------
def score_sentiment_with_model(df: DataFrame, model: ModelFactory, text: str = "translated_transcript",
                               out: str = "sentiment") -> DataFrame:
    """Add ``out``: the model's score of each text (NULL text or failure gives NULL)."""
    return df.withColumn(out, _double_udf1(model)(F.col(text)))


def detect_language_with_model(df: DataFrame, detector: ModelFactory, text: str = "transcript",
                               out: str = "original_language") -> DataFrame:
    """Add ``out``: the detector's language code, 'unknown' when it fails or has no answer."""
    detected = _string_udf1(detector, fallback=UNKNOWN_LANGUAGE)(F.col(text))
    return df.withColumn(out, F.coalesce(detected, F.lit(UNKNOWN_LANGUAGE)))


def summarize_with_model(df: DataFrame, model: ModelFactory, text: str = "translated_transcript",
                         min_chars: int = 2000, out: str = "summary") -> DataFrame:
    """Add ``out``: the model's summary of texts longer than ``min_chars``; shorter ones unchanged."""
    long_text = F.when(F.length(text) > min_chars, F.col(text))
    summary = _string_udf1(model)(long_text)
    return df.withColumn(out, F.when(F.length(text) > min_chars, summary).otherwise(F.col(text)))


# ---- classification ---------------------------------------------------------------
def classify_with_model(df: DataFrame, model: ModelFactory, text: str, labels: str, out: str,
                        task_description: str | None = None) -> DataFrame:
    """Add ``out``: the classifier's label among the row's ``labels``.

    An answer outside the row's labels, like a failed call, gives NULL; a row
    without labels is not sent. ``task_description`` is passed to models
    that accept a third argument.
    """
    def factory():
        fn = model()
        if task_description is None:
            return fn
        return lambda texts, labs: fn(texts, labs, pd.Series([task_description] * len(texts), index=texts.index))

    send = F.when(F.size(labels) > 0, F.col(text))
    raw = _string_udf(factory, 2)(send, F.col(labels))
    return df.withColumn(out, F.when(F.array_contains(F.col(labels), raw), raw))


def classify_topics_with_model(df: DataFrame, model: ModelFactory, res: TextResources,
                               text: str = "translated_transcript", task_description: str | None = None,
                               primary: str = "primary_topic", secondary: str = "secondary_topic") -> DataFrame:
    """Two-level classification by a supplied classifier: topic, then a child subtopic."""
    with_topics = with_topic_labels(df, res, "_topic_labels")
    first = classify_with_model(with_topics, model, text, "_topic_labels", primary, task_description)
    with_children = with_subtopic_labels(first, res, topic=primary, out="_subtopic_labels")
    second = classify_with_model(with_children, model, text, "_subtopic_labels", secondary, task_description)
    return second.drop("_topic_labels", "_subtopic_labels")
