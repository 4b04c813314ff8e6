"""The model hooks, driven by small deterministic stand-in models defined here.

The stand-ins are made up for the tests: they exercise batching, skipping,
NULLs, failures and invalid answers, not model quality.
"""

import json

import pandas as pd
import pytest

from callsight.functions.wordlists import TextResources
from callsight.operators import aggregate_text as agg
from callsight.operators import models


def echo_completion():
    def fn(messages: pd.Series) -> pd.Series:
        def one(m):
            if "fail" in m[-1]["content"]:
                raise RuntimeError("model error")
            if "empty" in m[-1]["content"]:
                return json.dumps({"choices": []})
            return json.dumps({"choices": [{"messages": m[-1]["content"].upper()}]})
        return messages.map(one)
    return fn


def test_complete_rows_skips_null_and_isolates_failures(spark):
    df = spark.createDataFrame(
        [(1, [{"role": "user", "content": "hi"}]), (2, None), (3, [{"role": "user", "content": "fail"}])],
        "id int, messages array<struct<role:string,content:string>>")
    got = {r["id"]: r["response"] for r in models.complete_rows(df, echo_completion).collect()}
    assert json.loads(got[1]) == {"choices": [{"messages": "HI"}]}
    assert got[2] is None
    assert got[3] is None


def test_translate_with_model_passes_english_through(spark):
    df = spark.createDataFrame(
        [(1, "Customer: hello", "en"), (2, "Kunde: hallo", "de"), (3, "Client: empty", "fr"),
         (4, "Cliente: fail", "es"), (5, None, "de")],
        "id int, transcript string, original_language string")
    got = {r["id"]: r["translated_transcript"]
           for r in models.translate_with_model(df, echo_completion).collect()}
    assert got == {1: "Customer: hello", 2: "KUNDE: HALLO", 3: None, 4: None, 5: None}


def test_build_translation_requests(spark):
    df = spark.createDataFrame([(1, "Kunde: hallo")], "id int, transcript string")
    row = models.build_translation_requests(df).collect()[0]
    assert [m["role"] for m in row["messages"]] == ["system", "user"]
    assert row["messages"][1]["content"] == "Kunde: hallo"
    assert row["options"] == {}


def length_score():
    def fn(texts: pd.Series) -> pd.Series:
        if texts.str.contains("boom").any():
            raise ValueError("batch failure")
        return texts.str.len() / 100.0
    return fn


def test_score_with_model_null_and_failure(spark):
    df = spark.createDataFrame([(1, "abcd"), (2, None), (3, "boom")], "id int, translated_transcript string")
    got = {r["id"]: r["sentiment"] for r in models.score_sentiment_with_model(df, length_score).collect()}
    # The failing row is retried alone after its batch fails; the others keep their score.
    assert got == {1: 0.04, 2: None, 3: None}


def picky_detector():
    def fn(texts: pd.Series) -> pd.Series:
        def one(t):
            if t.startswith("?"):
                raise ValueError("cannot detect")
            return None if t.startswith("!") else t.split(" ")[0]
        return texts.map(one)
    return fn


def test_detect_language_with_model_unknown_on_failure(spark):
    df = spark.createDataFrame([(1, "de text"), (2, "? text"), (3, "! text"), (4, None)],
                               "id int, transcript string")
    got = {r["id"]: r["original_language"]
           for r in models.detect_language_with_model(df, picky_detector).collect()}
    assert got == {1: "de", 2: "unknown", 3: "unknown", 4: "unknown"}


def head_summary():
    def fn(texts: pd.Series) -> pd.Series:
        return texts.str.slice(0, 3)
    return fn


def test_summarize_with_model_only_long_texts(spark):
    df = spark.createDataFrame([(1, "short"), (2, "x" * 30), (3, None)], "id int, translated_transcript string")
    got = {r["id"]: r["summary"] for r in models.summarize_with_model(df, head_summary, min_chars=10).collect()}
    assert got == {1: "short", 2: "xxx", 3: None}


def keyword_classifier():
    def fn(texts: pd.Series, labels: pd.Series, *task: pd.Series) -> pd.Series:
        out = []
        for t, labs in zip(texts, labels):
            hit = next((lab for lab in labs if lab.split(" ")[0].lower() in t.lower()), None)
            out.append(hit if hit is not None else "Something else")
        return pd.Series(out, index=texts.index)
    return fn


def test_classify_topics_with_model_rejects_outside_labels(spark):
    stop = spark.createDataFrame([("en", "the")], "lang string, word string")
    taxonomy = spark.createDataFrame(
        [("Invoice problems", "Duplicate charge"), ("Invoice problems", "Refund request"),
         ("Parcel problems", "Missing item"), ("Parcel problems", "Refund delay")],
        "topic string, subtopic string")
    res = TextResources(stop, taxonomy=taxonomy)
    df = spark.createDataFrame(
        [(1, "invoice refund please"), (2, "parcel refund"), (3, "nothing here"), (4, None)],
        "id int, translated_transcript string")
    got = {r["id"]: (r["primary_topic"], r["secondary_topic"])
           for r in models.classify_topics_with_model(df, keyword_classifier, res,
                                                      task_description="classify").collect()}
    assert got[1] == ("Invoice problems", "Refund request")
    # Subtopics are chosen among the children of the row's own topic only.
    assert got[2] == ("Parcel problems", "Refund delay")
    assert got[3] == (None, None)
    assert got[4] == (None, None)


def sum_model():
    """Sum of the integers in its input: an answer independent of how the texts are grouped."""
    def fn(texts: pd.Series, instructions: pd.Series) -> pd.Series:
        return pd.Series([str(sum(int(tok) for tok in texts.iloc[0].split()))])
    return fn


def test_aggregate_text_equals_brute_force(spark):
    rows = [(" ".join(str(i * 7 + j) for j in range(5)),) for i in range(200)]
    rows += [(None,)] * 3 + [("5 5 5",)] * 40
    df = spark.createDataFrame(rows, "translated_transcript string").repartition(5)
    expected = sum(int(tok) for (t,) in rows if t is not None for tok in t.split())
    # Small chunks force several levels of reduction.
    answer = agg.aggregate_text(df, sum_model, "add the numbers", chunk_chars=300, max_answer_chars=20)
    got = answer.collect()
    assert len(got) == 1
    assert int(got[0]["answer"]) == expected


def test_aggregate_text_rejects_non_shrinking_sizes(spark):
    df = spark.createDataFrame([("a",)], "translated_transcript string")
    with pytest.raises(ValueError):
        agg.aggregate_text(df, sum_model, "x", chunk_chars=100, max_answer_chars=60)


def test_topics_from_answer_strips_markers(spark):
    answer = spark.createDataFrame([("1. Billing errors\n\n- Late parcels\n* Login issues\r\n3) Refunds",)],
                                   "answer string")
    got = [(r["rank"], r["topic"]) for r in agg.topics_from_answer(answer, k=3).collect()]
    assert got == [(1, "Billing errors"), (2, "Late parcels"), (3, "Login issues")]


def test_topics_from_answer_handles_null(spark):
    answer = spark.createDataFrame([(None,)], "answer string")
    assert agg.topics_from_answer(answer).count() == 0
