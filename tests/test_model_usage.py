"""Reuse of logged model answers and the tokens they cost. All payloads are made up for the tests."""

import datetime as dt

from callsight.operators import responses


def test_text_after_the_json_value_gives_null(spark):
    payloads = {'{"label":"x"}': "x", ' {"label":"x"} ': "x", '{"label":"x"}]': None, '{"label":"x"}] rest': None,
                '{"label":"x"},{"label":"y"}': None, '{"label":"x"} rest': None, '{"label":"x"},7]': None, "": None, None: None}
    df = spark.createDataFrame([(i, 1, "classify", "m", p, dt.datetime(2024, 1, 1)) for i, p in enumerate(payloads)],
                               "response_id long, interaction_id long, task string, model string, payload string, received_at timestamp")
    found = {r.response_id: r.answer for r in responses.extract_response_field(df).collect()}
    assert found == dict(enumerate(payloads.values()))


def test_pending_lists_exactly_the_missing_tasks(spark):
    detected = spark.createDataFrame([(1, "hello", "en"), (1, "hello", "en"), (2, "hallo", "de"), (3, "salut", "fr")],
                                     "interaction_id long, transcript string, original_language string")
    answers = spark.createDataFrame(
        [(1, "sentiment", None, 0.5), (1, "complete", "other", None), (2, "complete", "", None), (2, "classify", "Topic", None),
         (2, "sentiment", None, None), (9, "classify", "Topic", None)],
        "interaction_id long, task string, answer string, score double")
    found = sorted((tuple(r)[0], *tuple(r)[3:]) for r in responses.enriched_by_answers(detected, answers).collect())
    assert found == [(1, "hello", 0.5, None, ["classify"]), (1, "hello", 0.5, None, ["classify"]),
                     (2, "", None, "Topic", ["sentiment"]), (3, None, None, None, ["complete", "sentiment", "classify"])]


def test_token_usage_counts_each_call_with_the_longest_transcript(spark):
    usage = '{"choices": [], "usage": {"prompt_tokens": %s, "completion_tokens": %s}}'
    calls = [(1, "complete", usage % (10, 5)), (1, "complete", usage % (10, 0)), (2, "complete", usage % (1, 1)),
             (1, "complete", usage % ("1.5", 2)), (1, "complete", "<html>"), (1, "classify", usage % (9, 9)), (1, "complete", None)]
    logged = spark.createDataFrame(calls, "interaction_id long, task string, payload string")
    detected = spark.createDataFrame([(1, "hallo", "de"), (1, "hi", "en"), (3, "unused", "fr")],
                                     "interaction_id long, transcript string, original_language string")
    found = {tuple(r) for r in responses.translation_token_usage(logged, detected).collect()}
    assert found == {("de", 2, 20, 5, 10, 2.5), (None, 1, 1, 1, 0, None)}
