"""Logged hosted-model calls: answers, retries and health.

Payloads are parsed with Spark's variant type, so malformed or truncated JSON,
HTML error pages and JSON null all give NULL instead of failing the query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsight.functions.wordlists import TextResources

# Where each task's answer sits in the response JSON.
ANSWER_PATHS = {"complete": "$.choices[0].messages", "aggregate": "$.choices[0].messages",
                "classify": "$.label"}
SCORE_PATH = "$.score"
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _value_at(payload: Column, path: str) -> Column:
    """The JSON value at ``path``, NULL if anything but white space follows the document.

    The parser stops at the end of the first value, so the payload is read as the first
    element of an array. Its digest follows as the second, and is found there only if the payload is one whole value.
    """
    digest = F.md5(payload.cast("binary"))
    parsed = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(',"'), digest, F.lit('"]')))
    whole = F.try_variant_get(parsed, "$[1]", "string") == digest
    return F.when(whole, F.try_variant_get(parsed, path.replace("$", "$[0]", 1), "variant"))


def json_string_at(payload: Column, path: str) -> Column:
    """The decoded string at ``path`` when it is a JSON string, else NULL."""
    v = _value_at(payload, path)
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def json_number_at(payload: Column, path: str) -> Column:
    """The number at ``path`` as a double when it is a JSON number, else NULL."""
    v = _value_at(payload, path)
    return F.when(F.schema_of_variant(v).rlike(NUMBER_TYPES), F.try_variant_get(v, "$", "double"))


def json_whole_number_at(payload: Column, path: str) -> Column:
    """The whole number at ``path``, else NULL."""
    v = _value_at(payload, path)
    return F.when(F.schema_of_variant(v).isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(v, "$", "bigint"))


def answer_of(task: Column, payload: Column) -> Column:
    expr = F.lit(None).cast("string")
    for name, path in ANSWER_PATHS.items():
        expr = F.when(task == name, json_string_at(payload, path)).otherwise(expr)
    return expr


def parse_responses(responses: DataFrame) -> DataFrame:
    """All response columns plus ``answer`` (completion message or label) and ``score``."""
    return responses.select(
        "*",
        answer_of(F.col("task"), F.col("payload")).alias("answer"),
        F.when(F.col("task") == "sentiment", json_number_at(F.col("payload"), SCORE_PATH)).alias("score"))


def extract_response_field(responses: DataFrame) -> DataFrame:
    """Answer or score of every logged response, one row each."""
    return parse_responses(responses).select("response_id", "interaction_id", "task", "answer", "score")


def latest_answers(parsed: DataFrame, res: TextResources) -> DataFrame:
    """One usable answer per (interaction, task): the latest successful retry.

    A classifier label that is not exactly one of the taxonomy's topics counts
    as no answer. The latest response with an answer (or score) wins, ties to
    the larger response id. Responses are reduced with ``max_by`` in a
    partially aggregated group-by.
    """
    usable = F.when(F.col("task") == "sentiment", F.col("score").isNotNull()).when(
        F.col("task") == "classify",
        F.col("answer").isNotNull() & F.array_contains(F.col("_topics"), F.col("answer"))).otherwise(
        F.col("answer").isNotNull())
    order = F.when(usable, F.struct("received_at", "response_id"))
    return (parsed.withColumn("_topics", res.topic_labels())
            .groupBy("interaction_id", "task")
            .agg(F.count(F.lit(1)).alias("n_calls"),
                 F.max_by(F.struct("answer", "score"), order).alias("_best"))
            .select("interaction_id", "task", "n_calls",
                    F.col("_best")["answer"].alias("answer"), F.col("_best")["score"].alias("score")))


def response_health(parsed: DataFrame) -> DataFrame:
    """Failure and retry rates per (task, model)."""
    per_interaction = (parsed.groupBy("task", "model", "interaction_id")
                       .agg(F.count(F.lit(1)).alias("n"),
                            F.count(F.when(F.col("answer").isNull() & F.col("score").isNull(), F.lit(1)))
                            .alias("failed")))
    return (per_interaction.groupBy("task", "model")
            .agg(F.sum("n").alias("n_calls"), F.sum("failed").alias("n_failed"),
                 F.count(F.lit(1)).alias("n_interactions"),
                 F.count(F.when(F.col("n") > 1, F.lit(1))).alias("n_retried"))
            .withColumn("failure_rate", F.col("n_failed") / F.col("n_calls")))


def enriched_by_answers(detected: DataFrame, answers: DataFrame) -> DataFrame:
    """Interactions with what models have already answered about them, and the tasks still ``pending``.

    ``detected`` has interaction_id, transcript and original_language, ``answers`` comes from
    :func:`latest_answers`. English transcripts are their own translation.
    """
    def value(task: str, column: str) -> Column:
        return F.max(F.when(F.col("task") == task, F.col(column))).alias(task)

    by_id = answers.where(F.col("task").isin("complete", "sentiment", "classify")).groupBy("interaction_id").agg(
        value("complete", "answer"), value("sentiment", "score"), value("classify", "answer"))
    rows = detected.select("interaction_id", "transcript", "original_language").join(by_id, "interaction_id", "left")
    translated = F.when(F.col("original_language") == "en", F.col("transcript")).otherwise(F.col("complete"))
    values = {"complete": translated, "sentiment": F.col("sentiment"), "classify": F.col("classify")}
    pending = F.array_compact(F.array(*[F.when(found.isNull(), F.lit(task)) for task, found in values.items()]))
    return rows.select("interaction_id", "transcript", "original_language", translated.alias("translated_transcript"),
                       "sentiment", F.col("classify").alias("primary_topic"), pending.alias("pending"))


def translation_token_usage(responses: DataFrame, detected: DataFrame) -> DataFrame:
    """Tokens that logged translation calls used, per detected language and transcript character.

    A call belongs to its interaction's longest transcript, of equally long ones the first in
    code-point order. Calls without one form the group with a NULL language.
    """
    calls = responses.where("task = 'complete'").select(
        "interaction_id", json_whole_number_at(F.col("payload"), "$.usage.prompt_tokens").alias("prompt"),
        json_whole_number_at(F.col("payload"), "$.usage.completion_tokens").alias("completion"))
    used = (calls.where("prompt IS NOT NULL AND completion IS NOT NULL").groupBy("interaction_id")
            .agg(F.count(F.lit(1)).alias("calls"), F.sum("prompt").alias("prompt"), F.sum("completion").alias("completion")))
    longest = (detected.groupBy("interaction_id")
               .agg(F.min(F.struct((-F.length("transcript")).alias("chars"), "transcript", "original_language")).alias("t"))
               .select("interaction_id", "t.original_language", (-F.col("t.chars")).cast("bigint").alias("chars")))
    totals = (used.join(longest, "interaction_id", "left").groupBy("original_language")
              .agg(F.sum("calls").alias("n_calls"), F.sum("prompt").alias("prompt_tokens"),
                   F.sum("completion").alias("completion_tokens"),
                   F.coalesce(F.sum(F.col("chars") * F.col("calls")), F.lit(0)).cast("bigint").alias("transcript_chars")))
    return totals.withColumn("tokens_per_char", F.when(F.col("transcript_chars") > 0, (
        F.col("prompt_tokens") + F.col("completion_tokens")) / F.col("transcript_chars")))
