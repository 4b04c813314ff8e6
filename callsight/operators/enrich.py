"""The main enrichment: language, English text, sentiment, topic and subtopic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.functions.text import letter_tokens
from callsight.functions.wordlists import TextResources
from callsight.operators.prepare import drop_short
from callsight.operators.text import (
    detect_language, translate_non_english, with_sentiment, with_topics,
)

ENRICHED_COLUMNS = ["original_language", "translated_transcript", "sentiment",
                    "primary_topic", "secondary_topic"]


def enrich_text(df: DataFrame, res: TextResources, text: str = "transcript") -> DataFrame:
    """Add the five enrichment columns to every row, without filtering.

    The English text is tokenised once and the tokens feed both the
    sentiment score and the topic classification.
    """
    out = detect_language(df, res, text=text)
    out = translate_non_english(out, res, text=text)
    out = out.withColumn("_en_tokens", letter_tokens("translated_transcript"))
    out = with_sentiment(out, res, "_en_tokens")
    out = out.withColumn("_en_distinct", F.array_distinct("_en_tokens"))
    out = with_topics(out, res, "_en_distinct")
    return out.drop("_en_tokens", "_en_distinct")


def enrich(df: DataFrame, res: TextResources, text: str = "transcript") -> DataFrame:
    """Enrich every usable interaction row.

    Drops rows whose text is NULL or at most five characters, then adds
    ``original_language`` (detected from the text, never the declared
    language), ``translated_transcript`` (English rows unchanged),
    ``sentiment`` of the English text, and ``primary_topic`` and
    ``secondary_topic`` from the taxonomy. All input columns pass through and
    repeated rows stay repeated.

    The whole chain is one narrow stage: a filter and projections over the
    scan, with the word lists evaluated once as subqueries. Transcripts are
    never shuffled or joined, so the result does not depend on how the input
    is split or ordered.
    """
    return enrich_text(drop_short(df, text), res, text=text)
