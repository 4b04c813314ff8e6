"""Default text operators: language, translation, sentiment, topic labels.

Each operator adds columns computed from the row's own text and the small
lookup values of :class:`~callsight.functions.wordlists.TextResources`. They
are narrow (no shuffle, no join of the text) and use only built-in Spark
expressions. :mod:`callsight.operators.models` runs a user-supplied model in
place of any of them.

Performance note: Spark inlines a column that is referenced once into its
consumer, even when that one reference sits inside a lambda, where it would
then be evaluated once per array element. Token arrays are therefore bound to
columns that every consumer references at top level, so each text is
tokenised once per step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsight.functions.text import (
    letter_runs_and_gaps, letter_tokens, ratio_in_hundredths,
)
from callsight.functions.wordlists import (
    ENGLISH, NOT_APPLICABLE, UNKNOWN_LANGUAGE, TextResources, WordLookup,
)


def empty_strings() -> Column:
    return F.array().cast("array<string>")


def _null_string() -> Column:
    return F.lit(None).cast("string")


def with_lookups(df: DataFrame, lookups: dict[str, Column], build) -> DataFrame:
    """Bind lookup values (scalar subqueries) to columns, apply ``build``, drop them.

    Spark does not accept a subquery inside a lambda, but does accept a column
    that holds its value; the subquery still runs once per query.
    """
    return build(df.withColumns(lookups)).drop(*lookups)


# ---- language ---------------------------------------------------------
def language_hits(tokens: Column, word_languages: WordLookup) -> Column:
    """For each token found in a function-word list, the list's language.

    A word listed for two languages yields both.
    """
    return F.flatten(F.transform(tokens, lambda t: F.coalesce(word_languages[t], empty_strings())))


def language_of_hits(hits: Column, languages: list[str]) -> Column:
    """Language with most hits; ties to the alphabetically first; else 'unknown'."""
    if not languages:
        return F.when(hits.isNotNull(), F.lit(UNKNOWN_LANGUAGE))
    # The minimum of (-hits, lang) is the most hits, then the smallest code.
    def is_code(code: str):
        return lambda h: h == code

    ranked = [F.struct((-F.size(F.filter(hits, is_code(code)))).alias("neg_hits"),
                       F.lit(code).alias("lang"))
              for code in sorted(languages)]
    best = F.least(*ranked) if len(ranked) > 1 else ranked[0]
    return F.when(best["neg_hits"] < 0, best["lang"]).otherwise(F.lit(UNKNOWN_LANGUAGE))


def detect_language(df: DataFrame, res: TextResources, text: str = "transcript",
                    out: str = "original_language") -> DataFrame:
    """Add ``out``: the language of ``text`` by function-word counts.

    Tokens are the lower-cased letter runs; each language's hits are the
    tokens in its word list. Ignores any declared language column.
    """
    return (df.withColumn("_lang_hits", language_hits(letter_tokens(text), res.stop_word_languages()))
            .withColumn(out, language_of_hits(F.col("_lang_hits"), res.language_codes()))
            .drop("_lang_hits"))


# ---- translation ------------------------------------------------------
def glossary_translation(text: Column, lang: Column, glossary: WordLookup) -> Column:
    """Word-for-word translation of ``text`` from ``lang`` into English.

    Letter runs found in the language's glossary are replaced by their
    English word; all other runs (unknown words, spaces, punctuation, line
    breaks, speaker-tag colons) are kept as they are.
    """
    runs, gaps = letter_runs_and_gaps(text)
    translated = F.concat(F.transform(runs, lambda r: F.coalesce(glossary[F.concat(lang, F.lit(":"), F.lower(r))], r)),
                          F.array(F.lit("")))
    # gaps has one piece more than runs; the padded "" pairs with the last gap.
    return F.array_join(F.zip_with(gaps, translated, lambda g, w: F.concat(g, w)), "")


def translation(text: Column, lang: Column, glossary: WordLookup) -> Column:
    """``text`` itself when ``lang`` is 'en', else its glossary translation."""
    return F.when(lang == ENGLISH, text).otherwise(glossary_translation(text, lang, glossary))


def translate_non_english(df: DataFrame, res: TextResources, text: str = "transcript",
                          lang: str = "original_language",
                          out: str = "translated_transcript") -> DataFrame:
    """Add ``out``: English text of every row.

    English rows pass unchanged; every other language, 'unknown' included,
    is translated word for word with the glossary.
    """
    return df.withColumn(out, translation(F.col(text), F.col(lang), res.glossary_words()))


# ---- sentiment --------------------------------------------------------
def signed_hits(tokens: Column, polarity: WordLookup, negators: WordLookup) -> Column:
    """Per token: +1 / -1 for a lexicon word (flipped right after a negator), else 0."""
    return F.transform(tokens, lambda t, i: F.coalesce(
        polarity[t] * F.when(i > 0, F.coalesce(negators[F.element_at(tokens, i)], F.lit(1))).otherwise(F.lit(1)), F.lit(0)))


def sentiment_of_counts(positive: Column, negative: Column) -> Column:
    """(P - N) / (P + N) rounded half away from zero to hundredths; 0.0 without hits."""
    return F.when(positive.isNull(), F.lit(None).cast("double")).when(
        positive + negative == 0, F.lit(0.0)).otherwise(
        ratio_in_hundredths(positive - negative, positive + negative) / F.lit(100.0))


def with_sentiment(df: DataFrame, res: TextResources, tokens: str, out: str = "sentiment") -> DataFrame:
    """Add ``out`` from an existing column of lower-cased tokens."""
    return (df.withColumn("_signed", signed_hits(F.col(tokens), res.polarity(), res.negators()))
            .withColumn("_pos", F.size(F.filter("_signed", lambda s: s > 0)))
            .withColumn("_neg", F.size(F.filter("_signed", lambda s: s < 0)))
            .withColumn(out, F.when(F.col(tokens).isNull(), F.lit(None).cast("double"))
                        .otherwise(sentiment_of_counts(F.col("_pos"), F.col("_neg"))))
            .drop("_signed", "_pos", "_neg"))


def score_sentiment(df: DataFrame, res: TextResources, text: str = "translated_transcript",
                    out: str = "sentiment") -> DataFrame:
    """Add ``out``: lexicon sentiment of ``text`` in [-1, 1] (NULL text gives NULL).

    Each positive or negative word counts once for its kind, or for the
    opposite kind right after a negation word; the score is (P - N) / (P + N)
    in whole hundredths, 0.0 without hits.
    """
    return (with_sentiment(df.withColumn("_tokens", letter_tokens(text)), res, "_tokens", out)
            .drop("_tokens"))


# ---- classification ---------------------------------------------------
def best_label(candidates: Column, distinct_tokens: Column) -> Column:
    """Best of ``candidates`` (array<struct<label, words>>) for a text.

    A label's score is the number of its words found among the text's
    distinct tokens. The highest positive score wins, ties going to the
    smallest label in code-point order. 'N/A' is never scored; with no
    positive score the result is 'N/A' when offered, else NULL (also for no
    candidates or NULL text).
    """
    scored = F.filter(
        F.transform(candidates, lambda c: F.struct(
            (-F.size(F.array_intersect(c["words"], distinct_tokens))).alias("neg_score"),
            c["label"].alias("label"))),
        lambda s: (s["neg_score"] < 0) & (s["label"] != NOT_APPLICABLE))
    fallback = F.when(F.exists(candidates, lambda c: c["label"] == NOT_APPLICABLE), F.lit(NOT_APPLICABLE))
    # Texts without any word skip scoring; this also keeps the token column
    # referenced outside the lambda so it is computed once per row.
    evidence = F.when(F.size(distinct_tokens) > 0, F.array_min(scored)["label"])
    return F.when(distinct_tokens.isNull(), _null_string()).otherwise(F.coalesce(evidence, fallback))


def with_topics(df: DataFrame, res: TextResources, distinct_tokens: str,
                primary: str = "primary_topic", secondary: str | None = "secondary_topic") -> DataFrame:
    """Add the primary topic (and the subtopic) from a column of distinct tokens."""
    if secondary is None:
        return with_lookups(df, {"_topics": res.scored_topics()}, lambda d: d.withColumn(
            primary, best_label(F.col("_topics"), F.col(distinct_tokens))))
    lookups = {"_topics": res.scored_topics(), "_children": res.subtopics_by_topic()}
    return with_lookups(df, lookups, lambda d: (
        d.withColumn(primary, best_label(F.col("_topics"), F.col(distinct_tokens)))
         .withColumn(secondary, best_label(F.element_at(F.col("_children"), F.lower(F.col(primary))),
                                           F.col(distinct_tokens)))))


def classify_topic(df: DataFrame, res: TextResources, text: str = "translated_transcript",
                   out: str = "primary_topic") -> DataFrame:
    """Add ``out``: the taxonomy topic with most word evidence in ``text``."""
    return (with_topics(df.withColumn("_dtoks", F.array_distinct(letter_tokens(text))), res,
                        "_dtoks", primary=out, secondary=None)
            .drop("_dtoks"))


def classify_topics(df: DataFrame, res: TextResources, text: str = "translated_transcript",
                    primary: str = "primary_topic", secondary: str = "secondary_topic") -> DataFrame:
    """Add a primary topic, then a subtopic chosen among that topic's children only.

    Children are matched on the lower-cased topic, so case variants of a topic
    share one set. A NULL or unmatched primary topic gives a NULL subtopic;
    the subtopic is always a child of the primary topic.
    """
    return (with_topics(df.withColumn("_dtoks", F.array_distinct(letter_tokens(text))), res,
                        "_dtoks", primary=primary, secondary=secondary)
            .drop("_dtoks"))


def with_topic_labels(df: DataFrame, res: TextResources, out: str = "topic_labels") -> DataFrame:
    """Add ``out``: the sorted distinct topics of the taxonomy, the same on every row."""
    return df.withColumn(out, F.coalesce(res.topic_labels(), empty_strings()))


def with_subtopic_labels(df: DataFrame, res: TextResources, topic: str = "primary_topic",
                         out: str = "subtopic_labels") -> DataFrame:
    """Add ``out``: the sorted subtopics of the row's own topic, matched case-insensitively.

    A NULL or unmatched topic gives an empty array. Row count is unchanged.
    """
    return with_lookups(df, {"_children": res.subtopics_by_topic()}, lambda d: d.withColumn(
        out, F.coalesce(F.transform(F.element_at(F.col("_children"), F.lower(F.col(topic))),
                                    lambda c: c["label"]), empty_strings())))
