"""Word lists and the taxonomy as lookup values that travel with the query.

The text operators look words up in small dimension tables: function words
per language, a glossary, a sentiment lexicon and the topic taxonomy.

Lists that are searched for every word of a text become a :class:`WordLookup`: Spark
reduces the table to its distinct entries, and these are laid out as a hash table in a
constant of the plan. A Spark map is searched from its start, so the time for a word would
otherwise grow with the list. The short lists of topics and function words are single values
(an array or a map) from a scalar subquery, which Spark runs once per query.

Either way the values reach every task with the plan, like a broadcast, so the transcripts
themselves are never shuffled or joined. A list with more than ``max_entries`` entries fails
the job with a clear message instead of being shipped to every task.
"""

from __future__ import annotations

import json
import zlib
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsight.functions.text import letter_tokens, normalized_word

# Default bound on the entries of any one lookup list shipped to tasks.
DEFAULT_MAX_ENTRIES = 500_000

NOT_APPLICABLE = "N/A"
UNKNOWN_LANGUAGE = "unknown"
ENGLISH = "en"


def _bounded(value: Column, entries: Column, name: str, max_entries: int) -> Column:
    """``value``, or a query error when the list has more than ``max_entries``."""
    return F.when(
        entries > max_entries,
        F.raise_error(F.lit(f"lookup list '{name}' has more than {max_entries} entries; "
                            "raise max_entries or supply a model instead")),
    ).otherwise(value)


def _scalar(df: DataFrame) -> Column:
    return df.scalar()


class WordLookup:
    """A hash table from words to values, as a constant that lambdas over tokens can use.

    Words are dealt by their CRC-32 into buckets of about eight, so finding one takes the
    same time in lists of any length.
    """

    def __init__(self, entries: dict[str, object], value_type: str):
        self.size = 1 << (len(entries) // 8).bit_length()
        buckets: list[dict[str, object]] = [{} for _ in range(self.size)]
        for word, value in entries.items():
            buckets[zlib.crc32(word.encode()) % self.size][word] = value
        # Spark evaluates the constant expression once, when it plans the query.
        self.buckets = F.from_json(F.lit(json.dumps(buckets)), f"array<map<string,{value_type}>>")

    def __getitem__(self, word: Column) -> Column:
        """The word's value, or NULL."""
        return F.element_at(F.get(self.buckets, F.crc32(word.cast("binary")) % self.size), word)


@dataclass
class TextResources:
    """The lookup tables of the default text operators.

    ``stop_words (lang, word)``, ``glossary (src_lang, src_word, en_word)``,
    ``sentiment_words (word, kind)`` and ``taxonomy (topic, subtopic)``. Words
    are compared trimmed and lower-cased; repeats are ignored.
    """

    stop_words: DataFrame
    glossary: DataFrame | None = None
    sentiment_words: DataFrame | None = None
    taxonomy: DataFrame | None = None
    max_entries: int = DEFAULT_MAX_ENTRIES
    max_languages: int = 500
    _fetched: dict[str, list] = field(default_factory=dict, init=False, repr=False)

    def __post_init__(self):
        # The lists are small and size-checked, so each is read as a single
        # partition: its aggregations then need no shuffle at all.
        self.stop_words = self.stop_words.coalesce(1)
        if self.glossary is not None:
            self.glossary = self.glossary.coalesce(1)
        if self.sentiment_words is not None:
            self.sentiment_words = self.sentiment_words.coalesce(1)
        if self.taxonomy is not None:
            self.taxonomy = self.taxonomy.coalesce(1)

    def _entries(self, name: str, entries: DataFrame) -> list:
        """The rows of a list, fetched to the driver once and only if it is within the bound."""
        if name not in self._fetched:
            rows = entries.limit(self.max_entries + 1).collect()
            if len(rows) > self.max_entries:
                raise ValueError(f"lookup list '{name}' has more than {self.max_entries} entries; "
                                 "raise max_entries or supply a model instead")
            self._fetched[name] = rows
        return self._fetched[name]

    # ---- function words ------------------------------------------------
    def _stop_pairs(self) -> DataFrame:
        return (self.stop_words
                .select(F.col("lang"), normalized_word("word").alias("word"))
                .where(F.col("word") != "")
                .distinct())

    def stop_word_languages(self) -> WordLookup:
        """Each function word's languages, sorted."""
        languages: dict[str, list[str]] = {}
        for row in self._entries("stop_words", self._stop_pairs()):
            if row["lang"] is not None:
                languages.setdefault(row["word"], []).append(row["lang"])
        return WordLookup({word: sorted(langs) for word, langs in languages.items()}, "array<string>")

    def language_codes(self) -> list[str]:
        """Sorted codes of the languages that have function words.

        The hits of each are counted by an expression of its own, so their number is bounded.
        """
        codes = {row["lang"] for row in self._entries("stop_words", self._stop_pairs())} - {None}
        if len(codes) > self.max_languages:
            raise ValueError(f"stop_words has more than {self.max_languages} languages")
        return sorted(codes)

    def english_stop_words(self) -> Column:
        """Sorted array of English function words."""
        pairs = self._stop_pairs().where(F.col("lang") == ENGLISH)
        value = pairs.agg(_bounded(F.sort_array(F.collect_set("word")), F.count(F.lit(1)),
                                   "stop_words", self.max_entries))
        return _scalar(value)

    def all_stop_words(self) -> Column:
        """Sorted array of the function words of every language."""
        words = self._stop_pairs().select("word").distinct()
        value = words.agg(_bounded(F.sort_array(F.collect_list("word")), F.count(F.lit(1)),
                                   "stop_words", self.max_entries))
        return _scalar(value)

    # ---- glossary ------------------------------------------------------
    def glossary_words(self) -> WordLookup:
        """The English word for each ``language:word``, also with 'unknown' as the language.

        A source word with several English words maps to the alphabetically
        first. For text of unknown language a word takes the entry of the first
        glossary language, in alphabetical order of the language codes, that
        holds it.
        """
        if self.glossary is None:
            raise ValueError("translation needs a glossary")
        entries = (self.glossary
                   .select(F.col("src_lang").alias("lang"),
                           normalized_word("src_word").alias("word"),
                           normalized_word("en_word").alias("en"))
                   # Only letter words can ever match a letter run of the text.
                   .where(F.col("lang").isNotNull() & F.col("word").rlike(r"^\p{L}+$"))
                   .groupBy("lang", "word").agg(F.min("en").alias("en")))
        words: dict[str, str] = {}
        for row in sorted(self._entries("glossary", entries), key=lambda r: r["lang"]):
            if row["en"] is not None:
                words[f"{row['lang']}:{row['word']}"] = row["en"]
                words.setdefault(f"{UNKNOWN_LANGUAGE}:{row['word']}", row["en"])
        return WordLookup(words, "string")

    # ---- sentiment lexicon ---------------------------------------------
    def _words_by_kind(self) -> dict[str, set[str]]:
        if self.sentiment_words is None:
            raise ValueError("sentiment scoring needs sentiment_words")
        rows = self.sentiment_words.select(normalized_word("word").alias("word"),
                                           F.lower(F.trim("kind")).alias("kind")).distinct()
        kinds: dict[str, set[str]] = {"positive": set(), "negative": set(), "negator": set()}
        for row in self._entries("sentiment_words", rows):
            if row["word"] is not None and row["kind"] in kinds:
                kinds[row["kind"]].add(row["word"])
        return kinds

    def polarity(self) -> WordLookup:
        """+1 for positive words, -1 for negative ones.

        A word listed both positive and negative counts as neither.
        """
        kinds = self._words_by_kind()
        return WordLookup({word: 1 for word in kinds["positive"] - kinds["negative"]}
                          | {word: -1 for word in kinds["negative"] - kinds["positive"]}, "int")

    def opinion_words(self) -> WordLookup:
        """1 for each word listed as positive, negative or both."""
        kinds = self._words_by_kind()
        return WordLookup({word: 1 for word in kinds["positive"] | kinds["negative"]}, "int")

    def negators(self) -> WordLookup:
        """-1 for each negation word, which flips the polarity of the next word."""
        return WordLookup({word: -1 for word in self._words_by_kind()["negator"]}, "int")

    # ---- taxonomy ------------------------------------------------------
    def _require_taxonomy(self) -> DataFrame:
        if self.taxonomy is None:
            raise ValueError("classification needs a taxonomy")
        return self.taxonomy

    def _label_words(self, labels: DataFrame, label_col: str) -> DataFrame:
        """(label, words): a label's distinct lower-cased words minus English stop words."""
        return labels.select(
            label_col,
            F.array_except(F.array_distinct(letter_tokens(label_col)),
                           self.english_stop_words()).alias("words"))

    def topic_labels(self) -> Column:
        """Sorted array of the distinct non-NULL topics, compared exactly."""
        tax = self._require_taxonomy()
        value = tax.where(F.col("topic").isNotNull()).agg(
            _bounded(F.sort_array(F.collect_set("topic")), F.count(F.lit(1)),
                     "taxonomy", self.max_entries))
        return _scalar(value)

    def scored_topics(self) -> Column:
        """array<struct<label, words>> of all topics, sorted by label."""
        tax = self._require_taxonomy()
        labels = tax.where(F.col("topic").isNotNull()).select(F.col("topic").alias("label")).distinct()
        words = self._label_words(labels, "label")
        value = words.agg(
            _bounded(F.sort_array(F.collect_list(F.struct("label", "words"))),
                     F.count(F.lit(1)), "taxonomy", self.max_entries))
        return _scalar(value)

    def subtopics_by_topic(self) -> Column:
        """map<lower(topic), array<struct<label, words>>>.

        Topics that differ only in case share one merged set of subtopics;
        repeated pairs add nothing; NULL subtopics are left out.
        """
        tax = self._require_taxonomy()
        pairs = (tax.where(F.col("topic").isNotNull() & F.col("subtopic").isNotNull())
                 .select(F.lower("topic").alias("topic_key"), F.col("subtopic").alias("label"))
                 .distinct())
        words = self._label_words(pairs.select("label").distinct(), "label")
        children = (pairs.join(words, "label")
                    .groupBy("topic_key")
                    .agg(F.sort_array(F.collect_list(F.struct("label", "words"))).alias("children"),
                         F.count(F.lit(1)).alias("n")))
        value = children.agg(
            _bounded(F.map_from_entries(F.collect_list(F.struct("topic_key", "children"))),
                     F.sum("n"), "taxonomy", self.max_entries))
        return _scalar(value)
