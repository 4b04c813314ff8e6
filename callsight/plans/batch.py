"""Batch jobs over a folder of interaction tables.

Each function takes a SparkSession and the folder holding the tables (one
Parquet dataset per table, see :mod:`callsight.sources.tables`) and returns
the job's result as a DataFrame. Nothing is collected to the driver.

Jobs that keep tables take the folder of those tables as ``store`` and return
the rows as stored. Without it they keep them in a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.functions.messages import TRANSLATE_INSTRUCTION, chat_messages, empty_options
from callsight.functions.wordlists import TextResources
from callsight.operators import (
    changes, chat, clustering, complaints, discovery, history, prepare, reports, responses, summarize, text, unify,
)
from callsight.operators.enrich import ENRICHED_COLUMNS, enrich
from callsight.session import new_run_dir
from callsight.sources import landing, taxonomy
from callsight.sources.buckets import BucketedTable
from callsight.sources.snapshots import read_latest, replace_table
from callsight.sources.tables import Tables

INTERACTION_COLUMNS = ["interaction_id", "date_created", "language", "country", "product",
                       "category", "damage_type", "transcript", "loaded_at"]


def text_resources(t: Tables) -> TextResources:
    """The default word lists and taxonomy of a folder of tables."""
    return TextResources(stop_words=t.stop_words(), glossary=t.glossary(),
                         sentiment_words=t.sentiment_words(), taxonomy=t.topic_taxonomy())


def usable_transcripts(t: Tables) -> DataFrame:
    return prepare.drop_short(t.call_transcripts())


def enriched_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable call transcript with language, English text, sentiment and topics."""
    t = Tables(spark, base_dir)
    return enrich(t.call_transcripts(), text_resources(t))


# ---- row-level steps ---------------------------------------------------
def drop_short_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interaction rows whose transcript is longer than five characters."""
    return usable_transcripts(Tables(spark, base_dir)).select(*INTERACTION_COLUMNS)


def detect_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detected language of every usable transcript."""
    t = Tables(spark, base_dir)
    return (text.detect_language(usable_transcripts(t), text_resources(t))
            .select("interaction_id", "transcript", "original_language"))


def translate_non_english(spark: SparkSession, base_dir: str) -> DataFrame:
    """English text of every usable transcript (glossary translation)."""
    t = Tables(spark, base_dir)
    res = text_resources(t)
    out = text.translate_non_english(text.detect_language(usable_transcripts(t), res), res)
    return out.select("interaction_id", "transcript", "original_language", "translated_transcript")


def _translated(t: Tables, res: TextResources) -> DataFrame:
    return text.translate_non_english(text.detect_language(usable_transcripts(t), res), res)


def score_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon sentiment of every translated transcript."""
    t = Tables(spark, base_dir)
    res = text_resources(t)
    return (text.score_sentiment(_translated(t, res), res)
            .select("interaction_id", "translated_transcript", "sentiment"))


def classify_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary topic of every translated transcript."""
    t = Tables(spark, base_dir)
    res = text_resources(t)
    return (text.classify_topic(_translated(t, res), res)
            .select("interaction_id", "translated_transcript", "primary_topic"))


def classify_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary topic and subtopic of every translated transcript."""
    t = Tables(spark, base_dir)
    res = text_resources(t)
    return (text.classify_topics(_translated(t, res), res)
            .select("interaction_id", "translated_transcript", "primary_topic", "secondary_topic"))


def topic_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable interaction with the array of all taxonomy topics."""
    t = Tables(spark, base_dir)
    return (text.with_topic_labels(usable_transcripts(t), text_resources(t))
            .select("interaction_id", "topic_labels"))


def subtopic_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every classified interaction with the subtopics of its own primary topic."""
    t = Tables(spark, base_dir)
    res = text_resources(t)
    classified = text.classify_topic(_translated(t, res), res)
    return (text.with_subtopic_labels(classified, res)
            .select("interaction_id", "primary_topic", "subtopic_labels"))


def enrich_call_transcripts(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """The main batch enrichment of call transcripts, which replaces the table ``processed``."""
    return replace_table(enriched_transcripts(spark, base_dir), f"{store or new_run_dir(spark, 'store')}/processed")


def refresh_dashboards(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """All dashboard reports, from interactions that are enriched and stored once.

    Replaces the tables ``processed`` and ``dashboard``.
    """
    store = store or new_run_dir(spark, "store")
    processed = enrich_call_transcripts(spark, base_dir, store)
    return replace_table(reports.dashboard(processed), f"{store}/dashboard")


def drop_untranslated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched rows that have a translation, as the incremental path appends them."""
    return (prepare.drop_untranslated(enriched_transcripts(spark, base_dir))
            .select("interaction_id", "transcript", "original_language", "translated_transcript",
                    "sentiment", "primary_topic", "secondary_topic"))


def conform_transcripts(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Interaction rows flagged with the first column over its declared length.

    Rows without a violation replace the table ``interactions``, the others ``quarantine``.
    """
    store = store or new_run_dir(spark, "store")
    good, bad = prepare.split_conforming(Tables(spark, base_dir).call_transcripts())
    stored = replace_table(good, f"{store}/interactions").withColumn("violation", F.lit(None).cast("string"))
    return stored.unionByName(replace_table(bad, f"{store}/quarantine"))


def sample_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeatable 30 percent sample of interactions, by interaction id."""
    return prepare.sample_rows(Tables(spark, base_dir).call_transcripts(), percent=30, seed=0)


# ---- reports ----------------------------------------------------------
def sentiment_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sentiment_by_topic(enriched_transcripts(spark, base_dir))


def sentiment_by_subtopic(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sentiment_by_subtopic(enriched_transcripts(spark, base_dir))


def sentiment_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sentiment_over_time(enriched_transcripts(spark, base_dir), "month")


def topic_sentiment_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.topic_sentiment_over_time(enriched_transcripts(spark, base_dir), "month")


def subtopic_sentiment_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.subtopic_sentiment_over_time(enriched_transcripts(spark, base_dir), "month")


def topic_volume_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.topic_volume_by_country(enriched_transcripts(spark, base_dir))


def volume_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.volume_by_topic(enriched_transcripts(spark, base_dir))


def volume_by_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.volume_by_sentiment(enriched_transcripts(spark, base_dir), 0.25)


def sentiment_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sentiment_by_language(enriched_transcripts(spark, base_dir))


def top_topics_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_topics_by(enriched_transcripts(spark, base_dir), "original_language", 3)


def sentiment_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sentiment_by_product(enriched_transcripts(spark, base_dir))


def sentiment_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sentiment_by_country(enriched_transcripts(spark, base_dir))


def volume_over_time_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.volume_over_time_by_topic(enriched_transcripts(spark, base_dir))


def negative_share_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.negative_share_by_product(enriched_transcripts(spark, base_dir))


def topic_share_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.topic_share_over_time(enriched_transcripts(spark, base_dir))


def emerging_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.emerging_topics(enriched_transcripts(spark, base_dir), weeks=4)


def sentiment_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sentiment_change_drivers(enriched_transcripts(spark, base_dir))


def complaint_outbreaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return complaints.complaint_outbreaks(enriched_transcripts(spark, base_dir))


def subtopic_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.subtopic_gap_report(enriched_transcripts(spark, base_dir))


def approx_sentiment_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_sentiment_quantiles(enriched_transcripts(spark, base_dir))


def approx_distinct_transcripts_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_distinct_by(usable_transcripts(Tables(spark, base_dir)), "product", "transcript")


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.late_arrival_profile(Tables(spark, base_dir).call_transcripts())


def language_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.language_mismatch(text.detect_language(usable_transcripts(t), text_resources(t)))


def model_call_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.model_call_estimate(text.detect_language(usable_transcripts(t), text_resources(t)))



# ---- change feed --------------------------------------------------------
def dedupe_change_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change feed with redelivered events removed."""
    return changes.dedupe_events(Tables(spark, base_dir).transcript_changes())


def inserts_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert events of the change feed."""
    return changes.inserts_only(Tables(spark, base_dir).transcript_changes())


def upsert_interactions(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """The interaction table brought up to date with the change feed, as a new version of ``interactions``."""
    t = Tables(spark, base_dir)
    return replace_table(changes.upsert_interactions(t.call_transcripts(), t.transcript_changes()),
                         f"{store or new_run_dir(spark, 'store')}/interactions")


def apply_transcript_changes(spark: SparkSession, base_dir: str, store: str | None = None,
                             n_buckets: int = 16) -> DataFrame:
    """The processed table merged with the change feed, enriching changed interactions only.

    The first run in a store enriches all interactions into ``processed_by_id``. Later ones start from
    that table and rewrite only the buckets that hold changes. ``n_buckets`` counts at the first run.
    """
    t = Tables(spark, base_dir)
    res = text_resources(t)
    table = BucketedTable(spark, f"{store or new_run_dir(spark, 'store')}/processed_by_id", "interaction_id", n_buckets)
    if not table.locations():
        changes.store_processed(enrich(t.call_transcripts(), res), table)
    changes.apply_to_table(table, t.transcript_changes(), res)
    return changes.current_rows(table)


def interaction_history(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Every usable version of every interaction, enriched, as the new table ``interaction_history``."""
    t = Tables(spark, base_dir)
    rows = enrich(history.versions(t.call_transcripts(), t.transcript_changes()), text_resources(t)).select(
        "interaction_id", "valid_from", "valid_to", "date_created", "country", "product", "transcript", *ENRICHED_COLUMNS)
    return replace_table(rows, f"{store or new_run_dir(spark, 'store')}/interaction_history")


# ---- chat sessions --------------------------------------------------------
def assemble_chat_transcripts(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """One speaker-tagged transcript per chat session, as the new table ``chat_interactions``."""
    return replace_table(chat.assemble_transcripts(Tables(spark, base_dir).chat_turns()),
                         f"{store or new_run_dir(spark, 'store')}/chat_interactions")


def enrich_chat_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assembled chat sessions enriched like call transcripts."""
    t = Tables(spark, base_dir)
    sessions = chat.assemble_transcripts(t.chat_turns())
    return (enrich(sessions, text_resources(t))
            .select("session_id", "channel", "started_at", "transcript", "original_language",
                    "translated_transcript", "sentiment", "primary_topic", "secondary_topic"))


def sentiment_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions and mean sentiment per chat channel."""
    return reports.sentiment_by_channel(enrich_chat_sessions(spark, base_dir))


def unify_interactions(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Every call and chat session once, enriched alike, as the new table ``all_interactions``."""
    t = Tables(spark, base_dir)
    rows = unify.unify(t.call_transcripts(), chat.assemble_transcripts(t.chat_turns()))
    return replace_table(enrich(rows, text_resources(t)), f"{store or new_run_dir(spark, 'store')}/all_interactions")


# ---- model responses --------------------------------------------------------
def extract_response_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer or score of every logged model response."""
    return responses.extract_response_field(Tables(spark, base_dir).model_responses())


def latest_model_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One usable answer per interaction and task from logged model calls."""
    t = Tables(spark, base_dir)
    return responses.latest_answers(responses.parse_responses(t.model_responses()), text_resources(t))


def model_response_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure and retry rates of model calls per task and model."""
    return responses.response_health(responses.parse_responses(Tables(spark, base_dir).model_responses()))


def enrich_from_model_answers(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Interactions filled from logged model answers, with the calls still to make; replaces ``processed``."""
    rows = responses.enriched_by_answers(detect_language(spark, base_dir), latest_model_answers(spark, base_dir))
    return replace_table(rows, f"{store or new_run_dir(spark, 'store')}/processed")


def translation_token_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of logged translation calls per detected language."""
    return responses.translation_token_usage(Tables(spark, base_dir).model_responses(), detect_language(spark, base_dir))


def build_chat_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Translation requests for every transcript not detected as English."""
    t = Tables(spark, base_dir)
    detected = text.detect_language(usable_transcripts(t), text_resources(t))
    needs = prepare.keep_where_computed(detected, F.col("original_language") != "en")
    return needs.select("interaction_id", "original_language",
                        chat_messages(TRANSLATE_INSTRUCTION, F.col("transcript")).alias("messages"),
                        empty_options().alias("options"))


# ---- discovery and summaries --------------------------------------------------
def _sampled_translations(t: Tables, res: TextResources, seed: int, percent: int = 30) -> DataFrame:
    # The sample depends on the key alone, so it is taken before any text work.
    rows = prepare.sample_rows(usable_transcripts(t), percent=percent, seed=seed)
    return text.translate_non_english(text.detect_language(rows, res), res)


def discover_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight candidate topics from a repeatable 30 percent sample."""
    t = Tables(spark, base_dir)
    res = text_resources(t)
    return discovery.discover_topics(_sampled_translations(t, res, seed=0), res, k=8, max_words=5,
                                     percent=30, seed=0)


def discover_topics_repeated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discovery on three samples, consolidated into one list."""
    t = Tables(spark, base_dir)
    res = text_resources(t)
    return discovery.discover_repeated(_translated(t, res), res, seeds=(0, 1, 2), k=8)


def discover_topics_unclassified(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate topics among interactions that fit no taxonomy topic."""
    t = Tables(spark, base_dir)
    res = text_resources(t)
    rows = prepare.sample_rows(t.call_transcripts(), percent=30, seed=0)
    return discovery.discover_topics(discovery.unclassified(enrich(rows, res)), res, k=8, percent=30, seed=0)


def cluster_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every translated transcript's k-means cluster (k = 8) with the cluster's size and top words."""
    t = Tables(spark, base_dir)
    res = text_resources(t)
    return clustering.cluster_transcripts(_translated(t, res), res, k=8)


def cluster_topic_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the eight k-means clusters of enriched transcripts spread over primary topics."""
    t = Tables(spark, base_dir)
    res = text_resources(t)
    clustered = clustering.cluster_transcripts(enrich(t.call_transcripts(), res), res, k=8,
                                               carry=("primary_topic",))
    return clustering.cluster_topic_alignment(clustered)


def topic_drift_by_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-to-month change in the size of eight clusters of similar wording."""
    t = Tables(spark, base_dir)
    res = text_resources(t)
    clustered = clustering.cluster_transcripts(_translated(t, res), res, k=8, carry=("date_created",))
    return clustering.cluster_drift(clustered, k=8)


def complaint_drivers_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight phrases of each product that stand out in negative interactions."""
    t = Tables(spark, base_dir)
    res = text_resources(t)
    return complaints.complaint_drivers(enrich(t.call_transcripts(), res), res, k=8)


def consolidate_discovery_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic lists of past discovery runs merged into one list of eight."""
    return discovery.consolidate_runs(Tables(spark, base_dir).discovery_runs(), k=8)


def approx_top_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phrases found in at least one percent of all translated transcripts."""
    t = Tables(spark, base_dir)
    res = text_resources(t)
    return discovery.approx_top_phrases(_translated(t, res), res, min_share=0.01)


def summarize_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-sentence extractive summary of every translated transcript."""
    t = Tables(spark, base_dir)
    res = text_resources(t)
    return summarize.summarize(_translated(t, res), res, sentences=2).select("interaction_id", "summary")


# ---- loading ----------------------------------------------------------------
def load_call_transcripts(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """The interaction table after loading every new CSV export; any invalid record fails the load."""
    log = landing.load_all_or_nothing(spark, Tables(spark, base_dir).landed_csv(), store or new_run_dir(spark, "store"))
    return log.read("interactions")


def load_call_transcripts_quarantine(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """The interaction table after loading the valid records of every new CSV export."""
    log = landing.load_with_quarantine(spark, Tables(spark, base_dir).landed_csv(), store or new_run_dir(spark, "store"))
    return log.read("interactions")


def enrich_landed_exports(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Processed interactions from landed CSV exports: loaded, invalid records set aside, and enriched."""
    t = Tables(spark, base_dir)
    log = landing.load_with_quarantine(spark, t.landed_csv(), store or new_run_dir(spark, "store"), text_resources(t))
    return log.read("processed")


def load_topic_taxonomy(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """The taxonomy rows unchanged, checked against the 255-character limit, as the new table ``topic_taxonomy``."""
    root = f"{store or new_run_dir(spark, 'store')}/topic_taxonomy"
    taxonomy.replace_taxonomy(Tables(spark, base_dir).topic_taxonomy(), root)
    return read_latest(spark, root)
