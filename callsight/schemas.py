"""Declared schemas of the interaction tables and their results."""

from pyspark.sql.types import (
    ArrayType, DateType, DecimalType, IntegerType,
    LongType, MapType, StringType, StructField, StructType, TimestampType,
)

# Declared maximum lengths of the interaction table's bounded text columns,
# in table order (the transcript itself is unbounded).
INTERACTION_LENGTH_LIMITS = [
    ("language", 60),
    ("country", 60),
    ("product", 60),
    ("category", 60),
    ("damage_type", 90),
]

# Declared maximum length of taxonomy values.
TAXONOMY_LENGTH_LIMIT = 255

CSV_COLUMNS = ["date_created", "language", "country", "product", "category",
               "damage_type", "transcript"]

CSV_RECORD = StructType([
    StructField("date_created", DateType()),
    StructField("language", StringType()),
    StructField("country", StringType()),
    StructField("product", StringType()),
    StructField("category", StringType()),
    StructField("damage_type", StringType()),
    StructField("transcript", StringType()),
])

CALL_TRANSCRIPTS = StructType([
    StructField("interaction_id", LongType()),
    *CSV_RECORD.fields,
    StructField("loaded_at", TimestampType()),
])

TRANSCRIPT_CHANGES = StructType([
    StructField("interaction_id", LongType()),
    StructField("action", StringType()),
    StructField("sequence", LongType()),
    StructField("changed_at", TimestampType()),
    *CSV_RECORD.fields,
])

CHAT_TURNS = StructType([
    StructField("session_id", LongType()),
    StructField("turn_no", IntegerType()),
    StructField("speaker", StringType()),
    StructField("body", StringType()),
    StructField("sent_at", TimestampType()),
    StructField("channel", StringType()),
])

MODEL_RESPONSES = StructType([
    StructField("response_id", LongType()),
    StructField("interaction_id", LongType()),
    StructField("task", StringType()),
    StructField("model", StringType()),
    StructField("payload", StringType()),
    StructField("received_at", TimestampType()),
])

LANDED_CSV = StructType([
    StructField("file_id", LongType()),
    StructField("file_name", StringType()),
    StructField("body", StringType()),
    StructField("landed_at", TimestampType()),
])

TOPIC_TAXONOMY = StructType([
    StructField("topic", StringType()),
    StructField("subtopic", StringType()),
])

DISCOVERY_RUNS = StructType([
    StructField("run_id", LongType()),
    StructField("run_at", TimestampType()),
    StructField("position", IntegerType()),
    StructField("topic", StringType()),
])

STOP_WORDS = StructType([
    StructField("lang", StringType()),
    StructField("word", StringType()),
])

SENTIMENT_WORDS = StructType([
    StructField("word", StringType()),
    StructField("kind", StringType()),
])

GLOSSARY = StructType([
    StructField("src_lang", StringType()),
    StructField("src_word", StringType()),
    StructField("en_word", StringType()),
])

TABLES = {
    "call_transcripts": CALL_TRANSCRIPTS,
    "transcript_changes": TRANSCRIPT_CHANGES,
    "chat_turns": CHAT_TURNS,
    "model_responses": MODEL_RESPONSES,
    "landed_csv": LANDED_CSV,
    "topic_taxonomy": TOPIC_TAXONOMY,
    "discovery_runs": DISCOVERY_RUNS,
    "stop_words": STOP_WORDS,
    "sentiment_words": SENTIMENT_WORDS,
    "glossary": GLOSSARY,
}

# Result of the incremental path: the processed interaction table.
PROCESSED_TRANSCRIPTS = StructType([
    StructField("interaction_id", LongType()),
    StructField("source_transcript", StringType()),
    StructField("original_language", StringType()),
    StructField("translated_transcript", StringType()),
    StructField("sentiment", DecimalType(3, 2)),
    StructField("primary_topic", StringType()),
    StructField("secondary_topic", StringType()),
    StructField("processing_timestamp", TimestampType()),
])

CHAT_MESSAGE = StructType([
    StructField("role", StringType()),
    StructField("content", StringType()),
])
CHAT_MESSAGES = ArrayType(CHAT_MESSAGE)
OPTIONS = MapType(StringType(), StringType())
