"""callsight: customer-interaction analytics on Apache Spark.

Loads support-call and chat transcripts, detects their language, translates
them to English, scores sentiment, classifies them against a two-level topic
taxonomy, proposes new topics and reports trends. Batch tables and incremental
Structured Streaming runs share the same DataFrame operators.

Subpackages:

- ``sources``: table readers, CSV landing loads, taxonomy load.
- ``functions``: Column-level building blocks (tokens, exact rounding,
  word-list lookups, JSON response fields, chat messages).
- ``operators``: DataFrame -> DataFrame operators (enrichment, reports,
  discovery, change merging, chat assembly, model hooks).
- ``streaming``: incremental feeds and streaming jobs.
- ``plans``: ready-made jobs that read a folder of tables and return results.
"""

__version__ = "0.1.0"
