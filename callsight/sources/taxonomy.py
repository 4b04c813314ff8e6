"""Loading the two-level topic taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.schemas import TAXONOMY_LENGTH_LIMIT, TOPIC_TAXONOMY
from callsight.sources.snapshots import write_snapshot


def taxonomy_from_pairs(spark: SparkSession, pairs: list[tuple[str | None, str | None]]) -> DataFrame:
    """A taxonomy table from literal (topic, subtopic) pairs."""
    return spark.createDataFrame(pairs, TOPIC_TAXONOMY)


def checked_taxonomy(taxonomy: DataFrame, limit: int = TAXONOMY_LENGTH_LIMIT) -> DataFrame:
    """The taxonomy unchanged, failing the query if a value exceeds ``limit`` characters.

    Case, spaces, apostrophes, the literal N/A, NULLs and repeated pairs are kept.
    """
    too_long = (F.length("topic") > limit) | (F.length("subtopic") > limit)
    # A filter that raises is never pruned away, so even a bare count fails.
    failure = F.raise_error(F.lit(f"taxonomy value longer than {limit} characters"))
    return taxonomy.where(F.when(too_long, failure).otherwise(F.lit(True))).select("topic", "subtopic")


def replace_taxonomy(taxonomy: DataFrame, table_root: str) -> str:
    """Replace the taxonomy table with the checked rows; return the new version's path.

    The check runs inside the write job, so an over-long value fails the job
    before the new version is committed and readers keep the previous one.
    """
    return write_snapshot(checked_taxonomy(taxonomy).coalesce(1), table_root)
