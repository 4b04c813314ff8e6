"""Row filters and checks applied before and after the costly text steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsight.functions.text import sample_bucket
from callsight.schemas import INTERACTION_LENGTH_LIMITS

MIN_TRANSCRIPT_CHARS = 5


def drop_short(df: DataFrame, text: str = "transcript",
               longer_than: int = MIN_TRANSCRIPT_CHARS) -> DataFrame:
    """Keep rows whose text is not NULL and has more than ``longer_than`` characters.

    Characters are Unicode code points of the untrimmed value, so six spaces
    are kept and five accented letters are dropped. Runs before any costly
    step so that stubs never reach language detection or translation.
    """
    return df.where(F.length(text) > longer_than)


def keep_where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Keep rows where ``condition`` holds, evaluating it above the projections.

    A plain ``where`` on a column produced by costly projections (detection,
    translation, classification) is pushed by the optimizer below those
    projections with the expressions substituted, so the text work would run
    twice: once in the filter and once in the projection. Expressing the
    filter as a generator (each row yields one copy when the condition holds,
    none otherwise) keeps it where it is written. A NULL condition drops the row.
    """
    columns = df.columns
    return (df.withColumn("_copies", F.when(condition, F.lit(1)).otherwise(F.lit(0)))
              .select(*columns, F.explode(F.array_repeat(F.lit(True), F.col("_copies"))).alias("_kept"))
              .drop("_kept"))


def drop_untranslated(df: DataFrame, translated: str = "translated_transcript") -> DataFrame:
    """Drop rows whose translation is NULL (an empty translation is kept)."""
    return keep_where_computed(df, F.col(translated).isNotNull())


def sample_rows(df: DataFrame, percent: int = 30, seed: int = 0,
                key: str = "interaction_id") -> DataFrame:
    """Repeatable ``percent`` sample of rows, decided by ``key`` alone.

    Uses :func:`callsight.functions.text.sample_bucket`, so the same rows are
    kept however the data is partitioned or ordered, rows sharing a key are
    kept or dropped together, and a larger percentage only adds rows.
    """
    return df.where(sample_bucket(seed, key) < percent)


def first_length_violation(limits=INTERACTION_LENGTH_LIMITS) -> Column:
    """Name of the first column longer than its declared limit, else NULL."""
    expr = F.lit(None).cast("string")
    for name, limit in reversed(limits):
        expr = F.when(F.length(name) > limit, F.lit(name)).otherwise(expr)
    return expr


def conform(df: DataFrame, limits=INTERACTION_LENGTH_LIMITS) -> DataFrame:
    """Add ``violation``: the first column over its declared length, or NULL.

    Lengths count code points of the untrimmed value; NULL values pass.
    """
    return df.withColumn("violation", first_length_violation(limits))


def split_conforming(df: DataFrame, limits=INTERACTION_LENGTH_LIMITS) -> tuple[DataFrame, DataFrame]:
    """(conforming rows without the flag, violating rows with ``violation``)."""
    flagged = conform(df, limits)
    good = flagged.where(F.col("violation").isNull()).drop("violation")
    bad = flagged.where(F.col("violation").isNotNull())
    return good, bad

