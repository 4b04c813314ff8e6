"""Reports over enriched interactions: sentiment, volume and trends.

All reports are grouped aggregations. Spark aggregates each partition before
the shuffle (partial aggregation), so only one small row per group and
partition crosses the network; a product or topic that holds a large share of
all rows therefore costs no more than any other group. Averages of sentiment
are computed exactly from integer hundredths (see
:func:`callsight.functions.text.exact_mean_score`).

Filters on computed columns (topic, sentiment) use conditional aggregates or
:func:`~callsight.operators.prepare.keep_where_computed`: a plain filter on
such a column is pushed by the optimizer down into the enrichment and would
repeat the text work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsight.functions.text import (
    exact_mean_score, first_day_of_month, mean_in_hundredths, monday_on_or_before, to_hundredths,
)
from callsight.operators.prepare import keep_where_computed

NEGATIVE_THRESHOLD = -0.25


def sentiment_by(df: DataFrame, keys: list[str], score: str = "sentiment") -> DataFrame:
    """Row count and exact rounded mean sentiment per group of ``keys``.

    NULL is a group value of its own; repeated rows all count.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_interactions"),
        exact_mean_score(score).alias("avg_sentiment_score"))


def sentiment_by_topic(df: DataFrame, score: str = "sentiment") -> DataFrame:
    """Average sentiment per primary topic, best first (NULL scores last, ties by topic)."""
    return (sentiment_by(df, ["primary_topic"], score)
            .select("avg_sentiment_score", "primary_topic")
            .orderBy(F.desc_nulls_last("avg_sentiment_score"), F.asc_nulls_last("primary_topic")))


def sentiment_by_subtopic(df: DataFrame, score: str = "sentiment") -> DataFrame:
    """Average sentiment per (topic, subtopic) pair, best first, without subtotals."""
    return (sentiment_by(df, ["primary_topic", "secondary_topic"], score)
            .select("avg_sentiment_score", "primary_topic", "secondary_topic")
            .orderBy(F.desc_nulls_last("avg_sentiment_score"), F.asc_nulls_last("primary_topic"),
                     F.asc_nulls_last("secondary_topic")))


def sentiment_over_time(df: DataFrame, grain: str = "month", by: list[str] | None = None) -> DataFrame:
    """Volume and mean sentiment per calendar period of the call date (and ``by`` keys).

    ``period`` is the first day of the period; rows without a date form one
    group with a NULL period.
    """
    keys = ["period", *(by or [])]
    grouped = df.withColumn("period", F.trunc("date_created", grain))
    return (sentiment_by(grouped, keys)
            .select(*keys, "n_interactions", "avg_sentiment_score")
            .orderBy(*[F.asc_nulls_last(k) for k in keys]))


def topic_sentiment_over_time(df: DataFrame, grain: str = "month") -> DataFrame:
    """Volume and mean sentiment per month and primary topic."""
    return sentiment_over_time(df, grain, by=["primary_topic"])


def subtopic_sentiment_over_time(df: DataFrame, grain: str = "month") -> DataFrame:
    """Volume and mean sentiment per month, primary topic and subtopic."""
    return sentiment_over_time(df, grain, by=["primary_topic", "secondary_topic"])


def topic_volume_by_country(df: DataFrame) -> DataFrame:
    """Interaction count per country and primary topic, with the topic's share within the country.

    Countries are trimmed and upper-cased.
    The share is a window over the aggregated (country, topic) rows, so only
    those rows, never the interactions, meet in one partition per country.
    """
    df = df.withColumn("country", F.upper(F.trim("country")))
    counts = df.groupBy("country", "primary_topic").agg(F.count(F.lit(1)).alias("n_interactions"))
    within = F.sum("n_interactions").over(Window.partitionBy("country"))
    return (counts.withColumn("share", F.col("n_interactions") / within)
            .orderBy(F.asc_nulls_last("country"), F.desc("n_interactions"), F.asc_nulls_last("primary_topic")))


def volume_by_topic(df: DataFrame) -> DataFrame:
    """Interaction count and share of all rows per (topic, subtopic) pair."""
    counts = df.groupBy("primary_topic", "secondary_topic").agg(F.count(F.lit(1)).alias("n_interactions"))
    # One window over the aggregated pairs (bounded by the taxonomy), never over interactions.
    total = F.sum("n_interactions").over(Window.partitionBy())
    return (counts.withColumn("share", F.col("n_interactions") / total)
            .orderBy(F.desc("n_interactions"), F.asc_nulls_last("primary_topic"),
                     F.asc_nulls_last("secondary_topic")))


def sentiment_class(score: str = "sentiment", threshold: float = 0.25):
    """Positive above ``threshold``, Negative below ``-threshold``, else Neutral; NULL stays NULL."""
    s = F.col(score)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s > threshold, F.lit("Positive"))
            .when(s < -threshold, F.lit("Negative"))
            .otherwise(F.lit("Neutral")))


def volume_by_sentiment(df: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Counts per (topic, sentiment class), plus one total row per class.

    Total rows have a NULL topic and ``is_total`` true. They come from the
    same aggregation via grouping sets, so the input is read once.
    """
    classed = df.select("primary_topic", sentiment_class("sentiment", threshold).alias("sentiment_class"))
    return (classed.rollup("sentiment_class", "primary_topic")
            .agg(F.count(F.lit(1)).alias("n_interactions"),
                 F.grouping("sentiment_class").alias("_g_class"),
                 F.grouping("primary_topic").alias("is_total"))
            .where(F.col("_g_class") == 0)
            .select("primary_topic", "sentiment_class", F.col("is_total").cast("boolean").alias("is_total"),
                    "n_interactions"))


def sentiment_by_language(df: DataFrame) -> DataFrame:
    """Volume and mean sentiment per detected language, best first."""
    return (sentiment_by(df, ["original_language"])
            .orderBy(F.desc_nulls_last("avg_sentiment_score"), F.asc_nulls_last("original_language")))


def top_topics_by(df: DataFrame, by: str = "original_language", k: int = 3) -> DataFrame:
    """The ``k`` most frequent primary topics within each value of ``by``.

    Counting is a partially aggregated group-by; the ranking window then runs
    over one small row per (group, topic), never over the interactions.
    """
    counts = keep_where_computed(
        df.groupBy(by, "primary_topic").agg(F.count(F.lit(1)).alias("n_interactions")),
        F.col("primary_topic").isNotNull())
    w = Window.partitionBy(by).orderBy(F.desc("n_interactions"), F.asc("primary_topic"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(by, F.col("rank").cast("int").alias("rank"), "primary_topic", "n_interactions"))


def sentiment_by_product(df: DataFrame) -> DataFrame:
    """Volume and mean sentiment per product as stored, largest first."""
    return (sentiment_by(df, ["product"])
            .orderBy(F.desc("n_interactions"), F.asc_nulls_last("product")))


def sentiment_by_country(df: DataFrame) -> DataFrame:
    """Volume and mean sentiment per country, trimmed and upper-cased."""
    return sentiment_by(df.withColumn("country", F.upper(F.trim("country"))), ["country"])


def volume_over_time_by_topic(df: DataFrame) -> DataFrame:
    """Daily interaction counts per primary topic (rows with a call date)."""
    return (df.where(F.col("date_created").isNotNull())
            .groupBy("date_created", "primary_topic")
            .agg(F.count(F.lit(1)).alias("n_interactions")))


def negative_share_by_product(df: DataFrame, threshold: float = NEGATIVE_THRESHOLD) -> DataFrame:
    """Share of scored interactions below ``threshold`` per (product, topic)."""
    return (df.groupBy("product", "primary_topic")
            .agg(F.count("sentiment").alias("n_scored"),
                 F.count(F.when(F.col("sentiment") < threshold, F.lit(1))).alias("n_negative"))
            .where(F.col("n_scored") > 0)
            .withColumn("negative_share", F.col("n_negative") / F.col("n_scored")))


def topic_share_over_time(df: DataFrame, grain: str = "month") -> DataFrame:
    """Monthly share of each primary topic among that month's interactions."""
    counts = (df.where(F.col("date_created").isNotNull())
              .withColumn("period", first_day_of_month("date_created") if grain == "month"
                          else F.trunc("date_created", grain))
              .groupBy("period", "primary_topic").agg(F.count(F.lit(1)).alias("n_interactions")))
    month_total = F.sum("n_interactions").over(Window.partitionBy("period"))
    return counts.withColumn("share", F.col("n_interactions") / month_total)


def emerging_topics(df: DataFrame, weeks: int = 4) -> DataFrame:
    """Weekly volume per topic against the mean of its previous ``weeks`` weeks.

    Missing weeks count as zero: the window ranges over week numbers, not rows.
    """
    weekly = keep_where_computed(
        df.where(F.col("date_created").isNotNull())
          .withColumn("week_start", monday_on_or_before("date_created"))
          .groupBy("primary_topic", "week_start").agg(F.count(F.lit(1)).alias("n_week")),
        F.col("primary_topic").isNotNull())
    week_no = F.floor(F.datediff("week_start", F.lit("1970-01-05")) / 7)
    w = (Window.partitionBy("primary_topic").orderBy(week_no)
         .rangeBetween(-weeks, -1))
    return (weekly.withColumn("baseline", F.coalesce(F.sum("n_week").over(w), F.lit(0)) / F.lit(float(weeks)))
            .withColumn("ratio", F.when(F.col("baseline") > 0, F.col("n_week") / F.col("baseline")))
            .select("primary_topic", "week_start", "n_week", "baseline", "ratio"))


def subtopic_gap_report(df: DataFrame) -> DataFrame:
    """Per topic: interactions fitting none of its subtopics ('N/A' or NULL)."""
    counts = (df.groupBy("primary_topic")
              .agg(F.count(F.lit(1)).alias("n_interactions"),
                   F.count(F.when(F.col("secondary_topic") == "N/A", F.lit(1))).alias("n_na"),
                   F.count(F.when(F.col("secondary_topic").isNull(), F.lit(1))).alias("n_null")))
    return (keep_where_computed(counts, F.col("primary_topic").isNotNull())
            .withColumn("na_share", (F.col("n_na") + F.col("n_null")) / F.col("n_interactions")))


def sentiment_by_channel(df: DataFrame) -> DataFrame:
    """Session count and mean sentiment per contact channel."""
    return (df.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("n_sessions"),
                 exact_mean_score("sentiment").alias("avg_sentiment_score")))


def approx_sentiment_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of sentiment per topic, with exact counts.

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    sketches across partitions, so no group is ever gathered into one task.
    Its rank error is at most 1/accuracy of the group size.
    """
    q = F.percentile_approx("sentiment", [0.25, 0.5, 0.75], accuracy)
    # NULL scores are ignored by both aggregates; groups without any score
    # are dropped after aggregation rather than filtering the scored rows.
    return (df.groupBy("primary_topic")
            .agg(F.count("sentiment").alias("n_scored"), q.alias("_q"))
            .where(F.col("n_scored") > 0)
            .select("primary_topic", "n_scored", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))


def approx_distinct_by(df: DataFrame, by: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count and approximate distinct ``value`` count per ``by`` (HyperLogLog++).

    The sketch is merged across partitions, so a hot group costs no shuffle of
    its values; ``rsd`` is the relative standard deviation of the estimate.
    """
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("n_rows"),
                              F.approx_count_distinct(value, rsd).alias("approx_distinct"))


def late_arrival_profile(df: DataFrame) -> DataFrame:
    """How late rows land after the call date, by lateness bucket."""
    lag = F.datediff(F.to_date("loaded_at"), F.col("date_created"))
    bucket = (F.when(F.col("lag_days") <= 0, "same day")
              .when(F.col("lag_days") == 1, "1 day")
              .when(F.col("lag_days") <= 7, "2-7 days")
              .when(F.col("lag_days") <= 30, "8-30 days")
              .otherwise("over 30 days"))
    return (df.where(F.col("date_created").isNotNull())
            .withColumn("lag_days", lag)
            .withColumn("bucket", bucket)
            .groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.max("lag_days").cast("int").alias("max_lag_days")))


# Source-declared language names and their codes.
LANGUAGE_NAMES = {"english": "en", "german": "de", "french": "fr", "spanish": "es", "dutch": "nl"}


def declared_language_code(c: str = "language"):
    """The declared language trimmed and lower-cased, with full names mapped to codes."""
    norm = F.lower(F.trim(F.col(c)))
    expr = norm
    for name, code in LANGUAGE_NAMES.items():
        expr = F.when(norm == name, F.lit(code)).otherwise(expr)
    return expr


def language_mismatch(df: DataFrame) -> DataFrame:
    """Declared versus detected language, with counts and agreement."""
    return (df.withColumn("declared_language", declared_language_code("language"))
            .groupBy("declared_language", "original_language")
            .agg(F.count(F.lit(1)).alias("n_interactions"))
            .withColumn("agrees", F.coalesce(F.col("declared_language") == F.col("original_language"),
                                             F.lit(False)))
            .select("declared_language", "original_language", "agrees", "n_interactions"))


def model_call_estimate(df: DataFrame, text: str = "transcript") -> DataFrame:
    """Hosted-model calls and characters to translate per detected language.

    English rows need three calls (sentiment, topic, subtopic); others a
    fourth for translation, whose input size is the transcript length.
    """
    is_en = F.col("original_language") == "en"
    return (df.groupBy("original_language")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(F.when(is_en, F.lit(3)).otherwise(F.lit(4))).cast("bigint").alias("n_model_calls"),
                 F.coalesce(F.sum(F.when(~is_en, F.length(text))), F.lit(0)).cast("bigint")
                 .alias("translate_chars")))


# Each dashboard report with the columns that it groups by.
DASHBOARD = {
    "topic": ("primary_topic", None),
    "subtopic": ("primary_topic", "secondary_topic"),
    "month": ("month", None),
    "month_topic": ("month", "primary_topic"),
    "sentiment_class": ("class", None),
    "language": ("original_language", None),
    "language_topic": ("original_language", "primary_topic"),
}


def dashboard(processed: DataFrame) -> DataFrame:
    """All dashboard reports in one table, from one scan of the processed interactions.

    The rows are first counted for each combination of all group columns. Every report then
    adds up those few counts, so neither the texts nor the interactions are read or shuffled again.
    """
    score = to_hundredths("sentiment")
    combinations = (processed.withColumn("month", F.date_format("date_created", "yyyy-MM"))
                    .withColumn("class", sentiment_class())
                    .groupBy("primary_topic", "secondary_topic", "month", "class", "original_language")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum(score).alias("total"), F.count(score).alias("scored")))
    groups = F.array(*[F.struct(F.lit(name).alias("report"), F.col(first).alias("group_1"),
                                (F.col(second) if second else F.lit(None).cast("string")).alias("group_2"))
                       for name, (first, second) in DASHBOARD.items()])
    mean = mean_in_hundredths(F.sum("total"), F.sum("scored")) / F.lit(100.0)
    return (combinations.select(F.explode(groups).alias("g"), "n", "total", "scored")
            .groupBy("g.report", "g.group_1", "g.group_2")
            .agg(F.sum("n").alias("n_interactions"), mean.cast("double").alias("avg_sentiment_score")))


def sentiment_change_drivers(df: DataFrame, topic: str = "primary_topic", date: str = "date_created",
                             score: str = "sentiment") -> DataFrame:
    """What each topic contributed to the change in mean sentiment since the month with rows before.

    ``tone_effect`` comes from the topic's own mean, ``volume_effect`` from its share of all rows; over a
    month's topics they add up to ``total_change``. A topic missing in one of the two months has no share
    there and the other month's mean. Rows without a date or score don't count; NULL is a topic.

    The rows are reduced to one per month and topic. Each of these then counts twice, as the present of its
    own month and as the past of the next one, so the texts are read once and no join is needed.
    """
    monthly = (df.select(first_day_of_month(date).alias("period"), topic, to_hundredths(score).alias("score"))
               .groupBy("period", topic).agg(F.count("score").alias("n"), F.sum("score").alias("total"))
               .where("period IS NOT NULL AND n > 0")
               .withColumn("month", F.dense_rank().over(Window.orderBy("period"))))
    nothing = F.lit(0).cast("bigint")
    present = F.struct("month", "period", F.col("n").alias("n1"), F.col("total").alias("t1"), nothing.alias("n0"), nothing.alias("t0"))
    past = F.struct((F.col("month") + 1).alias("month"), F.lit(None).cast("date").alias("period"),
                    nothing.alias("n1"), nothing.alias("t1"), F.col("n").alias("n0"), F.col("total").alias("t0"))
    pairs = (monthly.select(topic, F.explode(F.array(present, past)).alias("m")).select(topic, "m.*")
             .groupBy("month", topic).agg(F.max("period").alias("period"), *[F.sum(c).alias(c) for c in ("n0", "t0", "n1", "t1")]))
    month = Window.partitionBy("month")
    pairs = pairs.withColumn("period", F.max("period").over(month)).withColumns(
        {f"all_{c}": F.sum(c).over(month) for c in ("n0", "t0", "n1", "t1")})

    def mean(total: str, n: str) -> Column:
        return F.when(F.col(n) > 0, F.col(total) / F.col(n) / 100)

    s0, s1 = F.coalesce(mean("t0", "n0"), mean("t1", "n1")), F.coalesce(mean("t1", "n1"), mean("t0", "n0"))
    w0, w1 = F.col("n0") / F.col("all_n0"), F.col("n1") / F.col("all_n1")
    m0, m1 = mean("all_t0", "all_n0"), mean("all_t1", "all_n1")
    effects = {"tone_effect": (w0 + w1) / 2 * (s1 - s0), "volume_effect": (w1 - w0) * ((s0 + s1) / 2 - (m0 + m1) / 2),
               "total_change": m1 - m0}
    # The first month has no past, and the last one is the past of no month.
    return pairs.where("all_n0 > 0 AND all_n1 > 0").select(
        "period", topic, *[F.round(value, 10).alias(name) for name, value in effects.items()])
