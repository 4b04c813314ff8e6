"""What customers complain about: phrases that stand out in negative interactions, and outbreaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsight.functions.wordlists import TextResources
from callsight.operators.discovery import candidate_phrases
from callsight.operators.reports import NEGATIVE_THRESHOLD

# Stands for the row itself among its phrases, which are never empty.
WHOLE_ROW = ""


def phrase_counts(enriched: DataFrame, res: TextResources, by: str = "product", max_words: int = 5) -> DataFrame:
    """(by, phrase, n_negative, n_interactions): the rows that contain each phrase.

    Phrases with a word of the sentiment lexicon are left out, since they only repeat the
    score. The empty phrase counts all rows of a group, so that one pass over the texts
    gives both the phrases and what to compare them with.
    """
    opinions = res.opinion_words()
    phrases = F.filter(
        candidate_phrases(F.col("translated_transcript"), F.col("_stop"), max_words),
        lambda p: ~F.exists(F.split(p, " "), lambda word: opinions[word].isNotNull()))
    counted = F.concat(F.array(F.lit(WHOLE_ROW)), F.coalesce(phrases, F.array().cast("array<string>")))
    return (enriched.withColumn("_stop", res.english_stop_words())
            .select(by, (F.col("sentiment") < NEGATIVE_THRESHOLD).alias("negative"), F.explode(counted).alias("phrase"))
            .groupBy(by, "phrase")
            .agg(F.count_if("negative").alias("n_negative"), F.count(F.lit(1)).alias("n_interactions")))


def complaint_drivers(enriched: DataFrame, res: TextResources, k: int = 8, by: str = "product",
                      max_words: int = 5) -> DataFrame:
    """The ``k`` most frequent phrases in negative rows of each group that stand out there.

    A phrase stands out when a larger share of its rows is negative than of all rows of the
    group; the shares are compared as whole numbers. Ranked by negative rows, then by fewer
    rows in all, then alphabetically. A NULL group is a group of its own, and groups without
    such phrases give no rows.

    The counts are stored in the checkpoint folder, as both sides of the comparison read them.
    Spark cuts the ranking to ``k`` rows per group within each partition before it shuffles.
    """
    counts = phrase_counts(enriched, res, by, max_words).where("n_negative > 0").checkpoint()
    groups = counts.where(F.col("phrase") == WHOLE_ROW).select(
        F.col(by).alias("_group"), F.col("n_negative").alias("_negative"), F.col("n_interactions").alias("_all"))
    n_negative, n_interactions, group_negative, group_all = [
        F.col(name).cast("decimal(19,0)") for name in ("n_negative", "n_interactions", "_negative", "_all")]
    standing_out = (counts.where(F.col("phrase") != WHOLE_ROW)
                    .join(groups, F.col(by).eqNullSafe(F.col("_group")))
                    .where(n_negative * group_all > group_negative * n_interactions))
    order = Window.partitionBy(by).orderBy(F.desc("n_negative"), "n_interactions", "phrase")
    return (standing_out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(by, "rank", "phrase", "n_negative", "n_interactions"))


def complaint_outbreaks(enriched: DataFrame, by: tuple[str, ...] = ("product", "primary_topic"),
                        date: str = "date_created") -> DataFrame:
    """Each group's stretch of days in which its complaints most exceeded the expected number.

    Complaints are dated negative rows. A stretch is expected to hold the group's share of the complaints
    that all groups have in these days. It begins and ends on days with a complaint of the group. Excesses
    are compared as whole numbers (times all complaints); ties go to fewer days, then to the earlier start.
    NULL is a group value of its own, and groups without complaints give no row.

    With running totals the excess of a stretch is a difference of two values, one for its last day and one
    for its first. The best first day for each last day is therefore a running minimum, not a search over
    all pairs. Rows are counted per group and day before anything else, so no group has more rows than days.
    """
    complaints = enriched.select(*by, F.col(date).alias("day"), "sentiment").groupBy(*by, "day").agg(
        F.count_if(F.col("sentiment") < NEGATIVE_THRESHOLD).alias("n"))
    daily = complaints.where("n > 0 AND day IS NOT NULL").checkpoint()
    # One row per calendar day.
    days = (daily.groupBy("day").agg(F.sum("n").alias("day_all"))
            .withColumn("until_all", F.sum("day_all").over(Window.orderBy("day")))
            .withColumn("n_all", F.sum("day_all").over(Window.partitionBy())))
    group = Window.partitionBy(*by)
    so_far = group.orderBy("day")
    rows = (daily.join(days, "day").withColumn("n_total", F.sum("n").over(group))
            .withColumn("until", F.sum("n").over(so_far)))

    def excess(own: Column, of_all: Column) -> Column:
        own, n_all, of_all, n_total = [c.cast("decimal(19,0)") for c in (own, F.col("n_all"), of_all, F.col("n_total"))]
        return own * n_all - of_all * n_total

    own_before, all_before = F.col("until") - F.col("n"), F.col("until_all") - F.col("day_all")
    start = F.struct(excess(own_before, all_before).alias("excess"), (-F.unix_date("day")).alias("latest"),
                     F.col("day"), own_before.alias("own"), all_before.alias("of_all"))
    best = rows.withColumn("start", F.min(start).over(so_far)).groupBy(*by, "n_total", "n_all").agg(F.min(F.struct(
        (F.col("start.excess") - excess(F.col("until"), F.col("until_all"))).alias("less"),
        F.date_diff("day", "start.day").alias("length"), F.col("start.day").alias("start_date"), F.col("day").alias("end_date"),
        (F.col("until") - F.col("start.own")).alias("n"), (F.col("until_all") - F.col("start.of_all")).alias("of_all"))).alias("s"))
    return best.select(*by, "s.start_date", "s.end_date", F.col("s.n").alias("n_complaints"),
                       (F.col("s.of_all").cast("double") * F.col("n_total") / F.col("n_all")).alias("n_expected"), "n_total")
