"""Every version of every interaction, with the time in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsight.operators.changes import dedupe_events

VALUES = ["transcript", "date_created", "product", "country"]


def versions(calls: DataFrame, changes: DataFrame) -> DataFrame:
    """(interaction_id, valid_from, valid_to, *VALUES): the records that took effect, deletions left out.

    An interaction's records are its deliveries by landing time, then its change events by sequence. A
    later record replaces all earlier ones from its own time on, so a record whose time isn't before those
    of all records after it never took effect. The earliest time after it also ends a record's validity.

    Of deliveries at the same time the smallest counts (by transcript, date, product and country, missing
    values last), chosen within each partition before the shuffle. Neither row order nor copies matter.
    """
    def missing_last(name: str) -> list:
        return [F.col(name).isNull().alias(f"no_{name}"), F.col(name)]

    delivered = (calls.groupBy("interaction_id", F.col("loaded_at").alias("valid_from"))
                 .agg(F.min(F.struct(*[part for name in VALUES for part in missing_last(name)])).alias("row"))
                 .select("interaction_id", "valid_from", F.lit(None).cast("long").alias("sequence"),
                         F.lit(False).alias("deleted"), *[f"row.{name}" for name in VALUES]))
    changed = dedupe_events(changes).select(
        "interaction_id", F.col("changed_at").alias("valid_from"), "sequence",
        (F.col("action") == "DELETE").alias("deleted"), *VALUES)
    # Latest record first: events by sequence, then deliveries.
    later = (Window.partitionBy("interaction_id").orderBy(F.desc_nulls_last("sequence"), F.desc("valid_from"))
             .rowsBetween(Window.unboundedPreceding, -1))
    records = delivered.unionByName(changed).withColumn("valid_to", F.min("valid_from").over(later))
    return (records.where("NOT deleted AND (valid_to IS NULL OR valid_from < valid_to)")
            .select("interaction_id", "valid_from", "valid_to", *VALUES))
