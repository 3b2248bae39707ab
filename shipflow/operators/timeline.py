"""Matches in time: the nearest earlier or later event of a key, and values that held on a date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_day(asked: DataFrame, events: DataFrame, value: str, later: bool = False) -> DataFrame:
    """For each asked (key, day), the best value among the key's events up to that day, or from it on.

    ``events`` has key, day and ``value``.  Up to the day the largest value
    counts, from it on the smallest.  Both tables are first reduced to one row
    per key and day and then sorted together once, so a key with many rows costs
    no more than its days.  Asked days without such an event are left out, and
    so are null keys.
    """
    best = F.min if later else F.max
    days = asked.where("key is not null").select("key", "day").distinct().withColumn("_asked", F.lit(True))
    found = events.where("key is not null").groupBy("key", "day").agg(best(value).alias(value))
    both = days.unionByName(found, allowMissingColumns=True)
    order = F.desc("day") if later else F.asc("day")
    # The frame runs over whole days, so events of the asked day itself count.
    so_far = Window.partitionBy("key").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn(value, best(value).over(so_far)).where(F.col("_asked") & F.col(value).isNotNull()).select("key", "day", value)


def value_spans(periods: DataFrame, key: str, values: Sequence[str] = ()) -> DataFrame:
    """Periods that may overlap as spans that do not: key, since, until (null: open) and the values.

    Where several periods hold on a day, the one that began last counts, then
    the one with the largest values.  A period that ends before it begins never
    holds.
    """
    edges = periods.select(key, F.explode(F.array("valid_from", "valid_to")).alias("since")).where("since is not null").distinct()
    edges = edges.withColumn("until", F.lead("since").over(Window.partitionBy(key).orderBy("since")))
    p = periods.withColumnRenamed(key, "_key")
    holds = (F.col(key) == F.col("_key")) & (F.col("valid_from") <= F.col("since")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("since")))
    best = edges.join(p, holds).groupBy(key, "since", "until").agg(F.max(F.struct("valid_from", *values)).alias("_best"))
    return best.select(key, "since", "until", *[F.col(f"_best.{v}").alias(v) for v in values])


def with_values_on(rows: DataFrame, spans: DataFrame, key: str, day: str = "batch_date") -> DataFrame:
    """Each row with the values that held for its key on its day, or nulls, and whether any did (``held``).

    Spans of one key do not overlap, so no row is multiplied.
    """
    s = spans.withColumnRenamed(key, "_key").withColumn("held", F.lit(True))
    on = (F.col(key) == F.col("_key")) & (F.col(day) >= F.col("since")) & (F.col("until").isNull() | (F.col(day) < F.col("until")))
    return rows.join(s, on, "left").withColumn("held", F.coalesce("held", F.lit(False))).drop("_key", "since", "until")
