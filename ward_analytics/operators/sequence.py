"""Order within the events of a key, without one task holding a key's history.

A window partitioned by the key alone sends all of a hot key's events (the
walk-in account's visits) to one task.  Here the window is partitioned by
(key, calendar day), which finds the next event within the day; the first
event of each (key, day) is then looked up from the key's next active day by a
second window over one row per (key, day), which holds at most one row per
calendar day for any key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_later_instant(events: DataFrame, key: str, ts: str, out: str = "next_ts") -> DataFrame:
    """For each distinct non-null (key, ts): the smallest ts of the same key strictly later.

    Output columns: key, ts, ``out`` (null when there is no later event).
    """
    instants = (events.select(key, ts).where(F.col(key).isNotNull() & F.col(ts).isNotNull())
                .distinct().withColumn("_day", F.to_date(ts)))
    in_day = Window.partitionBy(key, "_day").orderBy(ts)
    with_next = instants.withColumn("_next_same_day", F.lead(ts).over(in_day))
    firsts = instants.groupBy(key, "_day").agg(F.min(ts).alias("_first"))
    by_day = Window.partitionBy(key).orderBy("_day")
    next_day = firsts.select(F.col(key).alias("_k"), F.col("_day").alias("_d"),
                             F.lead("_first").over(by_day).alias("_next_other_day"))
    return (with_next.join(next_day, (F.col(key) == F.col("_k")) & (F.col("_day") == F.col("_d")))
            .select(key, ts, F.coalesce("_next_same_day", "_next_other_day").alias(out)))


def with_earlier_days(events: DataFrame, key: str, ts: str,
                      totals: dict[str, tuple[Column, Callable[[str], Column]]]) -> DataFrame:
    """``events`` with ``_day``, the day of ``ts``, and totals over all earlier days of the same key.

    ``totals`` maps each new column to the aggregate of one day's events and the function that combines days; it is
    null where there is no earlier day.  What happened earlier on the same day is left to a window over
    (key, ``_day``).  Events without a key or a time are left out.
    """
    events = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).withColumn("_day", F.to_date(ts))
    earlier = Window.partitionBy("_k").orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    days = (events.groupBy(F.col(key).alias("_k"), F.col("_day").alias("_d"))
            .agg(*(of_day.alias(name) for name, (of_day, _) in totals.items()))
            .select("_k", "_d", *(combine(name).over(earlier).alias(name) for name, (_, combine) in totals.items())))
    return events.join(days, (F.col(key) == F.col("_k")) & (F.col("_day") == F.col("_d"))).drop("_k", "_d")


def count_until(asked: DataFrame, events: DataFrame, key: str, ts: str, out: str) -> DataFrame:
    """``asked`` with the number of ``events`` of the same key up to its time, that instant included.

    Rows of ``asked`` without a key or a time are left out.
    """
    both = asked.withColumn("_event", F.lit(0)).unionByName(
        events.select(key, ts, F.lit(1).alias("_event")), allowMissingColumns=True)
    both = with_earlier_days(both, key, ts, {"_before": (F.sum("_event"), F.sum)})
    day = Window.partitionBy(key, "_day").orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (both.withColumn(out, F.coalesce("_before", F.lit(0)) + F.sum("_event").over(day))
            .where("_event = 0").drop("_event", "_before", "_day"))
