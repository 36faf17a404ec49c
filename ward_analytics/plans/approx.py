"""Approximate analyses with bounded memory, and the bill audit sample.

* distinct patients per month: HyperLogLog++ (``approx_count_distinct``);
* bill amount quantiles per year: Greenwald-Khanna summaries
  (``percentile_approx``), which return actual values;
* top visit reasons: mergeable Misra-Gries summaries built per partition and
  merged by a grouped sum;
* audit sample: a Bernoulli draw decided by a seeded hash of the row, so the
  same seed gives the same sample however the data is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ward_analytics.functions.money import parse_money
from ward_analytics.sources.hospital import Hospital


def approx_distinct_patients_per_month(h: Hospital, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patients per (year, month) of visit; standard error ``rsd``."""
    return (h.record_info.where(F.col("rdate").isNotNull())
            .groupBy(F.year("rdate").alias("year"), F.month("rdate").alias("month"))
            .agg(F.approx_count_distinct("p1_id", rsd=rsd).alias("n_patients")))


def approx_bill_amount_quantiles(h: Hospital, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of valid amounts due per year (rank error 1/accuracy)."""
    amounts = (h.payment.where(F.col("paydate").isNotNull())
               .select(F.year("paydate").alias("year"),
                       parse_money(F.col("amt_due")).cast("double").alias("amount"))
               .where(F.col("amount").isNotNull()))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (amounts.groupBy("year").agg(q.alias("q"))
            .select("year", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def _misra_gries(counters: dict, k: int) -> dict:
    """Reduce a counter map to at most ``k`` entries (mergeable Misra-Gries step)."""
    if len(counters) <= k:
        return counters
    cut = sorted(counters.values(), reverse=True)[k]
    return {key: c - cut for key, c in counters.items() if c > cut}


def _heavy_hitters(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        for batch in batches:
            for key, c in batch["item"].value_counts().items():
                counters[str(key)] = counters.get(str(key), 0) + int(c)
            counters = _misra_gries(counters, k)
        yield pd.DataFrame({"item": pd.Series(list(counters.keys()), dtype=object),
                            "count": pd.Series(list(counters.values()), dtype="int64")})
    return summarize


def approx_top_values(df: DataFrame, col: str, top: int = 10, k: int = 4096) -> DataFrame:
    """The ``top`` most frequent non-null values of ``col`` with estimated counts.

    Each partition keeps at most ``k`` counters; estimates undercount the true
    count by at most N/(k+1) for N rows.  Summaries of all partitions are merged
    by summing counters per value (a grouped aggregate over at most ``k`` rows
    per partition).
    """
    items = df.select(F.col(col).cast("string").alias("item")).where(F.col("item").isNotNull())
    summaries = items.mapInPandas(_heavy_hitters(k), "item string, count long")
    merged = summaries.groupBy("item").agg(F.sum("count").alias("count"))
    return merged.orderBy(F.col("count").desc(), F.col("item").asc()).limit(top)


def approx_top_visit_reasons(h: Hospital, top: int = 10, k: int = 4096) -> DataFrame:
    """Ten most frequent visit reasons (as stored) with approximate visit counts."""
    return approx_top_values(h.record_info, "descp", top, k).select(
        F.col("item").alias("descp"), F.col("count").alias("n_visits"))


def sampled_bill_audit(h: Hospital, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """About ``fraction`` of the distinct bill rows of every month, all columns.

    Each distinct row is kept when a seeded 64-bit hash of its values falls
    below ``fraction`` of the hash range: a Bernoulli draw per row that does
    not depend on partitioning or row order.
    """
    bills = h.payment.distinct()
    buckets = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in bills.columns]), F.lit(buckets))
    return bills.where(draw < F.lit(int(fraction * buckets)))
