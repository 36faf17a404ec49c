"""Approximate analyses stay within their stated error of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from ward_analytics.functions.money import parse_money
from ward_analytics.plans import approx
from ward_analytics.sources.hospital import Hospital

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_patients_per_month(spark, folder):
    h = Hospital(spark, f"{data_root()}/{folder}")
    exact = {(r.year, r.month): r.n for r in h.record_info.where(F.col("rdate").isNotNull())
             .groupBy(F.year("rdate").alias("year"), F.month("rdate").alias("month"))
             .agg(F.countDistinct("p1_id").alias("n")).collect()}
    est = {(r.year, r.month): r.n_patients for r in approx.approx_distinct_patients_per_month(h).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= (2 if n < 40 else 0.05 * n), (k, n, est[k])


@pytest.mark.parametrize("folder", FOLDERS)
def test_bill_amount_quantiles(spark, folder):
    h = Hospital(spark, f"{data_root()}/{folder}")
    values = (h.payment.where(F.col("paydate").isNotNull())
              .select(F.year("paydate").alias("year"), parse_money(F.col("amt_due")).cast("double").alias("v"))
              .where(F.col("v").isNotNull()).collect())
    by_year = {}
    for r in values:
        by_year.setdefault(r.year, []).append(r.v)
    got = {r.year: r for r in approx.approx_bill_amount_quantiles(h).collect()}
    assert got.keys() == by_year.keys()
    for year, vals in by_year.items():
        vals.sort()
        n = len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = getattr(got[year], col)
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            # Some rank of the returned value lies within 0.01 n of q n.
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (year, col)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_visit_reasons(spark, folder):
    h = Hospital(spark, f"{data_root()}/{folder}")
    n_rows = h.record_info.count()
    exact = {r.descp: r.n for r in h.record_info.where(F.col("descp").isNotNull())
             .groupBy("descp").agg(F.count(F.lit(1)).alias("n")).collect()}
    tenth = sorted(exact.values(), reverse=True)[9]
    got = approx.approx_top_visit_reasons(h).collect()
    assert len(got) == 10
    for r in got:
        assert abs(r.n_visits - exact[r.descp]) <= 0.001 * n_rows
        assert exact[r.descp] >= tenth - 0.002 * n_rows


def test_heavy_hitters_bound_with_small_summaries(spark):
    # Many distinct values and a few heavy ones; 16 counters per partition.
    rows = [(f"v{i % 500}",) for i in range(5000)] + [("hot",)] * 3000 + [("warm",)] * 1500
    df = spark.createDataFrame(rows, "x string").repartition(4)
    got = {r.item: r["count"] for r in approx.approx_top_values(df, "x", top=2, k=16).collect()}
    n = len(rows)
    assert set(got) == {"hot", "warm"}
    assert 3000 - n / 17 <= got["hot"] <= 3000 and 1500 - n / 17 <= got["warm"] <= 1500


@pytest.mark.parametrize("folder", FOLDERS)
def test_sampled_bill_audit(spark, folder):
    h = Hospital(spark, f"{data_root()}/{folder}")
    distinct = h.payment.distinct()
    month = F.concat_ws("-", F.year("paydate"), F.month("paydate"))
    sizes = {r.m: r.n for r in distinct.groupBy(month.alias("m")).agg(F.count(F.lit(1)).alias("n")).collect()}
    sample = approx.sampled_bill_audit(h)
    got = {r.m: r.n for r in sample.groupBy(month.alias("m")).agg(F.count(F.lit(1)).alias("n")).collect()}
    for m, n in sizes.items():
        expected = 0.01 * n
        assert abs(got.get(m, 0) - expected) <= 4 * math.sqrt(expected) + 2
    assert sample.exceptAll(distinct).count() == 0
    assert sample.count() == sample.distinct().count()
    again = approx.sampled_bill_audit(Hospital(spark, f"{data_root()}/{folder}"))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, sample.collect()), key=str)
