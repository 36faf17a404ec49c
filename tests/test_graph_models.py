"""Connected components against a union-find, and the learned analyses' quality."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from ward_analytics.operators.graph import connected_components
from ward_analytics.plans import models, network
from ward_analytics.sources.hospital import Hospital


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def _check(spark, edges):
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.id: r.component for r in connected_components(df, "a", "b").collect()}
    usable = [(a, b) for a, b in edges if a is not None and b is not None]
    assert got == _union_find(usable)


def test_components_small_graphs(spark):
    # A long path (many rounds for label propagation), a star, a self loop and nulls.
    path = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    star = [("hub", f"s{i}") for i in range(10)]
    _check(spark, path + star + [("solo", "solo"), ("x", None), (None, "y")])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_care_network_components(spark, folder):
    h = Hospital(spark, f"{data_root()}/{folder}")
    edges = [(r.a, r.b) for r in network.care_edges(h).collect() if r.a is not None and r.b is not None]
    got = {r.id: r.component for r in network.care_network_components(h).collect()}
    assert got == _union_find(edges)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stay_model_beats_mean_on_held_out_rows(spark, folder):
    h = Hospital(spark, f"{data_root()}/{folder}")
    fitted = models.stay_duration_model(h)
    m = fitted.metrics.first()
    assert m.n_test > 0 and m.test_mae <= 0.9 * m.baseline_mae
    preds = fitted.predictions
    assert preds.count() == h.class2_patient.select("p2_id").distinct().count()
    assert preds.where(F.col("predicted_duration") < 0).count() == 0


def test_patient_segments(spark):
    h = Hospital(spark, f"{data_root()}/sf0.01")
    seg = models.patient_segments(h, k=4)
    assert seg.select("segment").distinct().count() == 4
    assert seg.count() == seg.select("patient").distinct().count()


def test_models_store_results(spark, tmp_dir):
    h = Hospital(spark, f"{data_root()}/sf0.001")
    fitted = models.stay_duration_model(h, model_dir=f"{tmp_dir}/stay")
    assert spark.read.parquet(f"{tmp_dir}/stay/predictions").count() == fitted.predictions.count()
    assert spark.read.parquet(f"{tmp_dir}/stay/metrics").count() == 1
    seg = models.patient_segments(h, k=3, out_dir=f"{tmp_dir}/seg")
    assert seg.count() == models.patient_profiles(h).count()


def test_segments_explain_most_of_the_variance(spark):
    h = Hospital(spark, f"{data_root()}/sf0.01")
    seg = models.patient_segments(h, k=5)
    feats = seg.select(
        "segment", F.log1p("n_visits").alias("a"), F.log1p("n_reasons").alias("b"),
        F.log1p("n_admissions").alias("c"), F.log1p(F.greatest("total_due", F.lit(0.0))).alias("d"),
        F.col("mean_stay").alias("e"))
    cols = ["a", "b", "c", "d", "e"]
    stats = feats.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev(c).alias(f"s_{c}") for c in cols]).first()
    z = feats.select("segment", *[((F.col(c) - stats[f"m_{c}"]) / stats[f"s_{c}"]).alias(c) for c in cols])
    total = z.agg(sum(F.sum(F.col(c) * F.col(c)) for c in cols)).first()[0]
    centred = z.groupBy("segment").agg(*[F.avg(c).alias(f"c_{c}") for c in cols])
    within = (z.join(centred, "segment")
              .agg(sum(F.sum((F.col(c) - F.col(f"c_{c}")) ** 2) for c in cols)).first()[0])
    assert within < 0.5 * total
