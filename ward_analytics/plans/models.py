"""Learned analyses: length-of-stay prediction and patient segmentation.

Features are built with DataFrame aggregations (one row per patient per
table, pre-aggregated before any join) and the models are Spark MLlib
estimators, so training and scoring run distributed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ward_analytics.functions.money import parse_money
from ward_analytics.sources.hospital import Hospital

STAY_FEATURES = ["room", "room_missing", "is_staff", "n_treatments", "usual_stay"]


def in_training_split(p2_id, train_percent: int = 80, seed: int = 7):
    """Deterministic split by patient id: the same id always falls on the same side."""
    return F.pmod(F.xxhash64(F.lit(seed), p2_id), F.lit(100)) < train_percent


def admission_features(h: Hospital) -> DataFrame:
    """One row per distinct admission row with ``train``, the features and the label ``duration``.

    ``usual_stay`` is the mean of log1p(duration) that the patient's treatments have
    among training admissions; labels of test admissions do not enter it.
    """
    adm = h.class2_patient.distinct().withColumn("train", in_training_split(F.col("p2_id")))
    given = h.treating.where(F.col("p2_id").isNotNull()).select(F.col("p2_id").alias("tp"), "tcode")
    known = adm.where(F.col("train") & F.col("duration").isNotNull()).select("p2_id", F.log1p("duration").alias("stay"))
    usual = (given.join(known, F.col("tp") == F.col("p2_id")).groupBy(F.col("tcode").alias("tc"))
             .agg(F.avg("stay").alias("usual")))
    treated = (given.join(usual, F.col("tcode") == F.col("tc"), "left").groupBy("tp")
               .agg(F.count(F.lit(1)).alias("n_treatments"), F.avg("usual").alias("usual_stay")))
    return adm.join(treated, F.col("p2_id") == F.col("tp"), "left").select(
        "p2_id", "train", F.col("duration").cast("double").alias("duration"),
        F.coalesce(F.col("room_no"), F.lit(-1)).cast("double").alias("room"),
        F.col("room_no").isNull().cast("double").alias("room_missing"),
        F.col("emp_id").isNotNull().cast("double").alias("is_staff"),
        F.coalesce("n_treatments", F.lit(0)).cast("double").alias("n_treatments"),
        F.coalesce("usual_stay", F.lit(-1.0)).alias("usual_stay"))


@dataclass
class StayModel:
    model: PipelineModel
    predictions: DataFrame
    metrics: DataFrame


def stay_duration_model(h: Hospital, model_dir: str | None = None, num_trees: int = 60,
                        max_depth: int = 5, min_per_leaf: int = 10) -> StayModel:
    """Train a random forest on 80% of admissions and predict every admission's stay.

    Stays are skewed (many short, a long tail), so the forest fits
    ``log1p(duration)`` and predictions are mapped back with ``expm1``: the
    result tracks the typical stay of similar admissions rather than being
    pulled up by the tail, which is what absolute error rewards.

    Returns the fitted model, predictions (p2_id, predicted_duration >= 0, one
    row per distinct p2_id) and metrics (test MAE beside the MAE of predicting
    the training mean).  With ``model_dir`` the model, metrics and predictions
    are stored there and the returned frames read the stored results.
    """
    feats = admission_features(h)
    if model_dir:
        # Features feed training, testing and scoring; keep them for this run only.
        feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    labelled = (feats.where(F.col("duration").isNotNull())
                .withColumn("log_duration", F.log1p("duration")))
    train = labelled.where("train")
    test = labelled.where(~F.col("train"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=STAY_FEATURES, outputCol="features"),
        RandomForestRegressor(featuresCol="features", labelCol="log_duration",
                              numTrees=num_trees, maxDepth=max_depth,
                              minInstancesPerNode=min_per_leaf, seed=1),
    ])
    model = pipeline.fit(train)
    train_mean = F.lit(train.agg(F.avg("duration")).first()[0])
    stay = F.greatest(F.expm1("prediction"), F.lit(0.0))
    scored_test = model.transform(test)
    metrics = scored_test.agg(
        F.avg(F.abs(stay - F.col("duration"))).alias("test_mae"),
        F.avg(F.abs(train_mean - F.col("duration"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("n_test"))
    predictions = (model.transform(feats).groupBy("p2_id")
                   .agg(F.avg(stay).alias("predicted_duration")))
    if model_dir:
        root = model_dir.rstrip("/")
        model.write().overwrite().save(f"{root}/model")
        metrics.write.mode("overwrite").parquet(f"{root}/metrics")
        predictions.write.mode("overwrite").parquet(f"{root}/predictions")
        feats.unpersist()
        spark = feats.sparkSession
        metrics = spark.read.parquet(f"{root}/metrics")
        predictions = spark.read.parquet(f"{root}/predictions")
    return StayModel(model, predictions, metrics)


SEGMENT_FEATURES = ["log_visits", "log_reasons", "log_admissions", "log_spend", "mean_stay"]


def patient_profiles(h: Hospital) -> DataFrame:
    """Per patient: visits, distinct reasons, admissions, mean stay and amount billed."""
    visits = (h.record_info.where(F.col("p1_id").isNotNull()).groupBy(F.col("p1_id").alias("patient"))
              .agg(F.count(F.lit(1)).alias("n_visits"), F.countDistinct("descp").alias("n_reasons")))
    adm = (h.class2_patient.distinct().where(F.col("p2_id").isNotNull())
           .groupBy(F.col("p2_id").alias("patient"))
           .agg(F.count(F.lit(1)).alias("n_admissions"), F.avg("duration").alias("mean_stay")))
    spend = (h.payment.distinct().where(F.col("p1_id").isNotNull())
             .groupBy(F.col("p1_id").alias("patient"))
             .agg(F.sum(parse_money(F.col("amt_due"))).cast("double").alias("total_due")))
    profiles = visits.join(adm, "patient", "full_outer").join(spend, "patient", "full_outer")
    return profiles.select(
        "patient",
        F.coalesce("n_visits", F.lit(0)).alias("n_visits"),
        F.coalesce("n_reasons", F.lit(0)).alias("n_reasons"),
        F.coalesce("n_admissions", F.lit(0)).alias("n_admissions"),
        F.coalesce("mean_stay", F.lit(0.0)).alias("mean_stay"),
        F.coalesce("total_due", F.lit(0.0)).alias("total_due"))


def patient_segments(h: Hospital, k: int = 5, seed: int = 3, out_dir: str | None = None,
                     ) -> DataFrame:
    """Cluster patients into ``k`` segments by visits, reasons, admissions, stay and spend.

    Counts and amounts are log-scaled and all features standardized before
    k-means, so the walk-in account and other heavy users do not set the scale.
    Output: patient, segment, and the profile columns.  With ``out_dir`` the
    profiles are kept in memory or on local disk while the scaler and k-means
    pass over them, the model and segments are stored there, and the stored
    segments are returned.
    """
    profiles = patient_profiles(h)
    if out_dir:
        profiles = profiles.persist(StorageLevel.MEMORY_AND_DISK)
    feats = profiles.select(
        "*",
        F.log1p("n_visits").alias("log_visits"), F.log1p("n_reasons").alias("log_reasons"),
        F.log1p("n_admissions").alias("log_admissions"),
        F.log1p(F.greatest(F.col("total_due"), F.lit(0.0))).alias("log_spend"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipeline.fit(feats)
    segments = model.transform(feats).select(
        "patient", "segment", "n_visits", "n_reasons", "n_admissions", "mean_stay", "total_due")
    if not out_dir:
        return segments
    root = out_dir.rstrip("/")
    model.write().overwrite().save(f"{root}/model")
    segments.write.mode("overwrite").parquet(f"{root}/segments")
    profiles.unpersist()
    return feats.sparkSession.read.parquet(f"{root}/segments")
