"""How likely a patient is to be admitted again within 30 days of discharge."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ward_analytics.functions.dates import ts_lit
from ward_analytics.operators.sequence import count_until
from ward_analytics.plans.histories import hours_later
from ward_analytics.session import stored
from ward_analytics.sources.hospital import Hospital

WITHIN_DAYS, RECENT_DAYS = 30, 90
FEATURES = ["log_stay", "log_stay_squared", "stay", "log_admissions", "log_recent_visits", "age", "age_unknown"]


def admission_outlook(h: Hospital) -> DataFrame:
    """Every admission with its discharge, what was known of the patient by then, and whether another one followed.

    ``readmitted`` is null where patient, admission time or duration is missing.  The other columns count only what
    happened up to the discharge, or up to the admission where the discharge is unknown.
    """
    stays = h.admission.distinct().withColumn("discharge", hours_later(F.col("admt_date"), F.col("duration")))
    known_at = F.coalesce("discharge", "admt_date")
    moments = {"before": hours_later(known_at, F.lit(-RECENT_DAYS)), "then": known_at, "after": hours_later(known_at, F.lit(WITHIN_DAYS))}
    asked = stays.select("admission_no", F.col("p2_id").alias("p"), F.explode(F.array(*(
        F.struct(F.lit(name).alias("moment"), at.alias("at")) for name, at in moments.items()))).alias("m")).select("admission_no", "p", "m.*")
    visits = h.record_info.select("record_no", F.col("p1_id").alias("p"), F.col("rdate").alias("at")).distinct()
    counted = count_until(asked, stays.select(F.col("p2_id").alias("p"), F.col("admt_date").alias("at")), "p", "at", "admissions")
    counted = count_until(counted, visits, "p", "at", "visits")

    def at(moment: str, what: str):
        return F.max(F.when(F.col("moment") == moment, F.col(what)))

    history = counted.groupBy(F.col("admission_no").alias("_no")).agg(
        at("then", "admissions").alias("n_admissions"), (at("then", "visits") - at("before", "visits")).alias("recent_visits"),
        (at("after", "admissions") - at("then", "admissions")).alias("followed"))
    born = h.person.select(F.col("id").alias("_id"), "dob")
    age = F.datediff("admt_date", "dob") / 365.25
    return (stays.join(history, F.col("admission_no") == F.col("_no"), "left").join(born, F.col("p2_id") == F.col("_id"), "left")
            .select("admission_no", "admt_date", "discharge", "duration", "n_admissions", "recent_visits", age.alias("age"),
                    F.when(F.col("discharge").isNotNull(), F.col("followed") > 0).alias("readmitted")))


def _features(outlook: DataFrame) -> DataFrame:
    stay = F.greatest(F.coalesce("duration", F.lit(0)), F.lit(0))
    log_stay = F.log1p(stay)
    return outlook.withColumns({
        "log_stay": log_stay, "log_stay_squared": log_stay * log_stay, "stay": stay.cast("double"),
        "log_admissions": F.log1p(F.coalesce("n_admissions", F.lit(1))), "log_recent_visits": F.log1p(F.coalesce("recent_visits", F.lit(0))),
        "age": F.when(F.col("age") >= 0, F.col("age")).otherwise(0.0).cast("double"),
        "age_unknown": F.coalesce(F.col("age") < 0, F.lit(True)).cast("double")})


@dataclass
class ReadmissionModel:
    model: PipelineModel
    risks: DataFrame
    metrics: DataFrame


def readmission_risk_model(h: Hospital, out_dir: str, train_before: str = "2021-12-01 00:00:00",
                           test_from: str = "2022-01-01 00:00:00", test_before: str = "2024-12-01 00:00:00") -> ReadmissionModel:
    """Learn from admissions discharged before ``train_before`` and give every admission its risk.

    Writes ``model``, ``risks`` (admission_no, risk) and ``metrics`` below ``out_dir``, a new folder.  The measure, the area under the ROC
    curve, is the share of pairs of a readmitted and another patient in which the readmitted one has the higher
    risk, over labelled admissions from ``test_from`` on that ended before ``test_before``.
    """
    rows = stored(_features(admission_outlook(h)), "readmission").withColumn("label", F.col("readmitted").cast("double"))
    labelled = rows.where("label is not null")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.002),
    ]).fit(labelled.where(F.col("discharge") < ts_lit(train_before)))
    spark, root = rows.sparkSession, out_dir.rstrip("/")
    test = model.transform(labelled.where((F.col("admt_date") >= ts_lit(test_from)) & (F.col("discharge") < ts_lit(test_before))))
    measure = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0).evaluate(test)
    model.save(f"{root}/model")
    spark.createDataFrame([("area_under_roc", measure, test.count())], "metric string, value double, n_admissions long") \
        .write.parquet(f"{root}/metrics")
    model.transform(rows).select("admission_no", vector_to_array("probability")[1].alias("risk")).write.parquet(f"{root}/risks")
    return ReadmissionModel(model, spark.read.parquet(f"{root}/risks"), spark.read.parquet(f"{root}/metrics"))
