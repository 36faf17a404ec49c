"""What doctors earn together and which treatments go together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ward_analytics.functions.money import MONEY_TYPE, parse_money
from ward_analytics.operators.relational import one_value
from ward_analytics.session import stored
from ward_analytics.sources.hospital import Hospital

WHOLE = "decimal(38,0)"


def doctor_revenue(h: Hospital) -> DataFrame:
    """Every bill credited to the doctors of its patient, per doctor and month.

    Doctors share a bill in whole cents; cents that can't be split evenly go to the smallest doctor ids, so the revenue
    adds up to all bills.  Bills without a doctor have a null doc_id, bills without a date a null year and month.
    Amounts that are no number, or have more than 30 digits, are left out.  Returns doc_id, year, month, n_bills and
    revenue.
    """
    doctors = (h.class1_patient.select(F.col("p1_id").alias("patient"), "doc_id")
               .union(h.attends.select("p2_id", "doc_id")).dropna().distinct())
    ranked = doctors.withColumn("place", F.row_number().over(Window.partitionBy("patient").orderBy("doc_id")))
    sizes = doctors.groupBy("patient").agg(F.count(F.lit(1)).alias("doctors"))

    bills = (h.payment.select("tran_id", "p1_id", "paydate", "amt_due").distinct()
             .withColumn("amount", parse_money(F.col("amt_due"))).where(F.abs("amount") < 1e30)
             .select(F.col("p1_id").alias("patient"), F.year("paydate").alias("year"), F.month("paydate").alias("month"),
                     (F.col("amount") * 100).cast(WHOLE).alias("cents"))
             .join(sizes, "patient", "left"))
    # Bills that leave the same number of cents over are shared alike, so their sums are shared instead of each bill.
    over = (F.col("cents") % F.coalesce("doctors", F.lit(1))).cast("long")
    alike = (bills.withColumn("over", over)
             .withColumn("patient", F.when(F.col("doctors").isNotNull(), F.col("patient")))
             .groupBy("patient", "doctors", "year", "month", "over")
             .agg(F.sum("cents").cast(WHOLE).alias("cents"), F.count(F.lit(1)).alias("n")))
    even = ((F.col("cents") - F.col("over") * F.col("n")) / F.coalesce("doctors", F.lit(1))).cast(WHOLE)
    extra = F.when(F.col("place") <= F.abs("over"), F.signum("over").cast("long") * F.col("n")).otherwise(0)
    return (alike.join(ranked, "patient", "left").groupBy("doc_id", "year", "month")
            .agg(F.sum("n").alias("n_bills"), (F.sum(even + extra).cast(WHOLE) / 100).cast(MONEY_TYPE).alias("revenue")))


def treatment_combinations(h: Hospital, percent: int = 1) -> DataFrame:
    """Sets of two or more treatments that at least ``percent`` of all treated patients received.

    ``lift`` tells how much more often they were received together than if each were given by chance.  Returns
    treatments (codes joined by commas), n_patients and lift.
    """
    given = stored(h.treating.select("p2_id", "tcode").dropna().groupBy("p2_id").agg(F.collect_set("tcode").alias("items")),
                   "treatment_combinations")  # read several times
    patients = one_value(given.agg(F.count(F.lit(1))))
    if not patients:
        return h.treating.limit(0).select(F.col("tcode").alias("treatments"), F.lit(0).cast("long").alias("n_patients"),
                                          F.lit(0.0).alias("lift"))
    # half a patient less, so that rounding loses no set at the limit
    support = max(0.0, (percent * patients / 100 - 0.5) / patients)
    sets = (FPGrowth(minSupport=support).fit(given).freqItemsets
            .where(F.col("freq") * 100 >= percent * patients))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / patients).alias("share"))
    return (sets.where(F.size("items") > 1)
            .select(F.concat_ws(",", F.array_sort("items")).alias("treatments"), F.col("freq").alias("n_patients"),
                    F.explode("items").alias("item"))
            .join(single, "item").groupBy("treatments", "n_patients").agg(F.product("share").alias("by_chance"))
            .select("treatments", "n_patients", (F.col("n_patients") / patients / F.col("by_chance")).alias("lift")))
