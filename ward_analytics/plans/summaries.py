"""Operational summaries: per doctor, patient, room, provider, medicine, reason,
month and day.

Aggregations pre-aggregate before joining wherever the join only needs the
aggregate, so the hot keys (the walk-in patient, the busiest doctor) are
reduced by map-side partial aggregation before any shuffle on them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ward_analytics.functions.dates import DEFAULT_AS_OF, as_of_plus_days, ts_lit
from ward_analytics.functions.money import MONEY_TYPE, parse_money
from ward_analytics.functions.text import fold_text, phone_digits
from ward_analytics.operators.identity import person_keys
from ward_analytics.operators.sequence import next_later_instant
from ward_analytics.plans.reports import idle_doctors
from ward_analytics.sources.hospital import Hospital


def _money_sum(col: str, alias: str):
    return F.sum(parse_money(F.col(col))).cast(MONEY_TYPE).alias(alias)


def doctor_activity_summary(h: Hospital, as_of: str | datetime = DEFAULT_AS_OF,
                            months: int = 5) -> DataFrame:
    """Per doctor: n_outpatients, n_attended, is_top, last_bill of a patient, is_idle.

    The latest bill is taken per patient first (one row per patient), then
    carried to doctors through their outpatient and attendance rows.
    """
    doctors = h.doctor.select("id")
    n1 = (h.class1_patient.groupBy(F.col("doc_id").alias("d1"))
          .agg(F.count("p1_id").alias("n_outpatients")))
    n2 = (h.attends.groupBy(F.col("doc_id").alias("d2"))
          .agg(F.count("p2_id").alias("n_attended")))
    latest = (h.payment.where(F.col("p1_id").isNotNull())
              .groupBy(F.col("p1_id").alias("bp")).agg(F.max("paydate").alias("last_paid")))
    links = (h.class1_patient.select(F.col("doc_id").alias("d3"), F.col("p1_id").alias("pat"))
             .unionByName(h.attends.select(F.col("doc_id").alias("d3"), F.col("p2_id").alias("pat")))
             .where(F.col("pat").isNotNull()).distinct())
    last_bill = (links.join(latest, F.col("pat") == F.col("bp"))
                 .groupBy("d3").agg(F.max("last_paid").alias("last_bill")))
    idle = idle_doctors(h, as_of, months).select(F.col("id").alias("idle_id")).distinct()
    out = (doctors.join(n1, F.col("id") == F.col("d1"), "left")
           .join(n2, F.col("id") == F.col("d2"), "left")
           .join(last_bill, F.col("id") == F.col("d3"), "left")
           .join(idle, F.col("id") == F.col("idle_id"), "left"))
    n_out = F.coalesce(F.col("n_outpatients"), F.lit(0))
    n_att = F.coalesce(F.col("n_attended"), F.lit(0))
    return out.select("id", n_out.alias("n_outpatients"), n_att.alias("n_attended"),
                      ((n_out > 5) & (n_att > 10)).alias("is_top"), "last_bill",
                      F.col("idle_id").isNotNull().alias("is_idle"))


def patient_visit_summary(h: Hospital) -> DataFrame:
    """Per visiting patient: distinct visits, first and last visit, ever admitted."""
    visits = (h.record_info.where(F.col("p1_id").isNotNull())
              .groupBy("p1_id").agg(F.countDistinct("record_no").alias("n_visits"),
                                    F.min("rdate").alias("first_visit"),
                                    F.max("rdate").alias("last_visit")))
    admitted = h.class2_patient.select(F.col("p2_id").alias("adm")).distinct()
    return (visits.join(admitted, F.col("p1_id") == F.col("adm"), "left")
            .select("p1_id", "n_visits", "first_visit", "last_visit",
                    F.col("adm").isNotNull().alias("admitted")))


def monthly_billing_all_years(h: Hospital) -> DataFrame:
    """Bills and exact total due per (year, month) of the pay date."""
    return (h.payment.where(F.col("paydate").isNotNull())
            .groupBy(F.year("paydate").alias("year"), F.month("paydate").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_bills"), _money_sum("amt_due", "total_amount")))


def provider_payment_summary(h: Hospital) -> DataFrame:
    """Per insurance provider: bills, insurance-only bills and patients, insured amount."""
    ins_only = (F.col("c_flag") == 0) & (F.col("i_flag") == 1)
    ins = h.insurance.select(F.col("insid").alias("ins"), "provider")
    joined = h.payment.join(ins, F.col("insid") == F.col("ins"))
    return joined.groupBy("provider").agg(
        F.count(F.lit(1)).alias("n_bills"),
        F.count(F.when(ins_only, 1)).alias("n_insurance_only"),
        F.countDistinct(F.when(ins_only, F.col("p1_id"))).alias("n_patients"),
        _money_sum("insamt", "insured_total"))


def medicine_usage_vs_stock(h: Hospital, as_of: str | datetime = DEFAULT_AS_OF,
                            qty_below: int = 1000, days: int = 31) -> DataFrame:
    """Per stocked medicine: times given, patients given it, stock, reorder flag."""
    usage = (h.treating.groupBy(F.col("mcode").alias("used"))
             .agg(F.count(F.lit(1)).alias("n_given"), F.countDistinct("p2_id").alias("n_patients")))
    reorder = (F.coalesce(F.col("qty") < qty_below, F.lit(False))
               | F.coalesce(F.col("expir_date") <= as_of_plus_days(as_of, days), F.lit(False)))
    return (h.pharmacy.join(usage, F.col("mcode") == F.col("used"), "left")
            .select("mcode", F.coalesce("n_given", F.lit(0)).alias("n_given"),
                    F.coalesce("n_patients", F.lit(0)).alias("n_patients"), "qty",
                    reorder.alias("reorder")))


def room_occupancy(h: Hospital) -> DataFrame:
    """Per room: admissions, distinct patients, mean and total stay."""
    return (h.class2_patient.where(F.col("room_no").isNotNull()).groupBy("room_no")
            .agg(F.count(F.lit(1)).alias("n_admissions"),
                 F.countDistinct("p2_id").alias("n_patients"),
                 F.avg("duration").alias("avg_duration"),
                 F.sum("duration").cast("long").alias("total_days")))


def daily_bed_census(h: Hospital) -> DataFrame:
    """Patients in house and admissions per calendar day.

    Each stay contributes +1 on its first day and -1 after its last day; the
    per-day deltas are aggregated (partial aggregation, one row per day) and a
    running sum over the calendar gives the census.  The calendar is bounded by
    the span of admission days, not by the number of stays, so the final
    ordered window runs over a few thousand rows whatever the data size.
    """
    stays = (h.class2_patient.distinct().where(F.col("admt_date").isNotNull())
             .select(F.to_date("admt_date").alias("start"), "duration"))
    length = F.greatest(F.col("duration"), F.lit(1))
    events = stays.select(
        F.explode(F.array(
            F.struct(F.col("start").alias("day"),
                     F.when(F.col("duration").isNotNull(), 1).otherwise(0).alias("delta"),
                     F.lit(1).alias("admitted")),
            F.struct(F.date_add(F.col("start"), length).alias("day"),
                     F.when(F.col("duration").isNotNull(), -1).otherwise(0).alias("delta"),
                     F.lit(0).alias("admitted")),
        )).alias("e")).select("e.*")
    per_day = events.groupBy("day").agg(F.sum("delta").alias("delta"),
                                        F.sum("admitted").alias("n_admitted"))
    span = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("cal_day"))
    running = Window.orderBy("cal_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    census = (calendar.join(per_day, F.col("cal_day") == F.col("day"), "left")
              .select(F.col("cal_day").alias("day"),
                      F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long").alias("n_in_house"),
                      F.coalesce("n_admitted", F.lit(0)).cast("long").alias("n_admitted")))
    return census.where((F.col("n_in_house") > 0) | (F.col("n_admitted") > 0))


def return_visits_by_reason(h: Hospital, window_days: int = 30) -> DataFrame:
    """Per folded visit reason: visits, visits followed by the same patient's next
    visit within ``window_days`` (strictly later instant), and the rate.

    The next later visit of each (patient, time) comes from
    :func:`~ward_analytics.operators.sequence.next_later_instant`, which never
    puts a patient's whole history in one task.
    """
    visits = (h.record_info.distinct()
              .where(F.col("p1_id").isNotNull() & F.col("rdate").isNotNull()))
    # The (patient, time) pairs are the same with or without removing copies,
    # so the next-visit search reads two columns of the raw table instead of
    # repeating the full-row distinct.
    nxt = next_later_instant(h.record_info, "p1_id", "rdate", "next_visit").select(
        F.col("p1_id").alias("xp"), F.col("rdate").alias("xr"), "next_visit")
    limit_micros = window_days * 86400 * 1_000_000
    returned = (F.col("next_visit").isNotNull()
                & (F.timestamp_diff("MICROSECOND", F.col("rdate"), F.col("next_visit"))
                   <= limit_micros))
    marked = visits.join(nxt, (F.col("p1_id") == F.col("xp")) & (F.col("rdate") == F.col("xr")))
    # Counted per reason as stored first, so the text folding runs once per
    # distinct reason rather than once per visit.
    per_text = marked.groupBy("descp").agg(F.count(F.lit(1)).alias("n"),
                                            F.count(F.when(returned, 1)).alias("r"))
    return (per_text.groupBy(fold_text(F.col("descp")).alias("reason"))
            .agg(F.sum("n").alias("n_visits"), F.sum("r").alias("n_returned"))
            .withColumn("return_rate", F.col("n_returned") / F.col("n_visits")))


def billing_rollup(h: Hospital) -> DataFrame:
    """Bills and amounts per (year, provider), yearly subtotals and a grand total.

    ``level`` is ``provider``, ``year`` or ``all``; a null provider at the
    provider level is the group of bills without a known insurer.
    """
    bills = h.payment.distinct().where(F.col("paydate").isNotNull())
    ins = h.insurance.select(F.col("insid").alias("ins"), "provider")
    joined = bills.join(ins, F.col("insid") == F.col("ins"), "left").select(
        F.year("paydate").alias("year"), "provider", "amt_due")
    rolled = joined.rollup("year", "provider").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("n_bills"),
        _money_sum("amt_due", "total_due"))
    level = (F.when(F.col("_g") == 0, "provider").when(F.col("_g") == 1, "year")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "year", "provider", "n_bills", "total_due")


def doctor_caseload_rank(h: Hospital) -> DataFrame:
    """Doctors ranked within their specialization by distinct attended patients.

    Ties share a rank with gaps after (SQL ``rank``); share is the doctor's part
    of the specialization's total, null when that total is 0.  The window runs
    over one row per doctor.
    """
    attended = (h.attends.where(F.col("p2_id").isNotNull())
                .groupBy(F.col("doc_id").alias("d"))
                .agg(F.countDistinct("p2_id").alias("n")))
    doctors = (h.doctor.select("id", "specialization")
               .join(attended, F.col("id") == F.col("d"), "left")
               .select("id", "specialization", F.coalesce("n", F.lit(0)).alias("n_attended")))
    by_spec = Window.partitionBy("specialization")
    total = F.sum("n_attended").over(by_spec)
    return doctors.select(
        "id", "specialization", "n_attended",
        F.rank().over(by_spec.orderBy(F.col("n_attended").desc())).alias("rank"),
        F.when(total != 0, F.col("n_attended") / total).alias("share"))


def duplicate_person_candidates(h: Hospital) -> DataFrame:
    """Pairs of person rows with equal folded names and equal birth dates.

    Only persons whose (folded name, dob) group has two or more members reach
    the self-join, so the join input is the re-registrations, not all persons.
    """
    people = person_keys(h.person)
    key = ["nf", "nl", "dob"]
    sized = people.withColumn("group_size", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    multi = sized.where(F.col("group_size") > 1)
    a = multi.select(*key, F.col("id").alias("id_a"), "group_size")
    b = multi.select(*[F.col(k).alias(f"b_{k}") for k in key], F.col("id").alias("id_b"))
    cond = [F.col(k) == F.col(f"b_{k}") for k in key] + [F.col("id_a") < F.col("id_b")]
    return a.join(b, cond).select("id_a", "id_b", F.col("group_size").cast("long"))


def treatment_stay_lengths(h: Hospital) -> DataFrame:
    """Per treatment: patients given it, mean and exact median stay of their admissions.

    The exact median keeps a count per distinct duration (a few dozen values),
    so memory does not grow with the number of admissions.
    """
    pairs = (h.treating.where(F.col("tcode").isNotNull() & F.col("p2_id").isNotNull())
             .select("tcode", "p2_id").distinct())
    stays = h.class2_patient.distinct().select(F.col("p2_id").alias("sp"), "duration")
    joined = pairs.join(stays, F.col("p2_id") == F.col("sp"), "left")
    return joined.groupBy("tcode").agg(
        F.countDistinct("p2_id").alias("n_patients"),
        F.avg("duration").alias("avg_stay"),
        F.median("duration").cast("double").alias("median_stay"))


def visit_reasons_per_year(h: Hospital) -> DataFrame:
    """Visit rows per (year of visit, reason as stored); nulls are groups."""
    return (h.record_info.groupBy(F.year("rdate").alias("year"), "descp")
            .agg(F.count(F.lit(1)).alias("n_visits")))


def patient_phone_directory(h: Hospital) -> DataFrame:
    """Distinct normalized phone numbers (digits only, no leading country 1) per person."""
    phones = h.person.select("id", F.explode("phones").alias("phone"))
    return (phones.select("id", phone_digits(F.col("phone")).alias("phone_digits"))
            .where(F.col("phone_digits").isNotNull()).distinct())


def dedupe_visits(h: Hospital) -> DataFrame:
    """Visit records with exact re-deliveries removed."""
    return h.record_info.distinct()


def visit_reason_counts_normalized(h: Hospital) -> DataFrame:
    """Visit rows per folded reason (case and white space folded); null reason kept.

    Rows are counted per reason as stored first, so the folding runs once per
    distinct text.
    """
    per_text = h.record_info.groupBy("descp").agg(F.count(F.lit(1)).alias("n"))
    return (per_text.groupBy(fold_text(F.col("descp")).alias("reason"))
            .agg(F.sum("n").alias("n_visits")))


def staff_patients(h: Hospital) -> DataFrame:
    """Employees who are also patients: id, role, outpatient flag, admissions."""
    outp = h.class1_patient.select(F.col("p1_id").alias("op")).distinct()
    adm = h.class2_patient.groupBy(F.col("p2_id").alias("ap")).agg(F.count(F.lit(1)).alias("n"))
    joined = (h.employee.select("id", "role")
              .join(outp, F.col("id") == F.col("op"), "left")
              .join(adm, F.col("id") == F.col("ap"), "left"))
    return (joined.where(F.col("op").isNotNull() | F.col("ap").isNotNull())
            .select("id", "role", F.col("op").isNotNull().alias("outpatient"),
                    F.coalesce("n", F.lit(0)).alias("n_admissions")))


def specialization_caseload(h: Hospital) -> DataFrame:
    """Per specialization: doctors, their outpatient rows and attendance rows."""
    n1 = h.class1_patient.groupBy(F.col("doc_id").alias("d1")).agg(F.count(F.lit(1)).alias("c1"))
    n2 = h.attends.groupBy(F.col("doc_id").alias("d2")).agg(F.count(F.lit(1)).alias("c2"))
    per_doctor = (h.doctor.select("id", "specialization")
                  .join(n1, F.col("id") == F.col("d1"), "left")
                  .join(n2, F.col("id") == F.col("d2"), "left"))
    return per_doctor.groupBy("specialization").agg(
        F.count(F.lit(1)).alias("n_doctors"),
        F.coalesce(F.sum("c1"), F.lit(0)).cast("long").alias("n_outpatients"),
        F.coalesce(F.sum("c2"), F.lit(0)).cast("long").alias("n_attended"))


def patient_billing_totals(h: Hospital) -> DataFrame:
    """Per billed patient over distinct bill rows: bills, totals due, cash and insured."""
    bills = h.payment.distinct().where(F.col("p1_id").isNotNull())
    return bills.groupBy("p1_id").agg(
        F.count(F.lit(1)).alias("n_bills"), _money_sum("amt_due", "total_due"),
        _money_sum("cashamt", "cash_total"), _money_sum("insamt", "insured_total"))


def reason_treatment_pairs(h: Hospital) -> DataFrame:
    """Patients holding each (visit reason, treatment) pair.

    Both sides are reduced to distinct (patient, reason) and (patient,
    treatment) before the join, so a patient contributes each pair once and the
    count of joined rows is the count of distinct patients.
    """
    reasons = (h.record_info.where(F.col("descp").isNotNull() & F.col("p1_id").isNotNull())
               .select("p1_id", "descp").distinct())
    given = (h.treating.where(F.col("tcode").isNotNull() & F.col("p2_id").isNotNull())
             .select("p2_id", "tcode").distinct())
    return (reasons.join(given, F.col("p1_id") == F.col("p2_id"))
            .groupBy("descp", "tcode").agg(F.count(F.lit(1)).alias("n_patients")))


def admissions_by_month(h: Hospital) -> DataFrame:
    """Per (year, month) of admission over distinct admission rows: admissions,
    distinct patients, staff admissions and mean stay."""
    adm = h.class2_patient.distinct().where(F.col("admt_date").isNotNull())
    return (adm.groupBy(F.year("admt_date").alias("year"), F.month("admt_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_admissions"),
                 F.countDistinct("p2_id").alias("n_patients"),
                 F.count("emp_id").alias("n_staff_admissions"),
                 F.avg("duration").alias("avg_stay")))


def medicine_expiry_schedule(h: Hospital, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stock by expiry month: medicines and units (positive stock only) expiring in
    each calendar month, with everything expired before the as-of time in one
    ``expired`` row (month null)."""
    expired = F.col("expir_date") < ts_lit(as_of)
    stock = h.pharmacy.where(F.col("expir_date").isNotNull())
    return (stock.groupBy(
                F.when(expired, "expired").otherwise("upcoming").alias("status"),
                F.when(~expired, F.year("expir_date")).alias("year"),
                F.when(~expired, F.month("expir_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("n_medicines"),
                 F.coalesce(F.sum(F.when(F.col("qty") > 0, F.col("qty"))), F.lit(0))
                 .cast("long").alias("units")))


def readmissions_by_month(h: Hospital, window_days: int = 30) -> DataFrame:
    """Per (year, month) of admission: admissions and those followed by the same
    patient's next admission no later than ``window_days`` after discharge.

    Discharge is the admission time plus the stay in days (a stay of 0 days is
    discharged the same day); admissions without a stay length are counted but
    never readmitted.  The next admission comes from
    :func:`~ward_analytics.operators.sequence.next_later_instant`.
    """
    adm = (h.class2_patient.distinct()
           .where(F.col("p2_id").isNotNull() & F.col("admt_date").isNotNull()))
    nxt = next_later_instant(h.class2_patient, "p2_id", "admt_date", "next_admission").select(
        F.col("p2_id").alias("np"), F.col("admt_date").alias("na"), "next_admission")
    discharge = F.timestamp_add("DAY", F.col("duration"), F.col("admt_date"))
    readmitted = (F.col("next_admission").isNotNull() & F.col("duration").isNotNull()
                  & (F.col("next_admission") <= F.timestamp_add("DAY", F.lit(window_days), discharge)))
    marked = adm.join(nxt, (F.col("p2_id") == F.col("np")) & (F.col("admt_date") == F.col("na")))
    return (marked.groupBy(F.year("admt_date").alias("year"), F.month("admt_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_admissions"),
                 F.count(F.when(readmitted, 1)).alias("n_readmitted"))
            .withColumn("readmission_rate", F.col("n_readmitted") / F.col("n_admissions")))


def doctor_monthly_visits(h: Hospital) -> DataFrame:
    """Per outpatient doctor and calendar month: visits of their assigned patients and
    how many of those patients visited.

    Visits are counted per (patient, month) before the join, so a patient with
    a large share of all visits reaches the join as one row per month.  Repeated
    assignments are counted too, so each joined row is another patient.
    """
    per_patient = (h.record_info.where(F.col("p1_id").isNotNull() & F.col("rdate").isNotNull())
                   .groupBy("p1_id", F.year("rdate").alias("year"), F.month("rdate").alias("month"))
                   .agg(F.count(F.lit(1)).alias("n")))
    assigned = (h.class1_patient.where(F.col("doc_id").isNotNull())
                .groupBy(F.col("p1_id").alias("c_p1"), "doc_id").agg(F.count(F.lit(1)).alias("times")))
    return (per_patient.join(assigned, F.col("p1_id") == F.col("c_p1"))
            .groupBy("doc_id", "year", "month")
            .agg(F.sum(F.col("n") * F.col("times")).alias("n_visits"), F.count(F.lit(1)).alias("n_patients")))
