"""The hospital's reports: doctor roster, early admissions, top-doctor ages and
classes, idle doctors, insurance-only bills, busiest room, peak-year reasons,
shortest treatments, admissions since the last hire, visits near admission,
monthly billing and the doctors of single-visit patients.

Functions take a :class:`~ward_analytics.sources.hospital.Hospital` and return
lazy DataFrames.  The as-of time is always an argument, never the clock.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ward_analytics.functions.dates import (
    DEFAULT_AS_OF,
    MICROS_PER_DAY,
    age_years,
    calendar_day_gap,
    elapsed_micros,
    month_gap,
    months_back_start,
    truncate_number,
    ts_lit,
    year_range,
    year_text,
)
from ward_analytics.functions.money import MONEY_TYPE, parse_money
from ward_analytics.operators.relational import (
    group_having,
    most_frequent,
    not_in,
    nothing,
    one_value,
    rows_at_minimum,
    semi,
    sort_rows,
)
from ward_analytics.plans.views import top_doctor_ids, top_treatment_id
from ward_analytics.sources.hospital import Hospital


def doctor_roster(h: Hospital) -> DataFrame:
    """dtype, specialization, startdate of every doctor, sorted by dtype with nulls last."""
    return sort_rows(h.doctor.select("dtype", "specialization", "startdate"), "dtype")


def staff_admitted_early(h: Hospital, months: int = 3, variant: str = "a",
                         lower: float | None = None) -> DataFrame:
    """Names of employees admitted no later than ``months`` after their start date.

    Admissions before the start date qualify unless ``lower`` bounds the month
    gap from below (``lower=0``: only on or after the start).  Variant ``b``
    matches the admission by the patient's employee id instead of the admitted id.
    """
    # Staff with their names first (both keyed by the unique person id); the
    # admissions, where repeated rows of one patient can pile up, join last,
    # plainly shuffled, so that adaptive execution can split a hot patient.
    staff = (h.employee.select("id", "startdate")
             .join(h.person.select(F.col("id").alias("pid"), "fname", "lname"),
                   F.col("pid") == F.col("id")))
    c = h.class2_patient.select(F.col("emp_id" if variant == "b" else "p2_id").alias("adm_id"),
                                "admt_date")
    gap = month_gap(F.col("admt_date"), F.col("startdate"))
    within = gap <= months if lower is None else (gap <= months) & (gap >= lower)
    return c.join(staff, (F.col("adm_id") == staff["id"]) & within).select("fname", "lname")


def staff_admitted_early_b(h: Hospital, months: int = 3, lower: float | None = None) -> DataFrame:
    """Second version: admissions matched by the admitted patient's employee id."""
    return staff_admitted_early(h, months, variant="b", lower=lower)


def top_doctor_average_age(h: Hospital, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row: mean whole-year age of the top doctors (null when there is none)."""
    ids = top_doctor_ids(h)
    p = h.person.select("id", "dob")
    return ids.join(p, ids.doc_id == p.id).agg(
        F.avg(age_years(F.col("dob"), as_of)).alias("avg_age"))


def top_doctor_classes(h: Hospital, variant: str = "a") -> DataFrame:
    """doc_id and dtype of each top doctor (variant ``b``: dtype only, repeats kept)."""
    ids = top_doctor_ids(h)
    d = h.doctor.select("id", "dtype")
    joined = ids.join(d, ids.doc_id == d.id)
    return joined.select("dtype") if variant == "b" else joined.select("doc_id", "dtype")


def top_treatment_medicine(h: Hospital, limit: int | None = 1) -> DataFrame:
    """A medicine given with the most common treatment: the smallest name, nulls last."""
    t = one_value(top_treatment_id(h))
    given = h.treating.where(F.col("tcode") == F.lit(t)).select(F.col("mcode").alias("given"))
    names = semi(h.pharmacy, given, F.col("mcode") == F.col("given")).select("mname")
    if limit is None:
        return names.distinct()
    return names.orderBy(F.col("mname").asc_nulls_last()).limit(limit)


def top_treatment_medicine_b(h: Hospital, limit: int | None = 1) -> DataFrame:
    """mname and tname for the most common treatment, smallest by mname then tname.

    Candidates are (treating row with that code, its medicine, its treatment)
    combinations, reached by equi-joins on the distinct medicine codes given
    with the treatment.
    """
    t = one_value(top_treatment_id(h))
    given = (h.treating.where(F.col("tcode") == F.lit(t))
             .select(F.col("mcode").alias("given"), F.col("tcode").alias("given_t")).distinct())
    cands = (given.join(h.pharmacy.select("mcode", "mname"), F.col("mcode") == F.col("given"))
             .join(h.treatment.select("tcode", "tname"), F.col("tcode") == F.col("given_t"))
             .select("mname", "tname"))
    if limit is None:
        return cands.distinct()
    return cands.orderBy(F.col("mname").asc_nulls_last(),
                         F.col("tname").asc_nulls_last()).limit(limit)


def _recent_patients(h: Hospital, as_of, months: int, truncate: bool) -> DataFrame:
    """Distinct patients with a bill whose month gap to the as-of time is at most ``months``.

    Both forms of the test imply a gap below ``months + 1``, so bills before
    the start of the month ``months + 1`` back are excluded by a literal range
    the scan can use, before the exact gap is computed.
    """
    gap = month_gap(ts_lit(as_of), F.col("paydate"))
    if truncate:
        gap = truncate_number(gap)
    since = months_back_start(as_of, months + 1)
    return (h.payment.where(F.col("p1_id").isNotNull() & (F.col("paydate") >= since) & (gap <= months))
            .select(F.col("p1_id").alias("recent")).distinct())


def _doctors_of(h: Hospital, patients: DataFrame) -> DataFrame:
    """doc_id of every attends and class1_patient row whose patient is in ``patients``."""
    via_attends = semi(h.attends, patients, F.col("p2_id") == F.col("recent")).select("doc_id")
    via_outpatient = semi(h.class1_patient, patients,
                          F.col("p1_id") == F.col("recent")).select("doc_id")
    return via_attends.unionByName(via_outpatient)


def idle_doctors(h: Hospital, as_of: str | datetime = DEFAULT_AS_OF, months: int = 5) -> DataFrame:
    """Doctors none of whose patients has a bill with truncated month gap <= ``months``.

    The recent bills are filtered once; two semi joins reach the doctors and a
    ``NOT EXISTS`` anti join removes them.
    """
    busy = _doctors_of(h, _recent_patients(h, as_of, months, truncate=True)).distinct()
    return h.doctor.join(busy, h.doctor.id == busy.doc_id, "left_anti").select("id")


def idle_doctors_b(h: Hospital, as_of: str | datetime = DEFAULT_AS_OF, months: int = 5) -> DataFrame:
    """Second version: exact gap <= ``months`` and ``NOT IN`` (a null doctor empties it)."""
    busy = _doctors_of(h, _recent_patients(h, as_of, months, truncate=False))
    return not_in(h.doctor.select("id"), "id", busy, "doc_id")


def insurance_only_payments(h: Hospital, distinct_patients: bool = False) -> DataFrame:
    """Bills with c_flag = 0 and i_flag = 1 per provider: n_payments, provider.

    Counts bills with a patient (repeats included); ``distinct_patients``
    counts patients instead.
    """
    bills = h.payment.where((F.col("c_flag") == 0) & (F.col("i_flag") == 1)).select("insid", "p1_id")
    ins = h.insurance.select(F.col("insid").alias("ins"), "provider")
    counted = F.countDistinct("p1_id") if distinct_patients else F.count("p1_id")
    return (bills.join(ins, F.col("insid") == F.col("ins"))
            .groupBy("provider").agg(counted.alias("n_payments"))
            .select("n_payments", "provider"))


def busiest_room(h: Hospital) -> DataFrame:
    """Room with most admissions by count(room_no), and its rounded mean stay."""
    ranked = (h.class2_patient.groupBy("room_no")
              .agg(F.count("room_no").alias("frequency"),
                   F.round(F.avg("duration")).alias("avg_duration")))
    return (ranked.orderBy(F.col("frequency").desc(), F.col("room_no").asc_nulls_last()).limit(1)
            .select(F.col("room_no").alias("room"), "frequency", "avg_duration"))


def busiest_room_b(h: Hospital) -> DataFrame:
    """Second version: ranked by count(p2_id), null room allowed, mean not rounded."""
    ranked = (h.class2_patient.groupBy("room_no")
              .agg(F.count("p2_id").alias("freq"), F.avg("duration").alias("avg_duration")))
    return ranked.orderBy(F.col("freq").desc(), F.col("room_no").asc_nulls_last()).limit(1)


def peak_year_reasons(h: Hospital) -> DataFrame:
    """descp of every visit in the calendar year with the most visit rows.

    No rows when the null year wins.  The winning year becomes a timestamp
    range on the visit date, which the Parquet reader can use to skip row groups.
    """
    visits = h.record_info
    year = one_value(most_frequent(visits.select(F.year("rdate").alias("year")), "year"))
    if year is None:
        return nothing(visits).select("descp")
    lo, hi = year_range(year)
    return visits.where((F.col("rdate") >= lo) & (F.col("rdate") < hi)).select("descp")


def peak_year_reasons_b(h: Hospital) -> DataFrame:
    """Second version: year as text, ranked by count(record_no): visit_year, descp."""
    visits = h.record_info
    ranked = visits.withColumn("visit_year", year_text(F.col("rdate")))
    y = one_value(most_frequent(ranked, "visit_year", counted="record_no"))
    if y is None:
        return nothing(ranked).select("visit_year", "descp")
    lo, hi = year_range(int(y))
    return (visits.where((F.col("rdate") >= lo) & (F.col("rdate") < hi))
            .select(F.lit(y).alias("visit_year"), "descp"))


def shortest_treatments(h: Hospital) -> DataFrame:
    """Every treatment whose duration equals the minimum duration (all ties)."""
    return rows_at_minimum(h.treatment, "duration")


def least_provided_treatments(h: Hospital) -> DataFrame:
    """Treatments given least often (treating rows with a patient, 0 if never): all ties."""
    given = (h.treating.where(F.col("p2_id").isNotNull()).groupBy("tcode")
             .agg(F.count(F.lit(1)).alias("n")).withColumnRenamed("tcode", "given"))
    counted = (h.treatment.join(given, F.col("tcode") == F.col("given"), "left")
               .select("tcode", "tname", "duration", F.coalesce("n", F.lit(0)).alias("n_given")))
    return rows_at_minimum(counted, "n_given")


def admissions_since_last_hire(h: Hospital, variant: str = "a") -> DataFrame:
    """One row: admissions on or after the latest start date (0 without employees).

    Variant ``b`` counts admissions with a patient id only.
    """
    last_hire = one_value(h.employee.agg(F.max("startdate")))
    counted = F.count("p2_id") if variant == "b" else F.count(F.lit(1))
    admissions = (nothing(h.class2_patient) if last_hire is None
                  else h.class2_patient.where(F.col("admt_date") >= ts_lit(last_hire)))
    return admissions.agg(counted.alias("n_admissions"))


_VISIT_COLUMNS = ["record_no", "rdate", "appt", "descp", "p1_id"]


def visits_near_admission(h: Hospital, days: int = 7, lower: int | None = None) -> DataFrame:
    """Visits of patients admitted less than ``days`` calendar days after the visit.

    Admissions before the visit qualify (``lower`` bounds the gap from below).
    One row per matching (visit, admission) pair; repeats multiply.
    """
    r = h.record_info
    c = h.class2_patient.select(F.col("p1_id").alias("adm_p1"), "admt_date")
    gap = calendar_day_gap(F.col("admt_date"), F.col("rdate"))
    cond = gap < days if lower is None else (gap < days) & (gap >= lower)
    return r.join(c, (F.col("p1_id") == F.col("adm_p1")) & cond).select(*_VISIT_COLUMNS)


def visits_near_admission_b(h: Hospital, days: int = 7) -> DataFrame:
    """Second version: joined on the admitted id, elapsed days (times included) <= ``days``."""
    r = h.record_info
    c = h.class2_patient.select(F.col("p2_id").alias("adm_p2"), "admt_date")
    gap = elapsed_micros(F.col("admt_date"), F.col("rdate"))
    return (r.join(c, (F.col("p1_id") == F.col("adm_p2")) & (gap <= days * MICROS_PER_DAY))
            .select(*_VISIT_COLUMNS))


def monthly_billing(h: Hospital, year: int = 2017, amount: str = "amt_due") -> DataFrame:
    """Exact total of ``amount`` per month of one year: month, total_amount.

    The year is a half-open timestamp range, which Parquet can use to skip row
    groups; months without bills are absent.
    """
    lo, hi = year_range(year)
    bills = h.payment.where((F.col("paydate") >= lo) & (F.col("paydate") < hi))
    return (bills.groupBy(F.month("paydate").alias("month"))
            .agg(F.sum(parse_money(F.col(amount))).cast(MONEY_TYPE).alias("total_amount")))


def single_visit_doctors(h: Hospital) -> DataFrame:
    """fname, lname of the doctors of never-admitted patients with exactly one visit.

    One row per (outpatient row, doctor person row); repeats kept.  Visits are
    counted per patient before the ``NOT IN`` anti join.
    """
    counts = h.record_info.groupBy("p1_id").agg(F.count("record_no").alias("n"))
    once = (not_in(counts, "p1_id", h.class2_patient, "p2_id")
            .where(F.col("n") == 1).select(F.col("p1_id").alias("once")))
    patients = semi(h.class1_patient, once, F.col("p1_id") == F.col("once")).select("doc_id")
    p = h.person.select("id", "fname", "lname")
    return patients.join(p, F.col("doc_id") == F.col("id")).select("fname", "lname")
