"""Trusted tables made from delivered ones: bills, persons, and the medicine stock over the years.

Every job writes into a :class:`TableStore` of its own, so it can be run again after a stop and never writes over a
table that is being read.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ward_analytics.functions.money import is_money, parse_money
from ward_analytics.operators.identity import person_keys
from ward_analytics.operators.merge import merge_quantities
from ward_analytics.schema import TABLES
from ward_analytics.sources.hospital import Hospital
from ward_analytics.sources.insert_script import inserted_values, statements, typed_rows
from ward_analytics.sources.versions import TableStore

AMOUNTS = {"due": "amt_due", "cash": "cashamt", "insured": "insamt"}


def curated_bills(spark: SparkSession, h: Hospital, out_dir: str) -> DataFrame:
    """Every bill once, with amounts as numbers, its insurer's name and the reasons for rejecting it, if any.

    A bill is rejected for ``amount`` if one of its amounts is text that is no number, for ``flag`` if a payment flag is
    missing, and for ``patient`` if it names an unknown one.  Trusted bills are stored in ``trusted``, rejected
    ones as delivered, with ``rejected_for``, in ``quarantine``.
    """
    store = TableStore(spark, out_dir, "curated_bills", source=h.data_dir)

    def judged() -> DataFrame:
        known = h.class1_patient.select(F.col("p1_id").alias("_known")).distinct()
        rows = h.payment.distinct().join(known, F.col("p1_id") == F.col("_known"), "left")
        reasons = {
            "amount": reduce(lambda a, b: a | b, (F.coalesce(~is_money(F.col(c)), F.lit(False)) for c in AMOUNTS.values())),
            "flag": F.col("c_flag").isNull() | F.col("i_flag").isNull(),
            "patient": F.col("p1_id").isNotNull() & F.col("_known").isNull()}
        found = F.concat_ws(",", *(F.when(applies, F.lit(name)) for name, applies in reasons.items()))
        return rows.withColumn("rejected_for", F.nullif(found, F.lit(""))).drop("_known")

    bills = store.put("judged", judged)

    def curated(rows: DataFrame) -> DataFrame:
        named = h.insurance.select(F.col("insid").alias("_insid"), "provider")
        amounts = rows.join(named, F.col("insid") == F.col("_insid"), "left").withColumns(
            {name: parse_money(F.col(c)) for name, c in AMOUNTS.items()})
        return amounts.select("tran_id", "paydate", "p1_id", *AMOUNTS,
                              F.expr("cast(due - cash - insured as decimal(38,2))").alias("open_amount"), "provider", "rejected_for")

    trusted = store.put("trusted", lambda: curated(bills.where("rejected_for is null")))
    rejected = store.put("quarantine", lambda: bills.where("rejected_for is not null"))
    return trusted.unionByName(curated(rejected))


#: The columns of each table that hold person ids.
PERSON_COLUMNS = {
    "employee": ["id"], "class1_patient": ["p1_id", "doc_id"], "class2_patient": ["p2_id", "p1_id", "emp_id"],
    "admission": ["p2_id"], "attends": ["doc_id", "p2_id"], "record_info": ["p1_id"], "treating": ["p2_id"],
    "payment": ["p1_id"], "recording": ["recep_id"]}


def with_survivors(rows: DataFrame, columns: list[str], replaced: DataFrame) -> DataFrame:
    """All rows, with the survivor (``replaced``: id, survivor) in place of each replaced id in ``columns``.

    Only the replaced ids are held in memory: sorting would gather all rows of an id that is in very many.
    """
    new = replaced.select(F.col("id").alias("_id"), F.col("survivor").alias("_survivor")).hint("shuffle_hash")
    for c in columns:
        rows = rows.join(new, F.col(c) == F.col("_id"), "left").withColumn(c, F.coalesce("_survivor", c)).drop("_id", "_survivor")
    return rows


def merge_duplicate_persons(spark: SparkSession, h: Hospital, out_dir: str, parallelism: int = 4) -> DataFrame:
    """Keep the smallest id of each person registered twice and put it in place of the others in every table.

    Stores ``replaced_ids`` (id, survivor), ``person`` without the replaced ids, and each table of
    :data:`PERSON_COLUMNS` with all its rows.  Returns table_name, column_name, n_changed and n_ids, the distinct ids
    that the column has afterwards.
    """
    store = TableStore(spark, out_dir, "merge_duplicate_persons", source=h.data_dir)

    def replaced_ids() -> DataFrame:
        people, name = person_keys(h.person), ["nf", "nl", "dob"]
        first = people.groupBy(*name).agg(F.min("id").alias("survivor"), F.count(F.lit(1)).alias("n")).where("n > 1")
        return people.join(first, name).where("id <> survivor").select("id", "survivor")

    replaced = store.put("replaced_ids", replaced_ids)

    store.put("person", lambda: h.person.join(replaced, "id", "left_anti"))
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(lambda t: store.put(t, lambda: with_survivors(getattr(h, t), PERSON_COLUMNS[t], replaced)), PERSON_COLUMNS))

    # each id is counted before the join, so that one in very many rows is one row there; a column's number keeps rows short
    pairs = [(t, c) for t, columns in PERSON_COLUMNS.items() for c in columns]
    values = reduce(DataFrame.unionByName, [
        getattr(h, t).groupBy(F.lit(i).alias("at"), F.col(c).alias("id")).agg(F.count(F.lit(1)).alias("n")) for i, (t, c) in enumerate(pairs)])
    columns = spark.createDataFrame([(i, t, c) for i, (t, c) in enumerate(pairs)], "at int, table_name string, column_name string")
    counted = values.join(replaced.hint("shuffle_hash"), "id", "left").groupBy("at").agg(
        F.sum(F.when(F.col("survivor").isNotNull(), F.col("n"))).alias("n_changed"), F.countDistinct(F.coalesce("survivor", "id")).alias("n_ids"))
    return columns.join(counted, "at", "left").drop("at").na.fill(0, ["n_changed", "n_ids"])


def medicine_stock_ledger(spark: SparkSession, h: Hospital, out_dir: str) -> DataFrame:
    """Book the medicines given each year against the stock that the year before left.

    A medicine given to an admitted patient counts in the year of admission.  Each year is one version of the table
    ``stock``, the last being current; a medicine without stock starts at zero.  Uses without a year are kept in
    ``unbooked``.  Returns mcode, year, used and qty_after for every medicine used in a year.
    """
    store = TableStore(spark, out_dir, "medicine_stock_ledger", source=h.data_dir)

    def uses() -> DataFrame:
        admitted = h.class2_patient.select(F.col("p2_id").alias("_p"), F.year("admt_date").alias("year")).distinct()
        given = h.treating.where(F.col("mcode").isNotNull())
        return given.join(admitted, F.col("p2_id") == F.col("_p"), "left").groupBy("mcode", "year").agg(F.count(F.lit(1)).alias("used"))

    used = store.put("used", uses)
    store.put("unbooked", lambda: used.where("year is null").drop("year"))
    years = [r.year for r in used.where("year is not null").select("year").distinct().sort("year").collect()]
    booked = []
    for year in years:  # each year needs the one before
        batch = used.where(F.col("year") == year)

        def after() -> DataFrame:
            stock = store.read("stock") if store.has("stock") else h.pharmacy.withColumn("qty", F.col("qty").cast("long"))
            return merge_quantities(stock, batch.drop("year"), "mcode", "qty", "used")

        left = store.put("stock", after, step=str(year)).select("mcode", F.col("qty").alias("qty_after"))
        booked.append(batch.join(left, "mcode").select("mcode", "year", "used", "qty_after"))
    return reduce(DataFrame.unionByName, booked) if booked else used.select("mcode", "year", "used", F.col("used").alias("qty_after")).limit(0)


def import_insert_script(spark: SparkSession, script: str, out_dir: str,
                         tables: tuple[str, ...] = ("payment", "recording", "insurance")) -> DataFrame:
    """Import rows that are kept as SQL insert statements in the text files below ``script``.

    Each of ``tables`` is stored under its declared types, with all repeats.  Statements that are no insert into one of them or hold
    a value that does not convert go to ``quarantine`` with the reasons; SET statements are skipped.
    Returns the first table.
    """
    store = TableStore(spark, out_dir, "import_insert_script", script=script, tables=tables)
    inserts = store.put("statements", lambda: inserted_values(statements(spark, script)).where(~F.col("text").rlike(r"(?i)^\s*set\s")))
    typed = {t: typed_rows(inserts, TABLES[t]) for t in tables}
    unknown = inserts.where(F.coalesce(~F.col("table_name").isin(*tables), F.lit(True)))
    store.put("quarantine", lambda: reduce(DataFrame.unionByName, [
        unknown.select("text", F.array(F.lit("no insert into a known table")).alias("failed")),
        *(rows.where(F.size("failed") > 0).select("text", "failed") for rows in typed.values())]))
    return [store.put(t, lambda: rows.where(F.size("failed") == 0).drop("failed", "text")) for t, rows in typed.items()][0]
