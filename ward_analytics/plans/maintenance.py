"""Table maintenance jobs: loading, appending, schema changes, merges and deletes.

Every job writes to folders it is given and never overwrites a folder it is
reading.  Results are versions in a :class:`TableStore`, so a job that stopped is
completed by running it again.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ward_analytics.operators import integrity
from ward_analytics.operators.merge import merge_quantities, upsert_by_key
from ward_analytics.plans import checks
from ward_analytics.schema import HOSPITAL_TABLES, TABLES, TableSpec
from ward_analytics.sources.hospital import LOADED, Hospital, from_frames, table_path, table_scan
from ward_analytics.sources.store import add_column, convert_text, declared, drop_column, named_view, schema_listing
from ward_analytics.sources.versions import TableStore, logged_versions


def load_hospital_tables(spark: SparkSession, source_dir: str, target_dir: str,
                         replace: bool = False, tables: Sequence[str] = HOSPITAL_TABLES,
                         parallelism: int = 4) -> DataFrame:
    """Load the raw tables under their declared schemas into a :class:`TableStore` at ``target_dir``.

    No row is dropped or changed.  A folder of any other origin is refused, and so is a completed load unless
    ``replace`` is asked; then readers see the old tables until all new ones are complete.  A load that stopped is
    completed by running it again from the same source.  ``integrity_report`` is stored beside the tables.
    Returns table_name, n_rows of the stored tables.
    """
    store = TableStore(spark, target_dir, "load_hospital_tables")
    number = len(logged_versions(spark, store.root, LOADED))
    step = f"{number}: {source_dir}"
    begun = {s for t in tables for s in logged_versions(spark, store.root, t) if s.startswith(f"{number}: ")}
    if begun - {step}:
        raise FileExistsError(f"{target_dir} holds an unfinished load from {begun}; complete it first")
    if number and not begun and not replace:
        raise FileExistsError(f"{target_dir} already holds a completed load; pass replace=True")

    def load(name: str) -> DataFrame:
        df = table_scan(spark, table_path(source_dir, name, spark), TABLES[name].schema)
        return store.put(name, lambda: declared(df, TABLES[name]), step)

    # Tables are independent write jobs; submitting a few at once keeps the
    # cluster busy while small tables commit.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        loaded = dict(zip(tables, pool.map(load, tables)))
    if set(HOSPITAL_TABLES) <= set(tables):
        store.put("integrity_report", lambda: checks.integrity_report(from_frames(spark, loaded)), step)
    return store.put(LOADED, lambda: row_counts(loaded, "table_name"), step)


def row_counts(tables: dict[str, DataFrame], name: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(t).alias(name), "n_rows") for t, df in tables.items()])


def append_text_batch(spark: SparkSession, batch: DataFrame, spec: TableSpec, table_dir: str,
                      quarantine_dir: str, batch_id: str) -> DataFrame:
    """Append a batch delivered as text to a typed table, quarantining unconvertible rows.

    Columns are matched by position and converted to the declared types.  Rows
    where some non-null text fails to convert go to ``quarantine_dir`` as
    delivered, with the failing column names.  Each batch is stored as its own
    ``batch_id=<id>`` partition written with dynamic partition overwrite, so a
    rerun of the same batch replaces its own rows and appends nothing more.
    Returns the stored table (without the batch column).
    """
    texts = batch.toDF(*spec.columns)
    converted, failed = [], []
    for f in spec.schema.fields:
        value, bad = convert_text(F.col(f.name), f.dataType)
        converted.append(value.cast(f.dataType).alias(f.name))
        failed.append(F.when(bad, F.lit(f.name)))
    staged = texts.select(*converted, F.array_compact(F.array(*failed)).alias("_failed"),
                          F.struct(*[F.col(c) for c in spec.columns]).alias("_raw"))
    good = staged.where(F.size("_failed") == 0).select(*spec.columns)
    bad = staged.where(F.size("_failed") > 0).select("_raw.*", F.col("_failed").alias("failed_columns"))
    writer_opts = {"partitionOverwriteMode": "dynamic"}
    (good.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").options(**writer_opts)
     .partitionBy("batch_id").parquet(table_dir))
    (bad.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").options(**writer_opts)
     .partitionBy("batch_id").parquet(quarantine_dir))
    return read_batched_table(spark, spec, table_dir)


def read_batched_table(spark: SparkSession, spec: TableSpec, table_dir: str) -> DataFrame:
    schema = T.StructType(spec.schema.fields + [T.StructField("batch_id", T.StringType())])
    return spark.read.schema(schema).parquet(table_dir).select(*spec.columns)


def evolve_schemas(spark: SparkSession, h: Hospital, out_dir: str,
                   add: tuple[str, str, str] = ("payment", "checked_at", "timestamp_ntz"),
                   drop: tuple[str, str] = ("record_info", "appt")) -> DataFrame:
    """Add a column to one table and drop one from another, writing each to a new path.

    Existing rows read null in the added column; every row and other value is
    kept.  Returns one row per column of the two new tables: table_name,
    position, column_name, data_type.
    """
    store = TableStore(spark, out_dir, "evolve_schemas", source=h.data_dir, add=add, drop=drop)
    changed = {add[0]: lambda: add_column(h.table(add[0]), add[1], add[2]), drop[0]: lambda: drop_column(h.table(drop[0]), drop[1])}
    listing = [row for name, make in changed.items() for row in schema_listing(name, store.put(name, make).schema)]
    schema = "table_name string, position int, column_name string, data_type string"
    return spark.createDataFrame(listing, schema)


def dispensed_quantities(h: Hospital) -> DataFrame:
    """Units given per medicine code: one row per non-null mcode with used = treating rows."""
    return (h.treating.where(F.col("mcode").isNotNull()).groupBy("mcode")
            .agg(F.count(F.lit(1)).alias("used")))


def pharmacy_stock_merge(spark: SparkSession, h: Hospital, out_dir: str,
                         batch_id: str = "dispensed") -> DataFrame:
    """Subtract dispensed units from stock and insert medicines given but not stocked.

    The merged table is a new version of ``stock``: readers of the old table keep
    seeing it, and a rerun of the same batch finds its result instead of subtracting again.
    """
    store = TableStore(spark, out_dir, "pharmacy_stock_merge", source=h.data_dir)
    return store.put("stock", lambda: merge_quantities(h.pharmacy, dispensed_quantities(h), "mcode", "qty", "used"), batch_id)


def upsert_table(spark: SparkSession, target: DataFrame, changes: DataFrame, key: Sequence[str],
                 out_path: str) -> DataFrame:
    """Merge ``changes`` into ``target`` by key and store the result at ``out_path``.

    A merge that is complete there is not done again.
    """
    store = TableStore(spark, out_path, "upsert_table", key=list(key))
    return store.put("merged", lambda: upsert_by_key(target, changes, key))


def delete_outpatients(spark: SparkSession, h: Hospital, deleted: DataFrame, deleted_col: str,
                       out_dir: str) -> DataFrame:
    """Delete outpatients and clear the patient of their bills (ON DELETE SET NULL).

    Writes ``class1_patient`` without the deleted patients and ``payment`` with
    the cleared references to new folders, then returns the new bill table.
    """
    new_patients, new_bills = integrity.delete_set_null(
        h.class1_patient, "p1_id", deleted, deleted_col, h.payment, "p1_id", fk_nullable=True)
    store = TableStore(spark, out_dir, "delete_outpatients", source=h.data_dir)
    store.put("class1_patient", lambda: new_patients)
    return store.put("payment", lambda: new_bills)


def delete_bills(spark: SparkSession, h: Hospital, deleted: DataFrame, deleted_col: str,
                 out_dir: str) -> DataFrame:
    """Delete bills; refused when a recording refers to one (its columns may not be null)."""
    new_bills, new_recordings = integrity.delete_set_null(
        h.payment, "tran_id", deleted, deleted_col, h.recording, "tran_id", fk_nullable=False)
    store = TableStore(spark, out_dir, "delete_bills", source=h.data_dir)
    store.put("recording", lambda: new_recordings)
    return store.put("payment", lambda: new_bills)


def run_queries(spark: SparkSession, queries: dict, out_dir: str, parallelism: int = 8, **parameters) -> DataFrame:
    """Store the result of each named query as a table in ``out_dir`` and register it as a view.

    ``queries`` maps names to zero-argument callables returning DataFrames; ``parameters`` are what their
    results depend on.  A rerun with the same ones runs only unfinished queries, with others it is refused.
    Independent queries are submitted concurrently as separate Spark jobs.
    Returns query_name, n_rows per query.
    """
    store = TableStore(spark, out_dir, "run_queries", **parameters)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = dict(zip(queries, pool.map(lambda name: store.put(name, queries[name]), queries)))
    for name, df in results.items():
        named_view(df, name)
    return row_counts(results, "query_name")
