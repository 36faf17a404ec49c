"""Reading the hospital tables.

:class:`Hospital` is the bundle of lazily read tables every plan takes.  Each
table is a plain ``spark.read`` of Parquet under its declared schema, so column
pruning and filter pushdown reach the scan.  The relations ``doctor``,
``receptionist`` and ``person_contact`` are derived views over ``employee`` and ``person``.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ward_analytics.schema import TABLES
from ward_analytics.sources.store import path_exists
from ward_analytics.sources.versions import logged_versions

#: The stored table of row counts that completes a load.
LOADED = "row_counts"


def table_path(data_dir: str, name: str, spark: SparkSession | None = None) -> str:
    """Location of a table: ``<dir>/<name>.parquet`` if present, else ``<dir>/<name>``.

    In a folder of versioned tables it is the version of the last completed load.  Existence is checked through
    Hadoop's file system when a session is given (any storage Spark reads), else on the local file system.
    """
    root = data_dir.rstrip("/")
    file_form = f"{root}/{name}.parquet"
    if spark is None:
        return file_form if os.path.exists(file_form) else f"{root}/{name}"
    if path_exists(spark, file_form):
        return file_form
    versions = logged_versions(spark, root, name)
    complete = [versions[step] for step in logged_versions(spark, root, LOADED) if step in versions]
    return [f"{root}/{name}", *versions.values(), *complete][-1]


def table_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one Parquet table with an explicit schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


class Hospital:
    """The hospital tables of one data folder, read on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return table_scan(self.spark, table_path(self.data_dir, name, self.spark),
                          TABLES[name].schema)

    @cached_property
    def person(self) -> DataFrame:
        return self.table("person")

    @cached_property
    def employee(self) -> DataFrame:
        return self.table("employee")

    @cached_property
    def class1_patient(self) -> DataFrame:
        return self.table("class1_patient")

    @cached_property
    def class2_patient(self) -> DataFrame:
        return self.table("class2_patient")

    @cached_property
    def admission(self) -> DataFrame:
        return self.table("admission")

    @cached_property
    def attends(self) -> DataFrame:
        return self.table("attends")

    @cached_property
    def record_info(self) -> DataFrame:
        return self.table("record_info")

    @cached_property
    def treatment(self) -> DataFrame:
        return self.table("treatment")

    @cached_property
    def treating(self) -> DataFrame:
        return self.table("treating")

    @cached_property
    def pharmacy(self) -> DataFrame:
        return self.table("pharmacy")

    @cached_property
    def insurance(self) -> DataFrame:
        return self.table("insurance")

    @cached_property
    def payment(self) -> DataFrame:
        return self.table("payment")

    @cached_property
    def recording(self) -> DataFrame:
        return self.table("recording")

    # Relations derived from the raw tables.

    @property
    def doctor(self) -> DataFrame:
        """Employees whose role is exactly ``doctor``: id, dtype, specialization, startdate."""
        return self.employee.where(F.col("role") == "doctor")

    @property
    def receptionist(self) -> DataFrame:
        return self.employee.where(F.col("role") == "receptionist").select("id")

    @property
    def person_contact(self) -> DataFrame:
        """One row per element of ``person.phones`` (null elements kept, empty lists dropped)."""
        return self.person.select("id", F.explode("phones").alias("phone"))


def from_frames(spark: SparkSession, frames: dict[str, DataFrame]) -> Hospital:
    """A bundle over in-memory DataFrames (used for small hand-built cases)."""
    h = Hospital(spark, "")
    for name, spec in TABLES.items():
        df = frames.get(name)
        if df is None:
            df = spark.createDataFrame([], spec.schema)
        h.__dict__[name] = df
    return h
