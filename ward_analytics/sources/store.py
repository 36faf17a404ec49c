"""How tables are stored: declared columns and types, row order, and text converted to types.

File-system checks go through Hadoop's ``FileSystem`` so they work on any storage Spark can write to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ward_analytics.schema import TableSpec


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the columns, taken by position, to the declared schema."""
    if len(df.columns) != len(spec.columns):
        raise ValueError(f"{spec.name}: expected {len(spec.columns)} columns, got {len(df.columns)}")
    renamed = df.toDF(*spec.columns)
    return renamed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def clustered(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows range-partitioned and sorted by the table's clustering column, if it has one.

    Only the order of rows changes.  Each output file then covers a narrow
    range of that column, so range filters skip whole files and row groups.
    """
    if not spec.cluster_by:
        return df
    return df.repartitionByRange(spec.cluster_by).sortWithinPartitions(spec.cluster_by)


def declared(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows as they are stored: under the declared schema and, for large tables, clustered."""
    return clustered(conform(df, spec), spec)


def add_column(df: DataFrame, name: str, dtype: T.DataType | str) -> DataFrame:
    """Add a column that reads null for the existing rows (placed last)."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def drop_column(df: DataFrame, name: str) -> DataFrame:
    return df.drop(name)


def named_view(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """Register a query under a name (columns renamed by position) for later reads."""
    named = df.toDF(*columns) if columns else df
    named.createOrReplaceTempView(name)
    return named


def schema_listing(table_name: str, schema: T.StructType) -> list[tuple[str, int, str, str]]:
    """(table_name, 1-based position, column_name, Spark type name) per column."""
    return [(table_name, i + 1, f.name, f.dataType.simpleString())
            for i, f in enumerate(schema.fields)]


def convert_text(text: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """Convert delivered text to ``dtype``; returns (value, failed).

    ``failed`` is true when non-null text does not convert.  Timestamps are
    expected as ``yyyy-MM-dd HH:mm:ss`` (fractions allowed) or as a date alone,
    which means its midnight; integers as decimal digits.
    """
    if isinstance(dtype, T.StringType):
        return text, F.lit(False)
    trimmed = F.trim(text)
    if isinstance(dtype, T.TimestampNTZType):
        trimmed = F.when(trimmed.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                         F.concat(trimmed, F.lit(" 00:00:00"))).otherwise(trimmed)
        # Fields are taken from fixed positions; an impossible date or time
        # (month 13, 25 o'clock) gives null instead of an error.
        def part(pos: int, n: int) -> Column:
            return F.substring(trimmed, pos, n).cast("int")
        value = F.when(
            trimmed.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"),
            F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2),
                                     part(15, 2), F.substring(trimmed, 18, 9).cast("decimal(8,6)")))
    elif isinstance(dtype, (T.IntegerType, T.LongType)):
        value = F.when(trimmed.rlike(r"^-?\d+$"), trimmed.try_cast(dtype))
    else:
        value = trimmed.try_cast(dtype)
    return value, text.isNotNull() & value.isNull()
