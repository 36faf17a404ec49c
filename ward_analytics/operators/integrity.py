"""Declared constraints checked as distributed jobs.

Parquet tables cannot enforce NOT NULL, primary keys, foreign keys or text
widths, so each constraint becomes a job that returns the offending rows or
keys (or counts them).  The checks never change data; the delete helper
returns new tables and leaves writing them to the caller.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ward_analytics.session import stored


def _any_null(cols: Iterable[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a null in at least one required column, all columns kept."""
    return df.where(_any_null(cols))


def check_primary_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, or with a null part: key columns and n_rows."""
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))
    return grouped.where((F.col("n_rows") > 1) | _any_null(cols))


def check_foreign_key(child: DataFrame, fk: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent key; null references pass."""
    keys = parent.select(F.col(key).alias("_parent_key"))
    return child.where(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("_parent_key"), "left_anti")


def _too_wide(col: str, width: int) -> Column:
    """Characters after removing trailing spaces exceed the declared width."""
    return F.length(F.rtrim(F.col(col))) > width


def check_length(df: DataFrame, widths: Mapping[str, int], table_name: str) -> DataFrame:
    """Values wider than declared: table_name, column_name, value, n_rows.

    One scan: each row emits the (column, value) pairs that are too wide, which
    are then counted per distinct value.
    """
    flagged = F.array(*[
        F.when(_too_wide(c, w), F.struct(F.lit(c).alias("column_name"),
                                         F.col(c).alias("value")))
        for c, w in widths.items()
    ])
    any_wide = F.lit(False)
    for c, w in widths.items():
        any_wide = any_wide | F.coalesce(_too_wide(c, w), F.lit(False))
    return (df.where(any_wide).select(F.explode(flagged).alias("v")).where(F.col("v").isNotNull())
            .groupBy(F.lit(table_name).alias("table_name"), "v.column_name", "v.value")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def count_violations(table_name: str, df: DataFrame, not_null: Sequence[str],
                     widths: Mapping[str, int]) -> DataFrame:
    """Not-null and width violation counts of one table in a single aggregate pass.

    Output rows: table_name, check_name, column_names, n_violations.
    """
    aggs = [F.sum(F.col(c).isNull().cast("long")).alias(f"nn_{c}") for c in not_null]
    aggs += [F.sum(_too_wide(c, w).cast("long")).alias(f"len_{c}") for c, w in widths.items()]
    one_row = df.agg(*aggs)
    rows = [F.struct(F.lit("not_null").alias("check_name"), F.lit(c).alias("column_names"),
                     F.coalesce(F.col(f"nn_{c}"), F.lit(0)).alias("n_violations"))
            for c in not_null]
    rows += [F.struct(F.lit("length").alias("check_name"), F.lit(c).alias("column_names"),
                      F.coalesce(F.col(f"len_{c}"), F.lit(0)).alias("n_violations"))
             for c in widths]
    return one_row.select(F.lit(table_name).alias("table_name"),
                          F.explode(F.array(*rows)).alias("r")).select(
        "table_name", "r.check_name", "r.column_names", "r.n_violations")


def count_key_violations(table_name: str, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose key value occurs on more than one row or has a null part."""
    bad = check_primary_key(df, cols)
    return bad.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_violations")).select(
        F.lit(table_name).alias("table_name"), F.lit("primary_key").alias("check_name"),
        F.lit(",".join(cols)).alias("column_names"), "n_violations")


def count_fk_violations(table_name: str, child: DataFrame, fk: str, parent: DataFrame,
                        key: str) -> DataFrame:
    """Rows with a non-null reference matching no parent key.

    References are counted per value first (map-side partial aggregation), so
    the anti join sees one row per distinct reference.
    """
    per_value = (child.where(F.col(fk).isNotNull()).groupBy(fk)
                 .agg(F.count(F.lit(1)).alias("_n")))
    keys = parent.select(F.col(key).alias("_parent_key"))
    bad = per_value.join(keys, F.col(fk) == F.col("_parent_key"), "left_anti")
    return bad.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n_violations")).select(
        F.lit(table_name).alias("table_name"), F.lit("foreign_key").alias("check_name"),
        F.lit(fk).alias("column_names"), "n_violations")


class ReferencedRowsError(ValueError):
    """A delete would null a reference that may not be null."""


def delete_set_null(parent: DataFrame, key: str, deleted: DataFrame, deleted_key: str,
                    child: DataFrame, fk: str, fk_nullable: bool = True,
                    ) -> tuple[DataFrame, DataFrame]:
    """Delete parent rows and clear the child references to them (ON DELETE SET NULL).

    Returns ``(new_parent, new_child)``.  The parent loses every row whose key is
    in ``deleted``; each child row keeps all values, with ``fk`` set to null where
    it referenced a deleted key.  When the child column may not be null the
    delete is refused if any child row refers to a deleted key (this check runs
    one small job).  The deleted keys are stored first, so that the join shuffles
    both sides plainly and adaptive execution can split a hot or null reference.
    """
    gone = stored(deleted.select(F.col(deleted_key).alias("_gone")).where(
        F.col("_gone").isNotNull()).distinct(), "deleted_keys")
    if not fk_nullable:
        referencing = child.select(fk).join(gone, F.col(fk) == F.col("_gone"), "left_semi")
        if not referencing.isEmpty():
            raise ReferencedRowsError(
                f"refused: rows reference deleted keys through non-null column {fk}")
    new_parent = parent.join(gone, F.col(key) == F.col("_gone"), "left_anti")
    cols = child.columns
    new_child = (child.join(gone, F.col(fk) == F.col("_gone"), "left")
                 .select(*[F.when(F.col("_gone").isNotNull(), F.lit(None)).otherwise(F.col(c))
                           .cast(child.schema[c].dataType).alias(c) if c == fk else F.col(c)
                           for c in cols]))
    return new_parent, new_child
