"""Relational building blocks the reports share.

Each is a composition of DataFrame operators that Catalyst plans as usual:
hash aggregates with map-side partial aggregation, sort-merge or broadcast
joins chosen from statistics (and re-planned by adaptive execution), and
``TakeOrderedAndProject`` for an ordered pick of a few rows, which keeps only
``n`` rows per task instead of sorting globally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc_nulls_last(*cols: str | Column) -> list[Column]:
    """Ascending, binary text order, nulls after every value."""
    return [_col(c).asc_nulls_last() for c in cols]


def sort_rows(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Sort ascending with nulls last (nulls after every value)."""
    return df.orderBy(*asc_nulls_last(*cols))


def first_rows(df: DataFrame, order: Sequence[str | Column], n: int | None = 1) -> DataFrame:
    """The first ``n`` rows by a total order (all rows when ``n`` is None)."""
    ordered = df.orderBy(*[_col(c) for c in order])
    return ordered if n is None else ordered.limit(n)


def most_frequent(df: DataFrame, key: str | Column, counted: str | None = None,
                  n: int = 1, score_name: str = "_score") -> DataFrame:
    """The ``n`` groups of ``key`` with the highest count, ties to the smaller key.

    ``counted`` counts non-null values of that column instead of rows.  A null
    key is a group of its own and sorts after every value on a tie.  Output has
    the key column and the score column.
    """
    key_col = _col(key)
    key_name = key if isinstance(key, str) else "_key"
    score = F.count(counted) if counted else F.count(F.lit(1))
    grouped = df.groupBy(key_col.alias(key_name)).agg(score.alias(score_name))
    return grouped.orderBy(F.col(score_name).desc(), F.col(key_name).asc_nulls_last()).limit(n)


def one_row(df: DataFrame):
    """The single row of a one-row result (a global aggregate or a top-1 pick), or None.

    Runs one small job.  Used where a plan needs one value in several places:
    Spark re-executes a scalar subquery for every place it is used (the
    filter and each pushed-down copy), whereas a value computed once becomes a
    literal that the Parquet reader can also use to skip row groups.
    """
    rows = df.limit(1).collect()
    return rows[0] if rows else None


def one_value(df: DataFrame):
    """The first column of :func:`one_row`, or None when there is no row."""
    row = one_row(df)
    return None if row is None else row[0]


def nothing(df: DataFrame) -> DataFrame:
    """No rows, same columns."""
    return df.where(F.lit(False))


def rows_at_minimum(df: DataFrame, col: str) -> DataFrame:
    """All rows whose ``col`` equals the column's minimum (ties all kept)."""
    m = one_value(df.agg(F.min(col)))
    return nothing(df) if m is None else df.where(F.col(col) == F.lit(m))


def not_in(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows of ``left`` whose key is ``NOT IN`` the right keys, with SQL null semantics.

    An empty right side keeps every left row.  Otherwise a null left key never
    passes, and one null among the right keys removes every row.  One global
    count over the right key column decides which case holds; the rest is a
    left anti join, so the right side is shuffled like any join input and never
    has to fit in one task's memory (Spark's own null-aware anti join
    broadcasts it).
    """
    stats = one_row(right.agg(F.count(F.lit(1)).alias("n"), F.count(right_key).alias("n_key")))
    if stats["n"] == 0:
        return left
    if stats["n_key"] != stats["n"]:
        return nothing(left)
    keys = right.select(F.col(right_key).alias("_nk")).where(F.col("_nk").isNotNull())
    return (left.where(F.col(left_key).isNotNull())
            .join(keys, F.col(left_key) == F.col("_nk"), "left_anti"))


def join_time_bound(left: DataFrame, right: DataFrame, keys_equal: Column, gap: Column,
                    upper: float, lower: float | None = None, strict_upper: bool = False,
                    ) -> DataFrame:
    """Inner equi-join whose pairs must also have ``gap <= upper`` (``< upper`` when
    ``strict_upper``) and, when given, ``gap >= lower``.

    The equality drives the join (hash partitioning on the key); the gap test
    is a residual condition evaluated on matched pairs only.
    """
    cond = keys_equal & ((gap < upper) if strict_upper else (gap <= upper))
    if lower is not None:
        cond = cond & (gap >= lower)
    return left.join(right, cond)


def semi(left: DataFrame, right: DataFrame, on: Column | str | list[str]) -> DataFrame:
    """``IN``/``EXISTS``: left rows with a match, never multiplied."""
    return left.join(right, on, "left_semi")


def anti(left: DataFrame, right: DataFrame, on: Column | str | list[str]) -> DataFrame:
    """``NOT EXISTS``: left rows without a match; null keys never match."""
    return left.join(right, on, "left_anti")


def group_having(df: DataFrame, keys: Sequence[str], counted: str | None,
                 predicate) -> DataFrame:
    """Groups whose count satisfies ``predicate(count_column)``; only the keys are output."""
    score = F.count(counted) if counted else F.count(F.lit(1))
    return (df.groupBy(*keys).agg(score.alias("_n"))
            .where(predicate(F.col("_n"))).select(*keys))
