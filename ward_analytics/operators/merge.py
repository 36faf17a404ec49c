"""Upserts expressed as joins.

Parquet has no MERGE statement, so a merge is computed as a full outer join of
the target with the change set on the key and written as a new table.  The
result is a pure function of (target, changes): rerunning a merge after a stop
reproduces the same table instead of applying the changes twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert_by_key(target: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``changes`` replace target rows with the same key; new keys are inserted.

    Both inputs must hold one row per key and the same columns.  Target rows
    whose key is absent from ``changes`` stay as they are.
    """
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols])
    u = changes.select(*[F.col(c).alias(f"u_{c}") for c in cols], F.lit(True).alias("_u"))
    cond = [F.col(f"t_{k}") == F.col(f"u_{k}") for k in key]
    joined = t.join(u, cond, "full_outer")
    return joined.select(*[
        F.when(F.col("_u").isNotNull(), F.col(f"u_{c}")).otherwise(F.col(f"t_{c}")).alias(c)
        for c in cols])


def merge_quantities(stock: DataFrame, used: DataFrame, key: str, qty: str, used_col: str,
                     ) -> DataFrame:
    """Subtract used quantities from stock by key; unknown keys are inserted with ``-used``.

    Stock rows without use are unchanged; a null stock quantity stays null.
    Columns other than key and quantity are null on inserted rows.
    """
    cols = stock.columns
    u = used.select(F.col(key).alias("_k"), F.col(used_col).alias("_used"))
    joined = stock.join(u, F.col(key) == F.col("_k"), "full_outer")
    qty_type = stock.schema[qty].dataType
    out: list[Column] = []
    for c in cols:
        if c == key:
            out.append(F.coalesce(F.col(key), F.col("_k")).alias(c))
        elif c == qty:
            new_qty = (F.when(F.col("_k").isNull(), F.col(qty))
                       .when(F.col(key).isNull(), -F.col("_used"))
                       .otherwise(F.col(qty) - F.col("_used")))
            out.append(new_qty.cast(qty_type).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
