"""Shared handling of texts: words, and functions applied to every text in Arrow batches.

A word is a run of bytes other than the six ASCII white-space characters, as
``bytes.split()`` cuts them.  A null text counts as an empty one everywhere.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Texts whose results a task holds at once.
SLICE = 500
#: The same words as a regular expression.
WORD = r"[^\x20\x09-\x0D]+"


def whole(text: str) -> Column:
    """The text column, a null one as an empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def per_text(docs: DataFrame, key: str, text: str, fields: list[StructField],
             make: Callable[[], Callable[[bytes], tuple]]) -> DataFrame:
    """For every row its ``key`` and the values that a function finds in its whole text.

    ``make`` runs once per task and returns the function, which gets the text in UTF-8 and
    returns one value per field; whatever it keeps between texts must stay bounded.
    Repeated rows and null keys each keep their row, other columns are not read.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = StructType([StructField(key, docs.schema[key].dataType), *fields])
    arrow = to_arrow_schema(schema)

    def run(batches):
        of = make()
        for batch in (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE)):
            rows = [of(x.as_py()) for x in batch.column(1)]
            found = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(arrow.field(0).type),
                 *(pa.array(c, type=arrow.field(i + 1).type) for i, c in enumerate(found))],
                schema=arrow)

    return docs.select(F.col(key), whole(text).cast("binary").alias("_text")).mapInArrow(run, schema)
