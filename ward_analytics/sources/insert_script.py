"""Reading SQL scripts of insert statements, however large, as rows.

A semicolon ends a statement unless it stands in quotes or in a comment, and both may run over many lines and over
the border of two file splits.  So every split is first read for each state it may begin in; with
the state that the splits before it leave, it is then cut into statements.  Only what stands at the ends of splits is joined.
"""

from __future__ import annotations

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ward_analytics.schema import TableSpec
from ward_analytics.sources.store import convert_text

CODE, QUOTED, COMMENT = range(3)
#: Code and whole quoted texts, up to a statement's end, a comment or a quote that stays open.
_PLAIN = re.compile(r"(?:[^'/;]++|'[^']*+'|/(?!\*))*+")
#: A text in quotes (a quote inside is doubled), the same as a date, null, or a number.
_TEXT = "'(?:[^']++|'')*+'"
_VALUE = rf"(?:to_date\s*\(\s*{_TEXT}\s*\)|{_TEXT}|null|-?[0-9.]+)"
INSERT = rf"(?is)^\s*insert\s+into\s+(\w+)\s+values\s*\((\s*{_VALUE}\s*(?:,\s*{_VALUE}\s*)*+)\)\s*$"


def cut(text: str, state: int) -> tuple[list[str], int]:
    """The parts of a text between statement ends, without comments, and the state after it."""
    parts, part, at = [], [], 0
    while at < len(text):
        if state == CODE:
            end = _PLAIN.match(text, at).end()
            part.append(text[at:end])
            if text.startswith(";", end):
                parts.append("".join(part))
                part = []
            elif end < len(text):
                state = QUOTED if text[end] == "'" else COMMENT
                part.append("'" if state == QUOTED else "")
            at = end + (2 if state == COMMENT else 1)
        else:
            mark = "'" if state == QUOTED else "*/"
            end = text.find(mark, at)
            if state == QUOTED:
                part.append(text[at:end + 1] if end >= 0 else text[at:])
            elif end >= 0:
                part.append(" ")
            if end < 0:
                break
            at, state = end + len(mark), CODE
    return [*parts, "".join(part)], state


def _texts(batches):
    """((file, start of the split), text) for the lines of each batch that come from one split."""
    for batch in batches:
        file, start = batch.column(0).dictionary_encode(), batch.column(1).to_numpy()
        number = file.indices.to_numpy()
        cuts = np.flatnonzero((number[1:] != number[:-1]) | (start[1:] != start[:-1])) + 1
        for i, j in zip([0, *cuts], [*cuts, batch.num_rows]):
            if i < j:
                yield (file[int(i)].as_py(), int(start[i])), "\n".join(batch.column(2)[i:j].to_pylist()) + "\n"


def _states_after(batches):
    """For every split the state it ends in, by the state it begins in."""
    for (file, start), texts in groupby(_texts(batches), lambda x: x[0]):
        now = [CODE, QUOTED, COMMENT]
        for _, text in texts:
            after = {s: cut(text, s)[1] for s in set(now)}
            now = [after[s] for s in now]
        yield pa.RecordBatch.from_pylist([{"file": file, "start": start, "ends": now}])


def statements(spark: SparkSession, path: str) -> DataFrame:
    """One row for each statement of the script files below ``path``: its text without comments."""
    lines = spark.read.text(path, lineSep="\n").select("_metadata.file_path", "_metadata.file_block_start", "value")
    begins, file, state = {}, None, CODE
    # one small row for each file split
    for row in sorted(lines.mapInArrow(_states_after, "file string, start long, ends array<long>").collect()):
        state = state if row.file == file else CODE
        begins[row.file, row.start], file, state = state, row.file, row.ends[state]

    def parts(batches):
        def rows(first: int, texts: list[str], ended: bool) -> pa.RecordBatch:
            n = len(texts)
            return pa.RecordBatch.from_arrays([pa.array([file] * n, pa.string()), pa.array([start] * n, pa.int64()), pa.array(range(first, first + n), pa.int64()),
                                               pa.array([ended] * n), pa.array(texts, pa.string())], names=["file", "start", "n", "ended", "text"])

        for (file, start), read in groupby(_texts(batches), lambda x: x[0]):
            state, held, n = begins[file, start], [], 0
            for _, text in read:
                (first, *more), state = cut(text, state)
                held.append(first)
                if more:
                    yield rows(n, ["".join(held), *more[:-1]], True)
                    held, n = [more[-1]], n + len(more)
            yield rows(n, ["".join(held)], False)

    found = lines.mapInArrow(parts, "file string, start long, n long, ended boolean, text string")
    # the first and the last part of a split may belong to statements of its neighbours
    at_ends = found.where("n = 0 or not ended")
    order = Window.partitionBy("file").orderBy("start", "n")
    joined = (at_ends.withColumn("statement", F.sum((F.col("n") > 0).cast("int")).over(order)).groupBy("file", "statement")
              .agg(F.array_join(F.sort_array(F.collect_list(F.struct("start", "n", "text"))).getField("text"), "").alias("text")))
    return found.where("n > 0 and ended").select("text").unionByName(joined.select("text")).where(F.col("text").rlike(r"\S"))


def inserted_values(script: DataFrame) -> DataFrame:
    """For every statement: text, the table it inserts into, in lower case, and its values; both null if it is no insert."""
    value = F.expr("transform(regexp_extract_all(listed, pattern, 0), v -> case when lower(v) = 'null' then null "
                   "when v rlike \"'\" then replace(regexp_extract(v, quoted, 1), \"''\", \"'\") else v end)")
    return (script.withColumn("table_name", F.lower(F.nullif(F.regexp_extract("text", INSERT, 1), F.lit(""))))
            .withColumns({"listed": F.regexp_extract("text", INSERT, 2), "pattern": F.lit("(?is)" + _VALUE),
                          "quoted": F.lit("(?s)'((?:[^']++|'')*+)'")})
            .select("text", "table_name", F.when(F.col("table_name").isNotNull(), value).alias("given")))


def typed_rows(inserts: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows given for one table under its declared types, with text and ``failed``, the columns that did not convert."""
    rows, converted, failed = inserts.where(F.col("table_name") == spec.name), [], []
    for i, field in enumerate(spec.schema.fields):
        value, bad = convert_text(F.get("given", F.lit(i)), field.dataType)
        converted.append(value.cast(field.dataType).alias(field.name))
        failed.append(F.when(bad, F.lit(field.name)))
    count = F.when(F.size("given") != len(spec.columns), F.lit("number of values"))
    return rows.select(*converted, F.array_compact(F.array(count, *failed)).alias("failed"), "text")
