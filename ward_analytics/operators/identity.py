"""Rows that stand for the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ward_analytics.functions.text import fold_name, fold_text, is_ascii


def person_keys(person: DataFrame) -> DataFrame:
    """id, nf, nl and dob: folded names and birth date, by which a person registered twice is known.

    Persons without a birth date are left out.  Names with only ASCII characters are folded in the JVM; the Python
    composition step runs on the others only.
    """
    dated = person.where(F.col("dob").isNotNull()).select("id", "fname", "lname", "dob")
    plain = is_ascii(F.col("fname")) & is_ascii(F.col("lname"))

    def folded(rows: DataFrame, fold) -> DataFrame:
        return rows.select("id", fold(F.col("fname")).alias("nf"), fold(F.col("lname")).alias("nl"), "dob")

    return folded(dated.where(plain), fold_text).unionByName(folded(dated.where(~plain), fold_name))
