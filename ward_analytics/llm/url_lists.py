"""URL filters by dated lists: every capture is judged by the entries in force when it was fetched.

Lists change: entries are added, removed and added again.  The dated changes of an entry become
the intervals in which it was valid, and an as-of join looks up the interval at the time of
the fetch.  An entry is a domain, which covers its subdomains, or a domain with the start of a path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ward_analytics.session import stored


def validity(changes: DataFrame) -> DataFrame:
    """``entry`` and ``spans``, its intervals (list, since, until) in order; until null: still valid.

    ``changes`` has list, entry, listed (true: added, false: removed) and day.  Of several changes of a day an
    addition wins.  Spans end before ``until``.  Rows with a null take no part.
    """
    daily = (changes.dropna(subset=["list", "entry", "listed", "day"])
             .groupBy("list", F.lower("entry").alias("entry"), F.col("day").cast("date").alias("day"))
             .agg(F.max("listed").alias("listed")))  # so an entry has a row a day at most
    in_time = Window.partitionBy("list", "entry").orderBy("day")
    turns = daily.withColumn("was", F.lag("listed", 1, False).over(in_time)).where("listed <> was")
    spans = turns.withColumn("until", F.lead("day").over(in_time)).where("listed")
    return spans.groupBy("entry").agg(F.sort_array(F.collect_list(
        F.struct("list", F.col("day").alias("since"), "until"))).alias("spans"))


def entries_of(url: str) -> Column:
    """All entries that would cover a URL: its domain and those above it, and each start of its path."""
    plain = F.lower(F.coalesce(F.col(url), F.lit("")))
    host = F.regexp_extract(plain, r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    labels = F.split(host, r"\.")
    path = F.filter(F.split(F.regexp_extract(plain, r"^(?:[a-z][a-z0-9+.-]*:)?//[^/?#]*/([^?#]*)", 1), "/"), lambda p: p != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.when(F.size(path) > 0, F.transform(F.sequence(F.lit(1), F.size(path)), lambda i: F.concat(
        host, F.lit("/"), F.array_join(F.slice(path, 1, i), "/")))).otherwise(F.array().cast("array<string>"))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.array_distinct(F.concat(domains, starts)))


def judge(captures: DataFrame, changes: DataFrame, key: str = "page_id", url: str = "url", fetched: str = "fetched") -> DataFrame:
    """key, url, fetched and ``lists``, the names of all lists in force that cover the capture, sorted.

    Repeated captures give one row.  A null time or a text that is no URL is on no list.
    """
    seen = captures.select(key, url, fetched).distinct()
    asked = seen.withColumn("entry", F.explode_outer(entries_of(url)))
    day = F.col(fetched).cast("date")
    in_force = F.filter("spans", lambda s: (s["since"] <= day) & (s["until"].isNull() | (day < s["until"])))
    found = asked.join(stored(validity(changes), "url_lists"), "entry", "left")
    return found.groupBy(key, url, fetched).agg(F.sort_array(F.array_distinct(F.flatten(F.collect_set(F.transform(
        F.coalesce(in_force, F.array().cast("array<struct<list:string,since:date,until:date>>")), lambda s: s["list"]))))).alias("lists"))
