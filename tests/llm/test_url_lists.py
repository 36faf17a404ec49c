"""Dated lists against a day-by-day replay of their changes."""

import datetime as dt
import random

from ward_analytics.llm import url_lists

DAY = dt.date(2024, 1, 1)


def test_matches_a_replay_of_the_changes(spark):
    rng = random.Random(2)
    entries = ["bad.example", "a.bad.example", "ok.example/shop", "ok.example/shop/x", "example", "other.test"]
    changes = list({(rng.choice("pq"), rng.choice(entries), DAY + dt.timedelta(rng.randrange(40))): rng.random() < 0.6
                    for _ in range(90)}.items())
    urls = ["http://a.bad.example/1", "https://BAD.example:80?x", "http://ok.example/shop/x/y#t", "//u@ok.example/shopping",
            "no url", "", None, "http://notbad.test/"]
    captures = [(i, u, dt.datetime.combine(DAY + dt.timedelta(d), dt.time(23, 59))) for i, u in enumerate(urls) for d in range(0, 42, 5)]
    covers = {0: {"a.bad.example", "bad.example", "example"}, 1: {"bad.example", "example"},
              2: {"ok.example/shop", "ok.example/shop/x", "example"}, 3: {"example"}}
    expected = {}
    for i, _, t in captures:
        state = {}
        for (name, entry, day), listed in sorted(changes, key=lambda c: c[0][2]):
            if day <= t.date():
                state[name, entry] = listed
        expected[i, t] = sorted({n for (n, e), on in state.items() if on and e in covers.get(i, ())})
    got = url_lists.judge(
        spark.createDataFrame([*captures, captures[0], (99, urls[0], None)], "page_id long, url string, fetched timestamp"),
        spark.createDataFrame([(*c, on) for c, on in changes] + [(None, "example", DAY, True)], "list string, entry string, day date, listed boolean"))
    rows = {(r.page_id, r.fetched): r.lists for r in got.collect()}
    assert rows.pop((99, None)) == [] and rows == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], "page_id long, url string, fetched timestamp")
    lists = spark.createDataFrame([], "list string, entry string, day date, listed boolean")
    one = spark.createDataFrame([(1, "http://a.b/", None)], none.schema)
    assert url_lists.judge(none, lists).collect() == [] and url_lists.judge(one, lists).first().lists == []
