"""URL lists against a plain replay of the entries up to each fetch."""

from __future__ import annotations

import datetime as dt
import random

from bulkframe.llm.url_lists import screen_captures

DAY = dt.datetime(2024, 1, 1)
CAPTURE = "capture_id bigint, url string, fetched_at timestamp, pattern string"
ENTRY = "pattern string, category string, listed boolean, effective_at timestamp, url string"


def test_matches_a_replay(spark):
    rng = random.Random(4)
    hosts = ["a.example.com", "b.example.com", "example.com", "other.org", "example.com/x"]
    entries = [(rng.choice(hosts), rng.choice(["spam", "adult"]), rng.random() < 0.5, DAY + dt.timedelta(days=rng.randrange(900)), None)
               for _ in range(120)]
    captures = [(i, f"https://{rng.choice(hosts[:4])}/{rng.choice(['x', 'x?q=1', 'y/x', ''])}", DAY + dt.timedelta(days=rng.randrange(900)), None)
                for i in range(500)]
    got = {r.capture_id: (r.blocked, r.categories) for r in
           screen_captures(spark.createDataFrame(captures, CAPTURE), spark.createDataFrame(entries, ENTRY), slice_days=30).collect()}
    for i, url, at, _ in captures:
        host, _, path = url.removeprefix("https://").partition("/")
        covers = {host, host.partition(".")[2], f"{host}/{path.partition('?')[0]}"}
        state = {}
        for pattern, category, listed, since, _ in sorted(entries, key=lambda e: (e[3], e[2])):
            if pattern in covers and since <= at:
                state[pattern, category] = listed
        want = sorted({c for (_, c), listed in state.items() if listed})
        assert got[i] == (bool(want), want)


def test_paths_keep_their_case_and_blank_entries_cover_nothing(spark):
    urls = ["http://example.com/Bad", "http://EXAMPLE.com/Bad?q", "http://example.com/bad", None, "no url", "file:///x"]
    captures = spark.createDataFrame([(i, url, DAY, None) for i, url in enumerate(urls)], CAPTURE)
    entries = spark.createDataFrame([(pattern, "spam", True, DAY, None) for pattern in ("Example.com/Bad", "", "  ", "/x")], ENTRY)
    assert sorted(r.capture_id for r in screen_captures(captures, entries).where("blocked").collect()) == [0, 1]


def test_odd_rows(spark):
    captures = [(1, None, DAY, None), (2, "not a url", DAY, None), (3, "http://BAD.example.com.:80/", DAY, None), (None, "http://bad.example.com", DAY, None),
                (4, "http://user@bad.example.com#x", None, None), (3, "http://BAD.example.com.:80/", DAY, None), (5, "http://notbad.example.com/", DAY, None)]
    entries = [("Bad.example.com", "spam", True, DAY, None), ("bad.example.com", "spam", False, DAY, None), (None, "spam", True, DAY, None),
               ("x.org", "spam", True, None, None)]
    seen, listed = spark.createDataFrame(captures, CAPTURE), spark.createDataFrame(entries, ENTRY)
    got = sorted(((r.capture_id, r.blocked, r.patterns) for r in screen_captures(seen, listed).collect()), key=repr)
    assert got == [(1, False, []), (2, False, []), (3, True, ["bad.example.com"]), (4, False, []), (5, False, []), (None, True, ["bad.example.com"])]
    assert screen_captures(seen.where("false"), listed).count() == 0
    assert screen_captures(seen, listed.where("false")).where("blocked").count() == 0
