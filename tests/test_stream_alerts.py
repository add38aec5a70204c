"""Frequent keywords and event alerts on small made-up streams."""

from __future__ import annotations

import collections
import datetime as dt
import io
import os
import random
import zipfile

from conftest import rowset
from test_streaming import land, rec

from pulsewire.sources.archives import EVENT_COLUMNS
from pulsewire.streaming import frequent_keywords

START = dt.datetime(2024, 1, 1)


def test_frequent_keywords_stay_within_limits(spark, tmp_dir):
    # Made-up titles: few words are common, most occur once.
    rng, room = random.Random(4), 40
    word = lambda: f"{'abcdefgh'[min(7, int(rng.expovariate(0.7)))] * 3}" if rng.random() < 0.6 else "".join(rng.choices("xyzwv", k=9))
    files = [(f"p/{i}.json", [rec("a", " ".join(word() for _ in range(60)), "2024-01-01T10:00:00Z") for _ in range(9)]) for i in range(5)]
    landing, truth = tmp_dir + "/landing", collections.Counter()
    for n, (_, lines) in enumerate(files, 1):
        land(spark, landing, files[:n])
        # Each start goes on from the last one's checkpoint.
        frequent_keywords.start_frequent_keywords(spark, landing, tmp_dir, available_now=True, room=room).awaitTermination()
        truth.update(w for line in lines for w in line.split('"')[7].split())
        rows = {r.word: r for r in frequent_keywords.frequent_keywords(spark, tmp_dir, leading=20).collect()}
        total = sum(truth.values())
        assert {r.total for r in rows.values()} == {total}
        assert {w for w, n in truth.items() if n * 20 >= total} <= set(rows)
        assert all(0 <= truth[w] - r["count"] <= total / room for w, r in rows.items())
    summaries = spark.read.parquet(f"{tmp_dir}/tables/frequent_keywords/*")
    assert summaries.groupBy("total").count().agg({"count": "max"}).first()[0] <= room + 1 < len(truth)


def test_summary_of_few_words_is_exact(spark):
    counts = spark.createDataFrame([("oil", 3), ("gas", 1)], "word string, count long")
    assert frequent_keywords.add_counts([(None, 0, 5, 0), ("gas", 5, 5, 0)], counts) == [(None, 0, 9, 0), ("gas", 6, 9, 0), ("oil", 3, 9, 0)]
    assert frequent_keywords.add_counts([(None, 0, 5, 0)], counts.limit(0)) == [(None, 0, 5, 0)]


def archive(events):
    """A zipped export with the given (id, actor1, actor2)."""
    places = [EVENT_COLUMNS.index(c) for c in ("GLOBALEVENTID", "Actor1Name", "Actor2Name")]
    lines = ["\t".join(dict(zip(places, event)).get(i, "") for i in range(61)) for event in events]
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as z:
        z.writestr("export.csv", "\n".join(lines))
    return content.getvalue()


# Made-up arrivals in hours after the start: (hour, title) and (hour, url, events).
TITLES = [(0, "Iran and France talk"), (0, "Iran and France talk"), (1, "IRAN, Paris"), (24, "Tirana: france"), (30, "France, Iran"),
          (55, "iran france"), (70, "Nothing"), (79, "Francesca in Tirana"), (120, "Iran france again")]
ARCHIVES = [(6, "u1", [("1", "IRAN", "France "), ("2", "IRAN", "iran"), ("3", "", "FRANCE"), ("1", "IRAN", "France ")]),
            (31, "u2", [("4", "PARIS", "IRAN")]), (54, "u1", [("1", "IRAN", "France ")]), (55, "u3", [("5", "FRANCE", "IRAN")]), (130, "u4", [])]
