"""Coverage runs, outlets side by side, daily briefings and event headlines against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import re

import brute
from conftest import duck, rowset
from pyspark.sql import functions as F

from pulsewire.functions.keywords import stop_words
from pulsewire.plans import keywords, outlets
from pulsewire.plans.headlines import log_records

STOPS = set(stop_words())


def words_of(title):
    return frozenset(re.findall("[a-z]{3,}", (title or "").lower())) - STOPS


def story_of(records):
    """The story (its set of titles) of each title, by comparing all titles."""
    sets = {t: words_of(t) for t in {r["title"] for r in records if r["title"] is not None}}
    story = {t: {t} for t in sets if len(sets[t]) >= 3}
    for a, b in itertools.combinations(story, 2):
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) and story[a] is not story[b]:
            story[a] |= story[b]
            for t in story[b]:
                story[t] = story[a]
    return {t: frozenset(titles) for t, titles in story.items()}


def test_coverage_runs(spark, sf001):
    assert rowset(keywords.keyword_coverage_runs(spark, sf001).collect()) == rowset(duck(sf001, keywords.KEYWORD_COVERAGE_RUNS_SQL))


def test_a_quiet_hour_ends_a_run(spark):
    # Made-up times: one microsecond less than an hour goes on, an hour doesn't.
    at = [dt.datetime(2024, 1, 1, 9, 30) + dt.timedelta(**step) for step in (
        {}, {"minutes": 60, "microseconds": -1}, {"minutes": 119}, {"minutes": 179}, {"days": -30000})]
    table = spark.createDataFrame([("a" if i else None, "oil oil", t) for i, t in enumerate(at)], "source string, title string, ts timestamp")
    assert rowset(keywords.coverage_runs(table).collect()) == rowset(
        [("oil", at[0], at[2], 6, 1), ("oil", at[3], at[3], 2, 1), ("oil", at[4], at[4], 2, 1)])


def plain_briefings(records, names):
    out = []
    for day in {r["ts"].date() for r in records if r["ts"]}:
        own = [r for r in records if r["ts"] and r["ts"].date() == day]
        story, found = story_of(own), collections.defaultdict(list)
        for r in own:
            if r["title"] in story:
                found[story[r["title"]]].append(r)
        rows = []
        for titles, seen in found.items():
            _, unnamed, source = min((r["ts"], r["source"] is None, r["source"] or "") for r in seen)
            told = sorted(n for n in names if any(n in t.lower() for t in titles))[:3]
            rows.append((-len({r["source"] for r in seen} - {None}), -len(seen), min(titles), None if unnamed else source, ", ".join(told)))
        out += [(day, i, title, -a, -b, source, told) for i, (a, b, title, source, told) in enumerate(sorted(rows, key=lambda r: r[:3])[:10], 1)]
    return out


def test_outlet_overlap(spark, sf001, tmp_dir):
    records = log_records(spark, sf001)
    table, titles = tmp_dir + "/days", collections.defaultdict(set)
    days = sorted({r["written_at"].date() for r in brute.records(sf001)})
    for r in brute.records(sf001):
        if r["source"] is not None and len(words_of(r["title"])) >= 3:
            titles[r["source"], r["written_at"].date()].add(words_of(r["title"]))

    def expected(first, last):
        own = collections.defaultdict(set)
        for (source, day), found in titles.items():
            if first <= day <= last:
                own[source] |= found
        return [(a, b, float(len(own[a])), float(len(own[b])), float(len(own[a] & own[b]))) for a, b in itertools.combinations(sorted(own), 2)]

    odd = F.crc32("batch_file") % 2 == 0
    for part in (odd, ~odd, odd):  # the last one adds what is known
        outlets.add_to_summaries(spark, table, records.where(part))
    assert rowset(outlets.overlap(spark, table).collect()) == rowset(expected(days[0], days[-1]))
    assert rowset(outlets.overlap(spark, table, str(days[0]), str(days[0])).collect()) == rowset(expected(days[0], days[0]))


def test_overlap_of_many_headlines_is_close(spark, tmp_dir):
    # Made-up outlets with 60,000 and 30,000 headlines, 20,000 of them in common.
    letters = F.translate(F.lpad(F.col("id").cast("string"), 6, "0"), "0123456789", "bcdfghjklm")
    title = F.concat(F.lit("qqq www "), letters).alias("title")
    day = F.lit("2024-01-01 10:00:00").cast("timestamp").alias("written_at")
    table = spark.range(60_000).select(F.lit("a").alias("source"), title, day).union(
        spark.range(40_000, 70_000).select(F.lit("b"), title, day))
    outlets.add_to_summaries(spark, tmp_dir + "/days", table)
    (row,) = outlets.overlap(spark, tmp_dir + "/days").collect()
    assert all(abs(found - true) <= 0.05 * 70_000 for found, true in zip(row[2:], (60_000, 30_000, 20_000)))
