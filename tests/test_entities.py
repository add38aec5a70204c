"""Entity matching against plain substring search over the sf0.01 tables and made-up rows."""

from __future__ import annotations

import collections


import brute
from pulsewire.plans.headlines import log_records
from pulsewire.plans import entities
from pulsewire.plans.entities import entity_dictionary, rolled_matches


def _truth(sf):
    events = brute.world_events(sf)
    names = brute.entity_names(events)
    recs = [r for r in brute.records(sf) if r["title"] is not None]
    return events, names, recs


def test_names_and_matches(spark, sf001):
    _, names, recs = _truth(sf001)
    assert {r.name for r in entities.entity_names(spark, sf001).collect()} == names
    expected = []
    for r in recs:
        m = sorted(n for n in names if n in r["title"].lower())
        if m:
            expected.append((r["batch_file"], r["line_no"], r["title"], r["source"], ", ".join(m[:3])))
    got = [tuple(r) for r in entities.entity_matches(spark, sf001).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_mention_counts_and_unmatched(spark, sf001):
    events, names, recs = _truth(sf001)
    mentions = collections.Counter()
    sources = collections.defaultdict(set)
    for r in recs:
        lt = r["title"].lower()
        for n in names:
            if n in lt:
                mentions[n] += 1
                if r["source"] is not None:
                    sources[n].add(r["source"])
    carried = collections.Counter()
    for e in events:
        for n in {brute.norm_name(e[c]) for c in ("Actor1Name", "Actor2Name", "ActionGeo_FullName")}:
            if n:
                carried[n] += 1
    got = {r.name: r for r in entities.entity_mention_counts(spark, sf001).collect()}
    assert set(got) == names
    for n in names:
        assert (got[n].mentions, got[n].sources, got[n].events) == \
            (mentions[n], len(sources[n]), carried[n])
    unmatched = {r.name: r.events for r in entities.unmatched_entity_names(spark, sf001).collect()}
    assert unmatched == {n: carried[n] for n in names if mentions[n] == 0}


def test_components_cover_matched_names(spark, sf001):
    rows = entities.entity_comention_components(spark, sf001).collect()
    _, names, recs = _truth(sf001)
    matched = {n for r in recs for n in names if n in r["title"].lower()}
    assert {r.name for r in rows} == matched
    sizes = collections.Counter(r.component for r in rows)
    assert all(r.size == sizes[r.component] and r.component <= r.name for r in rows)


def test_hand_made_matching(spark):
    # Made-up events and headlines for the test.
    events = spark.createDataFrame([
        ("IRAN", "FRANCE", "Paris, France", -2.0), ("  POLICE ", "US", "Paris", 4.0),
        ("Iran", "", "", None), ("OIL", None, "Tehran, Iran", None)],
        "Actor1Name string, Actor2Name string, ActionGeo_FullName string, AvgTone double")
    names = entity_dictionary(events)
    assert sorted(r.name for r in names.collect()) == \
        ["france", "iran", "oil", "paris", "paris, france", "police", "tehran, iran"]
    recs = spark.createDataFrame([
        ("f", 1, "Oil prices surge as oil supply falls", "wire-a"),
        ("f", 2, "Oil prices surge as oil supply falls", "wire-a"),
        ("f", 3, "Iran and France hold Paris talks on oil", "wire-b"),
        ("f", 4, "Tirana votes", "wire-c"), ("f", 5, None, "wire-d"),
        ("f", 6, "Police say new video is fake", "wire-a")],
        "batch_file string, line_no int, title string, source string")
    got = {r.line_no: r.gdelt_match for r in rolled_matches(recs, names).collect()}
    assert got == {1: "oil", 2: "oil", 3: "france, iran, oil", 4: "iran", 6: "police"}


def test_pair_counts_equal_a_plain_count(spark, sf0001):
    from collections import Counter
    from itertools import combinations
    names = [r.name for r in entities.entity_names(spark, sf0001).collect()]
    want = Counter()
    for r in log_records(spark, sf0001).where("title is not null").select("title").collect():
        want.update(combinations(sorted(n for n in names if n in r.title.lower()), 2))
    got = [(r.name_a, r.name_b, r["count"]) for r in entities.entity_pair_counts(spark, sf0001).collect()]
    assert got == sorted(((a, b, n) for (a, b), n in want.items()), key=lambda r: (-r[2], r[0], r[1])) and got
