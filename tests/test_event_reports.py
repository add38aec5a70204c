"""World-event reports over the sf0.01 tables against plain-Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import math
import re

import brute
from pulsewire.plans import entities, world_events

NUM = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


def _mean(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else None


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _by_country(events):
    groups = collections.defaultdict(list)
    for e in events:
        if e["ActionGeo_CountryCode"] is not None:
            groups[e["ActionGeo_CountryCode"]].append(e)
    return groups


def test_country_event_stats(spark, sf001):
    groups = _by_country(brute.world_events(sf001))
    got = {r.country: r for r in world_events.country_event_stats(spark, sf001).collect()}
    assert set(got) == set(groups)
    for c, evs in groups.items():
        tones = [e["AvgTone"] for e in evs if e["AvgTone"] is not None]
        r = got[c]
        assert (r.events, r.toned) == (len(evs), len(tones))
        assert _close(r.avg_tone, _mean(tones))
        assert _close(r.min_tone, min(tones) if tones else None)
        assert _close(r.max_tone, max(tones) if tones else None)
        assert _close(r.avg_goldstein, _mean([e["GoldsteinScale"] for e in evs]))
        assert _close(r.articles, sum(e["NumArticles"] or 0.0 for e in evs))


def test_country_daily_events(spark, sf001):
    expected = collections.defaultdict(list)
    for c, evs in _by_country(brute.world_events(sf001)).items():
        for e in evs:
            d = e["SQLDATE"]
            try:
                day = dt.datetime.strptime(d, "%Y%m%d").date() if d and re.fullmatch(r"\d{8}", d) else None
            except ValueError:
                day = None
            if day:
                expected[(c, day)].append(e["AvgTone"])
    got = {(r.country, r.day): r for r in world_events.country_daily_events(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, tones in expected.items():
        assert got[k].events == len(tones) and _close(got[k].avg_tone, _mean(tones))


def test_event_root_rollup(spark, sf001):
    groups = _by_country(brute.world_events(sf001))
    expected = collections.defaultdict(list)
    for c, evs in groups.items():
        for e in evs:
            for key in (("country_root", c, e["EventRootCode"]), ("country", c, None),
                        ("all", None, None)):
                expected[key].append(e["GoldsteinScale"])
    got = {(r.level, r.country, r.root_code): r for r in
           world_events.event_root_rollup(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, gs in expected.items():
        assert got[k].events == len(gs) and _close(got[k].avg_goldstein, _mean(gs))


def test_actor_pairs(spark, sf001):
    counts = collections.Counter()
    for e in brute.world_events(sf001):
        a = (e["Actor1Name"] or "").strip().lower()
        b = (e["Actor2Name"] or "").strip().lower()
        if e["Actor1Name"] is not None and e["Actor2Name"] is not None and len(a) >= 3 and len(b) >= 3:
            counts[(a, b)] += 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:50]
    got = [(r.rank, r.actor1, r.actor2, r["count"]) for r in
           world_events.actor_pair_counts(spark, sf001).orderBy("rank").collect()]
    assert got == [(i + 1, a, b, n) for i, ((a, b), n) in enumerate(expected)]


def test_geo_grid(spark, sf001):
    cells = collections.defaultdict(list)
    for e in brute.world_events(sf001):
        la, lo = e["ActionGeo_Lat"], e["ActionGeo_Long"]
        if la and lo and NUM.match(la) and NUM.match(lo):
            la, lo = float(la), float(lo)
            if -90 <= la <= 90 and -180 <= lo <= 180:
                cells[(math.floor(la), math.floor(lo))].append(e["AvgTone"])
    got = {(r.lat_cell, r.lon_cell): r for r in world_events.event_geo_grid(spark, sf001).collect()}
    assert set(got) == set(cells)
    for k, tones in cells.items():
        assert got[k].events == len(tones) and _close(got[k].avg_tone, _mean(tones))


def test_tone_quantiles_within_rank_error(spark, sf001):
    groups = _by_country(brute.world_events(sf001))
    got = {r.country: r for r in world_events.approx_tone_quantiles_by_country(spark, sf001).collect()}
    expected_countries = {c for c, evs in groups.items() if any(e["AvgTone"] is not None for e in evs)}
    assert set(got) == expected_countries
    for c in expected_countries:
        tones = sorted(e["AvgTone"] for e in groups[c] if e["AvgTone"] is not None)
        n = len(tones)
        assert got[c].toned == n
        for q, v in ((0.1, got[c].p10), (0.5, got[c].p50), (0.9, got[c].p90)):
            target = math.ceil(q * n)
            lo = tones.index(v) + 1
            hi = n - tones[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_latest_export_summary(spark, sf001):
    manifests = brute.rows(sf001, "export_manifests")
    urls = {r["manifest_id"]: u for r in manifests
            for u in [r2.url for r2 in world_events.export_urls(spark, sf001).collect()
                      if r2.manifest_id == r["manifest_id"]]}
    latest = max((r for r in manifests if r["manifest_id"] in urls),
                 key=lambda r: (r["fetched_at"], r["manifest_id"]))
    url = urls[latest["manifest_id"]]
    evs = [e for e in brute.world_events(sf001) if e["archive_url"] == url]
    groups = _by_country(evs)
    ranked = sorted(groups.items(), key=lambda kv: (-len(kv[1]), kv[0]))[:15]
    got = [(r.rank, r.country, r.events) for r in
           world_events.latest_export_country_summary(spark, sf001).orderBy("rank").collect()]
    assert got == [(i + 1, c, len(v)) for i, (c, v) in enumerate(ranked)]


def test_mentions_by_hour_and_share(spark, sf001):
    names = brute.entity_names(brute.world_events(sf001))
    recs = [r for r in brute.records(sf001) if r["title"] is not None]
    by_hour = collections.Counter()
    titled, matched = collections.Counter(), collections.Counter()
    for r in recs:
        hits = [n for n in names if n in r["title"].lower()]
        titled[r["source"]] += 1
        matched[r["source"]] += bool(hits)
        if r["ts"] is not None:
            h = r["ts"].replace(minute=0, second=0, microsecond=0)
            for n in hits:
                by_hour[(n, h)] += 1
    got = {(r.name, r.hour): r["count"] for r in entities.entity_mentions_by_hour(spark, sf001).collect()}
    assert got == dict(by_hour)
    share = {r.source: (r.titled, r.matched) for r in
             entities.entity_match_share_by_source(spark, sf001).collect()}
    assert share == {s: (titled[s], matched[s]) for s in titled}


def test_world_events_merge_keeps_latest_per_id(spark, sf001):
    best = {}
    for e in brute.world_events(sf001):
        k = e["GLOBALEVENTID"]
        if k is None:
            continue
        rank = (e["DATEADDED"] is not None, e["DATEADDED"] or "", e["archive_url"], e["line_no"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, e)
    got = {r.GLOBALEVENTID: (r.archive_url, r.SQLDATE, r.ActionGeo_CountryCode, r.AvgTone)
           for r in world_events.world_events_merge(spark, sf001).collect()}
    assert got == {k: (e["archive_url"], e["SQLDATE"], e["ActionGeo_CountryCode"], e["AvgTone"])
                   for k, (_, e) in best.items()}
