"""Stories, event context, outlet profiles and the dashboard refresh against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import re

import brute
from conftest import rowset
from pulsewire.plans import dashboard, entities, headlines, world_events
from pulsewire.session import read_table

NAME_FIELDS = ("Actor1Name", "Actor2Name", "ActionGeo_FullName")


def mean(values):
    return round(sum(values) / len(values), 6) if values else None


def test_refresh_in_steps_equals_one_and_repeats_nothing(spark, sf0001, tmp_dir):
    lines, manifests, archives = (read_table(spark, sf0001, t) for t in ("poll_lines", "export_manifests", "event_archives"))
    first_file = lines.agg({"batch_file": "min"}).first()[0]
    early = archives.agg({"fetched_at": "min"}).first()[0]
    store = tmp_dir + "/store"
    dashboard.refresh(spark, lines.where(lines.batch_file == first_file), manifests,
                      archives.where(archives.fetched_at == early), store)
    rows = rowset(dashboard.refresh(spark, lines, manifests, archives, store).collect())
    assert rowset(dashboard.refresh(spark, lines, manifests, archives, store).collect()) == rows
    assert rows == rowset(dashboard.dashboard_refresh(spark, sf0001).collect())
    count = lambda table: spark.read.parquet(f"{store}/{table}/*/rows").count()
    assert count("headlines") == headlines.headline_table_load(spark, sf0001).count()
    assert count("events") == world_events.world_events_scan(spark, sf0001).count()
    panel = lambda name: sorted((r for r in rows if r[0] == name), key=lambda r: r[1])
    assert [(r[2], r[5]) for r in panel("sources")] == [tuple(r) for r in headlines.source_counts(spark, sf0001).collect()]
    assert [(r[3], r[5]) for r in panel("countries")] == \
        [(r.country, r.events) for r in world_events.latest_export_country_summary(spark, sf0001).collect()]
    matches = entities.first_matches(entities.latest_export_entity_matches(spark, sf0001), 15).collect()
    assert [r[2:5] for r in panel("matches")] == [(r.source, r.headline, r.gdelt_match) for r in matches]
