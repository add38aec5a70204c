"""Jobs compared with their DuckDB reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from conftest import duck, rowset
from pulsewire.plans import articles, headlines, keywords, world_events

CASES = [
    (headlines, "source_counts"),
    (headlines, "hourly_volume"),
    (headlines, "hourly_volume_by_source"),
    (headlines, "sliding_window_volume"),
    (headlines, "distinct_articles_per_source"),
    (headlines, "headline_quality_by_source"),
    (headlines, "poll_batch_stats"),
    (headlines, "feed_freshness"),
    (headlines, "headline_table_load"),
    (headlines, "headline_quarantine"),
    (keywords, "keyword_tokens"),
    (keywords, "keyword_counts"),
    (keywords, "top_keywords"),
    (keywords, "source_top_keywords"),
    (keywords, "hourly_top_keywords"),
    (keywords, "source_hourly_digest"),
    (keywords, "keyword_first_seen"),
    (keywords, "keyword_cooccurrence"),
    (keywords, "near_duplicate_headlines"),
    (keywords, "trending_keywords"),
    (world_events, "export_urls"),
    (articles, "article_upsert"),
    (articles, "article_lifetimes"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_reference_sql(spark, sf001, module, name):
    got = getattr(module, name)(spark, sf001)
    expected = duck(sf001, getattr(module, name.upper() + "_SQL"))
    assert rowset(got.collect()) == rowset(expected)


def test_source_counts_order_and_total(spark, sf001):
    rows = headlines.source_counts(spark, sf001).collect()
    counts = [r["count"] for r in rows]
    assert counts == sorted(counts, reverse=True)
    lines = duck(sf001, r"SELECT count(*) FROM poll_lines WHERE NOT regexp_matches(line, '^\s*$')")
    assert sum(counts) == lines[0][0]


def test_approx_distinct_within_error(spark, sf001):
    exact = {r["source"]: r["articles"]
             for r in headlines.distinct_articles_per_source(spark, sf001).collect()}
    for r in headlines.approx_distinct_articles_per_source(spark, sf001).collect():
        e = exact[r["source"]]
        if e < 100:
            assert r["articles_approx"] == e
        else:
            assert abs(r["articles_approx"] - e) <= 0.05 * e


def test_hourly_by_source_sums_to_hourly(spark, sf001):
    by_source = headlines.hourly_volume_by_source(spark, sf001).groupBy("hour").sum("count")
    total = {r[0]: r[1] for r in by_source.collect()}
    assert total == {r["hour"]: r["count"] for r in headlines.hourly_volume(spark, sf001).collect()}
