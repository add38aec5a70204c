"""Streams over small made-up log files: stream equals batch, late rows, restarts."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import zipfile

from pulsewire.plans.headlines import count_by_hour, count_by_source
from pulsewire.plans.keywords import count_keywords
from pulsewire.sources.headline_log import headline_records
from pulsewire.streaming import jobs, live

W = dt.datetime(2024, 1, 1, 20, 0)


def rec(source, title, ts):
    return json.dumps({"source": source, "title": title, "url": "u", "ts": ts})


# Made-up log files for the test: (file, lines), in arrival order.
FILES = [
    ("p/batch_0.json", [rec("wire-a", "Oil prices surge", "2024-01-01T10:05:00+00:00"),
                        rec("wire-b", "Oil talks", "2024-01-01T12:30:00+00:00"), "{broken"]),
    ("p/batch_1.json", [rec("wire-a", "Vote count", "2024-01-01T15:10:00+00:00")]),
    # Late: its window [11:00, 12:00) ends before 15:10 - 2 h, so update mode drops it.
    ("p/batch_2.json", [rec("wire-c", "Late oil news", "2024-01-01T11:20:00+00:00"),
                        rec("wire-c", "Fresh vote", "2024-01-01T14:00:00+00:00")]),
    ("p/batch_3.json", [rec(None, "Null source", "2024-01-01T15:59:59+00:00"), "   "]),
]


def land(spark, landing, files):
    os.makedirs(landing, exist_ok=True)
    for n, (name, lines) in enumerate(files):
        rows = [(name, i + 1, W + dt.timedelta(minutes=n), line) for i, line in enumerate(lines)]
        df = spark.createDataFrame(rows, "batch_file string, line_no int, written_at timestamp, "
                                         "line string")
        if os.path.exists(os.path.join(landing, f"{n:04d}.parquet")):
            continue
        stage = os.path.join(landing + "-stage", str(n))
        df.coalesce(1).write.parquet(stage)
        part = [f for f in os.listdir(stage) if f.endswith(".parquet")][0]
        target = os.path.join(landing, f"{n:04d}.parquet")
        os.replace(os.path.join(stage, part), target)
        os.utime(target, (1_700_000_000 + n, 1_700_000_000 + n))


def batch_records(spark, files):
    rows = [(name, i + 1, W, line) for name, lines in files for i, line in enumerate(lines)]
    return headline_records(spark.createDataFrame(
        rows, "batch_file string, line_no int, written_at timestamp, line string"))


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_live_views_equal_batch_and_start_once(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    land(spark, landing, FILES)
    first = live.start_live_views(spark, landing, tmp_dir, max_files_per_trigger=2)
    second = live.start_live_views(spark, landing, tmp_dir, max_files_per_trigger=2)
    assert {n: q.id for n, q in first.items()} == {n: q.id for n, q in second.items()}
    for q in first.values():
        q.processAllAvailable()
        q.stop()
    recs = batch_records(spark, FILES)
    assert rows_of(live.read_view(spark, "by_source")) == rows_of(count_by_source(recs))
    assert rows_of(live.read_view(spark, "by_window")) == rows_of(count_by_hour(recs))
    assert rows_of(live.read_view(spark, "top_words")) == rows_of(count_keywords(recs))
    combined = {(r.view, r.key): r["count"] for r in live.combined_views(spark).collect()}
    assert combined[("by_window", "2024-01-01 10:00:00")] == 1
    assert combined[("by_source", None)] == 2


def test_unready_view_reads_empty(spark):
    spark.catalog.dropTempView("top_words")
    assert live.read_view(spark, "top_words").count() == 0


def test_update_mode_drops_late_rows(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    land(spark, landing, FILES)
    jobs.start_hourly_volume_updates(spark, landing, tmp_dir, available_now=True).awaitTermination()
    got = {r.hour.hour: r["count"] for r in jobs.hourly_volume_final(spark, tmp_dir).collect()}
    assert got == {10: 1, 12: 1, 14: 1, 15: 2}


def test_restart_neither_loses_nor_recounts(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    land(spark, landing, FILES[:2])
    q = live.start_live_views(spark, landing, tmp_dir, views=("by_source",))["by_source"]
    q.processAllAvailable()
    q.stop()
    land(spark, landing + "2", FILES[2:])
    for f in sorted(os.listdir(landing + "2")):
        os.replace(os.path.join(landing + "2", f), os.path.join(landing, "b" + f))
    q = live.start_live_views(spark, landing, tmp_dir, views=("by_source",))["by_source"]
    q.processAllAvailable()
    q.stop()
    assert rows_of(live.read_view(spark, "by_source")) == \
        rows_of(count_by_source(batch_records(spark, FILES)))


def test_record_without_keywords_moves_the_keyword_watermark(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    # Made-up log files: the newest time stands on a title without a keyword.
    land(spark, landing, [("p/0", [rec("a", "Oil prices", "2024-01-01T10:05:00+00:00")]),
                          ("p/1", [rec("a", "!", "2024-01-01T15:00:00+00:00")]),
                          ("p/2", [rec("a", "Late vote", "2024-01-01T11:20:00+00:00"),
                                   rec("a", "Fresh vote", "2024-01-01T14:20:00+00:00")])])
    jobs.start_hourly_keyword_updates(spark, landing, tmp_dir, available_now=True).awaitTermination()
    counts = {(r.hour.hour, r.word): r["count"] for r in jobs.hourly_keywords_final(spark, tmp_dir).collect()}
    assert counts == {(10, "oil"): 1, (10, "prices"): 1, (14, "fresh"): 1, (14, "vote"): 1}


def test_live_views_start_from_their_own_last_result(spark, tmp_dir):
    def run(landing, state):
        for query in live.start_live_views(spark, landing, state, available_now=True, views=("by_source",)).values():
            query.awaitTermination()
        return rows_of(spark.sql("SELECT * FROM by_source"))

    landing, empty = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "empty")
    land(spark, landing, FILES)
    os.makedirs(empty)
    full = run(landing, tmp_dir + "/one")
    assert full
    assert run(empty, tmp_dir + "/two") == []
    assert run(landing, tmp_dir + "/one") == full  # no new files: the result of before


def test_new_articles_are_announced_once(spark, tmp_dir):
    from pulsewire.streaming import new_articles
    # Made-up sightings: articles come again in later files and twice in one.
    line = lambda url, title: json.dumps({"source": "wire-a", "title": title, "url": url, "ts": None})
    files = [("p/0.json", [line("u1", "First"), line("u1", "Again"), line("", "No address")]),
             ("p/1.json", [line("u2", None), line("u1", "Later")]),
             ("p/2.json", [line("u2", "Named at last"), line("u3", "New")])]
    landing = os.path.join(tmp_dir, "landing")
    for end in (1, 3):  # stopped and started again in between
        land(spark, landing, files[:end])
        new_articles.start_new_articles(spark, landing, tmp_dir, available_now=True, max_files_per_trigger=1) \
            .awaitTermination()
    got = sorted((r.url, r.title, r.batch_file, r.line_no) for r in new_articles.announced_articles(spark, tmp_dir).collect())
    assert got == [("u1", "First", "p/0.json", 1), ("u2", None, "p/1.json", 1), ("u3", "New", "p/2.json", 2)]


def test_small_files_share_a_micro_batch_where_grouping_is_free(spark, tmp_dir):
    from pulsewire.streaming import frequent_keywords, new_articles
    landing = os.path.join(tmp_dir, "landing")
    # Made-up log: more files than a micro-batch of the live views takes.
    land(spark, landing, [(f"p/{n}.json", [rec("wire-a", "Oil talks", None)]) for n in range(7)])
    names = os.path.join(tmp_dir, "names")
    spark.createDataFrame([("oil",)], "name string").write.parquet(names)
    match = lambda s, log, state, available_now: jobs.start_entity_matching(s, log, names, state, available_now)
    for start in (frequent_keywords.start_frequent_keywords, jobs.start_sliding_volume, match, new_articles.start_new_articles):
        query = start(spark, landing, tmp_dir, available_now=True)
        query.awaitTermination()
        assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1
    assert [r.batch_file for r in new_articles.announced_articles(spark, tmp_dir).collect()] == ["p/0.json"]


def test_counts_of_small_batches_keep_their_state_in_few_partitions(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    land(spark, landing, FILES[:1])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    queries = [*live.start_live_views(spark, landing, tmp_dir, available_now=True).values(),
               jobs.start_hourly_volume_updates(spark, landing, tmp_dir, available_now=True),
               jobs.start_hourly_keyword_updates(spark, landing, tmp_dir, available_now=True)]
    for query in queries:
        query.awaitTermination()
        assert query.recentProgress[0]["stateOperators"][0]["numShufflePartitions"] == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_small_archives_share_a_micro_batch(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "downloads")
    # Made-up downloads: seven archives of one event each, the first one fetched twice.
    for n in range(8):
        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w") as archive:
            archive.writestr("export.csv", "\t".join([f"{n}"] + ["x"] * 60) + "\n")
        rows = [(f"http://a/{n % 7}.zip", dt.datetime(2024, 1, 1, n), bytearray(packed.getvalue()))]
        spark.createDataFrame(rows, jobs.ARCHIVE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    query = jobs.start_event_loading(spark, landing, tmp_dir, available_now=True)
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1
    assert sorted(r.GLOBALEVENTID for r in jobs.loaded_events(spark, tmp_dir).collect()) == [str(n) for n in range(7)]
