"""Hand-made log lines: record parsing, keywords, hours and quarantine reasons."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from pulsewire.functions.keywords import explode_keywords, stop_words
from pulsewire.functions.numbers import lenient_double
from pulsewire.functions.times import iso_timestamp, rfc822_timestamp
from pulsewire.plans.headlines import count_by_hour, count_by_source, quarantine_lines
from pulsewire.plans.keywords import count_keywords
from pulsewire.sources.headline_log import (headline_records, parse_lines, read_headline_log,
                                            write_headline_log)

W = dt.datetime(2024, 1, 1, 16, 0)


def rec(source, title, ts, url="https://news.example/x"):
    return json.dumps({"source": source, "title": title, "url": url, "ts": ts})


# Made-up headlines for the test, all on 2024-01-01 UTC, in arrival order.
LINES = [
    rec("wire-a", "Oil prices surge as oil supply falls", "2024-01-01T10:05:00+00:00"),
    rec("wire-a", "Oil prices surge as oil supply falls", "2024-01-01T10:05:00+00:00"),
    rec("wire-b", "U.S. won't back COVID-19 café deal", "2024-01-01T10:59:59+00:00"),
    rec("wire-b", "Iran and France hold Paris talks on oil", "2024-01-01 11:00:00Z"),
    rec("wire-c", "Tirana votes", "2024-01-01T16:00:00.123456+01:00"),
    rec("wire-d", "", "2024-01-01T15:10:00+00:00"),
    rec("wire-a", "Police say new video is fake", "2024-01-01T10:30:00+00:00"),
    "{broken",
    "   ",
    json.dumps({"source": "wire-e", "title": "No time here"}),
    rec("wire-e", "Bad time", "Tue, 03 Mar 2026 10:05:00 GMT"),
]


def lines_df(spark, lines=LINES, batch="poller/batch_0.json"):
    rows = [(batch, i + 1, W, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "batch_file string, line_no int, written_at timestamp, line string")


def test_records_keep_broken_lines_as_null_rows(spark):
    recs = headline_records(lines_df(spark)).collect()
    assert len(recs) == 10  # the blank line is no record
    broken = [r for r in recs if r.line_no == 8][0]
    assert (broken.source, broken.title, broken.url, broken.ts) == (None, None, None, None)


def test_only_whole_objects_are_parsed(spark):
    # Made-up lines; all but the first three are something else than one JSON object.
    whole = ['{"source":"x"}', ' {"source":"x", "more": [1]} ', "{}"]
    broken = ['{"source":"x"}] trailing', "{'source': 'x'}", '{"source":"x"', '{"source":"x"}, ', '{"source":"x"}]',
              '{"source":"x"} {"source":"y"}', '{"source":"x"},{"source":"y"}', '{"source":"x"},{"source":"y"}] trailing',
              '[{"source":"x"}]', '"x"', "null", '{"source":"x"}//']
    rows = parse_lines(lines_df(spark, whole + broken)).orderBy("line_no").collect()
    assert [r.unparsed for r in rows] == [False] * 3 + [True] * len(broken)
    assert [r.source for r in rows] == ["x", "x", None] + [None] * len(broken)


def test_source_counts_null_group(spark):
    got = {r["source"]: r["count"] for r in count_by_source(headline_records(lines_df(spark))).collect()}
    assert got == {"wire-a": 3, "wire-b": 2, "wire-c": 1, "wire-d": 1, "wire-e": 2, None: 1}


def test_hours_are_utc_and_start_inclusive(spark):
    got = {r["hour"]: r["count"] for r in count_by_hour(headline_records(lines_df(spark))).collect()}
    assert got == {dt.datetime(2024, 1, 1, 10): 4, dt.datetime(2024, 1, 1, 11): 1,
                   dt.datetime(2024, 1, 1, 15): 2}


def test_keywords_are_ascii_runs_minus_stop_words(spark):
    got = {r["word"]: r["count"] for r in count_keywords(headline_records(lines_df(spark))).collect()}
    expected = {"oil": 5, "falls": 2, "prices": 2, "supply": 2, "surge": 2, "caf": 1, "covid": 1,
                "deal": 1, "fake": 1, "france": 1, "hold": 1, "iran": 1, "paris": 1, "police": 1,
                "talks": 1, "tirana": 1, "votes": 1, "won": 1, "bad": 1, "time": 2}
    assert got == expected


def test_keyword_positions_count_stop_words(spark):
    df = spark.createDataFrame([("The oil, the OIL and gas",)], "title string")
    got = [(r.pos, r.word) for r in explode_keywords(df).collect()]
    assert got == [(1, "oil"), (3, "oil"), (5, "gas")]


def test_stop_list_size():
    words = stop_words()
    assert len(words) == 143
    assert sum(1 for w in words if len(w) >= 3) == 120


def test_quarantine_reasons(spark):
    got = {r.line_no: r.reason for r in quarantine_lines(parse_lines(lines_df(spark))).collect()}
    assert got == {8: "unparsed", 10: "ts_missing", 11: "ts_invalid"}


def test_timestamp_forms(spark):
    df = spark.createDataFrame([("2024-01-01T10:00:00Z",), ("2024-01-01 10:00:00.5+02:00",),
                                ("2024-01-01T10:00:00",), ("2024-02-30T10:00:00+00:00",),
                                ("x",)], "t string")
    got = [r[0] for r in df.select(iso_timestamp(F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 8, 0, 0, 500000),
                   None, None, None]


def test_rfc822_forms(spark):
    df = spark.createDataFrame([("Tue, 03 Mar 2026 10:05:00 GMT",), ("3 Mar 2026 10:05:00 +0200",),
                                ("Tue, 03 Mar 2026 10:05:00 EST",), ("garbage",)], "t string")
    got = [r[0] for r in df.select(rfc822_timestamp(F.col("t"))).collect()]
    assert got == [dt.datetime(2026, 3, 3, 10, 5), dt.datetime(2026, 3, 3, 8, 5),
                   dt.datetime(2026, 3, 3, 15, 5), None]


def test_lenient_double(spark):
    df = spark.createDataFrame([("1.5",), ("-2e3",), ("abc",), ("1d",), ("NaN",), ("",), (None,)],
                               "t string")
    assert [r[0] for r in df.select(lenient_double(F.col("t"))).collect()] == \
        [1.5, -2000.0, None, None, None, None, None]


def test_jsonl_round_trip(spark, tmp_dir):
    recs = headline_records(lines_df(spark)).where(F.col("ts").isNotNull())
    write_headline_log(recs, tmp_dir + "/log")
    back = read_headline_log(spark, tmp_dir + "/log")
    key = lambda r: (r.source, r.title, r.url, r.ts)
    assert sorted(map(key, back.collect())) == sorted(map(key, recs.collect()))


def test_non_object_lines(spark):
    # Made-up broken lines for the test.
    odd = ['{"source": "x"} trailing', '[1, 2]', '"text"', 'null', '{"source": "y"}  ',
           '{"Source": "z", "title": 5}', '{"source": "a", "source": "b"}']
    recs = {r.line_no: r for r in parse_lines(lines_df(spark, odd)).collect()}
    assert [recs[i].unparsed for i in range(1, 8)] == [True, True, True, True, False, False, False]
    assert recs[1].source is None and recs[5].source == "y"
    assert (recs[6].source, recs[6].title) == (None, "5")
    assert recs[7].source == "b"


def test_records_match_python_json(spark, sf001):
    import brute
    from conftest import rowset
    from pulsewire.plans import headlines
    expected = rowset((r["batch_file"], r["line_no"], r["written_at"], r["source"], r["title"],
                       r["url"], r["ts"]) for r in brute.records(sf001))
    assert rowset(headlines.headline_table_load(spark, sf001).collect()) == expected


def test_log_files_and_landed_lines_give_equal_records(spark, tmp_dir):
    import os
    # Made-up lines, some of them broken.
    lines = ['{"source": "a", "title": "t", "url": "u", "ts": "2024-01-01 10:00:00+0000"}', '{"source": "a"}{"source": "b"}',
             '{"source": "a"}, {"source": "b"}', '{"source": "c"} x', "[1]", "  ", '{"title": 5}', "{broken"]
    os.makedirs(tmp_dir + "/log")
    with open(tmp_dir + "/log/batch_0.json", "w") as f:
        f.write("\n".join(lines))
    landed = spark.createDataFrame([("f", i, None, line) for i, line in enumerate(lines)],
                                   "batch_file string, line_no int, written_at timestamp, line string")
    records = [tuple(r) for r in headline_records(landed).select("source", "title", "url", "ts").collect()]
    assert sorted(map(str, records)) == sorted(str(tuple(r)) for r in read_headline_log(spark, tmp_dir + "/log").collect())
    assert [r[0] for r in records] == ["a", None, None, None, None, None, None]
    assert records[0][3] is not None and records[5][1] == "5"
