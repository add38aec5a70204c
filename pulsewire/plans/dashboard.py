"""One refresh of the news dashboard: update the stored tables, then answer every panel from them.

The store is a folder with three tables: ``headlines`` (typed headline records),
``events`` (world events with all fields) and ``topics`` (the topic of each headline).
A refresh appends only log files and archives that the tables don't hold yet. What a
refresh that was cut short has written doesn't count, and the next one writes it anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewire.plans.entities import entity_dictionary, first_matches, rolled_matches
from pulsewire.plans.headlines import count_by_hour, count_by_source
from pulsewire.plans.keywords import count_keywords, ranked_top
from pulsewire.plans.summaries import leading_keywords
from pulsewire.plans.topics import cluster_topics
from pulsewire.plans.world_events import latest_export_url, of_archive, summarise_countries
from pulsewire.session import read_table, run_folder, use_utc
from pulsewire.sources.archives import append_archives
from pulsewire.sources.headline_log import headline_records
from pulsewire.sources.store import append_new


def panel(name: str, rows: DataFrame, order: list[Column], **columns: Column) -> DataFrame:
    """A panel's lines in order, in the columns that all panels share."""
    shown = {"source": "string", "text": "string", "matched": "string", "count": "bigint"}
    return rows.select(F.lit(name).alias("panel"), F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"),
                       *[columns.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in shown.items()])


def refresh(spark: SparkSession, lines: DataFrame, manifests: DataFrame, archives: DataFrame, store: str) -> DataFrame:
    """Bring the tables in ``store`` up to date and return the panels' lines.

    Columns: panel, pos (from 1), source, text, matched, count. A panel without data
    has no lines.
    """
    headlines = append_new(spark, f"{store}/headlines", lines, "batch_file", headline_records)
    events = append_archives(spark, f"{store}/events", archives)
    cluster_topics(headlines).write.mode("overwrite").parquet(f"{store}/topics")
    latest = of_archive(events, latest_export_url(manifests))
    words = ranked_top(count_keywords(headlines), 10)
    col = F.col
    panels = [
        panel("sources", count_by_source(headlines), [F.desc("count"), col("source").asc_nulls_last()],
              source=col("source"), count=col("count")),
        panel("hours", count_by_hour(headlines), [F.asc("hour")],
              text=F.date_format("hour", "yyyy-MM-dd HH:mm:ss"), count=col("count")),
        panel("keywords", words, [F.asc("rank")], text=col("word"), count=col("count")),
        panel("summary", leading_keywords(words).where("keywords <> ''"), [F.asc("keywords")], text=col("keywords")),
        panel("countries", summarise_countries(latest), [F.asc("rank")], text=col("country"), count=col("events")),
        panel("matches", first_matches(rolled_matches(headlines, entity_dictionary(latest)), 15), [F.asc("rank")],
              source=col("source"), text=col("headline"), matched=col("gdelt_match")),
    ]
    result = panels[0]
    for other in panels[1:]:
        result = result.unionByName(other)
    return result


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A first refresh over all landed inputs, into a new store."""
    use_utc(spark)
    return refresh(spark, *(read_table(spark, tables_dir, name) for name in
                            ("poll_lines", "export_manifests", "event_archives")), run_folder(spark, "dashboard"))
