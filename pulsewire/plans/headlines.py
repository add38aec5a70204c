"""Headline-log reports: volumes per source and hour, log hygiene, freshness, articles.

All counts are sightings (every record, repeats included) unless a report says
it counts articles (distinct URLs).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.functions.text import is_blank
from pulsewire.functions.times import hour_start
from pulsewire.plans.oracle import RECORDS_CTE
from pulsewire.session import read_table, run_folder, use_utc
from pulsewire.sources.headline_log import headline_records, parse_lines


def log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline records of the landed log ``poll_lines``."""
    use_utc(spark)
    return headline_records(read_table(spark, tables_dir, "poll_lines"))


# ---------------------------------------------------------------- transforms

def count_by_source(records: DataFrame) -> DataFrame:
    """(source, count); a null source is its own group. Batch or stream."""
    return records.groupBy("source").agg(F.count(F.lit(1)).alias("count"))


def count_by_hour(records: DataFrame) -> DataFrame:
    """(hour, count) over records with a ts. Batch or stream."""
    return (records.where(F.col("ts").isNotNull())
                   .groupBy(hour_start(F.col("ts")).alias("hour"))
                   .agg(F.count(F.lit(1)).alias("count")))


def count_by_source_sliding(records: DataFrame, size: str = "1 hour",
                            slide: str = "15 minutes") -> DataFrame:
    """(source, window_start, count) over sliding event-time windows."""
    return (records.where(F.col("ts").isNotNull())
                   .groupBy("source", F.window("ts", size, slide).alias("w"))
                   .agg(F.count(F.lit(1)).alias("count"))
                   .select("source", F.col("w.start").alias("window_start"), "count"))


# ---------------------------------------------------------------- jobs

def source_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per source over the whole log, largest first (null source last)."""
    return (count_by_source(log_records(spark, tables_dir))
            .orderBy(F.desc("count"), F.col("source").asc_nulls_last()))


SOURCE_COUNTS_SQL = RECORDS_CTE + """
SELECT source, count(*) AS count FROM records GROUP BY source
ORDER BY count DESC, source ASC NULLS LAST"""


def hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per UTC hour of event time, ascending, empty hours absent."""
    return count_by_hour(log_records(spark, tables_dir)).orderBy("hour")


HOURLY_VOLUME_SQL = RECORDS_CTE + """
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, count(*) AS count
FROM records WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1"""


def hourly_volume_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per (source, UTC hour)."""
    recs = log_records(spark, tables_dir).where(F.col("ts").isNotNull())
    return (recs.groupBy("source", hour_start(F.col("ts")).alias("hour"))
                .agg(F.count(F.lit(1)).alias("count")))


HOURLY_VOLUME_BY_SOURCE_SQL = RECORDS_CTE + """
SELECT source, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, count(*) AS count
FROM records WHERE ts IS NOT NULL GROUP BY 1, 2"""


def sliding_window_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per source in 1-hour windows sliding every 15 minutes."""
    return count_by_source_sliding(log_records(spark, tables_dir))


SLIDING_WINDOW_VOLUME_SQL = RECORDS_CTE + """, q AS (
  SELECT source, ts AT TIME ZONE 'UTC' AS t,
         time_bucket(INTERVAL 15 MINUTE, ts AT TIME ZONE 'UTC') AS b FROM records WHERE ts IS NOT NULL
)
SELECT source, b - INTERVAL (k * 15) MINUTE AS window_start, count(*) AS count
FROM q, range(0, 4) r(k) GROUP BY 1, 2"""


def distinct_articles_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: sightings, distinct non-empty URLs and their ratio."""
    recs = log_records(spark, tables_dir)
    url = F.when(F.col("url") != "", F.col("url"))
    return (recs.groupBy("source")
                .agg(F.count(F.lit(1)).alias("sightings"), F.count_distinct(url).alias("articles"))
                .withColumn("ratio", F.when(F.col("articles") > 0,
                                            F.col("sightings") / F.col("articles"))))


DISTINCT_ARTICLES_PER_SOURCE_SQL = RECORDS_CTE + """
SELECT source, count(*) AS sightings, count(DISTINCT nullif(url, '')) AS articles,
       CASE WHEN count(DISTINCT nullif(url, '')) > 0
            THEN count(*) / count(DISTINCT nullif(url, '')) END AS ratio
FROM records GROUP BY source"""


def approx_distinct_articles_per_source(spark: SparkSession, tables_dir: str,
                                        lg_config_k: int = 14) -> DataFrame:
    """Per source: exact sightings and a mergeable HLL estimate of distinct URLs.

    The DataSketches HLL sketch counts small sets exactly (its list mode) and has
    a relative standard error near 1.04 / sqrt(2 ** lg_config_k) beyond that.
    """
    recs = log_records(spark, tables_dir)
    url = F.when(F.col("url") != "", F.col("url"))
    return (recs.groupBy("source")
                .agg(F.count(F.lit(1)).alias("sightings"),
                     F.hll_sketch_agg(url, lg_config_k).alias("sketch"))
                .select("source", "sightings",
                        F.hll_sketch_estimate("sketch").cast("double").alias("articles_approx")))


def headline_quality_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: records and those with a missing title, url or ts."""
    recs = log_records(spark, tables_dir)
    flag = lambda cond: F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")
    return (recs.groupBy("source")
                .agg(F.count(F.lit(1)).alias("records"),
                     flag(F.col("title").isNull() | is_blank(F.col("title"))).alias("no_title"),
                     flag(F.col("url").isNull() | (F.col("url") == "")).alias("no_url"),
                     flag(F.col("ts").isNull()).alias("no_ts")))


HEADLINE_QUALITY_BY_SOURCE_SQL = RECORDS_CTE + r"""
SELECT source, count(*) AS records,
       count(*) FILTER (WHERE title IS NULL OR regexp_matches(title, '^\s*$')) AS no_title,
       count(*) FILTER (WHERE url IS NULL OR url = '') AS no_url,
       count(*) FILTER (WHERE ts IS NULL) AS no_ts
FROM records GROUP BY source"""


def poll_batch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, unparsed lines, distinct sources, records with a ts."""
    use_utc(spark)
    lines = read_table(spark, tables_dir, "poll_lines")
    parsed = parse_lines(lines)
    stats = (parsed.groupBy("batch_file")
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.sum(F.col("unparsed").cast("bigint")).alias("unparsed"),
                        F.count_distinct("source").alias("sources"),
                        F.count("ts").alias("with_ts")))
    # Every file is listed, even one whose lines are all blank.
    files = lines.groupBy("batch_file").agg(F.min("written_at").alias("written_at"))
    return (files.join(stats, "batch_file", "left")
                 .select("batch_file", "written_at",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ("lines", "unparsed", "sources", "with_ts")]))


POLL_BATCH_STATS_SQL = RECORDS_CTE + """, files AS (
  SELECT batch_file, min(written_at) AS written_at FROM poll_lines GROUP BY batch_file
), stats AS (
  SELECT batch_file, count(*) AS lines, count(*) FILTER (WHERE unparsed) AS unparsed,
         count(DISTINCT source) AS sources, count(ts) AS with_ts
  FROM records GROUP BY batch_file
)
SELECT f.batch_file, f.written_at, coalesce(lines, 0) AS lines, coalesce(unparsed, 0) AS unparsed,
       coalesce(sources, 0) AS sources, coalesce(with_ts, 0) AS with_ts
FROM files f LEFT JOIN stats s USING (batch_file)"""


def feed_freshness(spark: SparkSession, tables_dir: str, late_after_seconds: int = 7200) -> DataFrame:
    """Per source: landing lag (written_at - ts) statistics."""
    recs = (log_records(spark, tables_dir)
            .where(F.col("source").isNotNull() & F.col("ts").isNotNull())
            .withColumn("lag", (F.unix_micros("written_at") - F.unix_micros("ts")) / 1e6))
    return (recs.groupBy("source")
                .agg(F.count(F.lit(1)).alias("records"),
                     F.avg("lag").alias("avg_lag_seconds"),
                     F.max("lag").alias("max_lag_seconds"),
                     F.sum(F.when(F.col("ts") > F.col("written_at"), 1).otherwise(0))
                      .cast("bigint").alias("ahead"),
                     F.sum(F.when(F.col("lag") > late_after_seconds, 1).otherwise(0))
                      .cast("bigint").alias("late")))


FEED_FRESHNESS_SQL = RECORDS_CTE + """, l AS (
  SELECT source, ts, written_at,
         (epoch_us(written_at) - epoch_us(ts)) / 1e6 AS lag
  FROM records WHERE source IS NOT NULL AND ts IS NOT NULL
)
SELECT source, count(*) AS records, avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE ts > written_at) AS ahead, count(*) FILTER (WHERE lag > 7200) AS late
FROM l GROUP BY source"""


# ---------------------------------------------------------------- typed table and quarantine

def quarantine_lines(parsed: DataFrame) -> DataFrame:
    """Lines that are not JSON objects or carry no usable ts, with the reason."""
    reason = (F.when(F.col("unparsed"), F.lit("unparsed"))
               .when(F.col("ts_text").isNull(), F.lit("ts_missing"))
               .when(F.col("ts").isNull(), F.lit("ts_invalid")))
    return (parsed.select("batch_file", "line_no", "line", reason.alias("reason"))
                  .where(F.col("reason").isNotNull()))


def load_headline_table(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the typed headline table and, beside it, the quarantine table.

    Returns the two table paths. Quarantined lines stay in the headline table as
    records; the quarantine table only sets them aside for inspection.
    """
    # Both tables come from one parse; it is kept (memory, then disk) for the
    # two writes and released afterwards.
    parsed = parse_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    headlines_path = out_dir.rstrip("/") + "/headlines"
    quarantine_path = out_dir.rstrip("/") + "/quarantine"
    try:
        (parsed.select("batch_file", "line_no", "written_at", "source", "title", "url", "ts")
               .write.mode("overwrite").parquet(headlines_path))
        quarantine_lines(parsed).write.mode("overwrite").parquet(quarantine_path)
    finally:
        parsed.unpersist()
    return headlines_path, quarantine_path


def headline_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed headline table of the whole log, every non-blank line kept."""
    use_utc(spark)
    out = run_folder(spark, "headline-table")
    headlines_path, _ = load_headline_table(spark, read_table(spark, tables_dir, "poll_lines"), out)
    return spark.read.parquet(headlines_path)


HEADLINE_TABLE_LOAD_SQL = RECORDS_CTE + """
SELECT batch_file, line_no, written_at, source, title, url, ts FROM records"""


def headline_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken lines and lines without a usable ts, with the reason for each."""
    use_utc(spark)
    out = run_folder(spark, "headline-table")
    _, quarantine_path = load_headline_table(spark, read_table(spark, tables_dir, "poll_lines"), out)
    return spark.read.parquet(quarantine_path)


HEADLINE_QUARANTINE_SQL = RECORDS_CTE + """
SELECT batch_file, line_no, line,
       CASE WHEN unparsed THEN 'unparsed' WHEN ts_text IS NULL THEN 'ts_missing'
            ELSE 'ts_invalid' END AS reason
FROM records WHERE unparsed OR ts IS NULL"""
