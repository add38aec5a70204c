"""The article table: headline sightings merged by (source, url).

Each merge folds a set of landed log files into the table. The table keeps a
ledger of the files already merged, so merging a file again changes nothing,
and every column is a keyed min, max or sum, so the order and grouping of the
merges do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewire.plans.oracle import RECORDS_CTE
from pulsewire.session import read_table, run_folder, use_utc
from pulsewire.sources.headline_log import headline_records

KEYS = ["source", "url"]


def _partial(records: DataFrame) -> DataFrame:
    """Per-(source, url) partial aggregates of a set of records."""
    return (records.where(F.col("source").isNotNull() & F.col("url").isNotNull() & (F.col("url") != ""))
                   .groupBy(*KEYS)
                   .agg(F.min("written_at").alias("first_seen"),
                        F.max("written_at").alias("last_seen"),
                        F.count(F.lit(1)).alias("sightings"),
                        F.count_distinct("batch_file").alias("files"),
                        F.max(F.struct("written_at", "batch_file", "line_no", "title")).alias("latest"),
                        F.min("ts").alias("first_ts")))


def _combine(parts: DataFrame) -> DataFrame:
    return (parts.groupBy(*KEYS)
                 .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                      F.sum("sightings").alias("sightings"), F.sum("files").alias("files"),
                      F.max("latest").alias("latest"), F.min("first_ts").alias("first_ts")))


def merge_articles(spark: SparkSession, table_dir: str | None, lines: DataFrame,
                   out_dir: str) -> str:
    """Merge log lines into the article table at ``table_dir`` (None: empty) as ``out_dir``.

    Files already in the table's ledger are skipped whole, so a repeated merge
    is a no-op. Returns ``out_dir``; read the table with :func:`read_articles`.
    """
    merged_files = (spark.read.parquet(f"{table_dir}/merged_files") if table_dir
                    else spark.createDataFrame([], "batch_file string"))
    fresh = lines.join(merged_files, "batch_file", "left_anti")
    new_part = _partial(headline_records(fresh))
    if table_dir:
        current = spark.read.parquet(f"{table_dir}/state")
        state = _combine(current.unionByName(new_part))
    else:
        state = new_part
    state.write.mode("overwrite").parquet(f"{out_dir}/state")
    merged_files.unionByName(fresh.select("batch_file").distinct()).distinct() \
        .write.mode("overwrite").parquet(f"{out_dir}/merged_files")
    return out_dir


def read_articles(spark: SparkSession, table_dir: str) -> DataFrame:
    """The article table in its published columns."""
    state = spark.read.parquet(f"{table_dir}/state")
    return state.select(*KEYS, "first_seen", "last_seen", F.col("sightings").cast("bigint"),
                        F.col("files").cast("bigint"), F.col("latest.title").alias("title"),
                        "first_ts")


def article_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article table after merging the whole landed log into an empty table."""
    use_utc(spark)
    out = run_folder(spark, "articles")
    path = merge_articles(spark, None, read_table(spark, tables_dir, "poll_lines"), out + "/v1")
    return read_articles(spark, path)


def article_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: how many articles stayed listed for how many whole hours, and the share up to each."""
    hours = F.floor((F.unix_micros("last_seen") - F.unix_micros("first_seen")) / 3_600_000_000).cast("bigint")
    counts = (article_upsert(spark, tables_dir).groupBy("source", hours.alias("hours"))
              .agg(F.count(F.lit(1)).alias("articles")))
    source = Window.partitionBy("source")
    return counts.withColumn("share_within", F.sum("articles").over(source.orderBy("hours"))
                             / F.sum("articles").over(source))


ARTICLE_LIFETIMES_SQL = RECORDS_CTE + """, articles AS (
  SELECT source, date_diff('microsecond', min(written_at), max(written_at)) // 3600000000 AS hours
  FROM records WHERE source IS NOT NULL AND url IS NOT NULL AND url <> '' GROUP BY source, url
), counts AS (SELECT source, hours, count(*) AS articles FROM articles GROUP BY source, hours)
SELECT source, hours, articles,
       sum(articles) OVER (PARTITION BY source ORDER BY hours) / sum(articles) OVER (PARTITION BY source) AS share_within
FROM counts"""


ARTICLE_UPSERT_SQL = RECORDS_CTE + """
SELECT source, url, min(written_at) AS first_seen, max(written_at) AS last_seen,
       count(*) AS sightings, count(DISTINCT batch_file) AS files,
       arg_max_null(title, (written_at, batch_file, line_no)) AS title, min(ts) AS first_ts
FROM records WHERE source IS NOT NULL AND url IS NOT NULL AND url <> ''
GROUP BY source, url"""
