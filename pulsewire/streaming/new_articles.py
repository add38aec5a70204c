"""Announce each article once, when the log first lists it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pulsewire.streaming.jobs import _batch_writer, _run, read_batches
from pulsewire.streaming.live import DISK_STATE, headline_stream

ARTICLE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seen_at", T.TimestampType()),
    T.StructField("batch_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
])


def start_new_articles(spark: SparkSession, landing_dir: str, state_dir: str, available_now: bool = False,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each (source, url) to the article table at its first sighting.

    What is kept between batches is each article's first sighting, so a batch costs what it
    holds, however many articles there are. Records without source or url are no articles.
    """
    records = (headline_stream(spark, landing_dir, max_files_per_trigger).where("source is not null and url <> ''")
               .withColumnRenamed("written_at", "seen_at"))
    # All records of a batch have the same current time, also when the batch is run again.
    sightings = (records.withColumn("read_at", F.current_timestamp()).groupBy("source", "url")
                        .agg(F.min(F.struct("seen_at", "batch_file", "line_no", "title", "ts")).alias("first"),
                             F.min("read_at").alias("first_read"), F.max("read_at").alias("last_read")))

    def new_ones(batch: DataFrame, _id: int) -> DataFrame:
        """A batch updates all articles that it holds. Those never read before it are new."""
        return batch.where("first_read = last_read").select("source", "url", "first.*").select(*ARTICLE_SCHEMA.names)

    writer = (sightings.writeStream.outputMode("update")
              .foreachBatch(_batch_writer(f"{state_dir}/tables/new_articles", new_ones)))
    return _run(writer, "new_articles", state_dir, available_now, DISK_STATE)


def announced_articles(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every article announced so far."""
    return read_batches(spark, f"{state_dir}/tables/new_articles", ARTICLE_SCHEMA)
