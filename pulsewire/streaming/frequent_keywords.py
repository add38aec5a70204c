"""The leading keywords of the log stream, in bounded memory.

The vocabulary of a log never stops growing. This job remembers ROOM words at most, with
a count each. After every micro-batch, the batch's exact counts are added. If more than
ROOM words have one then, the greatest count beyond that room is taken off all of them,
and words with nothing left are forgotten. Each time, at least ROOM + 1 counts lose that
much, so all losses of a word together are at most the stream's length / (ROOM + 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsewire.plans.keywords import count_keywords
from pulsewire.session import path_exists, subfolders
from pulsewire.streaming.jobs import _run
from pulsewire.streaming.live import headline_stream

ROOM = 4000
#: A word leads with at least one in so many of all occurrences.
LEADING = 200
#: ``lost`` is what may be missing from each count; it and ``total`` are the same in all rows.
SUMMARY = "word string, count long, total long, lost long"


def add_counts(summary: list[tuple], counts: DataFrame, room: int = ROOM) -> list[tuple]:
    """The summary after some more (word, count) rows. Of these, only the greatest reach the driver.

    The first row stands for no word and carries the sums when no word is remembered.
    """
    spark = counts.sparkSession
    _, _, total, lost = summary[0]
    counts = counts.persist()
    total += counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    known = spark.createDataFrame([row[:2] for row in summary[1:]], "word string, count long")
    most = (counts.union(known).groupBy("word").agg(F.sum("count").alias("count"))
                  .orderBy(F.desc("count"), "word").limit(room + 1).collect())
    counts.unpersist()
    excess = most[room]["count"] if len(most) > room else 0
    return [(None, 0, total, lost + excess)] + [
        (row["word"], row["count"] - excess, total, lost + excess) for row in most if row["count"] > excess]


def _summary_before(spark: SparkSession, table_dir: str, batch_id: int | None = None) -> DataFrame | None:
    """The latest complete summary, of a batch before ``batch_id`` if given."""
    found = [v for v in subfolders(spark, table_dir) if path_exists(spark, f"{table_dir}/{v}/_SUCCESS")
             and (batch_id is None or int(v[1:]) < batch_id)]
    return spark.read.schema(SUMMARY).parquet(f"{table_dir}/{found[-1]}") if found else None


def start_frequent_keywords(spark: SparkSession, landing_dir: str, state_dir: str, available_now: bool = False,
                            max_files_per_trigger: int | None = None, room: int = ROOM) -> StreamingQuery:
    """Publish a summary of the log's keywords after each trigger, as a small table of its own.

    A batch that is run again after a restart starts from the summary before it, so no file
    counts twice.
    """
    table_dir = f"{state_dir}/tables/frequent_keywords"

    def publish(batch: DataFrame, batch_id: int) -> None:
        before = _summary_before(spark, table_dir, batch_id)
        rows = sorted(map(tuple, before.collect()), key=lambda row: row[0] is not None) if before else [(None, 0, 0, 0)]
        (spark.createDataFrame(add_counts(rows, count_keywords(batch), room), SUMMARY).coalesce(1)
              .write.mode("overwrite").parquet(f"{table_dir}/v{batch_id:010d}"))

    writer = headline_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(publish)
    return _run(writer, "frequent_keywords", state_dir, available_now)


def frequent_keywords(spark: SparkSession, state_dir: str, leading: int = LEADING) -> DataFrame:
    """(word, count, total): the words that may have one in ``leading`` of all occurrences or more.

    No such word is missing. A count is at most ``total`` / ROOM below the truth.
    """
    summary = _summary_before(spark, f"{state_dir}/tables/frequent_keywords")
    rows = spark.createDataFrame([], SUMMARY) if summary is None else summary
    return (rows.where(F.col("word").isNotNull() & ((F.col("count") + F.col("lost")) * leading >= F.col("total")))
                .select("word", "count", "total"))
