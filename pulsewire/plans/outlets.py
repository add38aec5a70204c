"""How many headlines outlets share, estimated from small daily summaries.

A headline is the set of its keywords, so rewording by case or order changes nothing. A
Theta sketch keeps the least hashes of a set, up to a fixed number. Sketches can be united
and intersected, so one per outlet and day answers any range of days without the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.functions.keywords import keyword_set
from pulsewire.plans.headlines import log_records
from pulsewire.session import materialize, path_exists, run_folder

#: A sketch holds 2**14 hashes. The standard error is 0.8 percent of the headlines of both
#: outlets together, and there is none while they have fewer than that.
LOG_HASHES = 14
SUMMARIES = "source string, sketch binary, day date"


def daily_summaries(records: DataFrame, min_words: int = 3) -> DataFrame:
    """(source, sketch, day): the headlines of each outlet and UTC day of ``written_at``."""
    return (records.where(F.col("source").isNotNull() & F.col("title").isNotNull())
                   .select("source", F.to_date("written_at").alias("day"), keyword_set("title").alias("words"))
                   .where(F.size("words") >= min_words)
                   .groupBy("source", "day").agg(F.theta_sketch_agg(F.array_join("words", " "), LOG_HASHES).alias("sketch"))
                   .select("source", "sketch", "day"))


def add_to_summaries(spark: SparkSession, table_dir: str, records: DataFrame) -> None:
    """Unite the summaries of new records with the stored ones of the same days.

    Only these days are read and written. Adding records again changes nothing.
    """
    new = materialize(daily_summaries(records), "new-summaries")
    if path_exists(spark, table_dir):
        days = [row.day for row in new.select("day").distinct().collect()]
        stored = spark.read.schema(SUMMARIES).parquet(table_dir).where(F.col("day").isin(days))
        new = materialize(new.unionByName(stored).groupBy("source", "day")
                             .agg(F.theta_union_agg("sketch", LOG_HASHES).alias("sketch")), "united-summaries")
    (new.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("day").parquet(table_dir))


def overlap(spark: SparkSession, table_dir: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """(source_a, source_b, headlines_a, headlines_b, shared) of every two outlets with headlines in the range.

    Reads the stored summaries alone, one per outlet and day.
    """
    summaries = spark.read.schema(SUMMARIES).parquet(table_dir)
    if first_day is not None:
        summaries = summaries.where(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        summaries = summaries.where(F.col("day") <= F.lit(last_day).cast("date"))
    outlets = materialize(summaries.groupBy("source").agg(F.theta_union_agg("sketch", LOG_HASHES).alias("sketch")), "outlet-summaries")
    a, b = (outlets.select(F.col("source").alias(f"source_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    count = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return a.join(b, F.col("source_a") < F.col("source_b")).select(
        "source_a", "source_b", count("sketch_a").alias("headlines_a"), count("sketch_b").alias("headlines_b"),
        count(F.theta_intersection("sketch_a", "sketch_b")).alias("shared"))


def approx_outlet_overlap(spark: SparkSession, tables_dir: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """How many headlines each two outlets share, from newly written daily summaries of the whole log."""
    table = run_folder(spark, "outlet-summaries") + "/days"
    add_to_summaries(spark, table, log_records(spark, tables_dir))
    return overlap(spark, table, first_day, last_day)
