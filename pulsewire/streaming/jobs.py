"""Streaming jobs with state: watermarked windows, entity matching, archive loading, topics.

Outputs go to tables through ``foreachBatch``: each micro-batch writes to a
folder named by its batch id (overwritten if the batch is retried), and the
table is the union of those folders, so results are exactly-once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pulsewire.operators.substring_join import substring_pairs
from pulsewire.plans.entities import distinct_titles, with_names
from pulsewire.plans.headlines import count_by_source_sliding
from pulsewire.plans.keywords import keyword_occurrences
from pulsewire.plans.topics import assign_topics, fit_topics, titled_records, with_doc_text
from pulsewire.plans.world_events import scan_events
from pulsewire.sources.archives import SCAN_COLUMNS, unzip_archives, parse_event_lines
from pulsewire.session import path_exists
from pulsewire.streaming.live import FEW_PARTITIONS, WATERMARK_DELAY, batch_limit, headline_stream, start_with

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("archive_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])


def _batch_writer(table_dir: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id:010d}")
    return write


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType,
                 keep_batch: bool = False) -> DataFrame:
    """All rows written by a batch-keyed sink (empty before the first batch).

    With ``keep_batch`` the writing batch's id comes along as ``batch_id``.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    rows = (spark.read.schema(full).parquet(table_dir) if path_exists(spark, table_dir)
            else spark.createDataFrame([], full))
    return rows if keep_batch else rows.drop("batch_id")


def _run(writer, name: str, state_dir: str, available_now: bool,
         conf: dict[str, str] | None = None) -> StreamingQuery:
    """Start a query with its own checkpoint; ``conf`` applies to this query only."""
    writer = writer.queryName(name).option("checkpointLocation", f"{state_dir}/checkpoints/{name}")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_with(SparkSession.getActiveSession(), writer, conf or {})


# With a single stateful operator, late records are judged against the
# watermark of the batch they arrive in (greatest event time of all earlier
# batches minus the delay). Spark's default for chains of stateful operators
# judges them one batch later, which lets more late records in.
SAME_BATCH_WATERMARK = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


# ---------------------------------------------------------------- watermarked windows

UPDATES_SCHEMA = T.StructType([T.StructField("hour", T.TimestampType()),
                               T.StructField("count", T.LongType())])


def start_hourly_volume_updates(spark: SparkSession, landing_dir: str, state_dir: str,
                                available_now: bool = False) -> StreamingQuery:
    """Hourly counts in update mode; records behind the 2-hour watermark are dropped.

    Each file is one micro-batch, so the watermark advances file by file; state
    of windows that end at or before the watermark is released.
    """
    recs = headline_stream(spark, landing_dir, max_files_per_trigger=1)
    counts = (recs.where(F.col("ts").isNotNull()).withWatermark("ts", WATERMARK_DELAY)
                  .groupBy(F.window("ts", "1 hour").alias("w"))
                  .agg(F.count(F.lit(1)).alias("count"))
                  .select(F.col("w.start").alias("hour"), "count"))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(_batch_writer(f"{state_dir}/tables/hourly_updates")))
    return _run(writer, "hourly_volume_updates", state_dir, available_now, SAME_BATCH_WATERMARK | FEW_PARTITIONS)


def latest_updates(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The final table of an update-mode sink: per key, the row of its latest batch."""
    others = [c for c in updates.columns if c not in keys and c != "batch_id"]
    best = F.max_by(F.struct(*others), F.col("batch_id")).alias("b")
    return updates.groupBy(*keys).agg(best).select(*keys, *[F.col(f"b.{c}").alias(c) for c in others])


def hourly_volume_final(spark: SparkSession, state_dir: str) -> DataFrame:
    return latest_updates(read_batches(spark, f"{state_dir}/tables/hourly_updates", UPDATES_SCHEMA,
                                       keep_batch=True), ["hour"])


KEYWORD_UPDATES_SCHEMA = T.StructType([T.StructField("hour", T.TimestampType()),
                                       T.StructField("word", T.StringType()),
                                       T.StructField("count", T.LongType())])


def start_hourly_keyword_updates(spark: SparkSession, landing_dir: str, state_dir: str,
                                 available_now: bool = False) -> StreamingQuery:
    """Keyword counts per 1-hour event-time window with a 2-hour watermark (update mode)."""
    recs = (headline_stream(spark, landing_dir, max_files_per_trigger=1)
            .where(F.col("ts").isNotNull()).withWatermark("ts", WATERMARK_DELAY))
    # Records without keywords move the watermark too. A title that depends on the time
    # keeps the optimizer from dropping them before the watermark is taken.
    timed = recs.withColumn("title", F.when(F.col("ts") > F.lit("0001-01-01").cast("timestamp"), F.col("title")))
    words = keyword_occurrences(timed, ("ts",))
    counts = (words.groupBy(F.window("ts", "1 hour").alias("w"), "word")
                   .agg(F.count(F.lit(1)).alias("count"))
                   .select(F.col("w.start").alias("hour"), "word", "count"))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(_batch_writer(f"{state_dir}/tables/hourly_keyword_updates")))
    return _run(writer, "hourly_keyword_updates", state_dir, available_now, SAME_BATCH_WATERMARK | FEW_PARTITIONS)


def hourly_keywords_final(spark: SparkSession, state_dir: str) -> DataFrame:
    return latest_updates(read_batches(spark, f"{state_dir}/tables/hourly_keyword_updates",
                                       KEYWORD_UPDATES_SCHEMA, keep_batch=True), ["hour", "word"])


SLIDING_SCHEMA = T.StructType([T.StructField("source", T.StringType()),
                               T.StructField("window_start", T.TimestampType()),
                               T.StructField("count", T.LongType())])


def start_sliding_volume(spark: SparkSession, landing_dir: str, state_dir: str,
                         available_now: bool = False) -> StreamingQuery:
    """Per-source counts in 1-hour windows sliding by 15 minutes, whole result per trigger."""
    counts = count_by_source_sliding(headline_stream(spark, landing_dir, max_files_per_trigger=None))
    writer = (counts.writeStream.outputMode("complete")
              .foreachBatch(_batch_writer(f"{state_dir}/tables/sliding_volume")))
    return _run(writer, "sliding_volume", state_dir, available_now)


def sliding_volume_final(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest complete result of the sliding-window stream."""
    rows = read_batches(spark, f"{state_dir}/tables/sliding_volume", SLIDING_SCHEMA,
                        keep_batch=True)
    last = rows.agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, "batch_id").drop("batch_id")


# ---------------------------------------------------------------- entity matching

MATCH_SCHEMA = T.StructType([T.StructField("batch_file", T.StringType()),
                             T.StructField("line_no", T.IntegerType()),
                             T.StructField("headline", T.StringType()),
                             T.StructField("source", T.StringType()),
                             T.StructField("gdelt_match", T.StringType())])


def start_entity_matching(spark: SparkSession, landing_dir: str, names_table: str,
                          state_dir: str, available_now: bool = False) -> StreamingQuery:
    """Match streamed headlines against a fixed name dictionary; append matched rows.

    ``names_table`` is a written table with a ``name`` column, built before the
    stream starts. Each micro-batch is matched with the substring join.
    """
    names = spark.read.parquet(names_table).select("name")
    recs = headline_stream(spark, landing_dir, max_files_per_trigger=None)
    match = lambda batch, _id: with_names(batch, substring_pairs(distinct_titles(batch), "lt", names, "name"))
    writer = recs.writeStream.foreachBatch(_batch_writer(f"{state_dir}/tables/matches", match))
    return _run(writer, "entity_matching", state_dir, available_now)


def entity_matches_final(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_batches(spark, f"{state_dir}/tables/matches", MATCH_SCHEMA)


# ---------------------------------------------------------------- event archive loading

STATUS_SCHEMA = T.StructType([T.StructField("archive_url", T.StringType()),
                              T.StructField("ok", T.BooleanType())])


def start_event_loading(spark: SparkSession, landing_dir: str, state_dir: str,
                        available_now: bool = False,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load downloaded archives as they land; a URL already seen adds nothing.

    Downloads arrive in fetched_at order. Each batch unzips only archives
    whose URL no earlier batch has seen, from their earliest download in the
    batch, appends their events and records each archive's status
    (unreadable archives are reported there). Each batch reads the statuses of all
    before it, so small archives are taken together, about 64 MB at a time.
    """
    events_dir = f"{state_dir}/tables/world_events"
    status_dir = f"{state_dir}/tables/archive_status"
    downloads = (spark.readStream.schema(ARCHIVE_SCHEMA)
                      .option(*batch_limit(max_files_per_trigger))
                      .parquet(landing_dir))

    def load(batch: DataFrame, batch_id: int) -> None:
        seen = read_batches(spark, status_dir, STATUS_SCHEMA, keep_batch=True) \
            .where(F.col("batch_id") < batch_id)
        fresh = batch.join(seen.select("archive_url"), "archive_url", "left_anti")
        unzipped = unzip_archives(fresh, file_scan=False).persist()
        status = unzipped.where(F.col("line_no").isNull()).select("archive_url", "ok")
        lines = unzipped.where(F.col("line_no").isNotNull()).select("archive_url", "line_no", "line")
        parse_event_lines(lines).write.mode("overwrite").parquet(
            f"{events_dir}/batch_id={batch_id:010d}")
        status.write.mode("overwrite").parquet(f"{status_dir}/batch_id={batch_id:010d}")
        unzipped.unpersist()

    writer = downloads.writeStream.foreachBatch(load)
    return _run(writer, "event_loading", state_dir, available_now)


def loaded_events(spark: SparkSession, state_dir: str) -> DataFrame:
    path = f"{state_dir}/tables/world_events"
    if not path_exists(spark, path):
        return scan_events(spark.createDataFrame([], ARCHIVE_SCHEMA)).select(*SCAN_COLUMNS)
    return spark.read.parquet(path).select(*SCAN_COLUMNS)


def archive_load_status(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_batches(spark, f"{state_dir}/tables/archive_status", STATUS_SCHEMA)


# ---------------------------------------------------------------- topic assignment

ASSIGN_SCHEMA = T.StructType([T.StructField("batch_file", T.StringType()),
                              T.StructField("line_no", T.IntegerType()),
                              T.StructField("source", T.StringType()),
                              T.StructField("title", T.StringType()),
                              T.StructField("topic", T.IntegerType())])


def topic_model(spark: SparkSession, fit_records: DataFrame, model_path: str) -> PipelineModel:
    """The saved topic model at ``model_path``, fitted on ``fit_records`` the first time."""
    if not path_exists(spark, model_path):
        titled = titled_records(fit_records).persist()
        fit_topics(titled).save(model_path)
        titled.unpersist()
    return PipelineModel.load(model_path)


def start_topic_assignment(spark: SparkSession, model: PipelineModel, landing_dir: str,
                           state_dir: str, available_now: bool = False) -> StreamingQuery:
    """Assign each streamed titled record to the nearest centre of a fixed model."""
    recs = headline_stream(spark, landing_dir).where(F.col("title").isNotNull())
    assigned = assign_topics(model, with_doc_text(recs.select("batch_file", "line_no",
                                                              "source", "title")))
    writer = assigned.writeStream.foreachBatch(_batch_writer(f"{state_dir}/tables/topics"))
    return _run(writer, "topic_assignment", state_dir, available_now)


def assigned_topics(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_batches(spark, f"{state_dir}/tables/topics", ASSIGN_SCHEMA)

