"""Live headline views: running counts per source, per event-time hour and per keyword.

The three views share one definition of the log stream. Each trigger
publishes the whole current result (complete mode) as a new table version and
points a temporary view of the view's name at it, so readers always see one
consistent snapshot, and the result lives in files, not in driver memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pulsewire.plans.headlines import count_by_hour, count_by_source
from pulsewire.plans.keywords import count_keywords
from pulsewire.sources.headline_log import LOG_LINES_SCHEMA, headline_records, log_file_records
from pulsewire.session import path_exists, remove_folder, subfolders

WATERMARK_DELAY = "2 hours"
MAX_FILES_PER_TRIGGER = 5
#: Size of a micro-batch where the grouping of files is free: its fixed cost is paid once for many small files.
BYTES_PER_TRIGGER = 64 * 1024 * 1024

# Counts per keyword grow with the vocabulary, so the state lives on disk, not in executor memory.
DISK_STATE = {"spark.sql.streaming.stateStore.providerClass":
              "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}

# Every micro-batch commits every partition of the state, changed or not. Counts of a few files
# are few rows, so a few partitions take them; the session's number is meant for whole tables.
FEW_PARTITIONS = {"spark.sql.shuffle.partitions": "4"}

VIEW_SCHEMAS = {
    "by_source": T.StructType([T.StructField("source", T.StringType()),
                               T.StructField("count", T.LongType())]),
    "by_window": T.StructType([T.StructField("hour", T.TimestampType()),
                               T.StructField("count", T.LongType())]),
    "top_words": T.StructType([T.StructField("word", T.StringType()),
                               T.StructField("count", T.LongType())]),
}


def batch_limit(max_files_per_trigger: int | None) -> tuple[str, int]:
    """The file source's option for that many files per micro-batch, or with None for about BYTES_PER_TRIGGER."""
    return (("maxBytesPerTrigger", BYTES_PER_TRIGGER) if max_files_per_trigger is None
            else ("maxFilesPerTrigger", max_files_per_trigger))


def headline_stream(spark: SparkSession, landing_dir: str,
                    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Headline records of log files landed in ``landing_dir``, read as a stream.

    Landed files hold the log's physical lines (batch_file, line_no,
    written_at, line) and are taken in arrival order, at most
    ``max_files_per_trigger`` per micro-batch, or with None about BYTES_PER_TRIGGER;
    each line is read with the fixed four-field record schema.
    """
    return headline_records(spark.readStream.schema(LOG_LINES_SCHEMA).option(*batch_limit(max_files_per_trigger))
                                 .parquet(landing_dir))


def json_log_stream(spark: SparkSession, log_dir: str,
                    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Headline records of a JSON Lines headline log directory, read as a stream.

    Reads the log the feed ingestion writes (one JSON object per line) with the
    parser of the landed lines; broken lines become all-null records and blank
    lines are skipped.
    """
    return log_file_records(spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(log_dir))


def start_with(spark: SparkSession, writer: DataStreamWriter, conf: dict[str, str]) -> StreamingQuery:
    """Start a query with settings of its own.

    A query copies the session's settings when it starts, so they are put back right after.
    """
    saved = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def view_builders() -> dict[str, Callable[[DataFrame], DataFrame]]:
    """The aggregation behind each live view."""
    return {
        "by_source": count_by_source,
        "by_window": lambda recs: count_by_hour(recs.withWatermark("ts", WATERMARK_DELAY)),
        "top_words": count_keywords,
    }


def _publisher(spark: SparkSession, name: str, table_dir: str):
    """Write each result as a new version; the one before stays for readers still at it."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        path = f"{table_dir}/v{batch_id:010d}"
        batch.write.mode("overwrite").parquet(path)
        spark.read.schema(VIEW_SCHEMAS[name]).parquet(path).createOrReplaceTempView(name)
        if batch_id >= 2:
            remove_folder(spark, f"{table_dir}/v{batch_id - 2:010d}")
    return publish


def show_latest(spark: SparkSession, name: str, table_dir: str) -> None:
    """Point a view at the last complete version below ``table_dir``, or at no rows."""
    complete = [v for v in subfolders(spark, table_dir) if path_exists(spark, f"{table_dir}/{v}/_SUCCESS")]
    rows = (spark.read.schema(VIEW_SCHEMAS[name]).parquet(f"{table_dir}/{complete[-1]}") if complete
            else spark.createDataFrame([], VIEW_SCHEMAS[name]))
    rows.createOrReplaceTempView(name)


def start_live_views(spark: SparkSession, landing_dir: str, state_dir: str,
                     available_now: bool = False,
                     max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
                     views: tuple[str, ...] = tuple(VIEW_SCHEMAS),
                     log_format: str = "lines") -> dict[str, StreamingQuery]:
    """Start each live view once; a view already running is left alone.

    Returns the running query of every requested view. ``state_dir`` holds one
    checkpoint and one published table per view. A view can be queried at once: it has
    the last result in ``state_dir``, or no rows. ``log_format`` is 'lines'
    for landed log-line files (``headline_stream``) or 'jsonl' for a JSON
    Lines log directory (``json_log_stream``).
    """
    source = {"lines": headline_stream, "jsonl": json_log_stream}[log_format]
    running = {q.name: q for q in spark.streams.active}
    started: dict[str, StreamingQuery] = {}
    records = None
    for name, build in view_builders().items():
        if name not in views:
            continue
        if name in running:
            started[name] = running[name]
            continue
        if records is None:
            records = source(spark, landing_dir, max_files_per_trigger)
        show_latest(spark, name, f"{state_dir}/views/{name}")
        writer = (build(records).writeStream.outputMode("complete").queryName(name)
                  .option("checkpointLocation", f"{state_dir}/checkpoints/{name}")
                  .foreachBatch(_publisher(spark, name, f"{state_dir}/views/{name}")))
        if available_now:
            writer = writer.trigger(availableNow=True)
        started[name] = start_with(spark, writer, DISK_STATE | FEW_PARTITIONS)
    return started


def read_view(spark: SparkSession, name: str) -> DataFrame:
    """Current contents of a live view; empty (not an error) before its first output."""
    if spark.catalog.tableExists(name):
        return spark.table(name)
    return spark.createDataFrame([], VIEW_SCHEMAS[name])


def combined_views(spark: SparkSession) -> DataFrame:
    """(view, key, count) over the three views; hours are 'yyyy-MM-dd HH:mm:ss' UTC text."""
    by_source = read_view(spark, "by_source").select(
        F.lit("by_source").alias("view"), F.col("source").alias("key"), "count")
    by_window = read_view(spark, "by_window").select(
        F.lit("by_window").alias("view"),
        F.date_format(F.to_utc_timestamp("hour", spark.conf.get("spark.sql.session.timeZone")),
                      "yyyy-MM-dd HH:mm:ss").alias("key"), "count")
    top_words = read_view(spark, "top_words").select(
        F.lit("top_words").alias("view"), F.col("word").alias("key"), "count")
    return by_source.unionByName(by_window).unionByName(top_words)
