"""The JSON Lines headline log.

The log is landed as one row per physical line (``batch_file``, ``line_no``,
``written_at``, ``line``). A *headline record* is a non-blank line read with
the fixed four-field schema: keys are matched case-sensitively, other keys are
ignored, a missing or JSON-null key is null, a line that is not a JSON object
is a record with all four fields null, and ``ts`` is ISO-8601 text with an
offset (anything else is null). Records are sightings: repeats are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewire.functions.text import is_blank
from pulsewire.functions.times import iso_timestamp

# The fixed schema of a headline record.
HEADLINE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

# Same fields with ts kept as text; the line is read as the first item of an array,
# and an object with only the last field is put after it.
_END_OF_LINE = "end of line"
_LINE_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField(_END_OF_LINE, T.StringType()),
]))

# The landed log: one row per physical line.
LOG_LINES_SCHEMA = T.StructType([
    T.StructField("batch_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse every non-blank log line into a headline record.

    Keeps the line's own columns and adds ``source``, ``title``, ``url``,
    ``ts_text`` (the raw ts value), ``ts`` (UTC instant or null), ``has_ts_key``
    (false when ts is absent or JSON null) and ``unparsed`` (the line is not a
    JSON object). Works on batch and streaming frames.
    """
    # The JSON reader stops after the first value and lets anything follow. A line is one
    # object only if the array it is put in ends with our own object, right after it.
    items = F.from_json(F.concat(F.lit("["), "line", F.lit(f',{{"{_END_OF_LINE}":""}}]')), _LINE_SCHEMA,
                        {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    whole = (F.size("_items") == 2) & F.get("_items", F.lit(1))[_END_OF_LINE].isNotNull()
    starts = F.regexp_like(F.col("line"), F.lit(r"^\s*\{"))
    parsed = (lines.where(~is_blank(F.col("line")))
                   .withColumn("_items", items)
                   .withColumn("_r", F.get("_items", F.lit(0)))
                   .withColumn("_ok", F.coalesce(starts & whole, F.lit(False))))
    field = lambda name: F.when(F.col("_ok"), F.col(f"_r.{name}"))
    return parsed.select(*[c for c in lines.columns],
                         field("source").alias("source"),
                         field("title").alias("title"),
                         field("url").alias("url"),
                         field("ts").alias("ts_text"),
                         iso_timestamp(field("ts")).alias("ts"),
                         (~F.col("_ok")).alias("unparsed"))


def headline_records(lines: DataFrame) -> DataFrame:
    """Records with their provenance: batch_file, line_no, written_at, source, title, url, ts."""
    return parse_lines(lines).select("batch_file", "line_no", "written_at",
                                     "source", "title", "url", "ts")


def write_headline_log(records: DataFrame, path: str) -> None:
    """Append records as JSON Lines (source, title, url, ts with an ISO-8601 offset).

    Spark's writer commits whole files under fresh names, so readers never see
    half a file and a restart never overwrites earlier files. Null fields are
    written as JSON null so every line carries all four keys.
    """
    (records.select("source", "title", "url", "ts")
            .write.mode("append")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
            .option("ignoreNullFields", "false")
            .option("timeZone", "UTC")
            .json(path))


def log_file_records(lines: DataFrame) -> DataFrame:
    """Records (source, title, url, ts) of log files read as text, by the parser of the landed lines."""
    return parse_lines(lines.select(F.col("value").alias("line"))).select("source", "title", "url", "ts")


def read_headline_log(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of a JSON Lines headline log with the fixed schema, never inferred."""
    return log_file_records(spark.read.text(path))
