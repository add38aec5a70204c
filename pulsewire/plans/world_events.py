"""World-event jobs: pick exports, parse archives, rank and summarise events.

Every report starts from ``world_events_scan``: the typed rows of the first
download of every archive. Parsing happens once per job; wide reports read
only the columns they need from it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewire.functions.numbers import lenient_double
from pulsewire.functions.text import strip
from pulsewire.operators.merge import merge_latest
from pulsewire.session import path_exists, read_table, run_folder, use_utc
from pulsewire.sources.archives import (EVENT_COLUMNS, SCAN_COLUMNS, archive_lines, field_count,
                                        lines_of, parse_event_lines, unzip_archives)
from pulsewire.sources.manifests import export_urls as manifest_export_urls


# ---------------------------------------------------------------- transforms

def scan_events(archives: DataFrame) -> DataFrame:
    """All 61 typed columns plus archive_url and line_no, for every kept event line."""
    return parse_event_lines(archive_lines(archives))


def summarise_countries(events: DataFrame, k: int = 15) -> DataFrame:
    """Top-k countries by event count with the mean of the non-null tones."""
    order = [F.desc("events"), F.asc("country")]
    stats = (events.where(F.col("ActionGeo_CountryCode").isNotNull())
                   .groupBy(F.col("ActionGeo_CountryCode").alias("country"))
                   .agg(F.count(F.lit(1)).alias("events"), F.avg("AvgTone").alias("avg_tone")))
    top = stats.orderBy(*order).limit(k).coalesce(1)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "country", "events", "avg_tone")


def latest_export_url(manifests: DataFrame) -> str | None:
    """The export URL of the latest manifest (greatest fetched_at, then id) that names one."""
    latest = manifest_export_urls(manifests).orderBy(F.desc("fetched_at"), F.desc("manifest_id")).first()
    return latest and latest["url"]


def of_archive(table: DataFrame, url: str | None) -> DataFrame:
    """The rows of one archive. As a literal, the URL reaches the scan, so other archives aren't read."""
    return table.where(F.col("archive_url") == F.lit(url))


# ---------------------------------------------------------------- jobs

def _archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "event_archives")


def export_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(manifest_id, url) of every manifest that names an export archive."""
    use_utc(spark)
    return manifest_export_urls(read_table(spark, tables_dir, "export_manifests")) \
        .select("manifest_id", "url")


EXPORT_URLS_SQL = r"""
WITH l AS (
  SELECT manifest_id, i AS pos,
         regexp_split_to_array(trim(regexp_replace(ls[i], '\r$', ''), ' \t\n\r' || chr(11) || chr(12)),
                               '\s+') AS f
  FROM (SELECT manifest_id, string_split(body, chr(10)) AS ls FROM export_manifests
        WHERE body IS NOT NULL) m, range(1, len(ls) + 1) r(i)
), hits AS (
  SELECT manifest_id, pos, f[3] AS url FROM l WHERE len(f) >= 3 AND contains(lower(f[3]), 'export')
)
SELECT manifest_id, arg_min(url, pos) AS url FROM hits GROUP BY manifest_id"""


def event_archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines of the first member of every archive (first download of each URL)."""
    return archive_lines(_archives(spark, tables_dir))


def world_events_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed world-event rows of every downloaded archive."""
    return scan_events(_archives(spark, tables_dir)).select(*SCAN_COLUMNS)


def archive_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive: downloads, readability, events, dropped lines and manifest naming.

    One pass over the unzipped archives: a line is an event when it is not
    blank and has at most 61 fields (exactly the lines the scan keeps), and
    dropped when it is not blank and has more.
    """
    archives = _archives(spark, tables_dir)
    unzipped = unzip_archives(archives)
    is_line = F.col("line_no").isNotNull()
    nonblank = is_line & (F.length(F.regexp_replace("line", r"[\r\n]", "")) > 0)
    fields = field_count(F.col("line"))
    per_archive = (unzipped.groupBy("archive_url")
                           .agg(F.max(F.when(~is_line, F.col("ok"))).alias("ok"),
                                F.count(F.when(nonblank & (fields <= len(EVENT_COLUMNS)), 1))
                                 .alias("events"),
                                F.count(F.when(is_line & (F.col("line") != "")
                                               & (fields > len(EVENT_COLUMNS)), 1))
                                 .alias("dropped")))
    downloads = archives.groupBy("archive_url").agg(F.count(F.lit(1)).alias("downloads"))
    named = (manifest_export_urls(read_table(spark, tables_dir, "export_manifests"))
             .select(F.col("url").alias("archive_url")).distinct()
             .withColumn("named", F.lit(True)))
    return (downloads.join(per_archive, "archive_url", "left")
                     .join(named, "archive_url", "left")
                     .select("archive_url", "downloads",
                             F.coalesce("ok", F.lit(False)).alias("ok"),
                             F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                             F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"),
                             F.coalesce("named", F.lit(False)).alias("named")))


def country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 15 countries by event count with their mean tone."""
    return summarise_countries(scan_events(_archives(spark, tables_dir)))


def latest_export_country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 15 countries of the single latest export only (empty when it is unreadable)."""
    latest = latest_export_url(read_table(spark, tables_dir, "export_manifests"))
    return summarise_countries(scan_events(of_archive(_archives(spark, tables_dir), latest)))


def country_stats(events: DataFrame) -> DataFrame:
    """Per country: events, toned events, tone range and mean, Goldstein mean, articles."""
    ev = events.where(F.col("ActionGeo_CountryCode").isNotNull())
    return (ev.groupBy(F.col("ActionGeo_CountryCode").alias("country"))
              .agg(F.count(F.lit(1)).alias("events"), F.count("AvgTone").alias("toned"),
                   F.avg("AvgTone").alias("avg_tone"), F.min("AvgTone").alias("min_tone"),
                   F.max("AvgTone").alias("max_tone"), F.avg("GoldsteinScale").alias("avg_goldstein"),
                   F.coalesce(F.sum("NumArticles"), F.lit(0.0)).alias("articles")))


def country_event_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event statistics of every country."""
    return country_stats(scan_events(_archives(spark, tables_dir)))


def daily_events(events: DataFrame) -> DataFrame:
    """Per (country, event date): events and mean tone."""
    ev = events.where(F.col("ActionGeo_CountryCode").isNotNull())
    day = F.when(F.regexp_like("SQLDATE", F.lit(r"^\d{8}$")),
                 F.try_to_date("SQLDATE", "yyyyMMdd"))
    return (ev.withColumn("day", day).where(F.col("day").isNotNull())
              .groupBy(F.col("ActionGeo_CountryCode").alias("country"), "day")
              .agg(F.count(F.lit(1)).alias("events"), F.avg("AvgTone").alias("avg_tone")))


def country_daily_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and mean tone of every country and event date."""
    return daily_events(scan_events(_archives(spark, tables_dir)))


def root_rollup(events: DataFrame) -> DataFrame:
    """Events by (country, root code) with country subtotals and a grand total."""
    ev = events.where(F.col("ActionGeo_CountryCode").isNotNull())
    rolled = (ev.rollup(F.col("ActionGeo_CountryCode").alias("country"),
                        F.col("EventRootCode").alias("root_code"))
                .agg(F.grouping_id().alias("g"), F.count(F.lit(1)).alias("events"),
                     F.avg("GoldsteinScale").alias("avg_goldstein")))
    level = (F.when(F.col("g") == 0, "country_root").when(F.col("g") == 1, "country")
              .otherwise("all"))
    return rolled.select(level.alias("level"), "country", "root_code", "events", "avg_goldstein")


def event_root_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events by country and root code, with subtotals."""
    return root_rollup(scan_events(_archives(spark, tables_dir)))


def top_actor_pairs(events: DataFrame, k: int = 50) -> DataFrame:
    """The k most frequent directed (actor1, actor2) pairs."""
    a1 = F.lower(strip(F.col("Actor1Name")))
    a2 = F.lower(strip(F.col("Actor2Name")))
    pairs = (events.select(a1.alias("actor1"), a2.alias("actor2"))
               .where((F.length("actor1") >= 3) & (F.length("actor2") >= 3))
               .groupBy("actor1", "actor2").agg(F.count(F.lit(1)).alias("count")))
    order = [F.desc("count"), F.asc("actor1"), F.asc("actor2")]
    top = pairs.orderBy(*order).limit(k).coalesce(1)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "actor1", "actor2", "count")


def actor_pair_counts(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Who most often acts on whom."""
    return top_actor_pairs(scan_events(_archives(spark, tables_dir)), k)


def located_events(events: DataFrame) -> DataFrame:
    """(lat, lon, AvgTone) of events with a valid action location."""
    lat = lenient_double(F.col("ActionGeo_Lat"))
    lon = lenient_double(F.col("ActionGeo_Long"))
    return (events.select(lat.alias("lat"), lon.alias("lon"), "AvgTone")
                  .where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)))


def geo_grid(events: DataFrame) -> DataFrame:
    """Events and mean tone per one-degree cell of the action location."""
    return (located_events(events).groupBy(F.floor("lat").cast("int").alias("lat_cell"),
                          F.floor("lon").cast("int").alias("lon_cell"))
                 .agg(F.count(F.lit(1)).alias("events"), F.avg("AvgTone").alias("avg_tone")))


def event_geo_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and mean tone of every one-degree cell."""
    return geo_grid(scan_events(_archives(spark, tables_dir)))


def approx_tone_quantiles_by_country(spark: SparkSession, tables_dir: str,
                                     accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th tone percentiles per country.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1 / accuracy of the group size) and merges partial sketches map-side.
    """
    ev = scan_events(_archives(spark, tables_dir)).where(
        F.col("ActionGeo_CountryCode").isNotNull() & F.col("AvgTone").isNotNull())
    q = F.percentile_approx("AvgTone", [0.1, 0.5, 0.9], accuracy)
    return (ev.groupBy(F.col("ActionGeo_CountryCode").alias("country"))
              .agg(F.count(F.lit(1)).alias("toned"), q.alias("q"))
              .select("country", "toned", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p90")))


# ---------------------------------------------------------------- loading and merging

EVENT_KEY = "GLOBALEVENTID"
EVENT_ORDER = ("DATEADDED", "archive_url", "line_no")


def load_world_events(spark: SparkSession, manifests: DataFrame, archives: DataFrame,
                      out_dir: str) -> tuple[str, str]:
    """Load the export archives named by manifests into the typed event table.

    Each distinct export URL loads once, from its earliest download. Writes the
    event table (all 61 columns, archive_url, line_no) and a report of export
    URLs whose archive is missing or unreadable. Returns both paths.
    """
    urls = manifest_export_urls(manifests).select(F.col("url").alias("archive_url")).distinct()
    # The archives are unzipped once for both writes (kept in memory, then on
    # disk) and released afterwards.
    unzipped = unzip_archives(archives, only=urls).persist(StorageLevel.MEMORY_AND_DISK)
    status = unzipped.where(F.col("line_no").isNull()).select("archive_url", "ok")
    events = parse_event_lines(lines_of(unzipped))
    events_path = out_dir.rstrip("/") + "/world_events"
    report_path = out_dir.rstrip("/") + "/export_report"
    try:
        events.select("archive_url", "line_no", *EVENT_COLUMNS) \
              .write.mode("overwrite").parquet(events_path)
        report = (urls.join(status, "archive_url", "left")
                      .select("archive_url",
                              F.when(F.col("ok").isNull(), "missing")
                               .when(~F.col("ok"), "unreadable").otherwise("loaded")
                               .alias("status")))
        report.write.mode("overwrite").parquet(report_path)
    finally:
        unzipped.unpersist()
    return events_path, report_path


def world_events_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end load of the exports named by the manifests; returns the event table."""
    use_utc(spark)
    out = run_folder(spark, "world-events-load")
    events_path, _ = load_world_events(spark, read_table(spark, tables_dir, "export_manifests"),
                                       read_table(spark, tables_dir, "event_archives"), out)
    return spark.read.parquet(events_path).select(*SCAN_COLUMNS)


def event_block(key: str, block_digits: int = 6) -> F.Column:
    """Partition of an event key column: its text without the last ``block_digits`` characters.

    Event IDs grow with time, so the IDs of one export share one or two blocks
    and a merge rewrites only those. Any text key maps to exactly one block.
    """
    return F.expr(f"CASE WHEN length(`{key}`) > {block_digits} "
                  f"THEN substring(`{key}`, 1, length(`{key}`) - {block_digits}) ELSE '_' END")


def merge_world_events(spark: SparkSession, table_dir: str, updates: DataFrame) -> str:
    """Upsert parsed events into the event table at ``table_dir``, keyed by GLOBALEVENTID.

    Per ID the row with the greatest (DATEADDED, archive_url, line_no) wins, so
    merging in any order or grouping, or merging an archive again, gives the
    same table. All columns of ``updates`` are kept. The table is partitioned by ID block; only the blocks the
    updates touch are read, merged (in a staging folder) and overwritten.
    """
    new = updates.where(F.col(EVENT_KEY).isNotNull()).withColumn("block", event_block(EVENT_KEY))
    # Blocks are text; a reader that guesses would take their folders' names for numbers.
    table = spark.read.schema(new.schema)
    staging = run_folder(spark, "event-merge-staging")
    current = None
    if path_exists(spark, table_dir):
        touched = new.select("block").distinct()
        current = table.parquet(table_dir).join(touched, "block", "left_semi").select(*new.columns)
    merged = merge_latest(current, new, [EVENT_KEY], list(EVENT_ORDER))
    merged.write.mode("overwrite").partitionBy("block").parquet(staging)
    (table.parquet(staging).write.mode("overwrite")
          .option("partitionOverwriteMode", "dynamic").partitionBy("block").parquet(table_dir))
    return table_dir


def world_events_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event table after merging every archive's events, keyed by event ID."""
    use_utc(spark)
    table = run_folder(spark, "world-events-merge") + "/events"
    merge_world_events(spark, table, scan_events(_archives(spark, tables_dir)))
    return spark.read.parquet(table).select("GLOBALEVENTID", "archive_url", "SQLDATE",
                                            "ActionGeo_CountryCode", "AvgTone")
