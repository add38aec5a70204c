"""Headline-to-event matching: which world-event actors and places headlines mention.

The entity dictionary holds the lower-cased, stripped Actor1Name, Actor2Name
and ActionGeo_FullName values (longer than two characters) of the world
events. A headline mentions a name when the name occurs anywhere in its
lower-cased title, even inside a word (plain substring search).

Matching runs once per distinct lower-cased title and is joined back to the
records, so repeated sightings cost nothing extra and keep their own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewire.functions.text import strip
from pulsewire.functions.times import hour_start
from pulsewire.operators.components import group_components
from pulsewire.operators.substring_join import substring_pairs
from pulsewire.plans.headlines import log_records
from pulsewire.plans.world_events import latest_export_url, of_archive, scan_events
from pulsewire.session import checkpoint_root, materialize, read_table, use_utc

NAME_FIELDS = ("Actor1Name", "Actor2Name", "ActionGeo_FullName")


# ---------------------------------------------------------------- transforms

def normalise_name(col: F.Column) -> F.Column:
    """Stripped, lower-cased name, or null when two characters or fewer remain."""
    s = strip(col)
    return F.when(F.length(s) > 2, F.lower(s))


def event_names(events: DataFrame, keep: tuple[str, ...] = ("AvgTone",)) -> DataFrame:
    """Per event row, its distinct normalised names: (``keep`` columns, name)."""
    names = F.array_distinct(F.filter(F.array(*[normalise_name(F.col(c)) for c in NAME_FIELDS]),
                                      lambda x: x.isNotNull()))
    return events.select(*keep, F.explode(names).alias("name"))


def entity_dictionary(events: DataFrame) -> DataFrame:
    """One row per distinct name."""
    return event_names(events).select("name").distinct()


def distinct_titles(records: DataFrame) -> DataFrame:
    """Every lower-cased title once, as ``lt``."""
    return records.where(F.col("title").isNotNull()).select(F.lower("title").alias("lt")).distinct()


def title_matches(records: DataFrame, names: DataFrame) -> DataFrame:
    """(lt, name) for every distinct lower-cased title lt and every name inside it.

    The join reads titles and names several times, so both are written once.
    """
    return substring_pairs(materialize(distinct_titles(records), "titles"), "lt", materialize(names, "names"), "name")


def rolled_matches(records: DataFrame, names: DataFrame, shown: int = 3) -> DataFrame:
    """Matched records with the first ``shown`` names in code-point order joined by ', '."""
    return with_names(records, title_matches(records, names), shown)


def with_names(records: DataFrame, matches: DataFrame, shown: int = 3) -> DataFrame:
    """The records whose title has ``matches`` (lt, name), as in :func:`rolled_matches`."""
    per_title = (matches
                 .groupBy("lt")
                 .agg(F.array_join(F.slice(F.array_sort(F.collect_set("name")), 1, shown), ", ")
                      .alias("gdelt_match")))
    recs = records.where(F.col("title").isNotNull()).withColumn("lt", F.lower("title"))
    return (recs.join(per_title, "lt")
                .select("batch_file", "line_no", F.col("title").alias("headline"), "source",
                        "gdelt_match"))


# ---------------------------------------------------------------- jobs

def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed events, written once: the jobs read them for names and for counts."""
    use_utc(spark)
    return materialize(scan_events(read_table(spark, tables_dir, "event_archives")).select(
        "Actor1Name", "Actor2Name", "ActionGeo_FullName", "AvgTone"), "entity-events")


def entity_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionary of world-event actor and place names."""
    return entity_dictionary(_events(spark, tables_dir))


def entity_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose title mentions an event name, with up to three matched names."""
    names = entity_dictionary(_events(spark, tables_dir))
    return rolled_matches(log_records(spark, tables_dir), names)


def entity_matches_preview(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The first k matched headlines by source (null first), headline, file, line."""
    return first_matches(entity_matches(spark, tables_dir), k)


def first_matches(matches: DataFrame, k: int) -> DataFrame:
    """The first k matched headlines, ranked by source (null first), headline, file, line."""
    order = [F.col("source").asc_nulls_first(), F.asc("headline"), F.asc("batch_file"),
             F.asc("line_no")]
    top = matches.orderBy(*order).limit(k).coalesce(1)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "batch_file", "line_no", "headline", "source", "gdelt_match")


def latest_export_entity_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All headlines matched against the names of the single latest export only."""
    use_utc(spark)
    latest = latest_export_url(read_table(spark, tables_dir, "export_manifests"))
    events = scan_events(of_archive(read_table(spark, tables_dir, "event_archives"), latest))
    return rolled_matches(log_records(spark, tables_dir), entity_dictionary(events))


def _event_counts(events: DataFrame) -> DataFrame:
    return (event_names(events).groupBy("name")
            .agg(F.count(F.lit(1)).alias("events"), F.avg("AvgTone").alias("avg_tone")))


def entity_mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name: records and sources mentioning it, events carrying it and their mean tone."""
    events = _events(spark, tables_dir)
    names = entity_dictionary(events)
    recs = log_records(spark, tables_dir).where(F.col("title").isNotNull()) \
        .withColumn("lt", F.lower("title"))
    pairs = title_matches(recs, names)
    per_title = recs.groupBy("lt").agg(F.count(F.lit(1)).alias("n"))
    mentions = pairs.join(per_title, "lt").groupBy("name").agg(F.sum("n").alias("mentions"))
    title_sources = recs.where(F.col("source").isNotNull()).select("lt", "source").distinct()
    sources = (pairs.join(title_sources, "lt").groupBy("name")
                    .agg(F.count_distinct("source").alias("sources")))
    return (names.join(mentions, "name", "left").join(sources, "name", "left")
                 .join(_event_counts(events), "name", "left")
                 .select("name", F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"),
                         F.coalesce("sources", F.lit(0)).cast("bigint").alias("sources"),
                         F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                         "avg_tone"))


def entity_match_share_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: titled records, matched records and the matched share."""
    names = entity_dictionary(_events(spark, tables_dir))
    recs = log_records(spark, tables_dir).where(F.col("title").isNotNull()) \
        .withColumn("lt", F.lower("title"))
    matched_titles = title_matches(recs, names).select("lt").distinct() \
        .withColumn("m", F.lit(1))
    flagged = recs.join(matched_titles, "lt", "left")
    return (flagged.groupBy("source")
                   .agg(F.count(F.lit(1)).alias("titled"),
                        F.count("m").alias("matched"))
                   .withColumn("share", F.col("matched") / F.col("titled")))


def unmatched_entity_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names no headline mentions, with the number of events carrying each."""
    events = _events(spark, tables_dir)
    names = entity_dictionary(events)
    matched = title_matches(log_records(spark, tables_dir), names).select("name").distinct()
    return (names.join(matched, "name", "left_anti")
                 .join(_event_counts(events), "name", "left")
                 .select("name", F.coalesce("events", F.lit(0)).cast("bigint").alias("events")))


def entity_mentions_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (name, UTC hour): records mentioning the name."""
    names = entity_dictionary(_events(spark, tables_dir))
    recs = (log_records(spark, tables_dir)
            .where(F.col("title").isNotNull() & F.col("ts").isNotNull())
            .select(F.lower("title").alias("lt"), hour_start(F.col("ts")).alias("hour")))
    per_title_hour = recs.groupBy("lt", "hour").agg(F.count(F.lit(1)).alias("n"))
    pairs = title_matches(recs.select(F.col("lt").alias("title")), names)
    return (pairs.join(per_title_hour, "lt").groupBy("name", "hour")
                 .agg(F.sum("n").cast("bigint").alias("count")))


def entity_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records mention both names of each pair, most first."""
    names = entity_dictionary(_events(spark, tables_dir))
    recs = log_records(spark, tables_dir).where(F.col("title").isNotNull()).select(F.lower("title").alias("lt"))
    weights = recs.groupBy("lt").agg(F.count(F.lit(1)).alias("n"))
    mentioned = (title_matches(recs.select(F.col("lt").alias("title")), names)
                 .groupBy("lt").agg(F.collect_set("name").alias("names"))
                 .where(F.size("names") > 1).join(weights, "lt").select("n", "names"))
    firsts = mentioned.select("n", "names", F.explode("names").alias("name_a"))
    pairs = firsts.select("n", "name_a", F.explode(F.filter("names", lambda x: x > F.col("name_a"))).alias("name_b"))
    return (pairs.groupBy("name_a", "name_b").agg(F.sum("n").cast("bigint").alias("count"))
                 .orderBy(F.desc("count"), "name_a", "name_b"))


def entity_comention_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storylines: names linked by being mentioned in the same titles.

    Each matched name gets the least name of its connected component and the
    component's size.
    """
    checkpoint_root(spark)
    names = entity_dictionary(_events(spark, tables_dir))
    pairs = title_matches(log_records(spark, tables_dir), names)
    comp = group_components(pairs, "lt", "name")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("name", "component", "size")
