"""Event reports from a stored table, and a map whose cells adapt to where events happen."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.plans.world_events import (country_stats, daily_events, geo_grid, located_events, root_rollup,
                                          scan_events, top_actor_pairs)
from pulsewire.session import materialize, read_table, run_folder, use_utc
from pulsewire.sources.archives import append_archives

REPORT_COLUMNS = {"country": "string", "day": "date", "root_code": "string", "actor1": "string", "actor2": "string",
                  "lat_cell": "int", "lon_cell": "int", "events": "bigint", "value": "double"}


def reports(events: DataFrame) -> DataFrame:
    """The lines of all event reports in common columns; what a report lacks is null.

    ``value`` is the mean tone, or the mean Goldstein score in the roll-up's three levels.
    """
    def lines(name: Column, rows: DataFrame, **renamed: str) -> DataFrame:
        given = {c: F.col(c) for c in rows.columns} | {c: F.col(old) for c, old in renamed.items()}
        return rows.select(name.alias("report"), *[given.get(c, F.lit(None)).cast(kind).alias(c)
                                                   for c, kind in REPORT_COLUMNS.items()])

    return reduce(DataFrame.union, [
        lines(F.lit("countries"), country_stats(events), value="avg_tone"),
        lines(F.lit("days"), daily_events(events), value="avg_tone"),
        lines(F.col("level"), root_rollup(events), value="avg_goldstein"),
        lines(F.lit("pairs"), top_actor_pairs(events), events="count"),
        lines(F.lit("grid"), geo_grid(events), value="avg_tone"),
    ])


def refresh_reports(spark: SparkSession, archives: DataFrame, store: str) -> DataFrame:
    """Add new archives to the event table in ``store`` and answer every report from that table.

    The table is columnar, so a report reads only the fields that it needs.
    """
    return reports(append_archives(spark, f"{store}/events", archives))


def event_reports_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All event reports after a first refresh over all archives, into a new store."""
    use_utc(spark)
    return refresh_reports(spark, read_table(spark, tables_dir, "event_archives"), run_folder(spark, "event-reports"))


# ---------------------------------------------------------------- map cells

DEEPEST = 12


def _place(degrees: str, half: int) -> Column:
    """Index of a coordinate from -half to half among 2**DEEPEST equal parts.

    Part borders are exact in binary, and the quotient may be off by one part, so it is
    set right by comparing with them. A coordinate on a border belongs above it.
    """
    parts, width = 2 ** DEEPEST, 2 * half / 2 ** DEEPEST
    guess = f"floor(({degrees} + {half}) / {width}D)"
    fixed = (f"{guess} + CASE WHEN {degrees} < {guess} * {width}D - {half} THEN -1 "
             f"WHEN {degrees} >= ({guess} + 1) * {width}D - {half} THEN 1 ELSE 0 END")
    return F.expr(f"int(least({fixed}, {parts - 1}))")


def map_cells(events: DataFrame, share: int = 100) -> DataFrame:
    """Divide the map until no cell holds over one ``share``-th of all located events.

    Events are counted in the finest cells; the coarser cells around them are sums of
    these. A cell is returned if it isn't divided but the one around it is.
    """
    fine = (located_events(events).groupBy(_place("lat", 90).alias("y"), _place("lon", 180).alias("x"))
            .agg(F.count(F.lit(1)).alias("n"), F.count("AvgTone").alias("toned"), F.sum("AvgTone").alias("tone")))
    depth = F.explode(F.sequence(F.lit(0), F.lit(DEEPEST))).alias("depth")
    up = f"{DEEPEST} - depth"
    cells = materialize(
        fine.select("*", depth)
            .groupBy("depth", F.expr(f"shiftright(y, {up})").alias("y"), F.expr(f"shiftright(x, {up})").alias("x"))
            .agg(F.sum("n").alias("events"), (F.sum("tone") / F.nullif(F.sum("toned"), F.lit(0))).alias("avg_tone")), "map-cells")
    world = cells.where("depth = 0").first()
    total = world["events"] if world else 0
    # Fewer than ``share`` cells of a depth can be divided, so this side of the joins is small.
    divided = cells.where((F.col("depth") < DEEPEST) & (F.col("events") * share > total)).select("depth", "y", "x")
    around = divided.select((F.col("depth") + 1).alias("depth"), F.col("y").alias("above_y"), F.col("x").alias("above_x"))
    inside = (cells.withColumns({"above_y": F.expr("shiftright(y, 1)"), "above_x": F.expr("shiftright(x, 1)")})
                   .join(around, ["depth", "above_y", "above_x"], "left_semi").select(cells.columns))
    low = lambda place, half: F.col(place) * (2.0 * half / F.pow(F.lit(2.0), "depth")) - half
    high = lambda place, half: (F.col(place) + 1) * (2.0 * half / F.pow(F.lit(2.0), "depth")) - half
    return (cells.where("depth = 0").union(inside).join(divided, ["depth", "y", "x"], "left_anti")
                 .select(low("y", 90).alias("lat_min"), high("y", 90).alias("lat_max"),
                         low("x", 180).alias("lon_min"), high("x", 180).alias("lon_max"),
                         F.col("depth").cast("int"), "events", "avg_tone"))


def event_map_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map cells with at most a hundredth of all events each, down to twelve divisions."""
    use_utc(spark)
    return map_cells(scan_events(read_table(spark, tables_dir, "event_archives")))
