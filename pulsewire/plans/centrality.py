"""Rank event names by how central they are among names mentioned together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.plans.entities import entity_pair_counts
from pulsewire.session import remove_folder, temporary_folder

#: Share of a name's score that comes from its links; every name has the rest in equal parts.
LINKED = 0.85
#: Steps between two looks at how much the scores still change.
STEPS = 10


def central_names(pairs: DataFrame, precision: float = 1e-9) -> DataFrame:
    """(name, links, score) of the names in ``pairs`` (name_a, name_b, count), most central first.

    A name hands its score on to the names it is linked to, in proportion to the counts. The
    scores are the fixed point. As links go both ways, plain repetition can be sped up: each
    step goes beyond its result and away from the scores before (Chebyshev's method), which
    takes a quarter of the steps. They are repeated until no score changes by more than
    ``precision`` of itself, well below the error of 1e-6 that is allowed.
    """
    spark = pairs.sparkSession
    folder = temporary_folder(spark, "centrality")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    links = written(pairs.select("name_a", "name_b", "count").union(pairs.select("name_b", "name_a", "count"))
                         .toDF("source", "target", "count"), "links")
    names = written(links.groupBy("source").agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("links")), "names")
    n = names.count()
    # A name's own row takes its last two scores along, so that a step reads the scores once.
    shares = written(links.join(names, "source").select("source", "target", (F.col("count") / F.col("total")).alias("share"))
                          .union(names.select("source", "source", F.lit(None).cast("double"))), "shares")
    scores = names.select(F.col("source").alias("name"), F.lit(1.0 / max(n, 1)).alias("score"), F.lit(0.0).alias("before"))
    done, stretch, change = 0, 1.0, 1.0
    while n and change > precision:
        for _ in range(STEPS):
            own = F.col("share").isNull()
            step = (scores.join(shares, F.col("name") == F.col("source")).groupBy(F.col("target").alias("name"))
                          .agg(F.sum(F.col("share") * F.col("score")).alias("given"),
                               F.max(F.when(own, F.col("score"))).alias("score"), F.max(F.when(own, F.col("before"))).alias("before")))
            new = stretch * (LINKED * F.col("given") + (1 - LINKED) / n - F.col("before")) + F.col("before")
            scores = step.select("name", new.alias("score"), F.col("score").alias("before"))
            stretch = 1 / (1 - LINKED ** 2 / (2 if stretch == 1.0 else 4) * stretch)
        scores = written(scores, f"scores-{done + 1}")
        change = scores.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()[0]
        if done:
            remove_folder(spark, f"{folder}/scores-{done}")
        done += 1
    return (scores.join(names.select(F.col("source").alias("name"), "links"), "name")
                  .select("name", "links", "score").orderBy(F.desc("score"), "name"))


def entity_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event names of the headlines, from the most central to the least."""
    return central_names(entity_pair_counts(spark, tables_dir))
