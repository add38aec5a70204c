"""Connected components of items linked through shared groups.

Items are linked when they share a group (a bipartite graph of groups and
items). No pairs of items are formed, so a group with many items costs linear
work. Each round every item takes the least label found in its groups and passes
it to the item that its old label names; then labels are followed one step. That
shortens chains by a multiple in each round, so long chains need few rounds. The
rounds go on until no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewire.session import remove_folder, temporary_folder


def group_components(memberships: DataFrame, group_col: str, item_col: str) -> DataFrame:
    """(item, component) where component is the least item of its component.

    ``memberships`` has one row per (group, item); rows with a null are ignored.
    Each round's labels are written as a table, which keeps the lineage short.
    """
    spark = memberships.sparkSession
    folder = temporary_folder(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    members = written(memberships.select(F.col(group_col).alias("g"), F.col(item_col).alias("i"))
                                 .where(F.col("g").isNotNull() & F.col("i").isNotNull()).distinct(), "members")
    labels, done, changed = members.select("i").distinct().withColumn("c", F.col("i")), 0, True
    labels = written(labels, "labels-0")
    while changed:
        group_least = members.join(labels, "i").groupBy("g").agg(F.min("c").alias("least"))
        least = members.join(group_least, "g").groupBy("i").agg(F.min("least").alias("least"))
        moves = labels.join(least, "i")
        no_label = F.lit(None).cast(dict(labels.dtypes)["c"])
        hooked = written(moves.select("i", "least", F.col("c").alias("was"))
                              .union(moves.where("least < c").select("c", "least", no_label))
                              .groupBy("i").agg(F.min("least").alias("c"), F.max("was").alias("was")),
                         f"hooked-{done + 1}")
        followed = hooked.select(F.col("i").alias("c"), F.col("c").alias("next"))
        new = written(hooked.join(followed, "c").select("i", F.col("next").alias("c"),
                                                        (F.col("next") < F.col("was")).alias("moved")),
                      f"labels-{done + 1}")
        changed = not new.where("moved").isEmpty()
        remove_folder(spark, f"{folder}/labels-{done}")
        remove_folder(spark, f"{folder}/hooked-{done + 1}")
        labels, done = new.select("i", "c"), done + 1
    remove_folder(spark, f"{folder}/members")
    return labels.select(F.col("i").alias(item_col), F.col("c").alias("component"))
