"""Stored tables that grow by what is new at each refresh.

A refresh writes to a numbered folder of its own: first the parsed ``rows``, then the
``keys`` of the inputs they came from. Only folders whose keys are complete count. A
refresh that was cut short is thus as good as never begun, and the next one starts over
with the same inputs. The keys also tell which inputs gave no rows, so they are parsed
once all the same. One refresh at a time may write to a table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pulsewire.session import path_exists, subfolders


def complete_refreshes(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of the refreshes that were written to their end."""
    return [f"{table_dir}/{name}" for name in subfolders(spark, table_dir)
            if path_exists(spark, f"{table_dir}/{name}/keys/_SUCCESS")]


def stored_rows(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All rows of the table; none before the first refresh."""
    done = complete_refreshes(spark, table_dir)
    return (spark.read.schema(schema).parquet(*[f"{folder}/rows" for folder in done]) if done
            else spark.createDataFrame([], schema))


def append_new(spark: SparkSession, table_dir: str, given: DataFrame, key: str,
               parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Parse the rows of ``given`` whose ``key`` is new to the table, append them, and return the table."""
    schema, fresh, done = parse(given).schema, given, complete_refreshes(spark, table_dir)
    if done:
        fresh = given.join(spark.read.parquet(*[f"{folder}/keys" for folder in done]), key, "left_anti")
    if not fresh.select(key).isEmpty():
        begun = subfolders(spark, table_dir)
        folder = f"{table_dir}/{int(begun[-1]) + 1 if begun else 0:010d}"
        parse(fresh).write.parquet(f"{folder}/rows")
        fresh.select(key).distinct().write.parquet(f"{folder}/keys")
    return stored_rows(spark, table_dir, schema)
