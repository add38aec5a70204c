"""Session helpers: recommended settings, table loading and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. All times are UTC instants; hour and day
# boundaries are UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "pulsewire",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; hour and day reports are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, tables_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read one landed table ``<tables_dir>/<name>.parquet``.

    ``partitions`` deals its rows to that many partitions, for tables stored in fewer
    files than the cluster has cores; by default the stored layout is kept.
    """
    df = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    return df if partitions is None else df.repartition(partitions)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only a
    local-mode session without one gets a fresh folder of its own; a cluster
    session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="pulsewire-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job.

    The path names its store, so it means the same folder on every machine.
    """
    root = checkpoint_root(spark)
    system, target = _file_system(spark, root.rstrip("/") + f"/{name}-{uuid.uuid4().hex[:12]}")
    system.mkdirs(target)
    return system.makeQualified(target).toString()


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it names."""
    system, target = _file_system(spark, path)
    return system.exists(target)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted; none when it doesn't exist."""
    system, target = _file_system(spark, path)
    found = system.listStatus(target) if system.exists(target) else []
    return sorted(entry.getPath().getName() for entry in found if entry.isDirectory())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made below its own :func:`run_folder`."""
    system, target = _file_system(spark, path)
    system.delete(target, True)


def temporary_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the checkpoint root, deleted when the application ends.

    Results that are still to be read may depend on what is in it, so not earlier.
    """
    path = run_folder(spark, name)
    system, target = _file_system(spark, path)
    system.deleteOnExit(target)
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table below the checkpoint root and read it back.

    Used where a plan reads the same intermediate result several times: it is
    computed once, later reads are plain scans, and the lineage is cut (an
    executor lost later does not force recomputation from the raw inputs).
    The table is deleted when the application ends.
    """
    path = temporary_folder(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
