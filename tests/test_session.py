"""Work folders of jobs."""

from __future__ import annotations

from pulsewire.session import path_exists, remove_folder, run_folder, temporary_folder


def test_run_folders_name_their_store_and_are_new(spark):
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second
    for path in (first, second):
        assert path.startswith("file:") and path_exists(spark, path)
        remove_folder(spark, path)
        assert not path_exists(spark, path)


def test_temporary_folders_can_be_written_to(spark):
    path = temporary_folder(spark, "job")
    spark.range(3).write.parquet(f"{path}/rows")
    assert spark.read.parquet(f"{path}/rows").count() == 3
