"""The shared work folder: scratch paths are unique and live under it."""

from tabreg.session import scratch_path, work_dir


def test_scratch_paths_are_unique_and_under_the_work_folder(spark):
    base = work_dir(spark)
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b
    assert a.startswith(base + "/") and b.startswith(base + "/")
    assert spark.sparkContext.getCheckpointDir() is not None
