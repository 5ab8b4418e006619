"""The shared folder comes from the session's checkpoint setting."""

from __future__ import annotations

from roadstat.config import recommended_settings, scratch_path, shared_dir


def test_shared_folder_is_the_session_checkpoint_folder(spark):
    folder = shared_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = scratch_path(spark, "run"), scratch_path(spark, "run")
    assert first.startswith(folder + "/run-") and first != second


def test_recommended_settings_leave_partition_overwrite_to_writers():
    settings = recommended_settings(shuffle_partitions=12)
    assert settings["spark.sql.shuffle.partitions"] == "12"
    assert "spark.sql.sources.partitionOverwriteMode" not in settings
