"""The shared work folder: read from the session, new folder per run."""

from __future__ import annotations

from kilowatch import session


def test_run_folders_live_under_the_shared_root(spark):
    root = session.checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")
    a, b = session.run_folder(spark, "job"), session.run_folder(spark, "job")
    assert a != b and a.startswith(root + "/kilowatch/job/") and b.startswith(root + "/kilowatch/job/")


def test_sessions_are_utc(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
