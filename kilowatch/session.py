"""Session construction and the shared work folder.

Jobs that write tables (profile stores, quarantine tables, model files,
streaming checkpoints) put them under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs rely on: UTC windows, AQE for runtime re-planning
# (partition coalescing, skew-join splitting), and Arrow for Python tasks, in
# batches that also fit in memory when the rows hold long texts.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "kilowatch",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session is local, a scratch folder is created and registered; a cluster
    session without the setting is refused, as a machine-local folder would
    not be visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    # spark.checkpoint.dir itself cannot change at runtime; the context's
    # checkpoint folder can, and is read back above on later calls.
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kilowatch-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/kilowatch/{job}/{uuid.uuid4().hex}"
