"""Session settings and the shared folder for intermediate results.

Jobs that persist intermediate results (checkpoints, staged tables, stream
checkpoints) put them under the shared folder named by ``spark.checkpoint.dir``.
On a cluster that folder must be on shared storage; the library reads it from
the session and never invents a machine-local one there.  Only a local-mode
session without the setting gets a fresh temporary folder, which is what tests
and single-machine runs need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings a deployment is expected to run with.  The library never changes a
# caller's session; ``recommended_settings`` is for launch scripts and tests.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def recommended_settings(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Settings to pass to ``SparkSession.builder.config`` when launching."""
    settings = dict(RECOMMENDED_SETTINGS)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return settings


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, a local-mode session gets a fresh temporary folder; any
    other master raises, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage"
                )
            folder = tempfile.mkdtemp(prefix="roadstat-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir() or folder
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
